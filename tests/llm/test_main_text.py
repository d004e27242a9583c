"""Tests that main text extraction returns exactly the article from synthetic page layouts."""

from html import escape

import pytest

from starline.llm import bounded
from starline.llm.html_tokens import Block, tokenise
from starline.llm.main_text import extract_main_text
from starline.llm.page_templates import Template, main_blocks
from tests.llm.samples import prose, table, with_clashing_columns
from tests.support.data import assert_same_rows, tuples

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": (
        "<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style>"
        '<script>var a = "</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1>'
        '</header><nav>{links}</nav><div id="cookieNotice">{noise}</div><main><article><header>'
        '<h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div><form>Join us</form>'
        '<section class="comments"><article>{comments}</article></section></article>'
        "<aside>{noise}</aside></main><footer>{noise}</footer>"
    ),
    "unnamed": (
        '<div class="q1">{links}</div><div class="q2"><div class="q3 post-{n}"><h1>{title}</h1>'
        '<div class="q4">{body}<p>Liked this? Tell a friend.</p><div class="q5">Gifts welcome</div>'
        '<ul>{links}</ul></div></div><div class="q6">{comments}</div></div>'
        '<div class="q7"><p>{noise}</p></div><div class="q8"><p>'
        + prose(-1, 900)
        + "</p></div>"
    ),
    "bare": (
        "<div>{links}</div><div><h1>{title}</h1>{body}</div><div><p>{noise}</p></div>"
        "<div>Made by hand</div>"
    ),
    "table": (
        "<TABLE><TR><TD>{links}<TD><H1>{title}</H1>{body}<TD>{noise}<TR><TD>Made by hand</TABLE>"
    ),
}


def article(seed):
    paragraphs = [prose(seed * 10 + k, 25) + " R&D <ok>" for k in range(2 + seed % 4)]
    return [prose(seed, 4), *paragraphs]


def render(layout, page_id, blocks):
    comment_template = '<div class="q9"><span>reader{0}</span><p>{1}</p></div>'
    return LAYOUTS[layout].format(
        n=page_id,
        title=escape(blocks[0]),
        body="".join(f"<p>{escape(text)}</p>\n" for text in blocks[1:]),
        links="".join(
            f'<li><a href="/{k}">{prose(page_id + k, 2)}</a></li>'
            for k in range(3 + page_id % 3)
        ),
        noise=prose(-page_id - 2, 12),
        comments="".join(
            comment_template.format(k, prose(-page_id * 9 - k, 30))
            for k in range(page_id % 5)
        ),
    )


def extract_rows(pages):
    return [(*row[:2], tuple(row.blocks)) for row in tuples(extract_main_text(pages))]


def extract_single_page(html):
    return [block.text for block in main_blocks(tokenise(html), None)]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_extracts_articles_from_every_layout(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", broadcast_bytes)
    specs = [
        (n, f"https://{layout}.test/{n}", layout)
        for n, layout in enumerate(sorted([*LAYOUTS] * 15))
    ]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(n, url, render(layout, n, article(n))) for n, url, layout in specs],
    )
    assert_same_rows(
        extract_rows(pages), [(n, url, tuple(article(n))) for n, url, _ in specs]
    )


def test_shared_passages_duplicates_and_mixed_layouts_are_not_treated_as_boilerplate(
    spark,
):
    shared_quote = ["A popular saying."]
    quoting = [
        ("quoting", "bare", article(n) + shared_quote * (n % 3 > 0)) for n in range(12)
    ]
    mirror = [("mirror", "semantic", article(1))] * 8
    mixed = [
        ("mixed", ("semantic", "table", "table")[n % 3], article(n)) for n in range(18)
    ]
    specs = list(enumerate([*quoting, *mirror, *mixed, ("mixed", "bare", article(7))]))
    pages = [
        (n, f"//{host}.test", render(layout, n, blocks))
        for n, (host, layout, blocks) in specs
    ]
    expected = [(n, f"//{host}.test", tuple(blocks)) for n, (host, _, blocks) in specs]
    assert_same_rows(extract_rows(table(spark, PAGES_SCHEMA, pages)), expected)


def test_removing_unmarked_boilerplate_requires_multiple_pages():
    assert extract_single_page(render("semantic", 3, article(3))) == article(3)
    assert extract_single_page(render("unnamed", 3, article(3))) != article(3)


def test_token_class_is_valid_only_if_ordered_and_nested():
    page = tokenise("<p>a</p><p>b</p><p>c</p><p>d</p>")
    a, b, c, d = (item.token for item in page if isinstance(item, Block))
    assert Template([[a, d], [b, c]], [], []).valid_tokens(page) == {a, b, c, d}
    assert Template([[a, d], [c, b]], [], []).valid_tokens(page) == {a, d}
    assert Template([[a, c], [b, d]], [], []).valid_tokens(page) == {a, c}


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("just  text,\n1 < 2", ["just text, 1 < 2"]),
        ("<p>un<b>bro</b>ken<br>next<p>open", ["unbroken", "next", "open"]),
        (
            "<p>&eacute;&#233;&#xE9; &amp;lt; &nosuch;&nbsp;x</p>",
            ["ééé &lt; &nosuch; x"],
        ),
        ('<p title="a > b">x<!-- <p>y</p> -->z</p></div></p>', ["xz"]),
        (
            "<p>see <a href=x>this</a> page</p><p hidden>no</p><script>unclosed",
            ["see this page"],
        ),
        (
            "<div class=a><div class=b>one</div><div class=b>two</div></div>",
            ["one", "two"],
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            [*"abcd"],
        ),
        ("<nav>only a menu</nav><p", []),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<" * 20_000, ["deep" + "<" * 20_000], id="deep"
        ),
    ],
)
def test_extracts_blocks_from_markup(html, blocks):
    assert extract_single_page(html) == blocks


def test_edge_case_rows(spark):
    long_article = tuple(prose(n, 20) for n in range(8000))
    rows = [
        (1, "http://a.test", None, ()),
        (2, "HTTP://user@A.test:80/x", "", ()),
        (3, None, "<p>no url</p>", ("no url",)),
        (None, "::", "<p>no id</p>", ("no id",)),
        *[(5, "http://a.test", "<p>again</p>", ("again",))] * 4,
        (
            6,
            "a.test/long",
            "".join(f"<p>{text}" for text in long_article),
            long_article,
        ),
    ]
    pages = with_clashing_columns(table(spark, PAGES_SCHEMA, [row[:3] for row in rows]))
    assert_same_rows(
        extract_rows(pages), [(n, url, blocks) for n, url, _, blocks in rows]
    )


def test_empty_input(spark):
    assert extract_rows(table(spark, PAGES_SCHEMA, [])) == []
