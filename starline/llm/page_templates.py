"""Page template inference for a single host, based on token equivalence classes.

Follows Arasu and Garcia-Molina, "Extracting structured data from web pages" (SIGMOD 2003). Tokens
generated by the same part of a template occur equally often in each page, so they share an
*occurrence vector*. Such a class is *valid* in a page if its tokens appear in order and it nests
within the enclosing classes. Text in valid classes belongs to the template; all other text fills a
*slot*, and the slot containing most of a host's prose is its article slot.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from starline.llm.html_tokens import Block, Element, Page

# Text can share a class with markup by chance, so it only counts as template text if it does so on
# _MIN_PAGES_AMONG_PROSE pages, or on MIN_PAGES if it is always its element's only content.
MIN_PAGES = 3
_MIN_PAGES_AMONG_PROSE = 6

# Score multipliers for text in an <article> element and for text that follows a headline.
_ARTICLE_BOOST = 3
_HEADLINE_BOOST = 4
_LINK_LIST_SHARE = 0.8
# Fixed-point scale for shares of a page's prose, which are summed as integers.
_PROSE_SHARE_SCALE = 10**6
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class TokenCounts(NamedTuple):
    """Statistics for a token over a set of pages. All fields after ``is_text`` are additive.

    ``vector`` is a fingerprint of the occurrence vector, which has one entry per page: it is the
    inner product of that vector with a random number per page, so equal vectors get equal values.
    """

    token: int
    parent: int | None
    is_text: bool
    pages: int
    vector: int
    occurrences: int
    first_places: int
    chars: int
    linked: int
    prose: int


class Template(NamedTuple):
    """A page template. ``classes`` lists each class's tokens in order, outer classes first."""

    classes: list[list[int]]
    article_slots: list[int]
    link_slots: list[int]

    def valid_tokens(self, page: Page) -> set[int]:
        """Return the tokens of the classes that are ordered and properly nested in this page."""
        positions = defaultdict(list)
        for pos, item in enumerate(page):
            positions[item.token].append(pos)
        valid, boundaries = set(), []
        for tokens in self.classes:
            repeats = list(zip(*(positions[token] for token in tokens)))
            class_positions = [pos for repeat in repeats for pos in repeat]
            is_ordered = class_positions == sorted(
                pos for token in tokens for pos in positions[token]
            )
            if is_ordered and all(
                bisect(boundaries, r[0]) == bisect(boundaries, r[-1]) for r in repeats
            ):
                valid.update(tokens)
                boundaries = sorted(boundaries + class_positions)
        return valid


def count_tokens(page: Page, page_key: bytes = b"") -> Iterator[TokenCounts]:
    """Yield the counts for each distinct token in a single page."""
    page_hash = xxh3_64_intdigest(page_key) >> 1
    blocks = [item for item in page if isinstance(item, Block)]
    chars = Counter()
    link_chars = Counter()
    prose_scores = Counter()
    for block in blocks:
        chars[block.parent.token] += len(block.text)
        link_chars[block.parent.token] += _link_chars(block)
    for block, slot, score in _score_blocks(blocks):
        prose_scores[slot.token] += score
        prose_scores[block.token] += score

    occurrences = Counter(item.token for item in page)
    for pos, item in enumerate(page):
        if count := occurrences.pop(token := item.token, 0):
            parent = item.parent and item.parent.token
            is_text = isinstance(item, Block)
            metrics = (
                chars.get(token, 0),
                link_chars.get(token, 0),
                prose_scores.get(token, 0),
            )
            yield TokenCounts(
                token, parent, is_text, 1, page_hash * count, count, pos, *metrics
            )


def infer_template(counts: Iterable[TokenCounts]) -> Template:
    """Group a host's frequent tokens by occurrence vector, nest the classes and rank the slots."""
    tokens = {entry.token: entry for entry in counts}
    by_vector = defaultdict(list)
    for entry in sorted(
        tokens.values(), key=lambda entry: (entry.first_places, entry.token)
    ):
        shares_parent_vector = (
            entry.is_text and tokens[entry.parent].vector == entry.vector
        )
        min_pages = MIN_PAGES if shares_parent_vector else _MIN_PAGES_AMONG_PROSE
        if not entry.is_text or entry.pages >= min_pages:
            by_vector[entry.pages, entry.occurrences, entry.vector].append(entry)
    # Drop text-only classes, which are passages shared between articles. An outer class occurs in
    # at least as many pages as its nested classes, and repeats no more often within them.
    classes = [
        members for members in by_vector.values() if not all(m.is_text for m in members)
    ]
    classes.sort(key=lambda members: (-members[0].pages, members[0].occurrences))

    prose_scores = {
        token: entry.prose for token, entry in tokens.items() if not entry.is_text
    }
    for text_entry in (
        member for members in classes for member in members if member.is_text
    ):
        slot = tokens[text_entry.parent]
        while not slot.prose and slot.parent is not None:
            slot = tokens[slot.parent]
        prose_scores[slot.token] -= text_entry.prose
    return Template(
        classes=[[member.token for member in members] for members in classes],
        article_slots=_article_slots(tokens, prose_scores),
        link_slots=sorted(
            t for t, e in tokens.items() if e.linked > _LINK_LIST_SHARE * e.chars
        ),
    )


def _article_slots(
    tokens: Mapping[int, TokenCounts], prose_scores: Mapping[int, int]
) -> list[int]:
    """Select the host's slots with the highest mean prose score.

    A lower-scoring slot is selected as the article slot of a second layout if it contains most of
    the prose on its own pages and enough pages are left uncovered by the slots already selected.
    """
    mean_scores = {
        slot: total / tokens[slot].occurrences
        for slot, total in prose_scores.items()
        if total > 0
    }
    uncovered_pages = max((entry.pages for entry in tokens.values()), default=0)
    best_score = max(mean_scores.values(), default=0)
    selected = []
    for slot in sorted(mean_scores, key=lambda slot: (-mean_scores[slot], slot)):
        has_own_layout = (
            2 * mean_scores[slot] > _PROSE_SHARE_SCALE
            and tokens[slot].pages <= uncovered_pages
        )
        if 2 * mean_scores[slot] >= best_score or has_own_layout:
            selected.append(slot)
            uncovered_pages -= tokens[slot].pages
    return selected


def main_blocks(page: Page, template: Template | None) -> list[Block]:
    """Return the text blocks in a page's article slot.

    Falls back to a template inferred from the page alone if the host has no article slot or the
    page uses a different layout.
    """
    if template and template.article_slots:
        template_tokens = template.valid_tokens(page)
        page = [
            item
            for item in page
            if isinstance(item, Element) or item.token not in template_tokens
        ]
        if any(item.token in template.article_slots for item in page):
            return _extract_article_blocks(page, template)
        page = [
            x
            for x in page
            if isinstance(x, Element) or x.parent.token not in template_tokens
        ]
    return _extract_article_blocks(page, infer_template(count_tokens(page)))


def _link_chars(block: Block) -> int:
    """Count link characters. Headings are exempt because they may link to their own article."""
    return 0 if block.parent.tag in _HEADINGS else block.linked


def _score_blocks(blocks: list[Block]) -> list[tuple[Block, Element, int]]:
    """Return each prose block with its slot and score, its boosted share of the page's prose."""
    prose_blocks = []
    after_headline = False
    headline_slots = set()
    for block in blocks:
        element = block.parent
        if element.is_furniture:
            continue
        slot = element.container
        if (
            slot is element
            and element.tag == "div"
            and element.parent.child_labels[slot.label] > 1
        ):
            # Treat repeated divs that directly contain text as paragraphs of the outer container.
            slot = element.parent.container
        prose_blocks.append((block, slot, len(block.text) - _link_chars(block)))
        if after_headline:
            headline_slots.add(slot)
        after_headline = element.tag == "h1"

    def get_boost(slot: Element) -> int:
        return _ARTICLE_BOOST ** (slot.tag == "article") * _HEADLINE_BOOST ** (
            slot in headline_slots
        )

    total = sum(chars for _, _, chars in prose_blocks) or 1
    return [
        (block, slot, _PROSE_SHARE_SCALE * n * get_boost(slot) // total)
        for block, slot, n in prose_blocks
    ]


def _extract_article_blocks(page: Page, template: Template) -> list[Block]:
    link_slots = set(template.link_slots)
    article_slots = set(template.article_slots)
    blocks = [
        item
        for item in page
        if isinstance(item, Block)
        and not (
            item.parent.is_furniture or item.parent.token in link_slots and item.linked
        )
    ]
    slot_scores = Counter()
    for _, slot, score in _score_blocks(blocks):
        if slot.token in article_slots:
            slot_scores[slot.token] += score
    if not slot_scores:
        return []
    best_slot = max(slot_scores, key=slot_scores.get)
    article_elements = _subtree_elements(page, best_slot)
    article = [block for block in blocks if block.parent in article_elements]
    if any(block.parent.tag == "h1" for block in article):
        return article

    # The headline and lead often come just before the body, inside the same wrapper element.
    wrapper = next(item for item in page if item.token == best_slot).parent
    wrapper_elements = (
        _subtree_elements(page, wrapper.token) if wrapper and wrapper.parent else set()
    )
    preceding = [
        block
        for block in blocks[: blocks.index(article[0])]
        if block.parent in wrapper_elements
    ]
    headline_positions = [
        pos for pos, block in enumerate(preceding) if block.parent.tag == "h1"
    ]
    return (
        preceding[headline_positions[-1] :] + article if headline_positions else article
    )


def _subtree_elements(page: Page, token: int) -> set[Element]:
    """Return the elements matching ``token`` and all their descendants."""
    elements = set()
    for item in page:
        if isinstance(item, Element) and (
            item.token == token or item.parent in elements
        ):
            elements.add(item)
    return elements
