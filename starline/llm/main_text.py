"""Main text extraction from web pages, using a template inferred per host.

Pages are never grouped by host into a single task. The first scan aggregates token counts per host,
within each task and then across tasks; only tokens that occur in a minimum share of the host's
pages are grouped to infer its template. The second scan applies the templates.
"""

from __future__ import annotations

import json
from functools import lru_cache
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, regexp_extract

from starline.llm.bounded import skew_safe_lookup
from starline.llm.html_tokens import tokenise
from starline.llm.page_templates import (
    MIN_PAGES,
    Template,
    TokenCounts,
    count_tokens,
    infer_template,
    main_blocks,
)
from starline.llm.text import utf8_bytes
from starline.operators.batches import Rows, map_groups, map_rows
from starline.operators.groups import salted_join, salts_in_group
from starline.sources.scratch import Scratch

_TOKEN = TokenCounts._fields[:3]
_SUMS = TokenCounts._fields[3:]
_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_MAX_BUFFERED_COUNTS = 100_000
# Occurrence vectors are summed modulo this prime.
_MODULUS = 2**61 - 1


def extract_main_text(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Return ``page_id``, ``url`` and the article text ``blocks`` from each row's ``html``.

    Excludes the host's template text, slots outside the article, link lists, and anything marked
    up as a menu, header, footer, sidebar, notice, advert, form, script, style or reader comment.
    Character references are decoded and whitespace is collapsed to a single space.

    Null or empty html yields no blocks. If the url is null, or the host has fewer than three pages
    or only duplicates of one article, the template is inferred from the page alone. Pages are never
    truncated. Each input row produces one output row, including duplicates and rows with null ids.
    Other columns are ignored, and empty input produces empty output.
    """
    templates, templates_bytes = Scratch(pages.sparkSession).keep_measured(
        infer_templates(pages, min_share), F.sum(length("host") + length("template"))
    )

    def extract_blocks(rows: Rows) -> Rows:
        for page_id, url, html, template in rows:
            page = tokenise(html.decode(errors="replace"))
            blocks = main_blocks(page, template and _load_template(template))
            yield page_id, url, [block.text for block in blocks]

    with_host = pages.select(
        "page_id", "url", utf8_bytes("html").alias("html"), _host()
    )
    joined = skew_safe_lookup(
        with_host, templates, templates_bytes or 0, "host", "page_id"
    )
    schema = "page_id long, url string, blocks array<string>"
    return map_rows(
        joined.select("page_id", "url", "html", "template"), extract_blocks, schema
    )


def infer_templates(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Infer a JSON ``template`` per ``host`` from tokens in at least ``min_share`` of its pages.

    The number of such tokens is at most ``1 / min_share`` times the host's average tokens per page,
    regardless of its page count.
    """

    def infer_host_template(key: tuple, counts: Rows) -> Rows:
        yield key[0], json.dumps(infer_template(map(TokenCounts._make, counts)))

    sums_schema = ", ".join(f"{name} long" for name in _SUMS)
    partial_counts = map_rows(
        pages.select(_host(), utf8_bytes("html")).filter("host != ''"),
        _count_tokens_by_host,
        f"host string, token long, parent long, is_text boolean, {sums_schema}",
    )
    agg_exprs = {name: F.sum(name) for name in _SUMS}
    agg_exprs["vector"] = (F.sum(col("vector").cast("decimal(28)")) % _MODULUS).cast(
        "long"
    )
    shared_tokens = Scratch(pages.sparkSession).keep(
        partial_counts.groupBy("host", *_TOKEN)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .filter(col("pages") >= MIN_PAGES)
    )
    hosts = shared_tokens.groupBy("host").agg(
        F.max("pages").alias("host_pages"), salts_in_group("token")
    )
    frequent_tokens = salted_join(shared_tokens, hosts, ["host"], "token").filter(
        col("pages") >= min_share * col("host_pages")
    )
    counts = frequent_tokens.select("host", *TokenCounts._fields)
    return map_groups(
        counts, ["host"], infer_host_template, "host string, template string"
    )


def _host() -> Column:
    return lower(regexp_extract("url", _HOST, 1)).alias("host")


@lru_cache(maxsize=256)
def _load_template(template_json: str) -> Template:
    return Template(*json.loads(template_json))


def _count_tokens_by_host(pages: Rows) -> Rows:
    """Pre-aggregate a partition's token counts by host, using a bounded buffer."""
    buffer = {}

    def flush() -> Rows:
        for key, (n_pages, vector, *other_sums) in buffer.items():
            yield *key, n_pages, vector % _MODULUS, *other_sums
        buffer.clear()

    for host, html in pages:
        for counts in count_tokens(tokenise(html.decode(errors="replace")), html):
            key, sums = (host, *counts[:3]), counts[3:]
            existing = buffer.get(key)
            buffer[key] = tuple(map(add, existing, sums)) if existing else sums
        if len(buffer) >= _MAX_BUFFERED_COUNTS:
            yield from flush()
    yield from flush()
