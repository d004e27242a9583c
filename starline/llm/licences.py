"""Detect licence statements by sentence matching.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files" (ASE 2010). Sentences with a legal keyword are normalised and mapped to the
identifiers of known licence sentences, and the sequence of identifiers is matched against ordered
rules. The job is a single scan without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from unicodedata import normalize

from pyspark.sql import DataFrame

from starline.llm.licence_rules import CATEGORIES, RESERVED, RULES, SENTENCES, Rule
from starline.llm.text import utf8_bytes, with_fields
from starline.operators.batches import batched_udf

UNKNOWN = "unknown"

# Every known sentence contains at least one of these stems.
_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "distribut",
    "software",
    "domain",
    "under",
)
_LEGAL_TERMS = re.compile(r"\b(?:license[ds]?|copyright(?:ed)?)\b")
# The dot in "v. 2.0" and repeated punctuation such as "!!" are not sentence boundaries.
_SENTENCE_BREAK = re.compile(
    r"(?<=[.!?])(?<!\b[vV]\.)(?<![!?]{2})\s++|\n[^\w\n]*+\n\s*+"
)
_KNOWN_SENTENCES = re.compile(
    r"\b(?:" + "|".join(f"({pattern})" for pattern in SENTENCES.values()) + r")\b"
)
_IDENTIFIERS = list(SENTENCES)

_FINDINGS_SCHEMA = (
    "struct<licences: array<string>, category: string, n_unknown: int, statements: "
    "array<struct<licence: string, category: string, start: long, end: long, "
    "sentences: array<string>>>>"
)


class Sentence(NamedTuple):
    identifier: str
    start: int
    end: int


class Statement(NamedTuple):
    """A detected licence, with its code point offsets and the matched sentence identifiers."""

    licence: str
    category: str
    start: int
    end: int
    sentences: list[str]


def scan_licences(docs: DataFrame) -> DataFrame:
    """Detect licences in each row's ``text`` and add the following columns.

    * ``licences``: the sorted, distinct licences found, as SPDX identifiers where available.
    * ``category``: the most restrictive licence category. Falls back to ``reserved`` if rights are
      reserved and none granted, ``unknown`` if there are only unrecognised legal sentences, and
      ``none`` otherwise.
    * ``n_unknown``: the number of unrecognised sentences that mention a licence or copyright.
    * ``statements``: each ``Statement``, in text order.

    Null or empty text has no matches. Texts are never truncated. Rows are processed independently,
    so duplicates are preserved, ids may be null and empty input produces empty output. Other
    columns pass through unless their names collide with an added column.
    """
    return with_fields(
        docs, batched_udf(docs.sparkSession, _scan_text, _FINDINGS_SCHEMA)(utf8_bytes())
    )


def identify_sentences(text: str) -> Iterator[Sentence]:
    """Yield the legal sentences in ``text``, with one result per match if several patterns match."""
    if not _has_keyword(text):
        return
    offsets = [
        0,
        *(offset for sep in _SENTENCE_BREAK.finditer(text) for offset in sep.span()),
        len(text),
    ]
    for start, end in zip(offsets[::2], offsets[1::2]):
        if _has_keyword(text[start:end]):
            normalised = _normalise(text[start:end])
            known_ids = [
                _IDENTIFIERS[match.lastindex - 1]
                for match in _KNOWN_SENTENCES.finditer(normalised)
            ]
            for identifier in known_ids or [UNKNOWN] * bool(
                _LEGAL_TERMS.search(normalised)
            ):
                yield Sentence(identifier, start, end)


def match_rules(sentences: Sequence[Sentence]) -> Iterator[Statement]:
    """Yield licence statements. At each position, the first matching rule consumes its sentences."""
    identifiers = [sentence.identifier for sentence in sentences]
    start = 0
    while start < len(sentences):
        stop = start + 1
        for rule in RULES:
            if length := _match_length(rule, identifiers, start):
                stop = start + length
                span = sentences[start].start, sentences[stop - 1].end
                yield Statement(
                    rule.licence, rule.category, *span, identifiers[start:stop]
                )
                break
        start = stop


def _match_length(rule: Rule, identifiers: Sequence[str], start: int) -> int:
    position = start
    for expected in rule.sentences.split():
        if position < len(identifiers) and identifiers[
            position
        ] == expected.removesuffix("?"):
            position += 1
        elif not expected.endswith("?"):
            return 0
    return position - start


def _has_keyword(text: str) -> bool:
    lowered = text.lower()
    return any(keyword in lowered for keyword in _KEYWORDS)


def _normalise(sentence: str) -> str:
    """Lowercase, strip line breaks, comment markers and punctuation, and standardise spelling."""
    lowered = normalize("NFKC", sentence).lower().replace("©", " copyright ")
    return " ".join(re.findall(r"[^\W_]+", lowered.replace("licenc", "licens")))


def _scan_text(text: bytes) -> tuple[list[str], str, int, list[Statement]]:
    sentences = list(identify_sentences(text.decode(errors="replace")))
    statements = list(match_rules(sentences))
    n_unknown = sum(sentence.identifier == UNKNOWN for sentence in sentences)
    granted_categories = {statement.category for statement in statements} - {RESERVED}
    fallback = RESERVED if statements else UNKNOWN if n_unknown else "none"
    category = max(granted_categories, key=CATEGORIES.index, default=fallback)
    return (
        sorted({statement.licence for statement in statements}),
        category,
        n_unknown,
        statements,
    )
