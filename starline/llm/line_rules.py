"""Line-level cleaning: drop lines that fail a rule, then flag documents by the fraction removed.

All logic uses per-row array expressions, so the job is a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from starline.functions.rules import first_label
from starline.llm.text import let, text_or_empty, with_fields, split_words
from starline.operators.projection import aliased

# Menu and pagination labels must match a whole line; site notice phrases match anywhere in it.
MENU_ENTRIES = (
    "back to top",
    "contact us",
    "continue reading",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
NOTICE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

RULES = ("navigation", "punctuation", "boilerplate")

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_REPEATED_PUNCTUATION = r"[!?#*$%&~^]{2,}"
_SEPARATOR = r"[|>›•·](?<=\s.)(?!\S)"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW = 3


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for the line filters.

    A line is *navigation* if it is a menu entry or has a high density of separators such as
    `` | ``. It fails *punctuation* if it has no sentence terminator or a high density of runs such
    as ``!!`` or ``###``. High density means at least two matches, and more than one per
    ``chars_per_mark`` characters. A line is *boilerplate* if it duplicates an earlier line, or
    contains a notice phrase and is no longer than ``max_notice_chars``.
    """

    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50
    chars_per_mark: int = 30
    max_notice_chars: int = 200
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES

    def broken_by(self, line: Column) -> Column:
        """Return the first rule a line fails in isolation, or null if it passes or is blank."""

        def has_high_density(pattern: str) -> Column:
            threshold = greatest(lit(1), length(line) / self.chars_per_mark)
            return regexp_count(line, lit(pattern)) > threshold

        is_short = length(line) <= self.max_notice_chars
        is_menu_entry = line.rlike(rf"^\W*+{_phrase_pattern(self.menu_entries)}\W*+$")
        rules = {
            "navigation": has_high_density(_SEPARATOR) | is_menu_entry,
            "punctuation": ~line.rlike(_SENTENCE_END)
            | has_high_density(_REPEATED_PUNCTUATION),
            "boilerplate": is_short & line.rlike(_phrase_pattern(self.notice_phrases)),
        }
        return when(_has_word(line), first_label(rules))


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Clean each row's ``text``, adding ``clean_text``, a ``kept`` flag and these quality metrics.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``).
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any word trigram that occurs more than once.
    * ``base_failed``: whether the text has too few words or too many in repeated trigrams.
    * ``n_navigation_lines``, ``n_punctuation_lines``, ``n_boilerplate_lines``: lines removed.
    * ``lost_share``: the fraction of characters removed.

    A row is ``kept`` unless ``base_failed`` is true or ``lost_share`` exceeds ``max_lost_share``.
    Null text is treated as empty: all counts are 0 and ``kept`` is false. Texts are never
    truncated. Rows are processed independently, so duplicates are preserved, ids may be null and
    empty input produces empty output. Other columns pass through unless their names collide with
    an added column.
    """
    text = text_or_empty()

    def build_result(stats: Column) -> Column:
        word_stats = stats["words"]
        line_stats = stats["lines"]
        too_repetitive = (
            100 * word_stats["n_repeat_words"]
            > rules.max_repeat_percent * word_stats["n_words"]
        )
        base_failed = (word_stats["n_words"] < rules.min_words) | too_repetitive
        removed_chars = length(text) - length(line_stats["clean_text"])
        removed_fraction = coalesce(try_divide(removed_chars, length(text)), lit(0.0))
        fields = {
            "n_words": word_stats["n_words"],
            "word_chars": word_stats["word_chars"],
            "n_symbols": regexp_count(text, lit(_SYMBOL)).cast("long"),
            "n_dup_lines": line_stats["n_dup_lines"],
            "n_repeat_words": word_stats["n_repeat_words"],
            "base_failed": base_failed,
            "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
            **{f"n_{rule}_lines": line_stats[rule] for rule in RULES},
            "lost_share": removed_fraction,
            "clean_text": line_stats["clean_text"],
        }
        return struct(*aliased(fields))

    text_stats = struct(
        let(split_words(text), _word_stats).alias("words"),
        let(split(text, "\n"), lambda lines: _clean_lines(lines, rules)).alias("lines"),
    )
    return with_fields(docs, let(text_stats, build_result))


def _phrase_pattern(phrases: tuple[str, ...]) -> str:
    quoted = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
    return rf"(?iu:\b(?:{quoted})\b)" if phrases else "(?!)"


def _has_word(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r")) != ""


def _size(items: Column) -> Column:
    return size(items).cast("long")


def _clean_lines(lines: Column, rules: LineRules) -> Column:
    def build_dedup_key(line: Column, index: Column) -> Column:
        # Append the index to blank lines so array_distinct preserves paragraph breaks.
        # A newline is a safe separator because no line contains one.
        return when(_has_word(line), line).otherwise(concat_ws("\n", line, index))

    def label_line(dedup_key: Column) -> Column:
        return let(
            substring_index(dedup_key, "\n", 1),
            lambda line: struct(
                line.alias("line"), rules.broken_by(line).alias("rule")
            ),
        )

    def summarise(labelled_lines: Column) -> Column:
        def count_violations(rule: str) -> Column:
            return _size(F.filter(labelled_lines, lambda entry: entry["rule"] == rule))

        n_dup_lines = _size(lines) - _size(labelled_lines)
        fields = {rule: count_violations(rule) for rule in RULES}
        fields["boilerplate"] += n_dup_lines
        valid_lines = F.filter(labelled_lines, lambda entry: entry["rule"].isNull())
        clean_text = array_join(valid_lines["line"], "\n")
        return struct(
            *aliased({**fields, "n_dup_lines": n_dup_lines, "clean_text": clean_text})
        )

    distinct_keys = array_distinct(transform(lines, build_dedup_key))
    return let(transform(distinct_keys, label_line), summarise)


def _word_stats(words: Column) -> Column:
    return struct(
        _size(words).alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, so the cost is O(n log n) in the number of words.
    """

    def build_ngram(_word: Column, start: Column) -> Column:
        text = concat_ws(" ", *(words[start + offset] for offset in range(_WINDOW)))
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(ngrams, index - 1)
            next_ngram = get(ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + (_WINDOW - 1))
        )
        return _size(array_distinct(flatten(positions)))

    start_words = F.slice(words, 1, greatest(size(words) - (_WINDOW - 1), lit(0)))
    return let(sort_array(transform(start_words, build_ngram)), count_covered_words)
