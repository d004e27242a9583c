"""Column expressions over texts. A *word* is a run of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    transform,
)

# In Java, \s is exactly the space and U+0009 to U+000D, where Python's bytes.split() also cuts.
_WORD = r"\S+"


def text_or_empty(column: str = "text") -> Column:
    """A text column with null read as empty."""
    return coalesce(col(column), lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """The same as bytes, which Python receives without decoding them."""
    return text_or_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(_WORD)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its ``count``-th word, with its white space as it is."""
    return array_join(F.slice(split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if it is used inside an array loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a costly struct as columns, replacing any columns of the same names.

    Filters are not pushed through a generator, so none of them computes the struct again.
    """
    fields = inline(array(struct))
    added = {name.lower() for name in rows.select(fields).columns}
    others = [
        name.replace("`", "``") for name in rows.columns if name.lower() not in added
    ]
    return rows.select(*(f"`{name}`" for name in others), fields)
