"""Column expressions for parsing and formatting CSV cells.

Spark's CSV reader sends rows with too few or too many fields to the same corrupt-record column and
supports only one null marker. Loads must distinguish these cases, so we use string functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

# Null markers used in spreadsheet and DataFrame exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = rf',("{_QUOTED_CONTENT}[^,]*+|[^,]*+)'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
_WHOLE_NUMBER = r"\A *+[+-]?\d++(?:\.0++)? *+\z"


def split_cells(line: Column) -> Column:
    """Split a line on unquoted commas, preserving the quotes in each cell."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA))
    return when(line.contains('"'), cells).otherwise(split(line, ","))


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def quote(text: Column) -> Column:
    """Quote and escape a value if it contains a comma, a quote or a line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell. An unclosed quote extends to the end of the line."""
    content = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, _QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(content, suffix)).otherwise(cell)


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    return when(~text.isin(*markers), text)


def whole_number(text: Column) -> Column:
    """Parse values like ``7``, ``+7``, `` 7 `` or ``7.0`` as a long; return null otherwise."""
    return when(
        text.rlike(_WHOLE_NUMBER), substring_index(text, ".", 1).try_cast("long")
    )
