"""Typed JSON access using variants, which distinguish ``7``, ``"7"``, null and missing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    rint,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, sentinel]``, placing the value of ``text`` at path ``$[0]``.

    Spark's parser stops after the first value and would accept ``{"a": 1} junk``. Inside an array,
    trailing content is an error, and the sentinel (a hash of the text) detects input that closes
    the array early or contains multiple values. Validate the result with ``is_single_value``.
    """
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))


def is_single_value(parsed: Column, text: Column) -> Column:
    """Check whether ``text`` was exactly one JSON value. Treat a null result as false."""
    return try_variant_get(parsed, "$[1]", "long") == xxhash64(text)


def has_value(value: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_whole_number(value: Column) -> Column:
    """Cast an integral JSON number (``7``, ``7.0``, ``7e0``) to a long if it fits, else null."""
    data_type = schema_of_variant(value)
    as_long = value.try_cast("long")
    as_double = value.try_cast("double")
    return (
        when(data_type == "BIGINT", as_long)
        .when(data_type.startswith("DECIMAL") & data_type.endswith(",0)"), as_long)
        .when(
            (data_type == "DOUBLE")
            & (as_double == rint(as_double))
            & (as_double < 2.0**63),
            as_long,
        )
    )
