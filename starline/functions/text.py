"""Column expressions for validating and normalising names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    pandas_udf,
    regexp_replace,
    rtrim,
    substring,
    trim,
)

from starline.schema import MAX_NAME_LENGTH


def stored_length(name: Column) -> Column:
    """Return the length checked against the limit. Trailing spaces can be safely truncated."""
    return length(rtrim(name))


def too_long(name: Column) -> Column:
    return stored_length(name) > MAX_NAME_LENGTH


def as_stored(name: Column) -> Column:
    """Truncate a name to the maximum column length."""
    return substring(name, 1, MAX_NAME_LENGTH)


def plain_name(name: Column) -> Column:
    """Normalise a name's Unicode form, case and spacing."""

    # Spark has no built-in Unicode normalisation.
    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return regexp_replace(trim(to_nfc_lowercase(name)), " +", " ")
