"""Helpers for converting named conditions into labels for logs and reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, isnull, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(isnull(column) for column in columns)


def first_label(rules: Mapping[str, Column]) -> Column:
    """Return the label of the first matching rule, or null if none match."""
    return coalesce(*(when(condition, label) for label, condition in rules.items()))


def all_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching rules, in order."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in rules.items())
    )
