"""Skew-resistant operators that attach group aggregates to rows.

A window over the key would send each group to a single task, and a hot key may hold a large share
of all rows. Instead, groups are aggregated map-side and joined back on the key plus a salt. Each
group tracks its rows' salts in a bitmask, so a two-row group needs at most two copies of its
aggregates while a hot group is spread over all salts (and AQE splits any remaining skew).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from starline.operators.projection import aliased
from starline.sources.scratch import Scratch

SALTS = 64
# Salting expands materialized groups beyond their file size, so only let Spark broadcast them if
# they represent at most this many rows.
_BROADCAST_ROWS = 100_000


def _salt(salt_column: str) -> Column:
    return pmod(xxhash64(salt_column), lit(SALTS)).cast("int")


def salts_in_group(salt_column: str) -> Column:
    """Aggregate the salt bitmask for ``salted_join``. ``salt_column`` must vary in a hot group."""
    bit = call_function("shiftleft", lit(1).cast("long"), _salt(salt_column))
    return bit_or(bit).alias(f"{salt_column}_salts")


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to groups that were aggregated from them with ``salts_in_group``."""
    mask_column = f"{salt_column}_salts"
    salted_groups = (
        groups.withColumn("salt", explode(sequence(lit(0), lit(SALTS - 1))))
        .filter(bit_get(mask_column, "salt") == 1)
        .drop(mask_column)
    )
    return (
        df.withColumn("salt", _salt(salt_column))
        .join(salted_groups, [*keys, "salt"], how)
        .drop("salt")
    )


def find_duplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    aggregates: Mapping[str, Column] | None = None,
    how: str = "inner",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return rows with duplicate non-null ``keys``, adding ``copies`` and the ``aggregates``.

    With ``how="left"``, all other rows are kept with nulls in the added columns. With ``scratch``,
    the duplicate keys are computed eagerly and materialized there. This avoids shuffling ``df``
    if there are few duplicate keys, and avoids rescanning it if there are none.
    """
    groups = (
        df.groupBy(*keys)
        .agg(
            count("*").alias("copies"),
            *aliased(aggregates or {}),
            salts_in_group(salt_column),
        )
        .filter(col("copies") > 1)
    )
    if scratch is not None:
        groups, duplicate_count = scratch.keep_measured(
            groups, zeroifnull(F.sum("copies"))
        )
        groups = groups.hint("merge") if duplicate_count > _BROADCAST_ROWS else groups
    return salted_join(df, groups, keys, salt_column, how)


def above_mean(
    counts: DataFrame, count_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose ``count_column`` is strictly above the mean, overall or per ``group_by``.

    ``counts`` is an aggregate with one row per dimension member. The mean is added as the exact
    fraction ``total / members``. The overall mean is a scalar subquery that reuses the shuffle of
    ``counts``, so the source data is scanned once.
    """
    aggregates = {"total": F.sum(count_column), "members": count(count_column)}
    if group_by:
        window = Window.partitionBy(*group_by)
        with_totals = counts.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    else:
        overall = counts.agg(struct(*aliased(aggregates))).scalar()
        with_totals = counts.withColumn("overall", overall).select(
            *counts.columns, "overall.*"
        )
    return with_totals.filter(col(count_column) > expr("total div members"))
