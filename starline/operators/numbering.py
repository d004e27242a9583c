"""Assign consecutive row numbers in a given order without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from starline.schema import MAX_ID
from starline.sources.scratch import Scratch

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
# Temporary columns, prefixed to avoid collisions with the caller's columns.
_SERIES = "numbering_series"
_PLACE = "numbering_place"


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    column: str,
    start: int,
    scratch: Scratch,
) -> DataFrame:
    """Add ``column`` with consecutive numbers from ``start``. ``order_by`` must be a total order.

    Rows are range-partitioned, which keeps partitions balanced for any key distribution.
    """
    partitioned = df.repartitionByRange(*order_by)
    return number_series(
        partitioned, lit("all"), {"all": start}, order_by, column, scratch
    )


def number_series(
    partitioned: DataFrame,
    series: Column,
    start_values: Mapping[str, int],
    order_by: Sequence[str | Column],
    column: str,
    scratch: Scratch,
) -> DataFrame:
    """Number the rows of each ``series`` from its start value; rows with a null series get null.

    The input must be range-partitioned by series and then ``order_by``. Rows are numbered within
    each partition and materialized once, so that every read sees the same partition boundaries.
    Per-partition row counts then determine each partition's offset.
    """
    series_names = sorted(start_values)
    partition_id = shiftright(_PLACE, _ROW_OFFSET_BITS)
    ordered = partitioned.withColumn(_SERIES, series).sortWithinPartitions(
        asc_nulls_last(_SERIES), *order_by
    )
    indexed, (max_partition_id, *series_counts) = scratch.keep_measured(
        ordered.withColumn(_PLACE, monotonically_increasing_id()),
        array(
            F.max(partition_id),
            *(count_if(col(_SERIES) == name) for name in series_names),
        ),
    )
    partition_sizes = (
        dict(indexed.groupBy(partition_id).agg(F.count(_SERIES)).collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max_partition_id or 0)), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id.cast("int")
    ]
    row_index = partition_offset + col(_PLACE).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)

    row_number = lit(None).cast("long")
    for name, count, series_offset in zip(
        series_names, series_counts, accumulate(series_counts, initial=0)
    ):
        if start_values[name] + count - 1 > MAX_ID:
            raise OverflowError(
                f"{count} numbers from {start_values[name]} on do not fit 64 bits"
            )
        if count:
            row_number = when(
                col(_SERIES) == name, row_index - series_offset + start_values[name]
            ).otherwise(row_number)
    return indexed.select(row_number.alias(column), *partitioned.columns)
