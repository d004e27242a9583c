"""Gap detection for integer columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, shiftrightunsigned

from starline.operators.projection import union_all

_BLOCK_BITS = 16
_SIGN_BIT = -(2**63)


def missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the gaps in a unique integer column as ``gap_start``, ``gap_end`` and ``missing``.

    Adjacent values are compared within blocks of 65,536. Each block is then aggregated to its
    min and max and compared within its parent block, for four levels in total. Regardless of
    skew, no window partition exceeds 65,536 rows, and missing values are never enumerated.
    """
    value = col(column)
    # Flip the sign bit so that unsigned block order matches signed value order.
    ranges = df.select(
        value.alias("low"),
        value.alias("high"),
        value.bitwiseXOR(_SIGN_BIT).alias("block"),
    )
    prev_high = lag("high").over(Window.partitionBy("block").orderBy("low"))
    levels = []
    for _ in range(64 // _BLOCK_BITS):
        ranges = ranges.withColumn("block", shiftrightunsigned("block", _BLOCK_BITS))
        levels.append(ranges.select(prev_high.alias("below"), "low"))
        ranges = ranges.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    start, stop = col("below") + 1, col("low")
    gaps = union_all(levels).filter(start < stop)
    return gaps.select(
        start.alias("gap_start"),
        (stop - 1).alias("gap_end"),
        (stop - start).alias("missing"),
    )
