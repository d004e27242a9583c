"""Find the frequent values of a column without shuffling all the rare ones.

Each task builds a Misra-Gries summary of its partition. These merge into a global summary with the
same error bound (Agarwal et al., "Mergeable summaries", PODS 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

_BROADCAST_CANDIDATES = 100_000


def heavy_hitters(df: DataFrame, column: str, at_least: float, total: int) -> DataFrame:
    """Return each value found in ``at_least`` of the ``total`` rows, with its exact ``count``.

    The summaries undercount any value by at most ``at_least / 2``, so the number of candidates
    never exceeds the summary capacity. A second pass counts only those candidates.
    """
    capacity = ceil(2 * total / at_least)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            grouped = pa.Table.from_batches([*summary, batch]).group_by(
                column, use_threads=False
            )
            aggregated = grouped.aggregate([("count", "sum")])
            counts = aggregated["count_sum"].to_numpy()
            if len(counts) > capacity:
                counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
            counters = pa.table(
                [aggregated[column], counts], schema=batch.schema
            ).filter(counts > 0)
            summary = counters.to_batches()
        yield from summary

    unit_counts = df.select(column, lit(1).cast("long").alias("count"))
    estimates = (
        unit_counts.mapInArrow(summarize_partition, unit_counts.schema)
        .groupBy(column)
        .agg(F.sum("count").alias("seen"))
    )
    candidates = estimates.filter(col("seen") >= at_least / 2).select(column)
    if capacity <= _BROADCAST_CANDIDATES:
        candidates = broadcast(candidates)
    counts = df.join(candidates, column, "left_semi").groupBy(column).count()
    return counts.filter(col("count") >= at_least)
