"""Bootstrap confidence intervals for per-group sums."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)


def bootstrap_sum_intervals(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Sum ``count_col`` per group, with a percentile interval from ``ci_low`` to ``ci_high``.

    Resampling with replacement is a multinomial draw over the group's histogram, so only the
    histogram is collected. It stays small: counts summing to ``n`` have fewer than ``sqrt(2n) + 1``
    distinct values. Each group's RNG is seeded from its keys, so the result is independent of
    partitioning.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @pandas_udf("array<double>")
    def interval_udf(
        values: pd.Series, weights: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        def compute_bounds(value, weight, group_seed):
            rng = np.random.default_rng(group_seed)
            draws = rng.multinomial(
                weight.sum(), weight / weight.sum(), size=n_resamples
            )
            return np.quantile(draws @ value, quantiles)

        return pd.Series(
            list(map(compute_bounds, values, weights, seeds)), dtype=object
        )

    bins = df.groupBy(*keys, col(count_col).alias("value")).agg(
        count("*").alias("weight")
    )
    histograms = bins.groupBy(*keys).agg(
        F.sum(col("value") * col("weight")).alias(count_col),
        sort_array(collect_list(struct("value", "weight"))).alias("bins"),
    )
    group_seed = shiftrightunsigned(xxhash64(lit(seed), *keys), 1)
    intervals = histograms.withColumn(
        "ends", interval_udf("bins.value", "bins.weight", group_seed)
    )
    return intervals.select(
        *keys,
        count_col,
        col("ends")[0].alias("ci_low"),
        col("ends")[1].alias("ci_high"),
    )
