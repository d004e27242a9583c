"""Approximate aggregations that accept a known error in exchange for a fixed-size shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    quarter,
    to_date,
    unix_micros,
    xxhash64,
)

from starline.functions.calendar import (
    MICROS_PER_SECOND,
    QUARTERS,
    SECONDS_PER_DAY,
    quarter_counts,
)
from starline.operators.star import parent_names
from starline.plans.reporting.charts import to_long_format
from starline.plans.reporting.quarters import hires_in_year
from starline.schema import DEPARTMENT_KEY, HIRES, REPORT_YEAR, REQUESTS
from starline.sources.requests import logged_records
from starline.sources.tables import open_tables, stored_rows

# 2**14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def sampled_quarter_chart(
    spark: SparkSession,
    location: str,
    year: int = REPORT_YEAR,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate the quarterly chart for every stored department from a random sample of hires.

    Sampling uses a hash of the hire id, so it is deterministic regardless of file layout or task
    retries.
    """
    tables = open_tables(spark, location)
    is_sampled = xxhash64(lit(seed), "id") <= 2**64 // one_in - 2**63 - 1
    sample_df = hires_in_year(stored_rows(tables, HIRES.name), year).filter(is_sampled)
    counts = sample_df.groupBy("department_id").agg(
        *quarter_counts(quarter("hire_datetime"))
    )
    chart_df = parent_names(tables, DEPARTMENT_KEY).join(
        counts, "department_id", "left"
    )
    return to_long_format(chart_df.fillna(0, list(QUARTERS))).select(
        "quarter",
        "department",
        col("hires").alias("sampled"),
        (col("hires") * one_in).alias("estimated_hires"),
    )


def approx_distinct_names(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct employee names per department and year; null keys mark total rows.

    Each hire is added to one HyperLogLog sketch, and totals are computed by merging the sketches.
    """
    group_columns = ["department_id", "hire_year"]
    # Hash the name first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("name"), _SKETCH_BITS)
    sketches_df = (
        open_tables(spark, location)[HIRES.name]
        .withColumn("hire_year", F.year("hire_datetime"))
        .groupBy(*group_columns)
        .agg(count("*").alias("hires"), sketch.alias("names"))
    )
    return sketches_df.cube(*group_columns).agg(
        F.sum("hires").alias("hires"),
        hll_sketch_estimate(hll_union_agg("names")).alias("distinct_names"),
    )


def approx_lateness_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 reporting delay in days for each received date.

    This shows how long to wait for late-arriving data before finalizing a quarter. All records with
    a valid timestamp are included, accepted or not. Hires reported early have a negative delay.
    """
    records = logged_records(open_tables(spark, location)[REQUESTS]).dropna(
        subset="hire_datetime"
    )
    delay_micros = unix_micros("received_at") - unix_micros("hire_datetime")
    delay_days = delay_micros / (SECONDS_PER_DAY * MICROS_PER_SECOND)
    levels = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    daily_stats = records.groupBy(to_date("received_at").alias("received_date")).agg(
        count("*").alias("records"),
        percentile_approx(delay_days, list(levels.values()), _RANK_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = [
        col("quantiles")[i].alias(name) for i, name in enumerate(levels)
    ]
    return daily_stats.select("received_date", "records", *quantile_columns)
