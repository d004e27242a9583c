"""Predict departments for staged hires so that missing or invalid values can be imputed.

The model is naive Bayes: a department's hire count for the job, multiplied by its share of hires
in the month. It is a lookup table with at most 13 rows per job, so inference is a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from starline.operators.constraints import flag_missing_parents
from starline.operators.star import parent_names, with_names
from starline.plans.reporting.quarters import GROUP_KEYS
from starline.schema import DEPARTMENT_KEY, HIRES, JOB_KEY, STAGED_HIRES
from starline.sources.scratch import Scratch
from starline.sources.tables import Tables, open_tables

# Additive smoothing pseudocount per department, distributed evenly across the 12 months.
MONTH_PRIOR_HIRES = 48
_UNKNOWN_MONTH = 0


def suggest_department(spark: SparkSession, location: str) -> DataFrame:
    """Return the most likely department and its confidence for each staged hire with a valid job.

    The only features are the job and hire month. Jobs with no hiring history fall back to the
    largest department. ``needs_repair`` flags rows whose department is null or does not exist.
    """
    tables = open_tables(spark, location)
    scratch = Scratch(spark)
    month = coalesce(F.month("hire_datetime"), lit(_UNKNOWN_MONTH))
    raw_counts = tables[HIRES.name].groupBy(*GROUP_KEYS, month.alias("month")).count()
    counts = scratch.keep(
        with_names(raw_counts, tables, [DEPARTMENT_KEY]).drop("department")
    )
    model_df = scratch.keep(_best_by_job_and_month(counts))

    prediction = coalesce("best", _largest_department(counts, tables).scalar())
    staged_df = flag_missing_parents(tables[STAGED_HIRES], HIRES, tables)
    return (
        staged_df.filter(~col(JOB_KEY.missing_flag))
        .withColumn("month", month)
        .join(model_df, ["job_id", "month"], "left")
        .withColumns(
            {"needs_repair": col(DEPARTMENT_KEY.missing_flag), "best": prediction}
        )
        .select(
            "row_no",
            "department_id",
            "needs_repair",
            "best.suggested_id",
            "best.confidence",
        )
    )


def _best_by_job_and_month(counts: DataFrame) -> DataFrame:
    monthly_counts = counts.groupBy("department_id", "month").agg(
        F.sum("count").alias("in_month")
    )
    candidates = (
        counts.groupBy(*GROUP_KEYS)
        .agg(F.sum("count").alias("hires"))
        .withColumn("in_year", F.sum("hires").over(Window.partitionBy("department_id")))
        .withColumn("month", explode(sequence(lit(_UNKNOWN_MONTH), lit(12))))
        .join(monthly_counts, ["department_id", "month"], "left")
        .fillna(0, "in_month")
    )
    p_month = (col("in_month") + MONTH_PRIOR_HIRES / 12) / (
        col("in_year") + MONTH_PRIOR_HIRES
    )
    likelihood = when(col("month") == _UNKNOWN_MONTH, 1.0).otherwise(p_month)
    # Decimal sums are exact, so the confidence does not depend on row order.
    scored_df = candidates.withColumn(
        "score", (col("hires") * likelihood).cast("decimal(28,9)")
    )
    return scored_df.groupBy("job_id", "month").agg(_best_department())


def _largest_department(counts: DataFrame, tables: Tables) -> DataFrame:
    totals = counts.groupBy("department_id").agg(F.sum("count").alias("hires"))
    departments = parent_names(tables, DEPARTMENT_KEY).join(
        totals, "department_id", "left"
    )
    smoothed = coalesce("hires", lit(0)) + 1
    return departments.withColumns({"hires": smoothed, "score": smoothed}).agg(
        _best_department()
    )


def _best_department() -> Column:
    """Build an aggregate expression for the highest-scoring department and its confidence.

    Ties are broken by the smallest id. Confidence is the department's share of the total score,
    multiplied by ``n / (n + 1)`` for its ``n`` hires to penalize small samples.
    """
    sort_key = struct(-col("score"), "department_id")
    score_share = F.max("score").cast("double") / F.sum("score").cast("double")
    sample_size = min_by("hires", sort_key)
    return struct(
        min_by("department_id", sort_key).alias("suggested_id"),
        (score_share * sample_size / (sample_size + 1)).alias("confidence"),
    ).alias("best")
