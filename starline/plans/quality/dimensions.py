"""Find duplicate or inactive departments and jobs, which distort or are absent from reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from starline.functions.calendar import in_years
from starline.functions.text import plain_name
from starline.operators.groups import find_duplicate_rows
from starline.operators.projection import stack_tables
from starline.operators.star import explode_by_parent
from starline.plans.reporting.quarters import GROUP_KEYS
from starline.schema import DIMENSIONS, HIRES, REPORT_YEAR
from starline.sources.tables import Tables, open_tables

_DIMENSION_KEY = ["table_name", "id"]


def _union_dimensions(tables: Tables) -> DataFrame:
    return stack_tables(lambda spec: tables[spec.name], DIMENSIONS)


def find_duplicate_dimensions(tables: Tables) -> DataFrame:
    """Find departments and jobs with a duplicate ``plain_name``; ``first_id`` is its minimum id."""
    dims_df = _union_dimensions(tables).withColumn(
        "plain_name", plain_name(col("name"))
    )
    return find_duplicate_rows(
        dims_df, ["table_name", "plain_name"], "id", {"first_id": F.min("id")}
    )


def lookalike_dimension_names(spark: SparkSession, location: str) -> DataFrame:
    """Find names that differ only in case, whitespace or Unicode form, and so split report rows.

    ``first_id`` is the smallest id in the duplicate group. ``hires`` is the row's own hire count.
    """
    tables = open_tables(spark, location)
    duplicates = find_duplicate_dimensions(tables)
    counts = tables[HIRES.name].groupBy(*GROUP_KEYS).count()
    usage_df = (
        explode_by_parent(counts)
        .groupBy(*_DIMENSION_KEY)
        .agg(F.sum("count").alias("hires"))
    )
    return (
        duplicates.join(usage_df, _DIMENSION_KEY, "left")
        .fillna(0, "hires")
        .select(*_DIMENSION_KEY, "name", "plain_name", "first_id", "hires")
    )


def idle_dimensions(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments and jobs with no hires in ``year``, and their total for other years."""
    tables = open_tables(spark, location)
    hire_stats = (
        tables[HIRES.name]
        .groupBy(
            *GROUP_KEYS, in_years(col("hire_datetime"), year, year).alias("in_year")
        )
        .agg(count("*").alias("hires"), F.max("hire_datetime").alias("last_hire"))
    )
    usage_df = (
        explode_by_parent(hire_stats)
        .groupBy(*_DIMENSION_KEY)
        .agg(
            bool_or("in_year").alias("is_active"),
            F.sum("hires").alias("other_hires"),
            F.max("last_hire").alias("last_hire"),
        )
    )
    return (
        _union_dimensions(tables)
        .join(usage_df, _DIMENSION_KEY, "left")
        .fillna({"is_active": False, "other_hires": 0})
        .filter(~col("is_active"))
        .drop("is_active")
    )
