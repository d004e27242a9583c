"""Detect data quality issues in stored hires that the table constraints do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, trim

from starline.operators.gaps import missing_ranges
from starline.operators.groups import find_duplicate_rows
from starline.operators.heavy_hitters import heavy_hitters
from starline.operators.near_duplicates import near_duplicate_clusters
from starline.plans.reporting.quarters import GROUP_KEYS
from starline.schema import HIRES
from starline.sources.scratch import Scratch
from starline.sources.tables import open_tables


def duplicate_hires(spark: SparkSession, location: str) -> DataFrame:
    """Find hires that duplicate an original with a smaller id, e.g. after a retried request.

    ``copies`` is the size of the duplicate group. Deleting the returned ids deduplicates the table.
    """
    hires = open_tables(spark, location)[HIRES.name]
    duplicates = find_duplicate_rows(
        hires, HIRES.value_columns, "id", {"original_id": F.min("id")}
    )
    return duplicates.filter(col("id") != col("original_id")).select(
        "id", "original_id", "copies"
    )


def duplicate_hire_clusters(
    spark: SparkSession, location: str, max_hours: int = 24
) -> DataFrame:
    """Cluster near-duplicate hires; ``cluster_id`` is the id of the record to keep.

    Two hires match if they have the same department and job, are at most ``max_hours`` apart, and
    their trimmed, lowercased names differ by at most one character.
    """
    candidates = open_tables(spark, location)[HIRES.name].select(
        "id",
        *GROUP_KEYS,
        lower(trim("name")).alias("text"),
        col("hire_datetime").alias("instant"),
    )
    return near_duplicate_clusters(
        candidates, GROUP_KEYS, max_hours * 3600, Scratch(spark)
    )


def frequent_names(
    spark: SparkSession, location: str, one_in: int = 10_000, at_least: int = 4
) -> DataFrame:
    """Find names that account for at least ``1 / one_in`` of all hires, to detect placeholders.

    Counts are exact, but only candidate names from a heavy-hitters summary are shuffled.
    """
    hires = open_tables(spark, location)[HIRES.name]
    row_count = hires.count()
    frequent_df = heavy_hitters(
        hires, "name", max(row_count / one_in, at_least), row_count
    )
    return frequent_df.toDF("name", "estimated_hires")


def id_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return the missing id ranges between stored hires, to trace rejected and deleted rows."""
    return missing_ranges(open_tables(spark, location)[HIRES.name], "id")
