"""Validate staged hires against the target table's constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
)

from starline.functions.text import stored_length, too_long
from starline.operators.constraints import find_orphans
from starline.operators.projection import explode_findings, union_all
from starline.schema import HIRES, STAGED_HIRES
from starline.sources.tables import open_tables


def check_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per not-null or name length violation in the staged hires."""

    def build_details(column: str, violation: str, length: Column) -> dict[str, Column]:
        return {
            "column_name": lit(column),
            "violation": lit(violation),
            "name_length": length,
        }

    name = col("name")
    null_length = lit(None).cast("int")
    checks = [
        (isnull(c), build_details(c, "null_value", null_length)) for c in HIRES.columns
    ]
    checks.append(
        (too_long(name), build_details("name", "too_long", stored_length(name)))
    )
    staged_df = open_tables(spark, location)[STAGED_HIRES]
    violations = explode_findings(staged_df, ["row_no", "batch_id"], checks)
    return violations.select(
        "row_no", "column_name", "batch_id", "violation", "name_length"
    )


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Find staged ids that are duplicated or already exist in the target table.

    ``versions`` counts the distinct records for the id, including the stored one: 1 means exact
    duplicates, and more means a conflict.
    """
    tables = open_tables(spark, location)
    staged_df = tables[STAGED_HIRES].filter(isnotnull("id"))
    existing_df = tables[HIRES.name].join(
        staged_df.select("id").distinct(), "id", "left_semi"
    )
    id_stats = (
        union_all([staged_df, existing_df])
        .groupBy("id")
        .agg(
            count("row_no").alias("staged_rows"),
            count_distinct("batch_id").alias("batches"),
            F.min("row_no").alias("first_row_no"),
            bool_or(isnull("row_no")).alias("is_stored"),
            count_distinct(struct(*HIRES.value_columns)).alias("versions"),
        )
    )
    return id_stats.filter((col("staged_rows") > 1) | col("is_stored"))


def fk_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Find staged hires with a null or unknown department or job, and flag the invalid keys."""
    tables = open_tables(spark, location)
    staged_df = tables[STAGED_HIRES].select("row_no", "id", "department_id", "job_id")
    return find_orphans(staged_df, HIRES, tables)
