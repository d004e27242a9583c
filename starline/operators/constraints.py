"""Check ``TableSpec`` constraints with joins and filters, since Parquet does not enforce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from starline.functions.rules import any_null, any_of, first_label
from starline.functions.text import too_long
from starline.schema import TableSpec
from starline.sources.tables import Tables


def flag_missing_parents(df: DataFrame, spec: TableSpec, tables: Tables) -> DataFrame:
    """Add a missing-parent flag per foreign key, such as ``no_job``. Null keys are flagged too.

    No broadcast hint is needed: Spark broadcasts parent tables below its size threshold, and
    otherwise uses a shuffle join with adaptive skew handling.
    """
    for foreign_key in spec.foreign_keys:
        parent_ids = tables[foreign_key.parent.name].select(
            col("id").alias("parent_id")
        )
        df = (
            df.join(parent_ids, col(foreign_key.column) == col("parent_id"), "left")
            .withColumn(foreign_key.missing_flag, isnull("parent_id"))
            .drop("parent_id")
        )
    return df


def has_missing_parent(spec: TableSpec) -> Column:
    """Return whether any flag added by ``flag_missing_parents`` is set."""
    return any_of(col(foreign_key.missing_flag) for foreign_key in spec.foreign_keys)


def find_orphans(df: DataFrame, spec: TableSpec, tables: Tables) -> DataFrame:
    """Return each orphaned row once, with flags showing which foreign keys it violates."""
    return flag_missing_parents(df, spec, tables).filter(has_missing_parent(spec))


def with_rejection_reason(df: DataFrame, spec: TableSpec, tables: Tables) -> DataFrame:
    """Add ``reason``: the first row-level constraint violated, or null if the row is valid."""
    reason = first_label(
        {
            "missing_value": any_null(spec.columns),
            "unknown_reference": has_missing_parent(spec),
            "too_long": too_long(col(spec.name_column)),
        }
    )
    return flag_missing_parents(df, spec, tables).select(
        *df.columns, reason.alias("reason")
    )
