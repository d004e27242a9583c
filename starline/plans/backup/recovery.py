"""Undo cascading deletes from a backup, preserving other edits that a full restore would revert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starline.operators.star import with_names
from starline.schema import DEPARTMENT_KEY, DEPARTMENTS, HIRES, JOBS
from starline.sources.avro import read_landed_backup
from starline.sources.tables import Tables, open_tables, working_copy
from starline.sources.warehouse import Warehouse


def recover_departments(warehouse: Warehouse, backup: Tables) -> DataFrame:
    """Restore deleted departments and their hires from decoded backup tables.

    Existing rows are never modified. A department is skipped if its id or name is in use. A hire is
    skipped if its id is in use, its job no longer exists or its timestamp could not be parsed.
    Returns the recovered hires.
    """
    transaction = warehouse.begin()
    departments = backup[DEPARTMENTS.name]
    for column in DEPARTMENTS.columns:
        departments = departments.join(
            transaction[DEPARTMENTS.name], column, "left_anti"
        )
    hires = (
        backup[HIRES.name]
        .join(
            departments.select(col("id").alias("department_id")),
            "department_id",
            "left_semi",
        )
        .join(
            transaction[JOBS.name].select(col("id").alias("job_id")),
            "job_id",
            "left_semi",
        )
        .join(transaction[HIRES.name], "id", "left_anti")
        .dropna(subset="hire_datetime")
    )
    recovered = transaction.append_all(
        {DEPARTMENTS.name: departments, HIRES.name: hires}
    )
    transaction.commit()
    return with_names(recovered[HIRES.name], recovered, [DEPARTMENT_KEY]).select(
        "id", "name", "hire_datetime", "department_id", "department", "job_id"
    )


def recover_deleted_departments(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Restore deleted departments and their hires from the landed backup into a working copy."""
    tables = open_tables(spark, location)
    backup = {
        spec.name: read_landed_backup(tables, spec) for spec in (DEPARTMENTS, HIRES)
    }
    return recover_departments(working_copy(spark, tables, target), backup)
