"""Parquet partitioning and clustering, in place of database indexes on time, department and job.

Every warehouse partitions its hires by UTC year, and each file covers a narrow range of departments
and jobs. Time filters prune partitions, while department and job filters skip files and pages using
their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starline.functions.calendar import hired_between
from starline.operators.projection import union_all
from starline.plans.maintenance.upserts import merge_staged
from starline.schema import HIRE_YEAR, HIRES, STAGED_HIRES, TABLE_NAMES
from starline.sources.tables import (
    Tables,
    copy_tables,
    open_tables,
    stored_rows,
    working_copy,
)
from starline.sources.warehouse import Snapshot, Warehouse

# Half-open interval [start, end) of ISO timestamps, in UTC by default.
Period = tuple[str, str]


def rewrite_tables(tables: Tables, warehouse: Warehouse) -> Snapshot:
    """Rewrite all three tables. Passing a warehouse's own snapshot compacts it."""
    draft = warehouse.begin()
    copy_tables(tables, draft, TABLE_NAMES)
    return draft.commit()


def table_layout(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write the tables to a warehouse and summarize its hires by year and department."""
    return (
        rewrite_tables(open_tables(spark, location), Warehouse(spark, target))
        .with_provenance(HIRES.name)
        .groupBy(HIRE_YEAR, "department_id")
        .agg(
            count("*").alias("hires"),
            count_distinct("job_id").alias("jobs"),
            F.min("hire_datetime").alias("first_hire"),
            F.max("hire_datetime").alias("last_hire"),
        )
    )


def find_hires(
    tables: Tables,
    department_id: int | None = None,
    job_id: int | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return the hires that match all of the given filters."""
    hires = stored_rows(tables, HIRES.name)
    for column, value in (("department_id", department_id), ("job_id", job_id)):
        if value is not None:
            hires = hires.filter(col(column) == value)
    if period:
        hires = hired_between(
            hires, *(lit(bound).cast("timestamp") for bound in period)
        )
    return hires.select(*HIRES.columns)


def lookup_hires(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    department_id: int = 7,
    job_id: int = 641,
    period: Period = ("2020-10-01", "2021-04-01"),
) -> DataFrame:
    """Merge the staged hires into a copy of the tables, then run three independent lookups.

    ``lookup`` is ``department``, ``job`` or ``period``; a hire appears once per matching lookup.
    """
    tables = open_tables(spark, location)
    merged = merge_staged(working_copy(spark, tables, target), tables[STAGED_HIRES])
    results = {
        "department": find_hires(merged, department_id=department_id),
        "job": find_hires(merged, job_id=job_id),
        "period": find_hires(merged, period=period),
    }
    return union_all(
        df.select(lit(name).alias("lookup"), "*") for name, df in results.items()
    )
