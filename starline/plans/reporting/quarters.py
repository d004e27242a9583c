"""Quarterly report of hires per department and job, with one column per quarter.

Hires are aggregated by department id and job id before joining to the dimension tables. This
reduces the fact table map-side before any shuffle, even when departments are skewed. Dimension
names are unique, so no second aggregation is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, collate, grouping_id

from starline.functions.calendar import (
    QUARTERS,
    hired_between,
    local_quarter,
    quarter_counts,
    quarter_sums,
    year_and_quarter,
    year_start,
)
from starline.operators.star import with_names
from starline.schema import HIRES, REPORT_YEAR
from starline.sources.tables import Tables, open_tables, stored_rows

GROUP_KEYS = ("department_id", "job_id")


def hires_in_year(hires: DataFrame, year: int, zone: str = "UTC") -> DataFrame:
    return hired_between(hires, year_start(year, zone), year_start(year + 1, zone))


def count_quarters(hires: DataFrame, year: int, zone: str = "UTC") -> DataFrame:
    """Count hires as ``q1`` to ``q4`` per department id and job id. Supports streaming input."""
    quarter = local_quarter(col("hire_datetime"), zone)
    year_hires = hires_in_year(hires, year, zone).withColumn("quarter", quarter)
    return year_hires.groupBy(*GROUP_KEYS).agg(*quarter_counts(col("quarter")))


def build_report_rows(
    counts: DataFrame, tables: Tables, *extra_columns: str
) -> DataFrame:
    """Join counts to department and job names to produce unsorted report rows."""
    return with_names(counts, tables).select(
        "department", "job", *QUARTERS, *extra_columns
    )


def quarter_report(
    tables: Tables, year: int = REPORT_YEAR, zone: str = "UTC"
) -> DataFrame:
    return build_report_rows(
        count_quarters(stored_rows(tables, HIRES.name), year, zone), tables
    )


def hires_by_quarter(
    spark: SparkSession,
    location: str,
    year: int = REPORT_YEAR,
    collation: str | None = None,
) -> DataFrame:
    """Count a year's hires per department, job and UTC quarter, sorted by department and job.

    Names sort by code point unless a locale ``collation`` such as ``en_USA`` or ``de`` is given.
    """
    sort_keys = ["department", "job"]
    collated_keys = [collate(key, collation) for key in sort_keys if collation]
    return quarter_report(open_tables(spark, location), year).orderBy(
        *collated_keys, *sort_keys
    )


def hires_by_quarter_local_time(
    spark: SparkSession,
    location: str,
    year: int = REPORT_YEAR,
    zone: str = "America/Chicago",
) -> DataFrame:
    """Return the quarterly report in the given time zone, accounting for daylight saving time."""
    return quarter_report(open_tables(spark, location), year, zone).orderBy(
        "department", "job"
    )


def hiring_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Return quarterly hire counts for all years, with subtotals.

    ``depth`` is 3 for a year, department and job, 2 for a year and department, 1 for a year and
    0 for the grand total. Subtotals are rolled up from pre-aggregated counts, not from raw hires.
    """
    tables = open_tables(spark, location)
    hires = tables[HIRES.name].withColumns(year_and_quarter(col("hire_datetime")))
    counts = hires.groupBy("hire_year", *GROUP_KEYS).agg(
        *quarter_counts(col("hire_quarter"))
    )
    levels = ["hire_year", "department", "job"]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    totals = with_names(counts, tables).rollup(*levels).agg(depth, *quarter_sums())
    return totals.select(
        "depth", *levels, *QUARTERS, sum(map(col, QUARTERS)).alias("hires")
    )


def hire_details(spark: SparkSession, location: str) -> DataFrame:
    """Return all hires denormalized with department and job names, UTC year and quarter."""
    tables = open_tables(spark, location)
    return (
        with_names(tables[HIRES.name], tables)
        .select(
            "id",
            "name",
            "hire_datetime",
            "department_id",
            "department",
            "job_id",
            "job",
        )
        .withColumns(year_and_quarter(col("hire_datetime")))
    )
