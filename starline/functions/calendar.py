"""Helpers for years, quarters and fixed-width time buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from starline.schema import HIRE_YEAR

QUARTERS = ("q1", "q2", "q3", "q4")
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def year_start(year: int, zone: str = "UTC") -> Column:
    return lit(f"{year:04d}-01-01 00:00:00 {zone}").cast("timestamp")


def in_years(
    instant: Column, start_year: int, end_year: int, zone: str = "UTC"
) -> Column:
    """Build an inclusive year filter. Unlike ``year(x)``, a range allows Parquet pushdown."""
    return (instant >= year_start(start_year, zone)) & (
        instant < year_start(end_year + 1, zone)
    )


def with_hire_year(hires_df: DataFrame) -> DataFrame:
    return hires_df.withColumn(HIRE_YEAR, F.year("hire_datetime"))


def hired_between(hires_df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Filter hires to ``[start, end)``, pruning partitions if they are partitioned by year."""
    if HIRE_YEAR in hires_df.columns:
        inclusive_end = timestamp_micros(unix_micros(end) - 1)
        hires_df = hires_df.filter(
            col(HIRE_YEAR).between(F.year(start), F.year(inclusive_end))
        )
    return hires_df.filter(
        (col("hire_datetime") >= start) & (col("hire_datetime") < end)
    )


def local_quarter(instant: Column, zone: str = "UTC") -> Column:
    """Return the quarter (1 to 4) of a timestamp in the given time zone."""
    return F.quarter(instant if zone == "UTC" else from_utc_timestamp(instant, zone))


def year_and_quarter(instant: Column) -> dict[str, Column]:
    return {"hire_year": F.year(instant), "hire_quarter": F.quarter(instant)}


def quarter_counts(quarter: Column) -> list[Column]:
    """Return count aggregates ``q1`` to ``q4``. Unlike a pivot, empty quarters yield 0."""
    return [
        count_if(quarter == number).alias(name)
        for number, name in enumerate(QUARTERS, 1)
    ]


def quarter_sums() -> list[Column]:
    """Return sum aggregates over the existing ``q1`` to ``q4`` columns."""
    return [F.sum(name).alias(name) for name in QUARTERS]


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer floor division; ``floor(a / b)`` can lose precision as a double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_slot(instant: Column, seconds: int) -> Column:
    """Return the time bucket index. Timestamps in one bucket are less than ``seconds`` apart."""
    return floor_div(unix_micros(instant), seconds * MICROS_PER_SECOND)
