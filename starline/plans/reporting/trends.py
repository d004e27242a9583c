"""Hiring trends. Windows run over daily or monthly department aggregates, never raw hires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    dayofweek,
    explode,
    lag,
    lit,
    make_date,
    sequence,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
)

from starline.functions.calendar import hired_between, year_start
from starline.operators.star import parent_names
from starline.schema import DEPARTMENT_KEY, HIRES, REPORT_YEAR
from starline.sources.tables import open_tables, stored_rows


def monthly_hiring_trend(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly hires per department with YTD total, 3-month moving average and YoY growth.

    Months with no hires are filled with 0, and the moving average extends into the prior year.
    ``growth`` is null when the same month of the prior year had no hires.
    """
    tables = open_tables(spark, location)
    counts = (
        hired_between(
            stored_rows(tables, HIRES.name), year_start(year - 1), year_start(year + 1)
        )
        .groupBy("department_id", trunc("hire_datetime", "month").alias("month_start"))
        .agg(count("*").alias("hires"))
    )
    start_date = make_date(lit(year), lit(1), lit(1))
    date_spine = (
        parent_names(tables, DEPARTMENT_KEY)
        .withColumn("offset", explode(sequence(lit(-12), lit(11))))
        .select("department_id", add_months(start_date, "offset").alias("month_start"))
    )
    series_df = date_spine.join(
        counts, ["department_id", "month_start"], "left"
    ).fillna(0, "hires")

    dept_window = Window.partitionBy("department_id").orderBy("month_start")
    hires = col("hires")
    in_year = col("month_start") >= start_date
    prior_year_hires = lag(hires, 12).over(dept_window)
    trend_df = series_df.withColumns(
        {
            "year_to_date": F.sum(when(in_year, hires)).over(dept_window),
            "mean_3_months": avg(hires).over(dept_window.rowsBetween(-2, 0)),
            "hires_year_before": prior_year_hires,
            "growth": try_divide(hires - prior_year_hires, prior_year_hires),
        }
    )
    return trend_df.filter(in_year)


def hiring_spike_days(
    spark: SparkSession,
    location: str,
    weeks: int = 8,
    factor: float = 5,
    min_hires: int = 3,
) -> DataFrame:
    """Find days on which a department's hire count exceeds ``factor`` times its baseline.

    ``baseline`` is the mean for the same weekday over the preceding ``weeks``, counting days with
    no hires as 0. A spike suggests bulk hiring or a faulty data load.
    """
    hire_date = to_date("hire_datetime").alias("hire_date")
    hires = open_tables(spark, location)[HIRES.name]
    daily_counts = hires.groupBy("department_id", hire_date).agg(
        count("*").alias("hires")
    )
    lookback_window = (
        Window.partitionBy("department_id", dayofweek("hire_date"))
        .orderBy(unix_date("hire_date"))
        .rangeBetween(-7 * weeks, -7)
    )
    baseline = coalesce(F.sum("hires").over(lookback_window), lit(0)) / weeks
    return daily_counts.withColumn("baseline", baseline).filter(
        (col("hires") >= min_hires) & (col("hires") > factor * col("baseline"))
    )
