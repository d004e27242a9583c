"""Hiring rankings: above-average departments and jobs, and top jobs per department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from starline.operators.groups import above_mean
from starline.operators.star import with_names
from starline.plans.reporting.quarters import GROUP_KEYS, hires_in_year
from starline.schema import DEPARTMENT_KEY, HIRES, REPORT_YEAR
from starline.sources.tables import Tables, open_tables, stored_rows


def count_hires(hires: DataFrame, year: int, *keys: str) -> DataFrame:
    """Count the hires in ``year`` per group, as ``hired``."""
    return hires_in_year(hires, year).groupBy(*keys).agg(count("*").alias("hired"))


def mean_hires() -> Column:
    """Return the mean that ``above_mean`` used as its threshold, aliased as ``avg_hires``."""
    return (col("total") / col("members")).alias("avg_hires")


def above_average(counts: DataFrame, tables: Tables) -> DataFrame:
    """Filter per-department counts to stored departments above the mean, keyed by ``id``.

    Departments with no hires are absent from ``counts``, so they do not lower the mean.
    """
    above_avg_df = above_mean(with_names(counts, tables, [DEPARTMENT_KEY]), "hired")
    return above_avg_df.withColumnRenamed("department_id", "id")


def above_average_report(tables: Tables, year: int = REPORT_YEAR) -> DataFrame:
    counts = count_hires(stored_rows(tables, HIRES.name), year, "department_id")
    return above_average(counts, tables)


def departments_above_average(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments with hire counts strictly above the year's mean, in descending order."""
    report = above_average_report(open_tables(spark, location), year)
    return report.select("id", "department", "hired").orderBy(desc("hired"), "id")


def departments_above_average_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Return each year's above-average departments. ``streak`` counts consecutive such years."""
    tables = open_tables(spark, location)
    year = F.year("hire_datetime").alias("hire_year")
    counts = (
        tables[HIRES.name].groupBy(year, "department_id").agg(count("*").alias("hired"))
    )
    above_avg_df = above_mean(
        with_names(counts, tables, [DEPARTMENT_KEY]), "hired", ["hire_year"]
    )
    # Gaps and islands: year minus rank is constant within a run of consecutive years.
    rank = row_number().over(Window.partitionBy("department_id").orderBy("hire_year"))
    streak = row_number().over(
        Window.partitionBy("department_id", "run").orderBy("hire_year")
    )
    return above_avg_df.withColumn("run", col("hire_year") - rank).select(
        "hire_year",
        col("department_id").alias("id"),
        "department",
        "hired",
        mean_hires(),
        streak.alias("streak"),
    )


def _job_counts(tables: Tables, year: int) -> DataFrame:
    return with_names(
        count_hires(stored_rows(tables, HIRES.name), year, *GROUP_KEYS), tables
    )


def jobs_above_department_average(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return jobs whose hire count in ``year`` exceeds the mean per job in their department."""
    counts = _job_counts(open_tables(spark, location), year)
    above_avg_df = above_mean(counts, "hired", ["department_id"])
    return above_avg_df.select(*GROUP_KEYS, "department", "job", "hired", mean_hires())


def top_jobs_per_department(
    spark: SparkSession, location: str, year: int = REPORT_YEAR, top_n: int = 3
) -> DataFrame:
    """Return each department's top jobs and their share of its hires; the lower id breaks ties."""
    dept_window = Window.partitionBy("department_id")
    ranked_df = _job_counts(open_tables(spark, location), year).select(
        "department_id",
        row_number().over(dept_window.orderBy(desc("hired"), "job_id")).alias("place"),
        "department",
        "job_id",
        "job",
        "hired",
        (col("hired") / F.sum("hired").over(dept_window)).alias("share"),
    )
    return ranked_df.filter(col("place") <= top_n)
