"""Datasets for the two standard charts, ready for any plotting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, concat, desc, lit

from starline.functions.calendar import QUARTERS, quarter_sums
from starline.operators.bootstrap import bootstrap_sum_intervals
from starline.plans.reporting.quarters import quarter_report
from starline.plans.reporting.rankings import above_average_report, mean_hires
from starline.schema import REPORT_YEAR
from starline.sources.tables import open_tables


def to_long_format(report: DataFrame) -> DataFrame:
    """Unpivot columns ``q1`` to ``q4`` into four rows of ``quarter`` and ``hires``."""
    id_columns = [column for column in report.columns if column not in QUARTERS]
    return report.unpivot(id_columns, list(QUARTERS), "quarter", "hires")


def unpivot_quarters(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the quarterly report in long format, including quarters with zero hires."""
    return to_long_format(quarter_report(open_tables(spark, location), year))


def quarter_chart_data(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Sum hires per quarter and department across all jobs, for the quarterly bar chart."""
    report = quarter_report(open_tables(spark, location), year)
    chart_df = to_long_format(report.groupBy("department").agg(*quarter_sums()))
    return chart_df.select("quarter", "department", "hires")


def quarter_chart_intervals(
    spark: SparkSession, location: str, year: int = REPORT_YEAR, seed: int = 0
) -> DataFrame:
    """Compute quarterly chart error bars as 95% bootstrap intervals over each department's jobs."""
    counts = unpivot_quarters(spark, location, year)
    return bootstrap_sum_intervals(
        counts, ["quarter", "department"], "hires", seed=seed
    )


def above_average_chart_data(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the bar values, mean line and label for the above-average departments chart."""
    # Decimal division keeps ties such as 2.125 exact, so half-even rounding applies correctly.
    exact_mean = col("total").cast("decimal(19,0)") / col("members")
    label = concat(lit("Avg Hires: "), bround(exact_mean, 2).cast("string"))
    return (
        above_average_report(open_tables(spark, location), year)
        .select("department", "hired", mean_hires(), label.alias("label"))
        .orderBy(desc("hired"), "department")
    )
