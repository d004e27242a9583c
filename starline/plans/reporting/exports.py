"""Export the two standard reports as JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, struct, to_json

from starline.operators.numbering import number_rows
from starline.operators.projection import union_all
from starline.plans.reporting.quarters import quarter_report
from starline.plans.reporting.rankings import above_average_report
from starline.schema import REPORT_YEAR
from starline.session import map_concurrently
from starline.sources.files import Folder
from starline.sources.scratch import Scratch, new_location
from starline.sources.tables import open_tables


def export_json_lines(
    report: DataFrame,
    order_by: Sequence[str | Column],
    folder: Folder,
    name: str,
    scratch: Scratch,
) -> DataFrame:
    """Write one JSON object per row under ``name``; file name order preserves the sort order.

    Returns the written lines as ``line_no`` and ``json_text``.
    """
    json_text = to_json(struct(*report.columns)).alias("json_text")
    lines = number_rows(report, order_by, "line_no", 1, scratch).select(
        "line_no", json_text
    )
    folder.publish(name, lines.orderBy("line_no").select("json_text").write.text)
    return lines


def report_json_export(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Export each standard report to ``<target>/<report>`` and return the written lines."""
    tables = open_tables(spark, location)
    scratch = Scratch(spark)
    folder = Folder(spark, target or new_location(spark, "reports"))
    above_avg_df = above_average_report(tables, year).select(
        "id", "department", "hired"
    )
    reports = {
        "hires_by_quarter": (quarter_report(tables, year), ["department", "job"]),
        "departments_above_average": (above_avg_df, [desc("hired"), "id"]),
    }

    def export_report(name: str) -> DataFrame:
        lines = export_json_lines(*reports[name], folder, name, scratch)
        return lines.select(lit(name).alias("report"), "*")

    return union_all(map_concurrently(spark, reports, export_report).values())
