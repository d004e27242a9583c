"""The two standard reports, updated incrementally as hires and requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starline.plans.ingest.apply import stage_requests
from starline.plans.reporting.quarters import count_quarters, build_report_rows
from starline.plans.reporting.rankings import above_average, count_hires, mean_hires
from starline.schema import HIRES, INPUT_SCHEMAS, REPORT_YEAR, REQUESTS
from starline.sources.tables import Tables, open_tables, working_copy
from starline.sources.warehouse import Warehouse
from starline.streaming.feed import Feed, sized_state
from starline.streaming.ingest import replay_requests
from starline.streaming.replay import INCREMENTS, replay, split_unordered

QUARTER_REPORT = "quarter_report"
ABOVE_AVERAGE = "departments_above_average"


def start_quarter_report(
    reports: Warehouse, parent_tables: Tables, feed: Feed, year: int = REPORT_YEAR
) -> StreamingQuery:
    """Count incoming hires, and publish the full quarterly report after each micro-batch.

    The state is one row per department and job, so it needs no watermark: late hires are always
    counted, and a future-dated hire does not cause others to be dropped.
    """

    def publish(counts: DataFrame, _batch_id: int) -> None:
        reports.publish(QUARTER_REPORT, build_report_rows(counts, parent_tables))

    counts = count_quarters(feed.read(reports.spark, HIRES.schema), year)
    with sized_state(reports.spark):
        return feed.start(
            counts.writeStream.outputMode("complete").foreachBatch(publish), "report"
        )


def stream_hires_by_quarter(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Stream the stored hires through the quarterly report job, and return the final report."""
    tables = open_tables(spark, location)
    reports = Warehouse(spark, target)
    for feed in replay(
        split_unordered(tables[HIRES.name], "id", increments), increments
    ):
        start_quarter_report(reports, tables, feed, year).awaitTermination()
    return reports.snapshot()[QUARTER_REPORT]


def start_ingest_with_ranking(
    warehouse: Warehouse, feed: Feed, year: int = REPORT_YEAR
) -> StreamingQuery:
    """Apply incoming requests like ``start_ingest``, and update the above-average report.

    Counts per department are stored and updated incrementally, in the same commit as the new hires.
    The report is recomputed for each batch, since a change in the mean can remove any department.
    """
    counts_table = f"department_counts_{year}"

    def process_batch(requests: DataFrame, _batch_id: int) -> None:
        draft = warehouse.begin()
        if draft.last_changed(counts_table) < draft.last_changed(HIRES.name):
            previous_counts = count_hires(
                draft.with_provenance(HIRES.name), year, "department_id"
            )
        else:
            previous_counts = draft[counts_table]
        batch_counts = count_hires(
            stage_requests(draft, requests), year, "department_id"
        )
        combined_counts = previous_counts.unionByName(batch_counts)
        total_counts = combined_counts.groupBy("department_id").agg(
            F.sum("hired").alias("hired")
        )
        report_df = above_average(draft.replace(counts_table, total_counts), draft)
        draft.replace(
            ABOVE_AVERAGE, report_df.select("id", "department", "hired", mean_hires())
        )
        draft.commit()

    requests = feed.read(warehouse.spark, INPUT_SCHEMAS[REQUESTS])
    return feed.start(requests.writeStream.foreachBatch(process_batch), "ingest")


def stream_departments_above_average(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Stream the request log into a copy of the tables, and return the above-average report."""
    tables = open_tables(spark, location)
    warehouse = working_copy(spark, tables, target)
    for feed in replay_requests(tables, increments):
        start_ingest_with_ranking(warehouse, feed, year).awaitTermination()
    return warehouse.snapshot()[ABOVE_AVERAGE]
