"""Hourly health metrics for the insert request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_trunc, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from starline.operators.projection import union_all
from starline.plans.ingest.rules import field_flaw
from starline.schema import INPUT_SCHEMAS, REQUESTS
from starline.sources.requests import pending_requests, split_requests
from starline.sources.scratch import Scratch
from starline.sources.tables import open_tables
from starline.sources.warehouse import Warehouse
from starline.streaming.feed import Feed
from starline.streaming.replay import INCREMENTS, replay, split_unordered

REQUEST_HEALTH = "request_health"
REQUEST_METRICS = "request_figures"

METRIC_COLUMNS = (
    "requests",
    "malformed",
    "unknown_table",
    "records",
    "missing_field",
    "bad_timestamp",
)


def request_figures(requests: DataFrame) -> DataFrame:
    """Compute the metrics of each request, along with the UTC hour in which it was received."""
    rejection_reason = col("refusal")
    field_error = when(isnotnull("pos"), field_flaw())
    hour = date_trunc("hour", "received_at").alias("hour_start")
    return (
        split_requests(requests)
        .groupBy("request_id", hour)
        .agg(
            lit(1).cast("long").alias("requests"),
            count_if(rejection_reason == "malformed").alias("malformed"),
            count_if(rejection_reason == "unknown_table").alias("unknown_table"),
            count("pos").alias("records"),
            count_if(field_error == "missing_field").alias("missing_field"),
            count_if(field_error == "bad_timestamp").alias("bad_timestamp"),
        )
    )


def update_health(reports: Warehouse, requests: DataFrame) -> None:
    """Add unprocessed requests to the hourly metrics table.

    Rows can be duplicated or arrive days late, which a watermark would mishandle. Per-request
    metrics are therefore stored in the same commit and used to deduplicate later batches.
    """
    draft = reports.begin()
    with Scratch(draft.spark) as scratch:
        new_requests = pending_requests(requests, scratch, draft.get(REQUEST_METRICS))
        metric_dfs = [draft.append(REQUEST_METRICS, request_figures(new_requests))]
    if REQUEST_HEALTH in draft:
        metric_dfs.append(draft[REQUEST_HEALTH])
    totals = [F.sum(name).alias(name) for name in METRIC_COLUMNS]
    draft.replace(
        REQUEST_HEALTH, union_all(metric_dfs).groupBy("hour_start").agg(*totals)
    )
    draft.commit()


def start_request_health(reports: Warehouse, feed: Feed) -> StreamingQuery:
    """Update the hourly metrics as request files arrive, correcting past hours for late data."""
    requests = feed.read(reports.spark, INPUT_SCHEMAS[REQUESTS])
    writer = requests.writeStream.foreachBatch(
        lambda batch, _: update_health(reports, batch)
    )
    return feed.start(writer, "health")


def stream_request_health(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Stream the request log through the health monitor, and return the final hourly metrics."""
    reports = Warehouse(spark, target)
    request_log = open_tables(spark, location)[REQUESTS]
    for feed in replay(
        split_unordered(request_log, "request_id", increments), increments
    ):
        start_request_health(reports, feed).awaitTermination()
    return reports.snapshot()[REQUEST_HEALTH]
