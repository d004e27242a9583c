"""Deduplicate client retries of the same body into a single request.

A *burst* is a session of requests with the same body, each at most ten minutes after the previous
one. Spark's session windows would need a watermark, which drops late requests, and would send a
frequent body to a single task, causing skew. Bursts are therefore stored in a table partitioned by
end date, and a micro-batch is merged only into recent partitions that contain one of its bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sha2,
    timestamp_seconds,
    to_date,
    unhex,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from starline.functions.calendar import time_slot
from starline.operators.intervals import assign_session_ids
from starline.operators.merge import filter_unprocessed
from starline.operators.projection import union_all
from starline.schema import INPUT_SCHEMAS, REQUESTS
from starline.sources.tables import open_tables
from starline.sources.warehouse import Warehouse, collect_folders
from starline.streaming.feed import Feed
from starline.streaming.replay import INCREMENTS, replay, split_unordered

BURSTS = "request_bursts"
SENDS = "request_sends"
MAX_GAP_SECONDS = 600

_DAY = "last_day"


def deduplicate_retries(
    warehouse: Warehouse, requests: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> None:
    """Merge requests into the bursts table. A late request may combine two existing bursts.

    Each burst is stored with its lowest request id and its body. Every ``request_id`` is logged in
    the same commit and counted once. Requests with a null body are dropped.
    """
    draft = warehouse.begin()
    requests = requests.dropna(subset="body")
    digest = unhex(sha2("body", 256)).alias("digest")
    incoming = requests.select("request_id", "received_at", digest).distinct()
    attempts = draft.append(
        SENDS, filter_unprocessed(incoming, draft.get(SENDS), "request_id")
    )
    time_bucket = time_slot(col("received_at"), max_gap_seconds).alias("slot")
    new_intervals = attempts.groupBy("digest", time_bucket).agg(
        F.min("request_id").alias("request_id"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        count("*").alias("attempts"),
    )

    def merge_bursts(*existing_dfs: DataFrame) -> DataFrame:
        bursts = _merge_spans(
            union_all([new_intervals, *existing_dfs]), max_gap_seconds
        )
        bodies = union_all([requests, *existing_dfs]).select("request_id", "body")
        bursts_with_day = bursts.withColumn(_DAY, to_date("last_received"))
        bursts_with_body = bursts_with_day.join(
            bodies.dropDuplicates(["request_id"]), "request_id"
        )
        return bursts_with_body.hint("rebalance", _DAY)

    if BURSTS in draft:
        cutoff = attempts.agg(
            F.min(unix_seconds("received_at")) - max_gap_seconds
        ).first()[0]
        is_recent = col(_DAY) >= to_date(timestamp_seconds(lit(cutoff).cast("long")))
        matched = (
            draft.with_folder(BURSTS)
            .filter(is_recent)
            .join(attempts, "digest", "left_semi")
        )
        draft.rewrite(BURSTS, collect_folders(matched), merge_bursts)
    else:
        draft.replace(BURSTS, merge_bursts(), _DAY)
    draft.commit()


def _merge_spans(df: DataFrame, max_gap_seconds: int) -> DataFrame:
    sessions = assign_session_ids(
        df, ["digest"], "first_received", "last_received", max_gap_seconds
    )
    bursts = sessions.groupBy("digest", "run").agg(
        F.min("request_id").alias("request_id"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("attempts").alias("attempts"),
    )
    return bursts.drop("run")


def start_retry_deduplication(
    warehouse: Warehouse, feed: Feed, max_gap_seconds: int = MAX_GAP_SECONDS
) -> StreamingQuery:
    """Update the bursts table as request files arrive, in any order."""

    def process_batch(requests: DataFrame, _batch_id: int) -> None:
        deduplicate_retries(warehouse, requests, max_gap_seconds)

    requests = feed.read(warehouse.spark, INPUT_SCHEMAS[REQUESTS])
    return feed.start(requests.writeStream.foreachBatch(process_batch), "retries")


def stream_drop_retries(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Stream the request log through retry deduplication, and return one row per burst."""
    warehouse = Warehouse(spark, target)
    request_log = open_tables(spark, location)[REQUESTS]
    for feed in replay(
        split_unordered(request_log, "request_id", increments), increments
    ):
        start_retry_deduplication(warehouse, feed).awaitTermination()
    bursts = warehouse.snapshot()[BURSTS]
    return bursts.select("request_id", "first_received", "last_received", "attempts")
