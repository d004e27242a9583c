"""Streaming ingestion of insert requests, with online backups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starline.operators.projection import stack_tables
from starline.plans.backup.full import back_up
from starline.plans.ingest.apply import apply_requests, ingested_rows
from starline.schema import INPUT_SCHEMAS, REQUESTS, RESPONSES
from starline.sources.avro import BackupFolder
from starline.sources.tables import Tables, empty_tables, open_tables, working_copy
from starline.sources.warehouse import Warehouse
from starline.streaming.feed import Feed
from starline.streaming.replay import INCREMENTS, split_by_range, replay


def start_ingest(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Apply incoming request files to the warehouse exactly once.

    Each micro-batch is one commit that also logs its request ids. A batch that Spark replays after
    a restart, or a request that is delivered twice, is therefore a no-op. A rejected request is
    logged and does not block the stream.
    """
    requests = feed.read(warehouse.spark, INPUT_SCHEMAS[REQUESTS])
    writer = requests.writeStream.foreachBatch(
        lambda batch, _: apply_requests(warehouse, batch)
    )
    return feed.start(writer, "ingest")


def replay_requests(tables: Tables, increments: int) -> Iterator[Feed]:
    """Replay the request log in ``request_id`` order."""
    return replay(
        split_by_range(tables[REQUESTS], "request_id", increments), increments
    )


def stream_ingest(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Stream the request log into a copy of the tables, and return all inserted rows."""
    tables = open_tables(spark, location)
    warehouse = working_copy(spark, tables, target)
    for feed in replay_requests(tables, increments):
        start_ingest(warehouse, feed).awaitTermination()
    snapshot = warehouse.snapshot()
    return stack_tables(lambda spec: ingested_rows(snapshot, spec))


def backup_during_ingest(
    spark: SparkSession, location: str, target: str | None = None, increments: int = 2
) -> DataFrame:
    """Back up to ``target`` while a running stream ingests every increment after the first.

    The backup reads one snapshot, so it has no partial requests or orphaned rows and never blocks
    the stream. It records which requests it contains, so replaying the full log after a restore
    applies only the rest. Returns the backed-up rows, with the backup's last request id as
    ``as_of_request_id``.
    """
    tables = open_tables(spark, location)
    backups = BackupFolder(spark, target)
    warehouse = working_copy(spark, tables)
    with closing(replay_requests(tables, increments)) as feeds:
        query = start_ingest(
            warehouse, replace(next(feeds), interval="100 milliseconds")
        )
        try:
            query.processAllAvailable()
            for _ in range(increments - 1):
                next(feeds)
            back_up(warehouse.snapshot(), backups, text_times=False)
            query.processAllAvailable()
        finally:
            query.stop()

    records = empty_tables(spark) | backups.read()
    as_of = (
        records[RESPONSES].agg(F.max("request_id")).scalar()
        if RESPONSES in records
        else None
    )
    backup_df = stack_tables(lambda spec: records[spec.name])
    return backup_df.withColumn("as_of_request_id", lit(as_of).cast("long"))
