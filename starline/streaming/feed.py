"""Source, checkpoint and trigger configuration for file streams."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starline.session import configure, is_local


@dataclass(frozen=True)
class Feed:
    """A streaming source of the files that arrive under ``source``.

    A job restarted with the same ``progress`` directory resumes from its checkpoint. Without a
    trigger ``interval``, such as ``"1 minute"``, it processes the available files and stops.
    ``max_files`` limits the size of a micro-batch; older files are processed first.
    """

    source: str
    progress: str
    file_format: str = "parquet"
    interval: str | None = None
    max_files: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = configure(spark).readStream.schema(schema).format(self.file_format)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.load(self.source).select(*schema.names)

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query that checkpoints to ``<progress>/<name>``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.progress}/{name}"
        )


@contextmanager
def sized_state(spark: SparkSession) -> Iterator[None]:
    """Set the partition count of a stateful query started in this block. It cannot change later.

    State partitions are never coalesced, so a local session is capped at its number of cores. A
    cluster keeps its configured count.
    """
    key = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(key)
    if is_local(spark):
        spark.conf.set(key, min(int(configured), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, configured)
