"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are written here as Parquet. This truncates lineage, survives
executor loss, enables column pruning for each reader, and gives the optimizer accurate size
statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starline.session import configure, is_local
from starline.sources.files import Folder, write_with_metric, write_parquet


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starline-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, for use as a default output location."""
    return f"{shared_folder(spark)}/starline-{purpose}-{uuid4().hex}"


class Scratch(Folder):
    """A private directory for one job's intermediate tables.

    As a context manager, it deletes the directory on exit. Jobs that return a DataFrame backed by
    scratch tables must not use it that way; their tables are retained as long as checkpoints are.
    ``within`` sets a different parent directory, for staging output to be moved into place there.
    """

    def __init__(self, spark: SparkSession, within: str | None = None) -> None:
        uri = (
            f"{within}/scratch-{uuid4().hex}"
            if within
            else new_location(spark, "scratch")
        )
        super().__init__(configure(spark), uri)
        self.spark = spark

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._fs.delete(self._new_path(self.uri), True)

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame backed by the written files."""
        path = self / uuid4().hex
        write_parquet(df, path, partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_measured(
        self, df: DataFrame, metric: Column, partition_by: Sequence[str] = ()
    ) -> tuple[DataFrame, Any]:
        """Like ``keep``, but also return an aggregate metric observed during the write."""
        path = self / uuid4().hex
        metric_value = write_with_metric(df, path, metric, partition_by)
        return self.spark.read.schema(df.schema).parquet(path), metric_value
