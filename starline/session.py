"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Use UTC for years, quarters and timestamps without an offset on every cluster.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep Arrow batches small: each one sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # CSV and JSON are expensive to parse, so even 1 MB of input justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Capturing the call site of every expression takes longer than a small incremental batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One incremental ingest compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("starline")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required session settings. Every source calls this when it is opened."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so small writes do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``action`` concurrently for a few keys (usually tables) and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )
