"""Backfill a streaming job from a table by replaying its rows as incremental batches of files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

from starline.sources.scratch import Scratch
from starline.streaming.feed import Feed

INCREMENTS = 3


def split_by_range(df: DataFrame, key: str, increments: int) -> DataFrame:
    """Assign rows to increments of similar size, by ascending ranges of ``key``."""
    quantiles = [step / increments for step in range(1, increments + 1)]
    boundaries = df.agg(percentile_approx(key, quantiles)).first()[0] or []
    exceeds_boundary = [
        (col(key) > boundary).cast("int") for boundary in boundaries[:-1]
    ]
    return df.withColumn("increment", sum(exceeds_boundary, lit(0)))


def split_unordered(df: DataFrame, key: str, increments: int) -> DataFrame:
    """Assign rows to increments by key hash, which avoids a scan when order does not matter."""
    return df.withColumn("increment", pmod(xxhash64(key), lit(increments)))


def replay(
    df: DataFrame,
    increments: int,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> Iterator[Feed]:
    """Publish all rows as files, one ``increment`` at a time, and yield the feed after each.

    The caller runs its job to completion each time, so the job also restarts from its checkpoint
    between increments. An increment without rows is written as an empty file.
    """
    with Scratch(df.sparkSession) as scratch:
        partition_cols = ["increment", *partition_by]
        df.write.format(file_format).partitionBy(*partition_cols).save(
            scratch / "waiting"
        )
        scratch.create_folder("arrived")
        for increment in range(increments):
            partition_dir = f"increment={increment}"
            if scratch.has(f"waiting/{partition_dir}"):
                scratch.move(f"waiting/{partition_dir}", f"arrived/{partition_dir}")
            else:
                path = "/".join(
                    ["arrived", partition_dir, *(f"{name}=0" for name in partition_by)]
                )
                df.drop(*partition_cols).limit(0).write.format(file_format).save(
                    scratch / path
                )
            yield Feed(scratch / "arrived", scratch / "progress", file_format)
