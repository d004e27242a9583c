"""Parquet writers and file system utilities for any Hadoop-compatible URI."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new directory, omitting ``_SUCCESS`` as the caller tracks completion."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.partitionBy(*partition_by).parquet(path)


def write_with_metric(
    df: DataFrame,
    path: str,
    metric: Column,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> Any:
    """Like ``write_parquet``, but sort each file by ``sort_by`` and return the observed metric."""
    observation = Observation()
    df = df.observe(observation, metric.alias("measure"))
    write_parquet(
        df.sortWithinPartitions(*sort_by) if sort_by else df, path, partition_by
    )
    return observation.get["measure"]


class Folder:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = str(uri).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def local_path(self) -> str | None:
        """Return the directory's local path, or None if it is not on the local file system."""
        uri = self._fs.makeQualified(self._new_path(self.uri)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self / name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. It must not already exist."""
        temp_name = f"_pending-{uuid4().hex}"
        stream = self._fs.create(self._new_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def create_folder(self, name: str) -> None:
        self._fs.mkdirs(self._new_path(self / name))

    def subfolders(self, name: str) -> list[str]:
        """Return the immediate subdirectory names of ``name``, or an empty list if it is absent."""
        entries = (
            self._fs.listStatus(self._new_path(self / name)) if self.has(name) else ()
        )
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        self.move_in(self / name, new_name)

    def move_in(self, uri: str, name: str) -> None:
        """Move ``uri`` here from the same file system, failing if the destination exists."""
        source = self._new_path(uri)
        target = self._new_path(self / name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(f"cannot move {uri} to {self / name}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, then move its output to ``name``.

        Readers never see partial output. Any previous version is archived under ``_earlier``.
        """
        unique_name = f"{name}-{uuid4().hex}"
        write_fn(self / f"_pending/{unique_name}")
        if self.has(name):
            self.move(name, f"_earlier/{unique_name}")
        self.move(f"_pending/{unique_name}", name)
