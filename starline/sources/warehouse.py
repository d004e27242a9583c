"""Parquet tables with atomic multi-table commits.

Spark can neither overwrite a directory it is reading nor commit two directories atomically. Every
write therefore goes to a new directory, ``<root>/<table>/write=<id>``, partitioned by year for
hires. A commit manifest lists each table's directories and its id high-water mark. Directories are
immutable and never deleted, only replaced in the manifest, so a reader can keep using a snapshot
during later commits.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from starline.functions.calendar import with_hire_year
from starline.schema import (
    HIRE_ORDER,
    HIRE_YEAR,
    HIRES,
    INPUT_SCHEMAS,
    TABLE_NAMES,
    TEXT,
    TableSpec,
)
from starline.session import configure, map_concurrently
from starline.sources.commits import CommitLog
from starline.sources.files import Folder, write_with_metric, write_parquet
from starline.sources.scratch import new_location


@dataclass(frozen=True)
class _TableEntry:
    """A table's entry in a commit manifest. ``paths`` are relative to the table directory."""

    schema: dict[str, Any]
    paths: list[str]
    version: int
    divided_by: str | None = None


class Warehouse:
    """The tables under one root directory, by default a new one in the shared checkpoint directory.

    Supports a single writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure(spark)
        self.root = str(root or new_location(spark, "warehouse")).rstrip("/")
        self.log = CommitLog(spark, self.root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the tables as of ``version``, by default the latest commit."""
        return Snapshot(self, self.log.last_version() if version is None else version)

    def begin(self) -> Draft:
        """Begin a transaction on top of the latest commit."""
        return Draft(self, self.log.last_version())

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a single table in its own commit, and return it as read back from storage."""
        draft = self.begin()
        written_df = draft.replace(name, df, partition_by)
        draft.commit()
        return written_df


class Snapshot:
    """A consistent, immutable view of all tables."""

    def __init__(self, warehouse: Warehouse, version: int) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        manifest = warehouse.log.read(version)
        self._entries = {
            name: _TableEntry(**e) for name, e in manifest.get("tables", {}).items()
        }
        self.max_ids: dict[str, int] = manifest.get("max_ids", {})

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_provenance(name)
        return df.select(*INPUT_SCHEMAS[name].names) if name in INPUT_SCHEMAS else df

    def get(self, name: str) -> DataFrame | None:
        """Return a table, or None if it has never been written."""
        return self[name] if name in self else None

    def with_provenance(self, name: str) -> DataFrame:
        """Return a table including the provenance columns that jobs added to it."""
        return self.with_folder(name).drop("folder")

    def with_folder(self, name: str) -> DataFrame:
        """Like ``with_provenance``, plus each row's ``folder`` as ``Draft.rewrite`` expects it."""
        if name not in self:
            raise KeyError(f"{self.warehouse.root} has no table {name!r}")
        return self._read(name, self._entries[name].paths)

    def stored_schema(self, name: str) -> StructType:
        return self[name].schema

    def next_id(self, spec: TableSpec) -> int:
        """Return the id for the next generated row, above the table's id high-water mark."""
        return spec.id_after(self.max_ids.get(spec.name))

    def last_changed(self, name: str) -> int:
        """Return the version in which a table was last written, or 0 if it never was."""
        return self._entries[name].version if name in self else 0

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        entry = self._entries[name]
        base_path = f"{self.warehouse.root}/{name}"
        schema = StructType.fromJson(entry.schema).add("write", TEXT)
        if paths:
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            df = reader.parquet(*(f"{base_path}/{path}" for path in paths))
        else:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            df = self.spark.range(0).select(*null_cols).limit(0)
        partition_cols = filter(None, ["write", entry.divided_by])
        folder = concat_ws(
            "/", *(concat_ws("=", lit(col), col) for col in partition_cols)
        )
        return df.select(*schema.names[:-1], folder.alias("folder"))


class Draft(Snapshot):
    """A transaction that can read its own writes. Other readers see them only after ``commit``.

    Hires are always partitioned by year and sorted. Any other table can be given a
    ``partition_by`` column, which must then be the same for all writes to that table.
    """

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        cluster: bool = True,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as read back from storage.

        With ``cluster=False``, hires are sorted within their existing partitions instead of being
        range-partitioned first, which avoids a shuffle on incremental writes.
        """
        retained_paths = self._entries[name].paths if name in self else []
        return self._write(name, df, retained_paths, partition_by, cluster)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, and return it as read back from storage."""
        return self._write(name, df, [], partition_by)

    def append_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return map_concurrently(
            self.spark, dfs, lambda name: self.append(name, dfs[name])
        )

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return map_concurrently(
            self.spark, dfs, lambda name: self.replace(name, dfs[name])
        )

    def rewrite(
        self,
        name: str,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        cluster: bool = True,
    ) -> None:
        """Rewrite only the given ``folders`` of a table by applying ``transform`` to their rows.

        A transform that only filters rows preserves range clustering and needs no ``cluster``.
        """
        entry = self._entries[name]
        transformed_df = transform(self._read(name, sorted(folders)).drop("folder"))
        retained_paths = [path for path in entry.paths if path not in folders]
        self._write(name, transformed_df, retained_paths, entry.divided_by, cluster)

    def adopt(self, name: str, uri: str | None, schema: StructType) -> None:
        """Create a table by moving in a directory laid out like a write, or empty if no ``uri``."""
        path = f"write={uuid4().hex}"
        if uri:
            self._folder(name).move_in(uri, path)
        self._enter(name, schema, [], path, HIRE_YEAR if name == HIRES.name else None)

    def reserve_ids(self, name: str, max_id: int | None) -> None:
        """Advance a table's id counter to ``max_id``, as every write does. It never decreases."""
        if max_id is not None:
            self.max_ids[name] = max(max_id, self.max_ids.get(name, max_id))

    def commit(self) -> Snapshot:
        """Commit all changes atomically."""
        tables = {name: asdict(entry) for name, entry in self._entries.items()}
        self.warehouse.log.commit(
            self.version + 1, {"tables": tables, "max_ids": self.max_ids}
        )
        return self.warehouse.snapshot(self.version + 1)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.warehouse.root}/{name}")

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_paths: Sequence[str],
        partition_by: str | None,
        cluster: bool = True,
    ) -> DataFrame:
        sort_cols = ()
        if name == HIRES.name:
            df = with_hire_year(df)
            partition_by = HIRE_YEAR
            sort_cols = HIRE_ORDER
            df = df.repartitionByRange(*sort_cols) if cluster else df
        path = f"write={uuid4().hex}"
        part_cols = [partition_by] if partition_by else []
        target = self._folder(name) / path
        if name in TABLE_NAMES:
            self.reserve_ids(
                name, write_with_metric(df, target, F.max("id"), part_cols, sort_cols)
            )
        else:
            write_parquet(df, target, part_cols)
        new_paths = self._enter(name, df.schema, retained_paths, path, partition_by)
        return self._read(name, new_paths).drop("folder")

    def _enter(
        self,
        name: str,
        schema: StructType,
        retained: Sequence[str],
        path: str,
        partition_by: str | None,
    ) -> list[str]:
        """Register a completed write after the ``retained`` paths, and return the new paths."""
        new_paths = [path]
        if partition_by or not self._folder(name).has(path):
            new_paths = [
                f"{path}/{partition}"
                for partition in self._folder(name).subfolders(path)
            ]
        existing = (
            StructType.fromJson(self._entries[name].schema)
            if name in self
            else StructType()
        )
        merged = StructType(
            [*existing, *(f for f in schema if f.name not in existing.names)]
        )
        paths = [*retained, *new_paths]
        self._entries[name] = _TableEntry(
            merged.jsonValue(), paths, self.version + 1, partition_by
        )
        return new_paths


def collect_folders(df: DataFrame) -> set[str | None]:
    """Collect the distinct ``folder`` values. Their number is bounded by the commit manifest."""
    return {row.folder for row in df.select("folder").distinct().collect()}
