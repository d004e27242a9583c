"""Avro serialization and versioned table backups."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)

from starline.functions.timestamps import format_backup_time, parse_backup_time
from starline.schema import INSTANT, TABLE_NAMES, TABLES, TEXT, TableSpec
from starline.session import configure, map_concurrently
from starline.sources.commits import CommitLog
from starline.sources.files import Folder
from starline.sources.scratch import new_location
from starline.sources.tables import Tables

# The short name "avro" needs an extra jar, while the class itself ships with Spark.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def backup_type(data_type: DataType) -> str:
    """Map a Spark type to the primitive Avro type used in backups with string timestamps."""
    if isinstance(data_type, IntegralType):
        return "long"
    if isinstance(data_type, (FloatType, DoubleType)):
        return "double"
    return "boolean" if isinstance(data_type, BooleanType) else "string"


def record_schema(table_name: str, schema: StructType) -> dict[str, Any]:
    """Build an Avro record schema for a table, with non-nullable fields in column order."""
    micros_type = {"type": "long", "logicalType": "timestamp-micros"}
    fields = [
        {
            "name": f.name,
            "type": micros_type if f.dataType == INSTANT else backup_type(f.dataType),
        }
        for f in schema
    ]
    return {"type": "record", "name": table_name, "fields": fields}


def encode(df: DataFrame, text_times: bool) -> DataFrame:
    """Convert each column to its backup type."""
    columns = {}
    for field in df.schema:
        value = col(field.name)
        if field.dataType != INSTANT:
            columns[field.name] = value.cast(backup_type(field.dataType))
        elif text_times:
            columns[field.name] = format_backup_time(value)
    return df.withColumns(columns)


def decode(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast backup records to the table schema, parsing any string timestamps (null if invalid)."""
    columns = []
    for field in spec.schema:
        value = col(field.name)
        if field.dataType == INSTANT and df.schema[field.name].dataType == TEXT:
            value = parse_backup_time(value)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def write_records(df: DataFrame, table_name: str, path: str) -> int:
    """Write ``df`` as Avro and return the row count. Stored tables use a non-nullable schema."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.format(AVRO)
    if table_name in TABLE_NAMES:
        writer = writer.option(
            "avroSchema", json.dumps(record_schema(table_name, df.schema))
        )
    writer.option("recordName", table_name).save(path)
    return observation.get["rows"]


@dataclass(frozen=True)
class TableBackup:
    """The result of backing up one table. ``path`` is relative to the backup directory.

    ``max_id`` is the table's id high-water mark, if its store tracks one.
    """

    status: str
    rows: int
    path: str | None
    max_id: int | None = None


class BackupFolder:
    """A directory of versioned backups.

    Each run writes to new directories and then commits, so an interrupted run cannot corrupt
    earlier backups. A directory without commits is read as unversioned ``<table>_backup.avro``
    files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, root or new_location(spark, "backup"))
        self._log = CommitLog(spark, self.folder.uri)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        text_times: bool = True,
        max_ids: Mapping[str, int] | None = None,
    ) -> dict[str, TableBackup]:
        """Back up the given tables as one version. Empty tables are recorded as skipped."""
        version = self.last_version() + 1
        run_id = f"{version}-{uuid4().hex}"

        def back_up_table(name: str) -> TableBackup:
            df = tables[name]
            max_id = (max_ids or {}).get(name)
            if df.isEmpty():
                return TableBackup("skipped", 0, None, max_id)
            path = f"{run_id}/{name}_backup.avro"
            backup_df = encode(df, text_times) if name in TABLE_NAMES else df
            row_count = write_records(backup_df, name, self.folder / path)
            return TableBackup("backed_up", row_count, path, max_id)

        results = map_concurrently(self.spark, tables, back_up_table)
        self._log.commit(
            version, {name: asdict(result) for name, result in results.items()}
        )
        return results

    def last_version(self) -> int:
        """Return the latest backup version, or 0 if there is none."""
        return self._log.last_version()

    def contents(self, version: int | None = None) -> dict[str, TableBackup]:
        """Return each table's status and row count for a version (default: latest)."""
        manifest = self._log.read(version or self.last_version())
        return {name: TableBackup(**entry) for name, entry in manifest.items()}

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read each table in a backup version using the schema embedded in its files."""
        paths = {name: entry.path for name, entry in self.contents(version).items()}
        if not paths:
            fallback_paths = {spec.name: f"{spec.name}_backup.avro" for spec in TABLES}
            paths = {
                name: path
                for name, path in fallback_paths.items()
                if self.folder.has(path)
            }
        return {
            name: self.spark.read.format(AVRO).load(self.folder / path)
            for name, path in paths.items()
            if path
        }


def read_landed_backup(tables: Tables, spec: TableSpec) -> DataFrame:
    """Read and decode backup records from the landing table ``<table>_backup``."""
    return decode(tables[f"{spec.name}_backup"], spec)


def unpack_landed_backups(spark: SparkSession, tables: Tables) -> BackupFolder:
    """Recreate the source Avro files from landed backup records, leaving the records unchanged."""
    backups = BackupFolder(spark)
    backups.write({spec.name: tables[f"{spec.name}_backup"] for spec in TABLES})
    return backups
