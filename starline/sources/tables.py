"""Table access across Parquet directories, warehouses and JDBC databases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starline.schema import INPUT_SCHEMAS, LEDGERS, TABLES, TableSpec
from starline.session import configure
from starline.sources.files import Folder
from starline.sources.jdbc import Database
from starline.sources.warehouse import Draft, Snapshot, Warehouse

_EXTRACTS = "migrated_extracts"


class Tables(Protocol):
    """Table lookup by name: any ``Store``, or a plain dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Store(Tables, Protocol):
    """A storage backend for tables: a Parquet directory, a warehouse snapshot or a database."""

    def __contains__(self, name: str, /) -> bool: ...

    def stored_schema(self, name: str) -> StructType:
        """Return the table's stored schema, which may differ from the declared one."""

    def next_id(self, spec: TableSpec) -> int:
        """Return the id to assign to the table's next generated row."""


class ParquetFolder:
    """Read-only tables stored as ``<location>/<name>.parquet``, each a file or a directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, location)

    def __contains__(self, name: str) -> bool:
        return self.folder.has(f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self.folder / f"{name}.parquet"
        )

    def stored_schema(self, name: str) -> StructType:
        return self.spark.read.parquet(self.folder / f"{name}.parquet").schema

    def next_id(self, spec: TableSpec) -> int:
        return spec.id_after(max_id(self[spec.name]))


def max_id(df: DataFrame) -> int | None:
    return df.agg(F.max("id")).first()[0]


def open_tables(
    spark: SparkSession, location: str, extract_id: int | None = None
) -> Store:
    """Open a JDBC URL, the latest snapshot of a warehouse, or a directory of Parquet tables.

    A migration target resolves to its only extract. If it has several, ``extract_id`` is required.
    """
    if str(location).startswith("jdbc:"):
        return Database(spark, location)
    extracts = migrated_extracts(spark, location)
    if extracts or extract_id is not None:
        matches = [
            warehouse
            for key, warehouse in extracts.items()
            if extract_id in (None, key)
        ]
        if len(matches) != 1:
            raise ValueError(
                f"{location} holds the extracts {sorted(extracts)}; "
                f"choose one, as in {extract_location(location, '<id>')}"
            )
        return matches[0].snapshot()
    snapshot = Warehouse(spark, location).snapshot()
    return snapshot if snapshot.version else ParquetFolder(spark, location)


def extract_location(target: str, extract_id: int | str) -> str:
    """Return the warehouse path of an extract migrated to ``target``."""
    return f"{target}/{_EXTRACTS}/{extract_id}"


def migrated_extracts(spark: SparkSession, target: str) -> dict[int, Warehouse]:
    """Return the warehouse of each extract loaded under ``target``, keyed by extract id."""
    extract_ids = map(int, Folder(spark, target).subfolders(_EXTRACTS))
    warehouses = {
        key: Warehouse(spark, extract_location(target, key)) for key in extract_ids
    }
    return {
        key: warehouse
        for key, warehouse in warehouses.items()
        if warehouse.log.last_version()
    }


def stored_rows(tables: Tables, name: str) -> DataFrame:
    """Return a table with any provenance columns its store has, such as year or request id."""
    return (
        tables.with_provenance(name) if isinstance(tables, Snapshot) else tables[name]
    )


def get_ledgers(tables: Tables) -> dict[str, DataFrame]:
    """Return the ledgers that track a warehouse's processed input. Other stores have none."""
    is_warehouse = isinstance(tables, Snapshot)
    return {name: tables[name] for name in LEDGERS if is_warehouse and name in tables}


def get_id_counters(tables: Tables) -> Mapping[str, int]:
    """Return the id high-water mark of each warehouse table. Other stores have none."""
    return tables.max_ids if isinstance(tables, Snapshot) else {}


def copy_tables(tables: Tables, draft: Draft, names: Sequence[str]) -> None:
    """Copy tables into a draft, with the id counters and ledgers needed to resume loading."""
    ledgers = {
        name: df for name, df in get_ledgers(tables).items() if name not in draft
    }
    draft.replace_all({name: stored_rows(tables, name) for name in names} | ledgers)
    for name in names:
        draft.reserve_ids(name, get_id_counters(tables).get(name))


def working_copy(
    spark: SparkSession,
    tables: Tables,
    root: str | None = None,
    specs: Sequence[TableSpec] = TABLES,
) -> Warehouse:
    """Return a warehouse seeded with a materialized copy of ``tables``, with its id counters set.

    Tables that already exist under ``root`` are left unchanged, so a rerun resumes.
    """
    draft = Warehouse(spark, root).begin()
    if missing_tables := [spec.name for spec in specs if spec.name not in draft]:
        copy_tables(tables, draft, missing_tables)
        draft.commit()
    return draft.warehouse


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {spec.name: literal_rows(spark, [], spec.schema) for spec in TABLES}


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few status rows, using Arrow to avoid starting a Python worker."""
    arrow_table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
