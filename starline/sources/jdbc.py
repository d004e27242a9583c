"""Read and write the stored tables in a relational database over JDBC."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from starline.schema import INSTANT, LONG, MAX_NAME_LENGTH, TEXT, TableSpec, table_spec
from starline.session import configure, is_local
from starline.sources.files import Folder
from starline.sources.scratch import new_location

# Rows per insert batch.
BATCH_SIZE = 500
CONNECTIONS = 4
_MIN_ROWS_PER_PARTITION = 5000

STANDARD_TYPES = {
    LONG: "BIGINT",
    TEXT: f"VARCHAR({MAX_NAME_LENGTH})",
    INSTANT: "TIMESTAMP WITH TIME ZONE",
}
# Derby measures length in UTF-16 code units, not characters. It converts timestamps through the JVM
# time zone, which can have DST gaps and overlaps, so timestamps are stored as UTC strings.
DERBY_TYPES = {
    LONG: "BIGINT",
    TEXT: f"VARCHAR({2 * MAX_NAME_LENGTH})",
    INSTANT: "VARCHAR(32)",
}

# A temporary database does not need a log file in the working directory or synced disk writes.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.system.durability": "test",
    "derby.storage.pageSize": "16384",
}


def embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database, for local use without a server.

    Derby requires a local path rather than a URI. Its files go in the checkpoint directory if
    that is local, and in a new temporary directory otherwise.
    """
    if not is_local(spark):
        raise ValueError("pass a JDBC url: executors cannot reach an embedded database")
    folder = Folder(spark, new_location(spark, "database"))
    db_path = folder.local_path() or f"{tempfile.mkdtemp(prefix='starline-')}/database"
    for key, value in _EMBEDDED_SETTINGS.items():
        spark._jvm.System.setProperty(key, value)
    return f"jdbc:derby:{db_path};create=true"


def create_table_sql(
    spec: TableSpec,
    types: Mapping[DataType, str] = STANDARD_TYPES,
    only_key: bool = False,
) -> str:
    """Build CREATE TABLE DDL with primary key, unique and cascading foreign key constraints."""
    columns = [
        f'"{field.name}" {types[field.dataType]} NOT NULL' for field in spec.schema
    ]
    unique_keys = [f'UNIQUE ("{spec.name_column}")'] if spec.unique_names else []
    foreign_keys = [
        f'FOREIGN KEY ("{key.column}") REFERENCES {key.parent.name} ("id") ON DELETE CASCADE'
        for key in spec.foreign_keys
    ]
    clauses = [
        *columns,
        'PRIMARY KEY ("id")',
        *([] if only_key else unique_keys + foreign_keys),
    ]
    return f"CREATE TABLE {spec.name} ({', '.join(clauses)})"


class Database:
    """A JDBC table store that uses at most ``connections`` concurrent connections per table.

    ``properties`` are Spark's JDBC connection properties, such as ``user`` and ``password``.
    Indexing by table name reads that table, so a database can be a source for backups and reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = CONNECTIONS,
    ) -> None:
        self.spark = configure(spark)
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self._is_derby = url.startswith("jdbc:derby:")

    def __contains__(self, name: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            return metadata.getTables(
                None, connection.getSchema(), identifier, None
            ).next()

    def __getitem__(self, name: str) -> DataFrame:
        spec = table_spec(name)
        boundaries = self._balanced_cuts(spec)
        lower_bounds = ["1 = 1", *(f'"id" >= {boundary}' for boundary in boundaries)]
        upper_bounds = [*(f'"id" < {boundary}' for boundary in boundaries), "1 = 1"]
        predicates = [
            f"{low} AND {high}" for low, high in zip(lower_bounds, upper_bounds)
        ]
        properties = {"fetchsize": "10000", **self.properties}
        df = self.spark.read.jdbc(
            self.url, spec.name, predicates=predicates, properties=properties
        )
        return df.select(
            *(col(field.name).cast(field.dataType) for field in spec.schema)
        )

    def stored_schema(self, name: str) -> StructType:
        return self.spark.read.jdbc(self.url, name, properties=self.properties).schema

    def next_id(self, spec: TableSpec) -> int:
        return spec.id_after(self._max_id(spec))

    def create_table(self, spec: TableSpec) -> None:
        """Create a table if it does not exist. Its parent tables must be created first.

        Existing tables keep their constraints. On Derby only the primary key is declared, because
        Derby ignores trailing spaces when comparing names.
        """
        if spec.name in self:
            return
        types = DERBY_TYPES if self._is_derby else STANDARD_TYPES
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(
                create_table_sql(spec, types, only_key=self._is_derby)
            )

    def append(self, spec: TableSpec, df: DataFrame, max_attempts: int = 3) -> None:
        """Insert rows that are not already in the table, in batches of ``BATCH_SIZE``.

        Spark commits each partition separately. If an executor is lost just after committing, the
        retried task violates the primary key instead of duplicating rows, and the next attempt
        inserts the remaining rows. A row whose id belongs to a different row fails every attempt.
        """
        options = {"batchsize": str(BATCH_SIZE), **self.properties}
        text_columns = spec.columns_of(INSTANT) if self._is_derby else []
        casts = {column: col(column).cast("string") for column in text_columns}
        for attempts_left in reversed(range(max_attempts)):
            new_df = df
            if self._max_id(spec) is not None:
                new_df = df.join(self[spec.name], spec.columns, "left_anti")
            # Write sorted, disjoint id ranges to avoid index page contention between connections.
            sorted_df = new_df.repartitionByRange(
                self.connections, "id"
            ).sortWithinPartitions("id")
            try:
                sorted_df.withColumns(casts).write.jdbc(
                    self.url, spec.name, "append", options
                )
                return
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise

    def _connect(self) -> closing:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))

    def _max_id(self, spec: TableSpec) -> int | None:
        with self._connect() as connection:
            _, max_id, row_count = _get_id_bounds(connection, spec, "1 = 1")
        return max_id if row_count else None

    def _balanced_cuts(self, spec: TableSpec) -> list[int]:
        """Return id boundaries that give each connection a similarly sized partition despite skew.

        With equal strides between the min and max id, a single outlier would put nearly all rows
        in one task. Instead, bisect the id ranges until each is small, then merge adjacent ranges
        by row count.
        """

        def bisect_range(
            low: int, high: int, row_count: int
        ) -> Iterator[tuple[int, int]]:
            if row_count <= target_size / 2 or low == high:
                yield low, row_count
                return
            mid = (low + high) // 2
            for half in (f"{low} AND {mid}", f"{mid + 1} AND {high}"):
                yield from bisect_range(
                    *_get_id_bounds(connection, spec, f'"id" BETWEEN {half}')
                )

        boundaries, cumulative_rows = [], 0
        with self._connect() as connection:
            min_id, max_id, total_rows = _get_id_bounds(connection, spec, "1 = 1")
            target_size = max(total_rows / self.connections, _MIN_ROWS_PER_PARTITION)
            for start_id, range_size in bisect_range(min_id, max_id, total_rows):
                if cumulative_rows + range_size / 2 > target_size * (
                    len(boundaries) + 1
                ):
                    boundaries.append(start_id)
                cumulative_rows += range_size
        return boundaries


def _get_id_bounds(
    connection: Any, spec: TableSpec, condition: str
) -> tuple[int, int, int]:
    """Return the min id, max id and count of the rows matching ``condition``."""
    query = f'SELECT MIN("id"), MAX("id"), COUNT(*) FROM {spec.name} WHERE {condition}'
    with closing(connection.createStatement()) as statement:
        result = statement.executeQuery(query)
        result.next()
        return result.getLong(1), result.getLong(2), result.getLong(3)
