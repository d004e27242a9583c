"""Helpers to read and write test tables without Spark and to compare results."""

from collections import Counter, namedtuple
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from starline.schema import INPUT_SCHEMAS
from starline.statements import load_statement


def utc(text):
    """Parse an ISO string into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )


def tuples(table):
    """Return the rows of an Arrow table or a DataFrame as named tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def to_arrow_table(name, rows):
    """Convert tuples to an Arrow table with the schema of the named input."""
    records = [dict(zip(INPUT_SCHEMAS[name].names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(INPUT_SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(to_arrow_table(name, rows))


class Dataset:
    """A directory with one Parquet file per input table."""

    def __init__(self, folder):
        self.path = str(folder)

    @classmethod
    def write(cls, folder, **tables):
        """Write every input table as Parquet, leaving unspecified tables empty."""
        Path(folder).mkdir(parents=True, exist_ok=True)
        for name in INPUT_SCHEMAS:
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
            )
        return cls(folder)

    def __getitem__(self, name):
        return tuples(self._table(name))

    def sql(self, statement):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in INPUT_SCHEMAS:
                connection.register(name, self._table(name))
            return pa.table(connection.sql(statement))

    def _table(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet")


def final_plan(df):
    """Execute a DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, rounding floats to nine decimal places."""

    def count_rows(rows):
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
        )

    actual = count_rows(actual)
    expected = count_rows(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:3], missing[:3]) == ([], [])


def assert_result(result_df, expected_schema, expected_rows):
    """Assert that a DataFrame has the expected schema, given as DDL, and rows."""
    assert ", ".join(" ".join(column) for column in result_df.dtypes) == expected_schema
    assert_same_rows(tuples(result_df), expected_rows)


def assert_matches_sql(result_df, data, query):
    """Assert that a query's schema and rows match those of its SQL statement run in DuckDB."""
    expected = data.sql(load_statement(query))
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(tuples(result_df), tuples(expected))
