"""Python transformations over Arrow batches, for logic that SQL functions cannot express.

Rows are sent to Python in batches and deserialised in small chunks, so task memory scales with
batch size rather than partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starline.sources.shipping import ship_package

Rows = Iterator[tuple]

_INPUT_BATCH_ROWS = 256
_OUTPUT_BATCH_ROWS = 1024


def _iter_rows(columns: Sequence[pa.Array]) -> Rows:
    for start in range(0, len(columns[0]), _INPUT_BATCH_ROWS):
        yield from zip(
            *(column.slice(start, _INPUT_BATCH_ROWS).to_pylist() for column in columns)
        )


def batched_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap the row-wise ``func`` in an Arrow UDF that returns the SQL type ``return_type``."""
    ship_package(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.array(list(starmap(func, _iter_rows(columns))), arrow_type)

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF a second time.
    return arrow_udf(evaluate, data_type).asNondeterministic()


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, which yields output tuples."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(row for batch in batches for row in _iter_rows(batch.columns))
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Rows], Iterable[tuple]],
    schema: str,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator of its non-key values in ``order_by`` order.

    Many groups share a batch, which makes small groups far cheaper than with ``applyInPandas``.
    """
    n_keys = len(keys)

    def process_partition(partition: Rows) -> Rows:
        for key, group in groupby(partition, lambda row: row[:n_keys]):
            yield from func(key, (row[n_keys:] for row in group))

    keyed = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_rows(
        keyed.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )
