"""Narrow transformations that reshape rows without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, isnotnull, lit, struct, when

from starline.schema import TABLES, TableSpec

# A condition and the output columns to emit for rows that satisfy it.
Finding = tuple[Column, Mapping[str, Column]]


def aliased(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that later filters reuse their values.

    Catalyst pushes a filter through a projection by inlining the expressions it references, which
    would parse each input once per condition. It does not push down filters on generator output.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_columns, inline(array(struct(*columns)))
    )


def explode_findings(
    df: DataFrame, keep_columns: Sequence[str], findings: Sequence[Finding]
) -> DataFrame:
    """Return one row per input row and matching finding, in a single scan."""
    structs = [
        when(condition, struct(*aliased(columns))) for condition, columns in findings
    ]
    exploded = df.select(*keep_columns, explode(array(*structs)).alias("finding"))
    return exploded.filter(isnotnull("finding")).select(*keep_columns, "finding.*")


def stack_tables(
    get_table: Callable[[TableSpec], DataFrame], specs: Iterable[TableSpec] = TABLES
) -> DataFrame:
    """Union several tables, adding ``table_name`` and renaming each name column to ``name``."""
    return union_all(
        get_table(spec)
        .withColumnRenamed(spec.name_column, "name")
        .select(lit(spec.name).alias("table_name"), "*")
        for spec in specs
    )
