"""Foreign key joins and cascading deletes for the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from starline.schema import HIRES, ForeignKey
from starline.sources.tables import Tables


def parent_names(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Select a parent table's id and name, aliasing the id to the child's foreign key column."""
    return tables[foreign_key.parent.name].select(
        col("id").alias(foreign_key.column), foreign_key.parent.name_column
    )


def with_names(
    df: DataFrame,
    tables: Tables,
    foreign_keys: Sequence[ForeignKey] = HIRES.foreign_keys,
) -> DataFrame:
    """Inner-join the parent tables' name columns. Aggregate by id first to keep the join small."""
    for key in foreign_keys:
        df = df.join(parent_names(tables, key), key.column)
    return df


def explode_by_parent(
    df: DataFrame, foreign_keys: Sequence[ForeignKey] = HIRES.foreign_keys
) -> DataFrame:
    """Emit each row once per foreign key, with the parent's ``table_name`` and ``id``.

    Metrics for all parent tables can then be computed in a single scan of the child table.
    """
    parents = [
        struct(lit(key.parent.name).alias("table_name"), col(key.column).alias("id"))
        for key in foreign_keys
    ]
    return df.select(inline(array(*parents)), "*")


def ids_to_delete(
    tables: Tables, deletes: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return the ids in ``deletes`` that exist in the parent table, which bounds the row count."""
    requested_ids = deletes.select(col(foreign_key.column).alias("id"))
    return (
        tables[foreign_key.parent.name]
        .select("id")
        .join(requested_ids, "id", "left_semi")
    )


def flag_listed(df: DataFrame, ids_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``is_listed``: whether any given column matches its list of ids, which must be unique."""
    flagged = df.withColumn("is_listed", lit(False))
    for column, ids in ids_by_column.items():
        flagged = flagged.join(ids.toDF("listed"), col(column) == col("listed"), "left")
        is_listed = col("is_listed") | isnotnull("listed")
        flagged = flagged.select(*df.columns, is_listed.alias("is_listed"))
    return flagged
