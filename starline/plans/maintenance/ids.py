"""Id sequences and id assignment for bulk loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starline.operators.numbering import number_rows
from starline.schema import HIRES, LONG, STAGED_HIRES, TABLES, TEXT, build_schema
from starline.session import map_concurrently
from starline.sources.scratch import Scratch
from starline.sources.tables import literal_rows, max_id, open_tables
from starline.sources.warehouse import Warehouse


def init_id_sequences(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Initialize the id sequences at ``target`` to start after the ids used at ``location``.

    Returns each table's ``max_id`` and the ``next_id`` for subsequent loads. An empty table starts
    at its declared first id.
    """
    tables = open_tables(spark, location)
    draft = Warehouse(spark, target).begin()
    max_ids = map_concurrently(spark, TABLES, lambda spec: max_id(tables[spec.name]))
    for spec in TABLES:
        draft.reserve_ids(spec.name, max_ids[spec])
    snapshot = draft.commit()
    sequences = [
        {
            "table_name": spec.name,
            "max_id": max_ids[spec],
            "next_id": snapshot.next_id(spec),
        }
        for spec in TABLES
    ]
    return literal_rows(
        spark, sequences, build_schema(table_name=TEXT, max_id=LONG, next_id=LONG)
    )


def assign_ids(spark: SparkSession, location: str) -> DataFrame:
    """Assign consecutive new ids, in ``row_no`` order, to staged hires with no missing values."""
    tables = open_tables(spark, location)
    complete = tables[STAGED_HIRES].dropna(subset=HIRES.value_columns).select("row_no")
    numbered = number_rows(
        complete, ["row_no"], "new_id", tables.next_id(HIRES), Scratch(spark)
    )
    return numbered.select("row_no", "new_id")
