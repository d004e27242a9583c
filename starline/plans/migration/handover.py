"""CSV export of tables for another system, and ingestion into migrated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starline.operators.projection import stack_tables
from starline.plans.ingest.apply import apply_to_warehouses, with_origin
from starline.plans.ingest.rules import ORIGIN_COLUMNS
from starline.plans.migration.load import migrate, migrate_landed
from starline.schema import HIRES, REQUESTS
from starline.sources.extracts import Dialect, export_tables
from starline.sources.scratch import Scratch, new_location
from starline.sources.tables import open_tables


def csv_export_reload(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Export the stored tables as CSV, migrate the files into empty tables and return the rows.

    The round trip preserves all rows except those whose name is parsed as missing.
    """
    target = target or new_location(spark, "migration")
    with Scratch(spark) as scratch:
        export_tables(spark, open_tables(spark, location), scratch.uri)
        loaded = migrate(
            spark, scratch.uri, target, Dialect(quoted_line_breaks=True)
        ).tables(1)
    return stack_tables(lambda spec: loaded[spec.name])


def migrate_then_ingest(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Migrate the landed extracts, apply the request log to each separately and return all rows.

    ``request_id`` and ``pos`` identify the record that added a row, and are null for migrated rows.
    """
    inputs = open_tables(spark, location)
    migration = migrate_landed(spark, inputs, target)
    request_log = inputs[REQUESTS]
    apply_to_warehouses(migration.warehouses.values(), request_log)
    rows = migration.stacked(
        lambda tables: stack_tables(lambda spec: with_origin(tables, spec))
    )
    return rows.select("extract_id", "table_name", *HIRES.columns, *ORIGIN_COLUMNS)
