"""Disaster recovery drill that verifies a backup by restoring it into an empty warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starline.operators.merge import unmatched_rows
from starline.operators.projection import stack_tables
from starline.plans.backup.full import back_up
from starline.plans.backup.restore import restore_all
from starline.session import run_concurrently
from starline.sources.avro import BackupFolder
from starline.sources.tables import empty_tables, open_tables, working_copy


class DrillFailed(RuntimeError):
    """Raised when tables restored from a fresh backup do not match the source tables."""


def backup_restore_drill(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Back up to ``target``, restore that backup into empty tables and return the restored rows.

    Raises ``DrillFailed`` unless the restored tables match the originals row for row.
    """
    tables = open_tables(spark, location)
    backups = BackupFolder(spark, target)
    warehouse, _ = run_concurrently(
        spark,
        lambda: working_copy(spark, empty_tables(spark)),
        lambda: back_up(tables, backups, text_times=False),
    )
    results = restore_all(warehouse, backups)
    snapshot = warehouse.snapshot()
    restored = stack_tables(lambda spec: snapshot[spec.name])
    mismatch_count = unmatched_rows(
        stack_tables(lambda spec: tables[spec.name]), restored
    ).count()
    if mismatch_count:
        raise DrillFailed(f"{mismatch_count} rows differ after restoring: {results}")
    return restored
