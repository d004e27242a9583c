"""Change detection since the last backup, incremental backups and backup integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    quarter,
    struct,
    when,
)

from starline.functions.calendar import in_years
from starline.functions.rules import first_label
from starline.operators.constraints import find_orphans
from starline.operators.merge import differing_columns, pack_as_struct
from starline.schema import DIMENSIONS, HIRES, REPORT_YEAR
from starline.sources.avro import AVRO, read_landed_backup
from starline.sources.files import Folder
from starline.sources.scratch import new_location
from starline.sources.tables import open_tables

INCREMENT = f"{HIRES.name}_increment"


def changes_since(backup: DataFrame, hires: DataFrame) -> DataFrame:
    """Return the ``change_type``, current values and ``changed_columns`` of each changed id."""
    value_columns = HIRES.value_columns
    joined = pack_as_struct(hires, "now", value_columns).join(
        pack_as_struct(backup, "then", value_columns), "id", "full"
    )
    insert_or_delete = first_label(
        {"inserted": isnull("then"), "deleted": isnull("now")}
    )
    changed_columns = when(
        insert_or_delete.isNull(), differing_columns("now", "then", value_columns)
    )
    return joined.filter(~equal_null("now", "then")).select(
        "id",
        coalesce(insert_or_delete, lit("updated")).alias("change_type"),
        "now.*",
        changed_columns.alias("changed_columns"),
    )


def apply_increment(backup: DataFrame, increment: DataFrame) -> DataFrame:
    """Rebuild the hires table by applying an incremental backup to its base full backup."""
    upserts = increment.filter(col("change_type") != "deleted").select(*HIRES.columns)
    return backup.join(increment, "id", "left_anti").unionByName(upserts)


def incremental_backup(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write the hires changed since the landed backup to ``target`` as Avro and read them back.

    Rerunning overwrites the increment, since each one is based on the same full backup.
    """
    tables = open_tables(spark, location)
    folder = Folder(spark, target or new_location(spark, "increment"))
    changes = changes_since(read_landed_backup(tables, HIRES), tables[HIRES.name])
    folder.publish(
        INCREMENT, changes.write.format(AVRO).option("recordName", INCREMENT).save
    )
    return spark.read.format(AVRO).load(folder / INCREMENT)


def restore_from_increment(
    spark: SparkSession, location: str, increment_path: str | None = None
) -> DataFrame:
    """Rebuild the hires table from the landed full backup and the increment in ``increment_path``.

    If no path is given, an incremental backup is taken first to test recovery of the current table.
    """
    if increment_path:
        changes = spark.read.format(AVRO).load(f"{increment_path}/{INCREMENT}")
    else:
        changes = incremental_backup(spark, location)
    return apply_increment(
        read_landed_backup(open_tables(spark, location), HIRES), changes
    )


def backup_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Return backed-up hires whose department or job is not in the backup; empty if restorable."""
    tables = open_tables(spark, location)
    parents = {spec.name: read_landed_backup(tables, spec) for spec in DIMENSIONS}
    hires = read_landed_backup(tables, HIRES).select("id", "department_id", "job_id")
    return find_orphans(hires, HIRES, parents)


def report_restatement(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile each department's current quarterly hire count with the backup.

    ``hires_now = hires_then + added + moved_in - removed - moved_out``, where moves are
    corrections that changed a hire's department or quarter.
    """
    tables = open_tables(spark, location)
    group_key = struct("department_id", quarter("hire_datetime").alias("hire_quarter"))
    report_cell = when(in_years(col("hire_datetime"), year, year), group_key).alias(
        "cell"
    )
    backup = read_landed_backup(tables, HIRES).select(
        "id", struct(report_cell).alias("then")
    )
    current = tables[HIRES.name].select("id", struct(report_cell).alias("now"))

    # Unpivot each hire to one row per version, each carrying the other version for comparison.
    sides = [
        struct(lit(side).alias("side"), col(f"{side}.cell"), col(other).alias("other"))
        for side, other in (("then", "now"), ("now", "then"))
    ]
    versions = (
        backup.join(current, "id", "full")
        .select(inline(array(*sides)))
        .dropna(subset="cell")
    )
    is_current = col("side") == "now"
    is_unmatched = isnull("other")
    has_moved = ~is_unmatched & ~equal_null("cell", "other.cell")
    return versions.groupBy("cell.department_id", "cell.hire_quarter").agg(
        count_if(~is_current).alias("hires_then"),
        count_if(is_current).alias("hires_now"),
        count_if(is_current & is_unmatched).alias("added"),
        count_if(~is_current & is_unmatched).alias("removed"),
        count_if(is_current & has_moved).alias("moved_in"),
        count_if(~is_current & has_moved).alias("moved_out"),
    )
