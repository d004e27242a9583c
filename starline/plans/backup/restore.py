"""Restore backups by upserting on id, preserving rows added since the backup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from starline.functions.rules import any_null, any_of
from starline.functions.text import as_stored, too_long
from starline.operators.constraints import flag_missing_parents
from starline.operators.groups import find_duplicate_rows
from starline.operators.merge import filter_unprocessed, upsert
from starline.operators.projection import Finding, explode_findings, stack_tables
from starline.plans.maintenance.upserts import write_changes
from starline.schema import (
    DIMENSIONS,
    HIRES,
    INSTANT,
    LEDGERS,
    LONG,
    TABLE_NAMES,
    TEXT,
    TableSpec,
    build_schema,
    table_spec,
)
from starline.session import run_concurrently, map_concurrently
from starline.sources.avro import (
    BackupFolder,
    decode,
    read_landed_backup,
    unpack_landed_backups,
)
from starline.sources.scratch import Scratch
from starline.sources.tables import (
    Tables,
    empty_tables,
    literal_rows,
    open_tables,
    working_copy,
)
from starline.sources.warehouse import Draft, Snapshot, Warehouse

RESTORE_LOG = "restore_log"

_RESULTS = build_schema(
    table_name=TEXT,
    status=TEXT,
    new_rows=LONG,
    changed_rows=LONG,
    equal_rows=LONG,
    rows_after=LONG,
)


@dataclass(frozen=True)
class RestoreResult:
    """Result of restoring one table.

    ``status`` is ``restored``, ``aborted`` or ``skipped``. Backup rows are counted in all cases.
    """

    table_name: str
    status: str
    new_rows: int
    changed_rows: int
    equal_rows: int
    rows_after: int


def restore(
    warehouse: Warehouse,
    backups: BackupFolder,
    table_names: Sequence[str],
    version: int | None = None,
) -> list[RestoreResult]:
    """Restore each table independently and atomically, validating against the current snapshot.

    A missing or empty backup is skipped. Constraint violations (see ``find_conflicts``) or
    duplicate ids abort that table's restore. Only folders containing changed rows are rewritten.
    Unless aborted, the table's id counter and ledger of processed input are also restored, so
    incremental loads resume where they left off.
    """
    specs = [table_spec(name) for name in dict.fromkeys(table_names)]
    spark = warehouse.spark
    draft = warehouse.begin()
    version = version or backups.last_version()
    snapshot = warehouse.snapshot(draft.version)
    records = empty_tables(spark) | backups.read(version)
    with Scratch(spark) as scratch:

        def stage_table(spec: TableSpec) -> RestoreResult:
            return _stage_restore(
                spec, decode(records[spec.name], spec), snapshot, draft, scratch
            )

        results = list(map_concurrently(spark, specs, stage_table).values())
    restored_tables = [
        result.table_name for result in results if result.status != "aborted"
    ]
    for name, entry in backups.contents(version).items():
        if name in restored_tables:
            draft.reserve_ids(name, entry.max_id)
    log_df = _results_to_df(spark, results).withColumn(
        "version", lit(draft.version + 1)
    )
    draft.append_all(
        {
            RESTORE_LOG: log_df.coalesce(1),
            **_missing_ledger_entries(records, restored_tables, snapshot),
        }
    )
    draft.commit()
    return results


def _missing_ledger_entries(
    records: Mapping[str, DataFrame], restored_tables: Sequence[str], tables: Snapshot
) -> dict[str, DataFrame]:
    """Return backed-up ledger entries for ``restored_tables`` that are not in the warehouse."""
    missing_entries = {}
    for name in LEDGERS.keys() & records.keys():
        table_col = (
            col("table_name")
            if "table_name" in records[name].columns
            else lit(HIRES.name)
        )
        entries = records[name].filter(table_col.isin(restored_tables))
        missing_entries[name] = filter_unprocessed(
            entries, tables.get(name), LEDGERS[name]
        )
    return missing_entries


def restore_all(
    warehouse: Warehouse, backups: BackupFolder, version: int | None = None
) -> list[RestoreResult]:
    """Restore dimensions before hires, so foreign keys are checked against the restored rows."""
    version = version or backups.last_version()
    dimension_results = restore(
        warehouse, backups, [spec.name for spec in DIMENSIONS], version
    )
    return dimension_results + restore(warehouse, backups, [HIRES.name], version)


def find_conflicts(spec: TableSpec, backup: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per constraint violation that merging the backup would cause."""
    rows = flag_missing_parents(_trim_padded_names(backup, spec), spec, tables)
    findings = _row_level_findings(spec)
    if spec.unique_names:
        merged_df = upsert(tables[spec.name], _trim_padded_names(backup, spec))
        rows = rows.join(
            _find_duplicate_names(merged_df, spec.name_column), "id", "left"
        )
        findings.append(_finding(isnotnull("namesake"), "repeated_name", "namesake"))
    return explode_findings(rows, ["id"], findings)


def _finding(
    condition: Column, violation: str, other_id_column: str | None = None
) -> Finding:
    other_id = col(other_id_column) if other_id_column else lit(None).cast("long")
    return condition, {"violation": lit(violation), "other_id": other_id}


def _row_level_findings(spec: TableSpec) -> list[Finding]:
    """Build the row-level constraint checks, which require ``flag_missing_parents`` flags."""
    return [
        _finding(any_null(["id", spec.name_column]), "missing_value"),
        _finding(too_long(col(spec.name_column)), "too_long"),
        *(
            _finding(isnull(column), "bad_timestamp")
            for column in spec.columns_of(INSTANT)
        ),
        *(
            _finding(
                col(key.missing_flag), f"unknown_{key.parent.name_column}", key.column
            )
            for key in spec.foreign_keys
        ),
    ]


def _trim_padded_names(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim excess spaces from names. Overlong names are unchanged so they still fail validation."""
    name = col(spec.name_column)
    trimmed_name = when(too_long(name), name).otherwise(as_stored(name))
    return df.withColumn(spec.name_column, trimmed_name)


def _find_duplicate_names(df: DataFrame, name_column: str) -> DataFrame:
    """For each row with a duplicate name, return the smallest other id sharing that name."""
    duplicates = find_duplicate_rows(df, [name_column], "id", {"first": F.min("id")})
    later_duplicates = duplicates.filter(col("id") != col("first"))
    symmetric_pairs = array(
        struct(col("id"), col("first").alias("other")),
        struct(col("first").alias("id"), col("id").alias("other")),
    )
    return (
        later_duplicates.select(inline(symmetric_pairs))
        .groupBy("id")
        .agg(F.min("other").alias("namesake"))
    )


def _stage_restore(
    spec: TableSpec,
    backup: DataFrame,
    snapshot: Snapshot,
    draft: Draft,
    scratch: Scratch,
) -> RestoreResult:
    """Stage a table restore, computing counts, violations and changes in one backup scan."""
    observation = Observation()
    copies = col("copies")
    is_new = isnull("stored")
    is_equal = equal_null("sent", "stored")
    metric_conditions = {
        "new_rows": is_new,
        "changed_rows": ~is_new & ~is_equal,
        "equal_rows": is_equal,
        "obstacles": col("is_flawed") | (copies > 1),
    }
    comparison_df = compare_with_stored(spec, backup, snapshot).observe(
        observation,
        *(
            zeroifnull(F.sum(when(condition, copies))).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
    changes, rows_before = run_concurrently(
        draft.spark,
        lambda: scratch.keep(
            comparison_df.filter(~is_equal).select("id", "sent.*", "folder")
        ),
        snapshot[spec.name].count,
    )

    counts = dict(observation.get)
    invalid_count = counts.pop("obstacles")
    if not any(counts.values()):
        status = "skipped"
    elif invalid_count or (
        spec.unique_names and _has_duplicate_names(spec, changes, snapshot)
    ):
        status = "aborted"
    else:
        status = "restored"
        write_changes(draft, spec, changes)
    inserted_count = counts["new_rows"] if status == "restored" else 0
    return RestoreResult(
        spec.name, status, **counts, rows_after=rows_before + inserted_count
    )


def compare_with_stored(
    spec: TableSpec, backup: DataFrame, tables: Snapshot
) -> DataFrame:
    """Compare a backup with the stored table, returning one row per backup id.

    Each has a row count (``copies``), a violation flag (``is_flawed``), the backup values
    (``sent``) and the current values (``stored``).
    """
    values = struct(*spec.value_columns)
    is_invalid = any_of(condition for condition, _ in _row_level_findings(spec))
    flagged_df = flag_missing_parents(_trim_padded_names(backup, spec), spec, tables)
    backup_by_id = flagged_df.groupBy("id").agg(
        count("*").alias("copies"),
        bool_or(is_invalid).alias("is_flawed"),
        F.max(values).alias("sent"),
    )
    stored_df = tables.with_folder(spec.name).select(
        "id", values.alias("stored"), "folder"
    )
    return backup_by_id.join(stored_df, "id", "left")


def _has_duplicate_names(spec: TableSpec, changes: DataFrame, tables: Snapshot) -> bool:
    merged_df = upsert(tables[spec.name], changes.drop("folder"))
    return not merged_df.groupBy(spec.name_column).count().filter("count > 1").isEmpty()


def _results_to_df(spark: SparkSession, results: Sequence[RestoreResult]) -> DataFrame:
    return literal_rows(spark, map(asdict, results), _RESULTS)


def _prepare_restore(
    spark: SparkSession, location: str, target: str | None
) -> tuple[Warehouse, BackupFolder]:
    tables = open_tables(spark, location)
    warehouse, backups = run_concurrently(
        spark,
        lambda: working_copy(spark, tables, target),
        lambda: unpack_landed_backups(spark, tables),
    )
    return warehouse, backups


def restore_table(
    spark: SparkSession,
    location: str,
    table: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Restore a table from the landed backup into a working copy.

    If ``table`` is omitted, each table is restored independently.
    """
    table_names = TABLE_NAMES if table is None else [table_spec(table).name]
    return _results_to_df(
        spark, restore(*_prepare_restore(spark, location, target), table_names)
    )


def restore_all_tables(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Restore all tables from the landed backup into a working copy and return their rows.

    ``restored`` flags the rows that came from the backup in a successful restore.
    """
    warehouse, backups = _prepare_restore(spark, location, target)
    statuses = {
        result.table_name: result.status for result in restore_all(warehouse, backups)
    }
    snapshot = warehouse.snapshot()
    records = backups.read()

    def flag_restored_rows(spec: TableSpec) -> DataFrame:
        if statuses[spec.name] != "restored":
            return snapshot[spec.name].withColumn("restored", lit(False))
        backup_ids = records[spec.name].select("id", lit(True).alias("restored"))
        return (
            snapshot[spec.name].join(backup_ids, "id", "left").fillna(False, "restored")
        )

    return stack_tables(flag_restored_rows).select(
        "table_name", *HIRES.columns, "restored"
    )


def restore_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run a restore of the landed backup and return the violations that would abort it."""
    tables = open_tables(spark, location)
    return stack_tables(
        lambda spec: find_conflicts(spec, read_landed_backup(tables, spec), tables)
    )
