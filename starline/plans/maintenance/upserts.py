"""Upserts of hires by id, with incremental refresh of the stored quarter report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starline.functions.calendar import QUARTERS
from starline.functions.rules import any_of, first_label
from starline.operators.constraints import with_rejection_reason
from starline.operators.merge import (
    left_join_by_id,
    latest_per_key,
    pack_as_struct,
    split_by_ids,
    filter_unprocessed,
)
from starline.operators.projection import union_all
from starline.plans.maintenance.appends import QUARANTINED_HIRES, valid_rows
from starline.plans.reporting.quarters import (
    GROUP_KEYS,
    count_quarters,
    hires_in_year,
    build_report_rows,
)
from starline.schema import HIRES, MERGED_ROWS, REPORT_YEAR, STAGED_HIRES, TableSpec
from starline.session import run_concurrently
from starline.sources.scratch import Scratch
from starline.sources.tables import open_tables, working_copy
from starline.sources.warehouse import Draft, Snapshot, Warehouse, collect_folders

# Change set of the latest merge: each row's new values, ``old`` values and ``outcome``.
HIRE_CHANGES = "hire_changes"


def merge_staged(warehouse: Warehouse, staged: DataFrame) -> Snapshot:
    """Upsert staged hires, keeping the valid row with the highest ``row_no`` for each id.

    Merged row numbers are logged, so a late-arriving older row cannot overwrite a newer one, and
    replaying the same rows writes no hires. Each invalid row is written to the quarantine table
    once.
    """
    draft = warehouse.begin()
    _stage_merge(draft, staged)
    return draft.commit()


def write_changes(
    draft: Draft, spec: TableSpec, changes: DataFrame, stored: DataFrame | None = None
) -> None:
    """Write ``changes``, where ``folder`` locates the row to update and is null for an insert.

    Only those folders are rewritten; an insert-only batch is appended. Unchanged rows are copied
    between files, so shuffle size scales with the changes rather than the table.

    Pass ``stored`` to avoid a table scan. It must be the first result of ``split_by_ids`` on
    ``draft.with_folder`` for at least the changed ids, including any false positives.
    """
    updates = pack_as_struct(changes.dropna(subset="folder"), "new", spec.value_columns)
    inserts = changes.filter(isnull("folder")).select(*spec.columns)
    values = {name: coalesce(f"new.{name}", name) for name in spec.value_columns}

    def drop_candidates(current: DataFrame) -> DataFrame:
        return split_by_ids(current, updates)[1]

    folders = collect_folders(changes)
    if updated_folders := sorted(folders - {None}):
        stored = draft.with_folder(spec.name) if stored is None else stored
        current = stored.filter(col("folder").isin(updated_folders)).drop("folder")
        candidates, _ = split_by_ids(current, updates)
        updated = candidates.join(updates, "id", "left").withColumns(values).drop("new")
        draft.rewrite(spec.name, updated_folders, drop_candidates, cluster=False)
        draft.append(spec.name, union_all([updated, inserts]))
    elif folders:
        draft.append(spec.name, inserts)


def _stage_merge(draft: Draft, staged: DataFrame) -> None:
    def merge() -> None:
        valid = valid_rows(checked).select(
            *HIRES.columns, col("row_no").alias("source_row_no")
        )
        latest = scratch.keep(latest_per_key(valid, "id", "source_row_no"))
        stored, merge_log = _prefilter_by_ids(latest.select("id"), draft, scratch)
        changes = scratch.keep(_join_with_stored(latest, stored, merge_log))
        run_concurrently(
            draft.spark,
            lambda: write_changes(
                draft, HIRES, changes.filter("outcome != 'unchanged'"), stored
            ),
            lambda: draft.replace(HIRE_CHANGES, changes.drop("folder")),
            lambda: draft.append(MERGED_ROWS, changes.select("id", "source_row_no")),
        )

    def quarantine() -> None:
        invalid = checked.dropna(subset="reason")
        draft.append(
            QUARANTINED_HIRES,
            filter_unprocessed(invalid, draft.get(QUARANTINED_HIRES), "row_no"),
        )

    with Scratch(draft.spark) as scratch:
        checked = scratch.keep(with_rejection_reason(staged, HIRES, draft), ["reason"])
        run_concurrently(draft.spark, merge, quarantine)


def _prefilter_by_ids(
    ids: DataFrame, tables: Snapshot, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Return the hires and merge log entries (if the log exists) that may match ``ids``.

    One query with a shared filter drops nearly all other ids from both large tables without
    shuffling them.
    """
    hires = tables.with_folder(HIRES.name)
    merge_log = tables.get(MERGED_ROWS)
    filtered = union_all(
        split_by_ids(df, ids)[0] for df in (hires, merge_log) if df is not None
    )
    candidates = scratch.keep(filtered)
    is_hire = isnotnull("folder")
    log_rows = (
        None
        if merge_log is None
        else candidates.filter(~is_hire).select(*merge_log.columns)
    )
    return candidates.filter(is_hire).select(*hires.columns), log_rows


def _join_with_stored(
    latest: DataFrame, stored: DataFrame, merge_log: DataFrame | None
) -> DataFrame:
    """Drop rows superseded by a previous merge, join to stored hires and add ``outcome``."""
    values = struct(*HIRES.value_columns)
    if merge_log is not None:
        last_merged = latest_row_numbers(merge_log)
        is_stale = (col("id") == col("merged_id")) & (
            col("merged") > col("source_row_no")
        )
        latest = latest.join(
            last_merged.toDF("merged_id", "merged"), is_stale, "left_anti"
        )
    outcome = first_label(
        {
            "inserted": isnull("old"),
            "updated": values != col("old"),
            "unchanged": lit(True),
        }
    )
    joined = latest.join(
        stored.select("id", values.alias("old"), "folder"), "id", "left"
    )
    return joined.withColumn("outcome", outcome)


def latest_row_numbers(merge_log: DataFrame) -> DataFrame:
    """Return the latest ``source_row_no`` for each ``id`` in the merge log."""
    return merge_log.groupBy("id").agg(F.max("source_row_no").alias("source_row_no"))


def merge_outcomes(tables: Snapshot) -> DataFrame:
    """Return every hire with its ``outcome`` from the latest merge."""
    outcomes = tables[HIRE_CHANGES].select("id", "outcome")
    return left_join_by_id(tables[HIRES.name], outcomes).fillna("kept", "outcome")


def upsert_hires(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Upsert the staged hires into a copy of the tables and return the merged table.

    ``outcome`` is ``inserted``, ``updated``, ``unchanged`` or, without a staged row, ``kept``.
    """
    tables = open_tables(spark, location)
    return merge_outcomes(
        merge_staged(working_copy(spark, tables, target), tables[STAGED_HIRES])
    )


def merge_and_refresh(
    warehouse: Warehouse, staged: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Upsert staged hires and incrementally refresh the stored quarter report.

    The table and report are updated in one commit, so no change is counted twice. The report is
    fully recomputed only if it is missing or another job has changed the hires since its last
    refresh. Returns the report, with ``changed`` set on the rows this refresh added or updated.
    """
    report_table = f"quarter_counts_{year}"
    draft = warehouse.begin()
    if draft.last_changed(report_table) < draft.last_changed(HIRES.name):
        counts = count_quarters(draft.with_provenance(HIRES.name), year)
        draft.replace(report_table, counts.withColumn("changed", lit(False)))
        draft.commit()
        draft = warehouse.begin()

    _stage_merge(draft, staged)
    new_rows = draft[HIRE_CHANGES].filter("outcome != 'unchanged'")
    old_rows = new_rows.select("old.*")
    draft.replace(
        report_table, _apply_count_deltas(draft[report_table], new_rows, old_rows, year)
    )
    snapshot = draft.commit()
    return build_report_rows(snapshot[report_table], snapshot, "changed")


def _apply_count_deltas(
    counts: DataFrame, new_rows: DataFrame, old_rows: DataFrame, year: int
) -> DataFrame:
    def to_deltas(hires: DataFrame, sign: int) -> DataFrame:
        quarter = F.quarter("hire_datetime")
        deltas = [
            when(quarter == n, sign).alias(f"{q}_step")
            for n, q in enumerate(QUARTERS, 1)
        ]
        return hires_in_year(hires, year).select(*GROUP_KEYS, *deltas)

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    combined = union_all(
        [
            counts.select(*GROUP_KEYS, *QUARTERS),
            to_deltas(new_rows, 1),
            to_deltas(old_rows, -1),
        ]
    )
    adjusted = combined.groupBy(*GROUP_KEYS).agg(
        *((sum_or_zero(q) + sum_or_zero(f"{q}_step")).alias(q) for q in QUARTERS),
        any_of(sum_or_zero(f"{q}_step") != 0 for q in QUARTERS).alias("changed"),
    )
    return adjusted.filter(greatest(*QUARTERS) > 0)


def quarter_report_refresh(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Store the quarter report for a copy of the tables, then refresh it with the staged hires."""
    tables = open_tables(spark, location)
    return merge_and_refresh(
        working_copy(spark, tables, target), tables[STAGED_HIRES], year
    )
