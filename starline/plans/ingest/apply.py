"""Ingest job that writes new rows, their ids, responses and rejected records in one commit."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, quarter

from starline.functions.calendar import quarter_counts
from starline.functions.text import as_stored
from starline.operators.constraints import flag_missing_parents, has_missing_parent
from starline.operators.numbering import number_rows
from starline.operators.projection import stack_tables
from starline.plans.ingest.rules import (
    ORIGIN_COLUMNS,
    PrevalidatedRecords,
    assess_requests,
    name_flaw,
    prevalidate_requests,
)
from starline.plans.reporting.quarters import (
    GROUP_KEYS,
    hires_in_year,
    build_report_rows,
)
from starline.schema import (
    DIMENSIONS,
    HIRES,
    REJECTED_RECORDS,
    REPORT_YEAR,
    REQUESTS,
    RESPONSES,
    TABLES,
    TableSpec,
)
from starline.session import run_concurrently, map_concurrently
from starline.sources.requests import pending_requests, read_hire_records
from starline.sources.scratch import Scratch
from starline.sources.tables import Tables, open_tables, stored_rows, working_copy
from starline.sources.warehouse import Draft, Snapshot, Warehouse

REFUSED_REQUESTS = "refused_requests"


def apply_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    specs: Sequence[TableSpec] = TABLES,
    screened: PrevalidatedRecords | None = None,
) -> Snapshot:
    """Apply unprocessed requests to the warehouse in ``request_id`` order.

    Use ``specs`` for a warehouse with only departments and jobs; hire requests are then left
    unprocessed. If ``screened`` holds all requests prevalidated for this warehouse, and it has no
    earlier responses, the requests are not parsed again.
    """
    draft = warehouse.begin()
    stage_requests(draft, requests, specs, screened)
    return draft.commit()


def apply_to_warehouses(warehouses: Collection[Warehouse], requests: DataFrame) -> None:
    """Run ``apply_requests`` on several warehouses, each with its own outcome and commit.

    Warehouses with no responses yet all need the full log, so it is parsed once and shared.
    """
    spark, prevalidated = requests.sparkSession, None
    snapshots = [warehouse.snapshot() for warehouse in warehouses]
    with Scratch(spark) as scratch:
        if full_load_snapshots := [
            tables for tables in snapshots if RESPONSES not in tables
        ]:
            prevalidated = prevalidate_requests(
                pending_requests(requests, scratch), full_load_snapshots, scratch
            )
        map_concurrently(
            spark,
            warehouses,
            lambda warehouse: apply_requests(
                warehouse, requests, screened=prevalidated
            ),
        )


def stage_requests(
    draft: Draft,
    requests: DataFrame,
    specs: Sequence[TableSpec] = TABLES,
    screened: PrevalidatedRecords | None = None,
) -> DataFrame | None:
    """Stage the results of ``requests`` in a draft and return the inserted hires."""
    with Scratch(draft.spark) as scratch:
        pending = screened
        if screened is None or RESPONSES in draft:
            pending = pending_requests(requests, scratch, draft.get(RESPONSES))
        outcome = assess_requests(pending, draft, scratch, specs)
        outputs = {
            **{spec.name: outcome.new_rows(spec) for spec in specs},
            RESPONSES: outcome.responses(),
            REJECTED_RECORDS: outcome.rejected_records(),
            REFUSED_REQUESTS: outcome.refused_requests(),
        }
        appended = map_concurrently(
            draft.spark,
            outputs,
            lambda name: draft.append(name, outputs[name], cluster=False),
        )
    return appended.get(HIRES.name)


def retry_rejects(warehouse: Warehouse) -> DataFrame:
    """Load and return the quarantined hires whose department and job now exist.

    They are appended and removed from quarantine in the same commit, so retries are idempotent.
    """
    draft = warehouse.begin()
    quarantine_df = draft[REJECTED_RECORDS]
    orphans_df = quarantine_df.filter("reason = 'unknown_reference'").select(
        *ORIGIN_COLUMNS, "record_json"
    )
    valid_df = (
        flag_missing_parents(read_hire_records(orphans_df, "record_json"), HIRES, draft)
        .filter(~has_missing_parent(HIRES) & name_flaw().isNull())
        .withColumn("name", as_stored(col("name")))
        .select(*HIRES.value_columns, *ORIGIN_COLUMNS)
    )
    with Scratch(draft.spark) as scratch:
        hires = number_rows(
            valid_df, ORIGIN_COLUMNS, "id", draft.next_id(HIRES), scratch
        )
        remaining_rejects = quarantine_df.join(hires, list(ORIGIN_COLUMNS), "left_anti")
        recovered_df, _ = run_concurrently(
            draft.spark,
            lambda: draft.append(HIRES.name, hires),
            lambda: draft.replace(REJECTED_RECORDS, remaining_rejects),
        )
    draft.commit()
    return recovered_df


def with_origin(tables: Tables, spec: TableSpec) -> DataFrame:
    """Return a table with ``request_id`` and ``pos`` lineage, null for rows not from a request."""
    df = stored_rows(tables, spec.name)
    if "request_id" not in df.columns:
        null_col = lit(None)
        df = df.withColumns(
            {"request_id": null_col.cast("long"), "pos": null_col.cast("int")}
        )
    return df


def ingested_rows(snapshot: Snapshot, spec: TableSpec) -> DataFrame:
    """Return the rows of a table that were inserted by requests."""
    inserted_df = with_origin(snapshot, spec).dropna(subset="request_id")
    return inserted_df.select("id", *ORIGIN_COLUMNS, *spec.value_columns)


def _ingest_log(
    spark: SparkSession,
    location: str,
    target: str | None,
    specs: Sequence[TableSpec] = TABLES,
) -> Snapshot:
    tables = open_tables(spark, location)
    return apply_requests(
        working_copy(spark, tables, target, specs), tables[REQUESTS], specs
    )


def ingest_hire_records(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Apply the request log at ``location`` to a working copy and return the inserted hires."""
    return ingested_rows(_ingest_log(spark, location, target), HIRES)


def ingest_dimension_records(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Apply only the department and job requests and return the inserted rows."""
    snapshot = _ingest_log(spark, location, target, DIMENSIONS)
    inserted_df = stack_tables(lambda spec: ingested_rows(snapshot, spec), DIMENSIONS)
    return inserted_df.select("table_name", "id", "name", *ORIGIN_COLUMNS)


def ingest_retry_rejects(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Apply the request log, then retry hires rejected because of late-arriving dimensions."""
    recovered_df = retry_rejects(_ingest_log(spark, location, target).warehouse)
    return recovered_df.select("id", *ORIGIN_COLUMNS, *HIRES.value_columns)


def ingest_then_report(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Apply the request log and return the quarterly report; ``added`` counts ingested hires."""
    snapshot = _ingest_log(spark, location, target)
    counts = (
        hires_in_year(with_origin(snapshot, HIRES), year)
        .groupBy(*GROUP_KEYS)
        .agg(
            *quarter_counts(quarter("hire_datetime")),
            count("request_id").alias("added"),
        )
    )
    return build_report_rows(counts, snapshot, "added")
