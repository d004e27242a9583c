"""The migration job, which atomically loads each extract's three files into three tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starline.functions.calendar import with_hire_year
from starline.functions.free_form_times import parse_free_form_time
from starline.operators.projection import stack_tables, union_all
from starline.plans.migration import rules
from starline.plans.reporting.quarters import quarter_report
from starline.schema import (
    HIRE_ORDER,
    HIRE_YEAR,
    HIRES,
    MAX_ID,
    REPORT_YEAR,
    TABLES,
    TableSpec,
)
from starline.session import run_concurrently, map_concurrently
from starline.sources.extracts import (
    STRICT,
    Dialect,
    read_lines,
    unpack_landed_lines,
    with_branch_extracts,
)
from starline.sources.files import write_parquet
from starline.sources.scratch import Scratch, new_location
from starline.sources.tables import (
    Tables,
    empty_tables,
    extract_location,
    migrated_extracts,
    open_tables,
)
from starline.sources.warehouse import Draft, Snapshot, Warehouse

SUMMARY = "migration_summary"
REJECT_LOG = "migration_rejects"
VIOLATIONS = "migration_violations"

FREE_FORM = Dialect(parse_time=parse_free_form_time)

_EXTRACT_KEY = ["extract_id"]


class Migration:
    """Migration results at a target: the logs and one warehouse per loaded extract."""

    def __init__(self, snapshot: Snapshot) -> None:
        self._snapshot = snapshot
        self.warehouses = migrated_extracts(snapshot.spark, snapshot.warehouse.root)

    def tables(self, extract_id: int) -> Tables:
        """Return an extract's current tables, or empty tables if it has not been loaded."""
        warehouse = self.warehouses.get(extract_id)
        return warehouse.snapshot() if warehouse else empty_tables(self._snapshot.spark)

    def stacked(self, query: Callable[[Tables], DataFrame]) -> DataFrame:
        """Run ``query`` on each loaded extract and union the results, adding ``extract_id``."""
        return union_all(
            query(self.tables(extract_id)).select(
                lit(extract_id).cast("long").alias("extract_id"), "*"
            )
            for extract_id in self.warehouses or [0]
        )

    def rows(self) -> DataFrame:
        """Return all rows of all loaded extracts, with ``extract_id`` and ``table_name``."""
        return self.stacked(lambda tables: stack_tables(lambda spec: tables[spec.name]))

    def summary(self) -> DataFrame:
        """Return the status, counts and next id per extract and table."""
        return self._snapshot[SUMMARY].drop("attempt")

    def reject_log(self) -> DataFrame:
        return self._of_last_attempts(REJECT_LOG)

    def violations(self) -> DataFrame:
        return self._of_last_attempts(VIOLATIONS)

    def _of_last_attempts(self, name: str) -> DataFrame:
        join_keys = ["extract_id", "attempt"]
        latest = self._snapshot[name].join(
            self._snapshot[SUMMARY], join_keys, "left_semi"
        )
        return latest.drop("attempt")


def migrate(
    spark: SparkSession,
    source: str,
    target: str,
    dialect: Dialect = STRICT,
    extract_id: int = 1,
) -> Migration:
    """Load the CSV files under ``source`` (see ``read_lines``) into tables under ``target``.

    Each valid extract is loaded into its own warehouse (see ``extract_location``) in one commit,
    including its id sequences. The reject log and violations of all extracts follow in a separate
    commit. A rerun skips loaded extracts and retries aborted ones, which may have been corrected.
    """
    draft = Warehouse(spark, target).begin()

    def read_pending_lines(spec: TableSpec) -> DataFrame:
        lines = read_lines(spark, source, spec, extract_id, dialect)
        if SUMMARY not in draft:
            return lines
        return lines.join(_not_aborted(draft[SUMMARY]), _EXTRACT_KEY, "left_anti")

    with Scratch(spark) as scratch:
        records = rules.parse_extracts(read_pending_lines, dialect, scratch)
        rejects = _with_attempt(rules.reject_log(records), draft)
        run_concurrently(
            spark,
            lambda: draft.append(REJECT_LOG, rejects, "extract_id"),
            lambda: _check_and_load(records, draft, scratch),
        )
    return Migration(draft.commit())


def _check_and_load(records: rules.Records, draft: Draft, scratch: Scratch) -> None:
    violations = draft.append(
        VIOLATIONS, _with_attempt(rules.violations(records, scratch), draft)
    )
    summary = _with_attempt(rules.summarize(records, violations), draft)
    if SUMMARY in draft:
        summary = summary.unionByName(
            draft[SUMMARY].join(summary, _EXTRACT_KEY, "left_anti")
        )
    valid_extracts = _not_aborted(draft.replace(SUMMARY, summary))
    _load(records, valid_extracts, draft.warehouse.root)


def _load(records: rules.Records, valid_extracts: DataFrame, target: str) -> None:
    """Stage each table once for all valid extracts, then publish each extract's partitions."""
    spark = valid_extracts.sparkSession
    next_ids = {
        (row.extract_id, row.table_name): row.next_id
        for row in valid_extracts.collect()
    }

    def stage(spec: TableSpec) -> StructType:
        complete = rules.filter_by_shape(records[spec.name], "complete")
        valid = complete.join(valid_extracts, _EXTRACT_KEY, "left_semi")
        rows = valid.select("extract_id", *spec.columns)
        partition_columns = _EXTRACT_KEY
        if spec is HIRES:
            order = ["extract_id", *HIRE_ORDER]
            partition_columns = ["extract_id", HIRE_YEAR]
            rows = (
                with_hire_year(rows)
                .repartitionByRange(*order)
                .sortWithinPartitions(*order)
            )
        write_parquet(rows, staging / spec.name, partition_columns)
        return rows.drop("extract_id").schema

    def publish(extract_id: int) -> None:
        draft = Warehouse(spark, extract_location(target, extract_id)).begin()
        for spec, schema in schemas.items():
            folder = f"{spec.name}/extract_id={extract_id}"
            if staging.has(folder):
                draft.adopt(spec.name, staging / folder, schema)
                next_id = next_ids[extract_id, spec.name]
                draft.reserve_ids(spec.name, MAX_ID if next_id is None else next_id - 1)
            else:
                draft.adopt(spec.name, None, schema)
        draft.commit()

    with Scratch(spark, within=target) as staging:
        schemas = map_concurrently(spark, TABLES, stage)
        pending = {extract_id for extract_id, _ in next_ids} - set(
            migrated_extracts(spark, target)
        )
        map_concurrently(spark, pending, publish)


def _with_attempt(df: DataFrame, draft: Draft) -> DataFrame:
    return df.withColumn("attempt", lit(draft.version + 1))


def _not_aborted(summary: DataFrame) -> DataFrame:
    return summary.filter(col("status") != "aborted")


def migrate_landed(
    spark: SparkSession, landed: Tables, target: str | None, dialect: Dialect = STRICT
) -> Migration:
    """Run ``migrate`` on extracts whose raw lines are stored in landing tables."""
    with Scratch(spark) as scratch:
        source = unpack_landed_lines(spark, landed, scratch / "extracts")
        return migrate(
            spark, source, target or new_location(spark, "migration"), dialect
        )


def migrate_csv(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Migrate the extracts landed at ``location`` and return all loaded rows."""
    return migrate_landed(spark, open_tables(spark, location), target).rows()


def migrate_free_form_times(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Like ``migrate_csv``, but accept timestamps like ``March 4, 2021 5:06 PM EST`` or ``3/4/21``.

    Branch offices use these formats, so their extracts are migrated as well.
    """
    landed = with_branch_extracts(open_tables(spark, location))
    return migrate_landed(spark, landed, target, FREE_FORM).rows()


def migrate_then_report(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Migrate the landed extracts and return the quarter report for each loaded extract."""
    migration = migrate_landed(spark, open_tables(spark, location), target)
    return migration.stacked(lambda tables: quarter_report(tables, year))
