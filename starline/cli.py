"""The jobs as commands. A command exits with 1 if it left a load or a restore aborted."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starline.plans.backup.full import back_up, copy_to_database
from starline.plans.backup.restore import restore, restore_all
from starline.plans.ingest.apply import apply_requests, retry_rejects
from starline.plans.ingest.files import (
    apply_body_files,
    apply_json_lines,
    write_json_lines,
)
from starline.plans.maintenance.appends import BATCH_LOG, append_batches
from starline.plans.maintenance.deletes import delete_parents
from starline.plans.maintenance.layout import find_hires, rewrite_tables
from starline.plans.maintenance.lookalikes import (
    MOVED_HIRES,
    merge_duplicate_dimensions,
)
from starline.plans.maintenance.upserts import merge_outcomes, merge_staged
from starline.plans.migration.load import FREE_FORM, migrate
from starline.plans.reporting import charts, quarters, rankings
from starline.schema import (
    DIMENSION_DELETES,
    INPUT_SCHEMAS,
    LINE_BATCHES,
    REPORT_YEAR,
    RESPONSES,
    STAGED_HIRES,
    TABLE_NAMES,
)
from starline.session import build_session
from starline.sources.avro import BackupFolder
from starline.sources.extracts import STRICT, export_tables
from starline.sources.jdbc import CONNECTIONS, Database
from starline.sources.requests import read_requests
from starline.sources.tables import open_tables, working_copy
from starline.sources.warehouse import Warehouse
from starline.streaming.feed import Feed
from starline.streaming.ingest import start_ingest

REPORTS = {
    "hires-by-quarter": quarters.hires_by_quarter,
    "above-average": rankings.departments_above_average,
    "quarter-chart": charts.quarter_chart_intervals,
    "above-average-chart": charts.above_average_chart_data,
}


def _migrate(spark: SparkSession, args: Namespace) -> bool:
    """Load headerless CSV extracts."""
    dialect = FREE_FORM if args.free_form_times else STRICT
    dialect = replace(dialect, quoted_line_breaks=args.quoted_line_breaks)
    summary = migrate(spark, args.source, args.target, dialect, args.extract).summary()
    summary.orderBy("extract_id", "table_name").show(truncate=False)
    return not summary.filter(col("status") == "aborted").isEmpty()


def _init(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from Parquet tables, a database or a migrated extract."""
    working_copy(spark, open_tables(spark, args.source, args.extract), args.warehouse)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Apply a log of insert requests, files of one request body each, or JSON Lines of hires."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.format == "hire-lines":
        _show_counts(apply_json_lines(warehouse, args.source)[LINE_BATCHES], "aborted")
    elif args.format == "bodies":
        _show_counts(apply_body_files(warehouse, args.source)[RESPONSES], "status")
    else:
        requests = read_requests(spark, args.source, args.format)
        _show_counts(apply_requests(warehouse, requests)[RESPONSES], "status")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Apply files of insert requests as they arrive."""
    feed = Feed(args.source, args.progress, args.format, args.interval, args.max_files)
    start_ingest(Warehouse(spark, args.warehouse), feed).awaitTermination()


def _retry(spark: SparkSession, args: Namespace) -> None:
    """Load rejected hires whose department and job now exist."""
    print(f"{retry_rejects(Warehouse(spark, args.warehouse)).count()} hires recovered")


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append staged batches of hires, each whole or not at all."""
    staged = spark.read.schema(INPUT_SCHEMAS[STAGED_HIRES]).parquet(args.source)
    _show_counts(
        append_batches(Warehouse(spark, args.warehouse), staged)[BATCH_LOG], "status"
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge staged hires by id."""
    staged = spark.read.schema(INPUT_SCHEMAS[STAGED_HIRES]).parquet(args.source)
    _show_counts(
        merge_outcomes(merge_staged(Warehouse(spark, args.warehouse), staged)),
        "outcome",
    )


def _delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the listed departments and jobs with their hires."""
    deletes = spark.read.schema(INPUT_SCHEMAS[DIMENSION_DELETES]).parquet(args.source)
    delete_parents(Warehouse(spark, args.warehouse), deletes)


def _unify(spark: SparkSession, args: Namespace) -> None:
    """Merge departments and jobs with lookalike names."""
    print(
        f"{merge_duplicate_dimensions(Warehouse(spark, args.warehouse))[MOVED_HIRES].count()} hires moved"
    )


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Write the tables anew, in few and well-sorted files."""
    warehouse = Warehouse(spark, args.warehouse)
    rewrite_tables(warehouse.snapshot(), warehouse)


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Write the hires of a department, job or period as JSON lines."""
    hires = find_hires(
        open_tables(spark, args.source), args.department, args.job, args.period
    )
    write_json_lines(hires, args.target)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the tables as headerless CSV files."""
    export_tables(spark, open_tables(spark, args.source), args.target)


def _copy(spark: SparkSession, args: Namespace) -> None:
    """Copy the tables to the database at a JDBC url."""
    database = Database(spark, args.url, connections=args.connections)
    copy_to_database(open_tables(spark, args.source), database)


def _backup(spark: SparkSession, args: Namespace) -> None:
    """Back up all tables to Avro."""
    tables = open_tables(spark, args.source)
    backups = BackupFolder(spark, args.backups)
    for name, result in back_up(tables, backups, not args.true_timestamps).items():
        print(f"{name}: {result.status}, {result.rows} rows")


def _restore(spark: SparkSession, args: Namespace) -> bool:
    """Merge a backup into one table or into all."""
    warehouse = Warehouse(spark, args.warehouse)
    backups = BackupFolder(spark, args.backups)
    if args.table:
        results = restore(warehouse, backups, [args.table], args.version)
    else:
        results = restore_all(warehouse, backups, args.version)
    print(*results, sep="\n")
    return any(result.status == "aborted" for result in results)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write a report or the data of a chart as JSON lines."""
    REPORTS[args.name](spark, args.source, args.year).write.json(args.target)


def _show_counts(rows: DataFrame, column: str) -> None:
    rows.groupBy(column).count().orderBy(column).show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *locations: str) -> ArgumentParser:
        sub = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        sub.set_defaults(run=run)
        for location in locations:
            sub.add_argument(location, help="path or URI")
        return sub

    sub = command(_migrate, "source", "target")
    sub.add_argument("--extract", type=int, default=1, help="id for a single delivery")
    sub.add_argument("--free-form-times", action="store_true")
    sub.add_argument("--quoted-line-breaks", action="store_true")
    command(_init, "source", "warehouse").add_argument("--extract", type=int)
    logs = ["parquet", "json"]
    sub = command(_ingest, "source", "warehouse")
    sub.add_argument(
        "--format", choices=[*logs, "bodies", "hire-lines"], default="parquet"
    )
    stream = command(_stream, "source", "warehouse", "progress")
    stream.add_argument("--format", choices=logs, default="parquet")
    stream.add_argument("--interval", help='keep running, such as "1 minute"')
    stream.add_argument("--max-files", type=int, help="files per increment")
    for change in (_retry, _unify, _pack):
        command(change, "warehouse")
    for change in (_append, _upsert, _delete):
        command(change, "source", "warehouse")
    sub = command(_lookup, "source", "target")
    sub.add_argument("--department", type=int)
    sub.add_argument("--job", type=int)
    sub.add_argument(
        "--period", nargs=2, metavar=("FROM", "BEFORE"), help="two ISO times"
    )
    command(_export, "source", "target")
    command(_copy, "source", "url").add_argument(
        "--connections", type=int, default=CONNECTIONS
    )
    command(_backup, "source", "backups").add_argument(
        "--true-timestamps", action="store_true"
    )
    sub = command(_restore, "backups", "warehouse")
    sub.add_argument("--table", choices=TABLE_NAMES)
    sub.add_argument("--version", type=int, help="backup run, by default the newest")
    sub = command(_report, "source", "target")
    sub.add_argument("--name", choices=REPORTS, default="hires-by-quarter")
    sub.add_argument("--year", type=int, default=REPORT_YEAR)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    aborted = args.run(build_session(), args)
    return 1 if aborted else 0
