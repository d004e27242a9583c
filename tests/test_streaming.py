"""Streaming jobs match the batch results regardless of micro-batch boundaries or restarts."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from starline.plans.backup.restore import restore_all
from starline.plans.ingest.apply import apply_requests
from starline.plans.maintenance.appends import QUARANTINED_HIRES
from starline.schema import HIRES
from starline.sources.avro import BackupFolder
from starline.sources.tables import empty_tables, open_tables, working_copy
from starline.sources.warehouse import Warehouse
from starline.streaming import health, ingest, loads, reports, retries
from starline.streaming.feed import Feed
from tests.support import company, models
from tests.support.company import JUNE, contents, hire, request
from tests.support.data import (
    Dataset,
    to_arrow_table,
    assert_result,
    assert_same_rows,
    tuples,
    utc,
)


def test_stream_ingest_matches_batch_ingest(run, data):
    assert_result(
        run(ingest.stream_ingest),
        "table_name string, id bigint, request_id bigint, pos int, name string, "
        "hire_datetime timestamp, department_id bigint, job_id bigint",
        models.Ingest(data).added,
    )


def test_backup_during_ingest_is_point_in_time_consistent(run, data):
    rows = tuples(run(ingest.backup_during_ingest))
    as_of_ids = {row.as_of_request_id for row in rows}
    request_ids = {row.request_id for row in data["insert_requests"]}
    assert len(as_of_ids) == bool(rows)
    assert as_of_ids <= request_ids - {max(request_ids, default=None)}
    added = [
        (*row[:2], *row[4:])
        for row in models.Ingest(data).added
        if row[2] <= min(as_of_ids)
    ]
    assert_same_rows([row[:-1] for row in rows], models.stacked(data) + added)


def test_replay_after_restore_applies_only_remaining_requests(
    spark, datasets, tmp_path
):
    data = datasets("sf0.001")
    restored = working_copy(spark, empty_tables(spark))
    ingest.backup_during_ingest(spark, data.path, tmp_path)
    restore_all(restored, BackupFolder(spark, tmp_path))
    snapshot = apply_requests(
        restored, open_tables(spark, data.path)["insert_requests"]
    )
    added = [(*row[:2], *row[4:]) for row in models.Ingest(data).added]
    assert_same_rows(models.stacked(contents(snapshot)), models.stacked(data) + added)


def test_stream_departments_above_average(run, data):
    model = models.Ingest(data)
    hires = model.added_hires() + data[models.HIRES]
    counts = Counter(
        department for *_, hired_at, department, _ in hires if hired_at.year == 2021
    )
    mean = counts.total() / max(len(counts), 1)
    assert_result(
        run(reports.stream_departments_above_average),
        "id bigint, department string, hired bigint, avg_hires double",
        [
            (id_, model.names["departments"][id_], n, mean)
            for id_, n in counts.items()
            if n > mean
        ],
    )


def test_request_health(run, data):
    hourly_metrics = defaultdict(Counter)
    for _, received_at, table, records in models.requests(data):
        metrics = hourly_metrics[received_at.replace(minute=0, second=0, microsecond=0)]
        metrics["requests"] += 1
        if table not in models.COLUMNS:
            metrics["malformed" if table is None else "unknown_table"] += 1
            continue
        for record in records:
            metrics["records"] += 1
            if not set(models.COLUMNS[table][1:]) <= set(record):
                metrics["missing_field"] += 1
            elif table == models.HIRES and isinstance(record["hire_datetime"], str):
                metrics["bad_timestamp"] += (
                    models.iso_time(record["hire_datetime"]) is None
                )
    names = [
        "requests",
        "malformed",
        "unknown_table",
        "records",
        "missing_field",
        "bad_timestamp",
    ]
    assert_result(
        run(health.stream_request_health),
        ", ".join(["hour_start timestamp", *(f"{name} bigint" for name in names)]),
        [
            (start, *(counts[name] for name in names))
            for start, counts in hourly_metrics.items()
        ],
    )


def test_csv_load_lands_or_quarantines_every_record(spark, data, tmp_path):
    parent_ids = {
        key: {row.id for row in data[table]} for key, table in models.PARENT_OF.items()
    }
    records = models.csv_records(data, models.HIRES)
    valid_rows = [
        (r.extract, *r.values.values())
        for r in records
        if r.shape == "complete"
        and None not in r.values.values()
        and all(r.values[key] in ids for key, ids in parent_ids.items())
    ]
    assert_result(
        loads.stream_csv_load(spark, data.path, str(tmp_path)),
        "extract_id bigint, id bigint, name string, hire_datetime timestamp, "
        "department_id bigint, job_id bigint",
        set(valid_rows),
    )
    quarantine_df = Warehouse(spark, tmp_path).snapshot()[loads.BAD_LINES]
    assert quarantine_df.dropna().count() == len(records) - len(valid_rows)


def test_byte_order_mark_within_extract_invalidates_any_line(spark, tmp_path):
    lines = [(n, 1, f"\ufeff{n},Ana,2021-06-01,1,1") for n in range(9)]
    data = Dataset.write(tmp_path, **company.TABLES, hired_employees_csv=lines)
    assert loads.stream_csv_load(spark, data.path, increments=1).isEmpty()


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(f"{tmp_path}/inbox", f"{tmp_path}/progress")


@pytest.fixture
def deliver(feed):
    """Return a function that writes rows to a new Parquet file in the feed's source directory."""
    file_numbers = count()
    return lambda table_name, *rows: pq.write_table(
        to_arrow_table(table_name, rows), f"{feed.source}/{next(file_numbers)}.parquet"
    )


def test_ingest_resumes_after_failure_between_commit_and_checkpoint(
    warehouse, feed, deliver, stopped
):
    first = request(1, "hired_employees", hire())
    deliver(
        "insert_requests", first, request(2, "departments", {"department": "Design"})
    )
    with stopped(after=True):
        reports.start_ingest_with_ranking(warehouse, feed).awaitTermination()
    assert [
        row.department for row in tuples(warehouse.snapshot()[reports.ABOVE_AVERAGE])
    ] == ["Sales"]

    deliver(
        "insert_requests",
        first,
        request(3, "hired_employees", *[hire(department_id=5)] * 13),
    )
    reports.start_ingest_with_ranking(warehouse, feed).awaitTermination()
    snapshot = warehouse.snapshot()
    assert [row.id for row in contents(snapshot)[HIRES.name]] == list(range(1, 23))
    assert tuples(snapshot[reports.ABOVE_AVERAGE]) == [(5, "Design", 13, 5.0)]


def test_quarter_report_does_not_double_count_after_restart(
    warehouse, feed, deliver, stopped
):
    dimensions = warehouse.snapshot()
    deliver(HIRES.name, (1, "Far ahead", utc("2121-01-01"), 1, 1), company.HIRES[1])
    with stopped(after=True):
        reports.start_quarter_report(warehouse, dimensions, feed).awaitTermination()
    deliver(HIRES.name, company.HIRES[0])
    reports.start_quarter_report(warehouse, dimensions, feed).awaitTermination()
    report_df = warehouse.snapshot()[reports.QUARTER_REPORT]
    assert tuples(report_df) == [("Sales", "Analyst", 1, 1, 0, 0)]


def test_late_duplicate_request_counts_once_in_hourly_window(spark, feed, deliver):
    warehouse = Warehouse(spark)
    early_request = request(1, "jobs", {})
    for rows in (
        [early_request, (9, utc("2022-02-20"), None)],
        [early_request, request(2, "people")],
    ):
        deliver("insert_requests", *rows)
        health.start_request_health(warehouse, feed).awaitTermination()
    assert sorted(tuples(warehouse.snapshot()[health.REQUEST_HEALTH])) == [
        (utc("2022-02-01"), 2, 0, 1, 1, 1, 0),
        (utc("2022-02-20"), 1, 1, 0, 0, 0, 0),
    ]


def test_late_request_merges_two_retry_bursts(spark, feed, deliver, stopped):
    def attempt(request_id, offset_seconds, body="a"):
        return request_id, JUNE + timedelta(seconds=offset_seconds), body

    warehouse = Warehouse(spark)
    deliver(
        "insert_requests",
        attempt(5, 0),
        attempt(6, 1200),
        attempt(7, 1801),
        attempt(8, 0, "b"),
    )
    with stopped(after=True):
        retries.start_retry_deduplication(warehouse, feed).awaitTermination()
    deliver("insert_requests", attempt(4, 600), attempt(5, 0), attempt(9, 600, None))
    retries.start_retry_deduplication(warehouse, feed).awaitTermination()
    bursts_df = warehouse.snapshot()[retries.BURSTS].select(
        "request_id", "attempts", "body"
    )
    assert sorted(tuples(bursts_df)) == [(4, 3, "a"), (7, 1, "a"), (8, 1, "b")]


def test_out_of_order_upsert_does_not_overwrite_newer_row(
    warehouse, feed, deliver, stopped
):
    deliver(
        "staged_hires", (20, 2, 1, "Newer", JUNE, 1, 1), (21, 2, 2, None, JUNE, 1, 1)
    )
    with stopped(after=True):
        loads.start_upserts(warehouse, feed).awaitTermination()
    deliver(
        "staged_hires", (10, 1, 1, "Older", JUNE, 1, 1), (11, 1, 2, "Valid", JUNE, 1, 1)
    )
    loads.start_upserts(warehouse, feed).awaitTermination()
    snapshot = warehouse.snapshot()
    assert [row.name for row in contents(snapshot)[HIRES.name][:3]] == [
        "Newer",
        "Valid",
        "Cy",
    ]
    assert [row.row_no for row in tuples(snapshot[QUARANTINED_HIRES])] == [21]


def test_csv_load_deduplicates_after_restart(warehouse, feed, tmp_path, stopped):
    partition_dir = tmp_path / "inbox" / "extract_id=3"
    partition_dir.mkdir()
    (partition_dir / "first.csv").write_text(
        "7,Ana,2021-06-01T10:00Z,1,1\n8,Bo,soon,1,1\n"
    )
    with stopped(after=True):
        loads.start_csv_load(warehouse, warehouse.snapshot(), feed).awaitTermination()
    (partition_dir / "second.csv").write_text(
        "7.0,Ana,2021-06-01 10,1,1\n8,Bo,soon,1,1\n"
    )
    loads.start_csv_load(warehouse, warehouse.snapshot(), feed).awaitTermination()
    snapshot = warehouse.snapshot()
    assert tuples(snapshot[loads.LANDED_HIRES]) == [(3, 7, "Ana", JUNE, 1, 1)]
    quarantined = tuples(snapshot[loads.BAD_LINES].drop("source_file"))
    assert quarantined == [(3, "8,Bo,soon,1,1", "bad_timestamp")] * 2
