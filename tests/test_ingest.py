"""Test insert request ingestion against a sequential, record-by-record reference model."""

import json
from collections import Counter
from decimal import Decimal
from itertools import count

from starline.plans.ingest import apply, dry_runs, files
from starline.schema import HIRES
from tests.support import company, models
from tests.support.company import JUNE, contents, hire, request
from tests.support.data import Dataset, assert_result, make_df, tuples

ADDED_HIRES_SCHEMA = (
    "id bigint, request_id bigint, pos int, name string, hire_datetime timestamp, "
    "department_id bigint, job_id bigint"
)


def iter_request_records(data):
    for request_id, _, table, records in models.requests(data):
        for pos, record in enumerate(records if table in models.COLUMNS else []):
            yield request_id, pos, table, record


def text_or_none(value):
    return value if isinstance(value, str) else None


def test_ingest_hire_records(run, data):
    expected = models.Ingest(data).added_hires()
    assert_result(run(apply.ingest_hire_records), ADDED_HIRES_SCHEMA, expected)


def test_ingest_dimension_records(run, data):
    assert_result(
        run(apply.ingest_dimension_records),
        "table_name string, id bigint, name string, request_id bigint, pos int",
        [
            (table, id_, name, request_id, pos)
            for table, id_, request_id, pos, name, *_ in models.Ingest(data).added
            if table != models.HIRES
        ],
    )


def test_ingest_retry_rejects(run, data):
    expected = models.Ingest(data).retry()
    assert_result(run(apply.ingest_retry_rejects), ADDED_HIRES_SCHEMA, expected)


def test_report_after_ingest(run, data):
    model = models.Ingest(data)

    def build_report(hires):
        names = model.names
        return models.quarter_report(
            ((names["departments"][department], names["jobs"][job]), timestamp)
            for *_, timestamp, department, job in hires
        )

    added = build_report(model.added_hires())
    total = build_report(model.added_hires() + data[models.HIRES])
    assert_result(
        run(apply.ingest_then_report),
        "department string, job string, q1 bigint, q2 bigint, q3 bigint, q4 bigint, added bigint",
        [(*key, *counts, sum(added[key])) for key, counts in total.items()],
    )


def test_responses(run, data):
    assert_result(
        run(dry_runs.ingest_responses),
        "request_id bigint, table_name string, status string, success boolean, inserted bigint, "
        "failed bigint, message string",
        models.Ingest(data).responses,
    )


def test_response_documents(run, data):
    model, expected = models.Ingest(data), []
    for request_id, _, status, success, _, _, message in model.responses:
        failed_records = [row[-1] for row in model.rejected if row[0] == request_id]
        response = {
            "success": success,
            "message": message,
            "failed_records": failed_records,
        }
        expected.append(
            (request_id, status, response if message else {"detail": status})
        )
    rows = sorted(tuples(run(dry_runs.ingest_response_documents)))
    assert [(*row[:2], json.loads(row.document)) for row in rows] == expected


def test_abort_causes(run, data):
    assert_result(
        run(dry_runs.ingest_abort_causes),
        "request_id bigint, pos int, table_name string, cause string",
        models.Ingest(data).causes,
    )


def test_failed_records_preserve_original_payload(run, data):
    failed_df = run(dry_runs.ingest_failed_records)
    assert failed_df.columns == [
        "request_id",
        "pos",
        "table_name",
        "reason",
        "record_json",
    ]
    parsed = [
        (*row[:-1], json.loads(row.record_json)) for row in sorted(tuples(failed_df))
    ]
    assert parsed == models.Ingest(data).rejected


def test_request_records(run, data):
    def get_expected_fields(table, record):
        required = models.COLUMNS[table][1:]
        hire_record = record if table == models.HIRES else {}
        return (
            text_or_none(record.get(required[0])),
            text_or_none(hire_record.get("hire_datetime")),
            *(models.whole(hire_record.get(key)) for key in models.PARENT_OF),
            ",".join(key for key in required if key not in record),
            ",".join(key for key in required if record.get(key, "absent") is None),
            len(set(record) - set(required)),
        )

    assert_result(
        run(dry_runs.request_records),
        "request_id bigint, pos int, table_name string, name string, hire_datetime string, "
        "department_id bigint, job_id bigint, absent_keys string, null_keys string, extra_keys int",
        [
            (*row[:3], *get_expected_fields(*row[2:]))
            for row in iter_request_records(data)
        ],
    )


def test_parse_hire_times(run, data):
    expected = []
    for request_id, pos, table, record in iter_request_records(data):
        text = text_or_none(record.get("hire_datetime"))
        if table == models.HIRES and text is not None:
            timestamp = models.iso_time(text)
            year_quarter = (
                (timestamp.year, (timestamp.month + 2) // 3)
                if timestamp
                else (None, None)
            )
            expected.append((request_id, pos, text, timestamp, *year_quarter))
    assert_result(
        run(dry_runs.parse_hire_times),
        "request_id bigint, pos int, time_text string, hire_datetime timestamp, hire_year int, "
        "hire_quarter int",
        expected,
    )


LOG = [
    request(
        1,
        "hired_employees",
        hire(),
        hire(department_id=5),
        hire(id=500, note="ignored"),
    ),
    request(2, "departments", {"department": "Design"}),
    request(3, "hired_employees", hire(department_id=5), hire(name=None)),
    request(4, "people", hire()),
]


def test_rerun_after_interruption_applies_requests_exactly_once(
    spark, warehouse, stopped
):
    with stopped():
        apply.apply_requests(warehouse, make_df(spark, "insert_requests", LOG))
    assert contents(warehouse.snapshot()) == company.TABLES

    apply.apply_requests(warehouse, make_df(spark, "insert_requests", LOG))
    extended_log = [*LOG, request(5, "hired_employees", hire(department_id=5))]
    after = apply.apply_requests(
        warehouse, make_df(spark, "insert_requests", extended_log)
    )
    assert contents(after)[HIRES.name][8:] == [
        (9, "Ivy", JUNE, 1, 1),
        (10, "Ivy", JUNE, 1, 1),
        (11, "Ivy", JUNE, 5, 1),
    ]
    assert after.next_id(HIRES) == 12
    statuses = Counter(row.status for row in tuples(after[apply.RESPONSES]))
    assert statuses == {"committed": 3, "aborted": 1, "unknown_table": 1}
    assert sorted(tuples(after[apply.REFUSED_REQUESTS])) == [
        (*LOG[2], ["name_type"]),
        (*LOG[3], ["unknown_table"]),
    ]


def test_second_retry_loads_nothing(spark, warehouse):
    apply.apply_requests(warehouse, make_df(spark, "insert_requests", LOG))
    assert [(row.id, row.pos) for row in tuples(apply.retry_rejects(warehouse))] == [
        (11, 1)
    ]
    assert warehouse.snapshot()[apply.REJECTED_RECORDS].isEmpty()
    assert apply.retry_rejects(warehouse).isEmpty()


def test_hires_cannot_reference_dimensions_preloaded_from_later_requests(
    spark, tmp_path
):
    data = Dataset.write(tmp_path, **company.TABLES, insert_requests=LOG)
    apply.ingest_dimension_records(spark, data.path, tmp_path / "tables")
    inserted_df = apply.ingest_hire_records(spark, data.path, tmp_path / "tables")
    assert [row[:3] for row in sorted(tuples(inserted_df))] == [(9, 1, 0), (10, 1, 2)]


def spelled(*fields):
    """Build a single-hire request body with raw JSON ``fields`` appended to the record."""
    record = ", ".join([json.dumps(hire())[:-1], *fields]) + "}"
    return f'{{"table": "hired_employees", "data": [{record}]}}'


def write_request_dataset(directory, bodies):
    log = [(request_id, JUNE, body) for request_id, body in enumerate(bodies)]
    departments = [*company.DEPARTMENTS, (2**53, "Far"), (2**53 + 3, "Further")]
    tables = company.TABLES | {"departments": departments}
    return Dataset.write(directory, **tables, insert_requests=log).path


def test_json_parsing_preserves_precision_and_accepts_large_payloads(spark, tmp_path):
    outcomes = {
        f'"note": "{"x" * 21_000_000}"': ("committed", 1),
        f'"note": {"[" * 1100}{"]" * 1100}': ("committed", 1),
        f'"note": {"7" * 1100}': ("committed", 1),
        f'"{"k" * 60_000}": 1': ("committed", 1),
        f'"department_id": {2**53 + 1}e0': ("committed", 0),
        f'"department_id": {2**53 + 3}e0': ("committed", 1),
        '"department_id": 1e-400': ("aborted", 0),
        '"note": NaN': ("malformed", 0),
    }
    responses_df = dry_runs.ingest_responses(
        spark, write_request_dataset(tmp_path, map(spelled, outcomes))
    )
    assert [(row.status, row.inserted) for row in sorted(tuples(responses_df))] == [
        *outcomes.values()
    ]


def test_rejected_records_preserve_numeric_precision_and_escapes(spark, tmp_path):
    notes = [
        "1e999",
        "1" * 43,
        '"\\ud800"',
        "0.1234567890123456789012345678901234567891",
    ]
    bodies = [spelled('"job_id": 99', f'"note": {note}') for note in notes]
    failed_rows = sorted(
        tuples(
            dry_runs.ingest_failed_records(
                spark, write_request_dataset(tmp_path, bodies)
            )
        )
    )
    assert [
        json.loads(row.record_json, parse_float=Decimal) for row in failed_rows
    ] == [json.loads(body, parse_float=Decimal)["data"][0] for body in bodies]


def test_json_lines_are_loaded_per_batch(run, data):
    dimensions = {key: dict(data[table]) for key, table in models.PARENT_OF.items()}

    def get_reject_reason(row):
        if None in row[3:]:
            return "missing_field"
        has_valid_references = all(
            getattr(row, key) in ids for key, ids in dimensions.items()
        )
        return None if has_valid_references else "unknown_reference"

    lines = sorted(data["staged_hires"], key=lambda row: (row.batch_id, row.row_no))
    aborted_batches = {
        row.batch_id
        for row in lines
        if not get_reject_reason(row) and not models.fits_name_limit(row.name)
    }
    id_sequence = count(max((row.id + 1 for row in data[HIRES.name]), default=2000))
    expected = []
    for row in lines:
        outcome = get_reject_reason(row) or (
            "aborted" if row.batch_id in aborted_batches else "loaded"
        )
        inserted_row = (
            (next(id_sequence), row.name[:255], *row[4:])
            if outcome == "loaded"
            else [None] * 5
        )
        expected.append((*row[:2], outcome, *inserted_row))
    schema = f"row_no bigint, batch_id bigint, outcome string, {models.HIRE_SCHEMA}"
    assert_result(run(files.ingest_json_files), schema, expected)


def test_rerun_loads_json_lines_exactly_once(warehouse, tmp_path, stopped):
    lines = [json.dumps(hire(batch_id=1, row_no=1)), "not JSON", "", json.dumps(hire())]
    (tmp_path / "lines").write_text("\n".join(lines))
    with stopped(after=True):
        files.apply_json_lines(warehouse, f"{tmp_path}/lines")
    after = files.apply_json_lines(warehouse, f"{tmp_path}/lines")
    assert contents(after)[HIRES.name][8:] == [(9, "Ivy", JUNE, 1, 1)]
    assert [row.reason for row in tuples(after[files.REJECTED_LINES])] == [
        "malformed"
    ] * 2


def test_request_body_files_are_applied_once_in_filename_order(warehouse, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "a.json").write_text(LOG[1][2].replace(", ", ",\n"))
    (input_dir / "b.json").write_text(spelled('"department_id": 5'))
    files.apply_body_files(warehouse, str(input_dir))
    (input_dir / "0.json").write_text(spelled('"name": "Jo"'))
    after = files.apply_body_files(warehouse, str(input_dir))
    assert contents(after)[HIRES.name][8:] == [
        (9, "Ivy", JUNE, 5, 1),
        (10, "Jo", JUNE, 1, 1),
    ]
