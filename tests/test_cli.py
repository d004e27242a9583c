"""End-to-end CLI test of the warehouse lifecycle."""

import json

import pyarrow.parquet as pq

from starline.cli import main
from starline.sources.warehouse import Warehouse
from tests.support.company import JUNE, contents, hire, request
from tests.support.data import to_arrow_table


def write_log(path, *requests):
    lines = [
        {"request_id": n, "received_at": ts.isoformat(), "body": b}
        for n, ts, b in requests
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(map(json.dumps, lines)))


def test_end_to_end_from_csv_to_report(spark, tmp_path):
    def run(command, *paths, options=""):
        return main(
            [command, *(str(tmp_path / path) for path in paths), *options.split()]
        )

    (tmp_path / "departments.csv").write_text("1,Sales\n")
    (tmp_path / "jobs.csv").write_text("1,Analyst\n")
    (tmp_path / "hired_employees.csv").write_text("1,Ana,Jan 5 2021,1,1\n")
    write_log(tmp_path / "log.json", request(1, "hired_employees", hire(job_id=2)))
    write_log(tmp_path / "inbox" / "log.json", request(2, "jobs", {"job": "Pilot"}))
    pq.write_table(
        to_arrow_table("staged_hires", [(1, 1, 7, "Jo", JUNE, 1, 1)]), tmp_path / "new"
    )
    pq.write_table(
        to_arrow_table("staged_hires", [(2, 2, 7, "Joe", JUNE, 1, 1)]), tmp_path / "fix"
    )
    pq.write_table(
        to_arrow_table("dimension_deletes", [(1, None)]), tmp_path / "deletes"
    )

    assert run("migrate", ".", "migrated") == 1
    assert run("migrate", ".", "migrated", options="--free-form-times") == 0
    assert run("init", "migrated", "tables", options="--extract 1") == 0
    assert run("ingest", "log.json", "tables", options="--format json") == 0
    assert run("stream", "inbox", "tables", "progress", options="--format json") == 0
    assert run("retry", "tables") == 0
    assert run("append", "new", "tables") == 0
    assert run("upsert", "fix", "tables") == 0
    assert run("backup", "tables", "backups") == 0
    assert run("delete", "deletes", "tables") == 0
    assert run("restore", "backups", "tables", options="--table hired_employees") == 1
    assert run("restore", "backups", "tables") == 0
    assert run("report", "tables", "report") == 0

    hires = contents(Warehouse(spark, tmp_path / "tables").snapshot())[
        "hired_employees"
    ]
    assert [row[:2] for row in hires] == [(1, "Ana"), (2, "Ivy"), (7, "Joe")]
    report = "".join(
        file.read_text() for file in sorted(tmp_path.glob("report/part-*"))
    )
    assert report.splitlines() == [
        '{"department":"Sales","job":"Analyst","q1":1,"q2":1,"q3":0,"q4":0}',
        '{"department":"Sales","job":"Pilot","q1":0,"q2":1,"q3":0,"q4":0}',
    ]
