"""Test reports against hand-computed results and check their sort order and query plans."""

import json

import pytest

from starline.plans.reporting import charts, exports, quarters, rankings
from tests.support import company
from tests.support.data import Dataset, final_plan, tuples


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return Dataset.write(tmp_path_factory.mktemp("company"), **company.TABLES).path


def tables_with_hire_counts(directory, counts):
    """Write a dataset where department ``n`` has ``counts[n]`` hires and return its path."""
    department_ids = [
        department for department, count in enumerate(counts) for _ in range(count)
    ]
    return Dataset.write(
        directory,
        departments=[
            (department, f"Unit {department}") for department in range(len(counts))
        ],
        hired_employees=[
            (n, "Ana", company.JUNE, department, 1)
            for n, department in enumerate(department_ids)
        ],
    ).path


def test_utc_offsets_shift_hires_across_quarters_and_years(spark, small):
    assert tuples(quarters.hires_by_quarter(spark, small)) == [
        ("Legal", "Analyst", 0, 0, 2, 0),
        ("Sales", "Analyst", 1, 1, 0, 0),
        ("Sales", "Manager", 0, 0, 0, 1),
        ("Support", "Manager", 0, 1, 0, 0),
    ]


def test_year_parameter_is_independent_of_session_time_zone(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    report_df = quarters.hires_by_quarter(spark, small, year=2020)
    assert tuples(report_df) == [("Training", "Analyst", 0, 0, 0, 1)]


def test_local_time_quarters_with_positive_utc_offset(spark, small):
    report_df = quarters.hires_by_quarter_local_time(spark, small, zone="Asia/Tokyo")
    assert tuples(report_df) == [
        ("Legal", "Analyst", 0, 0, 1, 1),
        ("Sales", "Analyst", 1, 1, 0, 0),
        ("Support", "Manager", 0, 1, 0, 0),
        ("Training", "Analyst", 1, 0, 0, 0),
    ]


def test_order_is_by_code_point_unless_a_collation_is_given(spark, tmp_path):
    departments = [(1, "sales"), (2, "Études"), (3, "Training")]
    path = Dataset.write(tmp_path, **company.TABLES | {"departments": departments}).path
    for collation, initials in [(None, "TssÉ"), ("en_USA", "ÉssT")]:
        report = tuples(quarters.hires_by_quarter(spark, path, collation=collation))
        assert "".join(row.department[0] for row in report) == initials


def test_above_average_excludes_department_equal_to_mean(spark, small):
    assert tuples(rankings.departments_above_average(spark, small)) == [(1, "Sales", 3)]


def test_above_average_is_empty_when_counts_are_equal(spark, tmp_path):
    assert rankings.departments_above_average(
        spark, tables_with_hire_counts(tmp_path, [3, 3, 0])
    ).isEmpty()


@pytest.mark.parametrize(
    "counts, label",
    [
        ([3] + [2] * 7, "2.12"),
        ([5] + [2] * 7, "2.38"),
        ([2999, 1], "1500.00"),
        ([2, 2, 1], "1.67"),
    ],
)
def test_mean_label_rounds_half_to_even(spark, tmp_path, counts, label):
    chart_df = charts.above_average_chart_data(
        spark, tables_with_hire_counts(tmp_path, counts)
    )
    assert tuples(chart_df)[0].label == f"Avg Hires: {label}"


def test_reports_and_exported_files_are_sorted(spark, data, tmp_path):
    by_quarter = tuples(quarters.hires_by_quarter(spark, data.path))
    above_average = tuples(rankings.departments_above_average(spark, data.path))
    assert by_quarter == sorted(by_quarter)
    assert above_average == sorted(above_average, key=lambda row: (-row.hired, row.id))

    for year in (2020, 2021):
        exports.report_json_export(spark, data.path, str(tmp_path), year=year)
    for name, rows in [
        ("hires_by_quarter", by_quarter),
        ("departments_above_average", above_average),
    ]:
        exported = b"".join(
            file.read_bytes() for file in sorted((tmp_path / name).glob("part-*"))
        )
        assert [json.loads(line) for line in exported.splitlines()] == [
            r._asdict() for r in rows
        ]


def test_quarter_report_pushes_down_year_filter_and_prunes_columns(spark, small):
    plan = final_plan(quarters.hires_by_quarter(spark, small))
    assert "GreaterThanOrEqual(hire_datetime," in plan
    assert (
        "ReadSchema: struct<hire_datetime:timestamp,department_id:bigint,job_id:bigint>"
        in plan
    )


def test_mean_reuses_exchange_instead_of_rescanning(spark, small):
    plan = final_plan(rankings.departments_above_average(spark, small))
    assert "ReusedExchange" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
