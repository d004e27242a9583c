"""Tests for reports and data quality checks on small tables with hand-computed results."""

from datetime import date, timedelta

import pytest

from starline.plans.backup import changes, restore
from starline.plans.maintenance import deletes
from starline.plans.quality import dimensions, hires, staged
from starline.plans.reporting import charts, quarters, rankings, trends
from tests.support import company
from tests.support.company import JUNE
from tests.support.data import Dataset, assert_same_rows, tuples, utc


@pytest.fixture
def check(spark, tmp_path):
    """Assert a query's result on the sample company dataset, with optional table overrides."""

    def assert_query_result(query, expected, **overrides):
        data = Dataset.write(tmp_path, **company.TABLES | overrides)
        assert_same_rows(tuples(query(spark, data.path)), expected)

    return assert_query_result


def build_hires(*groups):
    """Build hire rows from ``(count, hire_date, department_id, job_id)`` tuples."""
    rows = [
        (utc(day), *foreign_keys)
        for count, day, *foreign_keys in groups
        for _ in range(count)
    ]
    return [(hire_id, "Ana", *row) for hire_id, row in enumerate(rows)]


def test_rollup_has_subtotals_at_each_level(check):
    expected = [
        (3, 2020, "Training", "Analyst", 0, 0, 0, 1, 1),
        (3, 2021, "Legal", "Analyst", 0, 0, 2, 0, 2),
        (3, 2021, "Sales", "Analyst", 1, 1, 0, 0, 2),
        (3, 2021, "Sales", "Manager", 0, 0, 0, 1, 1),
        (3, 2021, "Support", "Manager", 0, 1, 0, 0, 1),
        (3, 2022, "Support", "Manager", 1, 0, 0, 0, 1),
        (2, 2020, "Training", None, 0, 0, 0, 1, 1),
        (2, 2021, "Legal", None, 0, 0, 2, 0, 2),
        (2, 2021, "Sales", None, 1, 1, 0, 1, 3),
        (2, 2021, "Support", None, 0, 1, 0, 0, 1),
        (2, 2022, "Support", None, 1, 0, 0, 0, 1),
        (1, 2020, None, None, 0, 0, 0, 1, 1),
        (1, 2021, None, None, 1, 2, 2, 1, 6),
        (1, 2022, None, None, 1, 0, 0, 0, 1),
        (0, None, None, None, 2, 2, 2, 2, 8),
    ]
    check(quarters.hiring_rollup, expected)


def test_hire_details_use_utc_quarter_boundaries(check):
    expected = [
        (2, "Bo", utc("2021-04-01T00:30"), 1, "Sales", 1, "Analyst", 2021, 2),
        (5, "Ed", utc("2021-09-30T23:59:59.5"), 2, "Legal", 1, "Analyst", 2021, 3),
        (8, "Hal", utc("2020-12-31T23:59:59"), 4, "Training", 1, "Analyst", 2020, 4),
    ]
    check(quarters.hire_details, expected, hired_employees=company.HIRES[1::3])


def test_chart_zero_fills_quarters_and_excludes_idle_departments(check):
    counts = {"Sales": [1, 1, 0, 1], "Legal": [0, 0, 2, 0], "Support": [0, 1, 0, 0]}
    expected = [
        (f"q{n}", name, count)
        for name in counts
        for n, count in enumerate(counts[name], 1)
    ]
    check(charts.quarter_chart_data, expected)


def test_streak_resets_on_tie_or_year_without_hires(check):
    sales_hires = {2017: 3, 2018: 2, 2019: 1, 2020: 4, 2022: 2}
    groups = [(n, f"{year}-06-01", 1, 1) for year, n in sales_hires.items()]
    groups += [(1, f"{year}-06-01", 2, 1) for year in sales_hires]
    expected = [
        (2017, 1, "Sales", 3, 2.0, 1),
        (2018, 1, "Sales", 2, 1.5, 2),
        (2020, 1, "Sales", 4, 2.5, 1),
        (2022, 1, "Sales", 2, 1.5, 1),
    ]
    check(
        rankings.departments_above_average_by_year,
        expected,
        hired_employees=build_hires(*groups),
    )


TIED_JOBS = {
    "jobs": [*company.JOBS, (3, "Cook"), (4, "Pilot")],
    "hired_employees": build_hires(
        *(
            (count, "2021-06-01", 1, job_id)
            for job_id, count in enumerate([1, 3, 3, 1], 1)
        ),
        (2, "2021-06-01", 2, 3),
        (2, "2021-06-01", 2, 4),
        (9, "2020-12-31", 2, 4),
    ),
}


def test_jobs_equal_to_department_average_are_excluded(check):
    expected = [(1, 2, "Sales", "Manager", 3, 2.0), (1, 3, "Sales", "Cook", 3, 2.0)]
    check(rankings.jobs_above_department_average, expected, **TIED_JOBS)


def test_top_jobs_break_ties_by_lowest_id(check):
    expected = [
        (1, 1, "Sales", 2, "Manager", 3, 3 / 8),
        (1, 2, "Sales", 3, "Cook", 3, 3 / 8),
        (1, 3, "Sales", 1, "Analyst", 1, 1 / 8),
        (2, 1, "Legal", 3, "Cook", 2, 0.5),
        (2, 2, "Legal", 4, "Pilot", 2, 0.5),
    ]
    check(rankings.top_jobs_per_department, expected, **TIED_JOBS)


def test_trend_zero_fills_months_and_looks_back_to_prior_year(check):
    counts = {"2020-01": 2, "2020-03": 1, "2020-12": 3, "2021-01": 3, "2021-04": 6}
    sales_trend = [
        (3, 3, 2.0, 2, 0.5),
        (0, 3, 2.0, 0, None),
        (0, 3, 1.0, 1, -1.0),
        (6, 9, 2.0, 0, None),
        *[(0, 9, 2.0, 0, None)] * 2,
        *[(0, 9, 0.0, 0, None)] * 5,
        (0, 9, 0.0, 3, -1.0),
    ]
    expected = [
        (1, date(2021, month, 1), *row) for month, row in enumerate(sales_trend, 1)
    ]
    expected += [
        (2, date(2021, month, 1), 0, 0, 0.0, 0, None) for month in range(1, 13)
    ]
    check(
        trends.monthly_hiring_trend,
        expected,
        departments=company.DEPARTMENTS[:2],
        hired_employees=build_hires(
            *((n, f"{month}-15", 1, 1) for month, n in counts.items())
        ),
    )


def test_spike_baseline_uses_same_weekday_of_prior_eight_weeks(check):
    counts = {"01-04": 8, "03-01": 5, "03-08": 4, "03-09": 2, "03-10": 3}
    expected = [
        (1, date(2021, 1, 4), 8, 0.0),
        (1, date(2021, 3, 8), 4, 5 / 8),
        (1, date(2021, 3, 10), 3, 0.0),
    ]
    groups = [(n, f"2021-{day}", 1, 1) for day, n in counts.items()]
    check(trends.hiring_spike_days, expected, hired_employees=build_hires(*groups))


STAGED_HIRES = [
    (1, 1, *company.HIRES[0]),
    (2, 1, 2, "Bob", JUNE, 1, 1),
    (3, 1, 20, "x" * 256 + "  ", JUNE, 9, 1),
    (4, 2, 20, "x" * 255 + "  ", JUNE, None, 9),
    (5, 2, None, None, JUNE, 1, None),
    (6, 2, 21, "", None, 1, 1),
    (7, 2, 21, "", None, 1, 1),
]


def test_column_check_reports_every_null_and_length_violation(check):
    nulls = [(4, "department_id"), (5, "id"), (5, "name"), (5, "job_id")]
    nulls += [(6, "hire_datetime"), (7, "hire_datetime")]
    expected = [
        (3, "name", 1, "too_long", 256),
        *((*cell, 2, "null_value", None) for cell in nulls),
    ]
    check(staged.check_columns, expected, staged_hires=STAGED_HIRES)


def test_unique_check_distinguishes_exact_duplicates_from_conflicts(check):
    expected = [
        (1, 1, 1, 1, True, 1),
        (2, 1, 1, 2, True, 2),
        (20, 2, 2, 3, False, 2),
        (21, 2, 1, 6, False, 1),
    ]
    check(staged.check_unique, expected, staged_hires=STAGED_HIRES)


def test_null_foreign_key_is_reported_as_orphan(check):
    expected = [
        (3, 20, 9, 1, True, False),
        (4, 20, None, 9, True, True),
        (5, None, 1, None, False, True),
    ]
    check(staged.fk_orphans, expected, staged_hires=STAGED_HIRES)


def test_duplicate_hires_require_exact_name_and_timestamp_match(check):
    rows = [(id_, "Ana", JUNE, 1, 1) for id_ in (5, 2, 9)]
    rows += [(3, "ana", JUNE, 1, 1), (4, "Ana", JUNE + timedelta(microseconds=1), 1, 1)]
    check(hires.duplicate_hires, [(5, 2, 3), (9, 2, 3)], hired_employees=rows)


def test_frequent_names_include_empty_string(check):
    names = [""] * 4 + ["TBD"] * 5 + ["tbd", "TBD ", "Ana"]
    rows = [(hire_id, name, JUNE, 1, 1) for hire_id, name in enumerate(names)]
    check(hires.frequent_names, [("", 4), ("TBD", 5)], hired_employees=rows)


def test_lookalike_names_ignore_case_whitespace_and_unicode_form_but_not_accents(check):
    variants = [(3, "Caf\xe9  Team"), (7, " CAFE\u0301 team")]
    check(
        dimensions.lookalike_dimension_names,
        [
            ("departments", *row, "caf\xe9 team", 3, count)
            for row, count in zip(variants, [0, 2])
        ],
        departments=[*variants, (8, "Cafe Team")],
        jobs=[(1, "caf\xe9 team")],
        hired_employees=build_hires((2, "2019-01-01", 7, 1)),
    )


def test_idle_dimensions_report_hires_from_other_years(check):
    expected = [
        ("departments", 4, "Training", 1, utc("2020-12-31T23:59:59")),
        ("jobs", 3, "Pilot", 0, None),
    ]
    check(dimensions.idle_dimensions, expected, jobs=[*company.JOBS, (3, "Pilot")])


BACKUP_TABLES = {
    "departments_backup": [(1, "Legal"), (2, "Sales"), (5, "Support")],
    "jobs_backup": [(1, "x" * 256)],
    "hired_employees_backup": [
        (1, "Ana", "2021-01-01T00:00:00+00:00Z", 1, 1),
        (2, "Bo", "2021-03-31T23:59:59+00:00Z", 1, 1),
        (4, "Di", "soon", 2, 1),
        (6, "Flo", "2021-05-05T12:00:00+00:00Z", 3, 2),
        (30, "Jo", "2021-10-01T00:00:00+00:00Z", 5, 9),
    ],
}


def test_restore_conflicts_exclude_swapped_names(check):
    expected = [
        ("departments", 5, "repeated_name", 3),
        ("jobs", 1, "too_long", None),
        ("hired_employees", 4, "bad_timestamp", None),
        ("hired_employees", 30, "unknown_department", 5),
        ("hired_employees", 30, "unknown_job", 9),
    ]
    check(restore.restore_conflicts, expected, **BACKUP_TABLES)


def test_backup_consistency_ignores_live_tables(check):
    check(
        changes.backup_consistency,
        [(6, 3, 2, True, True), (30, 5, 9, False, True)],
        **BACKUP_TABLES,
    )


def test_restatement_distinguishes_moves_from_additions_and_removals(check):
    expected = [
        (1, 1, 2, 1, 0, 0, 0, 1),
        (1, 2, 0, 1, 0, 0, 1, 0),
        (1, 4, 0, 1, 1, 0, 0, 0),
        (2, 3, 0, 2, 1, 0, 1, 0),
        (3, 2, 1, 1, 0, 0, 0, 0),
        (5, 4, 1, 0, 0, 1, 0, 0),
    ]
    check(changes.report_restatement, expected, **BACKUP_TABLES)


def test_cascade_impact_counts_hires_in_overlapping_deletes(check):
    expected = [
        ("departments", 3, "Support", 2, 1, 2),
        ("departments", 9, None, 0, 0, 0),
        ("jobs", 2, "Manager", 3, 2, 2),
    ]
    delete_keys = [(3, 2), (3, None), (9, None), (None, None)]
    check(deletes.cascade_impact, expected, dimension_deletes=delete_keys)
