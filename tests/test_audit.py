"""Tests that the audit detects constraint violations introduced by an external writer."""

from starline.plans.quality.audit import audit_constraints
from tests.support.company import JUNE
from tests.support.data import Dataset, assert_matches_sql, tuples


def test_counts_every_violation_type(spark, tmp_path):
    data = Dataset.write(
        tmp_path,
        departments=[(1, "Sales"), (2, "Sales"), (None, None), (None, "x" * 256)],
        jobs=[(1, "Analyst"), (1, "Pilot")],
        hired_employees=[
            (1, None, JUNE, 1, 1),
            (1, "Bo", JUNE, 9, 1),
            (1, "Cy", JUNE, 1, None),
        ],
    )
    audit_df = audit_constraints(spark, data.path)
    assert_matches_sql(audit_df, data, audit_constraints)
    assert {row for row in tuples(audit_df) if row.violating_rows} == {
        ("departments", "id", "not_null", 2),
        ("departments", "department", "not_null", 1),
        ("departments", "department", "max_length", 1),
        ("departments", "department", "unique", 2),
        ("jobs", "id", "unique", 2),
        ("hired_employees", "id", "unique", 3),
        ("hired_employees", "name", "not_null", 1),
        ("hired_employees", "job_id", "not_null", 1),
        ("hired_employees", "department_id", "foreign_key", 1),
    }
