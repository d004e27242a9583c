"""A synthetic company dataset small enough to calculate expected results by hand."""

import json

from tests.support.data import tuples, utc

DEPARTMENTS = [(1, "Sales"), (2, "Legal"), (3, "Support"), (4, "Training")]
JOBS = [(1, "Analyst"), (2, "Manager")]
HIRES = [
    (1, "Ana", utc("2021-01-01T00:00:00"), 1, 1),
    (2, "Bo", utc("2021-03-31T23:30:00-01:00"), 1, 1),
    (3, "Cy", utc("2022-01-01T00:30:00+01:00"), 1, 2),
    (4, "Di", utc("2021-07-01T00:00:00"), 2, 1),
    (5, "Ed", utc("2021-09-30T23:59:59.500"), 2, 1),
    (6, "Flo", utc("2021-05-05T12:00:00"), 3, 2),
    (7, "Gil", utc("2021-12-31T23:30:00-05:00"), 3, 2),
    (8, "Hal", utc("2020-12-31T23:59:59"), 4, 1),
]
TABLES = {"departments": DEPARTMENTS, "jobs": JOBS, "hired_employees": HIRES}

JUNE = utc("2021-06-01T10:00:00")


def hire(**overrides):
    """Build a valid hire record for an insert request, then apply any overrides."""
    record = {
        "name": "Ivy",
        "hire_datetime": JUNE.isoformat(),
        "department_id": 1,
        "job_id": 1,
    }
    return record | overrides


def request(request_id, table, *records):
    """Build a request log row."""
    return request_id, utc("2022-02-01"), json.dumps({"table": table, "data": records})


def contents(tables):
    """Collect the sorted rows of the three stored tables for comparison with ``TABLES``."""
    return {name: sorted(tuples(tables[name])) for name in TABLES}
