"""A small dataset for all input tables in which nearly every row is an edge case.

All names, requests and malformed lines are synthetic test data.
"""

import json
from datetime import timedelta
from random import Random

from tests.support.data import utc

MAX_LENGTH_NAME = "é" * 254 + "😀"
PADDED_NAME = "x" * 250 + " " * 20
TOO_LONG_NAME = "y" * 256

DEPARTMENTS = [
    (-3, "Sales"),
    (1, "sales"),
    (2, " Sales  "),
    (5, "Caf\u00e9"),
    (6, "Cafe\u0301"),
    (7, 'Post, "Last\\Mile"'),
    (8, "\U0001f600 Fun"),
    (9, "\uff5e Tilde\t"),
    (11, MAX_LENGTH_NAME),
    (2**40, "Idle"),
]
JOBS = [
    (0, "Clerk"),
    (1, "clerk"),
    (2, "Night  Clerk"),
    (3, "night clerk"),
    (4, ""),
    (9, "Idle"),
]
PERSON_NAMES = [
    "",
    " ",
    "a",
    "b",
    "ab",
    "Ann Lee",
    "ann lee ",
    "Ann Le",
    "Anne Lee",
    "Ann Lea",
    "Bnn Lea",
    "NA",
    "tab\there",
    "line\nbreak",
    "😀x",
    "😁x",
    "x",
    "Ünal",
    "ünal",
    "Unal",
    MAX_LENGTH_NAME,
]
BOUNDARY_TIMES = [
    "2021-01-01",
    "2021-04-01",
    "2021-07-01T05:00",
    "2021-10-01",
    "2022-01-01",
    "2022-01-01T06:00",
    "2020-11-01",
    "2020-01-01",
    "2019-06-01",
    "2017-03-01",
    "1970-01-01",
    "2121-01-01",
    # Hours repeated or skipped by North American DST transitions.
    "2021-11-07T06:30",
    "2021-03-14T02:30",
]
VALID_TIMES = [
    "2021-06-15",
    "2021-06-15 08",
    "2021-06-15T08:30+05:45",
    "2021-06-15_08:30:00.250Z",
    "2021-12-31T23:30:00-05:00",
    "2022-01-01T00+13:00",
    "2021-03-31T23:59:59.999999",
    "2021-06-15Z",
    "2021-06-15+02:00",
    "2021-06-15😀08:30",
    "2021-06-15T08:30:00-18:00",
    "2021-06-15T08:30:00+01:02:03",
    "2020-02-29T00:00:00Z",
    "1500-03-01T00:00:00Z",
]
INVALID_TIMES = [
    "2021",
    "2021-6-15",
    "20210615",
    " 2021-06-15",
    "2021-02-30",
    "2021-06-15T24:00",
    "soon",
    "2021-06-15T08:30:00.25Z",
    "2021-06-15T08:30:00+0200",
    "2021-06-15T08:30:00z",
    "0000-01-01",
    "2021-06-15T08:30:00+00:00Z",
    "2021-06-15T08:30:60",
    "2021-06-15T08:30+18:01",
    "٢٠٢١-06-15",
    "2021-06-15T",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "table=jobs",
    '{"table": "jobs"}',
    '{"data": []}',
    '{"table": "jobs", "data": null}',
    '{"table": "jobs", "data": {"job": "A"}}',
    '{"table": "jobs", "data": "[]"}',
    '{"table": "jobs", "data": ["{}"]}',
    '{"table": "jobs", "data": [{"job": "A"}, null]}',
    '{"table": "jobs", "data": [[]]}',
    '{"table": 3, "data": []}',
    '{"table": null, "data": []}',
    '{"Table": "jobs", "data": []}',
    '{"table": "jobs", "data": []} x',
    '{"table": "jobs", "data": []}]',
    '{"table": "jobs", "data": []}, 1',
    '{"table": "jobs", "data": []}{}',
    '[{"table": "jobs", "data": []}]',
    "{'table': 'jobs', 'data': []}",
    '{"table": "jobs", "data": [{"job": NaN}]}',
    '{"table": "jobs", "data": [{"job": "a\tb"}]}',
    '{"table": "jobs", "data": [{"job": "A"},]}',
    '{"table": "jobs", "data": [{"job": "A"',
]
UNUSUAL_BODIES = [
    '{"table": "Jobs", "data": [{"job": "A"}]}',
    '{"table": "", "data": []}',
    ' {"table": "jobs", "data": []}\n',
    '{"table": "hired_employees", "data": [], "extra": 1}',
    '{"table": "x", "table": "jobs", "data": [{"job": 1, "job": "Twice"}, {}]}',
    '{"table": "hired_employees", "data": [{"name": "E", "hire_datetime": "2021-06-15",'
    ' "department_id": 0.5e1, "job_id": -0.0}]}',
]


def edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    hires = _hires(rng)
    return {
        "departments": DEPARTMENTS,
        "jobs": JOBS,
        "hired_employees": hires,
        **_backups(rng, hires, damaged=seed % 2 == 1),
        **_extracts(rng),
        "insert_requests": _requests(rng),
        "staged_hires": _staged(rng, hires),
        "dimension_deletes": [
            (1, None),
            (1, 2),
            (None, None),
            (777, 888),
            (2**40, 2),
            (-3, None),
        ],
    }


def _hire_values(rng):
    offset_us = (
        rng.choice([-1, 0, 0, 1, 250_000])
        + rng.choice([0, 0, 1, 2, 7]) * 86_400_000_000
    )
    hired_at = utc(rng.choice(BOUNDARY_TIMES)) + timedelta(microseconds=offset_us)
    department_id = rng.choice(DEPARTMENTS[: rng.choice([1, 3, 9])])[0]
    job_id = rng.choice(JOBS[: rng.choice([1, 5])])[0]
    return rng.choice(PERSON_NAMES), hired_at, department_id, job_id


def _hires(rng):
    outliers = [
        -(2**62),
        -65_537,
        -1,
        0,
        65_535,
        65_536,
        2**32 - 1,
        2**32 + 1,
        2**48,
        2**53 + 1,
    ]
    rows = [
        (id_, *_hire_values(rng))
        for id_ in [*outliers, *rng.sample(range(1, 900), 700)]
    ]
    return rows + [(1000 + n, *rng.choice(rows[:3])[1:]) for n in range(90)]


def _backups(rng, hires, damaged):
    def serialize_row(row):
        return (*row[:2], row[2].isoformat() + "Z", *row[3:])

    def mutate_row(row):
        return (row[0], *(rng.choice(pair) for pair in zip(row[1:], _hire_values(rng))))

    rows = [mutate_row(row) if rng.random() < 0.3 else row for row in hires[::2]]
    rows += [(5000 + n, *_hire_values(rng)) for n in range(20)]
    rows += [(6000 + n, *_hire_values(rng)[:2], 50, 1) for n in range(5)]
    rows = [
        *map(serialize_row, rows),
        (hires[1][0], "Moved", "2021-05-01T02:00:00+02:00", 50, 1),
    ]
    departments = [
        (-3, "sales"),
        (1, "Sales"),
        *DEPARTMENTS[2:8],
        (11, MAX_LENGTH_NAME + " "),
        (50, "Closed"),
    ]
    jobs = [*JOBS[:3], (20, "Idle"), (21, TOO_LONG_NAME)]
    if damaged:
        departments += [(51, "Idle"), (52, MAX_LENGTH_NAME + "  ")]
        jobs = [*JOBS, (20, "Retired")]
        rows += [
            (hires[3][0], "Bad", "2021-02-30T00:00:00+00:00Z", 1, 1),
            (7001, "Bad", "2021-05-01T00:00:00Z", 50, 1),
            (7002, TOO_LONG_NAME, "2021-05-01T00:00:00.123+00:00Z", 404, 405),
            (7003, "Orphan", "2021-05-01T00:00:00+00:00Z", 50, 20),
            (7004, "Taken", "2021-05-01T00:00:00+00:00Z", 51, 1),
        ]
    return {
        "departments_backup": departments,
        "jobs_backup": jobs,
        "hired_employees_backup": rows,
    }


def _extracts(rng):
    parents = [
        "1,Sales",
        '2.0,"Post, ""Last"" Mile"',
        f" +3 ,{PADDED_NAME}",
        '4,"open',
        "5,NA",
        "6",
        "",
    ]
    names = [
        "Ann",
        '"Lee, Ann"',
        " ",
        'a"b',
        "back\\slash",
        '"""Q"""',
        MAX_LENGTH_NAME,
        PADDED_NAME,
        " NA",
        "\t",
    ]

    def make_hire_lines(count):
        lines = ["", "   ", ",,,,", '""', '9,"runs,to,the,end', "\t"]
        for id_ in range(1, count):
            cells = [
                rng.choice([f"{id_}", f"{id_}.00", f'" 0{id_}"']),
                rng.choice(names),
                rng.choice(VALID_TIMES),
                rng.choice(["1", "2.0", "3"]),
                rng.choice(["1", '"2"', "4"]),
            ]
            if rng.random() < 0.2:
                cells[rng.randrange(5)] = rng.choice(
                    ["", '""', "NA", '"null"', "#N/A N/A"]
                )
            lines.append(",".join(cells[: rng.choice([5] * 9 + [3])]))
        return lines

    invalid_lines = [
        "900,A,2021-06-15,1,1,",
        "901.5,A,2021-06-15,1,1",
        "9223372036854775808,A,2021-06-15,1,1",
        "902,A,2021-06-15,1e0,7.",
        "903,A,2021-06-15,5,99",
        f"904,{TOO_LONG_NAME},2021-06-15,1,1",
        "id,name,hire_datetime,department_id,job_id",
        ",,,,,",
        *(f"{910 + n},A,{time},1,1" for n, time in enumerate(INVALID_TIMES)),
    ]
    duplicates = [
        "950,A,2021-06-15,1,1",
        "950.0,A,2021-06-15T00:00Z,1,1",
        "950,B,2021-06-15,1,1",
    ] * 2
    extracts = {
        1: (parents, parents, make_hire_lines(150)),
        -2: (parents, parents, [*make_hire_lines(30), *invalid_lines]),
        3: (parents, parents, [*make_hire_lines(5), *duplicates]),
        4: (
            [*parents, "7,Sales", f"8,{PADDED_NAME} ", "1.0,Other"],
            parents,
            make_hire_lines(5),
        ),
        5: (parents, [], []),
        6: ([], [" "], []),
        7: ([], parents, ["1,A,2021-06-15,1,1"]),
        8: (["\ufeff1,Sales"], [], []),
        2**40: (parents, parents, make_hire_lines(20)),
    }
    tables = {}
    for index, name in enumerate(
        ["departments_csv", "jobs_csv", "hired_employees_csv"]
    ):
        lines = [
            (extract_id, line)
            for extract_id, files in extracts.items()
            for line in files[index]
        ]
        rng.shuffle(lines)
        tables[name] = [(line_no, *line) for line_no, line in enumerate(lines)]
    return tables


def _requests(rng):
    def sample(common, rare, rare_probability):
        return rng.choice(rare if rng.random() < rare_probability else common)

    def make_hire():
        invalid_ids = [None, None, 404, "1", True, 1.5, [1], 2**63]
        record = {
            "name": sample(
                [*PERSON_NAMES, PADDED_NAME],
                [None, 7, TOO_LONG_NAME, {"first": "A"}],
                0.05,
            ),
            "hire_datetime": sample(
                VALID_TIMES, [*INVALID_TIMES, None, 1623715200], 0.2
            ),
            "department_id": sample(
                [1, 2.0, -3, 5, 2**40 + 1, 2**40 + 4], invalid_ids, 0.05
            ),
            "job_id": sample([0, 1, 2, 3, 10, 14], invalid_ids, 0.05),
            **sample(
                [{}], [{"id": 5}, {"Name": "é", "more": {"job_id": [1.5, None]}}], 0.2
            ),
        }
        return {key: value for key, value in record.items() if rng.random() > 0.03}

    def make_parent(key):
        new_names = [f"New {number}" for number in range(25)]
        name = sample(
            [*new_names, PADDED_NAME, PADDED_NAME + " "],
            ["Idle", None, 4, TOO_LONG_NAME, MAX_LENGTH_NAME + " "],
            0.1,
        )
        return sample([{key: name}], [{}, {"name": name}], 0.1)

    bodies = MALFORMED_BODIES + UNUSUAL_BODIES
    for _ in range(150):
        table = rng.choice(["hired_employees"] * 3 + ["departments", "jobs"])
        size = rng.randint(1, 4)
        records = [
            make_hire() if table == "hired_employees" else make_parent(table[:-1])
            for _ in range(size)
        ]
        bodies.append(
            json.dumps({"table": table, "data": records}, ensure_ascii=size > 2)
        )
    bodies += rng.choices(bodies[-3:], k=60)
    rng.shuffle(bodies)

    def make_received_at():
        delay = timedelta(
            seconds=300 * rng.randrange(40), microseconds=rng.choice([0, 0, 1])
        )
        return utc("2022-02-01T22:00") + delay

    rows = [
        (2**34 * (n - 5), make_received_at(), body) for n, body in enumerate(bodies)
    ]
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def _staged(rng, hires):
    rows = []
    for row_no in rng.sample(range(-50, 10**12, 10**9), 400):
        existing_hire = rng.choice(hires)
        id_ = rng.choice([existing_hire[0], 3000, *rng.sample(range(3000, 5000), 8)])
        values = list(
            existing_hire if rng.random() < 0.05 else (id_, *_hire_values(rng))
        )
        if rng.random() < 0.15:
            values[rng.randrange(5)] = None
        if rng.random() < 0.1:
            index, value = rng.choice(
                [(1, TOO_LONG_NAME + " "), (1, PADDED_NAME), (3, 404), (4, 404)]
            )
            values[index] = value
        rows.append((row_no, rng.randrange(150), *values))
    return [*rows, (7, 999, None, None, None, None, None)]
