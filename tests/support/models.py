"""Brute-force, row-by-row reference implementations of jobs that SQL cannot express."""

import csv
import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import combinations

from pandas._libs.parsers import STR_NA_VALUES

HIRES = "hired_employees"
COLUMNS = {
    "departments": ["id", "department"],
    "jobs": ["id", "job"],
    HIRES: ["id", "name", "hire_datetime", "department_id", "job_id"],
}
HIRE_SCHEMA = "id bigint, name string, hire_datetime timestamp, department_id bigint, job_id bigint"
PARENT_OF = {"department_id": "departments", "job_id": "jobs"}
FIRST_IDS = {"departments": 13, "jobs": 184, HIRES: 2000}

_ISO = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:.(\d\d)(?::(\d\d)(?::(\d\d)(?:\.(\d{3}|\d{6}))?)?)?"
    r"(?:([+-])(\d\d):([0-5]\d)(?::([0-5]\d))?)?)?",
    re.ASCII | re.DOTALL,
)


def iso_time(text):
    match = _ISO.fullmatch(text.replace("Z", "+00:00"))
    if not match:
        return None
    *fields, fraction, sign, hours, minutes, seconds = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes), seconds=int(seconds))
    try:
        local_time = datetime(
            *map(int, fields), int(fraction.ljust(6, "0")), tzinfo=timezone.utc
        )
    except ValueError:
        return None
    if offset > timedelta(hours=18):
        return None
    return local_time + offset if sign == "-" else local_time - offset


def fits_name_limit(name):
    return len(name.rstrip(" ")) <= 255


def whole(value):
    is_number = isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)
    if is_number and -(2**63) <= value < 2**63 and value == int(value):
        return int(value)
    return None


def stacked(tables):
    """Union the three tables, prefixing rows with the table name and null-padding to hire width."""
    return [
        (name, *row, None, None, None)[:6] for name in COLUMNS for row in tables[name]
    ]


def quarter_report(hires):
    """Count the ``(key, timestamp)`` pairs in 2021 by key and quarter."""
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for key, hired_at in hires:
        if hired_at.year == 2021:
            counts[key][(hired_at.month - 1) // 3] += 1
    return counts


@dataclass
class CsvRecord:
    """A parsed CSV row. ``cells`` are null if missing; ``values`` are also null if invalid."""

    extract: int
    table: str
    shape: str
    cells: dict
    values: dict

    def padded(self, values):
        return (self.extract, self.table, *[*values, None, None, None][:5])


def csv_records(data, table, parse_time=iso_time):
    def parse_cell(column, text):
        if text is None:
            return None
        if column == "hire_datetime":
            return parse_time(text)
        if column.endswith("id"):
            is_number = re.fullmatch(r" *[+-]?[0-9]+(\.0+)? *", text)
            return whole(Decimal(text)) if is_number else None
        return text[:255] if fits_name_limit(text) else None

    records, columns = [], COLUMNS[table]
    for _, extract_id, line in data[f"{table}_csv"]:
        if line.strip(" "):
            raw_cells = next(csv.reader([line]))
            normalized_cells = [
                None if text in STR_NA_VALUES else text for text in raw_cells
            ]
            cells = dict(zip(columns, normalized_cells + [None] * len(columns)))
            shape = "incomplete" if None in cells.values() else "complete"
            shape = "wide" if len(raw_cells) > len(columns) else shape
            values = {
                column: parse_cell(column, text) for column, text in cells.items()
            }
            records.append(CsvRecord(extract_id, table, shape, cells, values))
    return records


class Migration:
    def __init__(self, data):
        self.extracts = {
            row.extract_id for table in COLUMNS for row in data[f"{table}_csv"]
        }
        self.records = [
            record for table in COLUMNS for record in csv_records(data, table)
        ]
        self.complete = [
            record for record in self.records if record.shape == "complete"
        ]
        self.violations = list(self._violations())
        self.aborted = {violation[0] for violation in self.violations}
        self.loaded = [
            record for record in self.complete if record.extract not in self.aborted
        ]

    def _violations(self):
        id_counts = Counter((r.extract, r.table, r.values["id"]) for r in self.complete)
        name_counts = Counter(
            (r.extract, r.table, r.cells[COLUMNS[r.table][1]][:255])
            for r in self.complete
        )
        for r in self.records:
            if r.shape == "wide":
                yield r.extract, r.table, r.cells["id"], None, "extra_cells", None
        for r in self.complete:
            for column, text in r.cells.items():
                value, violations = r.values[column], []
                if value is None:
                    non_id_violation = (
                        "bad_timestamp" if column == "hire_datetime" else "too_long"
                    )
                    violations.append(
                        "bad_number" if column.endswith("id") else non_id_violation
                    )
                elif column == "id" and id_counts[r.extract, r.table, value] > 1:
                    violations.append("repeated_id")
                elif (
                    column in PARENT_OF
                    and not id_counts[r.extract, PARENT_OF[column], value]
                ):
                    violations.append("unknown_reference")
                if (
                    column in ("department", "job")
                    and name_counts[r.extract, r.table, text[:255]] > 1
                ):
                    violations.append("repeated_name")
                for violation in violations:
                    yield r.extract, r.table, r.cells["id"], column, violation, text

    def summary(self):
        for extract_id in self.extracts:
            for table in COLUMNS:
                file_key = extract_id, table
                shapes = [
                    r.shape for r in self.records if (r.extract, r.table) == file_key
                ]
                ids = [
                    r.values["id"]
                    for r in self.loaded
                    if (r.extract, r.table) == file_key
                ]
                status, next_id = (
                    ("loaded", max(ids) + 1) if ids else ("skipped", FIRST_IDS[table])
                )
                if extract_id in self.aborted:
                    status, next_id = "aborted", None
                rejected_count = shapes.count("incomplete")
                yield extract_id, table, status, len(shapes), rejected_count, len(
                    ids
                ), next_id


def requests(data):
    """Yield ``(request_id, received_at, table, records)`` in order; table is None if malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    for request_id, received_at, body in sorted(set(data["insert_requests"])):
        try:
            payload = json.loads(body, parse_constant=reject_constant)
            table, records = payload["table"], payload["data"]
        except (ValueError, TypeError, KeyError):
            table = records = None
        is_record_list = isinstance(records, list) and all(
            isinstance(r, dict) for r in records
        )
        is_well_formed = is_record_list and isinstance(table, str)
        yield (
            request_id,
            received_at,
            *((table, records) if is_well_formed else (None, [])),
        )


class Ingest:
    """Reference model that applies a request log one request and one record at a time."""

    def __init__(self, data):
        self.names = {table: dict(data[table]) for table in PARENT_OF.values()}
        self.next_ids = {
            table: max((row.id + 1 for row in data[table]), default=FIRST_IDS[table])
            for table in COLUMNS
        }
        self.added = []
        self.responses = []
        self.rejected = []
        self.causes = []
        for request_id, _, table, records in requests(data):
            self.responses.append(
                (request_id, table, *self._apply(request_id, table, records))
            )

    def added_hires(self):
        return [row[1:] for row in self.added if row[0] == HIRES]

    def retry(self):
        initial_count = len(self.added)
        for request_id, pos, table, reason, record in self.rejected:
            if reason == "unknown_reference" and not self._flaw(table, record, []):
                self._add(table, request_id, pos, record)
        return [row[1:] for row in self.added[initial_count:]]

    def _apply(self, request_id, table, records):
        if table not in COLUMNS:
            return (
                "malformed" if table is None else "unknown_table",
                False,
                0,
                None,
                None,
            )
        accepted = []
        rejected = []
        abort_causes = []
        seen_names = []
        for pos, record in enumerate(records):
            error = self._flaw(table, record, seen_names)
            if error in ("missing_field", "bad_timestamp", "unknown_reference"):
                rejected.append((request_id, pos, table, error, record))
            elif error:
                abort_causes.append((request_id, pos, table, error))
            else:
                accepted.append((pos, record))
        self.causes += abort_causes
        if abort_causes:
            return "aborted", False, 0, None, None
        self.rejected += rejected
        for pos, record in accepted:
            self._add(table, request_id, pos, record)
        message = f"{len(accepted)} records inserted into {table}"
        return "committed", bool(accepted), len(accepted), len(rejected), message

    def _flaw(self, table, record, seen_names):
        if any(key not in record for key in COLUMNS[table][1:]):
            return "missing_field"
        if table == HIRES:
            if not isinstance(record["hire_datetime"], str):
                return "time_type"
            if iso_time(record["hire_datetime"]) is None:
                return "bad_timestamp"
            if any(
                record[key] is not None and whole(record[key]) is None
                for key in PARENT_OF
            ):
                return "reference_type"
            if any(
                record[key] not in self.names[parent]
                for key, parent in PARENT_OF.items()
            ):
                return "unknown_reference"
        name = record[COLUMNS[table][1]]
        if not isinstance(name, str):
            return "name_type"
        if not fits_name_limit(name):
            return "too_long"
        if table != HIRES:
            if name[:255] in seen_names or name[:255] in self.names[table].values():
                return "repeated_name"
            seen_names.append(name[:255])
        return None

    def _add(self, table, request_id, pos, record):
        id_ = self.next_ids[table]
        name = record[COLUMNS[table][1]][:255]
        rest = [None] * 3
        self.next_ids[table] += 1
        if table == HIRES:
            rest = [
                iso_time(record["hire_datetime"]),
                *(whole(record[key]) for key in PARENT_OF),
            ]
        else:
            self.names[table][id_] = name
        self.added.append((table, id_, request_id, pos, name, *rest))


def within_one_edit(a, b):
    """Return whether the Levenshtein distance between two strings is at most one."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted([a, b], key=len)
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def duplicate_clusters(hires):
    """Return ``(id, cluster_id, cluster_size)`` by comparing all pairs per department and job."""
    blocks, cluster_by_id = defaultdict(list), {}
    for id_, name, hired_at, *block in hires:
        blocks[tuple(block)].append((id_, name.strip(" ").lower(), hired_at))
    for block in blocks.values():
        for a, b in combinations(block, 2):
            if abs(a[2] - b[2]) <= timedelta(hours=24) and within_one_edit(a[1], b[1]):
                left = cluster_by_id.get(a[0], {a[0]})
                right = cluster_by_id.get(b[0], {b[0]})
                if left is not right:
                    merged = left | right
                    cluster_by_id.update(dict.fromkeys(merged, merged))
    return [(id_, min(cluster), len(cluster)) for id_, cluster in cluster_by_id.items()]
