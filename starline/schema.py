"""Schemas and constraints for the three stored tables, and schemas for their inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maximum length, in characters, of a department, job or employee name.
MAX_NAME_LENGTH = 255
# Default reporting year.
REPORT_YEAR = 2021
MAX_ID = 2**63 - 1

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
INSTANT = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A column that references the id of ``parent``, with cascading deletes."""

    column: str
    parent: TableSpec

    @property
    def missing_flag(self) -> str:
        """Name of the boolean column that flags a missing parent row, such as ``no_job``."""
        return f"no_{self.parent.name_column}"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a stored table. ``id`` is the primary key and no column may be null.

    ``name_column`` is limited to ``MAX_NAME_LENGTH`` characters. ``first_id`` is the first id
    generated for a table that has never contained any rows.
    """

    name: str
    schema: StructType
    name_column: str
    first_id: int
    unique_names: bool = False
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """All columns except the primary key; these are the required fields of an insert."""
        return [column for column in self.columns if column != "id"]

    def id_after(self, max_id: int | None) -> int:
        """Return the next id after ``max_id``, or ``first_id`` if ``max_id`` is None."""
        return self.first_id if max_id is None else max_id + 1

    def columns_of(self, data_type: DataType) -> list[str]:
        return [field.name for field in self.schema if field.dataType == data_type]


DEPARTMENTS = TableSpec(
    name="departments",
    schema=build_schema(id=LONG, department=TEXT),
    name_column="department",
    first_id=13,
    unique_names=True,
)
JOBS = TableSpec(
    name="jobs",
    schema=build_schema(id=LONG, job=TEXT),
    name_column="job",
    first_id=184,
    unique_names=True,
)
DEPARTMENT_KEY = ForeignKey("department_id", DEPARTMENTS)
JOB_KEY = ForeignKey("job_id", JOBS)
HIRES = TableSpec(
    name="hired_employees",
    schema=build_schema(
        id=LONG, name=TEXT, hire_datetime=INSTANT, department_id=LONG, job_id=LONG
    ),
    name_column="name",
    first_id=2000,
    foreign_keys=(DEPARTMENT_KEY, JOB_KEY),
)

DIMENSIONS = (DEPARTMENTS, JOBS)
# Dependency order for loads and restores: parent tables before child tables.
TABLES = (*DIMENSIONS, HIRES)
TABLE_NAMES = tuple(spec.name for spec in TABLES)

REQUESTS = "insert_requests"
STAGED_HIRES = "staged_hires"
DIMENSION_DELETES = "dimension_deletes"
# Maps each landing table of raw CSV lines to its equivalent for branch office extracts.
BRANCH_LINES = {
    "departments_csv": "branch_departments_csv",
    "jobs_csv": "branch_jobs_csv",
    "hired_employees_csv": "branch_hires_csv",
}

# Hires are partitioned by UTC year and range-partitioned into files by this sort order. The id is
# the last key so that even a heavily skewed year, department and job splits into even-sized files.
HIRE_YEAR = "hire_year"
HIRE_ORDER = (HIRE_YEAR, "department_id", "job_id", "hire_datetime", "id")

RESPONSES = "request_responses"
REJECTED_RECORDS = "rejected_records"
BODY_FILES = "request_files"
LINE_BATCHES = "line_batches"
MERGED_ROWS = "merged_rows"
# Tables that track the input a warehouse has ingested, mapped to their key columns. Copies and
# backups include them to avoid ingesting the same input twice.
LEDGERS = {
    RESPONSES: "request_id",
    REJECTED_RECORDS: "request_id",
    BODY_FILES: "file",
    LINE_BATCHES: "batch_id",
    MERGED_ROWS: "source_row_no",
}


def table_spec(name: str) -> TableSpec:
    """Look up a stored table by its exact name."""
    for spec in TABLES:
        if spec.name == name:
            return spec
    raise ValueError(
        f"unknown table {name!r}; expected one of {', '.join(TABLE_NAMES)}"
    )


def _with_text_times(schema: StructType) -> StructType:
    return build_schema(
        **{f.name: TEXT if f.dataType == INSTANT else f.dataType for f in schema}
    )


# Explicit schemas avoid a footer-reading inference job per table and keep input types stable.
INPUT_SCHEMAS: dict[str, StructType] = {
    **{spec.name: spec.schema for spec in TABLES},
    **{f"{spec.name}_backup": _with_text_times(spec.schema) for spec in TABLES},
    **dict.fromkeys(
        [*BRANCH_LINES, *BRANCH_LINES.values()],
        build_schema(line_id=LONG, extract_id=LONG, line=TEXT),
    ),
    REQUESTS: build_schema(request_id=LONG, received_at=INSTANT, body=TEXT),
    STAGED_HIRES: StructType(
        [*build_schema(row_no=LONG, batch_id=LONG), *HIRES.schema]
    ),
    DIMENSION_DELETES: build_schema(department_id=LONG, job_id=LONG),
}
