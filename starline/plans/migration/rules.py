"""Migration validation rules for rejecting records and aborting extracts.

An incomplete record is *rejected*: it goes to the reject log and the load continues. A record with
extra cells, or a complete one that breaks a constraint, is a *violation* and aborts its whole
extract. All extracts are validated in the same jobs, with ``extract_id`` as part of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    try_add,
    when,
)

from starline.functions.rules import all_labels
from starline.operators.groups import find_duplicate_rows
from starline.operators.projection import (
    Finding,
    aliased,
    explode_findings,
    stack_tables,
    union_all,
)
from starline.schema import HIRES, INSTANT, TABLES, TableSpec
from starline.session import map_concurrently
from starline.sources.extracts import Dialect, cell, parse_records, invalid_cell_checks
from starline.sources.scratch import Scratch

# Parsed records, keyed by table name.
Records = Mapping[str, DataFrame]


def parse_extracts(
    get_lines: Callable[[TableSpec], DataFrame], dialect: Dialect, scratch: Scratch
) -> Records:
    """Parse and materialize all three tables once, for downstream validation and writes.

    Raw cell text is stored only if a log may need it and it cannot be derived from the typed value.
    """

    def parse(spec: TableSpec) -> DataFrame:
        time_columns = spec.columns_of(INSTANT)
        as_text = {
            cell(n): col(n).cast("string")
            for n in spec.columns
            if n not in time_columns
        }
        needs_raw = {raw: ~value.eqNullSafe(col(raw)) for raw, value in as_text.items()}
        needs_raw |= {
            cell(n): isnull(n) | (col("shape") != "complete") for n in time_columns
        }
        records = (
            parse_records(get_lines(spec), spec, dialect)
            .withColumns({raw: when(keep, col(raw)) for raw, keep in needs_raw.items()})
            .withColumn("record_no", monotonically_increasing_id())
        )
        materialized = scratch.keep(records.drop("line"))
        return materialized.withColumns(
            {raw: coalesce(raw, value) for raw, value in as_text.items()}
        )

    return {
        spec.name: df
        for spec, df in map_concurrently(scratch.spark, TABLES, parse).items()
    }


def filter_by_shape(records: DataFrame, shape: str) -> DataFrame:
    return records.filter(col("shape") == shape)


def reject_log(records: Records) -> DataFrame:
    """Return the raw cells of every incomplete record, with its ``missing_columns``."""

    def get_rejects(spec: TableSpec) -> DataFrame:
        cells = {name: col(cell(name)) for name in spec.columns}
        missing = all_labels({name: text.isNull() for name, text in cells.items()})
        incomplete = filter_by_shape(records[spec.name], "incomplete")
        return incomplete.select(
            "extract_id", *aliased(cells), missing.alias("missing_columns")
        )

    rejects = stack_tables(get_rejects)
    return rejects.select("extract_id", "table_name", *HIRES.columns, "missing_columns")


def violations(records: Records, scratch: Scratch | None = None) -> DataFrame:
    """Return one row per record, column and violated rule, listing every occurrence of a duplicate.

    ``scratch`` materializes duplicate ids for hires, the only table large enough to justify it.
    """
    violation_dfs = []
    for spec in TABLES:
        df = records[spec.name].withColumns(
            {"table_name": lit(spec.name), "record_id": col(cell("id"))}
        )
        violation_dfs.append(_row_level_violations(df, spec, records))
        violation_dfs.append(
            _duplicate_violations(
                df, "id", "repeated_id", scratch if spec is HIRES else None
            )
        )
        if spec.unique_names:
            violation_dfs.append(
                _duplicate_violations(df, spec.name_column, "repeated_name")
            )
    return union_all(violation_dfs)


_RECORD_KEY = ("extract_id", "table_name", "record_id")


def _violation_columns(violation: str, column: str | None) -> dict[str, Column]:
    return {
        "column_name": lit(column).cast("string"),
        "violation": lit(violation),
        "cell": col(cell(column)) if column else lit(None).cast("string"),
    }


def _row_level_violations(
    df: DataFrame, spec: TableSpec, records: Records
) -> DataFrame:
    """Find extra cells, invalid values and foreign keys with no parent in the same extract."""
    is_complete = col("shape") == "complete"
    findings: list[Finding] = [
        (col("shape") == "wide", _violation_columns("extra_cells", None))
    ]
    for column, (violation, is_invalid) in invalid_cell_checks(spec).items():
        findings.append(
            (is_complete & is_invalid, _violation_columns(violation, column))
        )
    for key in spec.foreign_keys:
        parents = filter_by_shape(records[key.parent.name], "complete").select(
            "extract_id",
            col("id").alias(key.column),
            lit(False).alias(key.missing_flag),
        )
        df = df.join(parents.distinct(), ["extract_id", key.column], "left")
        is_orphan = is_complete & isnotnull(key.column) & isnull(key.missing_flag)
        findings.append(
            (is_orphan, _violation_columns("unknown_reference", key.column))
        )
    return explode_findings(df, _RECORD_KEY, findings)


def _duplicate_violations(
    df: DataFrame, column: str, violation: str, scratch: Scratch | None = None
) -> DataFrame:
    complete = filter_by_shape(df, "complete")
    duplicates = find_duplicate_rows(
        complete, ["extract_id", column], "record_no", scratch=scratch
    )
    return duplicates.select(
        *_RECORD_KEY, *aliased(_violation_columns(violation, column))
    )


def summarize(records: Records, violations_df: DataFrame) -> DataFrame:
    """Return the status, next id and read, rejected and loaded counts per extract and table.

    ``next_id`` is null if the extract was aborted or the maximum 64-bit id has been loaded.
    """
    combined = union_all(
        [
            stack_tables(
                lambda spec: records[spec.name].select("extract_id", "shape", "id")
            ),
            violations_df.select("extract_id", "violation"),
        ]
    )

    def build_stats(spec: TableSpec) -> Column:
        shape = when(col("table_name") == spec.name, col("shape"))
        return struct(
            lit(spec.name).alias("table_name"),
            lit(spec.first_id).alias("first_id"),
            count_if(shape != "blank").alias("records"),
            count_if(shape == "incomplete").alias("rejected"),
            count_if(shape == "complete").alias("complete"),
            F.max(when(shape == "complete", col("id"))).alias("max_id"),
        )

    # Aggregate all tables in one row per extract so that a missing file still gets a summary row.
    extracts = combined.groupBy("extract_id").agg(
        (count("violation") > 0).alias("aborted"),
        array(*map(build_stats, TABLES)).alias("tables"),
    )
    aborted = col("aborted")
    complete = col("complete")
    status = when(aborted, "aborted").when(complete == 0, "skipped").otherwise("loaded")
    next_id = when(complete == 0, col("first_id")).otherwise(try_add("max_id", lit(1)))
    return extracts.select("extract_id", aborted, inline("tables")).select(
        "extract_id",
        "table_name",
        status.alias("status"),
        "records",
        "rejected",
        when(aborted, 0).otherwise(complete).alias("loaded"),
        when(~aborted, next_id).alias("next_id"),
    )
