"""Ingest JSON Lines files and raw request body files that have no request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    trim,
    when,
)

from starline.functions.json_values import json_whole_number
from starline.functions.rules import any_null
from starline.functions.text import as_stored
from starline.functions.timestamps import format_iso_time
from starline.operators.constraints import flag_missing_parents, has_missing_parent
from starline.operators.groups import salted_join, salts_in_group
from starline.operators.merge import filter_unprocessed
from starline.operators.numbering import number_rows
from starline.operators.projection import union_all
from starline.plans.ingest.apply import stage_requests
from starline.plans.ingest.rules import (
    FIRST_FILE_REQUEST_ID,
    is_abort_error,
    field_flaw,
    name_flaw,
)
from starline.schema import BODY_FILES, HIRES, LINE_BATCHES, RESPONSES, STAGED_HIRES
from starline.sources.requests import read_hire_records
from starline.sources.scratch import Scratch
from starline.sources.tables import Tables, open_tables, working_copy
from starline.sources.warehouse import Snapshot, Warehouse

REJECTED_LINES = "rejected_lines"

# Composite key of a line: its batch and position in that batch. New ids are assigned in this order.
_LINE_KEY = ("batch_id", "row_no")


def apply_json_lines(warehouse: Warehouse, path: str) -> Snapshot:
    """Ingest JSON Lines files of hire records, each keyed by ``batch_id`` and ``row_no``.

    A batch is validated like a request and committed atomically, but can be any size and span any
    number of files. Batches already logged are skipped. Lines that fail to load are quarantined
    with a ``reason``, which is ``malformed`` if the line is not a JSON object with both keys.
    """
    draft = warehouse.begin()
    lines = draft.spark.read.text(path).select(col("value").alias("line"))
    with Scratch(draft.spark) as scratch:
        validated_df = scratch.keep(_validate_lines(lines, draft))
        unprocessed_df = filter_unprocessed(
            validated_df.dropna(subset="batch_id"), draft.get(LINE_BATCHES), "batch_id"
        )
        batches = scratch.keep(
            unprocessed_df.groupBy("batch_id").agg(
                (count_if(is_abort_error()) > 0).alias("aborted"),
                count("*").alias("lines"),
                count("flaw").alias("flawed"),
                salts_in_group("row_no"),
            )
        )
        batch_statuses = batches.drop("lines", "flawed")
        classified_df = salted_join(
            unprocessed_df, batch_statuses, ["batch_id"], "row_no"
        ).withColumn("reason", coalesce("flaw", when(col("aborted"), "batch_aborted")))
        accepted_df = classified_df.filter(isnull("reason")).select(
            *HIRES.value_columns, *_LINE_KEY
        )
        unbatched_df = validated_df.filter(isnull("batch_id")).withColumnRenamed(
            "flaw", "reason"
        )
        new_unbatched_df = filter_unprocessed(
            unbatched_df, draft.get(REJECTED_LINES), "line"
        )
        rejected_df = union_all(
            [classified_df.dropna(subset="reason"), new_unbatched_df]
        )
        draft.append_all(
            {
                HIRES.name: number_rows(
                    accepted_df, _LINE_KEY, "id", draft.next_id(HIRES), scratch
                ),
                REJECTED_LINES: rejected_df.select(*_LINE_KEY, "reason", "line"),
                LINE_BATCHES: batches.drop("row_no_salts"),
            }
        )
    return draft.commit()


def _validate_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    records = read_hire_records(lines.filter(trim("line") != ""), "line").withColumns(
        {key: json_whole_number(col("record")[key]) for key in _LINE_KEY}
    )
    error = coalesce(
        when(any_null(_LINE_KEY), "malformed"),
        field_flaw(),
        when(has_missing_parent(HIRES), "unknown_reference"),
        name_flaw(),
    )
    flagged_df = flag_missing_parents(records, HIRES, tables)
    validated_df = flagged_df.withColumns(
        {"flaw": error, "name": as_stored(col("name"))}
    )
    return validated_df.select(*_LINE_KEY, *HIRES.value_columns, "flaw", "line")


def apply_body_files(warehouse: Warehouse, path: str) -> Snapshot:
    """Apply files containing one request body each, exactly once and in path order.

    Each path is logged with its assigned ``request_id``, taken from a range reserved for files.
    """
    draft = warehouse.begin()
    bodies = draft.spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("body"),
    )
    max_request_id = (
        draft[RESPONSES].agg(F.max("request_id")).first()[0]
        if RESPONSES in draft
        else None
    )
    next_request_id = max(FIRST_FILE_REQUEST_ID, (max_request_id or 0) + 1)
    with Scratch(draft.spark) as scratch:
        new_files = filter_unprocessed(
            bodies.select("file"), draft.get(BODY_FILES), "file"
        )
        logged_files = draft.append(
            BODY_FILES,
            number_rows(new_files, ["file"], "request_id", next_request_id, scratch),
        )
    stage_requests(draft, bodies.join(logged_files, "file").drop("file"))
    return draft.commit()


def write_json_lines(hires: DataFrame, path: str) -> None:
    """Write hires as JSON Lines with microsecond timestamps, omitting null fields."""
    formatted_df = hires.withColumn(
        "hire_datetime", format_iso_time(col("hire_datetime"))
    )
    formatted_df.write.json(path, ignoreNullFields=True)


def ingest_json_files(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Ingest the staged hires as JSON Lines into a working copy and return each line's outcome.

    The outcome is ``missing_field``, ``unknown_reference``, ``aborted`` or ``loaded``. Loaded lines
    include the inserted hire.
    """
    tables = open_tables(spark, location)
    with Scratch(spark) as scratch:
        write_json_lines(tables[STAGED_HIRES], scratch / "lines")
        snapshot = apply_json_lines(
            working_copy(spark, tables, target), scratch / "lines"
        )
    loaded_df = snapshot.with_provenance(HIRES.name).dropna(subset="row_no")
    is_aborted = is_abort_error("reason") | (col("reason") == "batch_aborted")
    outcome = when(is_aborted, "aborted").otherwise(coalesce("reason", lit("loaded")))
    lines = union_all([loaded_df, snapshot[REJECTED_LINES]])
    return lines.select("row_no", "batch_id", outcome.alias("outcome"), *HIRES.columns)
