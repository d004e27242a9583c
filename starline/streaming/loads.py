"""Streaming loads of staged hires and CSV files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from starline.functions.rules import first_label
from starline.operators.constraints import flag_missing_parents, has_missing_parent
from starline.operators.merge import left_join_by_id, filter_unprocessed
from starline.plans.maintenance.upserts import merge_staged, latest_row_numbers
from starline.schema import HIRES, INPUT_SCHEMAS, MERGED_ROWS, STAGED_HIRES
from starline.session import run_concurrently
from starline.sources.extracts import (
    LINES_SCHEMA,
    STRICT,
    Dialect,
    preserve_leading_bom,
    parse_records,
    invalid_cell_checks,
)
from starline.sources.scratch import Scratch
from starline.sources.tables import Tables, open_tables, working_copy
from starline.sources.warehouse import Warehouse
from starline.streaming.feed import Feed
from starline.streaming.replay import INCREMENTS, replay, split_unordered

LANDED_HIRES = "landed_hires"
BAD_LINES = "quarantined_lines"

LANDED_COLUMNS = ("extract_id", *HIRES.columns)


def start_upserts(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Upsert incoming files of staged hires into the warehouse, one commit per micro-batch.

    The merge compares row numbers, so it is idempotent and independent of arrival order.
    """
    staged_df = feed.read(warehouse.spark, INPUT_SCHEMAS[STAGED_HIRES])
    writer = staged_df.writeStream.foreachBatch(
        lambda batch, _: merge_staged(warehouse, batch)
    )
    return feed.start(writer, "upserts")


def stream_upsert_hires(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Stream staged hires into a copy of the tables, and return hires with source row numbers."""
    tables = open_tables(spark, location)
    warehouse = working_copy(spark, tables, target)
    for feed in replay(
        split_unordered(tables[STAGED_HIRES], "row_no", increments), increments
    ):
        start_upserts(warehouse, feed).awaitTermination()
    snapshot = warehouse.snapshot()
    return left_join_by_id(
        snapshot[HIRES.name], latest_row_numbers(snapshot[MERGED_ROWS])
    )


def validate_lines(
    lines: DataFrame, parent_tables: Tables, dialect: Dialect = STRICT
) -> DataFrame:
    """Parse hire lines and add each record's first rejection ``reason``, or null if it is valid."""
    shape = col("shape")
    records = parse_records(lines, HIRES, dialect).filter(shape != "blank")
    reason = coalesce(
        first_label(
            {"extra_cells": shape == "wide", "missing_value": shape == "incomplete"}
        ),
        *(
            when(is_invalid, error)
            for error, is_invalid in invalid_cell_checks(HIRES).values()
        ),
        when(has_missing_parent(HIRES), "unknown_reference"),
    )
    return flag_missing_parents(records, HIRES, parent_tables).withColumn(
        "reason", reason
    )


def land_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    parent_tables: Tables,
    dialect: Dialect = STRICT,
) -> None:
    """Append valid records to the landing table and quarantine invalid lines, in one commit.

    Input is deduplicated against the target tables: a record identical to one already loaded is
    dropped however late it arrives, and the lines of a ``source_file`` are quarantined only once.
    """
    draft = warehouse.begin()
    is_invalid = isnotnull("reason")
    validated_df = validate_lines(lines, parent_tables, dialect).select(
        *LANDED_COLUMNS,
        "source_file",
        when(is_invalid, col("line")).alias("line"),
        "reason",
    )
    with Scratch(draft.spark) as scratch:
        records = scratch.keep(validated_df)

        def append_valid() -> None:
            valid = records.filter(~is_invalid).select(*LANDED_COLUMNS).distinct()
            new = filter_unprocessed(
                valid, draft.get(LANDED_HIRES), *HIRES.columns, "extract_id"
            )
            draft.append(LANDED_HIRES, new)

        def quarantine_invalid() -> None:
            invalid = records.filter(is_invalid).select(
                "source_file", "extract_id", "line", "reason"
            )
            draft.append(
                BAD_LINES,
                filter_unprocessed(invalid, draft.get(BAD_LINES), "source_file"),
            )

        run_concurrently(draft.spark, append_valid, quarantine_invalid)
    draft.commit()


def start_csv_load(
    warehouse: Warehouse, parent_tables: Tables, feed: Feed, dialect: Dialect = STRICT
) -> StreamingQuery:
    """Load hire CSV files as they arrive in the feed's ``extract_id=<n>`` directories."""

    def load_batch(lines: DataFrame, _batch_id: int) -> None:
        land_lines(warehouse, lines, parent_tables, dialect)

    raw_lines = replace(feed, file_format="text").read(warehouse.spark, LINES_SCHEMA)
    lines_with_source = raw_lines.withColumn("source_file", col("_metadata.file_path"))
    return feed.start(lines_with_source.writeStream.foreachBatch(load_batch), "landing")


def stream_csv_load(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Replay the hire lines at ``location`` as CSV files, and return the loaded records."""
    tables = open_tables(spark, location)
    warehouse = Warehouse(spark, target)
    lines = split_unordered(tables[f"{HIRES.name}_csv"], "line_id", increments).drop(
        "line_id"
    )
    for feed in replay(preserve_leading_bom(lines), increments, "text", ["extract_id"]):
        start_csv_load(warehouse, tables, feed).awaitTermination()
    return warehouse.snapshot()[LANDED_HIRES]
