"""Load staged hires with preassigned ids, validating per row or per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from starline.functions.rules import any_null, first_label
from starline.functions.text import as_stored
from starline.operators.constraints import with_rejection_reason
from starline.operators.groups import salted_join, salts_in_group
from starline.operators.merge import filter_unprocessed
from starline.schema import HIRES, STAGED_HIRES
from starline.sources.scratch import Scratch
from starline.sources.tables import Tables, open_tables, working_copy
from starline.sources.warehouse import Snapshot, Warehouse

CLEAN_HIRES = "clean_hires"
QUARANTINED_HIRES = "quarantined_hires"
BATCH_LOG = "append_batches"
BATCH_REJECTS = "append_rejects"


def valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, with names normalized for storage."""
    valid_df = validated_df.filter(isnull("reason")).drop("reason")
    return valid_df.withColumn("name", as_stored(col("name")))


def split_valid_rows(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Split staged hires into a clean table and a quarantine table with rejection reasons.

    Returns the clean table. Rows are validated independently, so ids are not deduplicated.
    """
    tables = open_tables(spark, location)
    validated_df = with_rejection_reason(tables[STAGED_HIRES], HIRES, tables)
    draft = Warehouse(spark, target).begin()
    draft.replace_all(
        {
            CLEAN_HIRES: valid_rows(validated_df),
            QUARANTINED_HIRES: validated_df.dropna(subset="reason"),
        }
    )
    return draft.commit()[CLEAN_HIRES]


def append_batches(warehouse: Warehouse, staged_df: DataFrame) -> Snapshot:
    """Append each batch of staged hires atomically.

    Rows containing nulls are rejected without failing their batch. Any other constraint violation
    aborts the batch. Outcomes are logged in the same commit and a logged ``batch_id`` is never
    reprocessed, so corrected rows must be resubmitted under a new one.
    """
    draft = warehouse.begin()
    unprocessed_df = filter_unprocessed(staged_df, draft.get(BATCH_LOG), "batch_id")
    with Scratch(draft.spark) as scratch:
        validated_df = scratch.keep(_validate_rows(unprocessed_df, staged_df, draft))
        batches = validated_df.groupBy("batch_id").agg(
            count("*").alias("staged"),
            count_if(col("reason") == "missing_value").alias("rejected"),
            count_if(col("reason") != "missing_value").alias("violating"),
            salts_in_group("row_no"),
        )
        valid_batches = batches.filter(col("violating") == 0)
        accepted_df = salted_join(
            valid_rows(validated_df), valid_batches, ["batch_id"], "row_no"
        )
        appended = draft.append_all(
            {
                HIRES.name: accepted_df.select(*HIRES.columns, "batch_id"),
                BATCH_REJECTS: validated_df.dropna(subset="reason"),
            }
        )
        draft.append(BATCH_LOG, _build_batch_log(batches, appended[HIRES.name]))
    return draft.commit()


def _validate_rows(df: DataFrame, staged_df: DataFrame, tables: Tables) -> DataFrame:
    """Add a rejection ``reason`` column to ``df``.

    For duplicate ids, the earliest complete row in ``staged_df`` takes precedence.
    """
    has_nulls = any_null(HIRES.columns)
    id_stats = (
        staged_df.filter(~has_nulls)
        .groupBy("id")
        .agg(
            F.min("row_no").alias("owner"),
            count("*").alias("copies"),
            salts_in_group("row_no"),
        )
    )
    stored_ids = tables[HIRES.name].select("id", lit(True).alias("is_stored"))
    conflicting_ids = id_stats.join(stored_ids, "id", "left").filter(
        col("is_stored") | (col("copies") > 1)
    )
    key_error = first_label(
        {"stored_id": col("is_stored"), "repeated_id": col("owner") < col("row_no")}
    )
    validated_df = with_rejection_reason(df.filter(~has_nulls), HIRES, tables)
    complete_df = salted_join(
        validated_df, conflicting_ids, ["id"], "row_no", "left"
    ).select(*df.columns, coalesce("reason", key_error).alias("reason"))
    return complete_df.unionByName(
        df.filter(has_nulls).withColumn("reason", lit("missing_value"))
    )


def _build_batch_log(batches: DataFrame, appended_df: DataFrame) -> DataFrame:
    appended_counts = appended_df.groupBy("batch_id").agg(count("*").alias("appended"))
    status = (
        when(col("violating") > 0, "aborted")
        .when(col("rejected") == col("staged"), "skipped")
        .otherwise("appended")
    )
    return (
        batches.join(appended_counts, "batch_id", "left")
        .fillna(0, "appended")
        .select(
            "batch_id",
            status.alias("status"),
            "staged",
            "rejected",
            "violating",
            "appended",
        )
    )


def append_valid_batches(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Append the staged batches to a working copy and return each batch's outcome."""
    tables = open_tables(spark, location)
    return append_batches(working_copy(spark, tables, target), tables[STAGED_HIRES])[
        BATCH_LOG
    ]
