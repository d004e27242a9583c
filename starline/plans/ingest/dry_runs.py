"""Dry runs that inspect a request log without modifying the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    is_variant_null,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from starline.functions.calendar import year_and_quarter
from starline.functions.rules import all_labels
from starline.plans.ingest.rules import ORIGIN_COLUMNS, IngestOutcome, assess_requests
from starline.schema import REJECTED_RECORDS, REQUESTS, TableSpec
from starline.sources.requests import by_table, logged_records, pending_requests
from starline.sources.scratch import Scratch
from starline.sources.tables import open_tables
from starline.sources.warehouse import Warehouse


def _assess_request_log(
    spark: SparkSession, location: str, scratch: Scratch | None = None
) -> IngestOutcome:
    tables = open_tables(spark, location)
    scratch = scratch or Scratch(spark)
    return assess_requests(pending_requests(tables[REQUESTS], scratch), tables, scratch)


def ingest_responses(spark: SparkSession, location: str) -> DataFrame:
    """Return the response to each request.

    ``status`` is ``malformed``, ``unknown_table``, ``aborted`` or ``committed``. ``success`` means
    at least one record was inserted, so it can be false for a committed request.
    """
    return _assess_request_log(spark, location).responses()


def ingest_response_documents(spark: SparkSession, location: str) -> DataFrame:
    """Build the JSON response ``document`` for each request.

    Committed requests get ``success``, ``message`` and ``failed_records`` in submission order.
    The records come from a single request body, so they can safely be collected into one row.
    All other requests get their status as ``detail``.
    """
    outcome = _assess_request_log(spark, location)
    sorted_records = sort_array(collect_list(struct("pos", "record_json")))[
        "record_json"
    ]
    failed_df = (
        outcome.rejected_records()
        .groupBy("request_id")
        .agg(sorted_records.alias("records"))
    )
    # Concatenate the records as text, since reparsing them could lose numeric precision.
    json_prefix = regexp_replace(
        to_json(struct("success", "message")), "}$", ',"failed_records":['
    )
    committed_json = concat(json_prefix, concat_ws(",", "records"), lit("]}"))
    error_json = to_json(struct(col("status").alias("detail")))
    document = when(col("status") == "committed", committed_json).otherwise(error_json)
    responses = outcome.responses().join(failed_df, "request_id", "left")
    return responses.select("request_id", "status", document.alias("document"))


def ingest_abort_causes(spark: SparkSession, location: str) -> DataFrame:
    """Return every record that aborts its request, with the cause."""
    return _assess_request_log(spark, location).abort_causes()


def ingest_failed_records(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the raw rejected records with rejection reasons, so senders can correct them."""
    with Scratch(spark) as scratch:
        rejected_df = _assess_request_log(spark, location, scratch).rejected_records()
        return Warehouse(spark, target).publish(REJECTED_RECORDS, rejected_df)


def request_records(spark: SparkSession, location: str) -> DataFrame:
    """Return each record as a typed row with its missing keys, null keys and extra key count."""
    record = col("record")

    def find_missing_keys(spec: TableSpec) -> Column:
        return all_labels({key: record[key].isNull() for key in spec.value_columns})

    def find_null_keys(spec: TableSpec) -> Column:
        return all_labels(
            {key: is_variant_null(record[key]) for key in spec.value_columns}
        )

    def count_extra_keys(spec: TableSpec) -> Column:
        presence_flags = [
            record[key].isNotNull().cast("int") for key in spec.value_columns
        ]
        return size(record) - sum(presence_flags)

    records = logged_records(open_tables(spark, location)[REQUESTS]).dropna(
        subset="pos"
    )
    return records.select(
        *ORIGIN_COLUMNS,
        "table_name",
        "name",
        col("time_text").alias("hire_datetime"),
        "department_id",
        "job_id",
        by_table(find_missing_keys).alias("absent_keys"),
        by_table(find_null_keys).alias("null_keys"),
        by_table(count_extra_keys).alias("extra_keys"),
    )


def parse_hire_times(spark: SparkSession, location: str) -> DataFrame:
    """Parse each hire time string into a timestamp, UTC year and quarter; null if invalid."""
    records = logged_records(open_tables(spark, location)[REQUESTS]).dropna(
        subset="time_text"
    )
    timestamps = records.select(*ORIGIN_COLUMNS, "time_text", "hire_datetime")
    return timestamps.withColumns(year_and_quarter(col("hire_datetime")))
