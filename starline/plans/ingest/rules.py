"""Validate a log of insert requests in bulk, as if they were applied sequentially.

The ``flaw`` column holds a record's first validation error. Some errors *reject* only that record;
the others *abort* its request. Requests depend on earlier ones in only two ways, both resolved with
set-based operations: department and job names must be unique, and a hire may reference a department
or job only if the request that inserted it has a lower ``request_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from starline.functions.json_values import has_value, json_string, json_whole_number
from starline.functions.rules import any_of, first_label
from starline.functions.text import as_stored, too_long
from starline.operators.claims import refused_requests
from starline.operators.constraints import has_missing_parent
from starline.operators.groups import find_duplicate_rows
from starline.operators.numbering import number_series
from starline.operators.projection import stack_tables, union_all
from starline.schema import DIMENSIONS, HIRES, TABLES, TableSpec
from starline.sources.requests import is_first_row, raw_record_json, split_requests
from starline.sources.scratch import Scratch
from starline.sources.tables import Store, stored_rows

REJECT_ERRORS = ("missing_field", "bad_timestamp", "unknown_reference")
ABORT_ERRORS = ("time_type", "reference_type", "name_type", "too_long", "repeated_name")

# Lineage columns of a record. New ids are assigned in this order.
ORIGIN_COLUMNS = ("request_id", "pos")
# Start of the id range for raw request body files, which are not ordered relative to the log.
FIRST_FILE_REQUEST_ID = 2**62

_NAME_KEY = ["table_name", "name"]
_PARENT_COLUMNS = ["table_name", "id", "added_by"]
# Each request arrives as a single row, so its window partition always fits in one task.
_REQUEST_KEY = ["table_name", "request_id"]


@dataclass(frozen=True)
class IngestOutcome:
    """Result of validating a set of requests, before anything is written to the tables.

    ``records`` has one row per record, plus a row with a null ``pos`` for each request without
    records. Each row holds its error (``flaw``), its new ``id`` if inserted, and its request's
    ``status`` and counts, so every output log can be derived by filtering.
    """

    records: DataFrame

    def responses(self) -> DataFrame:
        """Return one response per request, with its status, counts and message."""
        is_committed = _is_committed()
        accepted_count = col("accepted")
        message = concat(
            accepted_count.cast("string"), lit(" records inserted into "), "table_name"
        )
        return self.records.filter(is_first_row()).select(
            "request_id",
            "table_name",
            "status",
            (is_committed & (accepted_count > 0)).alias("success"),
            when(is_committed, accepted_count).otherwise(0).alias("inserted"),
            when(is_committed, col("rejected")).alias("failed"),
            when(is_committed, message).alias("message"),
        )

    def abort_causes(self) -> DataFrame:
        """Return every record that aborts its request, with the ``cause``."""
        valid_parents = self.records.filter(
            _is_valid_record() & (col("table_name") != HIRES.name)
        )
        first_insert_agg = {"taken_by": F.min(when(isnotnull("id"), col("request_id")))}
        name_conflicts = find_duplicate_rows(
            valid_parents, _NAME_KEY, "request_id", first_insert_agg
        ).filter("taken_by < request_id")
        cause = coalesce("flaw", lit("repeated_name")).alias("cause")
        aborting_df = union_all([self.records.filter(is_abort_error()), name_conflicts])
        return aborting_df.select(*ORIGIN_COLUMNS, "table_name", cause)

    def refused_requests(self) -> DataFrame:
        """Return the uncommitted requests as logged, with their distinct failure ``reasons``."""
        refused_df = self.records.filter(is_first_row() & ~_is_committed())
        return refused_df.select("request_id", "received_at", "body", "reasons")

    def rejected_records(self) -> DataFrame:
        """Return the raw rejected records of committed requests, each with a ``reason``."""
        rejected_df = self.records.filter(_is_committed() & isnotnull("flaw"))
        return rejected_df.select(
            *ORIGIN_COLUMNS, "table_name", col("flaw").alias("reason"), "record_json"
        )

    def new_rows(self, spec: TableSpec) -> DataFrame:
        """Return the accepted records for one table, with their assigned ids."""
        accepted_df = self.records.filter(col("table_name") == spec.name).dropna(
            subset="id"
        )
        return accepted_df.withColumnRenamed("name", spec.name_column).select(
            *spec.columns, *ORIGIN_COLUMNS
        )


@dataclass(frozen=True)
class PrevalidatedRecords:
    """Parsed records, materialized after the checks that do not depend on other requests.

    ``parents`` holds the department and job records, if any. In ``others``, a hire is flagged as
    ``waiting`` unless both of its parents exist in every store used for prevalidation.
    """

    parents: DataFrame | None
    others: DataFrame
    is_shared: bool


def prevalidate_requests(
    requests: DataFrame,
    stores: Sequence[Store],
    scratch: Scratch,
    specs: Sequence[TableSpec] = TABLES,
) -> PrevalidatedRecords:
    """Parse and prevalidate requests once for all ``stores``. Request ids must be unique."""
    is_in_scope = isnotnull("refusal") | col("table_name").isin(
        [spec.name for spec in specs]
    )
    is_parent = col("kind") == "parent"
    is_shared = len(stores) > 1
    parent_ids = (
        scratch.keep(_common_parent_ids(stores))
        if is_shared
        else _stored_parent_ids(stores[0])
    )
    records = _prevalidate_records(
        split_requests(requests, _may_be_refused()).filter(is_in_scope), parent_ids
    )
    materialized_df, parent_count = scratch.keep_measured(
        records, count_if(is_parent), ["kind", "waiting"]
    )
    parents = materialized_df.filter(is_parent) if parent_count else None
    return PrevalidatedRecords(parents, materialized_df.filter(~is_parent), is_shared)


def assess_requests(
    requests: DataFrame | PrevalidatedRecords,
    tables: Store,
    scratch: Scratch,
    specs: Sequence[TableSpec] = TABLES,
) -> IngestOutcome:
    """Validate requests, skipping tables outside ``specs``. Request ids must be unique."""
    if not isinstance(requests, PrevalidatedRecords):
        requests = prevalidate_requests(requests, [tables], scratch, specs)
    finalized_dfs = []
    other_records = requests.others
    parent_lookups = []
    if requests.parents is not None:
        finalized_dfs.append(
            _finalize_parent_records(requests.parents, tables, scratch)
        )
        new_parents = (
            finalized_dfs[0]
            .dropna(subset="id")
            .withColumnRenamed("request_id", "added_by")
        )
        parent_lookups.append(new_parents.select(*_PARENT_COLUMNS))
    if requests.is_shared:
        # Materialize the lookup so its actual size decides whether unresolved hires are shuffled.
        parent_lookups = [
            scratch.keep(union_all([_stored_parent_ids(tables), *parent_lookups]))
        ]
    if parent_lookups:
        rechecked_df = _resolve_foreign_keys(
            other_records.filter("waiting"), union_all(parent_lookups)
        )
        other_records = union_all([other_records.filter("NOT waiting"), rechecked_df])
    reference_error = when(has_missing_parent(HIRES), "unknown_reference")
    error = coalesce("field_flaw", reference_error, "name_flaw")
    invalid_record_json = when(error.isNotNull(), col("record_json"))
    validated_df = other_records.withColumns(
        {"flaw": error, "record_json": invalid_record_json}
    )
    finalized_dfs.append(
        _finalize_records(validated_df, lit(False), [HIRES], tables, scratch)
    )
    return IngestOutcome(union_all(finalized_dfs))


def field_flaw() -> Column:
    """Return the first missing-field, timestamp or foreign key type error in a record.

    See ``with_typed_fields`` for the input columns.
    """
    is_hire = col("table_name") == HIRES.name
    return first_label(
        {
            "missing_field": col("lacks_key"),
            "time_type": is_hire & isnull("time_text"),
            "bad_timestamp": is_hire & isnull("hire_datetime"),
            "reference_type": col("mistyped_reference"),
        }
    )


def name_flaw() -> Column:
    """Return a record's name error, which applies only if the record is not already rejected."""
    return first_label({"name_type": isnull("name"), "too_long": too_long(col("name"))})


def is_abort_error(error_column: str = "flaw") -> Column:
    return col(error_column).isin(*ABORT_ERRORS)


def _is_valid_record() -> Column:
    return isnotnull("pos") & isnull("flaw")


def _is_committed() -> Column:
    return col("status") == "committed"


def _may_be_refused() -> Column:
    """Flag requests that could be refused.

    Only these may need their body for the log, so all other bodies can be dropped early.
    """

    def may_abort(record: Column) -> Column:
        name = record["name"]
        hire_datetime = record["hire_datetime"]
        references = [record[key.column] for key in HIRES.foreign_keys]
        return (
            coalesce(too_long(json_string(name)), name.isNotNull())
            | (hire_datetime.isNotNull() & json_string(hire_datetime).isNull())
            | any_of(
                has_value(value) & json_whole_number(value).isNull()
                for value in references
            )
        )

    return ~col("table_name").eqNullSafe(HIRES.name) | exists("data", may_abort)


def _stored_parent_ids(tables: Store) -> DataFrame:
    """Return department and job ids, each with the logged request it was ``added_by``, if any."""
    stored_df = stack_tables(lambda spec: stored_rows(tables, spec.name), DIMENSIONS)
    request_id = (
        col("request_id")
        if "request_id" in stored_df.columns
        else lit(None).cast("long")
    )
    added_by = when(request_id < FIRST_FILE_REQUEST_ID, request_id)
    return stored_df.withColumn("added_by", added_by).select(*_PARENT_COLUMNS)


def _common_parent_ids(stores: Sequence[Store]) -> DataFrame:
    parent_ids = union_all(
        _stored_parent_ids(tables).withColumn("store", lit(store_index))
        for store_index, tables in enumerate(stores)
    )
    store_counts = parent_ids.groupBy(*_PARENT_COLUMNS).agg(
        count_distinct("store").alias("holders")
    )
    return store_counts.filter(col("holders") == len(stores)).drop("holders")


def _prevalidate_records(records: DataFrame, parents: DataFrame) -> DataFrame:
    """Run the checks that do not depend on other pending requests.

    ``kind`` marks the few ``parent`` table records so they can be read without scanning the rest.
    ``waiting`` marks hires with a foreign key missing from ``parents``. JSON serialization is
    slow, so it is limited to records that may be rejected.
    """
    is_record = isnotnull("pos")
    is_hire = col("table_name") == HIRES.name
    missing_flags = {
        key.missing_flag: is_record & is_hire for key in HIRES.foreign_keys
    }
    validated_df = _resolve_foreign_keys(
        records.withColumns(missing_flags), parents
    ).withColumns(
        {
            "field_flaw": when(is_record, field_flaw()),
            "name_flaw": when(is_record, name_flaw()),
        }
    )
    may_be_rejected = isnotnull("field_flaw") | has_missing_parent(HIRES)
    return validated_df.withColumn("name", as_stored(col("name"))).select(
        *ORIGIN_COLUMNS,
        "received_at",
        "body",
        "table_name",
        "refusal",
        "field_flaw",
        "name_flaw",
        *HIRES.value_columns,
        *missing_flags,
        when(may_be_rejected, raw_record_json()).alias("record_json"),
        when(is_record & ~is_hire, "parent").otherwise("other").alias("kind"),
        has_missing_parent(HIRES).alias("waiting"),
    )


def _resolve_foreign_keys(records: DataFrame, parents: DataFrame) -> DataFrame:
    """Clear the missing flag of each foreign key whose parent existed before the request.

    Both foreign keys join to the same lookup relation, so Spark builds it only once.
    """
    lookup_df = parents.select(struct("table_name", "id").alias("parent"), "added_by")
    is_resolved = isnotnull("parent") & (
        isnull("added_by") | expr("added_by < request_id")
    )
    for key in HIRES.foreign_keys:
        join_key = struct(
            lit(key.parent.name).alias("table_name"), col(key.column).alias("id")
        )
        records = (
            records.join(lookup_df, join_key == col("parent"), "left")
            .withColumn(key.missing_flag, col(key.missing_flag) & ~is_resolved)
            .drop("parent", "added_by")
        )
    return records


def _finalize_parent_records(
    records: DataFrame, tables: Store, scratch: Scratch
) -> DataFrame:
    """Finalize department and job records, enforcing unique names."""
    stored_df = stack_tables(lambda spec: tables[spec.name], DIMENSIONS)
    joined_df = records.join(
        stored_df.select(*_NAME_KEY, lit(True).alias("is_stored")), _NAME_KEY, "left"
    )
    row_error = coalesce("field_flaw", "name_flaw")
    name_window = Window.partitionBy(*_REQUEST_KEY, "name")
    is_duplicate = col("pos") > F.min(when(row_error.isNull(), col("pos"))).over(
        name_window
    )
    error = coalesce(row_error, when(col("is_stored") | is_duplicate, "repeated_name"))

    validated_df = scratch.keep(
        joined_df.repartition("request_id")
        .withColumn("flaw", error)
        .withColumn(
            "aborting",
            count_if(is_abort_error()).over(Window.partitionBy("request_id")),
        )
    )
    requested_names = validated_df.filter("aborting = 0 AND flaw IS NULL").select(
        "request_id", concat_ws(":", *_NAME_KEY).alias("name")
    )
    refused_df = refused_requests(requested_names, scratch).withColumn(
        "lost", lit(True)
    )
    flagged_df = validated_df.join(refused_df, "request_id", "left")
    return _finalize_records(flagged_df, col("lost"), DIMENSIONS, tables, scratch)


def _finalize_records(
    records: DataFrame,
    has_name_conflict: Column,
    specs: Sequence[TableSpec],
    tables: Store,
    scratch: Scratch,
) -> DataFrame:
    """Add the request status to each record and assign ids to accepted ones, in one shuffle."""
    partitioned_df = records.repartitionByRange(*_REQUEST_KEY)
    request_window = Window.partitionBy(*_REQUEST_KEY)
    reason = coalesce(
        "refusal",
        when(is_abort_error(), col("flaw")),
        when(has_name_conflict, "repeated_name"),
    )
    commit_status = when(size("reasons") > 0, "aborted").otherwise("committed")
    classified_df = partitioned_df.withColumns(
        {
            "reasons": sort_array(collect_set(reason).over(request_window)),
            "accepted": count_if(_is_valid_record()).over(request_window),
            "rejected": count_if(col("flaw").isin(*REJECT_ERRORS)).over(request_window),
        }
    ).select(
        *_REQUEST_KEY,
        *("received_at", "body", "reasons", "accepted", "rejected"),
        coalesce("refusal", commit_status).alias("status"),
        *("pos", "flaw", "record_json", *HIRES.value_columns),
    )
    sequence_key = when(_is_committed() & _is_valid_record(), col("table_name"))
    first_ids = {spec.name: tables.next_id(spec) for spec in specs}
    return number_series(
        classified_df, sequence_key, first_ids, ORIGIN_COLUMNS, "id", scratch
    )
