"""Read and parse JSON insert requests of the form ``{"table": name, "data": [record, ...]}``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    parse_json,
    posexplode_outer,
    size,
    to_json,
    transform,
    transform_values,
    try_variant_get,
    when,
    zeroifnull,
)

from starline.functions.exact_json import (
    EXACT_REQUEST,
    may_lose_precision,
    read_request,
)
from starline.functions.json_values import (
    has_value,
    is_single_value,
    json_string,
    json_whole_number,
    parse_with_sentinel,
)
from starline.functions.rules import any_null, any_of, first_label
from starline.functions.timestamps import parse_iso_time
from starline.operators.batches import batched_udf
from starline.operators.merge import entries_between
from starline.operators.projection import with_columns_no_pushdown
from starline.schema import (
    HIRES,
    INPUT_SCHEMAS,
    REQUESTS,
    TABLE_NAMES,
    TABLES,
    TableSpec,
)
from starline.session import configure
from starline.sources.scratch import Scratch

RECORD_TYPE = "map<string,variant>"


def read_requests(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet or JSON Lines log of ``request_id``, ``received_at`` and ``body``."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[REQUESTS])
        .format(file_format)
        .load(path)
    )


def pending_requests(
    log_df: DataFrame, scratch: Scratch, processed_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the request log and exclude ids already in the ``processed_df`` ledger.

    Duplicates are detected by id alone, so only the bodies of duplicated requests are shuffled.
    """
    observation = Observation()
    id_bounds = [F.min("request_id").alias("low"), F.max("request_id").alias("high")]
    counts_df = log_df.groupBy("request_id").count().observe(observation, *id_bounds)
    duplicates_df, num_duplicates = scratch.keep_measured(
        counts_df.filter("count > 1"), count("*")
    )
    if processed_df is not None:
        processed_df = entries_between(processed_df, "request_id", **observation.get)
    if processed_df is not None:
        log_df = log_df.join(processed_df, "request_id", "left_anti")
    if not num_duplicates:
        return log_df
    deduplicated_df = log_df.join(duplicates_df, "request_id", "left_semi").distinct()
    return log_df.join(duplicates_df, "request_id", "left_anti").unionByName(
        deduplicated_df
    )


def parse_bodies(df: DataFrame) -> DataFrame:
    """Parse each well-formed ``body`` into ``table_name`` and a ``data`` array of records.

    Most bodies are parsed natively. Those that Spark rejects or might round fall back to a
    lossless Python UDF, which also returns each record's JSON text in ``sources``.
    """
    body = col("body")
    document = col("document")
    exact = col("exact")
    can_parse_natively = is_single_value(document, body) & ~may_lose_precision(body)
    parse_exact_udf = batched_udf(df.sparkSession, read_request, EXACT_REQUEST)
    parsed_df = (
        df.withColumn("document", parse_with_sentinel(body))
        .withColumn("document", when(can_parse_natively, document))
        .withColumn(
            "exact", parse_exact_udf(when(document.isNull(), body).cast("binary"))
        )
    )

    def to_variant(_key: Column, field: Column) -> Column:
        return coalesce(field["text"].cast("variant"), parse_json(field["json"]))

    table_name = json_string(try_variant_get(document, "$[0].table", "variant"))
    # Non-object elements become null, as does a non-array ``data`` value.
    data = try_variant_get(document, "$[0].data", f"array<{RECORD_TYPE}>")
    exact_data = transform(
        "exact.records.fields", lambda f: transform_values(f, to_variant)
    )
    extracted_df = parsed_df.select(
        *df.columns,
        coalesce(table_name, exact["table"]).alias("table_name"),
        coalesce(data, exact_data).alias("data"),
        exact["records"]["source"].alias("sources"),
    )
    table_name_if_valid = when(forall("data", isnotnull), col("table_name"))
    return with_columns_no_pushdown(extracted_df, {"table_name": table_name_if_valid})


def split_requests(
    requests_df: DataFrame, keep_body: Column | None = None
) -> DataFrame:
    """Explode requests into one row per ``record``, with a zero-based ``pos`` and typed fields.

    For rejected requests, ``refusal`` is ``malformed`` (with a null ``table_name``) or
    ``unknown_table``. Rejected and empty requests produce a single row with null ``pos`` and
    ``record``. A request's first row retains its ``body`` if it matches ``keep_body``, a predicate
    on the output columns of ``parse_bodies``.
    """
    is_known_table = col("table_name").isin(*TABLE_NAMES)
    reason = first_label(
        {"malformed": isnull("table_name"), "unknown_table": ~is_known_table}
    )
    body = when(lit(False) if keep_body is None else keep_body, col("body"))
    parsed_df = parse_bodies(requests_df).withColumns({"refusal": reason, "body": body})
    exploded_df = parsed_df.select(
        "*", posexplode_outer(when(is_known_table, col("data")))
    )
    return with_typed_fields(
        exploded_df.select(
            "request_id",
            "received_at",
            "table_name",
            "refusal",
            "pos",
            col("col").alias("record"),
            get("sources", "pos").alias("source"),
            when(is_first_row(), col("body")).alias("body"),
        )
    )


def read_hire_records(df: DataFrame, column: str) -> DataFrame:
    """Parse a JSON column into a hire ``record`` and typed fields; null if not a JSON object."""
    prefix = f'{{"table":"{HIRES.name}","data":['
    parsed_df = parse_bodies(
        df.withColumn("body", concat(lit(prefix), column, lit("]}")))
    )
    is_single_hire = (col("table_name") == HIRES.name) & (size("data") == 1)
    record = when(is_single_hire, get("data", 0)).alias("record")
    return with_typed_fields(parsed_df.select(*df.columns, "table_name", record))


def is_first_row() -> Column:
    """Return a predicate matching the first row of each request in ``split_requests`` output."""
    return zeroifnull("pos") == 0


def raw_record_json() -> Column:
    """Return the lossless JSON text of the record in a ``split_requests`` row."""
    return coalesce("source", to_json("record"))


def by_table(expr_fn: Callable[[TableSpec], Column]) -> Column:
    """Select the expression that ``expr_fn`` builds for each record's target table."""
    table_name = col("table_name")
    return coalesce(*(when(table_name == spec.name, expr_fn(spec)) for spec in TABLES))


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Extract typed fields from each ``record``. Fields with the wrong JSON type become null.

    ``name`` is the untruncated department, job or person name. ``time_text`` is the raw hire time
    and ``hire_datetime`` is the parsed timestamp. ``lacks_key`` flags a missing required key (an
    explicit null counts as present). ``mistyped_reference`` flags a foreign key that is neither
    null nor an integer.
    """
    record = col("record")
    fk_cols = [key.column for key in HIRES.foreign_keys]
    hire = when(col("table_name") == HIRES.name, record)
    raw_cols = {f"sent_{column}": hire[column] for column in HIRES.value_columns}
    raw_cols["sent_name"] = record[by_table(lambda spec: lit(spec.name_column))]
    typed_cols = {
        "name": json_string(col("sent_name")),
        "time_text": json_string(col("sent_hire_datetime")),
        **{key: json_whole_number(col(f"sent_{key}")) for key in fk_cols},
        "lacks_key": when(hire.isNull(), isnull("sent_name")).otherwise(
            any_null(raw_cols)
        ),
    }
    derived_cols = {
        **{name: col(name) for name in typed_cols},
        "hire_datetime": parse_iso_time(col("time_text")),
        "mistyped_reference": any_of(
            isnull(k) & has_value(col(f"sent_{k}")) for k in fk_cols
        ),
    }
    return with_columns_no_pushdown(
        df.withColumns(raw_cols).withColumns(typed_cols), derived_cols
    ).drop(*raw_cols)


def logged_records(log_df: DataFrame) -> DataFrame:
    """Deduplicate a request log and explode it into records with ``split_requests``."""
    return split_requests(pending_requests(log_df, Scratch(log_df.sparkSession)))
