"""Dry runs that validate and profile landed extracts without loading them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from starline.functions.free_form_times import parse_free_form_time
from starline.functions.text import too_long
from starline.operators.groups import salted_join, salts_in_group
from starline.operators.merge import differing_columns, pack_as_struct
from starline.operators.projection import aliased
from starline.plans.migration import rules
from starline.plans.migration.load import REJECT_LOG
from starline.schema import HIRES, TABLES
from starline.sources.extracts import (
    STRICT,
    cell,
    landed_lines,
    parse_records,
    invalid_cell_checks,
    with_branch_extracts,
)
from starline.sources.scratch import Scratch
from starline.sources.tables import open_tables
from starline.sources.warehouse import Warehouse


def _parse_landed_extracts(spark: SparkSession, location: str) -> rules.Records:
    get_lines = partial(landed_lines, open_tables(spark, location))
    return rules.parse_extracts(get_lines, STRICT, Scratch(spark))


def migrate_violations(spark: SparkSession, location: str) -> DataFrame:
    """Return all violations that would abort an extract, so they can be fixed in one pass."""
    return rules.violations(_parse_landed_extracts(spark, location))


def migrate_summary(spark: SparkSession, location: str) -> DataFrame:
    """Preview the status, next id and read, rejected and loaded counts per extract and table."""
    records = _parse_landed_extracts(spark, location)
    return rules.summarize(records, rules.violations(records))


def migrate_reject_log(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the incomplete records of all three files, in one log per extract with rejects."""
    tables = open_tables(spark, location)
    records = {
        spec.name: parse_records(landed_lines(tables, spec), spec) for spec in TABLES
    }
    return Warehouse(spark, target).publish(
        REJECT_LOG, rules.reject_log(records), "extract_id"
    )


def csv_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each hire column per extract: missing, invalid and distinct counts, and max length.

    Records with extra cells are excluded, since their cells cannot be mapped to columns.
    """
    lines = landed_lines(open_tables(spark, location), HIRES)
    records = parse_records(lines, HIRES).filter(
        col("shape").isin("complete", "incomplete")
    )
    columns = [
        struct(
            *aliased(
                {"column_name": lit(name), "text": col(cell(name)), "bad": is_invalid}
            )
        )
        for name, (_, is_invalid) in invalid_cell_checks(HIRES).items()
    ]
    cells = records.select("extract_id", inline(array(*columns)))
    return cells.groupBy("extract_id", "column_name").agg(
        count("*").alias("records"),
        count_if(isnull("text")).alias("missing"),
        count_if("bad").alias("invalid"),
        count_distinct("text").alias("distinct_cells"),
        F.max(length("text")).alias("max_length"),
    )


def free_form_time_preview(spark: SparkSession, location: str) -> DataFrame:
    """Preview free-form parsing of each hire timestamp string that would abort a strict migration.

    Review this before enabling free-form times: ``03/04/2021`` is parsed month first, and a null
    ``hire_datetime`` would still abort the extract. ``records`` counts the complete records. Branch
    office extracts are included.
    """
    lines = landed_lines(with_branch_extracts(open_tables(spark, location)), HIRES)
    return (
        rules.filter_by_shape(parse_records(lines, HIRES), "complete")
        .filter(isnull("hire_datetime"))
        .groupBy("extract_id", col(cell("hire_datetime")).alias("time_text"))
        .agg(count("*").alias("records"))
        .withColumn("hire_datetime", parse_free_form_time(col("time_text")))
    )


def migration_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return complete hire records in any extract that are missing from the stored table or differ.

    Cells are compared as typed values; unparseable or oversized cells count as mismatches. The
    join is salted to handle skew, since any number of lines may share an id.
    """
    tables = open_tables(spark, location)
    columns = HIRES.value_columns
    records = rules.filter_by_shape(
        parse_records(tables[f"{HIRES.name}_csv"], HIRES), "complete"
    )
    source = Scratch(spark).keep(
        records.dropna(subset="id")
        .withColumn("name", when(~too_long(col(cell("name"))), col("name")))
        .select("line_id", "extract_id", "id", struct(*columns).alias("sent"))
    )
    salts_by_id = source.groupBy("id").agg(salts_in_group("line_id"))
    stored = salts_by_id.join(
        pack_as_struct(tables[HIRES.name], "stored", columns), "id"
    )
    is_stored = isnotnull("stored")
    joined = salted_join(source, stored, ["id"], "line_id", "left")
    return joined.filter(~equal_null("sent", "stored")).select(
        "extract_id",
        "id",
        when(is_stored, "differs").otherwise("absent").alias("outcome"),
        when(is_stored, differing_columns("sent", "stored", columns)).alias(
            "differing_columns"
        ),
    )
