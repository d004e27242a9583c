"""Cascading deletes of departments and jobs to the hires that reference them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when, zeroifnull

from starline.functions.calendar import in_years
from starline.functions.rules import any_null
from starline.operators.projection import stack_tables
from starline.operators.star import ids_to_delete, flag_listed, explode_by_parent
from starline.plans.reporting.quarters import GROUP_KEYS
from starline.schema import DIMENSION_DELETES, DIMENSIONS, HIRES, REPORT_YEAR
from starline.session import map_concurrently
from starline.sources.tables import open_tables, working_copy
from starline.sources.warehouse import Draft, Snapshot, Warehouse, collect_folders


def delete_parents(warehouse: Warehouse, deletes: DataFrame) -> Snapshot:
    """Delete every ``department_id`` and ``job_id`` in ``deletes``, cascading to their hires.

    All three tables are updated in one commit, and only folders with deleted rows are rewritten.
    Id sequences are unchanged, so deleted ids are never reused.
    """
    draft = warehouse.begin()
    ids_by_key = {key: ids_to_delete(draft, deletes, key) for key in HIRES.foreign_keys}
    by_table = {key.parent.name: {"id": ids} for key, ids in ids_by_key.items()}
    by_table[HIRES.name] = {key.column: ids for key, ids in ids_by_key.items()}
    map_concurrently(
        draft.spark, by_table, lambda name: delete_rows(draft, name, by_table[name])
    )
    return draft.commit()


def delete_rows(draft: Draft, name: str, ids: Mapping[str, DataFrame]) -> None:
    """Delete rows where any column in ``ids`` matches one of the ids listed for that column."""

    def drop_matching_rows(df: DataFrame) -> DataFrame:
        return flag_listed(df, ids).filter("NOT is_listed").drop("is_listed")

    if folders := collect_folders(
        flag_listed(draft.with_folder(name), ids).filter("is_listed")
    ):
        draft.rewrite(name, folders, drop_matching_rows)


def cascade_delete(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Apply the requested deletes to a copy of the tables and return the remaining rows."""
    tables = open_tables(spark, location)
    snapshot = delete_parents(
        working_copy(spark, tables, target), tables[DIMENSION_DELETES]
    )
    return stack_tables(lambda spec: snapshot[spec.name])


def cascade_impact(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the hires each requested delete would remove, overall and in the report year.

    ``shared_hires`` counts those whose other parent is also being deleted. An id that does not
    exist gets a null name and zero counts.
    """
    tables = open_tables(spark, location)
    deletes = tables[DIMENSION_DELETES]
    year_metric = f"hires_{year}"
    in_year = in_years(col("hire_datetime"), year, year)
    grouped = tables[HIRES.name].groupBy(*GROUP_KEYS)
    counts = grouped.agg(
        count("*").alias("hires"), count_if(in_year).alias(year_metric)
    )
    requested = {}
    for key in HIRES.foreign_keys:
        requested_ids = deletes.select(col(key.column).alias("id")).dropna().distinct()
        requested[key.parent] = requested_ids.join(
            tables[key.parent.name], "id", "left"
        )
        delete_ids = ids_to_delete(tables, deletes, key).toDF(f"doomed_{key.column}")
        counts = counts.join(
            delete_ids, col(key.column) == col(f"doomed_{key.column}"), "left"
        )

    both_deleted = ~any_null(f"doomed_{column}" for column in GROUP_KEYS)
    metrics = ["hires", year_metric, "shared_hires"]
    impact = (
        explode_by_parent(
            counts.withColumn("shared_hires", when(both_deleted, col("hires")))
        )
        .groupBy("table_name", "id")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )
    zero_filled = {
        name: zeroifnull(when(isnotnull("name"), col(name))) for name in metrics
    }
    parents = stack_tables(requested.get, DIMENSIONS)
    return parents.join(impact, ["table_name", "id"], "left").withColumns(zero_filled)
