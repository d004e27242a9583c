"""Deduplication of departments and jobs entered under variants of the same name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starline.operators.projection import stack_tables
from starline.operators.star import flag_listed
from starline.plans.maintenance.deletes import delete_rows
from starline.plans.quality.dimensions import find_duplicate_dimensions
from starline.schema import DIMENSIONS, HIRES, TableSpec
from starline.session import map_concurrently
from starline.sources.scratch import Scratch
from starline.sources.tables import open_tables, working_copy
from starline.sources.warehouse import Draft, Snapshot, Warehouse, collect_folders

# Hires reassigned by the latest deduplication, with their previous foreign keys.
MOVED_HIRES = "moved_hires"


def merge_duplicate_dimensions(warehouse: Warehouse) -> Snapshot:
    """Keep the smallest id in each group of duplicates and reassign the group's hires to it.

    Reassignments and deletes share one commit, and only affected folders are rewritten. Id
    sequences are unchanged, so deleted ids are never reused.
    """
    draft = warehouse.begin()
    with Scratch(draft.spark) as scratch:
        duplicates = scratch.keep(
            find_duplicate_dimensions(draft).filter("id != first_id")
        )
        id_maps = {
            spec: duplicates.filter(col("table_name") == spec.name).select(
                "id", "first_id"
            )
            for spec in DIMENSIONS
        }

        def delete_duplicates(spec: TableSpec) -> None:
            delete_rows(draft, spec.name, {"id": id_maps[spec].select("id")})

        _reassign_hires(
            draft,
            {key.column: id_maps[key.parent] for key in HIRES.foreign_keys},
            scratch,
        )
        map_concurrently(draft.spark, DIMENSIONS, delete_duplicates)
    return draft.commit()


def _reassign_hires(
    draft: Draft, id_maps: Mapping[str, DataFrame], scratch: Scratch
) -> None:
    def remap_foreign_keys(hires: DataFrame) -> DataFrame:
        for column, id_map in id_maps.items():
            joined = hires.join(id_map.toDF(column, "survivor"), column, "left")
            hires = joined.withColumn(column, coalesce("survivor", column)).drop(
                "survivor"
            )
        return hires

    duplicate_ids = {column: id_map.select("id") for column, id_map in id_maps.items()}
    affected = flag_listed(draft.with_folder(HIRES.name), duplicate_ids).filter(
        "is_listed"
    )
    reassigned = scratch.keep(affected.select("id", *id_maps, "folder"))
    draft.replace(MOVED_HIRES, reassigned.drop("folder"))
    if folders := collect_folders(reassigned):
        draft.rewrite(HIRES.name, folders, remap_foreign_keys)


def merge_lookalike_dimensions(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate dimensions in a working copy and return all rows, flagging ``moved`` hires."""
    merged = merge_duplicate_dimensions(
        working_copy(spark, open_tables(spark, location), target)
    )
    reassigned = merged[MOVED_HIRES].select("id", lit(True).alias("moved"))
    hires = merged[HIRES.name].join(reassigned, "id", "left")
    rows = stack_tables(lambda spec: hires if spec is HIRES else merged[spec.name])
    return rows.fillna(False, "moved")
