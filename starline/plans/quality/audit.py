"""Validate the stored tables against their constraints.

This library's jobs maintain the constraints and the reports assume they hold, but Parquet does not
enforce them, so external writers can violate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from starline.functions.text import too_long
from starline.operators.constraints import flag_missing_parents
from starline.operators.projection import aliased, stack_tables, union_all
from starline.schema import TableSpec
from starline.sources.tables import Tables, open_tables


def audit_table(spec: TableSpec, tables: Tables) -> DataFrame:
    """Return a table's ``violating_rows`` count for each ``column_name`` and ``rule``."""
    df = tables[spec.name]
    row_rules = [
        *((column, "not_null", isnull(column)) for column in spec.columns),
        (spec.name_column, "max_length", too_long(F.col(spec.name_column))),
        *(
            (key.column, "foreign_key", isnotnull(key.column) & F.col(key.missing_flag))
            for key in spec.foreign_keys
        ),
    ]

    def build_result(column: str, rule: str, count: Column) -> list[Column]:
        return aliased(
            {"column_name": lit(column), "rule": lit(rule), "violating_rows": count}
        )

    counts = [
        struct(*build_result(col, rule, count_if(cond)))
        for col, rule, cond in row_rules
    ]
    # Deduplicate parent ids so that a corrupt parent table cannot cause join fan-out.
    parents = {key.parent.name: tables[key.parent.name] for key in spec.foreign_keys}
    parent_ids = {
        name: parent.select("id").distinct() for name, parent in parents.items()
    }
    counts_df = flag_missing_parents(df, spec, parent_ids).agg(
        array(*counts).alias("counts")
    )
    results = [counts_df.select(inline("counts"))]
    for column in ["id", spec.name_column] if spec.unique_names else ["id"]:
        duplicates = (
            df.groupBy(column).agg(F.count(column).alias("copies")).filter("copies > 1")
        )
        results.append(
            duplicates.agg(*build_result(column, "unique", zeroifnull(F.sum("copies"))))
        )
    return union_all(results)


def audit_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count violating rows per stored table and constraint; all zeros means every check passed."""
    tables = open_tables(spark, location)
    return stack_tables(lambda spec: audit_table(spec, tables))
