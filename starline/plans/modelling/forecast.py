"""Forecasting a year's hires per department and quarter from prior years.

The model is an annual level with exponential growth, multiplied by each quarter's seasonal share.
Department growth and shares are shrunk towards the company-wide estimates, more strongly for
departments with fewer hires, to avoid fitting noise. All prior years contribute, with exponentially
decaying weights. A year with no hires company-wide is treated as missing data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    explode,
    least,
    lit,
    log,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starline.functions.calendar import (
    QUARTERS,
    quarter_counts,
    quarter_sums,
    year_start,
)
from starline.operators.star import parent_names
from starline.schema import DEPARTMENT_KEY, HIRES, REPORT_YEAR
from starline.sources.tables import open_tables

# Weights of the company-wide priors, as pseudo-counts of a department's hires in one year.
GROWTH_PRIOR_HIRES = 50
SEASON_PRIOR_HIRES = 20


def hiring_forecast(
    spark: SparkSession,
    location: str,
    year: int = REPORT_YEAR,
    level_discount: float = 0.5,
    shape_discount: float = 0.8,
) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``year_before`` hires per department and quarter.

    Weights decay per year by a factor of ``level_discount`` for the hiring level, and
    ``shape_discount`` for growth and seasonality, which change more slowly.
    """
    tables = open_tables(spark, location)
    hire_time = col("hire_datetime")
    yearly = (
        tables[HIRES.name]
        .filter(hire_time < year_start(year + 1))
        .groupBy("department_id", (year - F.year(hire_time)).alias("age"))
        .agg(*quarter_counts(F.quarter(hire_time)))
    )
    # A history maps each prior year's age to its quarterly counts. Age 0 is only for ``actual``.
    counts = array(*QUARTERS)
    history = map_from_entries(
        sort_array(collect_list(when(col("age") > 0, struct("age", counts))))
    )
    company_history = yearly.groupBy("age").agg(*quarter_sums()).agg(history).scalar()
    department = col("own")
    company = col("company")
    quarter = col("hire_quarter")
    level = _level(department, company, col("growth"), level_discount)
    return (
        parent_names(tables, DEPARTMENT_KEY)
        .join(yearly, "department_id", "left")
        .groupBy("department_id")
        .agg(
            history.alias("own"), F.max(when(col("age") == 0, counts)).alias("outcome")
        )
        .withColumn("company", company_history)
        .withColumn("growth", _growth(department, company, shape_discount))
        .withColumn("hire_quarter", explode(sequence(lit(1), lit(len(QUARTERS)))))
        .select(
            "department_id",
            quarter,
            (level * _season_share(department, company, quarter, shape_discount)).alias(
                "forecast"
            ),
            zeroifnull(element_at("outcome", quarter)).alias("actual"),
            zeroifnull(element_at(department[1], quarter)).alias("year_before"),
        )
    )


def _annual_hires(history: Column, age: Column) -> Column:
    return aggregate(history[age], lit(0.0), lambda acc, count: acc + count)


def _sum_over_years(history: Column, term: Callable[[Column], Column]) -> Column:
    """Sum ``term(age)`` over the ages in ``history``, ignoring nulls."""
    ages, zero = map_keys(history), lit(0.0)
    return aggregate(ages, zero, lambda acc, age: acc + coalesce(term(age), zero))


def _growth(department: Column, company: Column, discount: float) -> Column:
    """Estimate growth as a precision-weighted geometric mean of year-over-year ratios.

    An isolated hire in an otherwise empty year therefore has negligible weight.
    """

    def sum_growth_terms(history: Column) -> tuple[Column, Column]:
        def weight(age: Column) -> Column:
            return (
                F.pow(discount, age - 1)
                * 2
                / (1 / _annual_hires(history, age) + 1 / previous_hires(age))
            )

        def previous_hires(age: Column) -> Column:
            return _annual_hires(history, age + 1)

        def weighted_log_ratio(age: Column) -> Column:
            return weight(age) * log(_annual_hires(history, age) / previous_hires(age))

        return _sum_over_years(history, weighted_log_ratio), _sum_over_years(
            history, weight
        )

    prior = coalesce(try_divide(*sum_growth_terms(company)), lit(0.0))
    log_ratio_sum, weight_sum = sum_growth_terms(department)
    return exp(
        (log_ratio_sum + GROWTH_PRIOR_HIRES * prior) / (weight_sum + GROWTH_PRIOR_HIRES)
    )


def _level(
    department: Column, company: Column, growth: Column, discount: float
) -> Column:
    """Estimate the forecast year's total hires that best fit the history, given the growth rate."""
    # When hiring declines, early years have the largest counts, so their weights must decay faster.
    decay = discount * least(growth, lit(1.0))
    observed = _sum_over_years(
        department, lambda age: F.pow(decay, age) * _annual_hires(department, age)
    )
    normalizer = _sum_over_years(company, lambda age: F.pow(decay / growth, age))
    return coalesce(try_divide(observed, normalizer), lit(0.0))


def _season_share(
    department: Column, company: Column, quarter: Column, discount: float
) -> Column:
    def sum_quarter_and_total(history: Column) -> tuple[Column, Column]:
        def discounted_sum(count: Callable[[Column], Column]) -> Column:
            return _sum_over_years(
                history, lambda age: F.pow(discount, age - 1) * count(age)
            )

        quarter_hires = discounted_sum(lambda age: element_at(history[age], quarter))
        return quarter_hires, discounted_sum(lambda age: _annual_hires(history, age))

    prior = coalesce(
        try_divide(*sum_quarter_and_total(company)), lit(1 / len(QUARTERS))
    )
    quarter_hires, total_hires = sum_quarter_and_total(department)
    return (quarter_hires + SEASON_PRIOR_HIRES * prior) / (
        total_hires + SEASON_PRIOR_HIRES
    )
