"""Cluster departments by hiring seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from starline.operators.kmeans import k_means
from starline.schema import HIRES
from starline.sources.scratch import Scratch
from starline.sources.tables import open_tables


def department_season_clusters(
    spark: SparkSession, location: str, k: int = 4
) -> DataFrame:
    """Run k-means on each department's share of hires per calendar month, across all years.

    ``cluster_id`` is the smallest department id in the cluster. ``distance`` is the distance from
    the department's 12-month feature vector to the cluster centroid.
    """
    monthly_counts = (
        open_tables(spark, location)[HIRES.name]
        .groupBy("department_id", F.month("hire_datetime").alias("month"))
        .count()
    )
    total_hires = F.sum("count")
    monthly_shares = [
        F.sum(when(col("month") == month, col("count")).otherwise(0)) / total_hires
        for month in range(1, 13)
    ]
    # Weight by hires so centroids are initialized from large departments, which are less noisy.
    features_df = monthly_counts.groupBy("department_id").agg(
        total_hires.alias("weight"), array(*monthly_shares).alias("vector")
    )
    return k_means(features_df, k, Scratch(spark)).select(
        "department_id",
        col("weight").alias("hires"),
        F.min("department_id").over(Window.partitionBy("cluster")).alias("cluster_id"),
        "distance",
    )
