"""Deterministic k-means that runs to a fixed point and leaves no cluster empty.

MLlib's k-means offers none of these guarantees. Only the ``k`` centroids are collected to the
driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    sqrt,
    transform,
    zip_with,
)

from starline.sources.scratch import Scratch

Centres = list[list[float]]


def k_means(points: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Cluster rows by their ``vector`` of proportions; add ``cluster`` and centroid ``distance``.

    Centroids are unweighted means. ``weight`` must be positive and only affects seeding: each seed
    is the point that maximizes weight times squared distance to the nearest existing centroid.
    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct vectors.
    """
    points = scratch.keep(points)
    centroids: Centres = []
    history: list[Centres] = []
    while True:
        centroids = _add_missing_centres(points, centroids, k)
        new_centroids = _means(points, centroids) if centroids else []
        if new_centroids == centroids:
            return _assign_clusters(points, centroids)
        if new_centroids in history:
            raise ArithmeticError(
                "k-means came back to earlier centres and would never settle"
            )
        history.append(new_centroids)
        centroids = new_centroids


def _assign_clusters(points: DataFrame, centroids: Centres) -> DataFrame:
    def distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with("vector", centroid, lambda a, b: (a - b) * (a - b))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    min_distance = array_min("distances")
    return (
        points.withColumn("distances", transform(centroid_array, distance_to))
        .withColumns(
            {
                "cluster": array_position("distances", min_distance),
                "distance": min_distance,
            }
        )
        .drop("distances")
    )


def _add_missing_centres(points: DataFrame, centroids: Centres, k: int) -> Centres:
    """Seed centroids, initially or for empty clusters, until there are ``k`` or no new points."""
    while len(centroids) < k:
        distance = coalesce("distance", lit(1.0))
        candidates = _assign_clusters(points, centroids).filter(distance > 1e-12)
        farthest = candidates.orderBy(
            desc(col("weight") * distance**2), "vector"
        ).first()
        if farthest is None:
            break
        centroids = [*centroids, farthest.vector]
    return centroids


def _means(points: DataFrame, centroids: Centres) -> Centres:
    # Decimal sums are exact, so the means do not depend on the order in which tasks finish.
    coordinates = [
        col("vector")[axis].cast("decimal(20,18)") for axis in range(len(centroids[0]))
    ]
    mean = array(*map(avg, coordinates)).cast("array<double>")
    clusters = (
        _assign_clusters(points, centroids).groupBy("cluster").agg(mean).collect()
    )
    return [centroid for _, centroid in sorted(clusters)]
