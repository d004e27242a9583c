"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
iteration ranks the nodes randomly and merges every node into the lowest-ranked node known to be
reachable from it. The graph never grows, and even a long chain contracts in a logarithmic number
of iterations. Computing reachability locally within each batch saves most of those iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, xxhash64

from starline.sources.scratch import Scratch
from starline.sources.shipping import ship_package


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the integer edges ``(a, b)`` with its ``component`` (a member's id).

    Nodes with only self-loops are omitted. ``edges`` may be read twice, so materialise it first if
    it is expensive to compute.
    """
    ship_package(scratch.spark)
    edges = edges.select("a", "b").filter("a != b")
    mappings = []
    remaining = True
    while remaining:
        targets = _choose_merge_targets(edges, len(mappings))
        mapping, remaining = scratch.keep_measured(targets, count_if("is_torn"))
        mappings.append(mapping.drop("is_torn"))
        if remaining:
            edges, remaining = scratch.keep_measured(
                _contract(edges, mappings[-1]), count("*")
            )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return scratch.keep(labels) if mappings else labels


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's lowest-ranked merge target, setting ``is_torn`` if its candidates differ.

    Both endpoints of an edge get the same candidate from its batch. So if no node has conflicting
    candidates, merging removes every edge and the contraction step can be skipped.
    """
    # Rank by node id first, so stars centred on their smallest node collapse in one iteration.
    ranks = {
        f"rank_{end}": xxhash64(end, lit(iteration)) if iteration else col(end)
        for end in "ab"
    }
    candidates = edges.withColumns(ranks).mapInArrow(
        _propose_local_roots, "node long, target long, rank long"
    )
    return candidates.groupBy("node").agg(
        min_by("target", "rank").alias("component"),
        (F.min("target") != F.max("target")).alias("is_torn"),
    )


def _propose_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within the same batch of edges."""
    for batch in batches:
        a, b, rank_a, rank_b = (
            column.to_numpy().astype(np.int64) for column in batch.columns
        )
        nodes, first_idx, inverse = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        ranks = np.append(rank_a, rank_b)[first_idx]
        by_rank = np.argsort(ranks)
        targets = by_rank[
            lowest_reachable(len(nodes), *np.split(np.argsort(by_rank)[inverse], 2))
        ]
        candidates = {
            "node": nodes[by_rank],
            "target": nodes[targets],
            "rank": ranks[targets],
        }
        yield pa.record_batch(candidates)


def lowest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node in ``range(size)``, return the lowest node connected by edges ``(a, b)``."""
    roots = np.arange(size)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    normalised = relabelled.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return normalised.filter("a != b").distinct()
