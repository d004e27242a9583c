"""A hierarchical k-means tree with best-bin-first traversal, for maximum inner product search.

Follows Muja and Lowe, "Fast approximate nearest neighbors with automatic algorithm configuration"
(2009). The tree stores only centroids and is fitted on a bounded sample, so it is small enough to
send to every task. The vectors themselves stay distributed in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count
from math import ceil, log, sqrt

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class _Branch:
    """An internal node whose children are branches or leaf ids.

    ``reach`` estimates how far each child's best vector scores above its centroid for a unit-norm
    query: the expected maximum of n normal samples, given the child's size n and its variance.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[_Branch | int]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with leaves numbered depth first, so adjacent ids are close in vector space."""

    root: _Branch
    n_leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split the sample by k-means until each leaf has at most ``leaf_size`` distinct vectors."""
        rng, leaf_ids = np.random.default_rng(0), count()

        def build_branch(points: np.ndarray) -> _Branch:
            centres = _k_means(
                points, min(branching, ceil(2 * len(points) / leaf_size)), rng
            )
            non_empty, labels = np.unique(
                _nearest_centres(points, centres), return_inverse=True
            )
            clusters = [points[labels == label] for label in range(len(non_empty))]
            score_margins = [
                sqrt(cluster.var(axis=0).mean() * 2 * log(len(cluster)))
                for cluster in clusters
            ]
            children = [
                (
                    build_branch(cluster)
                    if leaf_size < len(cluster) < len(points)
                    else next(leaf_ids)
                )
                for cluster in clusters
            ]
            return _Branch(centres[non_empty], np.array(score_margins), children)

        return cls(build_branch(np.unique(sample, axis=0)), next(leaf_ids))

    @property
    def width(self) -> int:
        return self.root.centres.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                labels = _nearest_centres(vectors[indices], node.centres)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, always visiting the node with the highest estimated score."""
        query_norm = np.linalg.norm(query)
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), self.root)]
        while heap:
            node = heappop(heap)[2]
            if isinstance(node, int):
                yield node
                continue
            scores = node.centres @ query + query_norm * node.reach
            for score, child in zip(scores.tolist(), node.children):
                heappush(heap, (-score, next(tiebreaker), child))


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - np.square(centres).sum(axis=1) / 2).argmax(axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = rng.choice(points, min(k, len(points)), replace=False)
    for _ in range(_LLOYD_ITERATIONS):
        membership = (
            _nearest_centres(points, centres) == np.arange(len(centres))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres
