"""Embedding matrices and exact top-k search within a single block of vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCHES_SCHEMA = "query_id long, vec_id long, leaf int, score double"

_QUERY_BATCH_SIZE = 256


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dim: int) -> Vectors:
        """Build from ``vec_id`` and ``embedding``, truncated or zero-padded to length ``dim``."""
        embeddings = pc.list_slice(table["embedding"], 0, dim)
        lengths = np.asarray(pc.list_value_length(embeddings))
        matrix = np.zeros((len(lengths), dim))
        matrix[np.arange(dim) < lengths[:, None]] = np.asarray(
            pc.list_flatten(embeddings)
        )
        return cls(np.asarray(table["vec_id"]), matrix)


def top_k_matches(
    queries: Vectors,
    block: pa.Table | pa.RecordBatch,
    k: int,
    probes: pa.Array | None = None,
) -> pa.Table:
    """Return each query's top ``k`` matches in a block, excluding itself; lower ids win ties.

    ``probes`` lists the leaves to search for each query. By default, all leaves are searched.
    """
    block = block.sort_by("leaf")
    candidates = Vectors.of(block, queries.matrix.shape[1])
    leaves = np.asarray(block["leaf"])
    matches = []
    for start in range(0, max(len(queries.ids), 1), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        ids = queries.ids[batch_slice]
        matrix = queries.matrix[batch_slice]
        if probes is None:
            scores = matrix @ candidates.matrix.T
        else:
            scores = _score_visited_leaves(
                matrix, probes[batch_slice], candidates.matrix, leaves
            )
        scores[ids[:, None] == candidates.ids] = -np.inf
        query_idx, row_idx, top_scores = _select_top_k(scores, matrix, candidates, k)
        columns = [ids[query_idx], candidates.ids[row_idx], leaves[row_idx], top_scores]
        matches.append(pa.table(columns, names=["query_id", "vec_id", "leaf", "score"]))
    return pa.concat_tables(matches)


def _score_visited_leaves(
    queries: np.ndarray, probes: pa.Array, candidates: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Score each leaf against only the queries that probe it. All other scores are ``-inf``."""
    scores = np.full((len(queries), len(candidates)), -np.inf)
    probed_leaves = np.asarray(pc.list_flatten(probes))
    query_idx = np.repeat(
        np.arange(len(queries)), np.asarray(pc.list_value_length(probes))
    )
    for leaf in np.unique(probed_leaves):
        start, end = np.searchsorted(leaves, [leaf, leaf + 1])
        rows = query_idx[probed_leaves == leaf]
        scores[rows, start:end] = queries[rows] @ candidates[start:end].T
    return scores


def _select_top_k(
    scores: np.ndarray, queries: np.ndarray, candidates: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist by ``scores``, then rescore one dimension at a time to select the top ``k``.

    Rounding in matrix multiplication varies by row, so raw scores would break ties arbitrarily.
    """
    threshold = np.full(len(queries), -np.inf)
    if scores.shape[1] > k:
        tolerance = (
            1e-12 * np.abs(queries).sum(axis=1) * np.abs(candidates.matrix).max()
        )
        threshold = np.partition(scores, -k, axis=1)[:, -k] - tolerance
    query_idx, row_idx = np.nonzero((scores >= threshold[:, None]) & (scores > -np.inf))
    exact_scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(queries.T, candidates.matrix.T):
        exact_scores += query_component[query_idx] * candidate_component[row_idx]
    order = np.lexsort((candidates.ids[row_idx], -exact_scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], row_idx[top_k], exact_scores[top_k]
