"""Tests for k-means tree nearest-neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from starline.llm.kmeans_tree import KMeansTree
from starline.llm.neighbours import TreeIndex, nearest_neighbours
from tests.llm.samples import table, with_clashing_columns
from tests.support.data import tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def clustered_vectors(count, dim=16):
    """Generate vectors with varying norms, clustered around 30 centres."""
    rng = np.random.default_rng(0)
    points = rng.choice(rng.normal(size=(30, dim)), count)
    points += 0.4 * rng.normal(size=(count, dim))
    return (points * rng.uniform(0.5, 1.5, (count, 1))).astype(np.float32)


def brute_force_neighbours(matrix, query_id, k):
    scores = np.zeros(len(matrix))
    for component in matrix.astype(float).T:
        scores += component * component[query_id]
    top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:k]
    return [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]


def test_traversal_starts_near_query_and_visits_every_leaf_once():
    points = clustered_vectors(2000).astype(float)
    tree = KMeansTree.fit(points, branching=4, leaf_size=40)
    leaf_ids = tree.leaves_of(points)
    visit_order = list(tree.best_bins(points[0]))
    assert sorted(visit_order) == list(range(tree.n_leaves))
    assert np.bincount(leaf_ids).max() <= 40
    assert leaf_ids[(points @ points[0]).argmax()] in visit_order[:3]


def test_calibrated_search_meets_target_recall_with_few_leaves(spark):
    matrix = clustered_vectors(4000)
    vectors = table(spark, VECTORS_SCHEMA, enumerate(matrix))
    index = TreeIndex.build(vectors, max_sample=2000)
    queries = vectors.filter("vec_id % 10 = 0")
    low, high = (
        index.calibrate(queries, 10, recall, max_probes=150) for recall in (0.5, 0.95)
    )
    assert low.visits < high.visits < index.tree.n_leaves / 4
    assert index.leaf_sizes.sum() == len(matrix)

    neighbours = defaultdict(set)
    for row in tuples(index.search(queries, 10, high.visits, block_size=500)):
        neighbours[row.query_id].add(row.vec_id)
    assert sorted(neighbours) == list(range(0, 4000, 10))
    hits = [
        row[2] in neighbours[query]
        for query in neighbours
        for row in brute_force_neighbours(matrix, query, 10)
    ]
    assert np.mean(hits) >= 0.93


def test_exhaustive_search_is_exact_with_tied_scores(spark, as_on_a_cluster):
    matrix = clustered_vectors(600)
    matrix[::3] = matrix[0]
    vectors = table(spark, VECTORS_SCHEMA, enumerate(matrix))
    index = TreeIndex.build(vectors)
    neighbours_df = index.search(
        vectors.filter("vec_id % 4 = 0"), 7, index.tree.n_leaves, block_size=64
    )
    expected = [
        row
        for query in range(0, 600, 4)
        for row in brute_force_neighbours(matrix, query, 7)
    ]
    assert sorted(tuples(neighbours_df)) == expected
    assert index.search(vectors.filter("vec_id = 1"), 300, visits=1).count() == 300


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    rows = [(0, [1, 2]), (1, [3]), (1, [3]), (2, [-1, 0]), (2, [-2, 0])]
    rows += [(3, [1, 1, 5]), (None, [9])]
    vectors = with_clashing_columns(
        table(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    neighbours_df = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(row[:4] for row in tuples(neighbours_df)) == [
        (0, 1, 1, 3),
        (0, 2, 3, 3),
        (0, 3, 2, -1),
    ]


@pytest.mark.parametrize("stored, asked", [([], []), ([], [0]), ([0], []), ([0], [0])])
def test_returns_empty_without_queries_or_candidates(spark, stored, asked):
    vectors = table(spark, VECTORS_SCHEMA, [(n, [1, 2]) for n in stored])
    queries = table(spark, VECTORS_SCHEMA, [(n, [1, 2]) for n in asked])
    assert nearest_neighbours(vectors, queries, 3).isEmpty()
