"""Approximate nearest neighbour search by inner product, using a k-means tree.

Each vector is assigned to a leaf. Leaves are concatenated and split into equal-sized blocks, so
small leaves share a block and a large one spans several. A query traverses the tree best-bin-first
and is routed only to the blocks of the leaves it visits. The number of visits is calibrated by
increasing it until a sample of queries reaches the target recall against brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starline.llm.bounded import bounded_sample
from starline.llm.kmeans_tree import KMeansTree
from starline.llm.vectors import MATCHES_SCHEMA, Vectors, top_k_matches
from starline.operators.batches import Rows, map_rows
from starline.sources.scratch import Scratch
from starline.sources.shipping import ship_package

_VISIT_GROWTH_FACTOR = 1.05


@dataclass(frozen=True)
class Calibration:
    """The calibrated number of leaf ``visits`` and its ``recall`` against brute-force search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """An index of all valid vectors, with their ``leaf`` assignments and the size of each leaf.

    Methods that take ``vec_id`` and ``embedding`` rows drop those whose id is null or whose vector
    is null, empty, all zeros or has a null or non-finite component. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded. Other columns are ignored, and an
    empty index or query set produces empty output.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    scratch: Scratch

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 64,
        max_sample: int = 32_768,
    ) -> TreeIndex:
        """Fit the tree on at most ``max_sample`` vectors, then assign every vector to a leaf."""
        ship_package(vectors.sparkSession)
        valid_df = _filter_valid_vectors(vectors)
        max_width = coalesce(F.max(F.size("embedding")), lit(1))
        total, width = valid_df.agg(count("*"), max_width).first()
        sample = Vectors.of(
            bounded_sample(valid_df, "vec_id", max_sample, total).toArrow(), width
        )
        points = sample.matrix if len(sample.ids) else np.zeros((1, width))
        tree = KMeansTree.fit(points, branching, leaf_size)

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaves_of(Vectors.of(batch, tree.width).matrix)
                yield batch.append_column("leaf", pa.array(leaves))

        scratch = Scratch(vectors.sparkSession)
        deduped = _deduplicate_by_id(valid_df)
        indexed = scratch.keep(
            deduped.mapInArrow(assign_leaves, f"{deduped.schema.toDDL()}, leaf int")
        )
        sizes = dict(indexed.groupBy("leaf").count().collect())
        return cls(
            tree,
            indexed,
            np.array([sizes.get(n, 0) for n in range(tree.n_leaves)]),
            scratch,
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, max_probes: int = 256
    ) -> Calibration:
        """Increase leaf visits until a sample of ``max_probes`` queries reaches ``recall`` at k.

        The sample's recall must exceed the target by two standard errors.
        """
        valid_df = _filter_valid_vectors(queries)
        sample = bounded_sample(valid_df, "vec_id", max_probes, valid_df.count())
        probes = Vectors.of(_deduplicate_by_id(sample).toArrow(), self.tree.width)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from top_k_matches(probes, batch, k).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(brute_force_search, MATCHES_SCHEMA), k
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        true_leaf_ranks = [
            np.argsort(list(self.tree.best_bins(vector)))[true_leaves[query_id]]
            for query_id, vector in zip(*probes)
            if query_id in true_leaves
        ]
        visits = 1
        while True:
            recalls = np.array(
                [(ranks < visits).mean() for ranks in true_leaf_ranks] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = ceil(visits * _VISIT_GROWTH_FACTOR)

    def search(
        self, queries: DataFrame, k: int, visits: int, block_size: int = 8192
    ) -> DataFrame:
        """Return the top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

        Ranks start at 1, a query never matches its own id, and ties go to the smaller id. A query
        visits extra leaves while it has fewer than ``k`` candidates. Each task compares about
        ``block_size`` queries with as many vectors: a block's queries are salted (the ``lane``
        column) and the block is replicated for each salt.
        """
        offsets = np.cumsum(self.leaf_sizes) - self.leaf_sizes
        total = max(int(self.leaf_sizes.sum()), 1)
        block_rows = ceil(total / ceil(total / block_size))
        routed = self.scratch.keep(self._route(queries, k, visits, offsets, block_rows))
        salt_counts = routed.groupBy("block").agg(
            F.ceil(count("*") / block_size).alias("lanes")
        )

        offset, size = (
            lit(per_leaf)[col("leaf")] for per_leaf in (offsets, self.leaf_sizes)
        )
        position = offset + pmod(xxhash64("vec_id"), size)
        all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        query_salt = pmod(xxhash64("vec_id"), "lanes").alias("lane")
        blocks = self.rows.withColumn("block", floor(position / block_rows))
        replicated = blocks.join(salt_counts, "block").select(
            *blocks.columns, all_salts
        )
        salted = routed.join(salt_counts, "block").select(*routed.columns, query_salt)
        width = self.tree.width

        def search_block(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            return top_k_matches(
                Vectors.of(query_batch, width),
                block,
                k,
                query_batch["leaves"].combine_chunks(),
            )

        cogrouped = salted.groupBy("block", "lane").cogroup(
            replicated.groupBy("block", "lane")
        )
        ranked = _top_k_per_query(
            cogrouped.applyInArrow(search_block, MATCHES_SCHEMA), k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _route(
        self,
        queries: DataFrame,
        k: int,
        visits: int,
        offsets: np.ndarray,
        block_rows: int,
    ) -> DataFrame:
        """Return one row per query and target ``block``, with the ``leaves`` to search in it."""
        tree, sizes = self.tree, self.leaf_sizes.tolist()
        spans = zip(
            offsets // block_rows, (offsets + self.leaf_sizes - 1) // block_rows + 1
        )
        blocks_by_leaf = [range(start, stop) for start, stop in spans]

        def route_queries(rows: Rows) -> Rows:
            for vec_id, embedding in rows:
                vector = np.array((embedding + [0.0] * tree.width)[: tree.width])
                leaves_by_block, n_candidates = {}, 0
                for n_visited, leaf in enumerate(tree.best_bins(vector), 1):
                    for block in blocks_by_leaf[leaf]:
                        leaves_by_block.setdefault(block, []).append(leaf)
                    n_candidates += sizes[leaf]
                    if n_visited >= visits and n_candidates > k:
                        break
                for block, leaves in leaves_by_block.items():
                    yield vec_id, embedding, block, leaves

        deduped = _deduplicate_by_id(_filter_valid_vectors(queries))
        return map_rows(
            deduped,
            route_queries,
            f"{deduped.schema.toDDL()}, block long, leaves array<int>",
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors``, calibrate for ``recall`` and search. See ``TreeIndex`` for edge cases."""
    index = TreeIndex.build(vectors)
    calibration = index.calibrate(queries, k, recall)
    matches = index.search(queries, k, calibration.visits)
    return matches.withColumn("calibrated_recall", lit(calibration.recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_non_zero = exists("embedding", lambda x: x != 0)
    valid_df = vectors.filter(isnotnull("vec_id") & is_finite & is_non_zero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` highest-scoring matches for each query.

    Spark also applies this limit before the shuffle, so each task sends at most k rows per query.
    """
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
