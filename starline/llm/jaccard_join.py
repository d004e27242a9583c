"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Exact duplicates are first collapsed into a single *node*. Nodes are shuffled by band hash, and
candidates that share a bucket are verified against their full n-gram sets. Large buckets are split
into slices of bounded size, and each pair of slices forms a *tile* that one task verifies, so no
bucket is truncated. A pair is counted only in the first band in which it collides. Each tile can
therefore emit edge counts and a spanning forest, one row per node, instead of a quadratic number
of pairs.

A node's *slice assignment* in a bucket holds its ``slice`` and the range of slices it is compared
with (``meets_from`` to ``meets_to``). Counting edges requires comparing all pairs of slices.
Clustering alone needs far fewer tiles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from starline.llm.bounded import broadcast_if_small
from starline.llm.minhash import Banding, jaccard_matrix, ngram_set
from starline.llm.text import text_or_empty, utf8_bytes
from starline.operators.batches import Rows, map_groups, map_rows
from starline.operators.components import connected_components, lowest_reachable
from starline.operators.groups import salted_join, salts_in_group
from starline.sources.scratch import Scratch

_SLICE_BYTES = 4 * 2**20
_BYTES_PER_ID = 16
_BUCKET = ["band", "bucket"]


class _TileEdges(NamedTuple):
    """A tile's nodes and edges. ``a`` and ``b`` hold the edge endpoints as indices into ``nodes``."""

    nodes: np.ndarray
    doc_ids: tuple[int | None, ...]
    copies: np.ndarray
    a: np.ndarray
    b: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Match rows of ``docs`` whose ``text`` has a Jaccard similarity of at least ``threshold``.

    The LSH band and row counts are chosen within ``max_hashes`` so that a pair exactly at the
    threshold is found with probability ``recall``. Recall is higher for more similar pairs, and
    there are no false positives. ``slice_size`` is the number of texts per slice and only affects
    performance.

    Words are compared verbatim, including case and punctuation. A text with fewer than ``width``
    words is a single n-gram, and a null or blank text matches no other document. Texts are never
    truncated. Each row is a document: repeated rows count as exact duplicates, and ids may be null
    or non-unique. Other columns may have any name. Empty input produces empty output.
    """

    docs: DataFrame
    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    slice_size: int = 256

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each input row.

        A class is a cluster (connected component) of matching rows, identified by its smallest id.
        ``n_links`` counts the other rows that a row matches directly, including exact duplicates.
        """
        forest = self._forest(self._seats())
        neighbour_counts = forest.groupBy(col("a").alias("node")).agg(
            F.sum("partners").alias("partners")
        )
        components = connected_components(forest, self._scratch).join(
            neighbour_counts, "node"
        )
        return self._classified(components).selectExpr(
            "doc.doc_id",
            "first.doc_id AS class_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
            "class_size",
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct texts: each text's smallest id and their ``jaccard``."""

        def emit_pairs(links: _TileEdges) -> Rows:
            for a, b, jaccard in zip(links.a, links.b, links.jaccard):
                yield links.doc_ids[a], links.doc_ids[b], jaccard

        return self._verify(
            self._seats(), emit_pairs, "doc_id long, other_id long, jaccard double"
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the input, keeping the full row with the smallest id in each cluster."""
        clustered, n_matched = self._scratch.keep_measured(
            self._classified(self._components()).select("doc", "first", "class_size"),
            count_if(col("class_size") > 1),
        )
        matched = clustered.filter("class_size > 1")
        rows = self.docs.select(_document_key(), struct("*").alias("row"))
        canonical = (
            _filter_by_ids(rows, matched, n_matched, "left_semi")
            .groupBy("doc")
            .agg(first("row").alias("row"))
            .join(clustered.filter("doc = first").select("doc"), "doc", "left_semi")
        )
        return (
            _filter_by_ids(rows, matched, n_matched, "left_anti")
            .unionByName(canonical)
            .select("row.*")
        )

    @cached_property
    def _scratch(self) -> Scratch:
        return Scratch(self.docs.sparkSession)

    @cached_property
    def _sketches(self) -> DataFrame:
        """The ``doc`` key, ``row`` id, text size and band hashes of each input row."""
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)
        width = self.width

        def compute_sketches(rows: Rows) -> Rows:
            for doc_key, text in rows:
                yield doc_key, len(text), banding.band_hashes(ngram_set(text, width))

        texts = self.docs.select(_document_key(), utf8_bytes())
        schema = f"doc {texts.schema['doc'].dataType.simpleString()}, size long, bands array<long>"
        sketches = map_rows(texts, compute_sketches, schema)
        return self._scratch.keep(
            sketches.withColumn("row", monotonically_increasing_id())
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """The ``node`` id, smallest ``doc`` key and row count (``copies``) of each distinct text."""
        return self._scratch.keep(
            self._sketches.groupBy("doc.digest").agg(
                F.min("row").alias("node"),
                F.min("doc").alias("doc"),
                count("*").alias("copies"),
                first("size").alias("size"),
                first("bands").alias("bands"),
                salts_in_group("row"),
            )
        )

    def _slices_for(self, n_nodes: Column, total_bytes: Column) -> Column:
        required_slices = greatest(
            n_nodes / self.slice_size, total_bytes / _SLICE_BYTES
        )
        return least(ceil(required_slices), n_nodes).cast("int")

    def _seats(self) -> DataFrame:
        """Assign each node a slice in each of its buckets, to be compared with all ``slices`` there.

        Singleton buckets are dropped. Similar texts collide in many bands, so buckets with
        identical members are deduplicated, keeping the first.
        """
        entries = self._nodes.select(
            "node", "size", posexplode("bands").alias(*_BUCKET)
        )
        buckets = entries.groupBy(*_BUCKET).agg(
            count("*").alias("n_members"),
            bit_xor(xxhash64("node")).alias("members"),
            self._slices_for(count("*"), F.sum("size")).alias("slices"),
            salts_in_group("node"),
        )
        distinct_buckets = (
            buckets.filter("n_members > 1")
            .groupBy("n_members", "members")
            .agg(F.min(struct(*_BUCKET, "slices", "node_salts")).alias("first"))
            .select("first.*")
        )
        assignment = {
            "slice": _slice_id("slices"),
            "meets_from": lit(0),
            "meets_to": col("slices") - 1,
        }
        return salted_join(
            entries.drop("size"), distinct_buckets, _BUCKET, "node"
        ).withColumns(assignment)

    def _components(self) -> DataFrame:
        """Return the ``component`` of each matched node, skipping pairs that are already connected.

        The first pass compares each slice only with itself and adjacent slices, which connects a
        large cluster of near-duplicates in linear time. Of the remaining pairs, only those with a
        node outside the bucket's largest component can still merge components.
        """
        own_slice = col("slice")
        is_partial = col("slices") > 2
        assignments, n_partial = self._scratch.keep_measured(
            self._seats(), count_if(is_partial)
        )
        adjacent = {
            "meets_from": greatest("meets_from", own_slice - 1),
            "meets_to": least("meets_to", own_slice + 1),
        }
        components = connected_components(
            self._forest(assignments.withColumns(adjacent)), self._scratch
        )
        if not n_partial:
            return components
        outlier_edges = self._forest(
            self._seats_with_strays(assignments.filter(is_partial), components)
        )
        edges = components.toDF("a", "b").unionByName(outlier_edges.select("a", "b"))
        return connected_components(edges, self._scratch)

    def _seats_with_strays(
        self, assignments: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Reassign outliers (nodes outside a bucket's largest component) to dedicated slices.

        Outlier slices are compared with every slice, while slices of the largest component are
        compared only with outlier slices.
        """
        nodes = self._nodes.select("node", "size").join(components, "node", "left")
        labelled = assignments.join(nodes, "node").withColumn(
            "part", coalesce("component", "node")
        )
        component_stats = labelled.groupBy(*_BUCKET, "part").agg(
            count("*").alias("count"),
            F.sum("size").alias("size"),
            salts_in_group("node"),
        )
        largest = F.max(struct("count", "size", "part"))
        n_extra_slices = self._slices_for(
            F.sum("count") - largest["count"], F.sum("size") - largest["size"]
        )
        buckets = component_stats.groupBy(*_BUCKET).agg(
            largest["part"].alias("main"),
            n_extra_slices.alias("stray_slices"),
            bit_or("node_salts").alias("node_salts"),
        )
        is_outlier = col("part") != col("main")
        n_slices = col("slices")
        assignment = {
            "slice": when(is_outlier, n_slices + _slice_id("stray_slices")).otherwise(
                col("slice")
            ),
            "meets_from": when(is_outlier, 0).otherwise(n_slices),
            "meets_to": n_slices + col("stray_slices") - 1,
        }
        buckets_with_outliers = buckets.filter("stray_slices > 0")
        return salted_join(
            labelled, buckets_with_outliers, _BUCKET, "node"
        ).withColumns(assignment)

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Return one row per tile and node, including the node's text."""
        assignment = struct(*_BUCKET, "slice", "meets_from", "meets_to")
        node_assignments = assignments.groupBy("node").agg(
            collect_list(assignment).alias("seats")
        )
        candidates, n_candidates = self._scratch.keep_measured(
            self._nodes.select("node", "doc", "copies", "bands").join(
                node_assignments, "node"
            ),
            count("*"),
        )
        texts = self.docs.select(_document_key(), utf8_bytes().alias("text"))
        texts = _filter_by_ids(
            texts, candidates, n_candidates, "left_semi"
        ).dropDuplicates(["doc"])
        own_slice = col("slice")
        other_slice = col("other")
        return (
            texts.join(candidates, "doc")
            .select("*", inline("seats"))
            .withColumn("other", explode(sequence("meets_from", "meets_to")))
            .withColumns(
                {
                    "low": least(own_slice, other_slice),
                    "high": greatest(own_slice, other_slice),
                }
            )
            .select(
                *_BUCKET,
                "low",
                "high",
                "node",
                "doc.doc_id",
                "copies",
                own_slice,
                "bands",
                "text",
            )
        )

    def _verify(
        self, assignments: DataFrame, emit: Callable[[_TileEdges], Rows], schema: str
    ) -> DataFrame:
        """Verify each tile's candidate pairs and convert the edges it owns to rows with ``emit``."""
        threshold, width = self.threshold, self.width

        def verify_tile(tile_key: tuple, members: Rows) -> Rows:
            band, _, low, high = tile_key
            nodes, doc_ids, copies, slices, bands, texts = zip(*members)
            jaccard = jaccard_matrix([ngram_set(text, width) for text in texts])
            a, b = np.nonzero(np.triu(jaccard >= threshold, 1))
            slices = np.array(slices)
            earlier_bands = np.array(bands)[:, :band]
            is_owned = (earlier_bands[a] != earlier_bands[b]).all(axis=1)
            if low != high:
                is_owned &= slices[a] != slices[b]
            a, b = a[is_owned], b[is_owned]
            return emit(
                _TileEdges(
                    np.array(nodes), doc_ids, np.array(copies), a, b, jaccard[a, b]
                )
            )

        return map_groups(
            self._tiles(assignments),
            [*_BUCKET, "low", "high"],
            verify_tile,
            schema,
            ["doc_id"],
        )

    def _forest(self, assignments: DataFrame) -> DataFrame:
        return self._scratch.keep(
            self._verify(
                assignments, _spanning_forest_rows, "a long, b long, partners long"
            )
        )

    def _classified(self, components: DataFrame) -> DataFrame:
        """Return each row's ``doc`` key, its cluster's smallest key (``first``) and ``class_size``.

        Each row also carries its node's ``copies`` count and that node's ``components`` columns.
        """
        nodes = self._nodes.select("node", "digest", "doc", "copies", "row_salts")
        clusters = (
            components.join(nodes, "node")
            .groupBy("component")
            .agg(
                F.min("doc").alias("first"),
                F.sum("copies").alias("class_size"),
                salts_in_group("node"),
            )
        )
        members = salted_join(components, clusters, ["component"], "node")
        clustered_nodes = nodes.join(members, "node", "left").withColumns(
            {
                "first": coalesce("first", "doc"),
                "class_size": coalesce("class_size", "copies"),
            }
        )
        rows = self._sketches.select("doc", "doc.digest", "row")
        return salted_join(rows, clustered_nodes.drop("doc"), ["digest"], "row")


def _slice_id(slice_count_col: str) -> Column:
    return pmod(xxhash64("node"), slice_count_col)


def _document_key() -> Column:
    """Build a null-safe join key that identifies a document and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    # Use the id as the digest for blank texts so they are not treated as duplicates of each other.
    digest = when(text_or_empty().rlike(r"\S"), unhex(md5(utf8_bytes()))).otherwise(
        concat_ws("", doc_id).cast("binary")
    )
    fields = (
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        digest.alias("digest"),
    )
    return struct(*fields).alias("doc")


def _filter_by_ids(df: DataFrame, ids_df: DataFrame, n_ids: int, how: str) -> DataFrame:
    """Filter ``df`` by the ids in ``ids_df``, broadcasting small id sets to avoid shuffling texts."""
    id_hashes = ids_df.select(xxhash64("doc.doc_id").alias("wanted"))
    join_condition = xxhash64("doc.doc_id") == col("wanted")
    return df.join(
        broadcast_if_small(id_hashes, n_ids * _BYTES_PER_ID), join_condition, how
    )


def _spanning_forest_rows(links: _TileEdges) -> Rows:
    """Return each matched node's id, spanning tree root and matching document count in a tile."""
    endpoints = np.append(links.a, links.b)
    neighbours = np.append(links.b, links.a)
    counts = np.bincount(endpoints, links.copies[neighbours]).astype(np.int64)
    roots = lowest_reachable(len(links.nodes), links.a, links.b)
    matched = np.flatnonzero(counts)
    columns = links.nodes[matched], links.nodes[roots[matched]], counts[matched]
    return zip(*(column.tolist() for column in columns))
