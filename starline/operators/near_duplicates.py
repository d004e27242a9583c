"""Exact clustering of near-duplicate rows: close in time and within edit distance 1.

No pairwise comparison is needed. Two texts are within one edit if and only if both match a pattern
``prefix?suffix``, where ``?`` is any single character or none. All rows that match a pattern
within one session are connected, so linking each to one other row in the session yields the same
clusters as linking all pairs, with an edge count that is linear in the input.

Each row has many patterns, so rows are shuffled into cells (one per blocking key and time period)
and their patterns are generated inside the task. Only cells too large for a single task are
distributed across executors by pattern.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    least,
    left,
    lit,
    overlay,
    right,
    sequence,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)

from starline.functions.calendar import MICROS_PER_SECOND, floor_div, time_slot
from starline.functions.rules import any_null
from starline.operators.components import connected_components
from starline.operators.groups import find_duplicate_rows, salted_join, salts_in_group
from starline.operators.intervals import assign_session_ids
from starline.sources.scratch import Scratch
from starline.sources.shipping import ship_package

# Maximum total text length of a cell whose patterns are held in a single task's memory.
MAX_CELL_CHARACTERS = 400_000
_SLOTS_PER_PERIOD = 4
# Number of segments that the candidate filter splits each text into.
_SEGMENTS = 4


def near_duplicate_clusters(
    df: DataFrame,
    blocking_keys: Sequence[str],
    max_gap_seconds: int,
    scratch: Scratch,
    max_cell_characters: int = MAX_CELL_CHARACTERS,
) -> DataFrame:
    """Cluster near-duplicate rows, given ``id``, ``text``, ``instant`` and the ``blocking_keys``.

    Rows are linked if they match on ``blocking_keys``, are at most ``max_gap_seconds`` apart and
    differ by at most one character insertion, deletion or substitution. Rows with nulls are never
    linked. Returns ``id``, ``cluster_id`` (the smallest id) and ``cluster_size`` for each linked
    row. ``max_cell_characters`` bounds task memory and does not affect the result.
    """
    columns = ["id", "text", "instant", *blocking_keys]
    cell_keys = [*blocking_keys, "period"]
    df = df.select(*columns).filter(~any_null(columns))
    # Replicate each period's last slot into the next period so that no edge crosses cells.
    slot = time_slot(col("instant"), max_gap_seconds)
    periods = [
        floor_div(slot_index, _SLOTS_PER_PERIOD) for slot_index in (slot, slot + 1)
    ]
    with_periods = df.withColumn("period", explode(sequence(*periods)))

    cell_sizes = with_periods.groupBy(*cell_keys).agg(
        F.sum(F.length("text") + 1).alias("characters")
    )
    large_cells, has_large_cells = scratch.keep_measured(
        cell_sizes.filter(col("characters") > max_cell_characters).select(*cell_keys),
        count("*") > 0,
    )
    ship_package(scratch.spark)
    edges = _link_small_cells(
        with_periods.join(large_cells, cell_keys, "left_anti"),
        cell_keys,
        max_gap_seconds,
    )
    if has_large_cells:
        large_cell_rows = scratch.keep(
            with_periods.join(large_cells, cell_keys, "left_semi").withColumn(
                "slot", slot
            )
        )
        edges = edges.unionByName(
            _link_large_cells(large_cell_rows, cell_keys, max_gap_seconds, scratch)
        )
    return _assign_clusters(df.select("id"), scratch.keep(edges), scratch)


def _assign_clusters(ids: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign a cluster to each id with an edge, including self-loops from rows that share an id."""
    self_loops = edges.filter("a = b").select(col("a").alias("node")).distinct()
    components = connected_components(edges, scratch).join(self_loops, "node", "full")
    labelled = scratch.keep(
        ids.join(
            components.selectExpr(
                "node AS id", "coalesce(component, node) AS component"
            ),
            "id",
        )
    )
    clustered = find_duplicate_rows(
        labelled, ["component"], "id", {"cluster_id": F.min("id")}
    )
    return clustered.select("id", "cluster_id", col("copies").alias("cluster_size"))


def _link_small_cells(
    df: DataFrame, cell_keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Build the edges within cells that fit in a single task."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cell_ids in _rebatch_by_cell(batches, cell_keys):
            time_order = np.argsort(batch["micros"].to_numpy())
            yield _link_latest_matches(
                batch.take(time_order),
                cell_ids[time_order],
                max_gap_seconds * MICROS_PER_SECOND,
            )

    with_micros = df.select(
        *cell_keys, "id", "text", unix_micros("instant").alias("micros")
    )
    partitioned = with_micros.repartition(*cell_keys).sortWithinPartitions(
        xxhash64(*cell_keys), *cell_keys
    )
    return partitioned.mapInArrow(build_edges, "a long, b long")


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch], cell_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to cell boundaries and yield each with its per-row cell ids."""
    last_cell = None
    for batch in filter(len, batches):
        batch = batch if last_cell is None else pa.concat_batches([last_cell, batch])
        keys = [batch[name].to_numpy(zero_copy_only=False) for name in cell_keys]
        cell_ids = np.append(
            0, np.any([key[1:] != key[:-1] for key in keys], axis=0).cumsum()
        )
        if last_cell_start := np.searchsorted(cell_ids, cell_ids[-1]):
            yield batch.slice(0, last_cell_start), cell_ids[:last_cell_start]
        last_cell = batch.slice(last_cell_start)
    if last_cell is not None:
        yield last_cell, np.zeros(len(last_cell), np.int64)


def _link_latest_matches(
    batch: pa.RecordBatch, cell_ids: np.ndarray, max_gap_micros: int
) -> pa.RecordBatch:
    """Link each row of a time-sorted batch to the latest earlier match of each of its patterns."""
    texts = batch["text"].to_numpy(zero_copy_only=False)
    micros = batch["micros"].to_numpy()
    row_indices, prefix_ends, suffix_starts = _shared_patterns(
        texts, cell_ids, micros, max_gap_micros
    )
    matches = (
        values.tolist()
        for values in (
            row_indices,
            cell_ids[row_indices],
            micros[row_indices],
            prefix_ends,
            suffix_starts,
        )
    )
    last_seen, pairs = {}, set()
    for row_index, cell_id, timestamp, prefix_end, suffix_start in zip(*matches):
        pattern = (
            cell_id,
            texts[row_index][:prefix_end],
            texts[row_index][suffix_start:],
        )
        if pattern in last_seen and timestamp - last_seen[pattern][1] <= max_gap_micros:
            pairs.add((row_index, last_seen[pattern][0]))
        last_seen[pattern] = row_index, timestamp
    edges = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    ids = batch["id"].to_numpy().astype(np.int64)
    return pa.record_batch({"a": ids[edges[:, 0]], "b": ids[edges[:, 1]]})


def _shared_patterns(
    texts: np.ndarray, cell_ids: np.ndarray, micros: np.ndarray, max_gap_micros: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find patterns whose hash recurs within ``max_gap_micros``.

    Returns the row index, prefix end and suffix start of each. The hash weights prefix characters
    by their offset from the start of the text and suffix characters by their offset from the end.
    Hash collisions can only cause false positives.
    """
    # Append a sentinel to each text so that a wildcard can follow its last character.
    char_codes = (
        np.frombuffer(("$".join(texts) + "$").encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        + 1
    )
    lengths = np.fromiter(map(len, texts), np.int64) + 1
    row_indices = np.repeat(np.arange(len(texts)), lengths)
    positions = np.arange(len(char_codes))
    text_ends = (lengths.cumsum() - 1)[row_indices]
    text_starts = text_ends + 1 - lengths[row_indices]
    weights = np.random.default_rng(0).integers(
        2**63, size=(3, max(lengths.max(), len(texts)))
    )
    prefix_sums = np.append(
        0, (char_codes * weights[0][positions - text_starts]).cumsum()
    )
    suffix_sums = np.append(
        0, (char_codes * weights[1][text_ends - positions]).cumsum()
    )
    base = (
        weights[2][cell_ids][row_indices]
        + prefix_sums[:-1]
        - prefix_sums[text_starts]
        + suffix_sums[text_ends + 1]
    )
    # Even patterns insert the wildcard before a character; odd patterns replace the character.
    hashes = np.column_stack([base - suffix_sums[:-1], base - suffix_sums[1:]]).ravel()

    # Pack each pattern's index into the low bits so that one sort orders by hash, then by time.
    index_bits = len(hashes).bit_length()
    sorted_hashes = np.sort(
        (hashes >> index_bits << index_bits) | np.arange(len(hashes))
    )
    duplicates = np.flatnonzero(np.diff(sorted_hashes >> index_bits) == 0)
    earlier, later = (
        sorted_hashes[duplicates + step] & (2**index_bits - 1) for step in (0, 1)
    )
    is_within_gap = (
        micros[row_indices[later // 2]] - micros[row_indices[earlier // 2]]
        <= max_gap_micros
    )
    match_positions, wildcard_widths = np.divmod(
        np.union1d(earlier[is_within_gap], later[is_within_gap]), 2
    )
    prefix_ends = match_positions - text_starts[match_positions]
    return row_indices[match_positions], prefix_ends, prefix_ends + wildcard_widths


def _link_large_cells(
    df: DataFrame, cell_keys: Sequence[str], max_gap_seconds: int, scratch: Scratch
) -> DataFrame:
    """Build the edges within cells of any size, without loading a cell into a single task."""
    candidates = scratch.keep(df.join(_find_candidate_ids(df, cell_keys), "id"))

    # Identical texts in the same slot are always linked, so collapse them into a single node.
    node_keys = [*cell_keys, "text", "slot"]
    nodes = scratch.keep(
        candidates.groupBy(*node_keys).agg(
            F.min("id").alias("node"),
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            count("*").alias("members"),
            F.min("edit_from").alias("edit_from"),
            F.max("edit_to").alias("edit_to"),
            salts_in_group("id"),
        )
    )
    exact_duplicates = salted_join(
        candidates, nodes.filter(col("members") > 1), node_keys, "id"
    )
    pattern_edges = _build_pattern_edges(nodes, cell_keys, max_gap_seconds)
    return pattern_edges.unionByName(
        exact_duplicates.selectExpr("id AS a", "node AS b")
    )


def _find_candidate_ids(df: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Return the ids that may have a near-duplicate, using about five hashes per row.

    A single edit affects one segment and leaves the remainder of the text unchanged, so a row that
    shares no remainder with another row in its cell cannot match. Segments whose remainder is
    shared with a *different* text define ``edit_from`` and ``edit_to``, the only range that needs
    wildcards. Hash collisions between remainders can only cause false positives.
    """
    text, length = col("text"), F.length("text")
    segment, width = col("segment"), col("width")
    # Segment width is based on the shorter text of a pair: this one, or one a character shorter.
    widths = [(size / _SEGMENTS).cast("int") for size in (length - 1, length)]
    prefix_length = segment * width
    suffix_length = (_SEGMENTS - 1 - segment) * width
    remainder_hash = xxhash64(
        *cell_keys, segment, left(text, prefix_length), right(text, suffix_length)
    )
    signatures = (
        df.withColumn("width", explode(sequence(*widths)))
        .withColumn("segment", explode(sequence(lit(0), lit(_SEGMENTS - 1))))
        .select(
            "id",
            remainder_hash.alias("remainder"),
            xxhash64(text).alias("spelling"),
            prefix_length.alias("edit_from"),
            (length - suffix_length).alias("edit_to"),
        )
    )
    aggregates = {"is_mixed": F.min("spelling") != F.max("spelling")}
    return (
        find_duplicate_rows(signatures, ["remainder"], "id", aggregates)
        .groupBy("id")
        .agg(
            F.min(when(col("is_mixed"), col("edit_from"))).alias("edit_from"),
            F.max(when(col("is_mixed"), col("edit_to"))).alias("edit_to"),
        )
    )


def _build_pattern_edges(
    nodes: DataFrame, blocking_keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Link each node to the smallest node in its session, for every pattern that it matches."""
    # A pattern is a wildcard position plus the surrounding text. Even variants insert the
    # wildcard between characters; odd variants replace one. Variant 0 links identical texts.
    max_variant = least(2 * col("edit_to") + 1, 2 * F.length("text"))
    edit_variants = coalesce(sequence(2 * col("edit_from"), max_variant), array())
    variants = array_union(array(lit(0)), edit_variants)
    prefix_end = shiftright("variant", 1)
    wildcard_width = col("variant").bitwiseAND(1)
    matches = nodes.withColumn("variant", explode(variants)).withColumns(
        {
            "cut": prefix_end,
            "around": overlay("text", lit(""), prefix_end + 1, wildcard_width),
        }
    )
    pattern_keys = [*blocking_keys, "cut", "around"]
    intervals = matches.groupBy(*pattern_keys, "slot").agg(
        F.min("node").alias("lowest"),
        F.max("node").alias("highest"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        salts_in_group("node"),
    )
    hubs = (
        assign_session_ids(intervals, pattern_keys, "first", "last", max_gap_seconds)
        .withColumn(
            "hub", F.min("lowest").over(Window.partitionBy(*pattern_keys, "run"))
        )
        .filter(col("hub") != col("highest"))
        .drop("first", "last")
    )
    linked = salted_join(matches, hubs, [*pattern_keys, "slot"], "node")
    return linked.select(col("node").alias("a"), col("hub").alias("b"))
