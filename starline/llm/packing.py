"""Packing documents into training sequences with bounded-space online best-fit bin packing.

Each task tokenises its own partition and keeps a bounded number of windows (bins) open. A piece
goes to the best-fitting window; if none fits, the fullest is evicted to make room for a new one
(Csirik and Johnson, "Bounded space on-line bin packing: best is better than first", 2001). Only
the windows still open at the end are shuffled: they are hash-partitioned into groups of a fixed
target size, and the pieces of each group are repacked, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain, count
from math import ceil
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starline.llm.encoding import ID_BYTES, load_encoder, pack_ids
from starline.llm.text import utf8_bytes
from starline.operators.batches import Rows, map_groups, map_rows
from starline.sources.scratch import Scratch

_PACKED_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)
_remaining_capacity = itemgetter(0)


class Piece(NamedTuple):
    """A slice of ``length`` token ids at offset ``start`` in a document of ``doc_tokens`` ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenWindows:
    """Up to ``limit`` partly filled windows of ``capacity`` tokens, sorted by remaining space."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._windows: list[tuple[int, list[Piece]]] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Place pieces in input order, yielding each window that fills up or is evicted."""
        for piece in pieces:
            best_index = bisect_left(
                self._windows, piece.length, key=_remaining_capacity
            )
            fits = best_index < len(self._windows)
            remaining, window_pieces = (
                self._windows.pop(best_index) if fits else (self._capacity, [])
            )
            window_pieces.append(piece)
            if remaining == piece.length:
                yield window_pieces
                continue
            if len(self._windows) == self._limit:
                yield self._windows.pop(0)[1]
            insort(
                self._windows,
                (remaining - piece.length, window_pieces),
                key=_remaining_capacity,
            )

    def leftovers(self) -> Iterator[list[Piece]]:
        while self._windows:
            yield self._windows.pop()[1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 256,
    windows_per_merge: int = 256,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per piece: the ``Piece`` fields (``ids`` as little-endian unsigned 32-bit
    integers), its ``sequence_id`` and its ``offset`` in that sequence. Sequence ids are unique but
    not consecutive. Only documents longer than ``capacity`` are split, into full sequences and one
    remainder.

    A null or empty text yields only the end id. Duplicate rows are packed once per occurrence.
    Document ids may be null, other columns are ignored, and empty input produces empty output.
    """
    if min(capacity, open_windows, windows_per_merge) < 1:
        raise ValueError(
            "capacity, open_windows and windows_per_merge must be positive"
        )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    eos = pack_ids([end_id])

    def pack_partition(texts: Rows) -> Rows:
        encode = load_encoder(definition)
        sequence_ids = _generate_sequence_ids(2 * TaskContext.get().partitionId())
        windows = OpenWindows(capacity, open_windows)
        pieces = (
            p
            for doc_id, text in texts
            for p in _split_document(doc_id, encode(text) + eos, capacity)
        )
        yield from (
            (*row, False)
            for row in _assign_sequence_ids(windows.place(pieces), sequence_ids)
        )
        yield from (
            (*row, True)
            for row in _assign_sequence_ids(windows.leftovers(), sequence_ids)
        )

    def merge_leftovers(key: tuple, sorted_rows: Rows) -> Rows:
        windows = OpenWindows(capacity, 2 * windows_per_merge)
        emitted = windows.place(map(Piece._make, sorted_rows))
        return _assign_sequence_ids(
            chain(emitted, windows.leftovers()), _generate_sequence_ids(2 * key[0] + 1)
        )

    texts = docs.select("doc_id", utf8_bytes())
    is_leftover = col("is_leftover")
    packed, leftover_tokens = Scratch(docs.sparkSession).keep_measured(
        map_rows(texts, pack_partition, f"{_PACKED_PIECE_SCHEMA}, is_leftover boolean"),
        F.sum(when(is_leftover, col("length"))),
    )
    n_groups = ceil((leftover_tokens or 1) / (capacity * windows_per_merge))
    merge_group = pmod(xxhash64("sequence_id"), lit(n_groups)).alias("merge_group")
    leftovers = packed.filter(is_leftover).select(merge_group, *Piece._fields)
    order = [desc("length"), "doc_id", "start"]
    merged = map_groups(
        leftovers, ["merge_group"], merge_leftovers, _PACKED_PIECE_SCHEMA, order
    )
    return packed.filter(~is_leftover).drop("is_leftover").unionByName(merged)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and its piece ``lengths`` in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    n_tokens = len(ids) // ID_BYTES
    for start in range(0, n_tokens, capacity):
        stop = min(start + capacity, n_tokens)
        yield Piece(
            doc_id,
            start,
            stop - start,
            n_tokens,
            ids[start * ID_BYTES : stop * ID_BYTES],
        )


def _generate_sequence_ids(prefix: int) -> Iterator[int]:
    """Generate sequence ids from a range reserved for one partition or merge group."""
    return count(prefix << 32)


def _assign_sequence_ids(
    windows: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Rows:
    for pieces, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset
            offset += piece.length
