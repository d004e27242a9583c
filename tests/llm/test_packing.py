"""Tests that sequence packing preserves every document's token ids."""

from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starline.llm.encoding import load_encoder, pack_ids
from starline.llm.packing import OpenWindows, Piece, assemble_sequences, pack_documents
from starline.llm.queries import PACKING_TOKENIZER, tokenizer_path
from tests.llm.samples import documents, edge_case_rows, prose, with_clashing_columns
from tests.support.data import tuples

FRAGMENTS = [
    "Word",
    "it",
    "'S",
    "'ll",
    ".",
    ",",
    "...",
    " ",
    "\n",
    "\x1c",
    " ",
    "́",
    "İ",
    "Σ",
    "7",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "é",
]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    encode = load_encoder(Path(path).read_text())

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
    def assert_ids_match(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == pack_ids(expected)

    assert_ids_match()


def test_best_fit_packing_evicts_fullest_window():
    def piece_lengths(windows):
        return [[piece.length for piece in window] for window in windows]

    windows = OpenWindows(capacity=10, limit=2)
    pieces = [Piece(0, 0, length, length, b"") for length in (5, 7, 2, 10, 6, 4, 1)]
    assert piece_lengths(windows.place(pieces)) == [[10], [7, 2], [6, 4]]
    assert piece_lengths(windows.leftovers()) == [[5, 1]]


def pack_and_check(docs, capacity, **kwargs):
    """Pack documents, assert each token is in exactly one sequence, and return sequence lengths."""
    path = tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack_documents(docs, path, end_id=1, capacity=capacity, **kwargs)
    pieces = tuples(packed_df)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in tuples(docs.select("doc_id", "text")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            expected[
                doc_id, start, len(chunk), len(ids), np.array(chunk, "<u4").tobytes()
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    assert {
        row.sequence_id: row.ids for row in tuples(assemble_sequences(packed_df))
    } == {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in sequences.items()
    }
    return [sum(piece.length for piece in sequence) for sequence in sequences.values()]


def test_round_trip_with_low_padding(spark):
    rng = Random(0)
    docs = documents(
        spark, [prose(n, 1 + int(rng.expovariate(1 / 40))) for n in range(900)], 6
    )
    lengths = pack_and_check(docs, 256, open_windows=8, windows_per_merge=32)
    assert sum(lengths) > 0.97 * 256 * len(lengths)


def test_merges_partial_sequences_across_partitions(spark):
    assert pack_and_check(documents(spark, ["one"] * 8, 8), 2048) == [16]


def test_edge_case_rows(spark):
    assert 2048 in pack_and_check(
        with_clashing_columns(documents(spark, edge_case_rows())), 2048
    )


def test_empty_input(spark):
    assert pack_and_check(documents(spark, []), 2048) == []
