"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from starline.llm import bounded
from starline.llm.jaccard_join import JaccardJoin
from starline.llm.minhash import Banding, jaccard_matrix, ngram_set
from tests.llm.samples import (
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.data import assert_same_rows, tuples


def ngrams(text):
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def replace_random_words(text, rng, n_edits):
    """Return a near-duplicate of the text with ``n_edits`` random words replaced."""
    tokens = words(text)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def corpus():
    rng = Random(0)
    base = prose(0, 200)
    numbers = [str(n) for n in range(400)]
    texts = [prose(n) for n in range(1, 40)]
    texts += [base] * 30 + [
        replace_random_words(base, rng, rng.randint(0, 5)) for _ in range(70)
    ]
    texts += [" ".join(numbers[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        "a b c d e f g h i",
        "a b c d e f g h",
        "a b c d e f g",
        "a b",
        "a  b",
        "a B",
    ]
    rng.shuffle(texts)
    return texts


def expected_links(texts):
    ngram_sets = [ngrams(text) for text in texts]
    pairs = combinations(enumerate(ngram_sets), 2)
    similarities = [(i, j, len(a & b) / len(a | b)) for (i, a), (j, b) in pairs]
    return [link for link in similarities if link[2] >= 0.8]


def expected_classes(texts):
    components = [{n} for n in range(len(texts))]
    link_counts = Counter()
    for i, j, _ in expected_links(texts):
        link_counts.update([i, j])
        for n in (merged := components[i] | components[j]):
            components[n] = merged
    return [
        (n, min(group), link_counts[n], len(group))
        for n, group in enumerate(components)
    ]


def test_banding_is_the_most_selective_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(bands=31, rows=6)
    assert banding.recall(0.8) >= 0.9999 > Banding(30, 6).recall(0.8)
    with pytest.raises(ValueError, match="needs over 4 hashes"):
        Banding.for_recall(0.5, 0.999, 4)


def test_band_collision_rate_matches_theory():
    banding, collision_rates = Banding(31, 6), []
    for trial in range(300):
        tokens = [b"%d-%d" % (trial, n) for n in range(104)]
        a, b = (
            banding.band_hashes(ngram_set(b" ".join(w), 5))
            for w in (tokens, tokens[:84])
        )
        collision_rates.append((a == b).mean())
    assert np.mean(collision_rates) == pytest.approx(0.8**6, abs=0.02)
    assert np.std(collision_rates) == pytest.approx(
        (0.8**6 * (1 - 0.8**6) / 31) ** 0.5, rel=0.2
    )


def test_jaccard_matrix_is_exact_for_large_sets():
    sets = [
        np.arange(start, stop, dtype=np.uint64)
        for start, stop in [(0, 9000), (3000, 12_000)]
    ]
    assert jaccard_matrix([*sets, np.array([2**63], np.uint64)]).tolist() == [
        [1, 0.5, 0],
        [0.5, 1, 0],
        [0, 0, 1],
    ]


def test_classes_and_pairs_match_brute_force(spark):
    texts = corpus()
    join = JaccardJoin(documents(spark, texts))
    assert_same_rows(tuples(join.classes()), expected_classes(texts))
    first_ids = {texts.index(text) for text in texts}
    assert_same_rows(
        tuples(join.pairs()),
        [p for p in expected_links(texts) if {*p[:2]} <= first_ids],
    )


def test_tiling_skewed_bucket_does_not_drop_or_duplicate_links(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    texts = corpus()
    join = JaccardJoin(documents(spark, texts), slice_size=6)
    expected = expected_classes(texts)
    assert_same_rows(tuples(join.classes()), expected)
    kept_ids = sorted(row.doc_id for row in tuples(join.one_per_class()))
    assert kept_ids == sorted({class_id for _, class_id, _, _ in expected})


def kept_ids_and_tile_rows(docs, monkeypatch, **kwargs):
    """Return the ids kept by ``one_per_class`` and the number of tile rows in each pass."""
    original_tiles = JaccardJoin._tiles
    row_counts = []

    def spy_tiles(join, bucket_members):
        tiles_df = original_tiles(join, bucket_members)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_tiles)
    deduplicated_df = JaccardJoin(docs, **kwargs).one_per_class()
    return sorted(row.doc_id for row in tuples(deduplicated_df)), row_counts


def test_deduplicates_large_near_duplicate_cluster_with_linear_work(spark, monkeypatch):
    texts = [f"{prose(0, 200)} ending{n}" for n in range(400)]
    kept_ids, row_counts = kept_ids_and_tile_rows(
        documents(spark, texts), monkeypatch, slice_size=10
    )
    assert kept_ids == [0]
    assert sum(row_counts) <= 3 * Banding.for_recall(0.8, 0.9999, 192).bands * len(
        texts
    )


def test_second_pass_finds_links_between_distant_slices(
    spark, as_on_a_cluster, monkeypatch
):
    # Nearly all variants meet the similarity threshold with the original, but not with each other.
    rng, original = Random(1), prose(0, 200)
    texts = [
        replace_random_words(original, rng, rng.choice([4, 4, 6])) for _ in range(120)
    ] + [original]
    kept_ids, row_counts = kept_ids_and_tile_rows(
        documents(spark, texts), monkeypatch, slice_size=2
    )
    assert kept_ids == sorted(
        {class_id for _, class_id, _, _ in expected_classes(texts)}
    )
    assert len(kept_ids) > 1 and row_counts[1] > 0


def test_edge_case_rows(spark):
    long_text = prose(9, 60_000)
    rows = [
        *edge_case_rows(),
        (1, None, "web"),
        (10, prose(4)),
        (11, replace_random_words(long_text, Random(0), 200)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    join = JaccardJoin(docs)
    singletons = [(n, n, 0, 1) for n in (2, 3, 5, -(2**63), 2**63 - 1)]
    paired = [(1, 1), (1, 1), (None, 10), (10, 10), (5, 5), (5, 5), (9, 9), (11, 9)]
    assert_same_rows(
        tuples(join.classes()), singletons + [(*row, 1, 2) for row in paired]
    )
    deduplicated_df = join.one_per_class()
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in tuples(deduplicated_df)) == [
        -(2**63),
        1,
        2,
        3,
        5,
        5,
        9,
        10,
        2**63 - 1,
    ]


def test_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().isEmpty() and join.one_per_class().isEmpty()
