"""Tests for source mixing against reference targets and a sequential per-source allocation."""

from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import floor

import pytest
from pyspark.sql.functions import spark_partition_id

from starline.llm import bounded
from starline.llm.mixing import cycling_weights, mix_sources
from tests.llm.samples import (
    documents,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support.data import assert_same_rows, final_plan, tuples

SOURCES = ["web"] * 30 + ["books"] * 8 + ["Zines", "émail", "￿", "🙂", None, None, None]
ROWS = [(n, prose(n, 5 + n * 7 % 60), SOURCES[n % len(SOURCES)]) for n in range(450)]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([1, 2, 3])))
    capped = {}
    while True:
        uncapped = {s: w for s, w in weights.items() if s not in capped}
        scale = Fraction(sizes.total() - sum(capped.values()), sum(uncapped.values()))
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def mix_with_cycling_weights(docs, **kwargs):
    return mix_sources(docs, cycling_weights(docs), **kwargs)


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_with_cycling_weights(documents(spark, ROWS))


def test_allocates_each_source_budget_in_key_order(mixture):
    targets, expected = expected_targets(ROWS), []
    sort_keys = dict(tuples(mixture.sized.select("doc_id", "key")))
    for source, target in targets.items():
        sizes = {
            n: len(words(text)) for n, text, doc_source in ROWS if doc_source == source
        }
        budget, allocated = floor(target + Fraction(1, 2)), Counter()
        for n in sorted(sizes, key=sort_keys.get) * 3:
            allocated[n] += min(sizes[n], budget - allocated.total())
        source_size = sum(sizes.values())
        expected += [
            (n, sizes[n], source_size, float(target), allocated[n], source)
            for n in sizes
        ]
    assert_same_rows(tuples(mixture.allocation()), expected)
    assert {0, 1, 3} <= {row[4] / row[1] for row in expected}


def test_mixed_word_counts_match_allocation(mixture):
    mixed_rows = tuples(mixture.documents())
    word_counts = Counter()
    for row in mixed_rows:
        assert ROWS[row.doc_id][1].startswith(row.text)
        word_counts[row.doc_id] += len(words(row.text))
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in tuples(mixture.allocation())}
    )
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert (
        0
        < sum(row.text != ROWS[row.doc_id][1] for row in mixed_rows)
        <= len(set(SOURCES))
    )


def test_documents_plan_has_no_shuffle_or_python_udf(mixture):
    plan = final_plan(mixture.documents())
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_allocation_is_deterministic_per_seed(
    spark, mixture, as_on_a_cluster, monkeypatch
):
    expected = sorted(tuples(mixture.allocation()))
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    shuffled_df = documents(spark, ROWS[::-1]).repartition(5)
    assert (
        sorted(tuples(mix_with_cycling_weights(shuffled_df).allocation())) == expected
    )
    assert (
        sorted(tuples(mix_with_cycling_weights(shuffled_df, seed=1).allocation()))
        != expected
    )
    hot_key_df = mixture.allocation().filter("source = 'web'")
    assert (
        max(
            size for _, size in tuples(hot_key_df.groupBy(spark_partition_id()).count())
        )
        < 100
    )


def test_custom_weights_budget_and_epochs(spark):
    docs = documents(
        spark, [(1, "a b c d", "x"), (2, "e f", "y"), (3, "g", "unweighted")]
    )
    weights = table(
        spark, "source string, weight double", [("x", 1), ("y", 9), ("absent", 5)]
    )
    mixed_df = mix_sources(docs, weights, budget=9, max_epochs=2).documents()
    assert sorted(tuples(mixed_df.select("doc_id", "epoch", "text"))) == [
        (1, 0, "a b c d"),
        (1, 1, "a"),
        (2, 0, "e f"),
        (2, 1, "e f"),
    ]


def test_duplicate_rows_split_remaining_budget(spark):
    mixture = mix_with_cycling_weights(
        documents(spark, [(1, "a b c d", "x")] * 3), budget=7
    )
    assert [row.taken for row in tuples(mixture.allocation())] == [2, 2, 2]
    assert [row.text for row in tuples(mixture.documents())] == ["a b"] * 3


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    mixture = mix_with_cycling_weights(docs)
    targets = expected_targets(edge_case_rows())
    rows = tuples(mixture.allocation())
    expected = [
        (n, len(words(text)), float(targets[source]))
        for n, text, source in edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.size, row.target) for row in rows], expected)
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    mixed_df = mixture.documents()
    assert mixed_df.columns == docs.columns
    assert sum(len(words(r.text)) for r in tuples(mixed_df)) == sum(
        row.size for row in rows
    )


def test_empty_input(spark):
    mixture = mix_with_cycling_weights(documents(spark, []))
    assert mixture.allocation().isEmpty() and mixture.documents().isEmpty()
