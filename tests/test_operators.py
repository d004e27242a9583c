"""Test the distributed operators against sequential reference implementations."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    input_file_name,
    lit,
    md5,
    spark_partition_id,
    when,
)

from starline.operators import components, kmeans
from starline.operators.claims import refused_requests
from starline.operators.components import connected_components
from starline.operators.gaps import missing_ranges
from starline.operators.groups import find_duplicate_rows
from starline.operators.heavy_hitters import heavy_hitters
from starline.operators.merge import split_by_ids
from starline.operators.numbering import number_rows
from starline.operators.projection import with_columns_no_pushdown
from starline.sources.scratch import Scratch
from tests.support.data import final_plan, tuples


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_row_numbers_are_contiguous_across_partitions_for_skewed_keys(
    spark, scratch, as_on_a_cluster
):
    keys = [-(2**63), *range(5000), 2**40, 2**63 - 1]
    df = table(spark, key=Random(0).sample(keys, len(keys)))
    numbered_df = number_rows(df, ["key"], "number", 2**33, scratch)
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(tuples(numbered_df)) == list(enumerate(keys, 2**33))


def test_numbering_preserves_other_columns_and_raises_on_overflow(spark, scratch):
    df = table(spark, place=["b", "a"], series=[7, 8])
    numbered_df = number_rows(df, ["place"], "n", 1, scratch)
    assert sorted(tuples(numbered_df)) == [(1, "a", 8), (2, "b", 7)]
    with pytest.raises(OverflowError):
        number_rows(df, ["place"], "n", 2**63 - 1, scratch)


def test_name_conflict_resolution_matches_sequential_processing(spark, scratch):
    rng = Random(2)
    requested_names = [rng.sample(range(150), rng.randint(1, 3)) for _ in range(200)]
    requested_names += [[n, n + 1] for n in range(1000, 1007)]
    used_names, expected = set(), set()
    for request_id, names in enumerate(requested_names):
        if used_names.isdisjoint(names):
            used_names.update(names)
        else:
            expected.add(request_id)
    ids, names = zip(
        *(
            (id_, str(name))
            for id_, names in enumerate(requested_names)
            for name in names
        )
    )
    claims_df = table(spark, request_id=ids, name=names)
    rejected_df = refused_requests(claims_df, scratch)
    assert {row.request_id for row in tuples(rejected_df)} == expected


def test_long_conflict_chain_rejects_every_other_request(spark, scratch):
    name_col = explode(array("id", col("id") + 1).cast("array<string>"))
    claims_df = spark.range(50_000).select(
        col("id").alias("request_id"), name_col.alias("name")
    )
    rejected_df = refused_requests(claims_df, scratch)
    assert {row.request_id for row in tuples(rejected_df)} == set(range(1, 50_000, 2))


def test_hot_key_conflicts_are_distributed_across_tasks(
    spark, scratch, as_on_a_cluster
):
    claims_df = spark.range(40_000).selectExpr("id AS request_id", "'Sales' AS name")
    rejected_df = refused_requests(claims_df, scratch)
    rows_per_file = [
        count for _, count in tuples(rejected_df.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_file) == 39_999 and max(rows_per_file) < 40_000 / 4


def test_heavy_hitters_are_counted_exactly_using_broadcast_candidates(spark):
    name_col = when(col("id") % 100 < 3, col("id") % 100).otherwise(col("id"))
    df = spark.range(1, 200_000).select(name_col.cast("string").alias("name"))
    frequent_df = heavy_hitters(df, "name", at_least=2000, total=199_999)
    assert sorted(tuples(frequent_df)) == [("1", 2000), ("2", 2000)]
    assert "BroadcastHashJoin LeftSemi" in final_plan(frequent_df)


def test_components_of_chains_stars_and_cycles(spark, scratch, as_on_a_cluster):
    chain = [(n, n + 1) for n in range(500)]
    star = [(1999, n) for n in range(1000, 1200)]
    cycle = [(3000, 3001), (3001, 3002), (3002, 3000), (3002, 3000)]
    a, b = zip(*chain, *star, *cycle)
    labels = tuples(
        connected_components(table(spark, a=a, b=b).repartition(8), scratch)
    )
    assert sorted(node for node, _ in labels) == sorted({*a, *b})
    assert len({component for _, component in labels}) == 3
    assert all(node // 1000 == component // 1000 for node, component in labels)


def test_batch_local_components_skip_contraction(spark, scratch, monkeypatch):
    monkeypatch.delattr(components, "_contract")
    edges_df = table(spark, a=[3, 2, 7, 9], b=[2, 1, 8, 9]).coalesce(1)
    labels = tuples(connected_components(edges_df, scratch))
    assert sorted(labels) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]


def test_k_means_raises_when_centroids_oscillate(spark, scratch, monkeypatch):
    centroids = iter([[[0.25]], [[0.75]], [[0.25]]])
    monkeypatch.setattr(kmeans, "_means", lambda *_: next(centroids))
    with pytest.raises(ArithmeticError, match="never settle"):
        kmeans.k_means(table(spark, vector=[[0.0], [1.0]], weight=[1, 1]), 1, scratch)


def test_gaps_at_int64_boundaries(spark):
    gaps_df = missing_ranges(table(spark, id=[-(2**63), -1, 0, 2**63 - 1]), "id")
    assert sorted(tuples(gaps_df)) == [
        (1 - 2**63, -2, 2**63 - 2),
        (1, 2**63 - 2, 2**63 - 2),
    ]


def test_hot_key_duplicates_are_distributed_across_tasks(spark, as_on_a_cluster):
    df = spark.range(40_000).withColumn("key", greatest(col("id") - 39_990, lit(0)))
    duplicates_df = find_duplicate_rows(df, ["key"], "id", {"last": F.max("id")})
    partition_counts = tuples(
        duplicates_df.groupBy(spark_partition_id(), "copies", "last").count()
    )
    assert {row[1:3] for row in partition_counts} == {(39_991, 39_990)}
    assert max(row[3] for row in partition_counts) < 40_000 / 4


def test_filters_do_not_recompute_no_pushdown_columns(spark):
    df = with_columns_no_pushdown(
        spark.range(9), {"digest": md5(col("id").cast("string"))}
    )
    df = df.filter("digest > '3' AND digest < 'c'")
    assert final_plan(df).count("md5(") == 1


@pytest.mark.parametrize(
    "keys, repeated",
    [
        ([], {}),
        ([None, None, 1, 2, 2], {2: 2}),
        ([None, 1, *[2] * 150_000], {2: 150_000}),
    ],
)
def test_materialized_duplicates_include_hot_keys_and_exclude_null_keys(
    spark, scratch, keys, repeated
):
    ids = pa.array(range(len(keys)), pa.int64())
    df = scratch.keep(table(spark, id=ids, key=pa.array(keys, pa.int64())))
    counts_df = (
        find_duplicate_rows(df, ["key"], "id", scratch=scratch).groupBy("key").count()
    )
    assert dict(tuples(counts_df)) == repeated
    assert ("SortMergeJoin" in final_plan(counts_df)) == (len(keys) > 100_000)


def test_input_without_duplicates_is_scanned_once(spark, scratch, scanned_rows):
    df = scratch.keep(spark.range(5000).selectExpr("id", "-id AS key"))
    assert (
        scanned_rows(
            lambda: tuples(find_duplicate_rows(df, ["key"], "id", scratch=scratch))
        )
        == 5000
    )


@pytest.mark.parametrize(("words", "most_candidates"), [(1, 2003), (1000, 310)])
def test_split_by_ids_preserves_all_rows_at_any_filter_saturation(
    spark, words, most_candidates
):
    ids = [-(2**63), *range(-1000, 1000), 2**63 - 1, None]
    lookup_ids = range(-1000, 1000, 7)
    int32_ids_df = table(spark, id=pa.array(lookup_ids, pa.int32()))
    splits = split_by_ids(table(spark, id=ids), int32_ids_df, words)
    candidate_ids, unmatched_ids = ([row.id for row in tuples(df)] for df in splits)
    assert sorted(candidate_ids + unmatched_ids, key=str) == sorted(ids, key=str)
    assert set(lookup_ids) <= set(candidate_ids)
    assert len(candidate_ids) <= most_candidates
