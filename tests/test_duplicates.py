"""Tests that near-duplicate hire clusters match a brute-force pairwise comparison."""

from datetime import timedelta
from random import Random

import pytest

from starline.operators.near_duplicates import near_duplicate_clusters
from starline.plans.quality.hires import duplicate_hire_clusters
from starline.sources.scratch import Scratch
from tests.support import models
from tests.support.data import Dataset, assert_result, make_df, tuples, utc

CLUSTER_SCHEMA = "id bigint, cluster_id bigint, cluster_size bigint"
START = utc("1969-12-20")


def test_clusters_match_reference_model(run, data):
    expected = models.duplicate_clusters(data[models.HIRES])
    assert_result(run(duplicate_hire_clusters), CLUSTER_SCHEMA, expected)


@pytest.mark.parametrize("lengths", [(0, 4), (4, 8)])
def test_similar_random_names_near_time_window_boundary(spark, tmp_path, lengths):
    rng = Random(1)

    def make_hire(id_):
        name = "".join(rng.choices("aAb😀", k=rng.randint(*lengths)))
        offset = timedelta(hours=12 * rng.randrange(200), microseconds=rng.randrange(2))
        return id_, name, START + offset, 1, 1

    hires = [make_hire(id_) for id_ in range(1200)]
    data = Dataset.write(tmp_path, hired_employees=hires)
    expected = models.duplicate_clusters(hires)
    assert 0 < len(expected) < len(hires)
    assert_result(duplicate_hire_clusters(spark, data.path), CLUSTER_SCHEMA, expected)


def test_long_chain_of_transitive_matches_forms_one_cluster(spark, tmp_path):
    hires = [(n, "a" * n, START + timedelta(hours=24 * n), 1, 1) for n in range(200)]
    clusters = duplicate_hire_clusters(
        spark, Dataset.write(tmp_path, hired_employees=hires).path
    )
    assert sorted(tuples(clusters)) == [(n, 0, 200) for n in range(200)]


def test_large_block_avoids_pairwise_comparison(spark, tmp_path):
    size = 60_000
    hires = [(n, f"Temp {chr(0x4E00 + n // 3)}", START, 1, 1) for n in range(size)]
    clusters = duplicate_hire_clusters(
        spark, Dataset.write(tmp_path, hired_employees=hires).path
    )
    assert tuples(clusters.groupBy("cluster_id", "cluster_size").count()) == [
        (0, size, size)
    ]


def test_a_hire_is_not_shuffled_once_per_pattern(
    spark, tmp_path, as_on_a_cluster, shuffled_rows
):
    rng, size = Random(2), 5000
    hires = [
        (
            n,
            "Maximiliana " + "".join(rng.choices("abcdefghijklmnop", k=5)),
            START,
            1,
            n % 5,
        )
        for n in range(size)
    ]
    data = Dataset.write(tmp_path, hired_employees=hires)
    shuffled_count = shuffled_rows(
        lambda: tuples(duplicate_hire_clusters(spark, data.path))
    )
    assert size <= shuffled_count < 4 * size


def find_clusters(spark, hires, max_cell_characters):
    df = make_df(spark, models.HIRES, hires).toDF(
        "id", "text", "instant", "department", "job"
    )
    block_keys = ["department", "job"]
    return near_duplicate_clusters(
        df, block_keys, 24 * 3600, Scratch(spark), max_cell_characters
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("max_cell_characters", [0, 200, 10_000])
def test_clusters_span_oversized_cells_and_arrow_batches(
    spark, tiny_batches, max_cell_characters
):
    rng = Random(3)

    def make_hire(id_):
        name = "".join(rng.choices("a$\0😀", k=rng.randint(0, 7)))
        offset = timedelta(hours=12 * rng.randrange(100), microseconds=rng.randrange(2))
        return id_, name, START + offset, 1, rng.randrange(2)

    hires = [make_hire(id_) for id_ in range(900)]
    expected = models.duplicate_clusters(hires)
    assert_result(
        find_clusters(spark, hires, max_cell_characters), CLUSTER_SCHEMA, expected
    )


@pytest.mark.parametrize("max_cell_characters", [0, 10_000])
def test_clusters_exact_duplicates_and_ignores_rows_with_nulls(
    spark, max_cell_characters
):
    hires = [(1, "ana", START, 1, 1), (2, None, START, 1, 1), (3, "bo", None, 1, 1)] * 2
    hires += [
        (4, "cy", START, None, 1),
        (5, "cy", START, None, 1),
        (None, "ana", START, 1, 1),
    ]
    assert_result(
        find_clusters(spark, hires, max_cell_characters),
        CLUSTER_SCHEMA,
        [(1, 1, 2)] * 2,
    )
