"""Test that the models outperform simple baselines on held-out data."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from starline.plans.modelling.forecast import hiring_forecast
from starline.plans.modelling.seasons import department_season_clusters
from starline.plans.modelling.suggestions import suggest_department
from tests.support import company
from tests.support.data import Dataset, tuples, utc
from tests.support.models import HIRES


def test_forecast_covers_every_department_and_quarter(run, data):
    counts = Counter(
        (row.department_id, (row.hire_datetime.month + 2) // 3, row.hire_datetime.year)
        for row in data[HIRES]
    )
    department_quarters = product(
        sorted(row.id for row in data["departments"]), [1, 2, 3, 4]
    )
    rows = sorted(tuples(run(hiring_forecast)))
    assert [(*row[:2], row.actual, row.year_before) for row in rows] == [
        (*key, counts[(*key, 2021)], counts[(*key, 2020)])
        for key in department_quarters
    ]
    assert all(0 <= row.forecast < float("inf") for row in rows)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, datasets, tables):
    rows = tuples(hiring_forecast(spark, datasets(tables).path))
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < sum(abs(row.year_before - row.actual) for row in rows)


def test_forecast_extrapolates_growth_without_target_year_leakage(spark, tmp_path):
    years = [2019] * 100 + [2020] * 150 + [2021] * 7 + [2022] * 900 + [1970] * 500
    hires = [(n, "Ana", utc(f"{year}-05-01"), 1, 1) for n, year in enumerate(years)]
    data = Dataset.write(tmp_path, departments=[(1, "Sales")], hired_employees=hires)
    forecasts = [
        row.forecast for row in sorted(tuples(hiring_forecast(spark, data.path)))
    ]
    assert forecasts == pytest.approx([0, 225, 0, 0])


@pytest.mark.parametrize(
    "hires_by_year, expected",
    [
        (dict.fromkeys(range(2010, 2017), 100), 100),
        ({2018: 10, 2019: 100, 2020: 1000}, 10_000),
    ],
)
def test_forecast_uses_old_history_and_uncapped_growth(
    spark, tmp_path, hires_by_year, expected
):
    years = Counter(hires_by_year).elements()
    hires = [(n, "Ana", utc(f"{year}-05-01"), 1, 1) for n, year in enumerate(years)]
    data = Dataset.write(tmp_path, departments=[(1, "Sales")], hired_employees=hires)
    forecasts = [
        row.forecast for row in sorted(tuples(hiring_forecast(spark, data.path)))
    ]
    assert forecasts == pytest.approx([0, expected, 0, 0])


def test_suggestions_cover_every_staged_row_with_an_existing_job(run, data):
    departments = dict(data["departments"])
    jobs = dict(data["jobs"])
    rows = tuples(run(suggest_department))
    assert sorted(row[:3] for row in rows) == sorted(
        (row.row_no, row.department_id, row.department_id not in departments)
        for row in data["staged_hires"]
        if row.job_id in jobs
    )
    assert all(
        row.suggested_id in departments and 0 <= row.confidence <= 1 for row in rows
    )


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_suggestions_beat_most_frequent_baseline_and_are_calibrated(
    spark, datasets, tables
):
    data = datasets(tables)
    counts_by_job = defaultdict(Counter)
    for row in sorted(data[HIRES], key=lambda row: row.department_id):
        counts_by_job[row.job_id][row.department_id] += 1
    mode_by_job = {
        job: counts.most_common(1)[0][0] for job, counts in counts_by_job.items()
    }
    job_by_row = {row.row_no: row.job_id for row in data["staged_hires"]}

    labelled_rows = [
        row
        for row in tuples(suggest_department(spark, data.path))
        if not row.needs_repair
    ]
    accuracy = np.mean([row.suggested_id == row.department_id for row in labelled_rows])
    baseline = np.mean(
        [
            mode_by_job.get(job_by_row[row.row_no]) == row.department_id
            for row in labelled_rows
        ]
    )
    assert accuracy >= baseline
    assert np.mean([row.confidence for row in labelled_rows]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_job_without_hires_falls_back_to_largest_department(spark, tmp_path):
    tables = company.TABLES | {"jobs": [*company.JOBS, (3, "Pilot")]}
    data = Dataset.write(
        tmp_path, **tables, staged_hires=[(1, 1, None, None, None, None, 3)]
    )
    discounted_share = pytest.approx(4 / 12 * 4 / 5)
    assert tuples(suggest_department(spark, data.path)) == [
        (1, None, True, 1, discounted_share)
    ]


def test_season_clusters_converge_to_a_fixed_point(run, data):
    monthly_counts = defaultdict(lambda: np.zeros(12))
    for row in data[HIRES]:
        monthly_counts[row.department_id][row.hire_datetime.month - 1] += 1
    profiles = {
        department: counts / counts.sum()
        for department, counts in monthly_counts.items()
    }

    rows = tuples(run(department_season_clusters))
    assert sorted(row[:2] for row in rows) == sorted(
        (d, n.sum()) for d, n in monthly_counts.items()
    )
    members = defaultdict(list)
    for row in rows:
        members[row.cluster_id].append(row.department_id)
    assert len(members) == min(4, len(set(map(tuple, profiles.values()))))
    assert all(cluster == min(ids) for cluster, ids in members.items())
    centroids = {
        c: np.mean([profiles[d] for d in ids], axis=0) for c, ids in members.items()
    }
    for row in rows:
        distances = {
            c: np.linalg.norm(profiles[row.department_id] - x)
            for c, x in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-9)
        assert row.distance <= min(distances.values()) + 1e-9


def test_identical_profiles_produce_fewer_clusters(spark, tmp_path):
    months = {1: [1, 2], 2: [1, 1, 2, 2], 3: [7]}
    pairs = [
        (department, month) for department in months for month in months[department]
    ]
    hires = [
        (n, "Ana", utc(f"2021-{m:02d}-01"), d, 1) for n, (d, m) in enumerate(pairs)
    ]
    data = Dataset.write(tmp_path, hired_employees=hires)
    clusters_df = department_season_clusters(spark, data.path)
    assert sorted(tuples(clusters_df)) == [
        (1, 2, 1, 0.0),
        (2, 4, 1, 0.0),
        (3, 1, 3, 0.0),
    ]
