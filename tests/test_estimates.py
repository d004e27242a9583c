"""Tests that sampling, sketch and bootstrap estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from math import sqrt

import numpy as np

from starline.plans.reporting import estimates
from tests.support import models
from tests.support.data import tuples


def exact_sum_distribution(values):
    """Return the CDF of the sum of ``len(values)`` draws with replacement from ``values``."""
    size = max(values) * len(values) + 1
    pmf = np.bincount(values, minlength=size) / len(values)
    return np.cumsum(np.fft.irfft(np.fft.rfft(pmf) ** len(values), size))


def test_sampled_chart_is_within_tolerance_and_deterministic(spark, run, data):
    names = dict(data["departments"])
    exact_counts = models.quarter_report(
        (names[row.department_id], row.hire_datetime) for row in data[models.HIRES]
    )
    rows = sorted(tuples(run(estimates.sampled_quarter_chart)))
    assert [row[:2] for row in rows] == sorted(
        product(["q1", "q2", "q3", "q4"], names.values())
    )
    pairs = [
        (row.sampled, exact_counts[row.department][int(row.quarter[1]) - 1])
        for row in rows
    ]
    for sampled, exact in [
        *pairs,
        (sum(p[0] for p in pairs), sum(p[1] for p in pairs)),
    ]:
        assert sampled <= exact
        assert abs(10 * sampled - exact) <= 30 + 15 * sqrt(exact)
    assert all(row.estimated_hires == 10 * row.sampled for row in rows)
    assert rows == sorted(tuples(estimates.sampled_quarter_chart(spark, data.path)))


def test_distinct_name_counts_are_within_three_percent(run, data):
    names = defaultdict(Counter)
    for row in data[models.HIRES]:
        for key in product([row.department_id, None], [row.hire_datetime.year, None]):
            names[key][row.name] += 1
    rows = tuples(run(estimates.approx_distinct_names))
    assert Counter(row[:3] for row in rows) == Counter(
        (*k, n.total()) for k, n in names.items()
    )
    for row in rows:
        exact_count = len(names[row[:2]])
        assert abs(row.distinct_names - exact_count) <= 0.03 * exact_count


def test_lateness_quantiles_are_observed_values_within_rank_tolerance(run, data):
    lateness = defaultdict(list)
    for _, received_at, table, records in models.requests(data):
        for text in (record.get("hire_datetime") for record in records):
            if (
                table == models.HIRES
                and isinstance(text, str)
                and (hired_at := models.iso_time(text))
            ):
                lateness[received_at.date()].append(
                    (received_at - hired_at) / timedelta(days=1)
                )
    rows = tuples(run(estimates.approx_lateness_quantiles))
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(v)) for day, v in lateness.items()
    )
    for day, records, *quantiles in rows:
        values = sorted(lateness[day])
        for level, value in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            first = bisect_left(values, value - 1e-9) + 1
            last = bisect_right(values, value + 1e-9)
            tolerance = 1 + 0.005 * records
            assert (
                first <= last
                and first - tolerance <= level * records <= last + tolerance
            )
