"""Click-rate intervals against the binomial distribution and against redrawing sessions one by one."""

import math

import numpy as np
from bidlens.plans.intervals import click_rate_intervals, ctr_intervals_by_app, rate_interval

from tests.conftest import sf_dir


def binomial_quantile(n, p, share):
    total, k = 0.0, -1
    while total < share:
        k += 1
        total += math.comb(n, k) * p**k * (1 - p) ** (n - k)
    return k / n


def test_single_impressions_follow_the_binomial_distribution():
    low, high = rate_interval(np.array([[1, 0, 900], [1, 1, 100]]), 1)
    wanted = [binomial_quantile(1_000, 0.1, q) for q in (0.025, 0.975)]
    assert abs(low - wanted[0]) < 0.1 * (wanted[1] - wanted[0]) and abs(high - wanted[1]) < 0.1 * (wanted[1] - wanted[0])


def test_sessions_stay_together():
    rng = np.random.default_rng(2)
    sessions = np.array([(n, rng.integers(0, n + 1)) for n in rng.integers(1, 9, 300)])
    kinds, counts = np.unique(sessions, axis=0, return_counts=True)
    low, high = rate_interval(np.column_stack([kinds, counts]), 3)
    drawn = sessions[rng.integers(0, 300, (8_000, 300))].sum(1)
    wanted = np.quantile(drawn[:, 1] / drawn[:, 0], [0.025, 0.975])
    assert np.abs(np.array([low, high]) - wanted).max() < 0.05 * (wanted[1] - wanted[0])


def test_given_events_in_any_order(spark):
    folder = sf_dir("sf0.01")
    found = {r.appid: r for r in ctr_intervals_by_app(spark, folder).collect()}
    assert found and all(0 <= r.ctr_low <= r.ctr <= r.ctr_high <= 1 for r in found.values())
    again = click_rate_intervals(spark.read.parquet(f"{folder}/ad_events.parquet").repartition(7))
    assert {r.appid: r for r in again.collect()} == found
