"""Spend anomalies on series with planted breaks, and hourly sums on the given events."""

import numpy as np
import pytest
from bidlens.plans.spending import judge_hours, spend_anomalies, spend_anomalies_by_hour

from tests.conftest import sf_dir

DAY = np.random.default_rng(1).uniform(1, 40, 24)


@pytest.mark.parametrize("days", [1, 2, 5, 14, 60])
@pytest.mark.parametrize("day", [DAY, np.where(np.arange(24) < 7, 0, DAY), np.zeros(24)])
def test_days_that_are_alike_have_no_breaks(days, day):
    expected, anomaly, shift = judge_hours(np.tile(day, days), 5)
    assert np.allclose(expected, np.tile(day, days)) and not anomaly.any() and not shift.any()


@pytest.mark.parametrize("at", [0, 1, 25, 167, 200, 335])
@pytest.mark.parametrize("factor, wanted", [(10, 1), (0, -1)])
def test_one_odd_hour(at, factor, wanted):
    spend = np.tile(DAY, 14)
    spend[at] *= factor
    _, anomaly, shift = judge_hours(spend, 3)
    assert np.flatnonzero(anomaly).tolist() == [at] and anomaly[at] == wanted and not shift.any()


@pytest.mark.parametrize("days, at", [(14, 168), (14, 100), (30, 600)])
def test_a_lasting_change_of_level(days, at):
    spend = np.tile(DAY, days)
    spend[at:] *= 3
    expected, anomaly, shift = judge_hours(spend)
    assert np.flatnonzero(shift).tolist() == [at] and not anomaly.any() and np.allclose(expected, spend)


def test_noise_alone_is_rarely_odd():
    rng = np.random.default_rng(4)
    for rate in (0.005, 0.05, 1, 30):
        found = [judge_hours(rng.poisson(rate * DAY / DAY.mean(), (20, 24)).ravel().astype(float)) for _ in range(40)]
        assert np.mean([anomaly.any() for _, anomaly, _ in found]) <= 0.1
        assert np.mean([shift.any() for _, _, shift in found]) <= 0.1


def test_given_events(spark):
    folder = sf_dir("sf0.01")
    rows = spend_anomalies_by_hour(spark, folder).toPandas()
    hours = rows["hour_start"].nunique()
    assert (rows.groupby("adplatformproviderid").size() == hours).all()
    assert (rows["hour_start"].max() - rows["hour_start"].min()).total_seconds() == 3600 * (hours - 1)
    events = spark.read.parquet(f"{folder}/ad_events.parquet")
    won = events.where("iseffective = 1 and isbilling = 1 and isbid = 1 and iswin = 1 and adorderid = 1 and requestdate <> ''")
    assert rows["ad_spend"].sum() == pytest.approx(won.selectExpr("sum(winprice) / 1000").first()[0])
    assert spend_anomalies(events.where("requestdate = ''")).count() == 0
