"""The win model beats the overall win share, and planted automated traffic is found."""

import pytest
from pyspark.sql import functions as F

from bidlens.operators.crossfit import cross_fitted
from bidlens.plans import bidding, traffic
from bidlens.schema import AD_LOG_SCHEMA
from tests.conftest import sf_dir

NAMES = [f.name for f in AD_LOG_SCHEMA.fields]


def _events(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], AD_LOG_SCHEMA)


def test_every_row_is_scored_without_its_own_key(spark):
    rows = spark.range(300).select((F.col("id") % 40).cast("string").alias("key"), "id")

    def score(training, fold):
        assert training.join(fold, "key").isEmpty()
        return fold

    assert sorted(r.id for r in cross_fitted(rows, "key", score, 4).collect()) == list(range(300))


def test_win_model_beats_the_overall_share(spark):
    scored = bidding.bid_win_model(spark, sf_dir("sf0.01"))
    missed = F.avg((F.col("won") - F.col("win_probability")) ** 2)
    row = scored.agg(missed.alias("missed"), F.var_pop("won").alias("flat"), F.count("win_probability").alias("n")).first()
    assert row.missed < 0.5 * row.flat
    assert row.n == bidding.bids(spark.read.parquet(f"{sf_dir('sf0.01')}/ad_events.parquet")).count()


def test_win_model_takes_odd_bids(spark):
    bid = {"iseffective": 1, "isbilling": 1, "isbid": 1}
    # Made-up bids, all of one session or with prices that are missing or not finite.
    one = _events(spark, [bid | {"sessionid": "s", "iswin": None, "bidprice": None}] * 2)
    assert [tuple(r) for r in bidding.win_chances(one).collect()] == [("s", None, 0, 0.5)] * 2
    prices = [None, float("nan"), float("inf"), 1.0]
    some = _events(spark, [bid | {"sessionid": f"s{i}", "iswin": 0, "bidprice": prices[i % 4]} for i in range(40)])
    assert {r.win_probability for r in bidding.win_chances(some).collect()} == {0.0}
    assert bidding.win_chances(_events(spark, [])).count() == 0
    with pytest.raises(Exception, match="undefined auction outcome"):
        bidding.win_chances(_events(spark, [bid | {"sessionid": "s", "iswin": 1, "adorderid": 2}])).collect()


def test_planted_automated_traffic_is_suspected(spark):
    shown = {"iseffective": 1, "requestmode": 2}

    def at(minute, second=0):
        return f"2026-12-01 {minute // 60:02d}:{minute % 60:02d}:{second:02d}"

    # Made-up traffic: 200 ordinary devices, and one each that only clicks, shows ads in a burst, or never sleeps.
    rows = [shown | {"imei": f"d{i}", "ip": f"10.0.0.{i}", "requestdate": at(10 * k), "requestmode": 3 if k == i % 9 else 2}
            for i in range(200) for k in range(4)]
    rows += [shown | {"imei": "clicker", "requestdate": at(30 * k), "requestmode": 3} for k in range(15)]
    rows += [shown | {"imei": "burst", "mac": "m", "ip": "10.1.1.1", "requestdate": at(5, k)} for k in range(12)]
    rows += [shown | {"imei": "sleepless", "requestdate": at(60 * k)} for k in range(24)]
    rows += [shown | {"imei": "d1", "requestdate": "no time"}] * 12
    found = traffic.suspects(traffic.traffic_sources(_events(spark, rows)))
    assert {(r.kind, r.source): r.reasons for r in found.where("suspected").collect()} == {
        ("user", "clicker"): ["clicks"],
        ("user", "burst"): ["burst"],
        ("address", "10.1.1.1"): ["burst"],
        ("user", "sleepless"): ["sleepless"],
    }
    assert found.where("source = 'd1'").first().impressions == 16
    assert traffic.suspects(traffic.traffic_sources(_events(spark, []))).count() == 0
