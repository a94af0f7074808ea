"""Overlap estimates against exact sets of devices."""

import datetime
from collections import defaultdict

from bidlens.plans import overlap
from pyspark.sql import functions as F

from tests.conftest import sf_dir


def exact(events, days=None):
    reached = defaultdict(set)
    for r in events.select("advertisersid", "requestdate", F.coalesce(*[F.nullif(c, F.lit("")) for c in ("imei", "mac", "idfa", "openudid", "androidid")]).alias("device")).where(
        "iseffective = 1 and requestmode in (2, 3) and advertisersid <> 0"
    ).collect():
        if r.device and (days is None or r.requestdate[:10].replace("/", "-") in map(str, days)):
            reached[r.advertisersid].add(r.device)
    return {(a, b): (len(reached[a] & reached[b]), len(reached[a] | reached[b])) for a in reached for b in reached if a < b}


def check(found, wanted):
    rows = {(r.advertisersid, r.other_advertisersid): (r.shared_devices, r.either_devices) for r in found.collect()}
    assert rows.keys() == wanted.keys()
    for pair, estimates in rows.items():
        assert all(abs(e - w) <= 0.05 * wanted[pair][1] for e, w in zip(estimates, wanted[pair]))


def test_given_events_and_some_days(spark, scratch):
    folder = sf_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/ad_events.parquet")
    check(overlap.campaign_overlap(spark, folder, f"{scratch}/reach"), exact(events))
    days = [datetime.date(2026, 12, 2), datetime.date(2026, 12, 5)]
    check(overlap.overlaps(spark.read.parquet(f"{scratch}/reach"), days=days), exact(events, days))


def test_more_devices_than_a_sketch_holds(spark):
    rows = spark.range(150_000).select(
        F.explode(F.array(F.when(F.col("id") < 100_000, 1), F.when(F.col("id") >= 60_000, 2))).alias("advertisersid"),
        F.col("id").cast("string").alias("imei"), *[F.lit("").alias(c) for c in ("mac", "idfa", "openudid", "androidid")],
        F.lit(1).alias("iseffective"), F.lit(2).alias("requestmode"), F.lit("").alias("requestdate"),
    ).where("advertisersid is not null")
    check(overlap.overlaps(overlap.daily_reach(rows)), {(1, 2): (40_000, 150_000)})
