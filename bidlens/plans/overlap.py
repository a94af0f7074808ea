"""How many devices two advertisers both reached, from summaries instead of the log.

One pass over the log stores a Theta sketch of the devices that each advertiser reached
on each day. Sketches unite over days and intersect between advertisers, so any
later question about any advertisers and days reads only these summaries, whose
size does not grow with the number of devices.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.devices import device_key
from bidlens.functions.metrics import exposure_flags, num
from bidlens.functions.time import event_day
from bidlens.session import run_folder
from bidlens.sinks.files import write_parquet
from bidlens.sources.tables import read_events

# A sketch keeps up to 2^14 hashes: estimates stray by about 0.8% of the devices that either advertiser reached.
SKETCH_BITS = 14


def daily_reach(events: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``advertisersid, day, devices``: a sketch of the devices reached; ``day`` is NULL for undated rows."""
    shown = events.where(exposure_flags()["impressions"] & (num("advertisersid") != 0))
    reached = shown.select("advertisersid", event_day().alias("day"), device_key().alias("device")).where("device is not null")
    return reached.groupBy("advertisersid", "day").agg(F.theta_sketch_agg("device", bits).alias("devices"))


def overlaps(
    summaries: DataFrame,
    advertisers: list[int] | None = None,
    days: list[datetime.date] | None = None,
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Estimated ``shared_devices`` and ``either_devices`` of each pair of advertisers.

    ``summaries`` come from :func:`daily_reach`; without ``advertisers`` or ``days``
    all count, undated rows too. There is one sketch for each advertiser before they are paired.
    """
    if advertisers is not None:
        summaries = summaries.where(F.col("advertisersid").isin(advertisers))
    if days is not None:
        summaries = summaries.where(F.col("day").isin(days))
    reach = summaries.groupBy("advertisersid").agg(F.theta_union_agg("devices", bits).alias("devices"))
    other = reach.select(F.col("advertisersid").alias("other_advertisersid"), F.col("devices").alias("other_devices"))
    pairs = reach.join(other, F.col("advertisersid") < F.col("other_advertisersid"))
    return pairs.select(
        "advertisersid",
        "other_advertisersid",
        F.theta_sketch_estimate(F.theta_intersection("devices", "other_devices")).alias("shared_devices"),
        F.theta_sketch_estimate(F.theta_union("devices", "other_devices", bits)).alias("either_devices"),
    )


def campaign_overlap(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store each advertiser's daily reach and estimate the overlap of all advertisers from it."""
    path = target or run_folder(spark, "advertiser_reach")
    write_parquet(daily_reach(read_events(spark, folder)), path)
    return overlaps(spark.read.parquet(path))
