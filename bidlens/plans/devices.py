"""Device and audience counts: exact and estimated distinct devices, distinct
client addresses, and unified users from the identity graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import labels
from bidlens.functions.devices import device_key
from bidlens.functions.metrics import auction_flags, num, price, request_flags
from bidlens.functions.time import event_day
from bidlens.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from bidlens.sources.tables import read_events


def distinct_devices(events: DataFrame, key: str, key_column=None) -> DataFrame:
    """Exact distinct device keys per key value; 0 where rows carry no device."""
    k = key_column if key_column is not None else F.col(key)
    return events.groupBy(k.alias(key)).agg(F.count_distinct(device_key()).alias("devices"))


def approx_devices_by_province(events: DataFrame) -> DataFrame:
    """Estimated distinct device keys per province (HyperLogLog++)."""
    return approx_distinct(events, ["provincename"], device_key(), "devices")


def approx_ips_by_isp(events: DataFrame) -> DataFrame:
    """Estimated distinct non-empty client addresses per carrier label."""
    ip = F.nullif(F.col("ip"), F.lit(""))
    return approx_distinct(events, [labels.isp_label().alias("ispname")], ip, "ips")


def approx_winprice_quantiles(events: DataFrame) -> DataFrame:
    """Per channel with wins: the win count and approximate median and 95th percentile win price."""
    wins = events.where(auction_flags()["wins"]).select(
        num("adplatformproviderid").alias("adplatformproviderid"), price("winprice").alias("winprice")
    )
    return approx_quantiles(wins, ["adplatformproviderid"], F.col("winprice"),
                            {"p50": 0.5, "p95": 0.95}, count_name="wins")


def top_apps_by_requests(events: DataFrame, share: float = 0.01) -> DataFrame:
    """App ids carrying at least ``share`` of all original requests, with their counts."""
    requests = F.when(request_flags()["original_requests"], 1).otherwise(0).cast("long")
    return heavy_hitters(events, "appid", requests, share, "original_requests")


# --- jobs ---------------------------------------------------------------------------


def distinct_devices_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct devices per province."""
    return distinct_devices(read_events(spark, folder), "provincename")


def distinct_devices_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct devices per app id."""
    return distinct_devices(read_events(spark, folder), "appid")


def distinct_devices_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct devices per event day."""
    return distinct_devices(read_events(spark, folder), "day", event_day())


def approx_distinct_devices_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per province, cheap at any scale."""
    return approx_devices_by_province(read_events(spark, folder))


def approx_distinct_ips_by_isp(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct client addresses per carrier."""
    return approx_ips_by_isp(read_events(spark, folder))


def approx_winprice_quantiles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile win price per channel."""
    return approx_winprice_quantiles(read_events(spark, folder))


def approx_top_apps_by_requests(spark: SparkSession, folder: str) -> DataFrame:
    """App ids with at least 1% of original requests."""
    return top_apps_by_requests(read_events(spark, folder))
