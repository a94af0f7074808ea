"""Rates for tuning: wins per bid, clicks per impression, time to click and reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.devices import row_identifiers
from bidlens.functions.metrics import auction_flags, exposure_flags, num
from bidlens.functions.time import event_timestamp
from bidlens.operators import lookup
from bidlens.plans.identity import identity_graph
from bidlens.sources.app_dict import resolve_app_dict
from bidlens.sources.tables import read_app_dict_lines, read_events


def _share(part: str, whole: str) -> Column:
    """``part / whole``, NULL where there is no whole."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def win_rates(events: DataFrame) -> DataFrame:
    """Bids, wins and win rate per channel; fails on undefined auctions as the metric reports do."""
    counts = [F.count_if(flag).alias(name) for name, flag in auction_flags().items()]
    by_channel = events.groupBy(num("adplatformproviderid").alias("adplatformproviderid")).agg(*counts)
    return by_channel.withColumn("win_rate", _share("wins", "bids"))


def click_rates(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate per resolved app name."""
    used = events.select("appid", "appname", "iseffective", "requestmode")
    named = lookup.with_resolved_names(used, dictionary, "_resolved")
    counts = [F.count_if(flag).alias(name) for name, flag in exposure_flags().items()]
    return named.groupBy(F.col("_resolved").alias("appname")).agg(*counts).withColumn("ctr", _share("clicks", "impressions"))


def clicks_with_impressions(events: DataFrame) -> DataFrame:
    """Each click with the latest impression of its session that is not after it.

    Clicks and impressions are sorted together within their session, so one
    pass finds the latest impression and no pairs are formed. Clicks without a
    valid time or an earlier impression keep NULLs.
    """
    flags = exposure_flags()
    shown = events.where(flags["impressions"]).select(
        "sessionid", "advertisersid", "appid", flags["clicks"].alias("is_click"), event_timestamp().alias("at")
    )
    latest = Window.partitionBy("sessionid").orderBy("at", "is_click").rowsBetween(Window.unboundedPreceding, 0)
    impression = F.last(F.when(~F.col("is_click"), F.col("at")), ignorenulls=True).over(latest)
    timed = shown.where("at is not null").withColumn("impression_time", impression)
    untimed = shown.where("at is null").withColumn("impression_time", F.lit(None).cast("timestamp"))
    return timed.unionByName(untimed).where("is_click").select(
        "sessionid",
        "advertisersid",
        "appid",
        F.col("at").alias("click_time"),
        "impression_time",
        (F.unix_seconds("at") - F.unix_seconds("impression_time")).alias("seconds_to_click"),
    )


def reach_frequency(events: DataFrame, graph: DataFrame | None = None) -> DataFrame:
    """Per advertiser, how many users saw its ads exactly 1, 2, 3, ... times.

    Impressions are counted per advertiser and identifier before they meet the
    users, so frequent viewers and large advertisers shrink first.
    """
    users = graph if graph is not None else identity_graph(events)
    seen = (
        events.where(exposure_flags()["impressions"])
        .groupBy(num("advertisersid").alias("advertisersid"), F.array_min(row_identifiers()).alias("id_value"))
        .agg(F.count("*").alias("views"))
        .where("id_value is not null")
    )
    per_user = seen.join(users, "id_value").groupBy("advertisersid", "user_id").agg(F.sum("views").alias("frequency"))
    return per_user.groupBy("advertisersid", "frequency").agg(F.count("*").alias("users"))


def report_win_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Bids, wins and win rate per channel."""
    return win_rates(read_events(spark, folder))


def report_ctr_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click-through rate per resolved app name."""
    return click_rates(read_events(spark, folder), resolve_app_dict(read_app_dict_lines(spark, folder)))


def match_clicks_to_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with its impression and the time between them."""
    return clicks_with_impressions(read_events(spark, folder))


def reach_frequency_by_advertiser(spark: SparkSession, folder: str) -> DataFrame:
    """Users per advertiser and number of impressions."""
    return reach_frequency(read_events(spark, folder))
