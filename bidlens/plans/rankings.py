"""Rankings and per-key statistics: top apps, cities and advertisers, win
price statistics and per-session funnels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.metrics import auction_flags, exposure_flags, money_sum, num, price, request_flags
from bidlens.operators import lookup
from bidlens.operators.topk import top_k, top_k_per_group
from bidlens.sources.app_dict import resolve_app_dict
from bidlens.sources.tables import read_app_dict_lines, read_events


def top_media_by_spend(events: DataFrame, dictionary: DataFrame, k: int = 5,
                       broadcast_limit: int | None = lookup.DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Per province, the ``k`` resolved app names with the most ad spend."""
    named = lookup.with_resolved_names(events, dictionary, "_resolved", broadcast_limit)
    win = auction_flags()["wins"]
    spend = named.groupBy("provincename", F.col("_resolved").alias("appname")).agg(
        money_sum("winprice", win).alias("ad_spend")
    )
    ranked = top_k_per_group(spend, k, ["provincename"], [F.desc("ad_spend"), F.asc("appname")])
    return ranked.select("provincename", "rank", "appname", "ad_spend")


def top_cities_by_requests(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` province and city pairs with the most original requests."""
    counts = events.groupBy("provincename", "cityname").agg(
        F.count_if(request_flags()["original_requests"]).alias("original_requests")
    )
    order = [F.desc("original_requests"), F.asc_nulls_first("provincename"), F.asc_nulls_first("cityname")]
    return top_k(counts, k, order).select("rank", "provincename", "cityname", "original_requests")


def top_advertisers_by_spend(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` advertisers with the largest ad spend, with wins and cost."""
    win = auction_flags()["wins"]
    totals = events.groupBy(num("advertisersid").alias("advertisersid")).agg(
        F.count_if(win).alias("wins"),
        money_sum("winprice", win).alias("ad_spend"),
        money_sum("adpayment", win).alias("ad_cost"),
    )
    ranked = top_k(totals, k, [F.desc("ad_spend"), F.asc("advertisersid")])
    return ranked.select("rank", "advertisersid", "wins", "ad_spend", "ad_cost")


def win_price_stats(events: DataFrame) -> DataFrame:
    """Per channel with at least one win: wins and min, max and mean win price."""
    wins = events.where(auction_flags()["wins"]).select(
        num("adplatformproviderid").alias("adplatformproviderid"), price("winprice").alias("p")
    )
    return wins.groupBy("adplatformproviderid").agg(
        F.count(F.lit(1)).alias("wins"),
        F.min("p").alias("min_winprice"),
        F.max("p").alias("max_winprice"),
        F.avg("p").alias("avg_winprice"),
    )


def session_funnels(events: DataFrame) -> DataFrame:
    """Per session: all rows, requests, impressions and clicks."""
    exposure = exposure_flags()
    return events.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(request_flags()["original_requests"]).alias("requests"),
        F.count_if(exposure["impressions"]).alias("impressions"),
        F.count_if(exposure["clicks"]).alias("clicks"),
    )


# --- jobs ---------------------------------------------------------------------------


def top_media_by_spend_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """The five app names with the most ad spend in each province."""
    dictionary = resolve_app_dict(read_app_dict_lines(spark, folder))
    return top_media_by_spend(read_events(spark, folder), dictionary)


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten province and city pairs with the most original requests."""
    return top_cities_by_requests(read_events(spark, folder))


def top_advertisers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty advertisers with the largest ad spend."""
    return top_advertisers_by_spend(read_events(spark, folder))


def price_stats_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Win count and min, max and mean win price per channel."""
    return win_price_stats(read_events(spark, folder))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, requests, impressions and clicks per session."""
    return session_funnels(read_events(spark, folder))
