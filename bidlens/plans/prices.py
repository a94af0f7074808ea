"""What it takes to win: prices by their chance of winning, and the market just before each bid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.metrics import auction_flags, num, price
from bidlens.functions.time import event_timestamp
from bidlens.operators.ordered import Ordered
from bidlens.sources.tables import read_events

# How long a won price tells something about the next bid.
RECENT_SECONDS = 3_600


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def win_chances(events: DataFrame) -> DataFrame:
    """Per channel and price, the chance that a bid at that price wins (a Kaplan-Meier estimate).

    A won bid shows the price that was needed. A lost one only shows that it was
    higher than the bid: it counts among the bids at risk up to its own price, and
    then no longer. Rows are first counted per channel and price.
    """
    flags = auction_flags()
    paid = F.when(flags["wins"], price("winprice")).otherwise(price("bidprice"))
    bids = events.where(flags["bids"]).select(num("adplatformproviderid").alias("adplatformproviderid"), paid.alias("price"), flags["wins"].alias("won"))
    counts = bids.where(_is_finite(F.col("price"))).groupBy("adplatformproviderid", "price").agg(
        F.count_if("won").alias("wins"), F.count("*").alias("_bids")
    )
    # From high prices to low ones, the bids before a row and its own are those at risk.
    falling = Ordered(counts.withColumn("_below", -F.col("price")), ["adplatformproviderid"], ["_below"])
    at_risk = falling.with_sum_before("_above", F.col("_bids")).rows.select(
        "adplatformproviderid", "price", "wins", (F.col("_above") + F.col("_bids")).alias("at_risk")
    )
    lost = F.log1p(-F.col("wins") / F.col("at_risk"))
    # At the highest price all at risk may have won: a chance of 1, whose logarithm would be infinite.
    rising = Ordered(at_risk.where("wins > 0"), ["adplatformproviderid"], ["price"]).with_sum_before(
        "_lost", F.when(F.col("wins") < F.col("at_risk"), lost)
    )
    chance = F.when(F.col("wins") == F.col("at_risk"), 1.0).otherwise(-F.expm1(F.col("_lost") + lost))
    return rising.rows.select("adplatformproviderid", "price", "wins", "at_risk", chance.alias("win_probability"))


def prices_before_bids(events: DataFrame, seconds: int = RECENT_SECONDS) -> DataFrame:
    """Each bid with the latest price that won the same ad slot type up to ``seconds`` before it.

    Bids and won prices are sorted together by slot type and second, bids first, so
    that a bid never sees its own second. One slot type may hold most rows.
    """
    flags = auction_flags()
    bids = events.where(flags["bids"]).select(
        "sessionid", "adspacetype", "bidprice", num("adspacetype").alias("_type"), event_timestamp().alias("bid_time"),
        flags["wins"].alias("_won"), price("winprice").alias("_price"),
    )
    won = bids.where("_won and bid_time is not null").groupBy("_type", "bid_time").agg(F.max("_price").alias("_price"))
    market = won.select("_type", F.col("bid_time").alias("_at"), F.lit(1).alias("_kind"), F.struct(F.col("bid_time").alias("time"), F.col("_price").alias("price")).alias("_win"))
    asked = bids.where("bid_time is not null").select("_type", F.col("bid_time").alias("_at"), F.lit(0).alias("_kind"), "sessionid", "adspacetype", "bidprice")
    together = Ordered(asked.unionByName(market, allowMissingColumns=True), ["_type"], ["_at", "_kind"])
    found = together.with_last_before("_last", F.col("_win")).rows.where("_kind = 0")
    recent = F.unix_seconds("_at") - F.unix_seconds("_last.time") <= seconds
    timed = found.select(
        "sessionid", "adspacetype", "bidprice", F.col("_at").alias("bid_time"),
        F.when(recent, F.col("_last.time")).alias("last_win_time"), F.when(recent, F.col("_last.price")).alias("last_winprice"),
    )
    untimed = bids.where("bid_time is null").select("sessionid", "adspacetype", "bidprice", "bid_time")
    return timed.unionByName(untimed, allowMissingColumns=True)


def win_price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of winning at each price, per channel."""
    return win_chances(read_events(spark, folder))


def price_before_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Every bid with the latest won price of its slot type within the hour before."""
    return prices_before_bids(read_events(spark, folder))
