"""The chance that a bid wins, learned from its price and context, for tuning bid prices.

The model is a random forest of regression trees on the outcome (1 won, 0 lost),
so a leaf holds the share of its bids that won, and prices may matter in steps.
Only what is known when the bid is placed is used. Bids of one session are
never on both sides of a fit.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.metrics import auction_flags
from bidlens.functions.time import event_hour
from bidlens.operators.crossfit import cross_fitted
from bidlens.sources.tables import read_events

FOLDS = 3
PRICES = ["bidprice", "bidfloor"]
CODES = ["adplatformproviderid", "adspacetype", "mediatype", "client", "devicetype", "networkmannerid"]
FEATURES = [*PRICES, "over_floor", *CODES, "hour"]


def _known(value: Column) -> Column:
    """A feature as a finite number; NULL and NaN are a value of their own below all others."""
    number = F.nanvl(F.coalesce(value.cast("double"), F.lit(-1.0)), F.lit(-1.0))
    return F.least(F.greatest(number, F.lit(-1.0)), F.lit(1e300))


def bids(events: DataFrame) -> DataFrame:
    """One row per bid with its outcome ``won`` and features; fails on undefined auctions."""
    flags = auction_flags()
    features = [_known(F.col(c)).alias(f"_{c}") for c in PRICES + CODES]
    return events.where(flags["bids"]).select(
        "sessionid",
        "bidprice",
        flags["wins"].cast("int").alias("won"),
        *features,
        _known(F.col("bidprice") - F.col("bidfloor")).alias("_over_floor"),
        _known(event_hour()).alias("_hour"),
    )


def _score(training: DataFrame, rows: DataFrame, n_trees: int = 20, depth: int = 6, min_leaf: int = 20) -> DataFrame:
    """``rows`` with ``win_probability``; one half where there is nothing to learn from."""
    if training.isEmpty():
        return rows.withColumn("win_probability", F.lit(0.5))
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="_features")
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol="won", predictionCol="win_probability", numTrees=n_trees, maxDepth=depth,
        minInstancesPerNode=min_leaf, featureSubsetStrategy="all", subsamplingRate=0.7, seed=0,
    )
    return forest.fit(assembler.transform(training)).transform(assembler.transform(rows)).drop("_features")


def win_chances(events: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every bid with its outcome and its chance of winning, scored out of sample."""
    scored = cross_fitted(bids(events), "sessionid", _score, folds)
    return scored.select("sessionid", "bidprice", "won", "win_probability")


def bid_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every bid with its learned chance of winning."""
    return win_chances(read_events(spark, folder))
