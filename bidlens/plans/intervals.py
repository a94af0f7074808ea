"""Click-through rates with confidence intervals, by resampling whole sessions.

Sessions with equal numbers of impressions and clicks are alike, so an app's sessions are
counted by these two numbers first. Drawing them anew then means drawing how
many there are of each kind, which takes the same time for a thousand sessions as for a billion.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.metrics import exposure_flags
from bidlens.sources.tables import read_events

RESAMPLES = 10_000
_DRAWN_AT_ONCE = 1_000_000
_INTERVAL = "struct<low: double, high: double>"


def rate_interval(kinds: np.ndarray, seed: int, resamples: int = RESAMPLES) -> tuple[float, float]:
    """The 2.5% and 97.5% quantiles of clicks per impression over redrawn sessions.

    ``kinds`` has a row for each kind of session: impressions, clicks and how many there are.
    """
    kinds = kinds[np.lexsort(kinds.T)]
    sessions, rng, rates = int(kinds[:, 2].sum()), np.random.default_rng(seed), []
    step = max(1, _DRAWN_AT_ONCE // len(kinds))
    for at in range(0, resamples, step):
        drawn = rng.multinomial(sessions, kinds[:, 2] / sessions, min(step, resamples - at)).astype(float)
        rates.append(drawn @ kinds[:, 1] / (drawn @ kinds[:, 0]))
    low, high = np.quantile(np.concatenate(rates), [0.025, 0.975])
    return float(low), float(high)


def click_rate_intervals(events: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Impressions, clicks and click-through rate per app id, with a 95% interval of the rate."""
    flags = exposure_flags()
    sessions = events.where(flags["impressions"]).groupBy("appid", "sessionid").agg(
        F.count("*").alias("impressions"), F.count_if(flags["clicks"]).alias("clicks")
    )
    kinds = sessions.groupBy("appid", "impressions", "clicks").agg(F.count("*").alias("sessions"))
    apps = kinds.groupBy("appid").agg(
        F.sum(F.col("impressions") * F.col("sessions")).alias("impressions"),
        F.sum(F.col("clicks") * F.col("sessions")).alias("clicks"),
        F.collect_list(F.array("impressions", "clicks", "sessions")).alias("kinds"),
    )

    @F.pandas_udf(_INTERVAL)
    def interval(names: pd.Series, kinds: pd.Series) -> pd.DataFrame:
        seeds = [zlib.crc32((name or "").encode()) for name in names]
        found = [rate_interval(np.stack(k), seed, resamples) for k, seed in zip(kinds, seeds)]
        return pd.DataFrame(found, columns=["low", "high"])

    rate = F.col("clicks") / F.col("impressions")
    return apps.withColumn("interval", interval("appid", "kinds")).select(
        "appid", "impressions", "clicks", rate.alias("ctr"),
        F.least("interval.low", rate).alias("ctr_low"), F.greatest("interval.high", rate).alias("ctr_high"),
    )


def ctr_intervals_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Each app id's click-through rate with a 95% confidence interval."""
    return click_rate_intervals(read_events(spark, folder))
