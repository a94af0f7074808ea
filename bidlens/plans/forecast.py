"""Ad requests to expect on the next day, per province and hour.

Spark counts requests per province and hour. A day is then forecast from a few past days:
their usual total, dealt out over the hours as they dealt it. Which days serve best
differs between logs: the last seven, or the same weekday of the last four weeks where
weekdays differ. Both are tried on the last week of the log, and the one that
would have missed by less is used.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.metrics import num
from bidlens.functions.time import event_epoch_seconds
from bidlens.plans.spending import trimmed_mean
from bidlens.session import shared_root
from bidlens.sources.tables import read_events

# How many days back each way of forecasting looks; the first is used where both do equally well.
LOOK_BACK = {"last_days": [1, 2, 3, 4, 5, 6, 7], "same_weekday": [7, 14, 21, 28]}
# Days at the end of the log on which the ways are compared.
TRIED_DAYS = 7


def next_day(counts: np.ndarray, days_back: list[int]) -> np.ndarray:
    """The 24 hours that follow a table of days by 24 hours, judged by the days ``days_back`` from the new one.

    The total leaves out the highest and the lowest day, so that one odd day
    does not count. Days before the first row of the table are not known, rather than empty.
    """
    past = counts[[len(counts) - back for back in days_back if back <= len(counts)]]
    total = past.sum()
    return past.sum(axis=0) / total * trimmed_mean(past.sum(axis=1)) if total else np.zeros(24)


def forecast_requests(events: DataFrame) -> DataFrame:
    """Expected requests in each hour of the day after the latest request, for every province with a request.

    Requests without an event time are left out; NULL and '' are provinces of their own. A log without
    requests gives no rows.
    """
    shared_root(events.sparkSession)
    hour = F.floor(event_epoch_seconds() / 3600)
    requests = events.where(num("requestmode") == 1).select("provincename", hour.alias("hour")).where("hour is not null")
    hourly = requests.groupBy("provincename", "hour").agg(F.count("*").alias("n")).checkpoint()
    latest = hourly.agg(F.max("hour")).first()[0]
    last_day = 0 if latest is None else latest // 24

    def tried(rows: pd.DataFrame) -> pd.DataFrame:
        province = rows["provincename"].iloc[0]
        first_day = max(int(rows["hour"].min()) // 24, last_day + 1 - TRIED_DAYS - max(map(max, LOOK_BACK.values())))
        rows = rows[rows["hour"] >= 24 * first_day]
        counts = np.zeros((last_day + 1 - first_day, 24))
        counts.ravel()[rows["hour"].to_numpy() - 24 * first_day] = rows["n"]
        found = []
        for day in range(max(first_day, last_day + 1 - TRIED_DAYS), last_day + 2):
            known = counts[: day - first_day]
            came = counts[day - first_day] if day <= last_day else np.full(24, np.nan)
            for way, days_back in LOOK_BACK.items():
                hours = 24 * day + np.arange(24)
                found.append(pd.DataFrame({"way": way, "hour": hours, "expected": next_day(known, days_back), "came": came}))
        return pd.concat(found).assign(provincename=province)

    schema = "provincename string, way string, hour long, expected double, came double"
    forecasts = hourly.groupBy("provincename").applyInPandas(tried, schema).checkpoint()
    past = F.col("hour") < 24 * (last_day + 1)
    missed = dict(forecasts.where(past).groupBy("way").agg(F.sum(F.abs(F.col("came") - F.col("expected")))).collect())
    best = min(LOOK_BACK, key=lambda way: missed.get(way, 0.0))
    return forecasts.where(~past & (F.col("way") == best)).select(
        "provincename", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.col("expected").alias("expected_requests")
    )


def forecast_requests_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """The next day's ad requests to expect per province and hour."""
    return forecast_requests(read_events(spark, folder))
