"""Hours in which a channel's ad spend breaks its daily pattern.

Spend is summed per channel and hour by Spark. The hours of a channel, as many as the
log's time span has, are then split into a daily pattern and a level that may change
for good. What is left over is judged by the channel's own usual noise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.metrics import auction_flags, money_sum, num
from bidlens.functions.time import event_epoch_seconds
from bidlens.sources.tables import read_events

# A level must last this many hours, and differ by this factor, to count as a change.
LASTING_HOURS = 24
LEVEL_FACTOR = 1.5
# An anomaly is at least this factor and this many standard deviations off.
ANOMALY_FACTOR = 2.0
DEVIATIONS = 6.0
_ROUNDS = 4


def trimmed_mean(values: np.ndarray, share: float = 0.1) -> float:
    """The mean without the lowest and highest ``share`` of values, one each at least; of up to two, the plain mean."""
    if len(values) < 3:
        return float(values.mean()) if len(values) else 0.0
    cut = min(max(1, int(len(values) * share)), (len(values) - 1) // 2)
    return float(np.sort(values)[cut:-cut].mean())


def level_changes(ratios: np.ndarray) -> list[int]:
    """Where a series without its daily pattern changes its level for good, by splitting it in two again and again."""
    logs, found, parts = np.log(np.clip(ratios, 0.1, 10)), [], [(0, len(ratios))]
    while parts:
        start, end = parts.pop()
        n = end - start
        if n < 2 * LASTING_HOURS:
            continue
        left = np.arange(LASTING_HOURS, n - LASTING_HOURS + 1)
        sums = np.cumsum(logs[start:end])
        gap = (sums[-1] - sums[left - 1]) / (n - left) - sums[left - 1] / left
        best = int(left[np.argmax(gap**2 * left * (n - left))])
        before, after = logs[start : start + best], logs[start + best : end]
        error = np.sqrt(before.var() / len(before) + after.var() / len(after))
        levels = sorted(trimmed_mean(ratios[a:b]) for a, b in ((start, start + best), (start + best, end)))
        if levels[1] > LEVEL_FACTOR * levels[0] and abs(after.mean() - before.mean()) > DEVIATIONS * error:
            found.append(start + best)
            parts += [(start, start + best), (start + best, end)]
    return sorted(found)


def judge_hours(spend: np.ndarray, first_hour: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected spend, anomaly (1 high, -1 low, else 0) and level shift for a gapless series of hours.

    The pattern and the levels depend on each other, so they are estimated in turn.
    """
    spend = np.nan_to_num(spend, nan=0.0, posinf=0.0, neginf=0.0)
    hour = (first_hour + np.arange(len(spend))) % 24
    level, changes = np.ones(len(spend)), []
    for _ in range(_ROUNDS):
        usable = level > 0
        pattern = np.array([trimmed_mean(spend[usable & (hour == h)] / level[usable & (hour == h)]) for h in range(24)])[hour]
        active = np.flatnonzero(pattern > 0)
        ratios = spend[active] / pattern[active]
        cuts = level_changes(ratios)
        changes = [int(active[c]) for c in cuts]
        for a, b, start, end in zip([0, *cuts], [*cuts, len(active)], [0, *changes], [*changes, len(spend)]):
            level[start:end] = trimmed_mean(ratios[a:b])
    expected = level * pattern
    # Spend comes in wins: its variance grows with what is expected, and one win more or less in a quiet hour is no
    # anomaly. Where most hours have no spend, trimming would remove just the hours that show the size of a win.
    scale = np.maximum(expected, 0.1 * spend.mean())
    off = spend - expected
    squares = off[scale > 0] ** 2 / scale[scale > 0]
    noise = trimmed_mean(squares, 0.02) if 2 * np.count_nonzero(spend) > len(spend) else squares.sum() / len(spend)
    clear = np.abs(off) > np.maximum(DEVIATIONS * (np.sqrt(noise * scale) + noise), 1e-9 * scale)
    high = clear & (spend >= ANOMALY_FACTOR * expected) & (off > 0)
    low = clear & (spend <= expected / ANOMALY_FACTOR) & (off < 0)
    return expected, high.astype(int) - low.astype(int), np.isin(np.arange(len(spend)), changes)


def spend_anomalies(events: DataFrame) -> DataFrame:
    """Each channel's spend in every hour of the log, what was to be expected, and whether it stands out.

    Hours without rows count as no spend. Rows without an event time count for no hour; a log
    without any event time gives no rows. A bid with an undefined outcome is an error.
    """
    hour = F.floor(event_epoch_seconds() / 3600)
    hourly = events.groupBy(num("adplatformproviderid").alias("adplatformproviderid"), hour.alias("hour")).agg(
        money_sum("winprice", auction_flags()["wins"]).alias("spend")
    )
    first, last = events.agg(F.min(hour), F.max(hour)).first()

    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        hours = np.arange(first, last + 1)
        spend = rows.dropna(subset="hour").set_index("hour")["spend"].reindex(hours, fill_value=0.0).to_numpy(float)
        expected, anomaly, shift = judge_hours(spend, first)
        return pd.DataFrame({
            "adplatformproviderid": rows["adplatformproviderid"].iloc[0], "hour": hours, "ad_spend": spend,
            "expected_spend": expected, "anomaly": np.array(["low", "none", "high"])[anomaly + 1], "level_shift": shift,
        })

    if first is None:
        hourly = hourly.limit(0)
    series = hourly.groupBy("adplatformproviderid").applyInPandas(
        judged, "adplatformproviderid int, hour long, ad_spend double, expected_spend double, anomaly string, level_shift boolean"
    )
    return series.select(
        "adplatformproviderid", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "ad_spend", "expected_spend", "anomaly", "level_shift",
    )


def spend_anomalies_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose ad spend breaks the channel's daily pattern, and lasting changes of its level."""
    return spend_anomalies(read_events(spark, folder))
