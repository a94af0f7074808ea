"""Which channels lead users to click, not only which one they clicked on.

Every user's impressions and clicks form paths through the channels, each ended by a
click or by nothing. The steps of all paths make up a Markov chain. A channel is worth
what the chance of a click would lose without it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.devices import row_identifiers
from bidlens.functions.metrics import exposure_flags, num
from bidlens.functions.time import event_epoch_seconds
from bidlens.operators.ordered import Ordered
from bidlens.plans.identity import identity_graph
from bidlens.sources.tables import read_events

START, CLICK, NONE = "start", "click", "none"
# The chain has one place per channel, and is solved whole once its steps are counted.
MAX_CHANNELS = 4_000


def touches(events: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, seconds, channel, clicked`` for each impression and click with a user and a time."""
    flags = exposure_flags()
    shown = events.where(flags["impressions"]).select(
        F.array_min(row_identifiers()).alias("id_value"),
        event_epoch_seconds().alias("seconds"),
        num("adplatformproviderid").alias("channel"),
        flags["clicks"].alias("clicked"),
    )
    return shown.where("id_value is not null and seconds is not null").join(users, "id_value").drop("id_value")


def path_steps(touched: DataFrame) -> DataFrame:
    """``source, target, steps``: how often paths step from one place to another.

    Places are channels, as text, and where paths start and end. One user may hold most touches.
    """
    here = F.struct(F.col("channel").cast("string").alias("channel"), "clicked")
    ordered = Ordered(touched, ["user_id"], ["seconds", "channel", "clicked"])
    known = ordered.with_last_before("before", here).with_first_after("after", F.lit(True)).rows
    source = F.when(F.col("before.clicked"), F.lit(START)).otherwise(F.coalesce("before.channel", F.lit(START)))
    end = F.when(F.col("clicked"), F.lit(CLICK)).when(F.col("after").isNull(), F.lit(NONE))
    channel = F.col("channel").cast("string")
    steps = F.array(
        F.struct(source.alias("source"), channel.alias("target")), F.struct(channel.alias("source"), end.alias("target"))
    )
    return known.select(F.inline(steps)).where("target is not null").groupBy("source", "target").agg(F.count("*").alias("steps"))


def removal_effects(steps: list[tuple[str, str, int]]) -> dict[str, float]:
    """Each channel's share of the chance of a click that is lost when every step into it ends its path.

    The inverse of the chain's matrix holds the expected visits to each place, from
    which follows how likely a path comes by a channel at all; what clicks it leads to from there are lost.
    """
    places = sorted({START, *(s for s, _, _ in steps)}, key=lambda p: (p != START, p))
    at = {place: i for i, place in enumerate(places)}
    counts, clicks = np.zeros((len(places), len(places))), np.zeros(len(places))
    leaving = np.zeros(len(places))
    for source, target, n in steps:
        leaving[at[source]] += n
        if target in at:
            counts[at[source], at[target]] = n
        elif target == CLICK:
            clicks[at[source]] = n
    leaving = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(places)) - counts / leaving[:, None])
    reach = visits @ (clicks / leaving)
    if reach[0] <= 0:
        return {place: 0.0 for place in places[1:]}
    lost = visits[0] / visits.diagonal() * reach / reach[0]
    return dict(zip(places[1:], np.clip(lost[1:], 0, 1).tolist()))


def channel_attribution(events: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """All clicks divided among the channels by their removal effects.

    ``users`` may hold the stored result of :func:`bidlens.plans.identity.identity_graph`.
    """
    touched = touches(events, users if users is not None else identity_graph(events))
    steps = path_steps(touched).checkpoint()
    channels = steps.where(F.col("source") != START).select("source").distinct().count()
    if channels > MAX_CHANNELS:
        raise ValueError(f"{channels} channels: paths are attributed to at most {MAX_CHANNELS}")
    counted = [(r.source, r.target, r.steps) for r in steps.collect()]
    own = {source: n for source, target, n in counted if target == CLICK}
    effects = removal_effects(counted)
    clicks, total = sum(own.values()), sum(effects.values())
    rows = [(int(c), own.get(c, 0), effect, clicks * effect / total if total else 0.0) for c, effect in effects.items()]
    return events.sparkSession.createDataFrame(
        rows, "adplatformproviderid int, clicks bigint, removal_effect double, attributed_clicks double"
    )


def attribution_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's clicks, removal effect and share of all clicks."""
    return channel_attribution(read_events(spark, folder))
