"""Traffic that looks automated: users and addresses whose ads nobody may have seen.

A source of traffic is a unified user or a client address. It is suspected for

* ``clicks``: it clicks so often that, at the overall click rate, not one such
  source would be expected among all of them (a Chernoff bound on the binomial tail);
* ``burst``: it shows more ads in one minute than a person can look at;
* ``sleepless``: it is active in more hours of one day than a person is awake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.devices import row_identifiers
from bidlens.functions.metrics import exposure_flags
from bidlens.functions.time import event_epoch_seconds
from bidlens.plans.identity import identity_graph
from bidlens.sources.tables import read_events

MAX_PER_MINUTE = 10
MAX_HOURS_A_DAY = 20
# Sources that may be suspected of their clicks by chance, in a whole log of honest ones.
FALSE_ALARMS = 0.05


def _log_chance(clicks: Column, shown: Column, rate: Column) -> Column:
    """An upper bound on the logarithm of the chance of at least so many clicks, where they exceed the rate."""
    share = clicks / shown
    missed = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(F.lit(0.0))
    return F.when(share > rate, -shown * (share * F.log(share / rate) + missed)).otherwise(F.lit(0.0))


def traffic_sources(events: DataFrame, graph: DataFrame | None = None) -> DataFrame:
    """Impressions, clicks, busiest minute and hours in the longest day of every user and address.

    Rows are summed per source and minute, then per day, then per source, so a
    busy address is spread over its minutes. Rows without a valid time count in
    the totals only.
    """
    users = graph if graph is not None else identity_graph(events)
    flags = exposure_flags()
    seen = events.where(flags["impressions"]).select(
        F.floor(event_epoch_seconds() / 60).alias("minute"),
        flags["clicks"].cast("int").alias("click"),
        F.nullif("ip", F.lit("")).alias("ip"),
        F.array_min(row_identifiers()).alias("id_value"),
    )
    counts = [F.count("*").alias("impressions"), F.sum("click").alias("clicks")]
    by_address = seen.where("ip is not null").groupBy(F.lit("address").alias("kind"), F.col("ip").alias("source"), "minute").agg(*counts)
    by_device = seen.where("id_value is not null").groupBy("id_value", "minute").agg(*counts)
    by_user = by_device.join(users, "id_value").groupBy(F.lit("user").alias("kind"), F.col("user_id").alias("source"), "minute").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    hour = F.pmod(F.floor(F.col("minute") / 60), F.lit(24)).cast("int")
    totals = [F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")]
    days = by_address.unionByName(by_user).groupBy("kind", "source", F.floor(F.col("minute") / 1440).alias("day")).agg(
        *totals,
        F.max(F.when(F.col("minute").isNotNull(), F.col("impressions"))).alias("busiest_minute"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))).alias("hours"),
    )
    return days.groupBy("kind", "source").agg(
        *totals,
        F.coalesce(F.max("busiest_minute"), F.lit(0)).alias("busiest_minute"),
        F.coalesce(F.max("hours"), F.lit(0)).alias("hours_a_day"),
    )


def suspects(sources: DataFrame, max_per_minute: int = MAX_PER_MINUTE, max_hours: int = MAX_HOURS_A_DAY) -> DataFrame:
    """``sources`` with ``reasons``, why each looks automated (none for most), and ``suspected``."""
    overall = sources.groupBy("kind").agg(
        (F.sum("clicks") / F.sum("impressions")).alias("_rate"), F.log(FALSE_ALARMS / F.count("*")).alias("_least")
    )
    reasons = {
        "clicks": _log_chance(F.col("clicks"), F.col("impressions"), F.col("_rate")) < F.col("_least"),
        "burst": F.col("busiest_minute") > max_per_minute,
        "sleepless": F.col("hours_a_day") > max_hours,
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()]))
    judged = sources.join(F.broadcast(overall), "kind").withColumn("reasons", found)
    return judged.withColumn("suspected", F.size("reasons") > 0).drop("_rate", "_least")


def invalid_traffic_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Every user and address that was shown ads, with the reasons to suspect it."""
    return suspects(traffic_sources(read_events(spark, folder)))
