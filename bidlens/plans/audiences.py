"""Audiences: what each user has been seen with, and which apps share users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.devices import row_identifiers
from bidlens.operators.topk import top_k_per_group
from bidlens.plans.identity import identity_graph
from bidlens.session import shared_root
from bidlens.sources.tables import read_events

# Tag types that take a column as it is; keywords are split instead.
TAG_COLUMNS = {
    "app": "appid",
    "province": "provincename",
    "city": "cityname",
    "isp": "ispname",
    "network": "networkmannername",
}
# Apps of one audience that a task pairs with all others at a time.
_APPS_AT_A_TIME = 200


def row_tags() -> Column:
    """The tags of a row as structs ``(tag_type, tag)``; NULL and '' give none, and a keyword counts once."""

    def tag(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("tag_type"), value.alias("tag"))

    words = F.array_distinct(F.split(F.coalesce("keywords", F.lit("")), r"\|"))
    columns = F.array(*[tag(kind, F.col(c)) for kind, c in TAG_COLUMNS.items()])
    return F.filter(F.concat(columns, F.transform(words, lambda w: tag("keyword", w))), lambda t: t["tag"] != "")


def tag_profiles(events: DataFrame, graph: DataFrame | None = None) -> DataFrame:
    """How many rows of each user carry each tag: ``user_id, tag_type, tag, events``.

    Rows meet their users before they are taken apart into tags, so each moves
    once as it is, and only counted tags move after that.
    """
    users = graph if graph is not None else identity_graph(events)
    rows = events.select(F.array_min(row_identifiers()).alias("id_value"), *TAG_COLUMNS.values(), "keywords")
    tags = rows.where("id_value is not null").join(users, "id_value").select("user_id", F.explode(row_tags()).alias("t"))
    return tags.select("user_id", "t.*").groupBy("user_id", "tag_type", "tag").agg(F.count("*").alias("events"))


def similar_apps(events: DataFrame, k: int = 10, graph: DataFrame | None = None) -> DataFrame:
    """For each app, the ``k`` apps whose users overlap most with its own.

    Similarity is the share of users that have both apps among those that have
    either. Users with the same apps are counted together first, so the pairs
    formed follow the distinct sets of apps, not the users. A long set is dealt
    out in slices, and its pairs are added up where they are formed.
    """
    users = graph if graph is not None else identity_graph(events)
    used = events.where("appid <> ''").select("appid", F.array_min(row_identifiers()).alias("id_value"))
    shared_root(events.sparkSession)
    sets = (
        used.where("id_value is not null")
        .distinct()
        .join(users, "id_value")
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("appid")).alias("apps"))
        .groupBy("apps")
        .agg(F.count("*").alias("users"))
        .checkpoint()
    )
    sizes = sets.select(F.explode("apps").alias("app"), "users").groupBy("app").agg(F.sum("users").alias("n"))
    starts = F.sequence(F.lit(1), F.size("apps"), F.lit(_APPS_AT_A_TIME))
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = (
        sets.where(F.size("apps") > 1)
        .select("apps", "users", F.explode(starts).alias("start"))
        .repartition(tasks, "apps", "start")
        .select("apps", "users", F.explode(F.slice("apps", F.col("start"), _APPS_AT_A_TIME)).alias("appid"))
        .select("appid", "users", F.explode("apps").alias("similar_appid"))
        .where("appid <> similar_appid")
        .groupBy("appid", "similar_appid")
        .agg(F.sum("users").alias("shared_users"))
    )
    own = sizes.select(F.col("app").alias("appid"), F.col("n").alias("own"))
    other = sizes.select(F.col("app").alias("similar_appid"), F.col("n").alias("other"))
    either = F.col("own") + F.col("other") - F.col("shared_users")
    compared = shared.join(own, "appid").join(other, "similar_appid").withColumn("similarity", F.col("shared_users") / either)
    ranked = top_k_per_group(compared, k, ["appid"], [F.desc("similarity"), F.asc("similar_appid")])
    return ranked.select("appid", "rank", "similar_appid", "shared_users", "similarity")


def user_tag_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The apps, places, carriers, networks and keywords seen with each user."""
    return tag_profiles(read_events(spark, folder))


def similar_apps_by_audience(spark: SparkSession, folder: str) -> DataFrame:
    """The ten apps closest to each app by shared users."""
    return similar_apps(read_events(spark, folder))
