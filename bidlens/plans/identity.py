"""Unifying device identifiers into users.

Identifiers are the non-empty values of the five device id columns and their
md5 and sha1 digests, compared exactly whatever the column. Identifiers on the
same row are linked; a user is a connected group of linked identifiers, named
by its least identifier in code-point order.

Rows with the same identifiers are one group, which gets a number. Groups that share an
identifier are linked to the first of them, so the search for users moves
numbers; the identifiers themselves only meet the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.devices import row_identifiers
from bidlens.operators.components import component_edges, dealt
from bidlens.sinks.files import stored
from bidlens.sources.tables import read_events


def identity_graph(events: DataFrame) -> DataFrame:
    """``(id_value, user_id)`` for every distinct identifier."""
    ids = events.select(F.sort_array(row_identifiers()).alias("ids")).where(F.size("ids") > 0).distinct()
    groups = stored(ids.withColumn("group", F.monotonically_increasing_id()), "identity_groups")
    members = groups.select(F.explode("ids").alias("id_value"), "group")
    firsts = stored(members.groupBy("id_value").agg(F.min("group").alias("first"), F.count("*").alias("groups")), "identity_firsts")
    shared = firsts.where("groups > 1").select("id_value", "first")
    stars = component_edges(members.join(shared, "id_value").where("group <> first").select(F.col("group").alias("a"), F.col("first").alias("b")))
    found = firsts.join(stars, F.col("first") == F.col("a"), "left").select("id_value", F.coalesce("b", "first").alias("component"))
    labels = stored(found, "identity_labels")
    users = labels.groupBy("component").agg(F.min("id_value").alias("user_id"))
    return labels.join(dealt(users), "component").select("id_value", "user_id")


def users_by(events: DataFrame, key: str, graph: DataFrame | None = None) -> DataFrame:
    """Distinct users seen per ``key`` value; 0 where rows carry no identifier."""
    users = graph if graph is not None else identity_graph(events)
    rows = events.select(key, F.array_min(row_identifiers()).alias("rid")).distinct()
    joined = rows.join(users, rows["rid"] == users["id_value"], "left")
    return joined.groupBy(key).agg(F.count_distinct("user_id").alias("users"))


def device_identity_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every identifier with its unified user."""
    return identity_graph(read_events(spark, folder))


def users_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unified users per province."""
    return users_by(read_events(spark, folder), "provincename")


def users_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unified users per app id."""
    return users_by(read_events(spark, folder), "appid")
