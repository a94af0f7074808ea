"""Lookalike audiences: for each advertiser, the users most like those who clicked its ads.

A tag speaks for an advertiser if clearly more of its clickers carry it than of all users.
Its weight is what it adds to the divergence between the two groups, so a tag of many
clickers that is rare elsewhere counts most. A user's score is the share
of the advertiser's weights that the user's own tags make up.

Users are looked up by tag, so only those with a telling tag are scored. Nearly every
user has a score for nearly every advertiser, so scores are added up where a user's tags
are, and only those that may be among an advertiser's best leave that place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.devices import row_identifiers
from bidlens.functions.metrics import exposure_flags, num
from bidlens.operators.ordered import Ordered
from bidlens.operators.topk import top_k_per_group
from bidlens.plans.audiences import tag_profiles
from bidlens.plans.identity import identity_graph
from bidlens.session import shared_root
from bidlens.sinks.files import stored
from bidlens.sources.tables import read_events

# Twice the log-likelihood ratio that chance alone exceeds for one tag in a hundred.
CLEAR = 6.63
# Tables of at most so many weights go to every task; larger ones are joined with the users' tags by a shuffle.
BROADCAST_WEIGHTS = 4_000_000
_NUMBERS_AT_A_TIME = 100_000
_SCORES = "advertisersid int, user_id string, score double"
# Scores that a task holds at a time.
_HELD_SCORES = 500_000


def clickers(events: DataFrame, users: DataFrame) -> DataFrame:
    """Each advertiser with the users who clicked its ads: ``advertisersid, user_id``."""
    clicks = events.where(exposure_flags()["clicks"] & (num("advertisersid") != 0))
    seen = clicks.select("advertisersid", F.array_min(row_identifiers()).alias("id_value")).where("id_value is not null")
    return seen.distinct().join(users, "id_value").select("advertisersid", "user_id").distinct()


def tag_weights(seeds: DataFrame, profiles: DataFrame, users: int) -> DataFrame:
    """What each telling tag adds to an advertiser's score: ``advertisersid, tag_type, tag, weight``, summing to 1.

    Tags that only clickers carry are left out, as they lead to nobody new.
    """
    sizes = seeds.groupBy("advertisersid").agg(F.count("*").alias("seeds"))
    everywhere = profiles.groupBy("tag_type", "tag").agg(F.count("*").alias("carriers"))
    among = seeds.join(profiles, "user_id").groupBy("advertisersid", "tag_type", "tag").agg(F.count("*").alias("n"))
    here, usual = F.col("n") / F.col("seeds"), F.col("carriers") / F.lit(users)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log(p / q)).otherwise(0.0)

    ratio = 2 * F.col("seeds") * (part(here, usual) + part(1 - here, 1 - usual))
    telling = (
        among.join(everywhere, ["tag_type", "tag"])
        .join(sizes, "advertisersid")
        .where((F.col("n") < F.col("carriers")) & (here > usual) & (ratio >= CLEAR))
        .select("advertisersid", "tag_type", "tag", part(here, usual).alias("weight"))
    )
    sums = telling.groupBy("advertisersid").agg(F.sum("weight").alias("sum"))
    return telling.join(sums, "advertisersid").select("advertisersid", "tag_type", "tag", (F.col("weight") / F.col("sum")).alias("weight"))


def _anyone(seeds: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """For each advertiser, at least ``k`` users who did not click, if there are as many.

    Among the first ``k`` users more than an advertiser has clickers, ``k`` are none of them.
    """
    numbered = Ordered(users.withColumn("_all", F.lit(0)), ["_all"], ["user_id"]).with_sum_before("number", F.lit(1)).rows
    wanted = seeds.groupBy("advertisersid").agg((F.count("*") + k - 1).alias("last"))
    blocks = wanted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "last", F.lit(_NUMBERS_AT_A_TIME).cast("long"))).alias("start"))
    end = F.least("last", F.col("start") + _NUMBERS_AT_A_TIME - 1)
    numbers = blocks.select("advertisersid", F.explode(F.sequence("start", end)).alias("number"))
    return numbers.join(numbered, "number").select("advertisersid", "user_id").join(seeds, ["advertisersid", "user_id"], "left_anti")


def _tag_key() -> Column:
    return F.concat("tag_type", F.lit("|"), "tag")


def _high_scores(tagged: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Scores of the users ``tagged`` (``user_id, tags, clicked``), without most of those that ``k`` others exceed."""
    table = weights.select("advertisersid", _tag_key().alias("key"), "weight").toArrow().sort_by([("key", "ascending"), ("advertisersid", "ascending")])
    if not table.num_rows:
        return tagged.sparkSession.createDataFrame([], _SCORES)
    keys = table["key"].combine_chunks().dictionary_encode()
    uses = np.append(np.bincount(keys.indices.to_numpy()), 0)  # the last one is for tags without a weight
    begin = np.cumsum(uses) - uses
    advertisers, column = np.unique(table["advertisersid"].to_numpy(), return_inverse=True)
    column = column.astype(np.int32)
    weight, known, wide = table["weight"].to_numpy(), keys.dictionary, len(advertisers)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((k, wide))
        for batch in batches:
            step = max(1, _HELD_SCORES // wide)
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                tags, clicked = part.column("tags"), part.column("clicked")
                tag = pc.index_in(tags.flatten(), value_set=known).fill_null(len(known)).to_numpy()
                user, n = pc.list_parent_indices(tags).to_numpy(), uses[tag]
                at = np.repeat(begin[tag] - np.cumsum(n) + n, n) + np.arange(n.sum())
                sums = np.bincount(np.repeat(user.astype(np.int64), n) * wide + column[at], weight[at], part.num_rows * wide)
                scores = np.minimum(1.0, np.round(sums, 9)).reshape(-1, wide)
                own = pc.index_in(clicked.flatten(), value_set=pa.array(advertisers, clicked.type.value_type)).fill_null(-1).to_numpy()
                scores[pc.list_parent_indices(clicked).to_numpy()[own >= 0], own[own >= 0]] = 0
                best = np.partition(np.concatenate([best, scores]), -k, axis=0)[-k:]
                rows, columns = np.nonzero((scores > 0) & (scores >= best.min(0)))
                found = [pa.array(advertisers[columns], pa.int32()), part.column("user_id").take(pa.array(rows)), pa.array(scores[rows, columns])]
                yield pa.RecordBatch.from_arrays(found, ["advertisersid", "user_id", "score"])

    return tagged.mapInArrow(score, _SCORES)


def _best(profiles: DataFrame, weights: DataFrame, seeds: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each advertiser among users who did not click: ``advertisersid, user_id, score``."""
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clicked = seeds.groupBy("user_id").agg(F.collect_set("advertisersid").alias("clicked"))
    tags = profiles.repartition(tasks, "user_id").groupBy("user_id").agg(F.collect_list(_tag_key()).alias("tags"))
    tagged = tags.join(clicked, "user_id", "left").select("user_id", "tags", F.coalesce("clicked", F.array().cast("array<int>")).alias("clicked"))
    if weights.count() <= BROADCAST_WEIGHTS:
        scores = _high_scores(tagged, weights, k)
    else:
        sums = profiles.join(weights, ["tag_type", "tag"]).groupBy("user_id", "advertisersid").agg(F.least(F.lit(1.0), F.round(F.sum("weight"), 9)).alias("score"))
        scores = sums.join(clicked, "user_id", "left").where("clicked is null or not array_contains(clicked, advertisersid)").drop("clicked")
    return top_k_per_group(scores, k, ["advertisersid"], [F.desc("score"), F.asc("user_id")]).select("advertisersid", "user_id", "score")


def lookalikes(events: DataFrame, k: int = 100, graph: DataFrame | None = None) -> DataFrame:
    """The ``k`` users most like each advertiser's clickers: ``advertisersid, rank, user_id, score``.

    Clickers themselves are left out. Where fewer than ``k`` users have a telling tag,
    others follow with score 0. An advertiser without clicks, or whose
    clicks carry no device identifier, has no rows.
    """
    shared_root(events.sparkSession)
    graph = stored(graph if graph is not None else identity_graph(events), "lookalike_users")
    users = graph.select("user_id").distinct().checkpoint()
    profiles = stored(tag_profiles(events, graph).select("user_id", "tag_type", "tag"), "lookalike_tags")
    seeds = clickers(events, graph).checkpoint()
    weights = tag_weights(seeds, profiles, users.count()).checkpoint()
    best = _best(profiles, weights, seeds, k)
    others = _anyone(seeds, users, k).withColumn("score", F.lit(0.0))
    candidates = best.unionByName(others).groupBy("advertisersid", "user_id").agg(F.max("score").alias("score"))
    return top_k_per_group(candidates, k, ["advertisersid"], [F.desc("score"), F.asc("user_id")]).select("advertisersid", "rank", "user_id", "score")


def lookalike_audience(spark: SparkSession, folder: str) -> DataFrame:
    """For each advertiser, the hundred users most like those who clicked its ads."""
    return lookalikes(read_events(spark, folder))
