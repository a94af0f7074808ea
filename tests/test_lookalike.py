"""Lookalike audiences: a planted tag, scores against a plain loop, and what holds for any log."""

import math
import random
from collections import Counter, defaultdict

import pytest

from bidlens.plans import lookalike
from bidlens.plans.audiences import tag_profiles
from bidlens.plans.identity import identity_graph
from bidlens.schema import AD_LOG_SCHEMA
from tests.conftest import sf_dir


def events_of(spark, rows):
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], AD_LOG_SCHEMA)


def test_users_who_share_the_clickers_app_come_first(spark):
    rng = random.Random(5)
    # Made-up devices: 20 clickers and 50 others use one app, 400 more do not.
    rows = []
    for i in range(470):
        base = {"imei": f"d{i:03}", "provincename": f"p{rng.randrange(8)}", "keywords": f"k{rng.randrange(30)}|k{rng.randrange(30)}"}
        rows.append(base | {"appid": f"a{rng.randrange(20)}"})
        if i < 70:
            rows.append(base | {"appid": "shared"})
        if i < 20:
            rows.append(base | {"appid": "shared", "advertisersid": 7, "iseffective": 1, "requestmode": 3})
    found = lookalike.lookalikes(events_of(spark, rows)).collect()
    assert sorted(r.rank for r in found) == list(range(1, 101))
    assert {r.user_id for r in found if r.rank <= 50} == {f"d{i:03}" for i in range(20, 70)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("broadcast", [True, False])
def test_against_a_plain_loop(spark, scale, broadcast, monkeypatch):
    monkeypatch.setattr(lookalike, "_NUMBERS_AT_A_TIME", 7)
    if not broadcast:
        monkeypatch.setattr(lookalike, "BROADCAST_WEIGHTS", -1)
    events = spark.read.parquet(f"{sf_dir(scale)}/ad_events.parquet")
    graph = identity_graph(events).checkpoint()
    users = {r.user_id for r in graph.collect()}
    tags, carriers = defaultdict(set), Counter()
    for r in tag_profiles(events, graph).collect():
        tags[r.user_id].add((r.tag_type, r.tag))
        carriers[r.tag_type, r.tag] += 1
    seeds = defaultdict(set)
    for r in lookalike.clickers(events, graph).collect():
        seeds[r.advertisersid].add(r.user_id)
    found = defaultdict(list)
    for r in lookalike.lookalikes(events, graph=graph).orderBy("advertisersid", "rank").collect():
        found[r.advertisersid].append(r)
    assert found.keys() == seeds.keys() and None not in seeds and 0 not in seeds
    for advertiser, clicked in seeds.items():
        weights = {}
        for tag, n in Counter(t for u in clicked for t in tags[u]).items():
            p, q = n / len(clicked), carriers[tag] / len(users)
            rest = (1 - p) * math.log((1 - p) / (1 - q)) if p < 1 and q < 1 else 0
            if n < carriers[tag] and p > q and 2 * len(clicked) * (p * math.log(p / q) + rest) >= lookalike.CLEAR:
                weights[tag] = p * math.log(p / q)
        total = sum(weights.values())
        scores = sorted((sum(weights.get(t, 0) for t in tags[u]) / (total or 1) for u in users - clicked), reverse=True)
        rows = found[advertiser]
        assert [r.rank for r in rows] == list(range(1, min(100, len(scores)) + 1))
        assert [r.score for r in rows] == pytest.approx(scores[:100], abs=1e-8)
        assert len({r.user_id for r in rows} - clicked) == len(rows)


def test_only_scores_that_may_be_among_the_best_leave_a_task(spark):
    """Made-up users, each with a lower score than the one before: after the first batch nobody else is worth moving."""
    n = 5_000
    users = [(f"u{i:05}", ["app|a"] if i < 3 else ["app|b"], []) for i in range(n)]
    tagged = spark.createDataFrame(users, "user_id string, tags array<string>, clicked array<int>").coalesce(1)
    weights = spark.createDataFrame([(7, "app", "a", 0.9), (7, "app", "b", 0.1)], "advertisersid int, tag_type string, tag string, weight double")
    found = lookalike._high_scores(tagged, weights, 3).collect()
    assert sorted((r.user_id, r.score) for r in found) == [("u00000", 0.9), ("u00001", 0.9), ("u00002", 0.9)]
