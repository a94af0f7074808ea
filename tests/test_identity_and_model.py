"""Identity graph against a brute-force union-find, and the click model on planted signal."""

import duckdb
import pytest
from pyspark.sql import functions as F

from bidlens.operators.components import component_labels
from bidlens.plans import identity, identity_sql, propensity
from bidlens.schema import AD_LOG_SCHEMA, IDENTITY_COLUMNS
from tests.compare import assert_same, duck
from tests.conftest import sf_dir


def _union_find(groups):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in groups:
        for v in ids:
            parent.setdefault(v, v)
        for v in ids[1:]:
            a, b = find(ids[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    return {v: min(vs) for vs in members.values() for v in vs}


def test_components_of_a_long_chain(spark):
    # A path 0-1-2-...-63 in scrambled order, plus an isolated node.
    n = 64
    edges = spark.createDataFrame([(f"n{(i * 37) % n:03d}", f"n{((i * 37) % n) + 1:03d}") for i in range(n - 1)
                                   if (i * 37) % n + 1 < n], "a string, b string")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).union(
        spark.createDataFrame([("z",)], "node string"))
    got = dict(component_labels(nodes, edges).collect())
    pairs = [tuple(r) for r in edges.collect()]
    want = _union_find([list(p) for p in pairs] + [["z"]])
    assert got == want


@pytest.mark.parametrize("pairs", [
    [("5", "1"), ("5", "3"), ("6", "2"), ("6", "3")],
    [("2", "1"), ("3", "2"), ("4", "3"), ("5", "4"), ("9", "8")],
    [("1", "1")],
    [],
], ids=["two-stars-sharing-a-leaf", "chains", "self-loop", "empty"])
def test_components_of_small_graphs(spark, pairs):
    edges = spark.createDataFrame(pairs, "a string, b string")
    nodes = spark.createDataFrame([(v,) for p in pairs for v in p] + [("z",)], "node string")
    got = dict(component_labels(nodes, edges).collect())
    assert got == _union_find([list(p) for p in pairs] + [["z"]])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_graph_matches_union_find(spark, scale):
    folder = sf_dir(scale)
    got = dict(identity.device_identity_graph(spark, folder).collect())
    cols = ", ".join(IDENTITY_COLUMNS)
    rows = duckdb.sql(f"SELECT {cols} FROM read_parquet('{folder}/ad_events.parquet')").fetchall()
    assert got == _union_find([[v for v in r if v] for r in rows])


def test_users_by_province_counts_each_user_once(spark):
    folder = sf_dir("sf0.01")
    got = dict(identity.users_by_province(spark, folder).collect())
    cols = ", ".join(IDENTITY_COLUMNS)
    rows = duckdb.sql(f"SELECT provincename, {cols} FROM read_parquet('{folder}/ad_events.parquet')").fetchall()
    users = _union_find([[v for v in r[1:] if v] for r in rows])
    want = {}
    for r in rows:
        ids = [v for v in r[1:] if v]
        want.setdefault(r[0], set())
        if ids:
            want[r[0]].add(users[ids[0]])
    assert got == {k: len(v) for k, v in want.items()}


def test_click_model_learns_planted_signal(spark):
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    rows = []
    # Made-up impressions: app "hot" is clicked 80% of the time, app "cold" 5%.
    for i in range(4000):
        app = "hot" if i % 2 else "cold"
        clicked = (i * 7919) % 100 < (80 if app == "hot" else 5)
        row = dict.fromkeys(names)
        row.update(sessionid=f"s{i}", appid=app, provincename="p", cityname="c", ispname="移动",
                   networkmannername="4G", devicetype=1, iseffective=1, requestmode=3 if clicked else 2)
        rows.append(tuple(row[n] for n in names))
    scored = propensity.cross_fitted_scores(spark.createDataFrame(rows, AD_LOG_SCHEMA))
    quality = propensity.evaluate(scored)
    assert quality["auc"] > 0.8
    assert quality["log_loss"] < quality["base_rate_log_loss"]
    by_app = dict(scored.groupBy("appid").agg(F.avg("click_probability")).collect())
    assert by_app["hot"] > 0.6 and by_app["cold"] < 0.2


def test_click_model_on_the_log_is_calibrated(spark):
    scored = propensity.click_propensity_model(spark, sf_dir("sf0.01"))
    quality = propensity.evaluate(scored)
    assert quality["log_loss"] < quality["base_rate_log_loss"] * 1.05
    events = spark.read.parquet(f"{sf_dir('sf0.01')}/ad_events.parquet")
    assert scored.count() == propensity.impressions(events).count()


@pytest.mark.parametrize("job,query", [
    (identity.device_identity_graph, identity_sql.IDENTITY_GRAPH_SQL),
    (identity.users_by_province, identity_sql.USERS_BY_PROVINCE_SQL),
    (identity.users_by_app, identity_sql.USERS_BY_APP_SQL),
], ids=["graph", "by_province", "by_app"])
def test_identity_matches_sql(spark, job, query):
    folder = sf_dir("sf0.1")
    assert_same(job(spark, folder), duck(folder), query)


def test_identity_graph_with_a_hub_on_a_third_of_rows(spark):
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    rows = []
    # Made-up device rows: a third share one mac, the rest form small separate devices.
    for i in range(3000):
        row = dict.fromkeys(names)
        row.update(sessionid=f"s{i}", imei=f"imei{i % 700}", idfa=f"idfa{i % 1100}")
        if i % 3 == 0:
            row["mac"] = "02:00:00:00:00:00"
        rows.append(tuple(row[n] for n in names))
    events = spark.createDataFrame(rows, AD_LOG_SCHEMA)
    got = dict(identity.identity_graph(events).collect())
    want = _union_find([[v for v in (r[names.index(c)] for c in IDENTITY_COLUMNS) if v] for r in rows])
    assert got == want
    assert len(set(got.values())) == len(set(want.values()))


def test_users_are_searched_by_number(spark, monkeypatch):
    """Only groups of identifiers that share one are linked, and by number: long identifiers needn't move again and again."""
    seen = []
    search = identity.component_edges
    monkeypatch.setattr(identity, "component_edges", lambda edges: (seen.append(edges), search(edges))[1])
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    rows = [{"imei": "b", "mac": "c"}, {"imei": "b", "mac": "c"}, {"imei": "c", "mac": "a"}, {"imei": "z", "mac": "y"}]  # made-up devices
    events = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], AD_LOG_SCHEMA)
    assert dict(identity.identity_graph(events).collect()) == {"a": "a", "b": "a", "c": "a", "y": "y", "z": "y"}
    assert seen[0].dtypes == [("a", "bigint"), ("b", "bigint")] and seen[0].count() == 1
