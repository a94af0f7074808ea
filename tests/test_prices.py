"""Prices: the chance of winning and the market before each bid, against SQL, plain loops and hot groups."""

import math
import random
from collections import defaultdict

import pytest
from bidlens.operators.ordered import Ordered
from bidlens.plans import prices, prices_sql
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import sf_dir

BIDS = "sessionid string, adplatformproviderid int, adspacetype int, bidprice double, winprice double, iswin int, adorderid int, iseffective int, isbilling int, isbid int, requestdate string"


@pytest.fixture(autouse=True)
def small_slices(spark):
    """Keep small test groups spread over slices, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def bids(spark, rows):
    """Made-up bids: channel, slot type, bid price, win price or None, second of the day or None."""
    out = []
    for i, (channel, slot, bid, win, second) in enumerate(rows):
        at = "" if second is None else f"2026-12-01 {second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"
        out.append((str(i), channel, slot, bid, win, int(win is not None), 1, 1, 1, 1, at))
    return spark.createDataFrame(out, BIDS).repartition(4)


@pytest.mark.parametrize("job,sql", [
    (prices.win_price_distribution, prices_sql.WIN_CHANCES_SQL),
    (prices.price_before_bid, prices_sql.PRICES_BEFORE_BIDS_SQL),
])
def test_matches_sql(spark, job, sql):
    assert_same(job(spark, sf_dir("sf0.01")), duck(sf_dir("sf0.01")), sql)


def test_win_chances_against_a_loop(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, None]), 0, round(rng.uniform(1, 9), 1), rng.choice([None, round(rng.uniform(1, 9), 1)]), 0) for _ in range(400)]
    rows += [(7, 0, 5.0, p, 0) for p in (1.0, 2.0, 2.0, 4.0)] + [(8, 0, 5.0, None, 0), (1, 0, math.inf, None, 0), (1, 0, 1.0, math.nan, 0)]
    found = {(r.adplatformproviderid, r.price): r for r in prices.win_chances(bids(spark, rows)).collect()}
    prices_of = defaultdict(list)
    for channel, _, bid, win, _ in rows:
        if math.isfinite(bid if win is None else win):
            prices_of[channel or 0].append((bid if win is None else win, win is not None))
    wanted = 0
    for channel, seen in prices_of.items():
        left = 1.0
        for p in sorted({p for p, won in seen if won}):
            at_risk, wins = sum(q >= p for q, _ in seen), sum(q == p and won for q, won in seen)
            left *= 1 - wins / at_risk
            r, wanted = found[channel, p], wanted + 1
            assert (r.wins, r.at_risk) == (wins, at_risk) and r.win_probability == pytest.approx(1 - left, abs=1e-12)
    assert len(found) == wanted
    assert [found[7, p].win_probability for p in (1.0, 2.0, 4.0)] == pytest.approx([0.25, 0.75, 1])


def test_last_price_with_one_hot_slot_type(spark):
    rng = random.Random(2)
    rows = [(1, rng.choice([3, 3, 3, None, 0]), 1.0, rng.choice([None, None, float(i)]), rng.choice([None, rng.randrange(20_000)])) for i in range(600)]
    found = {int(r.sessionid): r for r in prices.prices_before_bids(bids(spark, rows)).collect()}
    for i, (_, slot, _, _, at) in enumerate(rows):
        earlier = [(t, w) for _, s, _, w, t in rows if w is not None and None not in (t, at) and (s or 0) == (slot or 0) and 0 < at - t <= 3600]
        got = found[i]
        assert (got.last_winprice, got.adspacetype) == (max(earlier)[1] if earlier else None, slot)
        assert (got.last_win_time is None) == (not earlier) and (got.bid_time is None) == (at is None)


def test_a_hot_group_spans_many_slices(spark):
    rows = spark.range(5_000).select((F.col("id") % 50 == 0).cast("int").alias("g"), "id")
    ordered = Ordered(rows, ["g"], ["id"])
    assert ordered._rows.where("g = 0").select("_slice").distinct().count() > 4
    marked = F.when(F.col("id") % 1_000 == 1, F.col("id"))
    found = ordered.with_last_before("last", marked).with_first_after("next", marked).with_sum_before("sum", F.lit(1)).rows.collect()
    assert len(found) == 5_000
    for r in found:
        marks = [i for i in range(1, 5_000, 1_000) if r.g == 0]
        assert r["last"] == max((i for i in marks if i < r.id), default=None)
        assert r["next"] == min((i for i in marks if i > r.id), default=None)
        assert r["sum"] == (r.id // 50 if r.g else r.id - (r.id + 49) // 50)


def test_later_rows_are_walked_once(spark):
    """A frame that ends with the group is walked anew for each row, which takes the square of a slice's rows."""
    rows = spark.createDataFrame([(1, i) for i in range(9)], "g int, id int")
    found = Ordered(rows, ["g"], ["id"]).with_first_after("after", F.col("id")).rows
    assert [r.after for r in found.orderBy("id").collect()] == [*range(1, 9), None]
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
