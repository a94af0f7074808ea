"""Channel attribution and province blocks against plain versions over small made-up logs."""

import ipaddress
import random
from collections import Counter, defaultdict

import pytest
from bidlens.plans import addresses, attribution
from bidlens.schema import AD_LOG_SCHEMA

from tests.conftest import sf_dir


@pytest.fixture(autouse=True)
def small_slices(spark):
    """Keep small test groups spread over slices, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def events(spark, rows):
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], AD_LOG_SCHEMA).repartition(5)


def reach_without(paths, removed=None):
    """The chance of a click, by following the chain's probabilities until nothing is left on the way."""
    steps = defaultdict(Counter)
    for path in paths:
        for a, b in zip(path, path[1:]):
            steps[a][b] += 1
    here, reached = {"start": 1.0}, 0.0
    for _ in range(3_000):
        there = defaultdict(float)
        for place, chance in here.items():
            for target, n in steps[place].items():
                there[target] += chance * n / sum(steps[place].values())
        reached += there.pop("click", 0)
        there.pop("none", 0), there.pop(removed, 0)
        here = there
    return reached


def test_attribution_against_following_the_chain(spark):
    rng = random.Random(1)
    rows, paths = [], []
    for user in range(60):
        seen = sorted((rng.randrange(80), rng.choice([1, 2, 2, 3, 5]), rng.random() < 0.2) for _ in range(rng.randrange(1, 12) if user else 300))
        path = ["start"]
        for second, channel, clicked in seen:
            rows.append({"imei": f"u{user}", "requestdate": f"2026-12-01 00:{second // 60:02}:{second % 60:02}",
                         "adplatformproviderid": channel, "iseffective": 1, "requestmode": 3 if clicked else 2})
            path.append(channel)
            if clicked:
                paths.append([*path, "click"])
                path = ["start"]
        if len(path) > 1:
            paths.append([*path, "none"])
    rows += [{"imei": "x", "requestdate": "", "adplatformproviderid": 9, "iseffective": 1, "requestmode": 3}, {"requestdate": "2026-12-01 00:00:00", "iseffective": 1, "requestmode": 2}]
    found = {r.adplatformproviderid: r for r in attribution.channel_attribution(events(spark, rows)).collect()}
    assert set(found) == {1, 2, 3, 5}
    whole, clicks = reach_without(paths), Counter(p[-2] for p in paths if p[-1] == "click")
    for channel, r in found.items():
        assert r.removal_effect == pytest.approx(1 - reach_without(paths, channel) / whole, abs=1e-6)
        assert r.clicks == clicks[channel]
    assert sum(r.attributed_clicks for r in found.values()) == pytest.approx(sum(clicks.values()))


def test_attribution_without_clicks(spark):
    rows = [{"imei": "a", "requestdate": "2026-12-01 00:00:00", "iseffective": 1, "requestmode": 2}]
    assert [tuple(r) for r in attribution.channel_attribution(events(spark, rows)).collect()] == [(0, 0, 0.0, 0.0)]
    assert attribution.channel_attribution(events(spark, [])).count() == 0


def largest_blocks(rows):
    """For each placed address, every block that holds it from /0 on, until one names a single province."""
    placed = defaultdict(set)
    for ip, province in rows:
        if ip and province not in (None, "", "未知"):
            placed[int(ipaddress.ip_address(ip))].add(province)
    blocks = defaultdict(set)
    for address in placed:
        for bits in range(33):
            inside = [a for a in placed if a >> (32 - bits) == address >> (32 - bits)]
            names = set().union(*(placed[a] for a in inside))
            if len(names) == 1:
                block = ipaddress.ip_network((address >> (32 - bits) << (32 - bits), bits))
                blocks[block] = (names.pop(), len(inside))
                break
    return {
        (str(block), name, n, sum(1 for ip, p in rows if ip and p in (None, "", "未知") and ipaddress.ip_address(ip) in block))
        for block, (name, n) in blocks.items()
    }


@pytest.mark.parametrize("provinces", [["A", "B", "未知", None, ""], ["A", ""], [None]])
def test_blocks_against_trying_every_prefix(spark, scratch, provinces):
    rng = random.Random(3)
    near = [f"10.{rng.randrange(2)}.{rng.randrange(4)}.{rng.randrange(256)}" for _ in range(60)] + ["0.0.0.0", "255.255.255.255"]
    rows = [(ip, rng.choice(provinces)) for ip in near for _ in range(rng.randrange(1, 3))]
    bad = [("10.0.0", "A"), ("10.0.0.256", "A"), ("01.2.3.4", "B"), ("1.2.3.4.5", "A"), ("1.2.3.4.", "A"), ("", "B"), (None, "A"), ("1.2.3.4\n", "A")]
    df = events(spark, [{"ip": ip, "provincename": p} for ip, p in rows + bad])
    found = addresses.fill_provinces(df, f"{scratch}/filled")
    block = addresses.dotted(found["first"]).alias("block")
    wanted = largest_blocks(rows)
    assert {(f"{r.block}/{r.bits}", r.provincename, r.addresses, r.filled_rows) for r in found.select(block, "*").collect()} == wanted
    filled = spark.read.parquet(f"{scratch}/filled")
    assert filled.count() == df.count()
    unplaced = df.where(~addresses.is_placed()).count() - filled.where(~addresses.is_placed()).count()
    assert unplaced == sum(n for *_, n in wanted)


def test_neighbours_are_found_once(spark):
    """Looking further reads the nearest neighbours as stored, so only its own two windows are left in the plan."""
    blocks = addresses.province_blocks(events(spark, [{"ip": f"1.1.1.{i}", "provincename": "AB"[i % 2]} for i in range(9)]))
    assert blocks._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 2
    assert blocks.count() == 9


def test_only_rows_without_a_province_are_looked_up(spark):
    rows = [("1.1.1.1", "A"), ("1.1.1.1", None), ("1.1.1.1", None), ("1.1.1.1", "未知"), ("9.9.9.9", ""), (None, None), (None, "B"), ("x", None), ("", "")]
    known = spark.createDataFrame([("1.1.1.1", "C")], "ip string, provincename string")
    df = events(spark, [{"ip": ip, "provincename": p} for ip, p in rows])
    filled = addresses.with_provinces(df, known)
    assert filled.columns == df.columns
    wanted = [("1.1.1.1", "C") if ip == "1.1.1.1" and p != "A" else (ip, p) for ip, p in rows]
    assert Counter(map(tuple, filled.select("ip", "provincename").collect())) == Counter(wanted)
    union = filled._jdf.queryExecution().optimizedPlan()
    assert union.nodeName() == "Union"
    assert ["Join" in union.children().apply(i).toString() for i in range(2)] == [False, True]


def test_given_tables(spark):
    found = attribution.attribution_by_channel(spark, sf_dir("sf0.01")).collect()
    assert sum(r.attributed_clicks for r in found) == pytest.approx(sum(r.clicks for r in found)) and len(found) > 1
    blocks = [ipaddress.ip_network(r.block) for r in addresses.ip_prefix_regions(spark, sf_dir("sf0.01")).collect()]
    blocks.sort()
    assert blocks and not any(a.overlaps(b) for a, b in zip(blocks, blocks[1:]))
