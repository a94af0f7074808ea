"""Dense places against comparing all pairs of sightings."""

import numpy as np
import pytest
from bidlens.plans.places import dense_places, find_dense_places

from tests.conftest import sf_dir

IDS = ["imei", "mac", "idfa", "openudid", "androidid"]


def all_pairs(sightings, km=5.0, devices=5):
    """Places of distinct ``(device, lon, lat)``, with every distance computed."""
    rows = sorted(set(sightings))
    names, lon, lat = np.array([r[0] for r in rows]), np.radians([r[1] for r in rows]), np.radians([r[2] for r in rows])
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1))) <= km
    dense = {i for i in range(len(rows)) if len(set(names[near[i]])) >= devices}
    found = []
    while dense:
        group, todo = set(), [dense.pop()]
        while todo:
            at = todo.pop()
            group.add(at)
            linked = dense.intersection(np.flatnonzero(near[at]).tolist())
            dense -= linked
            todo += linked
        at = [rows[i] for i in group]
        lons, lats = [r[1] for r in at], [r[2] for r in at]
        found.append((min(lons), max(lons), min(lats), max(lats), len(at), len({r[0] for r in at})))
    return sorted(found)


def events_of(spark, sightings):
    rows = [(d, None, "", None, "", repr(x), repr(y)) for d, x, y in sightings]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*IDS, "long", "lat"]))


@pytest.mark.parametrize("lon, lat", [(110.0, 30.0), (180.0, 0.0), (-75.0, 64.0), (20.0, 89.9), (0.0, -90.0)])
def test_equals_comparing_all_pairs(spark, lon, lat):
    rng = np.random.default_rng(7)
    spread = 25 / 111.2
    lats = lat + rng.uniform(-spread, spread, 420)
    lats = np.where(np.abs(lats) > 90, np.sign(lats) * 180 - lats, lats)
    wide = min(spread / max(np.cos(np.radians(lat)), 1e-3), 180)
    lons = (lon + rng.uniform(-wide, wide, 420) + 180) % 360 - 180
    sightings = [(f"d{d}", round(float(x), 5), round(float(y), 5)) for d, x, y in zip(rng.integers(0, 60, 420), lons, lats)]
    # A crowd at one point, and a chain of small groups that hang together.
    sightings += [(f"c{i}", lon, lat) for i in range(30)] + sightings[:20]
    wanted = all_pairs(sightings)
    assert wanted and sorted(map(tuple, find_dense_places(events_of(spark, sightings)).collect())) == wanted


def test_rows_without_device_or_place_are_left_out(spark):
    odd = [("", 1.0, 1.0), (None, 1.0, 1.0), ("x", 181.0, 1.0), ("x", 1.0, -91.0), ("x", float("nan"), 1.0)]
    assert find_dense_places(events_of(spark, odd)).count() == 0
    four = [(f"d{i}", 1.0, 1.0) for i in range(4)]
    assert find_dense_places(events_of(spark, odd + four * 3)).count() == 0
    assert [tuple(r) for r in find_dense_places(events_of(spark, odd + four + [("e", 180.0, 0.0), ("f", 1.0, 1.0)])).collect()] == [(1.0, 1.0, 1.0, 1.0, 5, 5)]


def test_given_events(spark):
    folder = sf_dir("sf0.01")
    rows = spark.read.parquet(f"{folder}/ad_events.parquet").select(*IDS, "long", "lat").where("long <> '' and lat <> ''").collect()
    sightings = [(next((r[c] for c in IDS if r[c]), None), float(r.long), float(r.lat)) for r in rows]
    wanted = all_pairs([s for s in sightings if s[0]])
    assert sorted(map(tuple, dense_places(spark, folder).collect())) == wanted


def test_crowded_cells_are_not_compared_point_by_point(spark, monkeypatch):
    rng = np.random.default_rng(3)
    sightings = [(f"d{i % 60}", *at) for i, at in enumerate(zip(rng.uniform(110, 110.2, 2000).tolist(), rng.uniform(30, 30.2, 2000).tolist()))]
    events, stored = events_of(spark, sightings), []
    keep = type(events).checkpoint

    def counted(rows, *args, **kwargs):
        kept = keep(rows, *args, **kwargs)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(type(events), "checkpoint", counted)
    found = find_dense_places(events).collect()
    assert sorted(map(tuple, found)) == all_pairs(sightings)
    # No step keeps more rows than there are sightings, however many lie close together.
    assert stored and max(stored) <= len(sightings)
