import math

import pytest

from bidlens.plans import devices, rankings
from bidlens.plans import devices_sql, rankings_sql
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = [
    (rankings.top_media_by_spend_per_province, rankings_sql.TOP_MEDIA_BY_SPEND_SQL, False),
    (rankings.top_cities, rankings_sql.TOP_CITIES_SQL, True),
    (rankings.top_advertisers, rankings_sql.TOP_ADVERTISERS_SQL, True),
    (rankings.price_stats_by_channel, rankings_sql.PRICE_STATS_SQL, False),
    (rankings.session_funnel, rankings_sql.SESSION_FUNNEL_SQL, False),
    (devices.distinct_devices_by_province, devices_sql.DEVICES_BY_PROVINCE_SQL, False),
    (devices.distinct_devices_by_app, devices_sql.DEVICES_BY_APP_SQL, False),
    (devices.distinct_devices_by_day, devices_sql.DEVICES_BY_DAY_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, query, ordered):
    folder = sf_dir("sf0.01")
    assert_same(job(spark, folder), duck(folder), query, ordered=ordered)


def test_approx_devices_within_ten_percent(spark):
    folder = sf_dir("sf0.1")
    got = {r[0]: r[1] for r in devices.approx_distinct_devices_by_province(spark, folder).collect()}
    exact = dict(duck(folder).execute(devices_sql.DEVICES_BY_PROVINCE_SQL).fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.1 * n, (k, got[k], n)


def test_approx_ips_within_ten_percent(spark):
    folder = sf_dir("sf0.1")
    got = {r[0]: r[1] for r in devices.approx_distinct_ips_by_isp(spark, folder).collect()}
    exact = dict(duck(folder).execute(devices_sql.IPS_BY_ISP_SQL).fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.1 * n, (k, got[k], n)


def test_winprice_quantiles_rank_bounds(spark):
    folder = sf_dir("sf0.1")
    got = devices.approx_winprice_quantiles_by_channel(spark, folder).collect()
    con = duck(folder)
    prices = {}
    for ch, p in con.execute(
        "SELECT coalesce(adplatformproviderid, 0), coalesce(winprice, 0.0) FROM ad_events "
        "WHERE coalesce(iseffective,0)=1 AND coalesce(isbilling,0)=1 AND coalesce(isbid,0)=1 "
        "AND coalesce(iswin,0)=1 AND coalesce(adorderid,0)=1"
    ).fetchall():
        prices.setdefault(ch, []).append(p)
    assert {r["adplatformproviderid"] for r in got} == set(prices)
    for r in got:
        ps = prices[r["adplatformproviderid"]]
        n = len(ps)
        assert r["wins"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert v in ps
            assert sum(p <= v for p in ps) >= (q - 0.01) * n - 1
            assert sum(p >= v for p in ps) >= (1 - q - 0.01) * n - 1


def test_top_apps_heavy_hitters(spark):
    folder = sf_dir("sf0.1")
    got = {r[0]: r[1] for r in devices.approx_top_apps_by_requests(spark, folder).collect()}
    rows = duck(folder).execute(devices_sql.APP_REQUESTS_SQL).fetchall()
    total = rows[0][2]
    for app, n, _ in rows:
        if n >= 0.01 * total:
            assert app in got
        if app in got:
            assert n >= 0.005 * total
            assert abs(got[app] - n) <= 0.005 * total
    assert not math.isnan(total)
