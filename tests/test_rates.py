"""Rates against DuckDB, and reach against its own totals."""

import pytest
from bidlens.plans import rates, rates_sql
from bidlens.schema import AD_LOG_SCHEMA
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import sf_dir


@pytest.mark.parametrize("job, sql", [
    (rates.report_win_rate_by_channel, rates_sql.WIN_RATE_SQL),
    (rates.report_ctr_by_app, rates_sql.CLICK_RATE_SQL),
    (rates.match_clicks_to_impressions, rates_sql.CLICKS_WITH_IMPRESSIONS_SQL),
])
def test_against_sql(spark, job, sql):
    assert_same(job(spark, sf_dir("sf0.01")), duck(sf_dir("sf0.01")), sql)


def test_reach_adds_up_to_the_impressions(spark):
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    # Made-up devices: a and b are one user through the second row.
    shown = [("a", None, 1), ("a", "b", 1), (None, "b", 2), ("c", "", None), (None, "", 1), ("c", None, 1)]
    rows = [{"imei": i, "mac": m, "advertisersid": a, "iseffective": 1, "requestmode": 2} for i, m, a in shown]
    events = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], AD_LOG_SCHEMA)
    found = sorted(tuple(r) for r in rates.reach_frequency(events).collect())
    assert found == [(0, 1, 1), (1, 1, 1), (1, 2, 1), (2, 1, 1)]
    assert rates.reach_frequency(events).agg(F.sum(F.col("frequency") * F.col("users"))).first()[0] == 5
