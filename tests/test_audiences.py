"""Audience jobs against DuckDB, and apps with long shared sets."""

import pytest

from bidlens.plans import audiences, audiences_sql
from bidlens.schema import AD_LOG_SCHEMA
from tests.compare import assert_same, duck
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (audiences.user_tag_profiles, audiences_sql.TAG_PROFILES_SQL),
    (audiences.similar_apps_by_audience, audiences_sql.SIMILAR_APPS_SQL),
], ids=["tags", "similar_apps"])
def test_against_sql(spark, scale, job, sql):
    assert_same(job(spark, sf_dir(scale)), duck(sf_dir(scale)), sql)


def test_a_user_of_many_apps_is_paired_in_slices(spark, monkeypatch):
    monkeypatch.setattr(audiences, "_APPS_AT_A_TIME", 3)
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    # Made-up devices: one uses eight apps, another the first two of them, a third an app of its own.
    used = [("a", f"app{i}") for i in range(8)] + [("b", "app0"), ("b", "app1"), ("b", "app1"), ("c", "alone"), ("c", "")]
    rows = [{"imei": device, "appid": app} for device, app in used]
    events = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], AD_LOG_SCHEMA)
    found = {(r.appid, r.rank): (r.similar_appid, r.shared_users, r.similarity) for r in audiences.similar_apps(events, 3).collect()}
    assert len(found) == 24
    assert found["app0", 1] == ("app1", 2, 1.0)
    assert found["app0", 2] == ("app2", 1, 0.5)
    assert found["app7", 1] == ("app2", 1, 1.0)
