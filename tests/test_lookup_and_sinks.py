"""App name lookup cases, sink round trips and idempotent merges."""

import json
import os

import pytest
from pyspark.sql import functions as F
from bidlens.plans import ingest, steps
from bidlens.plans.dictionary import apply_dictionary_lines, name_coverage, read_app_table
from bidlens.plans.exports_sql import REGION_COUNTS_SQL
from bidlens.plans.upserts import add_region_counts, read_region_counts
from bidlens.sinks.files import write_parquet
from bidlens.schema import AD_LOG_SCHEMA
from bidlens.sources.app_dict import parse_app_dict, resolve_app_dict
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

# Made-up dictionary lines for the test, junk lines included.
DICT_LINES = [
    (0, 0, "0\tOld\tc\tp\ta1\ts"),
    (1, 0, "x"),
    (2, 0, "2\t\tc\tp\ta2"),
    (3, 1, "3\tNew\tc\tp\ta1\ts\tnote"),
    (4, 1, "broken\tline"),
    (5, 1, "\t\t\t\t"),
]


def _dictionary(spark):
    return spark.createDataFrame(DICT_LINES, "line_no long, batch int, value string")


def test_dictionary_last_line_wins(spark):
    got = {r.appid: r.appname for r in resolve_app_dict(_dictionary(spark)).collect()}
    # The all-tab line has four fields under the length limit, so it is ignored.
    assert got == {"a1": "New", "a2": ""}


def _places(spark):
    rows = [("a", "x"), ("a", "x"), ("a", ""), ("a", None), ("", None), (None, None), (None, ""), ("北", "南")]
    return spark.createDataFrame(rows, "provincename string, cityname string")


def test_region_upsert_is_idempotent(spark, scratch):
    path, places = f"{scratch}/regions", _places(spark)
    assert read_region_counts(spark, path).count() == 0
    for delivery, rows in [("d1", places), ("d1", places), ("none", places.limit(0)), ("d2", places.where(F.col("provincename").isNull())), ("d1", places)]:
        add_region_counts(rows, delivery, path)
    got = {(r.provincename, r.cityname): r.ct for r in read_region_counts(spark, path).collect()}
    assert got[(None, None)] == 2 and got[(None, "")] == 2 and got[("a", "x")] == 2 and got[("", None)] == 1


def test_app_table_batches(spark, scratch):
    path = f"{scratch}/apps"
    entries = parse_app_dict(_dictionary(spark), carry=["batch"])
    apply_dictionary_lines(entries.where("batch = 0"), path)
    assert {r.appid: r.appname for r in read_app_table(spark, path).collect()} == {"a1": "Old", "a2": ""}
    apply_dictionary_lines(entries.where("batch = 1"), path)
    apply_dictionary_lines(entries.where("batch = 0"), path)
    got = {r.appid: (r.appname, r.batch) for r in read_app_table(spark, path).collect()}
    assert got == {"a1": ("New", 1), "a2": ("", 0)}


def test_parquet_overwrite_replaces(spark, scratch):
    path = f"{scratch}/table"
    rows = _places(spark)
    write_parquet(rows, path)
    with pytest.raises(Exception):
        write_parquet(rows, path)
    write_parquet(rows.limit(3), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 3
    write_parquet(rows, path, mode="append")
    assert spark.read.parquet(path).count() == 3 + rows.count()


def test_name_coverage_lists_all_sources_even_at_zero(spark):
    events = spark.createDataFrame([("a1", "Own"), ("a1", ""), ("a1", None)], "appid string, appname string")
    got = dict(name_coverage(events, resolve_app_dict(_dictionary(spark))).collect())
    assert got == {"own": 1, "dictionary": 2, "fallback": 0}
    empty = events.where(F.lit(False))
    assert dict(name_coverage(empty, resolve_app_dict(_dictionary(spark))).collect()) == {
        "own": 0, "dictionary": 0, "fallback": 0,
    }


def test_second_log_of_the_same_days_adds_its_rows(spark, scratch):
    from bidlens.plans.upserts import region_counts_upsert
    from tests.conftest import sf_dir

    small, large = sf_dir("sf0.001"), sf_dir("sf0.01")
    total = sum(spark.read.parquet(f"{f}/ad_events.parquet").count() for f in (small, large))
    for folder in (small, large, small):
        counts = region_counts_upsert(spark, folder, f"{scratch}/regions")
    assert sum(r.ct for r in counts.collect()) == total


def test_refreshed_log_holds_only_the_latest_run(spark, scratch):
    # Made-up log lines: an 85-field record per session, and one that is too short.
    for run, sessions in enumerate([["a", "b", "c"], ["d"]]):
        lines = [(",".join([session, *["1"] * 84]),) for session in sessions] + [("short",)]
        spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{scratch}/log{run}")
        events = ingest.refresh_log(spark, f"{scratch}/log{run}", f"{scratch}/events")
        assert events.schema == AD_LOG_SCHEMA
        assert sorted(r.sessionid for r in events.collect()) == sessions


def test_json_sink_replaces_its_first_write(spark):
    folder = sf_dir("odd")
    assert_same(steps.sink_json_partitioned(spark, folder), duck(folder), REGION_COUNTS_SQL)
