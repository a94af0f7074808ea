"""Hand-derived cases for line splitting, record shape and number coercion."""

import datetime
import math
import pathlib

import pytest
from pyspark.sql import functions as F
from bidlens.functions.text import field_count
from bidlens.plans.ingest import coercion_audit, ingest_log, rejected_lines

INT_CASES = [
    ("12", 12), ("+7", 7), ("-3", -3), ("007", 7), (" 12", 0), ("1.5", 0), ("1e3", 0),
    ("1.5d", 0), ("2147483648", 0), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("", 0), ("abc", 0), ("NaN", 0), ("１２", 12), ("+", 0), ("12\n", 0), (None, 0),
]
DOUBLE_CASES = [
    ("12", 12.0), ("+7", 7.0), ("-3", -3.0), ("007", 7.0), (" 12", 12.0), ("1.5", 1.5),
    ("1e3", 1000.0), ("1.5d", 1.5), ("2F", 2.0), ("2147483648", 2147483648.0), ("", 0.0),
    ("abc", 0.0), ("NaN", math.nan), ("-Infinity", -math.inf), ("+Infinity", math.inf),
    ("nan", 0.0), ("inf", 0.0), ("1.", 1.0), (".5", 0.5), (".", 0.0), ("0x1p3", 8.0),
    ("0x1.8p1", 3.0), ("\t2.5\n", 2.5), ("１２", 0.0), ("1e", 0.0), (None, 0.0),
]


def _line(fields):
    return ",".join(fields)


def _numbered():
    # Each field holds its own index, so a shifted column shows up.
    return [str(i) for i in range(85)]


@pytest.mark.parametrize("value,count", [
    ("", 1), ("a", 1), ("a,b", 2), (",,,,", 4), ("a,b,,", 4), ("," * 84, 84), ("," * 85, 85),
])
def test_field_count(spark, value, count):
    assert spark.createDataFrame([(value,)], "value string").select(field_count("value")).first()[0] == count


def test_ingest_text_round_trip(spark, scratch):
    # Made-up lines for the test, two of them deliberately damaged.
    numbered = _numbered()
    damaged = list(numbered)
    damaged[35] = "x"      # processnode becomes 0
    damaged[41] = ""       # winprice becomes 0.0
    text = [_line(numbered), _line(damaged), _line(numbered[:84]), _line(numbered + ["86", "87"])]
    src = f"{scratch}/text"
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(src)
    table = ingest_log(spark, src, f"{scratch}/parquet")
    rows = sorted(table.collect(), key=lambda r: (r.processnode, r.winprice))
    assert len(rows) == 3
    assert rows[0].processnode == 0 and rows[0].winprice == 0.0
    assert rows[1].processnode == 35 and rows[1].winprice == 41.0
    assert rows[1].asDict() == rows[2].asDict()


def test_rejected_lines_and_audit(spark):
    # Made-up lines for the test, with deliberately bad fields.
    good = _numbered()
    bad_int = list(good)
    bad_int[2] = " 12"
    empty_double = list(good)
    empty_double[9] = ""
    lines = spark.createDataFrame(
        [(1, "f", _line(good)), (2, "f", _line(good[:84])), (3, "f", _line(bad_int)),
         (4, "f", _line(empty_double)), (5, "f", "")],
        "line_no long, file_name string, value string",
    )
    rejected = {(r.line_no, r.field_count) for r in rejected_lines(lines).collect()}
    assert rejected == {(2, 84), (5, 1)}
    audit = {r.column_name: (r.column_type, r.empty_values, r.bad_values) for r in coercion_audit(lines).collect()}
    assert len(audit) == 37
    assert audit["adorderid"] == ("int", 0, 1)
    assert audit["adprice"] == ("double", 1, 0)
    assert audit["requestmode"] == ("int", 0, 0)


def test_ingest_by_day_partitions(spark, scratch):
    numbered = _numbered()
    dated = list(numbered)
    dated[11] = "2026-12-02 10:00:00"
    text = [_line(numbered), _line(dated), _line(dated)]
    src = f"{scratch}/text"
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(src)
    table = ingest_log(spark, src, f"{scratch}/parquet", by_day=True)
    days = {r.event_day: r.n for r in table.groupBy("event_day").agg(F.count("*").alias("n")).collect()}
    assert days == {None: 1, datetime.date(2026, 12, 2): 2}
    assert sorted(p.name for p in (pathlib.Path(scratch) / "parquet").iterdir() if p.is_dir()) == [
        "event_day=2026-12-02", "event_day=__HIVE_DEFAULT_PARTITION__"
    ]
