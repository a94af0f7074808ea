"""Both ways of removing repeated rows agree with each other and with SQL."""

import math

import pytest
from pyspark.sql import functions as F

from bidlens.operators.dedup import distinct_rows, drop_exact_repeats
from bidlens.plans.reports import location_report, report_location_deduped
from bidlens.plans.reports_sql import LOCATION_DEDUPED_REPORT_SQL
from bidlens.sources.tables import read_events
from tests.compare import assert_same, duck, rows_of
from tests.conftest import sf_dir


def test_built_rows(spark):
    nan = math.nan
    rows = [
        ("a", None, 1.0), ("a", None, 1.0), ("a", "", 1.0), ("a", None, nan), ("a", None, nan),
        ("a", None, -0.0), ("a", None, 0.0), (None, None, None), (None, None, None), ("b,c", "d", 2.0),
        ("b", "c,d", 2.0),
    ]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    # Which of two equal rows is kept may differ: -0.0 and 0.0 are equal.
    exact = drop_exact_repeats(df).select("x", "y", (F.col("z") + 0.0).alias("z"))
    digest = distinct_rows(df, ["x", "y", "z"]).select("x", "y", (F.col("z") + 0.0).alias("z"))
    assert sorted(map(str, rows_of(exact))) == sorted(map(str, rows_of(digest)))
    assert digest.count() == 7


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_after_dedup(spark, scale):
    folder = sf_dir(scale)
    events = read_events(spark, folder)
    keep = ["provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling", "isbid",
            "iswin", "adorderid", "winprice", "adpayment"]
    by_rows = location_report(drop_exact_repeats(events), on_undefined="bid_only")
    by_digest = location_report(distinct_rows(events, keep), on_undefined="bid_only")
    assert rows_of(by_rows) == rows_of(by_digest)
    assert distinct_rows(events, keep).count() == drop_exact_repeats(events).count()


def test_deduped_report_matches_sql(spark):
    folder = sf_dir("sf0.01")
    assert_same(report_location_deduped(spark, folder), duck(folder), LOCATION_DEDUPED_REPORT_SQL, ordered=True)
