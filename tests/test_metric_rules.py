"""Hand-derived metric cases: one row per rule branch, with the expected nine values."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidlens.functions.metrics import METRIC_COLUMNS, row_metrics
from bidlens.operators.report import metric_totals
from bidlens.plans.reports import column_report, location_report, raw_column_report

COLUMNS = "requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double, sessionid string, provincename string, cityname string"

# Made-up event rows for the test, one per rule branch.
# (case, requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, expected nine)
CASES = [
    ("raw request", 1, 1, 0, 0, 0, 0, 0, (1, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),
    ("effective request", 1, 2, 0, 0, 0, 0, 0, (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0)),
    ("ad request", 1, 3, 0, 0, 0, 0, 0, (1, 1, 1, 0, 0, 0, 0, 0.0, 0.0)),
    ("stage 0 is deepest", 1, 0, 0, 0, 0, 0, 0, (1, 1, 1, 0, 0, 0, 0, 0.0, 0.0)),
    ("NULL stage reads 0", 1, None, 0, 0, 0, 0, 0, (1, 1, 1, 0, 0, 0, 0, 0.0, 0.0)),
    ("impression", 2, 3, 1, 0, 0, 0, 0, (0, 0, 0, 1, 0, 0, 0, 0.0, 0.0)),
    ("click is an impression", 3, 3, 1, 0, 0, 0, 0, (0, 0, 0, 1, 1, 0, 0, 0.0, 0.0)),
    ("invalid click", 3, 3, 0, 1, 1, 1, 1, (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),
    ("lost bid", 0, 0, 1, 1, 1, 0, 7, (0, 0, 0, 0, 0, 1, 0, 0.0, 0.0)),
    ("NULL result reads 0", 0, 0, 1, 1, 1, None, 1, (0, 0, 0, 0, 0, 1, 0, 0.0, 0.0)),
    ("won bid", 1, 3, 1, 1, 1, 1, 1, (1, 1, 1, 0, 0, 1, 1, 2.0, 1.5)),
    ("not billable", 0, 0, 1, 0, 1, 1, 7, (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),
    ("no bid placed", 0, 0, 1, 1, 0, 1, 1, (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),
]
UNDEFINED = [
    ("win for another order", 0, 0, 1, 1, 1, 1, 7),
    ("unknown result", 0, 0, 1, 1, 1, 2, 1),
]


def _frame(spark, rows):
    data = [(*r[1:8], 2000.0, 1500.0, r[0], "p", "c") for r in rows]
    return spark.createDataFrame(data, COLUMNS)


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_row_metrics(spark, case):
    got = _frame(spark, [case]).select(*row_metrics()).first()
    assert tuple(got) == case[-1]


def test_totals_add_up(spark):
    df = _frame(spark, CASES)
    got = metric_totals(df).first()
    want = [sum(c[-1][i] for c in CASES) for i in range(9)]
    assert list(got) == want


@pytest.mark.parametrize("case", UNDEFINED, ids=[c[0] for c in UNDEFINED])
def test_undefined_auction_fails(spark, case):
    df = _frame(spark, [(*case, None)])
    with pytest.raises(PySparkException, match="undefined auction"):
        location_report(df).collect()
    with pytest.raises(PySparkException, match="undefined auction"):
        df.select(*row_metrics()).collect()


@pytest.mark.parametrize("case", UNDEFINED, ids=[c[0] for c in UNDEFINED])
def test_undefined_auction_bid_only(spark, case):
    df = _frame(spark, [(*case, None)])
    got = df.select(*row_metrics("bid_only")).first()
    assert tuple(got) == (0, 0, 0, 0, 0, 1, 0, 0.0, 0.0)


def test_error_survives_column_pruning(spark):
    df = _frame(spark, [(*UNDEFINED[0], None)])
    with pytest.raises(PySparkException, match="undefined auction"):
        location_report(df).select("ad_spend").collect()


def test_money_is_exact_and_order_free(spark):
    won = ("won", 1, 3, 1, 1, 1, 1, 1, None)
    data = [(*won[1:8], p, p, "s", "p", "c") for p in [0.1, 0.2, 0.3] * 100]
    df = spark.createDataFrame(data, COLUMNS)
    a = location_report(df.repartition(7)).first()
    b = location_report(df.coalesce(1)).first()
    assert a["ad_spend"] == b["ad_spend"] == pytest.approx(0.06)
    assert a["ad_spend"] == 60.0 / 1000


def test_non_finite_price_propagates(spark):
    won = ("won", 1, 3, 1, 1, 1, 1, 1, None)
    data = [(*won[1:8], p, 1.0, "s", "p", "c") for p in [1.0, float("inf")]]
    got = location_report(spark.createDataFrame(data, COLUMNS)).first()
    assert got["ad_spend"] == float("inf")


def test_report_schema(spark):
    report = location_report(_frame(spark, CASES))
    assert report.columns == ["provincename", "cityname", *METRIC_COLUMNS]
    types = dict(report.dtypes)
    assert all(types[c] == "bigint" for c in METRIC_COLUMNS[:7])
    assert types["ad_spend"] == types["ad_cost"] == "double"


def test_null_keys_are_groups_and_sorted_first(spark):
    rows = [(1, 1, 0, 0, 0, 0, 0, 0.0, 0.0, "s", p, c) for p, c in
            [(None, "x"), ("", "x"), ("a", None), ("a", None), ("a", "")]]
    report = location_report(spark.createDataFrame(rows, COLUMNS)).collect()
    keys = [(r.provincename, r.cityname, r.original_requests) for r in report]
    assert keys == [("a", None, 2), (None, "x", 1), ("", "x", 1), ("a", "", 1)]


def test_money_parts_recombine_exactly(spark):
    from decimal import Decimal

    won = ("won", 1, 3, 1, 1, 1, 1, 1, None)
    prices = [-1.5, 1048576.123456, 0.000001, 9999999.999999, 2.0 ** 20 / 1e6, 3.25] * 7
    data = [(*won[1:8], p, -p, "s", "p", "c") for p in prices]
    got = location_report(spark.createDataFrame(data, COLUMNS)).first()
    exact = sum(Decimal(repr(p)) for p in prices)
    assert got["ad_spend"] == float(exact) / 1000
    assert got["ad_cost"] == -got["ad_spend"]


def test_huge_and_nan_prices_fall_back_to_double(spark):
    won = ("won", 1, 3, 1, 1, 1, 1, 1, None)
    data = [(*won[1:8], p, float("nan"), "s", "p", "c") for p in [1e12, 2.5]]
    got = location_report(spark.createDataFrame(data, COLUMNS)).first()
    assert got["ad_spend"] == (2.5 + 1e12) / 1000
    assert got["ad_cost"] != got["ad_cost"]


def test_column_report_with_custom_labels_and_raw_values(spark):
    rows = [(1, 1, 0, 0, 0, 0, 0, 0.0, 0.0, "s", "p", c) for c in ["1", "2", "2", None, "7"]]
    df = spark.createDataFrame(rows, COLUMNS).withColumn("slot", F.col("cityname").cast("int"))
    labelled = {r.label: r.original_requests for r in column_report(df, "slot", {2: "banner"}, "rest").collect()}
    assert labelled == {"banner": 2, "rest": 3}
    raw = [(r.slot, r.original_requests) for r in raw_column_report(df, "slot").collect()]
    assert raw == [(2, 2), (None, 1), (1, 1), (7, 1)]


def test_money_keeps_what_lies_beyond_six_decimals(spark):
    from bidlens.functions.metrics import money_sum
    from pyspark.sql import functions as F

    def total(*prices):
        frame = spark.createDataFrame([(p,) for p in prices], "p double")
        return frame.agg(money_sum("p", F.lit(True))).first()[0] * 1000

    assert abs(total(*[4e-7] * 1000) - 4e-4) < 1e-12
    assert total(*[0.1] * 10) == 1.0 and total(2e7, 0.25) == 2e7 + 0.25
