"""Invariants across reports: totals agree, funnels narrow, results ignore partitioning."""

from pyspark.sql import functions as F

from bidlens.functions.metrics import METRIC_COLUMNS
from bidlens.plans import reports
from bidlens.sources.app_dict import resolve_app_dict
from bidlens.sources.tables import read_events
from tests.compare import rows_of
from tests.conftest import sf_dir


def _sums(report):
    return tuple(round(v, 6) for v in report.agg(*[F.sum(c) for c in METRIC_COLUMNS]).first())


def test_funnels_narrow(spark):
    report = reports.location_report(read_events(spark, sf_dir("sf0.01"))).collect()
    for r in report:
        assert r.original_requests >= r.effective_requests >= r.ad_requests
        assert r.impressions >= r.clicks and r.bids >= r.wins


def test_column_report_on_device_type_equals_device_report(spark):
    events = read_events(spark, sf_dir("sf0.01"))
    by_column = reports.column_report(events, "devicetype", label_column="device_label")
    assert rows_of(by_column) == rows_of(reports.device_report(events))


def test_results_ignore_partitioning(spark):
    events = read_events(spark, sf_dir("sf0.01"))
    one = rows_of(reports.location_report(events.coalesce(1)))
    many = rows_of(reports.location_report(events.repartition(13, "sessionid")))
    assert one == many


def test_bid_only_on_odd_rows_counts_undefined_bids_as_lost(spark):
    events = read_events(spark, sf_dir("odd"))
    strict = reports.location_report(events, on_undefined="bid_only")
    totals = strict.agg(F.sum("bids"), F.sum("wins")).first()
    undefined = events.where(
        (F.coalesce("iseffective", F.lit(0)) == 1) & (F.coalesce("isbilling", F.lit(0)) == 1)
        & (F.coalesce("isbid", F.lit(0)) == 1)
        & (~F.coalesce("iswin", F.lit(0)).isin(0, 1)
           | ((F.coalesce("iswin", F.lit(0)) == 1) & (F.coalesce("adorderid", F.lit(0)) != 1)))
    ).count()
    assert undefined > 0
    assert totals[0] - totals[1] >= undefined
