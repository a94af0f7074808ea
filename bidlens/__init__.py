"""Spark-native analytics for demand-side ad platform logs.

Raw 85-field log lines become a typed event table; reports sum nine request,
impression, click, bid, win, spend and cost metrics by location, carrier,
network, device, operating system, channel, app or any column; region counts
and reports are exported to JDBC tables, JSON and Parquet; streams keep the
reports current as files arrive.

The most used pieces are importable from here; every job lives in
:mod:`bidlens.plans` and :mod:`bidlens.streaming`.
"""

from bidlens.functions.metrics import METRIC_COLUMNS, metric_aggregates, row_metrics
from bidlens.operators.report import metric_report, metric_totals, preview, rollup_report
from bidlens.schema import AD_LOG_SCHEMA
from bidlens.sources.app_dict import resolve_app_dict
from bidlens.sources.tables import read_app_dict_lines, read_events, read_lines

__all__ = [
    "AD_LOG_SCHEMA",
    "METRIC_COLUMNS",
    "metric_aggregates",
    "metric_report",
    "metric_totals",
    "preview",
    "read_app_dict_lines",
    "read_events",
    "read_lines",
    "resolve_app_dict",
    "rollup_report",
    "row_metrics",
]
