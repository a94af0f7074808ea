"""Grouped metric reports: the nine metrics per key, in one aggregation.

Every report is ``groupBy(keys).agg(nine metrics)``: a pruned scan of the
metric inputs and keys, partial aggregation before the shuffle (which absorbs
hot keys), then the final aggregation. No filter runs before it, so a group
whose metrics are all zero is still returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.metrics import METRIC_COLUMNS, scored_aggregates, scored_columns


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def by_requests(report: DataFrame, keys: list[str]) -> DataFrame:
    """Sort a report by original requests, descending, then keys ascending with NULL first."""
    return report.orderBy(F.desc("original_requests"), *[F.asc_nulls_first(k) for k in keys])


def metric_report(
    events: DataFrame,
    *keys: Column | str,
    ordered: bool = True,
    on_undefined: str = "error",
) -> DataFrame:
    """Nine metrics per distinct key; keys may be column names or aliased expressions."""
    cols = [_col(k) for k in keys]
    scored = events.select(*cols, *scored_columns(on_undefined))
    names = scored.columns[: len(cols)]
    report = scored.groupBy(*names).agg(*scored_aggregates())
    if ordered:
        report = by_requests(report, names)
    return report


def metric_totals(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """One row: the nine metrics over all rows."""
    return events.select(*scored_columns(on_undefined)).agg(*scored_aggregates())


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a sorted report."""
    return report.limit(n)


def rollup_report(events: DataFrame, keys: list[str], on_undefined: str = "error") -> DataFrame:
    """Metrics at every rollup level of ``keys``, with ``level`` counting rolled-up keys.

    Level 0 has all keys, level 1 drops the last key, and so on up to the grand
    total. ``grouping`` tells a rolled-up NULL from a NULL key value, so real
    NULL keys stay their own groups.
    """
    level = sum((F.grouping(k) for k in keys), F.lit(0)).cast("int")
    return (
        events.select(*keys, *scored_columns(on_undefined))
        .rollup(*keys)
        .agg(level.alias("level"), *scored_aggregates())
        .select("level", *keys, *METRIC_COLUMNS)
    )
