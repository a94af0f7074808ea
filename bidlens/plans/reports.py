"""The metric reports: nine metrics per location, carrier, network, device,
operating system, channel, app and more.

Each ``*_report`` function maps an event DataFrame to its report; each job
function of ``(spark, folder)`` reads the tables from a table folder (see
:mod:`bidlens.sources.tables`) and returns the report. Sorted reports are
ordered by original requests descending, then key ascending with NULL first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import labels
from bidlens.functions.metrics import METRIC_COLUMNS, METRIC_INPUTS, num, row_metrics
from bidlens.functions.time import event_date, event_day, event_hour
from bidlens.operators import lookup
from bidlens.operators.dedup import distinct_rows
from bidlens.operators.report import metric_report, metric_totals, preview, rollup_report
from bidlens.sources.app_dict import resolve_app_dict
from bidlens.sources.tables import read_app_dict_lines, read_events

# --- reports over an event DataFrame -------------------------------------------------


def location_report(events: DataFrame, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per province and city."""
    return metric_report(events, "provincename", "cityname", ordered=ordered, on_undefined=on_undefined)


def isp_report(events: DataFrame, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per carrier label (unknown folded into other)."""
    return metric_report(events, labels.isp_label().alias("ispname"), ordered=ordered, on_undefined=on_undefined)


def network_report(events: DataFrame, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per raw network type name."""
    return metric_report(events, "networkmannername", ordered=ordered, on_undefined=on_undefined)


def device_report(events: DataFrame, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per device type label."""
    return metric_report(events, labels.device_label().alias("device_label"), ordered=ordered, on_undefined=on_undefined)


def os_report(events: DataFrame, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per operating system label."""
    return metric_report(events, labels.os_label().alias("os_label"), ordered=ordered, on_undefined=on_undefined)


def channel_report(events: DataFrame, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per ad platform provider, NULL read as 0."""
    return metric_report(events, num("adplatformproviderid").alias("adplatformproviderid"), ordered=ordered, on_undefined=on_undefined)


def advertiser_report(events: DataFrame, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per advertiser, NULL read as 0."""
    return metric_report(events, num("advertisersid").alias("advertisersid"), ordered=ordered, on_undefined=on_undefined)


def app_id_report(events: DataFrame, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per raw app id."""
    return metric_report(events, "appid", ordered=ordered, on_undefined=on_undefined)


def media_report(
    events: DataFrame,
    dictionary: DataFrame,
    ordered: bool = True,
    on_undefined: str = "error",
    broadcast_limit: int | None = lookup.DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Nine metrics per resolved app name; app ids that share a name merge."""
    named = lookup.with_resolved_names(events, dictionary, "_resolved", broadcast_limit)
    return metric_report(named, F.col("_resolved").alias("appname"), ordered=ordered, on_undefined=on_undefined)


def column_report(
    events: DataFrame,
    column: str,
    code_labels: dict[int, str] | None = None,
    default: str = labels.OTHER,
    label_column: str = "label",
    ordered: bool = True,
    on_undefined: str = "error",
) -> DataFrame:
    """Nine metrics per label of a caller-named integer column.

    By default the codes are labelled as device types (1 phone, 2 tablet, else
    other), whatever the column means; pass ``code_labels`` for other labels.
    """
    mapping = labels.DEVICE_LABELS if code_labels is None else code_labels
    key = labels.code_label(column, mapping, default).alias(label_column)
    return metric_report(events, key, ordered=ordered, on_undefined=on_undefined)


def raw_column_report(events: DataFrame, column: str, ordered: bool = True, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per raw value of any caller-named column, of any type."""
    return metric_report(events, column, ordered=ordered, on_undefined=on_undefined)


def location_rollup_report(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """City rows, province subtotals and a grand total, with their rollup level."""
    return rollup_report(events, ["provincename", "cityname"], on_undefined)


def location_by_day_report(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per event day (from requestdate's first ten characters), province and city."""
    return metric_report(events, event_day().alias("day"), "provincename", "cityname", ordered=False, on_undefined=on_undefined)


def hourly_report(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per UTC event day and hour; undated rows form one group."""
    return metric_report(events, event_date().alias("day"), event_hour().alias("hour"), ordered=False, on_undefined=on_undefined)


def media_by_location_report(
    events: DataFrame, dictionary: DataFrame, on_undefined: str = "error",
    broadcast_limit: int | None = lookup.DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Nine metrics per province and resolved app name."""
    named = lookup.with_resolved_names(events, dictionary, "_resolved", broadcast_limit)
    return metric_report(named, "provincename", F.col("_resolved").alias("appname"), ordered=False, on_undefined=on_undefined)


def device_os_report(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per device label and operating system label."""
    return metric_report(
        events, labels.device_label().alias("device_label"), labels.os_label().alias("os_label"),
        ordered=False, on_undefined=on_undefined,
    )


def isp_network_report(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per carrier label and raw network name."""
    return metric_report(events, labels.isp_label().alias("ispname"), "networkmannername", ordered=False, on_undefined=on_undefined)


def channel_by_day_report(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """Nine metrics per channel and event day."""
    return metric_report(
        events, num("adplatformproviderid").alias("adplatformproviderid"), event_day().alias("day"),
        ordered=False, on_undefined=on_undefined,
    )


def event_metrics(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """Each event row with its own nine metric values, repeats kept."""
    return events.select("sessionid", *row_metrics(on_undefined))


# --- jobs over a table folder -------------------------------------------------------


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_app_dict(read_app_dict_lines(spark, folder))


def report_location(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per province and city."""
    return location_report(read_events(spark, folder))


def report_isp(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per carrier, unknown folded into other."""
    return isp_report(read_events(spark, folder))


def report_isp_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the sorted carrier report."""
    return preview(isp_report(read_events(spark, folder)), 20)


def report_network(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per raw network type name."""
    return network_report(read_events(spark, folder))


def report_device(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per device type label."""
    return device_report(read_events(spark, folder))


def report_os(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per operating system label."""
    return os_report(read_events(spark, folder))


def report_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per ad platform provider (channel)."""
    return channel_report(read_events(spark, folder))


def report_media(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per app name, empty names filled from the dictionary."""
    return media_report(read_events(spark, folder), _dictionary(spark, folder))


def report_by_column(spark: SparkSession, folder: str, column: str = "adspacetype") -> DataFrame:
    """Nine metrics per device-style label of an integer column (ad slot type by default)."""
    return column_report(read_events(spark, folder), column)


def report_by_raw_column(spark: SparkSession, folder: str, column: str = "adspacetypename") -> DataFrame:
    """Nine metrics per raw value of a column (ad slot type name by default)."""
    return raw_column_report(read_events(spark, folder), column)


def report_advertiser(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per advertiser, for billing."""
    return advertiser_report(read_events(spark, folder))


def report_app_id(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per raw app id."""
    return app_id_report(read_events(spark, folder))


def deduped_location_report(events: DataFrame, on_undefined: str = "error") -> DataFrame:
    """The location report over one copy of each distinct full row.

    Repeats are found on a digest of all columns, and only the location and
    the metric inputs travel through the shuffle.
    """
    unique = distinct_rows(events, ["provincename", "cityname", *METRIC_INPUTS])
    return location_report(unique, on_undefined=on_undefined)


def report_location_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per province and city after removing exact repeated rows."""
    return deduped_location_report(read_events(spark, folder))


def report_location_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """City rows, province subtotals and a grand total."""
    return location_rollup_report(read_events(spark, folder))


def report_location_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per event day, province and city."""
    return location_by_day_report(read_events(spark, folder))


def report_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per UTC event day and hour."""
    return hourly_report(read_events(spark, folder))


def report_media_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per province and resolved app name."""
    return media_by_location_report(read_events(spark, folder), _dictionary(spark, folder))


def report_device_os(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per device label and operating system label."""
    return device_os_report(read_events(spark, folder))


def report_isp_network(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per carrier label and network type."""
    return isp_network_report(read_events(spark, folder))


def report_channel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per channel and event day."""
    return channel_by_day_report(read_events(spark, folder))


def event_metric_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's own nine metric values."""
    return event_metrics(read_events(spark, folder))


def report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand totals of the nine metrics over the whole log."""
    return metric_totals(read_events(spark, folder)).select(*METRIC_COLUMNS)
