"""The building blocks of the jobs, each runnable on its own over the tables.

Each function takes ``(spark, folder)``, runs one step of ingestion or
reporting over the whole tables and returns its output, so a step can be
inspected, timed or reused without running a whole job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import labels
from bidlens.functions.coerce import coerce_double, coerce_int
from bidlens.functions.metrics import METRIC_INPUTS, auction_flags, exposure_flags, num, price, request_flags
from bidlens.functions.text import split_fields
from bidlens.operators import lookup
from bidlens.operators.report import by_requests, metric_report, preview
from bidlens.plans.exports import REGION_COUNTS_SCHEMA, REGION_KEYS, region_counts
from bidlens.plans.reports import isp_report, location_report
from bidlens.schema import AD_LOG_FIELDS
from bidlens.session import run_folder, shared_root
from bidlens.sinks.files import read_partitioned_json, write_parquet, write_partitioned_json
from bidlens.sinks.jdbc import append_jdbc, read_jdbc
from bidlens.sources import log_text
from bidlens.sources.app_dict import MIN_FIELDS, resolve_app_dict
from bidlens.sources.tables import read_app_dict_lines, read_events, read_lines

# The SQL the region count runs over a temporary view of the log.
REGION_COUNT_VIEW_SQL = "SELECT provincename, cityname, count(*) AS ct FROM {view} GROUP BY provincename, cityname"


def _kept_fields(spark: SparkSession, folder: str) -> DataFrame:
    return log_text.with_fields(read_lines(spark, folder).select("line_no", "value")).where(log_text.kept())


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event table."""
    return read_events(spark, folder)


def split_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line split into its fields."""
    return read_lines(spark, folder).select("line_no", split_fields("value").alias("fields"))


def filter_min_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with at least 85 fields, the ones ingestion keeps."""
    return _kept_fields(spark, folder).select("line_no", "value")


def coerce_int_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 integer columns of every kept line, bad text read as 0."""
    f = F.col(log_text.FIELDS)
    cols = [coerce_int(F.get(f, i)).alias(n) for i, (n, k) in enumerate(AD_LOG_FIELDS) if k == "int"]
    return _kept_fields(spark, folder).select("line_no", *cols)


def coerce_double_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 double columns of every kept line, bad text read as 0.0."""
    f = F.col(log_text.FIELDS)
    cols = [coerce_double(F.get(f, i)).alias(n) for i, (n, k) in enumerate(AD_LOG_FIELDS) if k == "double"]
    return _kept_fields(spark, folder).select("line_no", *cols)


def bind_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept line as a typed 85-column record, with its line number."""
    return log_text.parse_log(read_lines(spark, folder), carry=["line_no"])


def project_metric_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's location key and nine metric inputs, NULL numbers read as 0."""
    ints = [num(c).alias(c) for c in METRIC_INPUTS if c not in ("winprice", "adpayment")]
    return read_events(spark, folder).select(
        "provincename", "cityname", *ints, price("winprice").alias("winprice"), price("adpayment").alias("adpayment")
    )


def _flags(spark: SparkSession, folder: str, flags: dict) -> DataFrame:
    return read_events(spark, folder).select(
        "sessionid", *[F.when(c, 1).otherwise(0).alias(n) for n, c in flags.items()]
    )


def metric_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's original, effective and ad request flags."""
    return _flags(spark, folder, request_flags())


def metric_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's impression and click flags."""
    return _flags(spark, folder, exposure_flags())


def metric_auction(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's bid and win flags, spend and cost; fails on an undefined auction."""
    flags = auction_flags()
    win = flags["wins"]
    return read_events(spark, folder).select(
        "sessionid",
        *[F.when(c, 1).otherwise(0).alias(n) for n, c in flags.items()],
        F.when(win, price("winprice") / 1000).otherwise(F.lit(0.0)).alias("ad_spend"),
        F.when(win, price("adpayment") / 1000).otherwise(F.lit(0.0)).alias("ad_cost"),
    )


def label_isp(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's carrier name and label."""
    return read_events(spark, folder).select("sessionid", "ispname", labels.isp_label().alias("isp_label"))


def label_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's device type code and label."""
    return read_events(spark, folder).select("sessionid", "devicetype", labels.device_label().alias("device_label"))


def label_os(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's client code and operating system label."""
    return read_events(spark, folder).select("sessionid", "client", labels.os_label().alias("os_label"))


def filter_dict_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary lines with at least five tab-separated fields."""
    lines = read_app_dict_lines(spark, folder)
    return lines.where(F.size(split_fields("value", "\t")) >= MIN_FIELDS).select("line_no", "value")


def join_app_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its resolved app name (a broadcast left lookup)."""
    dictionary = resolve_app_dict(read_app_dict_lines(spark, folder))
    events = read_events(spark, folder).select("sessionid", "appid", "appname")
    return lookup.with_resolved_names(events, dictionary)


def count_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per province and city, counted with SQL over a temporary view of the log."""
    view = f"ad_log_{uuid.uuid4().hex}"
    read_events(spark, folder).createOrReplaceTempView(view)
    return spark.sql(REGION_COUNT_VIEW_SQL.format(view=view))


def sum_metrics_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Nine metrics per province and city, unsorted."""
    return metric_report(read_events(spark, folder), "provincename", "cityname", ordered=False)


def sort_by_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The location report sorted by original requests, then keys."""
    return by_requests(location_report(read_events(spark, folder), ordered=False), ["provincename", "cityname"])


def name_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The carrier report with its ten named columns."""
    return isp_report(read_events(spark, folder))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the sorted carrier report."""
    return preview(isp_report(read_events(spark, folder)), 20)


def sink_parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ingested log to Parquet twice at one new target; the second write replaces the first.

    The target is a folder this run made, so replacing it removes only files
    this run wrote.
    """
    target = run_folder(spark, "parquet_sink")
    typed = log_text.parse_log(read_lines(spark, folder), carry=["line_no"])
    write_parquet(typed, target)
    write_parquet(typed, target, mode="overwrite")
    return spark.read.parquet(target)


def sink_json_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write region counts as JSON twice at one new target; the second write replaces the first.

    As with :func:`sink_parquet_overwrite`, this run made the target itself.
    Returns the rows read back, NULL and '' apart.
    """
    target = run_folder(spark, "json_sink")
    counts = region_counts(read_events(spark, folder)).checkpoint()
    write_partitioned_json(counts, target, REGION_KEYS)
    write_partitioned_json(counts, target, REGION_KEYS, mode="overwrite")
    return read_partitioned_json(spark, target, REGION_COUNTS_SCHEMA)


def sink_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append region counts to a fresh database table twice; returns the table, holding each row twice."""
    table = f"region_counts_{uuid.uuid4().hex[:12]}"
    shared_root(spark)
    counts = count_by_region(spark, folder).checkpoint()
    append_jdbc(counts, table)
    append_jdbc(counts, table)
    return read_jdbc(spark, table)

