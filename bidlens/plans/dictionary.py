"""App dictionary jobs: resolving it, filling app names, coverage and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import lookup
from bidlens.session import run_folder
from bidlens.sinks.batches import append_batch, newest, read_batches
from bidlens.sinks.files import write_parquet
from bidlens.sources.app_dict import parse_app_dict, resolve_app_dict
from bidlens.sources.tables import read_app_dict_lines, read_events

APP_TABLE_SCHEMA = "appid string, appname string, batch int, line_no bigint"
_SOURCES = ["own", "dictionary", "fallback"]


def filled_names(events: DataFrame, dictionary: DataFrame,
                 broadcast_limit: int | None = lookup.DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Every event's session, app id, stored name and resolved name; the row count is kept."""
    named = lookup.with_resolved_names(events.select("sessionid", "appid", "appname"), dictionary,
                                       "resolved_appname", broadcast_limit)
    return named.select("sessionid", "appid", "appname", "resolved_appname")


def name_coverage(events: DataFrame, dictionary: DataFrame,
                  broadcast_limit: int | None = lookup.DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Rows whose name is their own, from the dictionary, or the fallback; all three always present."""
    joined = lookup.join_dictionary(events.select("appid", "appname"),
                                    lookup.prepare_dictionary(dictionary, broadcast_limit))
    source = lookup.name_source()
    totals = joined.agg(*[F.count_if(source == s).alias(s) for s in _SOURCES])
    entries = F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("rows")) for s in _SOURCES])
    return totals.select(F.inline(entries))


def apply_dictionary_lines(entries: DataFrame, path: str) -> None:
    """Append parsed dictionary lines to the app table at ``path``."""
    append_batch(entries.select("appid", "appname", "batch", "line_no"), path)


def read_app_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per app id: that of its highest line number, whenever it was applied."""
    return newest(read_batches(spark, path, APP_TABLE_SCHEMA), ["appid"], "line_no")


# --- jobs ---------------------------------------------------------------------------


def app_dict_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """One name per app id, the last dictionary line winning."""
    return resolve_app_dict(read_app_dict_lines(spark, folder))


def fill_app_names(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the event table with resolved names as a new table; returns each event's names."""
    out = target or run_folder(spark, "filled_app_names")
    dictionary = resolve_app_dict(read_app_dict_lines(spark, folder))
    write_parquet(lookup.with_resolved_names(read_events(spark, folder), dictionary, "resolved_appname"), out)
    return spark.read.parquet(out).select("sessionid", "appid", "appname", "resolved_appname")


def app_name_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows by where their app name comes from: own, dictionary or fallback."""
    dictionary = resolve_app_dict(read_app_dict_lines(spark, folder))
    return name_coverage(read_events(spark, folder), dictionary)


def app_dict_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply all dictionary deliveries to a keyed app table; returns it. Applying them again changes nothing."""
    path = target or run_folder(spark, "app_table")
    apply_dictionary_lines(parse_app_dict(read_app_dict_lines(spark, folder), carry=["batch"]), path)
    return read_app_table(spark, path).select("appid", "appname", "batch")
