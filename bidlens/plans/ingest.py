"""Ingestion of raw log lines: typing, quarantines, audits and arrival reports.

Raw lines (from text files, or the ``ad_lines`` table of landed lines) are
split at commas with the line length as the limit; lines with fewer than 85
fields are dropped, and numeric fields that do not parse become 0. The jobs
here turn lines into the typed event table and report on what ingestion
dropped, coerced or could not make sense of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bidlens.functions import coerce as C
from bidlens.functions.metrics import is_undefined_auction
from bidlens.functions.text import field_count
from bidlens.functions.time import event_day, event_epoch_seconds, wall_clock_date, wall_clock_micros
from bidlens.schema import AD_LOG_SCHEMA, FIELD_COUNT, FIELD_INDEX, NUMERIC_FIELDS
from bidlens.session import run_folder
from bidlens.sinks.batches import BATCH, read_batches
from bidlens.sinks.files import write_parquet
from bidlens.sources import log_text
from bidlens.sources.tables import read_lines

LATE_AFTER_SECONDS = 86_400


def field(name: str, fields: str = log_text.FIELDS):
    """Raw text of a named log field from the split fields."""
    return F.get(F.col(fields), FIELD_INDEX[name])


# --- DataFrame → DataFrame ----------------------------------------------------------


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than 85 fields, with their field count."""
    counted = lines.select("line_no", "file_name", "value", field_count("value").alias("field_count"))
    return counted.where(F.col("field_count") < FIELD_COUNT)


def coercion_audit(lines: DataFrame) -> DataFrame:
    """Per numeric column: empty fields and other fields that do not parse, over kept lines.

    Each kept line is unpivoted into one (column, type, text) row per numeric
    field, so a single small parse expression (int or double, by type) is
    evaluated inside generated code, and a grouped count with partial
    aggregation sums the 37 columns in one pass.
    """
    kept = log_text.with_fields(lines.select("value")).where(log_text.kept())
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"), field(name).alias("text"))
        for name, kind in NUMERIC_FIELDS
    ])
    text = F.col("text")
    ok = F.when(F.col("column_type") == "int", C.parses(text, "int")).otherwise(C.parses(text, "double"))
    return kept.select(F.inline(entries)).groupBy("column_name", "column_type").agg(
        F.count_if(text == "").alias("empty_values"),
        F.count_if((text != "") & ~ok).alias("bad_values"),
    )


def undefined_auction_lines(lines: DataFrame) -> DataFrame:
    """Kept lines whose bid has no defined outcome (the metric reports fail on them)."""
    auction = ["iseffective", "isbilling", "isbid", "iswin", "adorderid"]
    typed = log_text.with_fields(lines.select("line_no", "value")).where(log_text.kept()).select(
        "line_no",
        field("sessionid").alias("sessionid"),
        *[C.coerce_int(field(name)).alias(name) for name in auction],
    )
    return typed.where(is_undefined_auction()).select("line_no", "sessionid", "iswin", "adorderid")


def summary_by_file(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, kept and dropped lines, first and last arrival."""
    return (
        lines.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(field_count("value") >= FIELD_COUNT).alias("kept_lines"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select(
            "file_name", "lines", "kept_lines",
            (F.col("lines") - F.col("kept_lines")).alias("dropped_lines"),
            "first_arrived_at", "last_arrived_at",
        )
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Per UTC arrival day: kept lines, lines with an event time, and lines over a day late.

    ``arrived_at`` is a UTC wall-clock timestamp; the event time is the UTC
    ``requestdate`` (field 11) when it is a valid time.
    """
    kept = log_text.with_fields(lines.select("arrived_at", "value")).where(log_text.kept())
    event_micros = event_epoch_seconds(field("requestdate")) * 1_000_000
    delay = wall_clock_micros("arrived_at") - event_micros
    timed = kept.select(wall_clock_date("arrived_at").alias("arrival_day"), delay.alias("_delay"))
    return timed.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("kept_lines"),
        F.count("_delay").alias("dated_lines"),
        F.count_if(F.col("_delay") > LATE_AFTER_SECONDS * 1_000_000).alias("late_lines"),
        F.max(F.floor(F.col("_delay") / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )


# --- jobs ---------------------------------------------------------------------------


def ingest_log(spark: SparkSession, source: str, target: str, by_day: bool = False) -> DataFrame:
    """Text log files at ``source`` to typed Parquet at ``target``, a new folder; returns the table.

    With ``by_day``, the table is partitioned by ``event_day`` (the valid date
    of ``requestdate``, or NULL), so daily reports read only their days.
    """
    typed = log_text.parse_log(log_text.read_text_log(spark, source))
    if by_day:
        typed = typed.withColumn("event_day", event_day())
    write_parquet(typed, target, partition_by=["event_day"] if by_day else None)
    return spark.read.parquet(target)


def refresh_log(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Text log files at ``source`` to the table at ``table``, in place of what an earlier run put there.

    For scheduled reruns: each run's rows are a new partition of the table, and
    the rows returned are those of the latest run. Earlier partitions stay on disk, unread.
    """
    schema = StructType([*AD_LOG_SCHEMA.fields, StructField(BATCH, LongType())])
    last = read_batches(spark, table, schema).agg(F.max(BATCH)).first()[0]
    run = 1 if last is None else last + 1
    events = log_text.parse_log(log_text.read_text_log(spark, source))
    write_parquet(events.withColumn(BATCH, F.lit(run).cast("bigint")), table, mode="append", partition_by=[BATCH])
    return read_batches(spark, table, schema).where(F.col(BATCH) == run).drop(BATCH)


def ingest_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The landed lines table to typed Parquet, keeping ``line_no``; returns the table."""
    out = target or run_folder(spark, "ingested_events")
    write_parquet(log_text.parse_log(read_lines(spark, folder), carry=["line_no"]), out)
    return spark.read.parquet(out)


def ingest_rejected_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quarantine lines with too few fields to a Parquet table; returns the quarantine."""
    out = target or run_folder(spark, "rejected_lines")
    write_parquet(rejected_lines(read_lines(spark, folder)), out)
    return spark.read.parquet(out)


def ingest_coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and unparseable field counts per numeric column."""
    return coercion_audit(read_lines(spark, folder))


def validate_ingested_auctions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quarantine lines with undefined auction outcomes; returns the quarantine."""
    out = target or run_folder(spark, "undefined_auctions")
    write_parquet(undefined_auction_lines(read_lines(spark, folder)), out)
    return spark.read.parquet(out)


def ingest_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read, kept and dropped per landed file, with the arrival span."""
    return summary_by_file(read_lines(spark, folder))


def late_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, dated and over-a-day-late lines per UTC arrival day."""
    return late_lines(read_lines(spark, folder))
