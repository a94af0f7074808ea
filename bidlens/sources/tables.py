"""Reading the warehouse tables from a folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``ad_events``: the typed event log (85 columns);
* ``ad_lines``: raw log lines as they landed (``line_no``, ``file_name``,
  ``arrived_at``, ``value``);
* ``app_dict``: raw app dictionary lines (``line_no``, ``batch``, ``value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENTS = "ad_events"
LINES = "ad_lines"
APP_DICT = "app_dict"


def table_path(folder: str, name: str) -> str:
    """Path of a table's Parquet dataset in a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event table."""
    return read_table(spark, folder, EVENTS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw log lines."""
    return read_table(spark, folder, LINES)


def read_app_dict_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw app dictionary lines."""
    return read_table(spark, folder, APP_DICT)
