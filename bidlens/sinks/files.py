"""File sinks: Parquet tables and partitioned JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.session import run_folder


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write Snappy Parquet to a new folder.

    By default an existing target is an error, never removed; ``overwrite`` is
    for folders the caller itself made in the same run.

    With ``partition_by``, readers that filter on those columns skip whole
    directories. Each task sorts its own rows by them and writes one file per
    directory it holds, so no shuffle funnels a large directory (a whole day of
    events) into one task; ``spark.sql.files.maxRecordsPerFile`` bounds file size.
    """
    writer_input = df.sortWithinPartitions(*partition_by) if partition_by else df
    writer = writer_input.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back: smaller on disk than a checkpoint."""
    path = run_folder(df.sparkSession, job)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_json(df: DataFrame, path: str, keys: list[str], mode: str = "errorifexists") -> None:
    """Write JSON under ``key=<value>`` directories, one file per directory.

    As with :func:`write_parquet`, an existing target is an error by default.

    Spark names the directory of both NULL and '' the default partition. Each record
    therefore holds the keys as well, under their own names, so that any reader
    with a declared schema gets the rows back unchanged from the records alone.
    Rows are hash-partitioned on the directory values first, so every directory
    is written by exactly one task, without funnelling all rows into one.
    """
    directories = [F.nullif(F.col(k), F.lit("")).alias(k) for k in keys]
    out = df.select(F.to_json(F.struct(*df.columns)).alias("value"), *directories)
    out.repartition(*keys).write.mode(mode).partitionBy(*keys).text(path)


def read_partitioned_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read :func:`write_partitioned_json` output back from its records; ``schema`` declares the columns as DDL."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
