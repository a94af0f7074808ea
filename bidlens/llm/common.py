"""Helpers the corpus operators share: stored tables, size-checked broadcasts, running totals, text rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import run_folder

# Words are runs of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Tables of at most so many narrow rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# The same for tables with lists of 8-byte numbers, by their entries.
BROADCAST_LIST_ENTRIES = 6_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    This cuts lineage at a table every executor can read, and leaves joins on
    the result free to split hot keys.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored with ``_row``, a number that no other row has and that every later read finds again."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), job)


def told_apart(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` with a key ``_alone, _id`` that no two rows share and every later read finds again.

    A ``doc_id`` that only one row has is that row's ``_id``. Rows that share an id
    or have none get a number instead; only these are copied.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1").select("doc_id", F.lit(True).alias("_shared"))
    marked = docs.join(small(stored(ids, f"{job}-shared-ids")), "doc_id", "left")
    alone = F.col("doc_id").isNotNull() & F.col("_shared").isNull()
    others = numbered(marked.where(~alone).select(docs.columns), job)
    return (
        marked.where(alone)
        .select(*docs.columns, F.lit(True).alias("_alone"), F.col("doc_id").alias("_id"))
        .unionByName(others.select(*docs.columns, F.lit(False).alias("_alone"), F.col("_row").alias("_id")))
    )


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it has at most ``limit`` rows, else unchanged."""
    return F.broadcast(df) if df.count() <= limit else df


def small_lists(df: DataFrame, column: str, limit: int = BROADCAST_LIST_ENTRIES) -> DataFrame:
    """As :func:`small` for rows with a list of numbers, whose entries count."""
    entries = df.agg(F.sum(F.size(column) + 5)).first()[0]
    return F.broadcast(df) if (entries or 0) <= limit else df


def ascii_lower(text: Column) -> Column:
    """Text with A-Z in lower case and every other character as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def unit_hash(*columns: Column) -> Column:
    """A repeatable pseudo-random number in (0, 1] drawn from the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / float(1 << 53)


def running_total(df: DataFrame, group: str, order: list[str], value: str, job: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the rows that precede each row in its group.

    Rows are range-partitioned by group and order, so a group of any size is
    spread over many slices; each row adds its slice's offset to the total
    within its slice. ``group`` must not be null.
    """
    ranged = stored(df.repartitionByRange(group, *order).withColumn("_slice", F.spark_partition_id()), job)
    earlier = (Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(group, "_slice").agg(F.sum(value).alias("_sum")).select(
        group,
        "_slice",
        F.coalesce(F.sum("_sum").over(Window.partitionBy(group).orderBy("_slice").rowsBetween(*earlier)), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(*earlier)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(small(offsets), [group, "_slice"])
        .withColumn("before", F.col("_offset") + F.col("_within"))
        .drop("_slice", "_offset", "_within")
    )
