"""Keyed tables that grow by batches and are merged when read.

Every batch appends its rows under the batch's name or number. A batch that is written
again, by a rerun or after a failure, adds the same rows again; readers count each
batch once, so that changes nothing. No file is ever replaced or removed. Where a table
has collected many batches, write what a reader returns as the first batch of a new one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "_batch"


def append_batch(rows: DataFrame, path: str) -> None:
    """Append rows, which name their batch in the column ``_batch``, to the table at ``path``."""
    rows.write.mode("append").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All rows that batches brought, with ``_batch``; none where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def added_up(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    """The total ``count`` of each key over all batches; a batch has one row for a key, however often it was written."""
    once = rows.groupBy(BATCH, *keys).agg(F.max(count).alias(count))
    return once.groupBy(*keys).agg(F.sum(count).alias(count))


def newest(rows: DataFrame, keys: list[str], order: str = BATCH) -> DataFrame:
    """One row for each key: that of its highest ``order``, by default of its latest batch."""
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_newest"))
    return latest.select(*keys, *[F.col(f"_newest.{c}") for c in values])
