"""Region counts merged into a keyed table delivery by delivery.

Each delivery's rows are counted per province and city and appended under the
delivery's name; reading adds the deliveries up. Applying one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.time import event_day
from bidlens.plans.exports import REGION_COUNTS_SCHEMA, REGION_KEYS
from bidlens.session import run_folder
from bidlens.sinks.batches import BATCH, added_up, append_batch, read_batches
from bidlens.sources.tables import read_events


def add_region_counts(rows: DataFrame, delivery: Column | str, path: str) -> None:
    """Count event rows and add the counts to the table; ``delivery`` names their batch, or each row's."""
    name = F.lit(delivery) if isinstance(delivery, str) else delivery
    append_batch(rows.groupBy(name.alias(BATCH), *REGION_KEYS).agg(F.count("*").alias("ct")), path)


def read_region_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per province and city over all deliveries."""
    return added_up(read_batches(spark, path, f"{BATCH} string, {REGION_COUNTS_SCHEMA}"), REGION_KEYS, "ct")


def region_counts_upsert(spark: SparkSession, folder: str, target: str | None = None, delivery: str | None = None) -> DataFrame:
    """Merge a delivered event log, a batch for each event day, into a region count table.

    ``delivery`` names the log, by default after its folder: applying the same
    delivery again adds nothing, while another log adds all its rows, whichever
    days it holds. Undated rows are a batch of their own. All days are counted in one pass.
    """
    path = target or run_folder(spark, "region_counts")
    day = F.coalesce(event_day().cast("string"), F.lit("undated"))
    add_region_counts(read_events(spark, folder), F.concat(F.lit(f"{delivery or folder.rstrip('/')}#"), day), path)
    return read_region_counts(spark, path)
