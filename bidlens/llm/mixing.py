"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Budgets above a source's size are met
with complete epochs over all its documents first; the rest is filled by
Efraimidis-Spirakis sampling: a document of quality weight ``w`` draws the
key ``-ln(u) / w``, the source's documents are sorted by key, and they are
taken while a running total of words stays within what is left of the budget.
Draws depend only on the document id and the seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.common import WORD_PATTERN, running_total, small, stored, unit_hash

MAX_EPOCHS = 3
# Source weights, repeated over the sources in order.
WEIGHTS = (1, 2, 3)


def plainness(text: Column) -> Column:
    """A quality weight from 1 for plain prose towards 0 as symbols and digits outnumber words."""
    symbols = F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D.,]"))
    words = F.regexp_count(text, F.lit(WORD_PATTERN))
    return F.coalesce((words + 1) / (words + symbols + 1), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row per source: ``source, source_size``. The sources, by code
    point and null last, take the ``weights`` in turn. What capped
    sources leave over goes to the others by weight. With the sources sorted by
    cap per unit of weight, the common rate of the uncapped ones is the greatest
    of the rates found by capping the first 0, 1, 2, ... of them.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("_full_at", "position").rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("_weight", F.array(*map(F.lit, weights))[F.col("position") % len(weights)])
        .withColumn("_cap", max_epochs * F.col("source_size"))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_rate", rate)
        .withColumn("_rate", F.max("_rate").over(everything))
        .select(
            "source",
            "position",
            "source_size",
            F.least(F.col("_cap").cast("double"), F.col("_rate") * F.col("_weight")).alias("target"),
        )
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words the mix takes of each document (``doc_id, text, source``).

    Returns ``doc_id, size, source_size, target, copies, taken`` for every row.
    ``weights`` are as in :func:`source_targets`. The document at the budget's edge is taken if more than half of it fits. A null
    text has no words, a null source is a source of its own, and rows that
    repeat an id draw the same key. Other columns are ignored; an empty table
    gives no rows.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"),
            (-F.log(unit_hash(F.lit(seed), F.col("doc_id"))) / plainness(F.col("text"))).alias("draw"),
        ),
        "mixing-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_epochs), "mixing-targets")
    known = small(targets.select(F.col("source").alias("_source"), "position", "source_size", "target"))
    budgeted = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    left = F.col("target") - epochs * F.col("source_size")
    fits = (F.col("size") > 0) & (F.col("before") + F.col("size") / 2 < left)
    copies = (epochs + F.when(fits, 1).otherwise(0)).cast("int")
    return running_total(budgeted, "position", ["draw", "doc_id"], "size", "mixing-order").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
