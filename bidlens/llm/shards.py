"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key jumps through growing shard numbers, each jump drawn from a random
sequence that only the key determines, and stays at the last number below the
shard count. No ring or table is needed, and adding a shard moves only the
keys whose next jump lands on it. The random sequence here is Spark's
``xxhash64`` of the key and the jump's number, so placements hold for this
library and differ from those of implementations with another generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.common import running_total, unit_hash

# Keys take about ln(shards) jumps; those that take more than this go through the full sequence.
_USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key of any type; null keys share a shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, number: Column) -> Column:
        landing = F.least(F.floor((state["next"] + 1) / unit_hash(key, number)).cast("double"), F.lit(float(shards)))
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), landing.cast("bigint").alias("next"))
        ).otherwise(state)

    def landed(jumps: int) -> Column:
        start = F.struct(F.lit(-1).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(jumps)), start, jump, lambda state: F.when(state["next"] >= shards, state["at"])
        )

    usual = landed(min(shards, _USUAL_JUMPS))
    return (usual if shards <= _USUAL_JUMPS else F.coalesce(usual, landed(shards))).cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place documents (``doc_id, text``) into shards by their id.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard`` for every
    row: ``size`` is the text's UTF-8 bytes plus 8, ``slot`` numbers a shard's
    rows from 0 without gaps, and ``grown_shard`` is the shard if there were one
    more. A null text has no bytes; null ids share a shard; repeated rows take a
    slot each. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.lit(1).cast("bigint").alias("_one"),
    )
    return running_total(placed, "shard", ["doc_id"], "_one", "shards").select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"), "grown_shard"
    )
