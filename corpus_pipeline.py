"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables it
may consult, and returns the documents it keeps; the last one adds their places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import decontaminate, mixing, quality, shards, simhash
from bidlens.llm.common import small, stored, told_apart
from bidlens.llm.jobs import SHARDS
from bidlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, accepts."""
    trees = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_score(F.col("text"), trees) >= quality.ACCEPTED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or one of those that repeat it."""
    rows = told_apart(docs, "near-duplicates-rows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_alone", "_id")
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"))
    dropped = groups.where("not doc_id <=> component_id").select("doc_id._alone", "doc_id._id")
    return rows.join(small(stored(dropped, "near-duplicates-dropped")), ["_alone", "_id"], "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark; rows that share an id, or have none, are judged one by one."""
    rows = told_apart(docs, "decontamination-rows")
    benchmark = read_table(spark, folder, "benchmark")

    def contaminated(alone: bool) -> DataFrame:
        some = rows.where(F.col("_alone") == alone).select(F.col("_id").alias("doc_id"), "text")
        found = decontaminate.contamination(some, benchmark).where("contaminated")
        return found.select(F.lit(alone).alias("_alone"), F.col("doc_id").alias("_id"))

    dropped = stored(contaminated(True).unionByName(contaminated(False)), "contaminated-dropped")
    return rows.join(small(dropped), ["_alone", "_id"], "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, with sources weighted 1, 2, 3 in turn; rows that share an id are drawn one by one."""
    rows = told_apart(docs, "mixing-rows")
    mixed = mixing.mix_sources(rows.select(F.struct("_alone", "_id").alias("doc_id"), "text", "source"))
    taken = stored(mixed.where("copies > 0").select("doc_id.*", F.col("copies").alias("_copies")), "mix-copies")
    repeated = rows.join(small(taken), ["_alone", "_id"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard that their id belongs to; an earlier column ``shard`` is replaced."""
    return docs.withColumn("shard", shards.jump_shard(F.col("doc_id"), SHARDS))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored and read by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
