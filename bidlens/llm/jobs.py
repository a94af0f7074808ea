"""The corpus operators applied to the tables of a folder; each job takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import (
    alignment,
    collocations,
    decontaminate,
    exact_dedup,
    language,
    mixing,
    quality,
    repeats,
    scoring,
    shards,
    simhash,
    url_rules,
    warc,
)
from bidlens.llm.common import numbered, small, stored
from bidlens.session import run_folder
from bidlens.sources.tables import read_table

SHARDS = 24
HOST_RULES = [
    url_rules.HostRule("net", "/", "block"),
    url_rules.HostRule("example.net", "/en/", "allow"),
    url_rules.HostRule("example.com", "/de/", "block"),
    url_rules.HostRule("org", "/fr/", "allow"),
]


def _fold(key: str, folds: int) -> Column:
    """A fold number drawn from a key, for keeping documents out of training."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten-word passages of the benchmark."""
    return decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of those that state one."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language.fit_language(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.text_language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, repeated payloads as revisits, and report what the archives hold."""
    pages = numbered(
        read_table(spark, folder, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")),
        "page-rows",
    )
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "_row")
    digests = stored(
        pages.select(place.alias("id"), warc.base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("bytes")),
        "page-digests",
    )
    repeated = stored(warc.revisits(digests).select("id._row", "first_id"), "page-revisits")

    def record_id(page_id: str, row: str) -> Column:
        """Page ids may repeat or be missing, so the row's number makes the record's id unique."""
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), F.col(row).cast("string"))

    archives = run_folder(spark, "page-archives")
    warc.write_archives(
        pages.join(small(repeated), "_row", "left").select(
            record_id("page_id", "_row").alias("record_id"),
            F.col("url").alias("target_uri"),
            "payload",
            warc.base32_sha1(F.col("payload")).alias("digest"),
            record_id("first_id.page_id", "first_id._row").alias("refers_to"),
        ),
        archives,
    )

    def part(column: str, at: int) -> Column:
        return F.nullif(F.element_at(F.split(column, ":"), at), F.lit("")).cast("bigint")

    found = stored(
        warc.read_payloads(spark, archives).select(
            part("record_id", -2).alias("page_id"),
            part("record_id", -1).alias("row"),
            F.octet_length("payload").cast("bigint").alias("own_bytes"),
            F.when(F.col("payload").isNotNull(), warc.base32_sha1(F.col("payload")))
            .otherwise(F.substring_index("digest", ":", -1))
            .alias("payload_digest"),
            "record_type",
            part("refers_to", -2).alias("refers_to"),
            part("refers_to", -1).alias("first_row"),
        ),
        "page-records",
    )
    referred = found.join(small(found.select(F.col("first_row").alias("row")).distinct()), "row", "left_semi")
    sizes = small(referred.select(F.col("row").alias("first_row"), F.col("own_bytes").alias("first_bytes")))
    return found.join(sizes, "first_row", "left").select(
        "page_id", F.coalesce("own_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    placed = shards.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts agree apart from white space, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    trees = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that start earlier elsewhere are cut."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which written rule."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), HOST_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by fingerprints that differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens that two public tokenizers cut each document into agree."""
    return alignment.alignment_summary(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model learned from six sevenths of all."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold("doc_id", 7) == 2
    model = scoring.fit_language_model(docs.where(~held_out))
    return scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
