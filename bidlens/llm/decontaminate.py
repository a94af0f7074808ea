"""Benchmark decontamination with a positional inverted index.

The index stores a posting ``(term_id, doc_id, pos)`` for every place where a
training document uses a term of the test items. A phrase is looked up
from its rarest term: the term's postings, shifted by its offset in the phrase,
are the candidate starts; the shifted postings of the second-rarest term cut
them down, and those of all other terms settle them. Common words are thus
only looked up where rarer ones already agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.common import ascii_lower, small, stored, told_apart

WINDOW_WORDS = 10
# Terms are runs of a-z, 0-9 and non-ASCII characters, once A-Z is in lower case.
_BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Java matches this class over ten times faster than the complement of the characters in between.
_TERM_ANY_CASE = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def terms(text: Column) -> Column:
    """The terms of a text in order; the first and last may be empty."""
    return F.split(ascii_lower(text), _BETWEEN_TERMS)


def term_count(text: Column) -> Column:
    """The number of terms of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_TERM_ANY_CASE)), F.lit(0)).cast("bigint")


@dataclass
class TestIndex:
    """Test phrases and the training postings of their terms.

    ``phrases``: ``phrase_id, item_id, length``; ``phrase_terms``: ``phrase_id,
    term_id, offset, rank`` with rank 1 for the rarest; ``postings``: ``term_id, doc_id, pos``.
    """

    phrases: DataFrame
    phrase_terms: DataFrame
    postings: DataFrame


def build_index(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> TestIndex:
    """Index ``docs`` (``doc_id, text``; ids of any type, without repeats) for all phrases of ``window`` terms of ``items`` (``item_id, text``).

    A shorter item is one phrase; an item without terms has none.
    """
    words = F.filter(terms(F.col("text")), lambda w: w != "")
    texts = stored(
        items.select("item_id", words.alias("words"))
        .where(F.size("words") > 0)
        .distinct()
        .withColumn("text_id", F.monotonically_increasing_id()),
        "decontaminate-items",
    )
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))))
    phrases = stored(
        texts.select("item_id", "words", starts.alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, window).alias("words"))
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id()),
        "decontaminate-phrases",
    )
    spread = phrases.select("phrase_id", F.posexplode("words").alias("offset", "term"))
    vocabulary = stored(
        spread.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()),
        "decontaminate-terms",
    )
    postings = stored(
        docs.select("doc_id", F.posexplode(terms(F.col("text"))).alias("pos", "term"))
        .join(small(vocabulary), "term")
        .select("term_id", "doc_id", "pos"),
        "decontaminate-postings",
    )
    uses = postings.groupBy("term_id").agg(F.count("*").alias("uses"))
    counted = stored(vocabulary.join(uses, "term_id", "left").fillna(0, ["uses"]), "decontaminate-uses")
    by_rarity = Window.partitionBy("phrase_id").orderBy("uses", "offset")
    phrase_terms = stored(
        spread.join(small(counted), "term").select(
            "phrase_id", "term_id", "offset", F.row_number().over(by_rarity).alias("rank")
        ),
        "decontaminate-phrase-terms",
    )
    return TestIndex(phrases.select("phrase_id", "item_id", F.size("words").alias("length")), phrase_terms, postings)


def _lists(index: TestIndex, wanted: DataFrame) -> DataFrame:
    """The postings of the wanted terms only."""
    return index.postings.join(small(wanted.select("term_id").distinct()), "term_id", "left_semi")


def phrase_matches(index: TestIndex) -> DataFrame:
    """Every exact occurrence of a phrase: ``phrase_id, item_id, doc_id, start, length``."""
    first = index.phrase_terms.where("rank = 1")
    second = index.phrase_terms.where("rank = 2").select("phrase_id", "term_id", "offset")
    others = index.phrase_terms.where("rank > 2").select("phrase_id", "term_id", "offset")
    starts = index.postings.join(small(first), "term_id").select(
        "phrase_id", "doc_id", (F.col("pos") - F.col("offset")).alias("start")
    )
    starts = starts.join(small(index.phrases), "phrase_id")
    place = (F.col("start") + F.col("offset")).alias("pos")
    narrowed = starts.join(small(second), "phrase_id").select(
        "phrase_id", "item_id", "length", "doc_id", "start", "term_id", place
    )
    narrowed = narrowed.join(_lists(index, second), ["doc_id", "pos", "term_id"], "left_semi").drop("pos", "term_id")
    narrowed = stored(starts.where("length = 1").unionByName(narrowed).distinct(), "decontaminate-starts")
    in_reach = index.postings.join(small(narrowed.select("doc_id").distinct()), "doc_id", "left_semi")
    settled = (
        narrowed.join(small(others), "phrase_id")
        .withColumn("pos", F.col("start") + F.col("offset"))
        .join(in_reach, ["doc_id", "pos", "term_id"])
        .groupBy("phrase_id", "item_id", "length", "doc_id", "start")
        .agg(F.count_distinct("offset").alias("agreed"))
        .where("agreed = length - 2")
        .drop("agreed")
    )
    return narrowed.where("length <= 2").unionByName(settled)


def proximity_matches(index: TestIndex, reach: int) -> DataFrame:
    """Loose occurrences: every term of a phrase lies within ``reach`` terms of its rarest one.

    Returns ``phrase_id, doc_id, pos``, with ``pos`` the place of the rarest term.
    Postings are compared within blocks of ``reach`` places, so a frequent term
    in a long text meets only its surroundings.
    """
    first = index.phrase_terms.where("rank = 1").select("phrase_id", "term_id")
    wanted = index.phrase_terms.groupBy("phrase_id").agg(F.count_distinct("term_id").alias("n_terms"))
    near = F.explode(F.array(*[F.floor(F.col("pos") / reach) + step for step in (-1, 0, 1)]))
    anchors = index.postings.join(small(first), "term_id").select("phrase_id", "doc_id", "pos", near.alias("block"))
    lists = index.postings.select("doc_id", "term_id", F.col("pos").alias("at"), F.floor(F.col("pos") / reach).alias("block"))
    return (
        anchors.join(small(index.phrase_terms.select("phrase_id", "term_id").distinct()), "phrase_id")
        .join(lists, ["doc_id", "term_id", "block"])
        .where(F.abs(F.col("at") - F.col("pos")) <= reach)
        .groupBy("phrase_id", "doc_id", "pos")
        .agg(F.count_distinct("term_id").alias("found"))
        .join(wanted, "phrase_id")
        .where("found = n_terms")
        .select("phrase_id", "doc_id", "pos")
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document (``doc_id, text``) repeats test items (``item_id, text``).

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for
    every row: ``n_hit`` terms lie inside an occurrence of ``window`` consecutive
    terms of an item (of the whole item if it is shorter), from ``n_items``
    items, whose ids, sorted as strings and joined by commas, are digested. Null
    texts have no terms; null item ids count as hits but not as items. Rows that
    share a document id, or have none, are judged one by one. Other columns are
    ignored; empty tables are fine.
    """
    row = F.struct("doc_id", "_alone", "_id").alias("doc_id")
    docs = told_apart(docs.select("doc_id", "text"), "decontaminate-rows").select(row, "text")
    found = phrase_matches(build_index(docs, items, window))
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("doc_id").orderBy("start", "length", "phrase_id").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    hits = (
        found.withColumn("covered", covered)
        .groupBy("doc_id")
        .agg(F.sum("covered").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
        .select(F.col("doc_id").alias("_doc"), "n_hit", "ids")
    )
    hits = stored(hits, "decontaminate-hits")
    ids = F.coalesce(F.col("ids"), F.array().cast("array<string>"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("bigint")
    return (
        docs.select("doc_id", term_count(F.col("text")).alias("n_words"), F.col("doc_id").alias("_doc"))
        .join(hits, "_doc", "left")
        .select(
            "doc_id.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(ids).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )
