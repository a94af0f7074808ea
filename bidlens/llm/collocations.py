"""Phrases whose words keep company more often than their parts would suggest.

Phrases are counted as packed word ids in counting quotient filters
(:mod:`bidlens.llm.quotient_filter`): each task fills filters of its own, cut by key
range, and the filters of one range are merged across tasks. No phrase is lost or
mistaken for another.

A phrase is only frequent if all its parts are. So words are counted first, then
pairs of frequent words, then longer phrases made of frequent pairs. A bit table of
fixed size tells whether a pair may be frequent; it errs on the side of counting
too much, and the exact counts settle it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.arrays import byte_set, text_blocks
from bidlens.llm.common import numbered, running_total, small, stored
from bidlens.llm.quotient_filter import QuotientFilter, by_shard, counted, merged, permuted, restored
from bidlens.llm.vocabulary import word_counts

MIN_USES = 30
# A phrase is dropped if a longer one holds it and has at least this percentage of its uses.
ABSORBED_PERCENT = 80
TOP_PHRASES = 2_000
MAX_WORDS = 4
UNKNOWN_LANGUAGE = "und"

_PIECE_ENDS = ".,;:!?\n\v\f\r"
_SPACES = " \t"
# Word ids go to the tasks as a dictionary of at most so many bytes; a larger one is joined with the texts.
DICTIONARY_BYTES = 64 << 20
# Phrases that a task holds before it writes them into filters, and words of the corpus for each key range.
_HELD_PHRASES = 1 << 21
_SLICE_WORDS = 1 << 20
_WORDS_A_SHARD = 1 << 21
# Bits of the table of frequent pairs: 16 MB, whatever the corpus.
_PAIR_BITS = 27
_BITMAP_BYTES = 4_096
_FILTERS = "shard bigint, runs binary, upper binary, lower binary, counters binary"
_FILTER_SCHEMA = pa.schema([("shard", pa.int64()), *((name, pa.binary()) for name in ("runs", "upper", "lower", "counters"))])


def _language(docs: DataFrame) -> Column:
    return F.coalesce(docs["lang"], F.lit(UNKNOWN_LANGUAGE))


def _encoded_with_dictionary(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``docs`` as lists of word ids, the vocabulary being at hand in every task."""
    table = vocabulary.select("part", "word", "id").toArrow().sort_by("part")
    parts = table["part"].combine_chunks().dictionary_encode() if table.num_rows else pa.array([], pa.string()).dictionary_encode()
    sizes = np.bincount(parts.indices.to_numpy(), minlength=len(parts.dictionary))
    words, ids = table["word"].combine_chunks().cast(pa.large_string()), table["id"].to_numpy()
    dictionary = {
        part: (words[end - size : end], np.append(ids[end - size : end], 0))
        for part, size, end in zip(parts.dictionary.to_pylist(), sizes, np.cumsum(sizes))
    }
    piece_end, outside = byte_set(_PIECE_ENDS), byte_set(_PIECE_ENDS + _SPACES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                block = block.lowered()
                words = block.words(outside)
                owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                texts, languages = block.word_texts(words), np.array(batch.column("part")[rows].to_pylist(), object)
                ids = np.zeros(len(owner), np.int32)
                for part in set(languages) & dictionary.keys():
                    here = np.flatnonzero((languages == part)[owner])
                    known, known_ids = dictionary[part]
                    at = pc.index_in(texts.take(pa.array(here)), value_set=known).fill_null(len(known))
                    ids[here] = known_ids[at.to_numpy()]
                piece = np.concatenate([[0], np.cumsum(piece_end[block.data])])[words.starts]
                gap = np.concatenate([[True], (piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])])[: len(ids)]
                before = np.concatenate([[0], np.cumsum(gap)])
                spaced = np.zeros(len(ids) + before[-1], np.int32)
                spaced[np.arange(len(ids)) + before[1:]] = ids
                offsets = (words.first + before[words.first]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(spaced))], ["ids"])

    return docs.select(_language(docs).alias("part"), "text").mapInArrow(encode, "ids array<int>")


def _encoded_by_join(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``docs`` as lists of word ids, for a vocabulary of any size."""
    plain = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    apart = F.regexp_replace(plain, r"[.,;:!?\x0A-\x0D]+", " \n ")
    rows = numbered(docs.select(_language(docs).alias("part"), apart.alias("text")), "phrases-texts")
    tokens = rows.select("_row", "part", F.posexplode(F.split("text", r"[\x20\x09]+")).alias("at", "word"))
    ids = tokens.where("word <> ''").join(vocabulary.select("part", "word", "id"), ["part", "word"], "left")
    listed = F.array_sort(F.collect_list(F.struct("at", F.coalesce("id", F.lit(0)).alias("id"))))
    return ids.groupBy("_row").agg(listed.alias("listed")).select(F.concat(F.array(F.lit(0)), F.col("listed.id")).alias("ids"))


def encoded(docs: DataFrame, vocabulary: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> DataFrame:
    """Each text as ``ids``: its words' ids of ``vocabulary`` (``part, word, id``), with 0 for others and between pieces."""
    size = vocabulary.agg(F.sum(F.octet_length("word") + F.octet_length("part") + 12)).first()[0] or 0
    return (_encoded_with_dictionary if size <= dictionary_bytes else _encoded_by_join)(docs, vocabulary)


def _packed(ids: np.ndarray, starts: np.ndarray, words: int, id_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys of the phrases of so many words at ``starts``; each half of a key holds two ids."""
    slots = [ids[starts + i] if i < words else np.zeros(len(starts), np.uint64) for i in range(MAX_WORDS)]
    shift = np.uint64(id_bits)
    return permuted(slots[0] << shift | slots[1], slots[2] << shift | slots[3], 2 * id_bits)


def _spot(left: np.ndarray) -> np.ndarray:
    """The place of a pair's permuted key in the table of frequent pairs."""
    return (left & np.uint64((1 << _PAIR_BITS) - 1)).astype(np.int64)


def _phrases(ids: np.ndarray, id_bits: int, frequent_pairs: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of all pairs in a slice of texts or, given the table of frequent pairs, of all longer phrases of such pairs.

    The last ``MAX_WORDS - 1`` ids belong to the next slice; phrases may reach into them but not start there.
    """
    pairs = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    if frequent_pairs is None:
        yield _packed(ids, pairs[pairs <= len(ids) - MAX_WORDS], 2, id_bits)
        return
    spot = _spot(_packed(ids, pairs, 2, id_bits)[0])
    frequent = np.zeros(len(ids) + 1, bool)
    frequent[pairs] = frequent_pairs[spot >> 3] >> (spot & 7) & 1
    starts = np.flatnonzero(frequent[:-1] & frequent[1:])
    starts = starts[starts <= len(ids) - MAX_WORDS]
    yield _packed(ids, starts, 3, id_bits)
    yield _packed(ids, starts[frequent[starts + 2]], 4, id_bits)


def _filled(id_bits: int, shard_bits: int, frequent_pairs: np.ndarray | None):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def written() -> pa.RecordBatch:
            counts = counted(*(np.concatenate(half) for half in zip(*held)))
            rows = [{"shard": shard, **vars(f)} for shard, f in by_shard(counts, 2 * id_bits, shard_bits)]
            return pa.RecordBatch.from_pylist(rows, _FILTER_SCHEMA)

        for batch in batches:
            ids = np.concatenate([batch.column("ids").flatten().to_numpy(), np.zeros(MAX_WORDS - 1, np.int32)])
            for at in range(0, len(ids) - MAX_WORDS + 1, _SLICE_WORDS):
                here = ids[at : at + _SLICE_WORDS + MAX_WORDS - 1].astype(np.uint64)
                for keys in _phrases(here, id_bits, frequent_pairs):
                    held.append(keys)
                    size += len(keys[0])
                if size >= _HELD_PHRASES:
                    yield written()
                    held, size = [], 0
        if size:
            yield written()

    return fill


def _settled(id_bits: int, shard_bits: int, min_uses: int):
    """Merges the filters of one key range and reads back its frequent phrases."""

    def merge(filters: pa.Table) -> pa.Table:
        shard, columns = filters["shard"][0].as_py(), filters.drop_columns("shard").to_pylist()
        counts = merged([QuotientFilter(**row) for row in columns], shard, 2 * id_bits, shard_bits)
        often = counts.uses >= min_uses
        left, right = counts.left[often], counts.right[often]
        ids = np.stack([half >> shift & np.uint64((1 << id_bits) - 1) for half in restored(left, right, 2 * id_bits) for shift in (np.uint64(id_bits), np.uint64(0))], 1).astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum((ids > 0).sum(1))]).astype(np.int32)
        return pa.table(
            {"ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[ids > 0])), "uses": counts.uses[often], "spot": _spot(left) + 1}
        )

    return merge


def frequent_phrases(texts: DataFrame, id_bits: int, shard_bits: int, min_uses: int) -> DataFrame:
    """All phrases of 2 to 4 ids that occur ``min_uses`` times or more in ``texts`` (``ids``): ``ids, uses``."""

    def counts(frequent_pairs: np.ndarray | None, job: str) -> DataFrame:
        filters = texts.mapInArrow(_filled(id_bits, shard_bits, frequent_pairs), _FILTERS)
        settled = filters.groupBy("shard").applyInArrow(_settled(id_bits, shard_bits, min_uses), "ids array<int>, uses bigint, spot bigint")
        return stored(settled, job)

    pairs = counts(None, "phrases-pairs")
    bits = pairs.groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    table = np.zeros((1 << _PAIR_BITS) // 8, np.uint8)
    for row in bits.toLocalIterator():  # Spark's bitmaps count values, and their buckets, from 1
        table[(row.bucket - 1) * _BITMAP_BYTES : row.bucket * _BITMAP_BYTES] = np.frombuffer(row.bits, np.uint8)
    return pairs.unionByName(counts(table, "phrases-longer")).drop("spot")


def _spelled(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``part, words, uses`` of phrases given by ``ids``; all words of a phrase are of one part."""
    spread = numbered(phrases, "phrases-found").select("_row", "uses", F.posexplode("ids").alias("at", "id"))
    named = spread.join(small(vocabulary.select("id", "part", "word")), "id")
    return named.groupBy("_row").agg(
        F.first("part").alias("part"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"), F.first("uses").alias("uses")
    ).select("part", F.col("words.word").alias("words"), "uses")


def _weakest_cuts(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """``part, words`` with ``a``, ``l`` and ``r`` and the ``score`` of the cut that holds a phrase together least."""
    first, rest = (known.select("part", F.col("words").alias(side), F.col("uses").alias(uses)) for side, uses in (("first", "l"), ("rest", "r")))
    cuts = candidates.select("part", "words", F.col("uses").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, size(words))"))
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        cuts.join(small(first), ["part", "first"])
        .join(small(rest), ["part", "rest"])
        .groupBy("part", "words", "a")
        .agg(weakest)
        .select("part", "words", "a", "cut.l", "cut.r", "cut.score")
    )


def _absorbing(candidates: DataFrame) -> DataFrame:
    """``part, words, longer``: the most uses of any longer candidate that holds the words in a row."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    )
    held = candidates.where(F.size("words") > 2).select("part", F.explode(inner).alias("words"), "uses")
    return held.groupBy("part", "words").agg(F.max("uses").alias("longer"))


def collocations(
    docs: DataFrame,
    min_uses: int = MIN_USES,
    top: int = TOP_PHRASES,
    absorbed_percent: int = ABSORBED_PERCENT,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> DataFrame:
    """The strongest phrases of 2 to 4 words of each language (``text, lang``).

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase's words follow each
    other without a stop, comma or line break between them, A-Z in lower case. Of its
    ``a`` uses, compared with the uses ``l`` and ``r`` of its two parts wherever it
    is cut, the lowest ratio counts: ``score`` is two million times ``a / (l + r)``,
    rounded down. Phrases below ``min_uses`` and those that a longer phrase mostly
    accounts for are left out. ``n`` is the language's number of words. Null
    texts are empty, a null language is ``und``; repeated rows count again. Other
    columns are ignored; an empty table gives no rows.
    """
    counts = stored(word_counts(docs, _language(docs), _PIECE_ENDS + _SPACES), "phrases-words")
    sizes = stored(counts.groupBy("part").agg(F.sum("uses").alias("n")), "phrases-sizes")
    frequent = counts.where(F.col("uses") >= min_uses).select("*", F.lit(0).alias("_all"), F.lit(1).alias("_one"))
    vocabulary = stored(
        running_total(frequent, "_all", ["part", "word"], "_one", "phrases-order").select("part", "word", "uses", (F.col("before") + 1).cast("int").alias("id")),
        "phrases-vocabulary",
    )
    words = sizes.agg(F.sum("n")).first()[0] or 0
    id_bits = max(1, vocabulary.count().bit_length())
    shard_bits = min(id_bits, (words // _WORDS_A_SHARD).bit_length())
    texts = stored(encoded(docs, vocabulary, dictionary_bytes), "phrases-encoded")
    candidates = stored(_spelled(frequent_phrases(texts, id_bits, shard_bits, min_uses), vocabulary), "phrases-candidates")
    known = stored(candidates.unionByName(vocabulary.select("part", F.array("word").alias("words"), "uses")), "phrases-known")
    absorbed = (F.col("longer").cast("decimal(20, 0)") * 100) >= (F.col("a").cast("decimal(20, 0)") * absorbed_percent)
    phrase = F.array_join("words", " ")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        _weakest_cuts(candidates, known)
        .join(_absorbing(candidates), ["part", "words"], "left")
        .where(~F.coalesce(absorbed, F.lit(False)))
        .select(F.col("part").alias("lang"), phrase.alias("phrase"), "a", "l", "r", "score")
        .withColumn("rank", F.row_number().over(best).cast("bigint"))
        .where(F.col("rank") <= top)
        .join(small(sizes), F.col("lang") == F.col("part"))
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
