"""Removing passages that repeat across or within documents, by seed and extend.

Seeds are winnowed anchors: of the short word sequences inside every window of
``window`` words, the one with the least hash. Equal windows have equal anchors
at equal places, so only documents that meet on an anchor can share a window.

Each anchor stands for a run of windows, and carries a hash of the whole span
they cover. Where all occurrences of an anchor agree on the span, the match
extends over it in full, and every occurrence but the first is a repeat. Where
they differ (at the ends of a shared passage), the windows around the
anchor are compared one by one. Neither step pairs up occurrences, so a
passage in a third of all documents costs no more than its own length times
the number of its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.arrays import RunHashes, Words, text_blocks
from bidlens.llm.common import small_lists, stored, told_apart

WINDOW_WORDS = 20
SEED_WORDS = 8
# Working arrays take up to a hundred times a block's bytes, in every task at once.
_BLOCK_BYTES = 1 << 18
_PLACE_BITS = 28
# Stands for a null document id, which counts as the smallest.
_NO_ID = -(1 << 63)
# Documents are told apart, and ordered, by their id and a number for rows that share one.
_KEY = "struct<id: bigint, copy: bigint>"


def _least_in_window(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive keys, by doubling."""
    size, least = 1, keys
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(least) - (width - size)], least[width - size :])


def _packed(low: Column, high: Column) -> Column:
    """A word range as one number."""
    return F.shiftleft(low.cast("bigint"), 32) + high


def _unpacked(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lows and highs of packed ranges."""
    return ranges >> 32, ranges & 0xFFFFFFFF


def _merged(lists: pa.Array) -> pa.Array:
    """Lists of packed ranges with those that overlap or touch put together."""
    out = []
    for ranges in lists:
        low, high = _unpacked(np.sort(ranges.values.to_numpy()))
        reach = np.maximum.accumulate(high)
        new = np.flatnonzero(np.concatenate([[True], low[1:] > reach[:-1]])[: len(low)])
        out.append((low[new] << 32) + reach[np.append(new[1:], len(low)) - 1])
    return pa.array(out, pa.list_(pa.int64()))


def _inside(words: Words, lists: pa.Array) -> np.ndarray:
    """Which words lie in the packed ranges listed for their text; a null list has none."""
    low, high = _unpacked(lists.flatten().to_numpy())
    first = np.repeat(words.first[:-1], pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    size = len(words.starts) + 1
    return np.cumsum(np.bincount(first + low, minlength=size) - np.bincount(first + high, minlength=size))[:-1] > 0


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _anchors(window: int, seed: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for rows, block in text_blocks(batch.column("text"), _BLOCK_BYTES):
                words = block.words()
                if len(words.starts) < window:
                    continue
                runs = RunHashes(block.word_hashes(words))
                places = np.arange(len(words.starts) - seed + 1)
                grams = runs.of(places, places + seed)
                keys = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places.astype(np.uint64)
                chosen = _least_in_window(keys, window - seed + 1) & np.uint64((1 << _PLACE_BITS) - 1)
                owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                inside = np.flatnonzero(owner[: len(chosen)] == owner[window - 1 :])
                if not len(inside):
                    continue
                at = chosen[inside].astype(np.int64)
                new = np.concatenate([[True], at[1:] != at[:-1]])
                low, high = inside[new], inside[np.concatenate([new[1:], [True]])]
                at, doc = at[new], owner[low]
                spans = runs.of(low, high + window) + (at - low).astype(np.uint64)
                in_doc = grams[at] + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                _, group, count = np.unique(in_doc, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(grams[at]),
                        _signed(spans),
                        ids.take(pa.array(rows.start + doc)),
                        pa.array((low - words.first[doc]).astype(np.int32)),
                        pa.array((high - words.first[doc]).astype(np.int32)),
                        pa.array(count[group] > 1),
                    ],
                    ["anchor", "span", "doc_id", "low", "high", "again"],
                )

    return find


def _windows(window: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("doc_id"), batch.column("runs")
            for rows, block in text_blocks(batch.column("text"), _BLOCK_BYTES):
                words = block.words()
                runs = RunHashes(block.word_hashes(words))
                starts = np.flatnonzero(_inside(words, wanted[rows]))
                doc = np.searchsorted(words.first, starts, "right") - 1
                middle = starts + window // 2
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(runs.of(starts, middle)),
                        _signed(runs.of(middle, starts + window)),
                        ids.take(pa.array(rows.start + doc)),
                        pa.array((starts - words.first[doc]).astype(np.int32)),
                    ],
                    ["left", "right", "doc_id", "start"],
                )

    return hashes


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Word ranges ``doc_id, low, high`` (``high`` excluded) that repeat earlier text.

    They cover every window of ``window`` words whose words also start earlier:
    in a document of smaller ``doc_id``, or sooner in the same one. Ranges may overlap.
    ``doc_id`` is a struct ``id, copy`` that no two rows share.
    """
    if not 0 < seed <= window:
        raise ValueError("seed must lie between 1 and window")
    anchors = stored(
        docs.select("doc_id", "text").mapInArrow(
            _anchors(window, seed), f"anchor bigint, span bigint, doc_id {_KEY}, low int, high int, again boolean"
        ),
        "repeats-anchors",
    )
    shared = stored(
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            (F.min("span") == F.max("span")).alias("agree"),
            F.min("doc_id").alias("first_doc"),
        )
        .where("n > 1")
        .drop("n"),
        "repeats-shared",
    )
    met = stored(
        anchors.join(shared, "anchor")
        .where("not agree or doc_id > first_doc or again")
        .select("doc_id", "low", "high", (F.col("agree") & (F.col("doc_id") > F.col("first_doc"))).alias("whole")),
        "repeats-met",
    )
    partial = met.where("not whole").groupBy("doc_id").agg(F.collect_list(_packed(F.col("low"), F.col("high") + 1)).alias("runs"))
    windows = stored(
        docs.select("doc_id", "text")
        .join(small_lists(stored(partial, "repeats-partial"), "runs"), "doc_id")
        .mapInArrow(_windows(window), f"left bigint, right bigint, doc_id {_KEY}, start int"),
        "repeats-windows",
    )
    earliest = stored(
        windows.groupBy("left", "right")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
        .where("n > 1")
        .select("left", "right", "first"),
        "repeats-earliest",
    )
    later = windows.join(earliest, ["left", "right"]).where(F.struct("doc_id", "start") != F.col("first"))
    return met.where("whole").select("doc_id", "low", (F.col("high") + window).alias("high")).unionByName(
        later.select("doc_id", F.col("start").alias("low"), (F.col("start") + window).alias("high"))
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, cuts = batch.column("doc_id"), batch.column("cuts")
        for rows, block in text_blocks(batch.column("text"), _BLOCK_BYTES):
            words = block.words()
            kept = ~_inside(words, cuts[rows])
            first = np.concatenate([[0], np.cumsum(kept)])[words.first]
            left = block.word_texts(Words(words.starts[kept], words.ends[kept], first))
            n_words = np.diff(words.first)
            yield pa.RecordBatch.from_arrays(
                [
                    ids[rows],
                    pa.array(n_words),
                    pa.array(n_words - np.diff(first)),
                    pc.binary_join(pa.ListArray.from_arrays(first.astype(np.int32), left.cast(pa.string())), " "),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Cut from each document (``doc_id, text``) the words that repeat earlier passages.

    Returns ``doc_id, n_words, n_removed, text`` for every row; ``text`` holds the
    words that stay, joined by single spaces. All windows are judged on the input. A
    null text has no words; a null id comes before all others. Rows that share an id,
    or have none, are documents of their own, in the order in which they are stored:
    of a row loaded twice, one stays whole. Other columns are ignored; an empty table gives no rows.
    """
    key = F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.when(F.col("_alone"), 0).otherwise(F.col("_id")).alias("copy"))
    keyed = told_apart(docs.select("doc_id", "text"), "repeats-rows").select(key.alias("doc_id"), "text")
    cuts = stored(
        repeated_spans(keyed, window, seed)
        .groupBy("doc_id")
        .agg(F.collect_list(_packed(F.col("low"), F.col("high"))).alias("cuts"))
        .withColumn("cuts", F.arrow_udf(_merged, "array<bigint>")("cuts")),
        "repeats-cuts",
    )
    return (
        keyed.join(small_lists(cuts, "cuts"), "doc_id", "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(_without, f"doc_id {_KEY}, n_words bigint, n_removed bigint, text string")
        .withColumn("doc_id", F.nullif("doc_id.id", F.lit(_NO_ID)))
    )
