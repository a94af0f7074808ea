"""Likelihood of texts under a recurrent language model learned from a corpus.

All words of the corpus are counted. The most frequent ones, the end of a text and
"another word" are the tokens of the network; which other word it is, the counts
tell. The network thus gives every text a proper probability, words it never saw
included.

Learners train the network side by side, each on about as much text, however large
the corpus. The first one's weights are where all others start; theirs are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.arrays import TextBlock, text_blocks
from bidlens.llm.common import numbered, stored
from bidlens.llm.recurrent import END, TOKENS, GatedModel
from bidlens.llm.vocabulary import word_counts

_SPACES = " \t\n\v\f\r"
# Words for each learner.
LEARNER_WORDS = 2_000_000
# Words that make up at least one in so many of the corpus, hence no more words than that, go to every task.
KNOWN_ONE_IN = 1_000_000
_KNOWN_BYTES = 64
_ANOTHER = 1
_SCORED_BYTES = 8 << 20


@dataclass
class LanguageModel:
    """``counts``: ``word, uses`` of all words; ``words``: the frequent ones, by falling ``uses``; ``vector``: the network.

    ``texts`` is the number of texts, ``tokens`` that of words and text ends, ``distinct`` how many of these differ.
    """

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int
    words: pa.Array
    uses: np.ndarray
    vector: np.ndarray

    @property
    def other_words(self) -> int:
        """Uses of the words that the network doesn't tell apart, each seen once more, and of one unseen word."""
        named = self.uses[: TOKENS - 2]
        return max(0, self.tokens - self.texts - int(named.sum())) + max(0, self.distinct - bool(self.texts) - len(named)) + 1

def _slots(block: TextBlock, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The network's tokens of a block, where each text's begin, each token's place in ``known`` and the words.

    The place of a word that isn't known is ``len(known)``, that of an end -1.
    """
    block = block.lowered()
    words = block.words()
    texts = block.word_texts(words)
    found = pc.index_in(texts, value_set=known).fill_null(len(known)).to_numpy()
    first = words.first + np.arange(len(words.first))
    place = np.full(first[-1], -1, np.int64)
    is_word = np.ones(len(place), bool)
    is_word[first[1:] - 1] = False
    place[is_word] = found
    token = np.where(place < TOKENS - 2, place + 2, _ANOTHER)
    token[place == len(known)] = _ANOTHER
    token[~is_word] = END
    return token, first, place, texts


def _trained(samples: DataFrame, start: np.ndarray) -> np.ndarray:
    """The average of what each ``learner`` makes of the weights and squares ``start`` with its ``tokens``."""

    def train(texts: pa.Table) -> pa.Table:
        weights, squares = np.split(start.copy(), 2)
        tokens = texts["tokens"].combine_chunks()
        order = np.argsort(texts["row"].to_numpy())  # whatever order the texts arrive in
        tokens = tokens.take(pa.array(order))
        first = tokens.offsets.to_numpy()
        GatedModel(weights).train(tokens.flatten().to_numpy().astype(np.int64), first - first[0], squares)
        return pa.table({"weights": pa.array([np.concatenate([weights, squares])], pa.list_(pa.float32()))})

    learned = samples.groupBy("learner").applyInArrow(train, "weights array<float>").select(F.posexplode("weights").alias("at", "weight"))
    averages = learned.groupBy("at").agg(F.avg("weight").alias("weight")).toArrow().sort_by("at")
    return averages["weight"].to_numpy().astype(np.float32) if averages.num_rows else start


def fit_language_model(docs: DataFrame, trained_one_in: int = 1, learner_words: int = LEARNER_WORDS) -> LanguageModel:
    """Count the words of all texts (``text``) and train the network on all, or on one in ``trained_one_in``; null is an empty text."""
    counts = stored(word_counts(docs, F.lit(""), _SPACES).drop("part"), "scoring-words")
    size = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("words"), F.count("*").alias("distinct")).first()
    texts = docs.count()
    often = counts.where((F.col("uses") * KNOWN_ONE_IN >= size.words) & (F.octet_length("word") <= _KNOWN_BYTES))
    known = often.toArrow().sort_by([("uses", "descending"), ("word", "ascending")])
    words, uses = known["word"].combine_chunks().cast(pa.large_string()), known["uses"].to_numpy()
    model = LanguageModel(counts, texts, size.words + texts, size.distinct + bool(texts), words, uses, np.zeros(0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                tokens, first, _, _ = _slots(block, words)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens.astype(np.int16)))
                yield pa.RecordBatch.from_arrays([batch.column("row")[rows], lists], ["row", "tokens"])

    # Rows are dealt by number, so that a text repeated in a third of them doesn't meet in one learner.
    learners = max(1, round(size.words / trained_one_in / learner_words))
    some = docs.select("text", F.monotonically_increasing_id().alias("row")).where(F.col("row") % trained_one_in == 0)
    learner = (F.floor(F.col("row") / trained_one_in) % learners).alias("learner")
    samples = stored(some.mapInArrow(encode, "row bigint, tokens array<smallint>").select("*", learner), "scoring-samples")
    named = uses[: TOKENS - 2]
    start = GatedModel.untrained(np.array([texts, max(0, size.words - named.sum()), *named], np.float64)).vector
    first = _trained(samples.where("learner = 0"), np.concatenate([start, np.zeros_like(start)]))
    model.vector = np.split(_trained(samples.where("learner > 0"), first), 2)[0]
    return model


_SCORED = "doc_id bigint, n_tokens bigint, n_known bigint, n_other bigint, network double, known_log double, other_log double, rare array<string>"


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The logarithm to base 10 of the probability of each text (``doc_id, text``).

    Returns ``doc_id, n_tokens, n_known, base_score, score`` for every row. Tokens
    are words in lower case (A-Z) and one end; ``n_known`` of them occur in the
    model's corpus. ``base_score`` is what their frequencies alone give, each counted once
    more, and ``score`` what the network gives. A null text is an empty one, which is
    one end. Repeated rows and ids are kept; other columns are ignored; an empty table gives no rows.
    """
    words, logs, vector = model.words, np.append(np.log10(model.uses + 1.0), [0.0, np.log10(model.texts + 1.0)]), model.vector

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GatedModel(vector)
        for batch in batches:
            for rows, block in text_blocks(batch.column("text"), _SCORED_BYTES):
                tokens, first, place, texts = _slots(block, words)
                starts, known, other = first[:-1], place < len(words), tokens == _ANOTHER

                def total(values: np.ndarray) -> pa.Array:
                    return pa.array(np.add.reduceat(values, starts))

                rare = np.flatnonzero(~known)
                rare_words = texts.take(pa.array(rare - np.searchsorted(first, rare, "right") + 1)).cast(pa.string())
                offsets = pa.array(np.searchsorted(rare, first).astype(np.int32))
                seen = known & ((place >= 0) | (model_texts > 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows].cast(pa.int64()),
                        pa.array(np.diff(first)),
                        total(seen.astype(np.int64)),
                        total(other.astype(np.int64)),
                        total(network.log_likelihoods(tokens, first).astype(np.float64) / np.log(10)),
                        total(logs[place]),
                        total(np.where(other, logs[place], 0)),
                        pa.ListArray.from_arrays(offsets, rare_words),
                    ],
                    ["doc_id", "n_tokens", "n_known", "n_other", "network", "known_log", "other_log", "rare"],
                )

    model_texts = model.texts
    scored = numbered(docs.select("doc_id", "text").mapInArrow(score, _SCORED), "scoring-texts")
    rare = (
        scored.select("_row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("_row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("uses") + 1)).alias("rare_log"))
    )
    base = F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    another = F.log10(F.lit(float(model.other_words)))
    return (
        scored.drop("rare")
        .join(rare, "_row", "left")
        .fillna(0, ["rare_known", "rare_log"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("rare_known")).alias("n_known"),
            (F.col("known_log") + F.col("rare_log") - F.col("n_tokens") * base).alias("base_score"),
            (F.col("network") + F.col("other_log") + F.col("rare_log") - F.col("n_other") * another).alias("score"),
        )
    )
