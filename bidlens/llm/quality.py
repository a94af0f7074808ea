"""A quality classifier: histogram gradient-boosted trees over document statistics.

Statistics (character classes, word lengths, repetition) are computed for many
texts at once on their UTF-8 bytes. Trees are grown on the driver from a
bounded sample of labelled documents, with every statistic cut into
histogram bins, and are complete binary trees flattened into arrays, so that scoring
walks all trees for all documents with a few numpy operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.arrays import text_blocks
from bidlens.llm.common import unit_hash

# At most about so many labelled documents are fitted; their statistics are all that reaches the driver.
SAMPLE_ROWS = 20_000
ACCEPTED = 0.7

_CLASSES = ["lower", "upper", "digit", "blank", "newline", "stop", "mark", "symbol", "non_ascii"]
# Shares of the classes, number of words, mean and spread of their length, repeated and distinct words.
N_STATISTICS = len(_CLASSES) + 5
_CLASS_OF = np.full(256, _CLASSES.index("symbol"), np.int64)
for _name, _chars in {
    "lower": range(97, 123),
    "upper": range(65, 91),
    "digit": range(48, 58),
    "blank": b" \t",
    "newline": b"\r\n",
    "stop": b".,",
    "mark": b"!?;:'\"()-",
    "non_ascii": range(128, 256),
}.items():
    _CLASS_OF[list(_chars)] = _CLASSES.index(_name)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; null counts as empty, and an empty text is all zeros."""
    blocks = []
    for _, block in text_blocks(texts):
        n, k = len(block.offsets) - 1, len(_CLASSES)
        length = np.diff(block.offsets)
        classes = np.bincount(np.repeat(np.arange(n) * k, length) + _CLASS_OF[block.data], minlength=n * k)
        words = block.words()
        n_words = np.diff(words.first)
        owner = np.repeat(np.arange(n), n_words)
        hashes = block.word_hashes(words) + owner.astype(np.uint64)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        _, firsts = np.unique(hashes, return_index=True)
        sizes = (words.ends - words.starts).astype(float)
        some = np.maximum(n_words, 1)
        mean = np.bincount(owner, sizes, n) / some
        blocks.append(
            np.column_stack(
                [
                    classes.reshape(n, k) / np.maximum(length, 1)[:, None],
                    np.log1p(n_words),
                    mean,
                    np.sqrt(np.maximum(np.bincount(owner, sizes**2, n) / some - mean**2, 0)),
                    np.bincount(owner, same, n) / some,
                    np.bincount(owner[firsts], minlength=n) / some,
                ]
            )
        )
    return np.concatenate(blocks) if blocks else np.zeros((0, N_STATISTICS))


@dataclass
class Trees:
    """Complete trees of equal depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance, 0 to 1, that each row's label is 1."""
        n_trees, n_inner = self.feature.shape
        tree, node = np.arange(n_trees), np.zeros((len(rows), n_trees), np.int64)
        for _ in range(int(np.log2(n_inner + 1))):
            value = np.take_along_axis(rows, self.feature[tree, node], 1)
            node = 2 * node + 1 + (value > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - n_inner].sum(1)))


def grow_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 5.0
) -> Trees:
    """Boost trees on the logistic loss; without both labels present every score is the label's share."""
    n_inner, n_features = 2**depth - 1, rows.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.5
    trees = Trees(
        np.zeros((n_trees, n_inner), np.int64), np.full((n_trees, n_inner), np.inf), np.zeros((n_trees, n_inner + 1)), float(np.log(share / (1 - share)))
    )
    if not 0 < labels.sum() < len(labels):
        return trees
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(n_features)])
    margin = np.full(len(rows), trees.base)
    for t in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = (node - first) * bins
            best = np.full(width, 1e-6)
            for f in range(n_features):
                g, h = (np.bincount(place + binned[:, f], w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, bend))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                cut = gain[:, :-1].argmax(1)
                better = np.flatnonzero(gain[np.arange(width), cut] > best)
                best[better] = gain[better, cut[better]]
                trees.feature[t, first + better] = f
                trees.threshold[t, first + better] = cuts[cut[better], f]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), trees.feature[t, node]] > trees.threshold[t, node])
        at = node - n_inner
        trees.leaf[t] = rate * np.bincount(at, slope, n_inner + 1) / (np.bincount(at, bend, n_inner + 1) + ridge)
        margin += trees.leaf[t, at]
    return trees


def _statistics(texts: pa.Array) -> pa.Array:
    rows = text_statistics(texts)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Learn ``labels.quality`` (``doc_id, quality``) from the documents' texts.

    Above ``sample_rows`` labels, a share of them is drawn by a hash of the id
    so that about that many remain. Rows without an id, label or document are left out.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    share = sample_rows / max(known.count(), 1)
    drawn = known.where(unit_hash(F.col("doc_id")) <= share)
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select("doc_id", "quality", F.arrow_udf(_statistics, "array<double>")(F.col("text")).alias("row"))
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    rows = np.array(sample["row"].tolist(), float).reshape(len(sample), N_STATISTICS)
    return grow_trees(rows, sample["quality"].to_numpy(float))


def quality_score(text: Column, trees: Trees) -> Column:
    """The chance, 0 to 1, that each text is of good quality; null scores like an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(trees.score(text_statistics(texts)), pa.float64())

    return score(text)
