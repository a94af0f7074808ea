"""Language identification by a linear-chain conditional random field.

Every word gets a language, so code-switched text is labelled word by word. A
word's evidence is a sum of weights for its affixes, its inner character n-grams
and its entry in a lexicon of common words; learned transitions tie neighbours
together, and forward-backward gives each word's chances. A document's
language is the one with the greatest share of its words.

Training uses whole texts of a bounded sample of documents. As these are mostly
in one language each, they are cut into pieces and shuffled into code-switched
sequences, from which the transitions are learned.

Forward-backward runs over a batch of documents at once: the sequence is cut into
about as many blocks as a block has words; the blocks' transfer matrices are
built side by side, chained, and then all blocks are walked in step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.arrays import mixed, text_blocks
from bidlens.llm.common import unit_hash

UNDETERMINED = "und"
# Documents per language that are fitted; their texts are all that reaches the driver.
SAMPLE_DOCS = 150
# And at most so many bytes of text of each language, as the sample is learned on one machine.
SAMPLE_BYTES = 16_000_000
LEXICON_WORDS = 2_000
_TABLE_BITS = 15
_BLOCK_WORDS = 100_000


def letter_words(text: Column) -> Column:
    """Runs of letters in lower case; the first and last may be empty."""
    return F.split(F.lower(text), r"[^\p{L}]+")


def _ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table places of all words' affixes and inner n-grams, and the word each belongs to."""
    places, owners, base = [], [], 0
    for _, block in text_blocks(words):
        starts, ends = block.offsets[:-1], block.offsets[1:]
        data = np.concatenate([block.data, np.zeros(4, np.uint8)]).astype(np.uint64)
        owner = np.repeat(np.arange(len(starts)), ends - starts)
        at, codes = np.arange(len(owner)), np.zeros(len(owner), np.uint64)
        for n in range(1, 5):
            codes = codes * np.uint64(256) + data[n - 1 : n - 1 + len(at)]
            fits = at + n <= ends[owner]
            for kind, chosen in enumerate((fits & (at == starts[owner]), fits & (at + n == ends[owner]), fits & (n > 1))):
                salt = np.uint64((3 * n + kind) << 40)
                places.append((mixed(codes[chosen] + salt) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64))
                owners.append(owner[chosen] + base)
        base += len(starts)
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(owners)


def _row_sums(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.column_stack([np.bincount(groups, values[:, j], n) for j in range(values.shape[1])])


def _scaled(x: np.ndarray, axes: tuple[int, ...] = (-1,)) -> np.ndarray:
    return x / np.maximum(x.sum(axes, keepdims=True), 1e-300)


def word_chances(scores: np.ndarray, first: np.ndarray, start: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's chance of each label, and the expected moves between labels.

    ``scores`` are log-weights per word and label; ``first`` marks the words that
    begin a text; ``start`` and ``move`` are positive weights of first labels and of label pairs.
    """
    n, k = scores.shape
    if not n:
        return np.zeros((0, k)), np.zeros((k, k))
    steps = int(np.ceil(np.sqrt(n)))
    blocks = -(-n // steps)
    padded = np.ones((steps * blocks, k))
    padded[:n] = np.exp(scores - scores.max(1, keepdims=True)) + 1e-30
    fresh = np.ones(steps * blocks, bool)
    fresh[:n] = first
    fresh[0] = True
    weight = padded.reshape(blocks, steps, k).transpose(1, 0, 2).copy()
    anew = fresh.reshape(blocks, steps).T.copy()

    through = np.broadcast_to(np.eye(k), (blocks, k, k)).copy()
    for t in range(steps):
        onward = np.where(anew[t][:, None, None], through.sum(2, keepdims=True) * start, through @ move)
        through = _scaled(onward * weight[t][:, None, :], (1, 2))
    into, back = np.ones((blocks, k)) / k, np.ones((blocks, k))
    for b in range(1, blocks):
        into[b] = _scaled(into[b - 1] @ through[b - 1])
    for b in range(blocks - 1, 0, -1):
        back[b - 1] = _scaled(through[b] @ back[b])

    ahead = np.empty_like(weight)
    state = into
    for t in range(steps):
        state = _scaled(np.where(anew[t][:, None], state.sum(1, keepdims=True) * start, state @ move) * weight[t])
        ahead[t] = state
    behind = np.empty_like(weight)
    state = back
    for t in range(steps - 1, -1, -1):
        behind[t] = state
        seen = weight[t] * state
        state = _scaled(np.where(anew[t][:, None], (seen * start).sum(1, keepdims=True), seen @ move.T))

    ahead, behind = (x.transpose(1, 0, 2).reshape(-1, k)[:n] for x in (ahead, behind))
    inner = np.flatnonzero(~fresh[:n])
    left, right = ahead[inner - 1], padded[inner] * behind[inner]
    total = np.einsum("ni,ij,nj->n", left, move, right)
    moves = move * (left.T @ (right / np.maximum(total, 1e-300)[:, None]))
    return _scaled(ahead * behind), moves


@dataclass
class LanguageModel:
    """Weights of a fitted field; ``lexicon`` holds the common words, in the order of ``known``."""

    languages: list[str]
    table: np.ndarray
    lexicon: pa.Array
    known: np.ndarray
    start: np.ndarray
    move: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Log-weights of every language for each of the words."""
        places, owners = _ngrams(words)
        entry = pc.fill_null(pc.index_in(words, self.lexicon), len(self.lexicon)).to_numpy()
        return _row_sums(owners, self.table[places], len(words)) + self.known[entry]

    def text_chances(self, texts: pa.Array) -> np.ndarray:
        """Each text's mean word chances; zeros for a text without words. ``texts`` are lists of words."""
        out = np.zeros((len(texts), len(self.languages)))
        counts = pc.fill_null(pc.list_value_length(texts), 0).to_numpy()
        edges = np.concatenate([[0], np.cumsum(counts)])
        at = 0 if self.languages else len(texts)
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(edges, edges[at] + _BLOCK_WORDS, "right")) - 1)
            words = texts.slice(at, to - at).flatten()
            owner = np.repeat(np.arange(at, to), counts[at:to])
            real = pc.not_equal(words, "")
            words, owner = words.filter(real).dictionary_encode(), owner[real.to_numpy(zero_copy_only=False)]
            if len(words):
                scores = self.word_scores(words.dictionary)[words.indices.to_numpy()]
                first = np.concatenate([[True], owner[1:] != owner[:-1]])
                chances, _ = word_chances(scores, first, np.exp(self.start), np.exp(self.move))
                sums = _row_sums(owner - at, chances, to - at)
                out[at:to] = sums / np.maximum(sums.sum(1, keepdims=True), 1e-12)
            at = to
        return out


def fit_field(texts: list[list[str]], labels: list[str], rounds: int = 25, rate: float = 0.3, ridge: float = 1e-3, seed: int = 0) -> LanguageModel:
    """Fit a field to texts (lists of words) of known language by gradient ascent with Adam steps."""
    languages = sorted(set(labels))
    k = len(languages)
    pieces, rng = [], np.random.default_rng(seed)
    for words, label in zip(texts, labels):
        at = 0
        while at < len(words):
            to = at + int(rng.integers(5, 60))
            pieces.append((words[at:to], languages.index(label)))
            at = to
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    words = pa.array([w for piece, _ in pieces for w in piece], pa.string()).dictionary_encode()
    truth = np.repeat([label for _, label in pieces], [len(piece) for piece, _ in pieces]).astype(int)
    n, index, distinct = len(words), words.indices.to_numpy(), words.dictionary
    # A new text begins with every eighth piece.
    first = np.zeros(n, bool)
    first[np.cumsum([0, *(len(piece) for piece, _ in pieces)])[:-1][::8]] = True

    uses = np.bincount(index, minlength=len(distinct)) if n else np.zeros(0, int)
    common = np.sort(np.argsort(-uses, kind="stable")[:LEXICON_WORDS])
    model = LanguageModel(
        languages, np.zeros((1 << _TABLE_BITS, k)), distinct.take(pa.array(common)), np.zeros((len(common) + 1, k)), np.zeros(k), np.zeros((k, k))
    )
    if not n:
        return model
    places, owners = _ngrams(distinct)
    entry = pc.fill_null(pc.index_in(distinct, model.lexicon), len(common)).to_numpy()
    right = np.eye(k)[truth]
    true_moves = np.zeros((k, k))
    np.add.at(true_moves, (truth[:-1][~first[1:]], truth[1:][~first[1:]]), 1)
    weights = [model.table, model.known, model.start, model.move]
    memory = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, rounds + 1):
        scores = _row_sums(owners, model.table[places], len(distinct)) + model.known[entry]
        chances, moves = word_chances(scores[index], first, np.exp(model.start), np.exp(model.move))
        missed = _row_sums(index, right - chances, len(distinct))
        slopes = [
            _row_sums(places, missed[owners], len(model.table)),
            _row_sums(entry, missed, len(model.known)),
            (right - chances)[first].sum(0),
            true_moves - moves,
        ]
        for weight, slope, (mean, spread) in zip(weights, slopes, memory):
            slope = slope / n - ridge * weight / n
            mean += 0.1 * (slope - mean)
            spread += 0.05 * (slope**2 - spread)
            weight += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.95**step)) + 1e-8)
    return model


def fit_language(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Learn the languages of documents (``doc_id, text, lang``) from up to ``sample_docs`` of each.

    Rows without a language, text or id are left out. The sample is drawn by a hash of the id. If the texts
    drawn for a language have over ``sample_bytes`` bytes, the longest are left out, but never all.
    """
    draw = Window.partitionBy("lang").orderBy(unit_hash(F.col("doc_id")), "doc_id")
    shortest = Window.partitionBy("lang").orderBy("size", "doc_id")
    chosen = (
        docs.where("lang is not null and doc_id is not null")
        .select("doc_id", "lang")
        .withColumn("place", F.row_number().over(draw))
        .where(F.col("place") <= sample_docs)
        .select("doc_id")
    )
    sample = (
        docs.select("doc_id", "text", "lang")
        .where("lang is not null and text is not null")
        .join(F.broadcast(chosen.distinct()), "doc_id")
        .withColumn("size", F.octet_length("text").cast("bigint"))
        .withColumn("nth", F.row_number().over(shortest))
        .withColumn("total", F.sum("size").over(shortest.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("total") <= sample_bytes) | (F.col("nth") == 1))
        .select("doc_id", "lang", letter_words(F.col("text")).alias("words"))
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    return fit_field([[w for w in words if w] for words in sample["words"]], sample["lang"].tolist())


def text_language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (0 to 1) of each text; 'und' and 0 for null or a text without letters."""
    names = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("struct<lang: string, score: double>")
    def label(texts: pa.Array) -> pa.Array:
        chances = np.column_stack([model.text_chances(texts), np.full(len(texts), 1e-9)])
        best = chances.argmax(1)
        score = np.where(best < len(model.languages), chances.max(1), 0.0).clip(0, 1)
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    return label(letter_words(text))
