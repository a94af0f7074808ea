"""Aligning the ids that two tokenizers give to the same texts.

Both tokenizers cut the same bytes, so their tokens can be matched by where they
end. A dictionary leads from the end of each token to its place; the ends
that both tokenizers share, in order, cut the two id lists into groups that cover the
same bytes. The last tokens of each group end together and are linked. As ends
are byte offsets, the dictionary is a plain array over the bytes of a block of texts,
which are aligned at once.

The first tokenizer is a byte-level BPE (a ``tokenizers`` file), the second a
SentencePiece model with byte fallback.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.arrays import text_blocks
from bidlens.llm.common import numbered, stored

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# How byte-level BPE cuts a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The quick encoder's time or stack grows fast with the longest run of letters or of spaces; texts of at
# least so many bytes without a change between the two go through the slower one, which gives the same ids.
_LONG_RUN = 2_000

_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _long_run(text: str) -> bool:
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) < _LONG_RUN:
        return False
    space = data <= 0x20
    edges = np.flatnonzero(space[1:] != space[:-1])
    return bool(np.diff(edges, prepend=-1, append=len(data) - 1).max() >= _LONG_RUN)


def _byte_table(token_bytes: dict[int, bytes]) -> tuple[pa.Array, np.ndarray]:
    """What each id stands for, and how many bytes that is."""
    table = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
    return pa.array(table, pa.large_binary()), np.array([*map(len, table)])


class ByteLevelTokenizer:
    """A byte-level BPE without special tokens; ``token_bytes[id]`` is what a token stands for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.token_bytes, self.lengths = _byte_table({i: token for token, i in ranks.items()})
        self._quick = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._path, self._steady = path, None

    def encode(self, text: str) -> list[int]:
        if not _long_run(text):
            return self._quick.encode_ordinary(text)
        if self._steady is None:
            self._steady = tokenizers.Tokenizer.from_file(self._path)
            self._steady.encode_special_tokens = True
        return self._steady.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A SentencePiece model; its tokens stand for the text with a space before it."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        self.token_bytes, self.lengths = _byte_table(
            {
                i: bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in zip(ids, map(self._model.id_to_piece, ids))
            }
        )

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@lru_cache(maxsize=4)
def _loaded(kind: type, path: str):
    return kind(path)


@dataclass
class Tokens:
    """The ids of a block of texts; text ``i`` has ``ids[first[i] : first[i + 1]]``, which end at the bytes ``ends``."""

    ids: np.ndarray
    first: np.ndarray
    ends: np.ndarray


def _tokens(lists: list[list[int]], lengths: np.ndarray) -> Tokens:
    ids = np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))
    return Tokens(ids, np.cumsum([0, *map(len, lists)]), np.cumsum(lengths[ids]))


def _given_back(lists: list[list[int]], token_bytes: pa.Array, texts: list[bytes]) -> list[bool]:
    """Whether the tokens of each text are its bytes."""
    ids = np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))
    joined = token_bytes.take(pa.array(ids))
    offsets, data = np.frombuffer(joined.buffers()[1], np.int64), joined.buffers()[2]
    data = memoryview(data).cast("B")[: offsets[len(ids)]] if len(ids) else b""
    if data == b"".join(texts):  # as nearly always
        return [True] * len(texts)
    edges = offsets[np.cumsum([0, *map(len, lists)])]
    return [data[a:b] == text for a, b, text in zip(edges, edges[1:], texts)]


def encode_texts(texts: list[str | None], a: ByteLevelTokenizer, b: PieceTokenizer) -> tuple[Tokens, Tokens]:
    """The tokens that both tokenizers give each text, with a space before it.

    A text that is null or empty, or that either does not give back byte by byte, has none.
    """
    wholes = [f" {text}" if text else "" for text in texts]
    data = [whole.encode() for whole in wholes]
    lists_a, lists_b = [a.encode(whole) if whole else [] for whole in wholes], [b.encode(text) if text else [] for text in texts]
    same = zip(_given_back(lists_a, a.token_bytes, data), _given_back(lists_b, b.token_bytes, data))
    for i, (same_a, same_b) in enumerate(same):
        if not (same_a and same_b):
            lists_a[i], lists_b[i] = [], []
    return _tokens(lists_a, a.lengths), _tokens(lists_b, b.lengths)


def common_ends(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The places, in order, of all tokens of ``a`` and ``b`` that end together; each pair closes a group."""
    place_of_end = np.full(b.ends[-1] + 1 if len(b.ends) else 1, -1, np.int64)
    place_of_end[b.ends] = np.arange(len(b.ends))
    found = place_of_end[a.ends]
    last_a = np.flatnonzero(found >= 0)
    return last_a, found[last_a]


def _with_signs(n: int, signs: str) -> pa.Array:
    """The numbers below ``n`` as text, once with each of the signs after them."""
    return pa.array([f"{i}{sign}" for sign in [*signs, ""] for i in range(n)], pa.large_string())


class GroupWriter:
    """Writes the groups of texts as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size_a: int, size_b: int):
        self._written = pa.concat_arrays([_with_signs(size_a, ",|"), _with_signs(size_b, ",;")])
        self._size_a, self._size_b = size_a, size_b

    def write(self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
        """One string for each text."""
        codes_a, codes_b = a.ids.copy(), b.ids + 3 * self._size_a
        codes_a[last_a] += self._size_a
        codes_b[last_b] += self._size_b
        codes_b[b.first[1:][np.diff(b.first) > 0] - 1] += self._size_b  # nothing follows a text's last group
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        codes = np.empty(len(codes_a) + len(codes_b), np.int64)
        codes[np.arange(len(codes_a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)] = codes_a
        codes[np.arange(len(codes_b)) + np.repeat(np.cumsum(sizes_a), sizes_b)] = codes_b
        written = self._written.take(pa.array(codes))
        offsets = np.frombuffer(written.buffers()[1], np.int64)[a.first + b.first]
        return pa.Array.from_buffers(pa.large_string(), len(a.first) - 1, [None, pa.py_buffer(offsets), written.buffers()[2]])


def packed_link(a: Column, b: Column) -> Column:
    """Two linked ids as the one number that stands for them in ``links``."""
    return F.shiftleft(a.cast("bigint"), 32) + b


def align(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """The token groups of each document (``doc_id, text``).

    Returns ``doc_id, n_a, n_b, n_groups, groups, links`` for every row. ``groups``
    lists the ids as ``a1,a2|b1;a3|b2,b3``; ``links`` holds the pair of ids whose
    tokens end together for each group, as :func:`packed_link` makes it. A text that
    is null or empty, or that a tokenizer does not give back byte by byte, has no
    tokens. Repeated rows and ids are kept; other columns are ignored; an empty
    table gives no rows. The tokenizer files default to those in ``TOKENIZER_DIR``
    and must be readable on every executor.
    """
    paths = byte_level or tokenizer_file(BYTE_LEVEL_FILE), pieces or tokenizer_file(PIECE_FILE)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _loaded(ByteLevelTokenizer, paths[0]), _loaded(PieceTokenizer, paths[1])
        writer = GroupWriter(len(a.lengths), len(b.lengths))
        for batch in batches:
            for rows, _ in text_blocks(batch.column("text")):
                tokens_a, tokens_b = encode_texts(batch.column("text")[rows].to_pylist(), a, b)
                last_a, last_b = common_ends(tokens_a, tokens_b)
                first = np.searchsorted(last_a, tokens_a.first).astype(np.int32)
                links = pa.array(tokens_a.ids[last_a] << 32 | tokens_b.ids[last_b])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows].cast(pa.int64()),
                        pa.array(np.diff(tokens_a.first)),
                        pa.array(np.diff(tokens_b.first)),
                        pa.array(np.diff(first).astype(np.int64)),
                        writer.write(tokens_a, tokens_b, last_a, last_b).cast(pa.string()),
                        pa.ListArray.from_arrays(pa.array(first), links),
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    return docs.select("doc_id", "text").mapInArrow(find, _ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``link, uses, best``.

    ``best`` marks the most frequent partners of each second id. Of two tokens that end
    together, one is the end of the other; there are thus never more pairs than
    both vocabularies have bytes, whatever the size of the corpus.
    """
    uses = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("uses"))
    second = F.col("link").bitwiseAND(0xFFFFFFFF)
    return uses.withColumn("best", F.col("uses") == F.max("uses").over(Window.partitionBy(second)))


def alignment_summary(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How well the tokens of each document (``doc_id, text``) agree with the corpus's usual links.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``
    for every row: ``n_best`` links are the most frequent of their second id, ties
    included; ``count_sum`` adds up how often each link occurs in all texts;
    ``groups_sha256`` digests the groups and is empty without any. Odd rows are
    treated as by :func:`align`.
    """
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned = numbered(align(docs, byte_level, pieces).withColumn("groups_sha256", digest).drop("groups"), "alignment-texts")
    counts = stored(link_counts(aligned), "alignment-links")
    judged = (
        aligned.select("_row", F.explode("links").alias("link"))
        .join(F.broadcast(counts), "link")
        .groupBy("_row")
        .agg(F.count_if("best").alias("n_best"), F.sum("uses").alias("count_sum"))
    )
    return (
        aligned.withColumn("n_links", F.size("links").cast("bigint"))
        .drop("links")
        .join(judged, "_row", "left")
        .fillna(0, ["n_best", "count_sum"])
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )
