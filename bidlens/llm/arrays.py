"""Numpy views of Arrow text columns: words and word hashes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in blocks of about this many bytes, so that working arrays stay small.
BLOCK_BYTES = 1 << 20



def byte_set(characters: str) -> np.ndarray:
    """A table that marks the given ASCII characters among all bytes."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


_WHITE = byte_set(" \t\n\v\f\r")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of splitmix64: spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        _powers[base] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base))])
    return _powers[base][:n]


class RunHashes:
    """Hashes of any run of a sequence of codes, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each run ``[start, end)``."""
        shift = _power(_INVERSE, len(self._sums))[starts]
        return mixed((self._sums[ends] - self._sums[starts]) * shift + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a block of texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


@dataclass
class TextBlock:
    """Consecutive texts of a column as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> TextBlock:
        """The texts with A-Z in lower case."""
        return TextBlock(_LOWER[self.data], self.offsets)

    def words(self, between: np.ndarray = _WHITE) -> Words:
        """Runs of characters never across texts; ``between`` marks the bytes outside words, ASCII white space by default."""
        word = ~between[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate([[False], word[:-1]])))
        ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate([word[1:], [False]]))) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def word_texts(self, words: Words) -> pa.Array:
        """Each word as a string."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[words.starts] = 1
        inside[words.ends] -= 1
        data = self.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
        offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        return pa.Array.from_buffers(pa.large_string(), len(words.starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def word_hashes(self, words: Words) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return RunHashes(_BYTE_CODES[self.data]).of(words.starts, words.ends)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, TextBlock]]:
    """The column in blocks of up to ``limit`` bytes, or one longer text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield slice(at, to), TextBlock(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to
