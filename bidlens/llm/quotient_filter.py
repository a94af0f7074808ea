"""A counting quotient filter over sorted arrays, which loses nothing.

A key of two halves is permuted, which spreads keys evenly and can be undone. The
upper bits of the permuted key, its quotient, say where in the filter it stands;
only the rest, the remainder, is stored, in full. Equal remainders under one
quotient are thus equal keys, and every key can be read back. Entries are sorted,
so filters merge like sorted lists. A counter takes one byte; a larger count
continues in a further entry of the same key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bidlens.llm.arrays import mixed

_ROUND_KEYS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89], np.uint64)
_FULL = 255


def permuted(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Halves of ``width`` bits mapped one to one to others that look random (a Feistel network)."""
    mask = np.uint64((1 << width) - 1)
    for a, b in _ROUND_KEYS.reshape(2, 2):
        right = right ^ (mixed(left ^ a) & mask)
        left = left ^ (mixed(right ^ b) & mask)
    return left, right


def restored(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The halves that :func:`permuted` made these from."""
    mask = np.uint64((1 << width) - 1)
    for a, b in _ROUND_KEYS.reshape(2, 2)[::-1]:
        left = left ^ (mixed(right ^ b) & mask)
        right = right ^ (mixed(left ^ a) & mask)
    return left, right


@dataclass
class Counts:
    """Distinct permuted keys in order, and how often each occurs."""

    left: np.ndarray
    right: np.ndarray
    uses: np.ndarray


def counted(left: np.ndarray, right: np.ndarray, uses: np.ndarray | None = None) -> Counts:
    """Permuted keys sorted and added up."""
    order = np.argsort(left)
    left, right = left[order], right[order]
    same = left[1:] == left[:-1]
    if np.any(same & (right[1:] != right[:-1])):  # different keys with one left half: sort these by the right one too
        tied = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))
        within = np.lexsort((right[tied], left[tied]))
        order[tied], right[tied] = order[tied][within], right[tied][within]
    first = np.flatnonzero(np.concatenate([[True], ~same | (right[1:] != right[:-1])])[: len(left)])
    if uses is None:
        total = np.diff(first, append=len(left))
    else:
        total = np.add.reduceat(uses[order], first) if len(first) else uses
    return Counts(left[first], right[first], total)


def _written(values: np.ndarray, bits: int) -> bytes:
    """Each value in as few bytes as ``bits`` need."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (bits + 7) // 8].tobytes()


def _read(data: bytes, bits: int, n: int) -> np.ndarray:
    values = np.zeros((n, 8), np.uint8)
    values[:, : (bits + 7) // 8] = np.frombuffer(data, np.uint8).reshape(n, -1)
    return values.view("<u8").ravel()


@dataclass
class QuotientFilter:
    """Keys of two halves of ``width`` bits that share their first ``shard_bits`` bits.

    ``runs``: how many entries each quotient has; ``upper`` and ``lower``: what the
    left half has below its quotient, and the right half; ``counters``: one byte each.
    """

    runs: bytes
    upper: bytes
    lower: bytes
    counters: bytes

    @staticmethod
    def of(counts: Counts, width: int, shard_bits: int) -> QuotientFilter:
        """The filter of all ``counts``, which must lie in one shard."""
        entries = np.maximum(1, -(-counts.uses // _FULL))
        counters = np.full(entries.sum(), _FULL, np.uint8)
        counters[np.cumsum(entries) - 1] = counts.uses - (entries - 1) * _FULL
        left, right = np.repeat(counts.left, entries), np.repeat(counts.right, entries)
        slots = min(max(len(left), 1).bit_length() - 1, width - shard_bits)
        rest = width - shard_bits - slots
        quotient = (left >> np.uint64(rest)) & np.uint64((1 << slots) - 1)
        runs = np.bincount(quotient.astype(np.int64), minlength=1 << slots).astype("<u4")
        return QuotientFilter(
            runs.tobytes(), _written(left & np.uint64((1 << rest) - 1), rest), _written(right, width), counters.tobytes()
        )

    def counts(self, shard: int, width: int, shard_bits: int) -> Counts:
        """What the filter holds; a key with several entries comes several times."""
        runs = np.frombuffer(self.runs, "<u4")
        rest = width - shard_bits - (len(runs).bit_length() - 1)
        quotient = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
        upper = _read(self.upper, rest, len(quotient)) if rest else np.zeros(len(quotient), np.uint64)
        whole = np.uint64(shard << (width - shard_bits)) | quotient << np.uint64(rest) | upper
        return Counts(whole, _read(self.lower, width, len(quotient)), np.frombuffer(self.counters, np.uint8).astype(np.int64))


def by_shard(counts: Counts, width: int, shard_bits: int) -> list[tuple[int, QuotientFilter]]:
    """The counts cut into one filter for each value of their first ``shard_bits`` bits."""
    shard = (counts.left >> np.uint64(width - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(counts.left), np.int64)
    edges = [*np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)]
    return [
        (int(shard[a]), QuotientFilter.of(Counts(counts.left[a:b], counts.right[a:b], counts.uses[a:b]), width, shard_bits))
        for a, b in zip(edges, edges[1:])
    ]


def merged(filters: list[QuotientFilter], shard: int, width: int, shard_bits: int) -> Counts:
    """The filters of one shard added up."""
    parts = [f.counts(shard, width, shard_bits) for f in filters]
    return counted(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("left", "right", "uses")))
