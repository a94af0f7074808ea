"""Near-duplicate detection by SimHash and multi-index hashing.

A document's fingerprint is the majority vote, bit by bit, of the hashes of
its word shingles. Fingerprints within ``max_bits`` of each other are found by
cutting them into segments: few differing bits in all leave very few in some
segment. Every fingerprint is entered in one table per segment under that
segment's value, and looked up under the values in the small Hamming ball around
it. Matches are verified on the complete distance. Equal fingerprints are
one entry, so copies cost nothing here.

With 4 bits and 3 segments the balls have radius 1, 1 and 0: were none of them
to hold a match, the bits would add up to 2 + 2 + 1. Of two segment values that
differ, only the smaller is looked up, as its ball holds the larger.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.common import stored
from bidlens.operators.components import component_edges

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
_SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint, as a signed 64-bit integer, of a UTF-8 text; 0 without words."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    edges = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    n = max(1, len(words) - shingle + 1)
    starts, ends = edges[:n].tolist(), (edges[-n:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], _SEED) for a, b in zip(starts, ends)])
    lanes = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    votes = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text; null counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        plain = texts.cast(pa.large_string()).cast(pa.large_binary())
        return pa.array([text_fingerprint(t.as_py() or b"", shingle) for t in plain], pa.int64())

    return of(text)


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set; none for a negative radius."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a < b`` of distinct values of column ``print`` that differ in at most ``max_bits`` bits.

    Any number of ``segments`` gives the same pairs. Fewer and wider ones mean more
    lookups, each with fewer chance matches, which pays from about a billion fingerprints.
    """
    edges = [64 * i // segments for i in range(segments + 1)]
    radius, wider = divmod(max_bits, segments)
    own, looked_up = [], []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        value = F.shiftright(F.col("print"), low).bitwiseAND((1 << (high - low)) - 1)
        ball = _ball(high - low, radius if i <= wider else radius - 1)
        if ball:
            own.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        looked_up += [
            F.struct(F.lit(i).alias("segment"), value.bitwiseXOR(F.lit(mask).cast("bigint")).alias("value"), value.alias("own"))
            for mask in ball
        ]
    table = prints.select(F.col("print").alias("b"), F.explode(F.array(*own)).alias("at")).select("b", "at.*")
    probes = (
        prints.select(F.col("print").alias("a"), F.explode(F.array(*looked_up)).alias("at"))
        .where("at.value >= at.own")
        .select("a", "at.segment", "at.value")
    )
    return (
        probes.join(table, ["segment", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int = SEGMENTS
) -> DataFrame:
    """Group documents (``doc_id, text``) linked, directly or through others, by close fingerprints.

    Returns ``doc_id, fingerprint, component_id`` for every row; the component is
    named by its smallest document id. Texts without words, null ones included,
    have fingerprint zero and link like any other. A null id is never the
    smallest unless it is alone; repeated rows fall into one group. Other
    columns are ignored; an empty table gives no rows.
    """
    printed = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "simhash-prints")
    firsts = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    links = component_edges(close_fingerprints(firsts, max_bits, segments))
    members = firsts.join(links, F.col("print") == F.col("a"), "left").select(
        "print", "first", F.coalesce("b", "print").alias("component")
    )
    # Stored, so that the join may split a component that holds many fingerprints.
    names = stored(members.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-names")
    groups = stored(members.join(names, "component").select("print", "component_id"), "simhash-groups")
    return printed.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
