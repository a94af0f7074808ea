import random

import xxhash
from bidlens.llm.simhash import close_fingerprints, near_duplicates, text_fingerprint

from tests.conftest import sf_dir


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Union of all documents whose fingerprints differ in at most four bits, by comparing all of them."""
    names, root = list(prints), {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, i in enumerate(names):
        for j in names[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in names}


def test_given_documents(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = components(prints)
    for r in near_duplicates(docs).collect():
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id])


def test_all_flips_of_up_to_four_bits_are_found(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 1, 1 << 62 | 1 << 21, 7 << 40, 15 << 20, 1 | 1 << 22 | 1 << 43 | 1 << 62, 31 << 5]
    pairs = close_fingerprints(spark.createDataFrame([(base ^ f,) for f in flips], "print bigint")).collect()
    values = [base ^ f for f in flips]
    wanted = {(min(a, b), max(a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 4}
    assert {(r.a, r.b) for r in pairs} == wanted


def test_any_segments_and_distance_find_the_same_pairs(spark):
    rng = random.Random(1)
    values = {0, (1 << 63) - 1, -(1 << 63), -1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value - (1 << 64) if value >> 63 else value)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
    prints = spark.createDataFrame([(v,) for v in values], "print bigint")
    for max_bits, segments in [(4, 3), (4, 2), (4, 5), (3, 4), (1, 3), (5, 3), (0, 2)]:
        wanted = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
        assert {(r.a, r.b) for r in close_fingerprints(prints, max_bits, segments).collect()} == wanted


def test_odd_rows(documents):
    assert near_duplicates(documents([])).count() == 0
    assert text_fingerprint(" \n".encode()) == 0
    rows = [{"doc_id": 5, "text": None}, {"doc_id": 2, "text": ""}, {"text": "\t"}, {"doc_id": 7, "text": "w " * 50_000}, {"doc_id": 7, "text": "w " * 50_000}]
    out = sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(documents(rows)).collect())
    assert out == [(-1, 2), (2, 2), (5, 2), (7, 7), (7, 7)]
