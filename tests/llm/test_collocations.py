import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from bidlens.llm.collocations import _filled, collocations
from bidlens.llm.quotient_filter import by_shard, counted, merged, permuted, restored

from tests.conftest import sf_dir

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_uses=30, top=2000):
    uses, size = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for n in range(1, 5):
                uses[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in uses.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= min_uses]
        longest = Counter()
        for p in candidates:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longest[p[i : i + n]] = max(longest[p[i : i + n]], f[p])
        found = []
        for p in candidates:
            if longest[p] and 100 * longest[p] >= 80 * f[p]:
                continue
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, size[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("dictionary_bytes", [1 << 20, 0])
def test_given_documents(spark, dictionary_bytes):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    found = sorted(map(tuple, collocations(docs, dictionary_bytes=dictionary_bytes).collect()))
    assert found == expected([(r.text, r.lang) for r in docs.collect()]) and len(found) > 100


@pytest.mark.parametrize("dictionary_bytes", [1 << 20, 0])
def test_breaks_cases_ties_and_odd_rows(documents, dictionary_bytes):
    rng = random.Random(5)
    texts = ["New York, new york\tNEW  YORK city!", "a a a a a a", "x\x01 y x\x01y", "Élan vital. élan vital", None, "", " ., ", "new york\ncity", "b " * 40_000]
    rows = [(rng.choice(texts), rng.choice(["en", "fr", None, ""])) for _ in range(200)]
    df = documents([{"text": t, "lang": lang} for t, lang in rows])
    for min_uses, top in [(3, 2000), (40, 3)]:
        found = collocations(df, min_uses, top, dictionary_bytes=dictionary_bytes).collect()
        assert sorted(map(tuple, found)) == expected(rows, min_uses, top)
    assert collocations(documents([])).count() == 0


@pytest.mark.parametrize("width,shard_bits", [(2, 0), (9, 3), (36, 7), (62, 5)])
def test_filters_lose_nothing(width, shard_bits):
    rng = np.random.default_rng(width)
    high = min(width, 10)
    keys = [rng.integers(0, 1 << high, 20_000).astype(np.uint64) << np.uint64(width - high) for _ in range(2)]
    keys[0][:9_000], keys[1][:9_000] = 1, 2  # more uses than one counter holds
    assert all(np.array_equal(a, b) for a, b in zip(restored(*permuted(*keys, width), width), keys))
    filters = defaultdict(list)
    for part in range(3):
        for shard, f in by_shard(counted(*permuted(*(k[part::3] for k in keys), width)), width, shard_bits):
            filters[shard].append(f)
    found = {}
    for shard, parts in filters.items():
        counts = merged(parts, shard, width, shard_bits)
        found |= dict(zip(zip(*(half.tolist() for half in restored(counts.left, counts.right, width))), counts.uses.tolist()))
    assert found == Counter(zip(*(k.tolist() for k in keys)))


def test_counting_phrases_takes_little_memory():
    """Two tasks of one executor count at the same time, beside Spark itself."""
    rng = np.random.default_rng(1)

    def batches():
        for _ in range(5):
            ids = rng.integers(1, 60_000, 1 << 20).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))], ["ids"])

    tracemalloc.start()
    try:
        assert sum(filters.num_rows for filters in _filled(16, 4, None)(batches())) > 0
        assert tracemalloc.get_traced_memory()[1] < 300e6
    finally:
        tracemalloc.stop()
