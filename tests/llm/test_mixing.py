import math
from collections import defaultdict

import pytest
from bidlens.llm.common import unit_hash
from bidlens.llm.mixing import mix_sources, plainness
from pyspark.sql import functions as F

from tests.conftest import sf_dir


def targets(sizes, cap=3):
    """Share the total by weight, capping sources one round after another."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    free, left, out = set(names), sum(sizes.values()), {}
    while free:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * rate > cap * sizes[s]}
        for s in full or free:
            out[s] = cap * sizes[s] if full else weight[s] * rate
        if not full:
            break
        left -= sum(out[s] for s in full)
        free -= full
    return out


def test_targets_and_what_is_taken(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    total, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    rows = mix_sources(docs).collect()
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and r.taken <= 3 * r["size"]
        total[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r["size"])
    wanted = targets(total)
    for r in rows:
        assert r.source_size == total[source[r.doc_id]] and r.target == pytest.approx(wanted[source[r.doc_id]])
    assert all(abs(taken[s] - wanted[s]) <= largest[s] / 2 + 1 for s in total)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_odd_rows(documents):
    assert mix_sources(documents([])).count() == 0
    rows = [{"doc_id": i, "text": "a b", "source": s} for i, s in enumerate(["x", None, "y", None])] + [{"text": None, "source": "z"}]
    out = mix_sources(documents(rows)).collect()
    assert len(out) == 5 and sum(r.target for r in out if r.doc_id in (0, 1, 2)) == pytest.approx(8)


def test_better_documents_are_drawn_more_often(documents):
    rows = [{"doc_id": i, "text": "word word word word" if i % 2 else "#$% #$% ### ***", "source": "ab"[i >= 400]} for i in range(800)]
    taken = {r.doc_id: r.taken for r in mix_sources(documents(rows)).collect() if r.doc_id < 400}
    assert sum(v for k, v in taken.items() if k % 2) > 1.3 * sum(v for k, v in taken.items() if not k % 2)


def test_documents_are_drawn_as_by_a_plain_loop(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    chance, weight = unit_hash(F.lit(0), F.col("doc_id")), plainness(F.col("text"))
    keys = {r.doc_id: (-math.log(r.chance) / r.weight, r.source) for r in docs.select("doc_id", "source", chance.alias("chance"), weight.alias("weight")).collect()}
    by_source = defaultdict(list)
    for r in mix_sources(docs).collect():
        key, source = keys[r.doc_id]
        by_source[source].append((key, r.doc_id, r))
    for rows in by_source.values():
        before = 0
        for _, _, r in sorted(rows, key=lambda x: x[:2]):
            epochs, left = divmod(r.target, r.source_size)
            assert r.copies == epochs + (r["size"] > 0 and before + r["size"] / 2 < left)
            before += r["size"]


def test_a_very_long_text(documents):
    rows = [{"doc_id": 1, "text": "ab " * 1_000_000, "source": "x"}, {"doc_id": 2, "text": "a b", "source": "y"}]
    found = {r.doc_id: r for r in mix_sources(documents(rows)).collect()}
    assert found[1]["size"] == 1_000_000 and found[1].copies == 1 and found[2].copies == 3
