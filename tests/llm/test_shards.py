import zlib
from collections import defaultdict

from bidlens.llm.common import unit_hash
from bidlens.llm.shards import assign_shards, jump_shard
from pyspark.sql import functions as F

from tests.conftest import sf_dir


def test_added_shards_take_rows_only_into_themselves(spark):
    keys = spark.range(20_000)
    for n in (1, 2, 7, 100):
        placed = keys.select(jump_shard(F.col("id"), n).alias("old"), jump_shard(F.col("id"), n + 1).alias("new"))
        rows = placed.groupBy("old", "new").count().collect()
        assert all(r.new in (r.old, n) for r in rows)
        sizes = defaultdict(int)
        for r in rows:
            sizes[r.new] += r["count"]
        mean = 20_000 / (n + 1)
        assert set(sizes) == set(range(n + 1)) and all(abs(s - mean) < 6 * mean**0.5 for s in sizes.values())


def test_slots_sizes_and_checksums(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
    slots = defaultdict(list)
    for r in assign_shards(docs, 24).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(texts)


def test_odd_rows(documents):
    assert assign_shards(documents([]), 3).count() == 0
    rows = assign_shards(documents([{"doc_id": None, "text": None}, {"doc_id": 1, "text": "a"}, {"doc_id": 1, "text": "a"}]), 1).collect()
    assert sorted(r.slot for r in rows) == [0, 1, 2] and sorted(r["size"] for r in rows) == [8, 9, 9]


def test_equals_a_plain_loop_of_jumps(spark):
    shards = 70  # more than the usual number of jumps
    draws = F.array(*[unit_hash(F.col("id"), F.lit(number)) for number in range(1, shards + 1)])
    for r in spark.range(500).select("id", draws.alias("draws"), jump_shard(F.col("id"), shards).alias("shard")).collect():
        at, following, jumps = -1, 0, iter(r.draws)
        while following < shards:
            at, following = following, int((following + 1) / next(jumps))
        assert r.shard == at


def test_a_very_long_text(documents):
    text = "é" * 3_000_000
    (row,) = assign_shards(documents([{"doc_id": 1, "text": text}]), 5).collect()
    assert (row["size"], row.text_crc32, row.slot) == (6_000_008, zlib.crc32(text.encode()), 0)
