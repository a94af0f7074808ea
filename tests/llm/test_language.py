from itertools import product

import numpy as np
import pyarrow as pa
from bidlens.llm.language import fit_field, fit_language, text_language, word_chances
from pyspark.sql import functions as F

from tests.conftest import sf_dir


def test_forward_backward_against_all_paths():
    rng = np.random.default_rng(1)
    scores, start, move = rng.normal(size=(7, 3)), rng.random(3) + 0.1, rng.random((3, 3)) + 0.1
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    chances, moves, total = np.zeros((7, 3)), np.zeros((3, 3)), 0.0
    for path in product(range(3), repeat=7):
        weight = np.exp(scores[range(7), path].sum())
        for t in range(7):
            weight *= start[path[t]] if first[t] else move[path[t - 1], path[t]]
        total += weight
        for t in range(7):
            chances[t, path[t]] += weight
            if not first[t]:
                moves[path[t - 1], path[t]] += weight
    found = word_chances(scores, first, start, move)
    assert np.allclose(found[0], chances / total) and np.allclose(found[1], moves / total)


def test_code_switched_words_follow_their_neighbours():
    # Made-up words: two languages with their own letters, which share the word "mi".
    rng = np.random.default_rng(0)
    def make(letters):
        return ["".join(rng.choice(list(letters), 4)) if rng.random() > 0.2 else "mi" for _ in range(400)]

    model = fit_field([make("abcd"), make("wxyz")], ["north", "south"])
    words = ["abca", "mi", "dcba", "bcda", "wxyz", "zyxw", "mi", "yxwz"]
    chances, _ = word_chances(model.word_scores(pa.array(words)), np.arange(8) == 0, np.exp(model.start), np.exp(model.move))
    assert chances.argmax(1).tolist() == [0, 0, 0, 0, 1, 1, 1, 1]


def test_held_out_documents(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    model = fit_language(docs.where("doc_id % 3 <> 1"))
    found = docs.where("doc_id % 3 = 1 and lang is not null").select("lang", text_language(F.col("text"), model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.97 and all(0 <= r.found.score <= 1 for r in found)


def test_odd_rows(documents):
    train = [{"doc_id": i, "text": "der und die " * 9, "lang": "de"} for i in range(3)] + [{"doc_id": 5, "lang": "xx"}, {"doc_id": 6, "text": "?"}]
    texts = [None, "", "12 %", "die und der", "und " * 100_000]
    asked = documents([{"doc_id": i, "text": t} for i, t in enumerate(texts)])
    found = [r.found for r in asked.select("doc_id", text_language(F.col("text"), fit_language(documents(train))).alias("found")).orderBy("doc_id").collect()]
    assert [r.lang for r in found] == ["und", "und", "und", "de", "de"] and [r.score for r in found[:3]] == [0, 0, 0]
    untrained = fit_language(documents([]))
    assert {r.found.lang for r in asked.select(text_language(F.col("text"), untrained).alias("found")).collect()} == {"und"}


def test_sample_of_very_long_texts_is_bounded(spark, monkeypatch):
    taken = {}
    monkeypatch.setattr("bidlens.llm.language.fit_field", lambda texts, langs: taken.update(zip(map(len, texts), langs)))
    rows = [(1, "one two", "en"), (2, "a b c " * 50_000, "en"), (3, "un deux trois " * 9_000, "fr"), (4, None, "fr")]
    fit_language(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample_bytes=1_000)
    assert taken == {2: "en", 27_000: "fr"}
