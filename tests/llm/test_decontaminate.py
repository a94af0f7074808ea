import hashlib
import re

from bidlens.llm.decontaminate import build_index, contamination, proximity_matches

from tests.conftest import sf_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(docs, items, window=10):
    phrases = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[i : i + window]), set()).add(item_id)
    lengths, out = {len(p) for p in phrases}, {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if ids := phrases.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= ids
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        out[doc_id] = (len(w), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in df.collect()}


def rows(df, key):
    return [(r[key], r.text) for r in df.collect()]


def test_given_documents(spark):
    docs, items = (spark.read.parquet(f"{sf_dir('sf0.01')}/{t}.parquet") for t in ("documents", "benchmark"))
    found = result(contamination(docs, items))
    assert found == expected(rows(docs, "doc_id"), rows(items, "item_id")) and any(r[4] for r in found.values())


def test_short_items_case_and_odd_rows(spark, documents):
    long_item = "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich, the the the."
    items = [(1, "Only three words"), (2, long_item), (10, long_item), (3, ""), (4, None), (5, "solo"), (5, "tu et"), (None, "nameless thing")]
    texts = ["x ONLY-three, words y", "zwölf " + long_item + " tail", "ZWÖLF boxkämpfer jagen", "solo solo tu et", None, "", "a nameless thing", "solo " * 30_000, "the " * 50]
    docs = list(enumerate(texts)) + [(None, "solo")]
    df = documents([{"doc_id": i, "text": t} for i, t in docs])
    given = spark.createDataFrame(items, "item_id bigint, text string")
    assert result(contamination(df, given)) == expected(docs, items)
    assert contamination(documents([]), given).count() == 0
    assert not any(r.contaminated for r in contamination(df, given.limit(0)).collect())


def test_words_near_each_other(spark, documents):
    items = spark.createDataFrame([(1, "quick brown fox")], "item_id bigint, text string")
    docs = documents([{"doc_id": 1, "text": "fox that is brown and quick"}, {"doc_id": 2, "text": "quick fox " + "x " * 20 + "brown"}])
    assert {r.doc_id for r in proximity_matches(build_index(docs, items), 6).collect()} == {1}


def test_rows_that_share_an_id_or_have_none_are_judged_alone(spark, documents):
    items = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    rows = [(7, "one x three"), (7, "y two y"), (7, "one two three"), (None, "one two"), (None, "three"), (None, "one two three"), (8, "one two three")]
    found = contamination(documents([{"doc_id": i, "text": t} for i, t in rows]), items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == sorted(
        (i or 0, len(t.split()), 3 if t == "one two three" else 0) for i, t in rows
    )
