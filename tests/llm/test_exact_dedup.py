import hashlib
import re
from collections import defaultdict

from bidlens.llm.exact_dedup import exact_duplicates

from tests.conftest import sf_dir


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = {}
    for plain, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(plain.encode()).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_against_grouping_in_memory(spark, documents):
    rows = [(i, t) for i, t in enumerate(["a b", "ab", "a  b", "", None, " \t\x0b", "é ", "é", "x" * 100_000, "a\nb "])]
    for fan_in in (2, 4):
        df = documents([{"doc_id": i, "text": t} for i, t in rows] * 1)
        assert result(exact_duplicates(df, fan_in)) == expected(rows)


def test_given_documents(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").repartition(17)
    assert result(exact_duplicates(docs)) == expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_empty_table_and_repeated_rows(documents):
    assert exact_duplicates(documents([])).count() == 0
    out = exact_duplicates(documents([{"doc_id": None, "text": "a"}, {"doc_id": 1, "text": "a"}, {"doc_id": 1, "text": "a"}])).collect()
    assert len(out) == 3 and {r.keep_id for r in out} == {None} and {r.group_size for r in out} == {3}


def test_one_row_of_equal_texts_is_kept(documents):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (0, "ab"), (None, "c"), (None, "c"), (2, "d")]
    kept = [r for r in exact_duplicates(documents([{"doc_id": i, "text": t} for i, t in rows])).collect() if r.kept]
    assert sorted((r.keep_id or -1, r.group_size) for r in kept) == [(-1, 2), (1, 4), (2, 1)]
    assert all(r.doc_id == r.keep_id for r in kept)
