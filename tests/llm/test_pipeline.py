from corpus_pipeline import STAGES, drop_benchmark_passages, keep_one_of_near_duplicates, mix_sources, run

from tests.conftest import sf_dir


def test_stages_filter_and_keep_columns(spark):
    folder = sf_dir("sf0.01")
    docs = spark.read.parquet(folder + "/documents.parquet")
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count()
    out = run(spark, folder)
    assert out.columns == [*docs.columns, "shard"] and out.where("shard not between 0 and 23").count() == 0


def test_odd_rows(spark, documents):
    rows = [{"doc_id": i, "text": f"some plain words number {i} of this text and a few more", "source": "s"} for i in range(20)]
    rows += [{"doc_id": None, "text": "a row without an id"}, {"doc_id": 3, "text": rows[3]["text"]}, {"doc_id": 30}, {"doc_id": 31, "text": "x " * 50_000}]
    for docs in (documents(rows), documents([])):
        for _, stage in STAGES:
            docs = stage(spark, docs, sf_dir("sf0.01")).checkpoint()
        assert "shard" in docs.columns


def test_one_row_of_each_group_of_near_duplicates_stays(spark, documents):
    texts = ["one text about rivers and the towns on them", "another about planes, with nothing in common"]
    rows = [{"doc_id": i, "text": texts[i % 2], "source": "s"} for i in (0, 1, 0, 1, 2, 3)]
    rows += [{"text": texts[0]}, {"text": "only rows without an id say this much"}, {"text": "only rows without an id say this much"}]
    kept = keep_one_of_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept) == [
        (False, 0, texts[0]),
        (False, 1, texts[1]),
        (True, 0, "only rows without an id say this much"),
    ]


def test_benchmark_passages_are_dropped_row_by_row(spark, documents, scratch):
    passage = "which river runs through the three largest towns of the north"
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [{"text": f"quoted: {passage}"}, {"text": "clean, without an id"}, {"doc_id": 1, "text": passage}, {"doc_id": 1, "text": "clean, with the same id"}]
    kept = drop_benchmark_passages(spark, documents(rows), scratch).collect()
    assert sorted(r.text for r in kept) == ["clean, with the same id", "clean, without an id"]


def test_rows_without_an_id_are_mixed_one_by_one(spark, documents):
    rows = [{"text": f"w{i} " * 10, "source": source} for source in "ab" for i in range(100)]
    taken = {source: 10 * n for source, n in mix_sources(spark, documents(rows), "").groupBy("source").count().collect()}
    assert abs(taken["a"] - 2000 / 3) <= 10 and abs(taken["b"] - 4000 / 3) <= 10
