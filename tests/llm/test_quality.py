import numpy as np
import pyarrow as pa
from bidlens.llm.quality import fit_quality, grow_trees, quality_score, text_statistics
from pyspark.sql import functions as F

from tests.conftest import sf_dir


def test_statistics_do_not_depend_on_neighbours():
    texts = ["Plain words, twice twice.", None, "", "ÉTÉ 12%\n", "a" * 3_000_000, "x y x"]
    together = text_statistics(pa.array(texts))
    alone = np.concatenate([text_statistics(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(together, alone) and not together[1:3].any() and np.isfinite(together).all()


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4_000, 5))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    trees = grow_trees(rows[:3_000], labels[:3_000])
    assert ((trees.score(rows[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.95
    assert np.allclose(grow_trees(rows[:9], np.ones(9)).score(rows), 0.95)


def test_scores_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 6, (600, 4)).astype(float)  # few values, so that many lie just on a threshold
    trees = grow_trees(rows, (rows[:, 0] + rows[:, 2] > 5).astype(float), n_trees=7, depth=3)
    for row, score in zip(rows, trees.score(rows)):
        total = trees.base
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{sf_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 2
    trees = fit_quality(docs, labels.where(~held_out))
    scored = docs.where(held_out).join(labels, "doc_id").select("quality", quality_score(F.col("text"), trees).alias("score")).toPandas()
    assert ((scored["score"] >= 0.7) == (scored["quality"] == 1)).mean() > 0.98


def test_odd_rows(spark, documents):
    docs = documents([{"doc_id": 1, "text": None}, {"doc_id": None, "text": ""}, {"doc_id": 2, "text": "fine words"}])
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (9, None)], "doc_id bigint, quality int")
    for given in (labels, labels.limit(0)):
        scores = docs.select(quality_score(F.col("text"), fit_quality(docs, given)).alias("score")).collect()
        assert len(scores) == 3 and all(0 <= r.score <= 1 for r in scores)
    assert documents([]).select(quality_score(F.col("text"), fit_quality(documents([]), labels))).count() == 0
