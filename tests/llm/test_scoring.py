import math
from collections import Counter

import numpy as np
import pytest
from bidlens.llm import recurrent
from bidlens.llm.recurrent import END, STATE, GatedModel
from bidlens.llm.scoring import fit_language_model, score_texts
from pyspark.sql import functions as F

from tests.conftest import sf_dir

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [w.decode() for w in (text or "").translate(UPPER).encode().split()] + ["\n"]


def base_scores(train, texts):
    """Tokens, known tokens and the score that counts alone give each text."""
    uses = Counter(t for text in train for t in tokens(text))
    everything = sum(uses.values()) + len(uses) + 1
    return [
        (len(tokens(t)), sum(uses[w] > 0 for w in tokens(t)), sum(math.log10((uses[w] + 1) / everything) for w in tokens(t)))
        for t in texts
    ]


def some_model():
    return GatedModel.untrained(np.arange(500.0), seed=1)


def one_by_one(model, text):
    """Each token's log-probability, step by step in double precision."""
    w = {name: view.astype(float) for name, view in model._views.items()}
    h, before, out = np.zeros(STATE), END, []
    for token in text:
        x, u = w["inputs"][before] @ w["gates_in"] + w["gates_bias"], h @ w["gates_state"]
        keep, reset = (1 / (1 + np.exp(-(x + u)[part])) for part in (slice(0, STATE), slice(STATE, 2 * STATE)))
        h = (1 - keep) * np.tanh(x[2 * STATE :] + reset * u[2 * STATE :]) + keep * h
        c, place = divmod(token, recurrent.CLASS_SIZE)
        classes, places = h @ w["classes"] + w["classes_bias"], h @ w["tokens"][c] + w["tokens_bias"][c]
        out.append(classes[c] - np.log(np.exp(classes).sum()) + places[place] - np.log(np.exp(places).sum()))
        before = token
    return out


def test_lanes_carry_whole_texts():
    rng, model = np.random.default_rng(2), some_model()
    texts = [[*rng.integers(1, recurrent.TOKENS, n), END] for n in (0, 3, 700, 1, 40, 0, 12)]
    first = np.cumsum([0, *map(len, texts)])
    for lanes in (1, 3, 100):
        found = model.log_likelihoods(np.concatenate(texts), first, lanes)
        assert np.allclose(found, np.concatenate([one_by_one(model, t) for t in texts]), atol=2e-4)


def test_gradient_matches_differences():
    model = GatedModel(some_model().vector.astype(float))
    rng = np.random.default_rng(3)
    window = rng.integers(0, 90, (6, 3)), rng.integers(0, 90, (6, 3)), rng.random((6, 3)) < 0.3, rng.normal(size=(3, STATE))
    gradient, at = model.gradient(*window)[0], 0
    for shape in recurrent._SHAPES.values():
        i = at + int(np.argmax(np.abs(gradient[at : at + int(np.prod(shape))])))
        at += int(np.prod(shape))
        value, losses = model.vector[i], []
        for step in (1e-5, -1e-5):
            model.vector[i] = value + step
            losses.append(model.gradient(*window)[2])
        model.vector[i] = value
        assert gradient[i] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4)


def test_gradient_of_many_lanes_is_the_mean_of_theirs():
    model = GatedModel(some_model().vector.astype(float))
    rng = np.random.default_rng(4)
    ids, targets, fresh = rng.integers(0, recurrent.TOKENS, (16, 40)), rng.integers(0, recurrent.TOKENS, (16, 40)), rng.random((16, 40)) < 0.2
    state = rng.normal(size=(40, STATE))
    gradient, after, loss = model.gradient(ids, targets, fresh, state)
    alone = [model.gradient(ids[:, i : i + 1], targets[:, i : i + 1], fresh[:, i : i + 1], state[i : i + 1]) for i in range(40)]
    assert np.allclose(gradient, np.mean([x[0] for x in alone], 0), atol=1e-12)
    assert np.allclose(after, np.concatenate([x[1] for x in alone])) and loss == pytest.approx(np.mean([x[2] for x in alone]))


def test_given_documents(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    rows, train = docs.collect(), docs.where(~held_out)
    found = {r.doc_id: r for r in score_texts(docs, fit_language_model(train, trained_one_in=1, learner_words=100_000)).collect()}
    for r, (n, known, base) in zip(rows, base_scores([r.text for r in train.collect()], [r.text for r in rows])):
        got = found[r.doc_id]
        assert (got.n_tokens, got.n_known) == (n, known) and got.base_score == pytest.approx(base, rel=1e-9)
    new = [found[r.doc_id] for r in docs.where(held_out).collect()]
    assert sum(r.score for r in new) > 0.95 * sum(r.base_score for r in new)


def test_probabilities_of_all_one_word_texts_add_up(documents):
    """Over every known word and one unknown, the second token being the end or not, nothing is lost or gained."""
    corpus = [{"text": "a b c a"}, {"text": "a " * 30}, {"text": None}]
    model = fit_language_model(documents(corpus), trained_one_in=1)
    spread = GatedModel(model.vector)
    slots = np.array([END, *range(1, recurrent.TOKENS)])
    each = np.exp([spread.log_likelihoods(np.array([s]), np.array([0, 1]))[0] for s in slots])
    assert each.sum() == pytest.approx(1, abs=1e-3)


def test_odd_rows(documents):
    texts = ["A b  a\tc", None, "", " ", "x" * 100, "x" * 100 + " a", "word " * 20_000, "é É", "new words only"]
    rows = [{"doc_id": i, "text": t} for i, t in enumerate(texts)] + [{"text": "a"}, {"text": "a"}]
    train = documents(rows[:7])
    for learned in (train, documents([])):
        found = score_texts(documents(rows), fit_language_model(learned, trained_one_in=1)).collect()
        wanted = base_scores([r.text for r in learned.collect()], [r["text"] for r in rows])
        key = lambda r: (r[0], r[1], round(r[2], 6))
        assert sorted(key((r.n_tokens, r.n_known, r.base_score)) for r in found) == sorted(map(key, wanted))
        assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert score_texts(documents([]), fit_language_model(train)).count() == 0


def test_every_text_trains_the_network(documents):
    corpus = documents([{"text": f"a b{i % 7} c"} for i in range(60)])
    assert np.array_equal(fit_language_model(corpus).vector, fit_language_model(corpus, trained_one_in=1).vector)
