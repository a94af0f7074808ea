import random
import tracemalloc

import pyarrow as pa

from bidlens.llm.repeats import _anchors, _windows, _without, remove_repeats

from tests.conftest import sf_dir


def expected(rows, window=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").encode().split()
        cut = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                cut[i : i + window] = [True] * window
            seen.add(run)
        kept = b" ".join(w for w, c in zip(words, cut) if not c)
        out[doc_id] = (len(words), sum(cut), kept.decode())
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in df.collect()}


def test_given_documents(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    assert result(remove_repeats(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_shared_passages_of_any_length_and_place(documents):
    rng = random.Random(3)
    vocabulary = ["the", "of", "é", "and", "x"] + [f"w{i}" for i in range(30)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows = []
    for i in range(120):
        low = rng.randrange(40)
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(30))] + passage[low : low + rng.randrange(15, 40)]
        rows.append((i, " \n".join(words + words[: rng.randrange(30)])))
    rows += [(200, "a " * 300), (201, "a " * 19), (202, None), (203, ""), (None, " ".join(passage))]
    assert result(remove_repeats(documents([{"doc_id": i, "text": t} for i, t in rows]))) == expected(rows)


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0


def test_rows_that_share_an_id_or_have_none(documents):
    rng = random.Random(4)
    passage, other, third = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(3))
    rows = [(None, passage + " x " + passage), (None, other), (3, third), (3, third), (3, passage), (4, "y " + other)]
    found = sorted((r.doc_id or 0, r.text) for r in remove_repeats(documents([{"doc_id": i, "text": t} for i, t in rows])).collect())
    assert found == sorted([(0, other), (0, passage + " x"), (3, ""), (3, ""), (3, third), (4, "y")])


def test_working_arrays_stay_small():
    rng = random.Random(5)
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(2000))
    docs = pa.table({"doc_id": range(300), "text": [text] * 300, "runs": [[1900]] * 300, "cuts": [[1900]] * 300})
    for step in (_anchors(20, 8), _windows(20), _without):
        tracemalloc.start()
        made = [batch.nbytes for batch in step(iter(docs.to_batches()))]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(made) > 10 and peak < 40 << 20
