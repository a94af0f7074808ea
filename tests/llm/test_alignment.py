import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from bidlens.llm.alignment import BYTE_LEVEL_FILE, PIECE_FILE, alignment_summary, tokenizer_file

from tests.conftest import sf_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def ends(tokens):
    at, out = 0, []
    for t in tokens:
        at += len(t)
        out.append(at)
    return out


def expected(rows):
    """Every pair of tokens compared by its end, with the tokenizers' own libraries."""
    a = tokenizers.Tokenizer.from_file(tokenizer_file(BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_FILE))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    texts, uses = [], Counter()
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        tokens_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        tokens_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        if text and not b"".join(tokens_a) == b"".join(tokens_b) == (" " + text).encode():
            ids_a, ids_b, tokens_a, tokens_b = [], [], [], []
        ends_a, ends_b = ends(tokens_a), ends(tokens_b)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
            links.append((ids_a[k - 1], ids_b[m - 1]))
            i, j = k, m
        uses.update(links)
        texts.append((doc_id, len(ids_a), len(ids_b), groups, links))
    most = Counter()
    for (_, y), n in uses.items():
        most[y] = max(most[y], n)
    return sorted(
        (
            -1 if doc_id is None else doc_id, n_a, n_b, len(groups), len(links),
            sum(uses[link] == most[link[1]] for link in links), sum(uses[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, n_a, n_b, groups, links in texts
    )


def result(df):
    return sorted((-1 if r[0] is None else r[0], *r[1:]) for r in map(tuple, df.collect()))


def test_given_documents(spark):
    docs = spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet")
    assert result(alignment_summary(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_texts_and_rows(documents):
    texts = [
        None, "", " ", "\n\n", "a", "two  spaces ", "tab\there", "naïve Zürich 東京 🎉", "<|endoftext|> <s> </s> <unk> <0x41>",
        "a▁b", "\x00 nul", "é" * 3_000, "x" * 5_000, " " * 5_000 + "end", "It's ab1!? " * 2_000, "\r\n.  ",
    ]
    rows = list(enumerate(texts)) + [(None, "nameless"), (None, "nameless"), (4, "a")]
    df = documents([{"doc_id": i, "text": t} for i, t in rows])
    found = result(alignment_summary(df))
    assert found == expected(rows)
    assert next(r for r in found if r[0] == 9)[1:] == (0, 0, 0, 0, 0, 0, "")  # the mark for a space is not given back
    assert alignment_summary(documents([])).count() == 0
