"""Token alignment against plain Python, on small texts made up for this test."""

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sqlferry.llm import token_alignment as T

TEXTS = [
    None, "", " ", "word", "the cat sat on the mat, the cat sat", "the cat sat on the mat, the cat sat", "don't  stop\n\nnow\t!", "é ß ñ 漢字 🙂🙂",
    "<|endoftext|> <s> </s>", "a ▁ mark", "x" * 3000, "the the the the the the the", "zero\x00byte", "tail  ", "ﬁne ½ é",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as spec, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        return spec.read(), model.read()


def expected(texts, spec, model):
    a, b = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in visible)}
    docs = []
    for text in texts:
        sides = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids])
            ids = b.encode(text)
            sides.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in ids])
        if not text or any(b"".join(t for _, t in s) != (" " + text).encode() for s in sides):
            docs.append(None)
            continue
        spans = []
        for side in sides:
            at, out = 0, []
            for i, token in side:
                out.append((i, at, at + len(token)))
                at += len(token)
            spans.append(out)
        links = collections.Counter((i, j) for i, s, e in spans[0] for j, u, v in spans[1] if max(s, u) < min(e, v))
        common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [tuple(",".join(str(i) for i, _, e in side if start < e <= stop) for side in spans) for start, stop in zip([0, *common], common)]
        docs.append((links, len(spans[0]), len(spans[1]), len(groups), ";".join(map("|".join, groups))))
    held = collections.Counter(pair for d in docs if d for pair in d[0])
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    out = []
    for k, d in enumerate(docs):
        if d is None:
            out.append((k, 0, 0, 0, 0, 0, 0, ""))
            continue
        links = d[0].items()
        out.append((
            k, *d[1:4], sum(n for _, n in links), sum(n for p, n in links if held[p] == best[p[0]]), sum(n * held[p] for p, n in links),
            hashlib.sha256(d[4].encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("links", [T.BLOCK_LINKS, 20])
def test_alignment_matches_brute_force(spark, files, monkeypatch, links):
    monkeypatch.setattr(T, "BLOCK_LINKS", links)
    monkeypatch.setattr(T, "TEXTS_BYTES", 50)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string").coalesce(2)
    got = T.align_documents(docs, *files).collect()
    assert sorted(map(tuple, got)) == expected(TEXTS, *files)
    assert T.align_documents(docs.limit(0), *files).count() == 0


def test_document_sets_unpack_as_packed():
    rng = np.random.default_rng(2)
    cells = np.unique(rng.integers(0, 40, 900) ** 2 // 40 * 1000 + rng.integers(0, 1000, 900))
    pair, doc = np.divmod(np.concatenate([cells, 39 * 1000 + np.arange(1000)]), 1000)
    cells = np.unique(pair * 1000 + doc)
    pair, doc = np.divmod(cells, 1000)
    got = T.unpack(T.pack(pair, doc, 40, 1000), 1000)
    assert (got[0] == pair).all() and (got[1] == doc).all()
