"""Token alignment against a plain loop over whole texts; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskloom.llm import token_alignment
from riskloom.llm.tokenizer_files import tokenizer_file

ODD = [None, "", " ", "\n", "x", "a▁b", "<|endoftext|> </s>", "a b   c", "日本語 é\tß\r\n  x ", "a" * 3001, "\x00", "the cat\n\nthe  cat"]


def expected(texts):
    one = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    letters = token_alignment._byte_letters()
    docs = []
    for text in texts:
        raw = (" " + text).encode() if text else b""
        a = one.encode(" " + text, add_special_tokens=False) if text else None
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens] if text else []
        b = two.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, two.id_to_piece(i)) for i in b)]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            docs.append(([], [], [], "", 0))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        links = []
        j = 0
        for i, end in enumerate(ends[0]):
            start = end - len(a_bytes[i])
            while ends[1][j] <= start:
                j += 1
            k = j
            while k < len(b) and ends[1][k] - len(b_bytes[k]) < end:
                links.append((a.ids[i], b[k]))
                k += 1
        groups, tied, last = [], 0, 0
        for cut in cuts:
            own = [[str(t) for t, e in zip(ids, side) if last < e <= cut] for ids, side in ((a.ids, ends[0]), (b, ends[1]))]
            groups.append("|".join(map(",".join, own)))
            tied += len(own[0]) * len(own[1])
            last = cut
        docs.append((a.ids, b, links, ";".join(groups), tied))
    held = Counter(pair for d in docs for pair in set(d[2]))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (
            len(a), len(b), groups.count(";") + bool(groups), len(links), tied, sum(held[p] == best[p[0]] for p in links),
            sum(held[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for a, b, links, groups, tied in docs
    ]


@pytest.mark.parametrize("at_once", [2_000_000, 100])
def test_alignment_equals_a_plain_loop(spark, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "COUNTS_AT_ONCE", at_once)
    rng = random.Random(1)
    vocabulary = ["the", "inventory", "naïve", "supply-chain", "2024", "x9", "'s", "don't", "\n", " ", "Zürich", "日本", "=", "\t", " "]
    texts = ODD + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 40))) for _ in range(150)]
    texts += ["".join(rng.choices("aab tehin'so.=  \n\r9é日 　", k=rng.randrange(90))) for _ in range(150)]
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, pairs string")
    found = token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    found = sorted(found.collect(), key=lambda r: r.doc_id)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[c] for c in columns) for r in found] == expected(texts)


def test_product_adds_up_shared_columns():
    rng = np.random.default_rng(2)
    a, b = rng.random((7, 9)) < 0.4, rng.random((9, 5)) < 0.4
    rows = [token_alignment.Rows.sized(m.sum(axis=1), np.nonzero(m)[1]) for m in (a, b)]
    cells = np.zeros((7, 5), dtype=int)
    i, j, values = token_alignment.product(*rows)
    cells[i, j] = values
    assert (cells == a.astype(int) @ b.astype(int)).all()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0
