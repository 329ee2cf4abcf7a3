"""The class language model on small made-up corpora."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridrollup.llm import class_model
from gridrollup.llm.class_model import ClassModel, Units, exchange_classes


def _likelihood(pairs, group):
    k = group.max() + 1
    member = np.eye(k)[group]
    table = member.T @ pairs @ member

    def weight(x):
        return (x * np.log(np.maximum(x, 1))).sum()

    return weight(table) - weight(table.sum(axis=0)) - weight(table.sum(axis=1))


def test_exchange_ends_where_no_single_move_helps():
    pairs = np.random.default_rng(3).poisson(1.5, (12, 12)) * np.random.default_rng(4).integers(0, 9, (12, 12)).astype(float)
    group = exchange_classes(pairs, 4, sweeps=50)
    best = _likelihood(pairs, group)
    assert group[0] == 0 and (group[1:] > 0).all()
    for unit in range(1, 12):
        for other in range(1, 4):
            moved = group.copy()
            moved[unit] = other
            assert _likelihood(pairs, np.append(moved, 3)[:-1] if moved.max() == 3 else moved) <= best + 1e-6


def test_words_used_alike_share_a_class():
    rng, nouns, verbs = random.Random(1), range(1, 8), range(8, 15)
    pairs = np.zeros((15, 15))
    for _ in range(5000):
        text = [0, *(rng.choice(part) for _ in range(3) for part in (nouns, verbs)), 0]
        for pair in zip(text, text[1:], strict=False):
            pairs[pair] += 1
    group = exchange_classes(pairs, 3)
    assert len(set(group[1:8])) == len(set(group[8:])) == 1 and group[1] != group[8]


def test_probabilities_add_up_to_one():
    words = [b"", b"a", b"b", b"cing", b"ding", b"e"]
    units = Units({b"": 0, b"a": 2, b"b": 3}, {b"ing": 4})
    n = np.array([2, 5, 4, 2, 1, 1])
    pairs = np.array([[0, 0, 2, 0, 0], [0, 0, 0, 1, 0], [1, 1, 1, 1, 1], [0, 0, 1, 1, 2], [1, 0, 1, 1, 0]])
    model = ClassModel.fit(pairs, np.array([1, 1, 1, 1, 2]), classes=3)
    assert model.tokens == n.sum() and model.types == 6
    texts = [np.array([1, i]) for i in range(7)]  # word 6 is unseen
    first = model.score([np.array([1])], np.array(units.of(words)), n)[2][0]
    after = model.score(texts, np.array(units.of([*words, b"new"])), np.append(n, 0))[2] - first
    assert math.isclose((10 ** after).sum(), 1)


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CHUNK_TOKENS", 500)
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["The", "the", "cat", "dog", "is\n", "not", "xÉ", f"w{rng.randrange(90)}"]) for _ in range(rng.randrange(60)))
             for _ in range(200)] + [None, "", "same again", "same again", "long text " * 50_000]
    rows = [(None if i % 50 == 7 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, word string")
    found = class_model.score_documents(docs, F.col("doc_id") % 5 == 0, classes=8, share=1 / 50).collect()

    tokens = [((t or "").encode().lower().split() + [b""]) for t in texts]
    held = [r[0] is not None and r[0] % 5 == 0 for r in rows]
    n = Counter(w for words, out in zip(tokens, held, strict=True) if not out for w in words)
    total = sum(n.values())
    expected = Counter(
        (r[0], out, len(words), sum(w in n for w in words), total, round(sum(math.log10((n[w] + 1) / (total + len(n) + 1)) for w in words), 3))
        for r, words, out in zip(rows, tokens, held, strict=True))
    assert Counter((*tuple(r)[:5], round(r.base_score, 3)) for r in found) == expected
    assert all(r.score <= 0 for r in found)
    assert class_model.score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_rare_words_that_end_alike_are_told_apart_by_their_use(spark):
    rng = random.Random(2)
    texts = [f"the {rng.choice(['cat', 'dog', f'n{i % 40}xx', f'n{i % 37}xx'])} to {rng.choice(['run', 'sit', f'v{i % 40}xx', f'v{i % 37}xx'])}"
             for i in range(2000)] + ["the n5xx to v7xx", "the v7xx to n5xx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = class_model.score_documents(docs, F.col("doc_id") >= 2000, classes=8, share=1 / 50)
    score = {r.doc_id: r.score for r in found.where("held_out").collect()}
    assert score[2000] > score[2001] + 2
