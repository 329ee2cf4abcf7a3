"""Periodic runs against all pairs of places, on short made-up texts over few words."""

import random

import numpy as np

from gridrollup.llm import periodic_runs


def _all_runs(words, periods=2, least=2):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        agree = [a == b for a, b in zip(words, words[q:], strict=False)] + [False]
        start = None
        for i, same in enumerate(agree):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= q:
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items() if e - s >= max(least, periods * q))


def _texts(rng, n):
    for _ in range(n):
        part = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 12))]
        yield ([9] * rng.randrange(3) + part * rng.randrange(1, 6) + part[:rng.randrange(9)]
               + [rng.randrange(3) for _ in range(rng.randrange(20))])


def test_every_piece_size_finds_all_runs():
    rng = random.Random(1)
    for words in _texts(rng, 300):
        catcher, at, size = periodic_runs.SquareCatcher(), 0, rng.choice([1, 4, 99])
        while at < len(words):
            catcher.append(np.array(words[at:at + size]))
            at += size
            assert catcher.runs() == _all_runs(words[:at])


def test_long_texts_of_one_word_take_no_quadratic_time():
    catcher = periodic_runs.SquareCatcher()
    catcher.append(np.zeros(300_000, np.int64))
    assert catcher.runs() == [(0, 300_000, 1)]


def test_documents(spark):
    rng = random.Random(2)
    texts = [" ".join(map(str, words)) for words in _texts(rng, 60)]
    texts += [None, "", " \n", "a b " * 5 + "c", "a b " * 5 + "c", "x y\u0085z " * 6, "w " * 200_000]
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, runs int")
    found = periodic_runs.find_runs(docs, periods=4, words=6, piece=64).collect()
    assert len(found) == len(texts)
    for text, row in zip(texts, found, strict=True):
        words = (text or "").encode().split()
        runs = _all_runs(words, 4, 6) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
