"""The Jaccard join against all pairs, on few large and many small groups."""

import random
import re
from itertools import combinations

import pytest

from gridrollup.llm import components, jaccard_join


def _all_pairs(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("block", "size", "percent"), [(3_000_000, 4, 85), (500, 4, 85), (3_000_000, 5, 80)])
def test_equals_all_pairs(spark, monkeypatch, block, size, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rng = random.Random(block + size)
    rows = [(0, None), (1, ""), (2, "Two words"), (3, "two  WORDS"), (4, " ")]
    for length in (7, 40, 150):
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        for _ in range(50):
            words = list(base)
            for _ in range(rng.randrange(2 + length // 25)):
                words[rng.randrange(length)] = f"x{rng.randrange(9999)}"
            rows.append((len(rows) * 7 + 5, "\n".join(words)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, n bigint")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs, size, percent).collect()}
    expected = _all_pairs(rows, size, percent)
    assert found == expected
    if block > 500:
        kept = jaccard_join.one_of_each_group(docs, size, percent)
        assert {r.doc_id for r in kept.collect()} == {g for _, g in expected.values()}


@pytest.mark.parametrize("words", [8, 200])
def test_texts_of_common_shingles(spark, monkeypatch, words):
    """Texts that are hardly linked but share many shingles; few words give regions of one pivot, many give none."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    rng = random.Random(words)
    rows = [(i, " ".join(f"w{rng.randrange(words)}" for _ in range(rng.choice((3, 12, 30))))) for i in range(300)]
    rows += [(1000 + i, f"{text} again") for i, text in rows[::10]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs, 2, 80).collect()}
    assert found == _all_pairs(rows, 2, 80)


def test_no_documents(spark):
    assert jaccard_join.link_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_nodes_are_not_sent_through_the_driver(spark, monkeypatch):
    plans = []
    staged = components.staged

    def recorded(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, purpose)

    monkeypatch.setattr(components, "staged", recorded)
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a bigint, b bigint")
    assert {tuple(r) for r in components.connected_components(edges).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastHashJoin" in plan for plan in plans)
