"""Edit distance and benchmark search against brute force."""

import random

from gridrollup.llm import decontamination as dc


def _closest(item, words):
    row = [0] * (len(words) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(words, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row), row.index(min(row))


def test_distance_equals_dynamic_programming():
    rng = random.Random(2)
    for _ in range(2000):
        item = rng.choices("abcd", k=rng.randint(1, 9))
        words = rng.choices("abcd", k=rng.randint(0, 14))
        assert dc.closest_end(item, words) == _closest(item, words)


def test_finds_edited_items_and_nothing_else(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(200)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(5, 60)))) for i in range(30)] + [(90, None), (91, "too short")]
    docs, expected = [(0, None), (1, "")], {}
    for d in range(2, 120):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        if d % 2:
            copy = rng.choice(items[:30])[1].split()
            for _ in range(rng.randint(0, len(copy) // 4)):
                copy[rng.randrange(len(copy))] = "edited"
            words[len(words) // 2:len(words) // 2] = copy
        docs.append((d, ", ".join(words).upper()))
        for i, text in items[:30]:
            item = text.split()
            distance, _ = _closest(item, words)
            if distance <= int(len(item) * 0.2):
                expected[d, i] = distance
    tables = (spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    found = dc.find_leaks(*tables).collect()
    assert {(r.doc_id, r.item_id): r.distance for r in found} == expected
    clean = {r.doc_id for r in dc.without_leaks(*tables).collect()}
    assert clean == {d for d, _ in docs} - {d for d, _ in expected}


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id bigint, text string")
    assert dc.find_leaks(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    clause = "北京是中华人民共和国的首都也是全国政治文化中心"
    items = [(1, "What is 2+2?"), (2, clause), (3, "Paris"), (4, "?!"), (5, "ไทยแลนด์")]
    docs = [(1, "Q: what is 2 + 2", "x", 0), (2, f"据说{clause.replace('全国', '我国')}。", "x", 0), (3, "To Paris, by train", "x", 0),
            (4, "?! no item", "x", 0), (5, "ประเทศไทยแลนด์นี้", "x", 0), (5, "ประเทศไทยแลนด์นี้", "x", 0), (6, "word " * 300_000 + "paris", "x", 0)]
    tables = (spark.createDataFrame(docs, "doc_id bigint, text string, item_id string, distance int"),
              spark.createDataFrame(items, "item_id bigint, text string"))
    found = sorted((r.doc_id, r.item_id, r.distance) for r in dc.find_leaks(*tables).collect())
    assert found == [(1, 1, 0), (2, 2, 1), (3, 3, 0), (5, 5, 0), (5, 5, 0), (6, 3, 0)]
    assert sorted(r.doc_id for r in dc.without_leaks(*tables).collect()) == [3, 4, 6]


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"item number {i} of the benchmark") for i in range(20)], "item_id bigint, text string")
    docs = spark.createDataFrame([(i, f"x item number {i} of the benchmark y") for i in range(0, 40, 3)], "doc_id bigint, text string")
    whole = sorted(map(tuple, dc.find_leaks(docs, items, max_edits=0).collect()))
    monkeypatch.setattr(dc, "BLOCK_CHARS", 100)
    assert sorted(map(tuple, dc.find_leaks(docs, items, max_edits=0).collect())) == whole and len(whole) == 7
