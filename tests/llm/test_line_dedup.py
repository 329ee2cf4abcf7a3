"""Line dedup against a plain count, and its reversal."""

import random
import re
from collections import Counter

from gridrollup.llm.cuckoo import CuckooFilter
from gridrollup.llm.line_dedup import LineIndex

SCHEMA = "doc_id bigint, text string, n_lines string"


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def _expected(rows, counted, least):
    counts = Counter(k for _, t, _ in counted for k in {_key(x) for x in (t or "").split("\n")} if k)
    return sorted((str(i), "\n".join(x for x in (t or "").split("\n") if counts[_key(x)] < least)) for i, t, _ in rows)


def _rows(n, seed):
    rng = random.Random(seed)
    lines = ["Menu", " menu\t", "ÄÖ", "äö", "", "  ", "a\x85", "shared line", "x" * 5000]
    return [(i, "\n".join(rng.choices([*lines, f"own {i}"], k=rng.randint(1, 6))), None) for i in range(n)] + [
        (None, None, None), (1, "", None), (2, "Menu\r\nown", None)]


def test_insert_and_delete_follow_a_plain_count(spark):
    first, second = _rows(40, 1), _rows(30, 2)
    index = LineIndex(spark, min_documents=5, shards=3)
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (first, second)]

    def cleaned():
        return sorted((str(r.doc_id), r.text) for r in index.clean(tables[0]).collect())

    index.insert(tables[0])
    alone = cleaned()
    assert alone == _expected(first, first, 5)
    index.insert(tables[1])
    assert cleaned() == _expected(first, first + second, 5)
    index.delete(tables[1])
    assert cleaned() == alone


def test_cleaning_before_any_insert_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "a\na", None), (2, None, None)], SCHEMA)
    found = LineIndex(spark).clean(docs).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in found] == [("a\na", 2, 0), ("", 1, 0)]


def test_filter_holds_what_was_added_and_not_removed():
    rng = random.Random(3)
    keys = [rng.randbytes(16) for _ in range(2000)]
    held = CuckooFilter(4000)
    assert all(held.add(k) for k in keys)
    for k in keys[:1000]:
        held.remove(k)
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert all(k in held for k in keys[1000:])
    assert sum(k in held for k in keys[:1000]) < 10
