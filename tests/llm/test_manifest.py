"""The manifest against a plain tree over small made-up tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridrollup.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """Root and, per node, its siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for path, i in zip(paths, at, strict=True):
            run, slot = runs[i // fanout], i % fanout
            path.append(("".join(run[:slot]), "".join(run[slot + 1:])))
        nodes, at = [_hash(*run) for run in runs], [i // fanout for i in at]
    return nodes[0], paths


@pytest.mark.parametrize(("fanout", "sizes"), [(2, {None: 1, "": 2, "b": 70, "é": 3, "Z": 33}), (3, {"x": 250}), (2, {None: 1})])
def test_equals_a_plain_tree(spark, fanout, sizes):
    rng = random.Random(fanout)
    rows = [(lang, rng.choice([None, *range(40)]), _hash(str(rng.randrange(200))), 7) for lang, n in sizes.items() for _ in range(n)]
    frame = spark.createDataFrame(rows, "lang string, id bigint, leaf string, _n int")
    proven = manifest.build_manifest(frame, "lang", "id", fanout)
    folded = proven.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("siblings")))
    found = sorted((str(r.lang), r._n, str(r.id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in folded.collect())
    assert all(r.folded == r.root for r in folded.collect())

    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for lang in langs]
    trees = [_tree([r[2] for r in group], fanout) for group in groups]
    root, tops = _tree([subroot for subroot, _ in trees], fanout)
    assert found == sorted(
        (str(r[0]), 7, str(r[1]), r[2], subroot, root, path + top)
        for group, (subroot, paths), top in zip(groups, trees, tops, strict=True) for r, path in zip(group, paths, strict=True))


def test_record_digest_tells_nulls_and_borders_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "c"), ("-", "c"), ("é", None)]
    frame = spark.createDataFrame(rows, "a string, b string")
    found = [r[0] for r in frame.select(manifest.record_digest([F.col("a"), F.col("b")])).collect()]
    assert found == [_hash(*("-" if v is None else f"{len(v.encode())}:{v}" for v in r)) for r in rows]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "lang string, id bigint, leaf string")
    assert manifest.build_manifest(frame, "lang", "id").count() == 0
