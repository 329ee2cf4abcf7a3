"""Reply trees against a plain walk, and formatted texts read back.  All messages are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from gridrollup.llm import chat

SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double"


def test_best_branches_equal_a_plain_walk(spark):
    rng = random.Random(5)
    rows = [(c, i, rng.randrange(max(0, i - 3), i) if i else None, round(rng.random(), 3))
            for c in range(20) for i in range(rng.randint(1, 50))]
    expected = {}
    for c in range(20):
        tree = {i: (p, s) for conv, i, p, s in rows if conv == c}
        branches = []
        for leaf in set(tree) - {p for p, _ in tree.values()}:
            path = [leaf]
            while tree[path[-1]][0] is not None:
                path.append(tree[path[-1]][0])
            branches.append((-sum(tree[i][1] for i in path) / len(path), leaf, path[::-1]))
        expected |= {(c, leaf): list(enumerate(path, 1)) for _, leaf, path in sorted(branches)[:2]}
    found = {}
    for r in chat.best_paths(spark.createDataFrame(rows, SCHEMA), branches=2).collect():
        found.setdefault((r.conv_id, r.leaf_id), []).append((r.position, r.message_id))
    assert {k: sorted(v) for k, v in found.items()} == expected


def test_missing_parents_and_circles(spark):
    rows = [(1, 5, 99, 1.0), (1, 6, 5, None), (2, 1, 2, 1.0), (2, 2, 1, 1.0), (None, 3, None, 1.0)]
    found = chat.best_paths(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.conv_id), r.message_id, r.position) for r in found) == [("1", 5, 1), ("1", 6, 2), ("None", 3, 1)]


def test_control_strings_survive(spark):
    texts = ["<|end|>", "\\<|", "a\\", "<\\|x", "[INST\\]", "<s></s>", "\\\\[/INST]", "<|turn|>assistant<|text|>", "", None]
    turns = [(i % 3, i, role, t) for i, t in enumerate(texts * 2) for role in [("user", "assistant", None)[i % 2 + (i == 7)]]]
    turns += [turns[0], (5, None, "assistant", "no turn")]
    found = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    for conv in {c for c, *_ in turns}:
        own = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv)
        said, trained = "".join(f"{r}\n{x}\n" for _, r, x in own), "".join(x for _, r, x in own if r == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    escaped = spark.createDataFrame([(t,) for t in texts if t], "t string").select(chat.escape(F.col("t"))).collect()
    assert not any(m in r[0] for r in escaped for m in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))
