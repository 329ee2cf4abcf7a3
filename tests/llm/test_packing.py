"""Packing: ids equal those of the tokenizers library, places are gapless, pieces whole."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridrollup.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "<|endoftext|> a<|endoftext|>b", "é   x\r\n\n  y\x85 z 1²½ ٣", "don't I'LL 'S  \t\t\nx", "😀 👨‍👩‍👧", "a" * 3000]


@pytest.mark.parametrize("capacity", [1, 10, 100, 2048])
def test_every_bin_is_filled_without_gaps(capacity):
    rng = random.Random(capacity)
    counts = {n: rng.randint(0, 40) for n in range(1, capacity + 1) if rng.random() < 0.5} | {capacity: 3}
    plan = defaultdict(list)
    for p in packing.pack_lengths(counts, capacity):
        plan[p.length].append(p)
    bins = defaultdict(list)
    for length, n in counts.items():
        for rank in range(n):
            p = max((p for p in plan[length] if p.first <= rank), key=lambda p: p.first)
            at, slot = divmod(rank - p.first, p.per_bin)
            bins[p.bin + at].append((p.offset + slot * length, length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(length * n for length, n in counts.items())
    assert len(bins) <= 1.1 * total / capacity + 2


def test_pieces_rebuild_each_document(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 2)] + [(0, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string")
    found = packing.pack_documents(docs, TOKENIZER, capacity=16).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 16 or 16
        edges = [0, *range(first, len(ids) + 1, 16)]
        expected += [(str(doc_id), i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
    assert sorted((str(r[0]), *r[1:5]) for r in found) == sorted(expected)
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]


@pytest.mark.parametrize("text", ["a" + " " * 1_200_000 + "b", " \n" * 600_000, "\x1c" + "\t" * 20_000 + "\x85's"])
def test_long_white_space(text):
    expected = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert packing.load_encoder(TOKENIZER)(text).tolist() == expected


def test_no_documents_give_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER).count() == 0
