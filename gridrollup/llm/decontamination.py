"""Search for benchmark items inside documents, allowing for edited words.

An item found with at most ``k`` word edits holds at least one of any ``k + 1``
pieces of it unchanged.  One automaton finds every exact piece in a document,
and Myers' bit-parallel distance checks the words around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrollup.llm.common import staged

# Scripts without spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = "\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\U00020000-\U0003FFFF"
WORD = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")
# Items are searched in blocks of about this many characters: each block is
# small enough to be sent to every task.
BLOCK_CHARS = 20_000_000
MATCHES = "doc_id bigint, item_id bigint, distance int, item_words int, first_word int, last_word int"


def normalized_words(text: str | None) -> list[str]:
    """Words without case and punctuation; in scripts without spaces every character is one."""
    return WORD.findall((text or "").lower())


def closest_end(item: Sequence[str], words: Sequence[str]) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any run of ``words``, and the run's end.

    Myers' algorithm on words: bit i of the vectors tells how the distance
    changes between the first i and i + 1 words of the item.
    """
    where: dict[str, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    rise, fall, distance = full, 0, len(item)
    best = (distance, 0)
    for at, word in enumerate(words, 1):
        same = where.get(word, 0)
        diagonal = (((same & rise) + rise) ^ rise) | same | fall
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1, down << 1
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal & full
        best = min(best, (distance, at))
    return best


class ItemSearch:
    """Finds items (id, text) in word lists, each with at most ``max_edits`` of its words edited."""

    def __init__(self, items: Sequence[tuple[int, str]], max_edits: float, min_words: int):
        self.items: list[tuple[int, list[str], int]] = []
        self.pieces = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = normalized_words(text)
            if len(words) < max(min_words, 1):
                continue
            budget = int(len(words) * max_edits)
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in pairwise(cuts):
                found.setdefault(f" {' '.join(words[start:end])} ", []).append((len(self.items), start))
            self.items.append((item_id, words, budget))
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        if found:
            self.pieces.make_automaton()

    def __call__(self, words: list[str]) -> list[tuple[int, int, int, int, int]]:
        """The closest run of each item found: item id, distance, item words, first and last word."""
        if not self.items:
            return []
        text = f" {' '.join(words)} "
        tried: dict[int, set[int]] = {}
        best: dict[int, tuple[int, int, int]] = {}
        counted = at = 0
        for end, (length, places) in self.pieces.iter(text):
            start = end - length + 1
            at += text.count(" ", counted, start) if start > counted else -text.count(" ", start, counted)
            counted = start
            for i, offset in places:
                _, item, budget = self.items[i]
                begin = at - offset
                if begin in tried.setdefault(i, set()):
                    continue
                tried[i].add(begin)
                low, high = max(0, begin - budget), begin + len(item) + budget
                distance, last = closest_end(item, words[low:high])
                if distance <= budget and (i not in best or distance < best[i][0]):
                    _, back = closest_end(item[::-1], words[low:low + last][::-1])
                    best[i] = (distance, low + last - back, low + last - 1)
        return [(self.items[i][0], d, len(self.items[i][1]), first, last) for i, (d, first, last) in best.items()]


def find_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, min_words: int = 1) -> DataFrame:
    """Benchmark items (item_id, text) contained in documents (doc_id, text).

    Returns one row per document and item found: doc_id, item_id, distance (word
    edits, at most ``max_edits`` of the item's words), item_words, and the first
    and last word of the closest passage.  Case and punctuation don't count.
    Items without words, nulls among them, and those of fewer than
    ``min_words`` are not searched.  A null text contains none, and documents
    that are repeated rows each give their matches.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        held = [tuple(r) for r in part.select("item_id", "text").distinct().collect()]

        def search(batches: Iterator[pa.RecordBatch], held: list = held) -> Iterator[pa.RecordBatch]:
            find = ItemSearch(held, max_edits, min_words)
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                        for match in find(normalized_words(text.as_py()))]
                if rows:
                    types = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                        names=[f.split()[0] for f in MATCHES.split(", ")])

        matches = docs.select("doc_id", "text").mapInArrow(search, MATCHES)
        if blocks > 1:  # search now, so that the driver holds the items of one block only
            matches = staged(matches, "leaks")
        found = matches if found is None else found.union(matches)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, min_words: int = 4) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.

    Items of fewer than ``min_words`` words are left out here: a text can hold
    such a phrase without having the item from the benchmark.
    """
    # Stored, so that Spark knows their size: few ids are sent to the documents, not the documents to them.
    leaked = staged(find_leaks(docs, items, max_edits, min_words).select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["_leaked"]), "left_anti")
