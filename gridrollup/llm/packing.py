"""Best-fit packing of tokenized documents into fixed-length sequences.

Packing needs only lengths, and lengths never exceed the capacity.  So the
executors count pieces per length, the driver packs those counts (at most
``capacity`` lengths, whatever the corpus holds), and each piece finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrollup.llm.common import staged

END_OF_DOCUMENT = 0
# Pieces of one length are ranked in this many independent groups.
RANK_GROUPS = 64
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space runs from this length on are encoded apart: the pattern's
# lookahead runs out of stack on a million characters.
LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class TextEncoder:
    """Token ids of texts, however long."""

    def __init__(self, **vocabulary: dict[bytes, int] | dict[str, int]):
        self.texts = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, **vocabulary)
        self.gaps = tiktoken.Encoding("gaps", pat_str=r"\s+", **vocabulary)

    def __call__(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for gap in LONG_GAP.finditer(text):
            # The last character of a gap belongs to the word after it.
            end = gap.end() - (gap.end() < len(text))
            parts += [self._ids(text[at:gap.start()]), self.gaps.encode_to_numpy(text[gap.start():end])]
            at = end
        return np.concatenate([*parts, self._ids(text[at:])]) if parts else self._ids(text)

    def _ids(self, text: str) -> np.ndarray:
        return self.texts.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> TextEncoder:
    """The byte-level BPE of a ``tokenizers`` JSON file whose ids follow merge order.

    The file writes each byte as one printable character: printable Latin-1
    bytes as themselves, the others as the characters from code point 256 on.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return TextEncoder(mergeable_ranks=ranks, special_tokens=special)


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                    keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut documents longer than ``capacity``.

    A document is its token ids and a closing 0; a null text is empty.  All
    pieces of a cut document are full except the first.  ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit numbers;
    ``keep_ids`` adds those bytes as column ``ids``.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder(text.as_py() or "")
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                first = len(ids) % capacity or min(capacity, len(ids))
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for i, (start, end) in enumerate(pairwise(edges)):
                    raw = ids[start:end].tobytes()
                    rows.append((doc_id, i, start, end - start, zlib.crc32(raw), raw)[:len(names)])
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


@dataclass(frozen=True)
class Placement:
    """Where the pieces of one length with ranks from ``first`` on go: ``per_bin``
    side by side from ``offset`` on, in consecutive bins from ``bin`` on."""

    length: int
    first: int
    per_bin: int
    bin: int
    offset: int


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[length]`` pieces of each length into bins of ``capacity``.

    Pieces above a third of the capacity fit at most twice into a bin: from the
    longest on, each is matched with the longest that still fits beside it.
    Shorter pieces then go, longest first, into the tightest gap that holds
    them.  Equal pieces and equal gaps are handled together, so the work
    depends on the capacity, not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    gaps: dict[int, list[tuple[int, int]]] = {}
    placed: dict[int, int] = dict.fromkeys(left, 0)
    out: list[Placement] = []
    bins = 0

    def place(length: int, bin_: int, n_bins: int, per_bin: int, offset: int) -> None:
        out.append(Placement(length, placed[length], per_bin, bin_, offset))
        placed[length] += n_bins * per_bin
        left[length] -= n_bins * per_bin

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for a in large:
        partners = [b for b in large if b <= min(a, capacity - a)]
        while left[a]:
            b = next((b for b in partners if left[b] > (b == a)), None)
            if b is None:
                n, used = left[a], a
                place(a, bins, n, 1, 0)
            elif b == a:
                n, used = left[a] // 2, 2 * a
                place(a, bins, n, 2, 0)
            else:
                n, used = min(left[a], left[b]), a + b
                place(a, bins, n, 1, 0)
                place(b, bins, n, 1, a)
            gaps.setdefault(capacity - used, []).append((bins, n))
            bins += n

    for s in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[s]:
            gap = next((g for g in range(s, capacity) if gaps.get(g)), capacity)
            if gap == capacity:
                start, free = bins, -(-left[s] // (capacity // s))
                bins += free
            else:
                start, free = gaps[gap].pop()
            per_bin = min(gap // s, left[s])
            n = min(free, left[s] // per_bin)
            place(s, start, n, per_bin, capacity - gap)
            gaps.setdefault(gap - per_bin * s, []).append((start, n))
            if free > n:
                gaps.setdefault(gap, []).append((start + n, free - n))
                if gap == capacity:  # the last new bin takes what is left over
                    rest = left[s]
                    gaps[gap].pop()
                    place(s, start + n, 1, rest, 0)
                    gaps.setdefault(capacity - rest * s, []).append((start + n, 1))
    return out


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, start, length, ...).

    ``pieces`` is read twice, so pass a stored table.  Equal lengths are ranked
    in ``RANK_GROUPS`` groups by document, so a length that a third of all
    pieces share is spread over tasks.  Repeated rows are packed like others.
    """
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int"))
    sizes = np.zeros((capacity + 1, RANK_GROUPS), dtype=np.int64)
    # At most capacity * RANK_GROUPS rows, however many pieces there are.
    for length, group, n in grouped.groupBy("length", "_group").count().collect():
        sizes[length, group] = n
    before = np.cumsum(sizes, axis=1) - sizes
    plan = pack_lengths({n: int(c) for n, c in enumerate(sizes.sum(axis=1)) if c}, capacity)
    plan.sort(key=lambda p: (p.length, p.first))
    length, first, per_bin, bin_, offset = (
        np.array([getattr(p, name) for p in plan], dtype=np.int64)
        for name in ("length", "first", "per_bin", "bin", "offset"))
    # Ranks of a length stay below 2**50, so (length, rank) fits one number.
    starts = (length << 50) + first

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def find(size: pd.Series, group: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n = size.to_numpy()
        r = before[n, group.to_numpy()] + rank.to_numpy() - 1
        at = np.searchsorted(starts, (n << 50) + r, side="right") - 1
        bins, slot = np.divmod(r - first[at], per_bin[at])
        return pd.DataFrame({"sequence_id": bin_[at] + bins, "offset": offset[at] + slot * n})

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (grouped.withColumn("_rank", F.row_number().over(order).cast("long"))
            .withColumn("_place", find("length", "_group", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (ids of its document before
    it), length, ids_crc32, sequence_id and offset (its place there; places
    leave no gaps).  An empty table gives no rows.
    """
    return pack_pieces(staged(document_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
