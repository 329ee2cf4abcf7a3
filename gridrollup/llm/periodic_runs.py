"""Stretches of words that repeat with a fixed period, found while reading.

A square is a word sequence that follows itself at once; a run is the longest
stretch in which squares of one smallest period follow each other.
:class:`SquareCatcher` reads a text in pieces.  The text read so far is cut
into blocks of 1, 2, 4, ... words, and every finished block waits for its
return.  With each word that is appended, the words up to it are compared with
the two blocks of every length that lie where the first half of a square would.
A block that returned opens a comparison of the text with itself at that
distance; it lasts as long as the words agree, and covers a run once it is as
long as the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST, _SECOND, _FINISH = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each two neighbouring stretches, equal for equal ones."""
    h = first * _FIRST + second * _SECOND
    h = (h ^ (h >> np.uint64(29))) * _FINISH
    return h ^ (h >> np.uint64(32))


class SquareCatcher:
    """Finds runs in a sequence of word numbers that grows at its end.

    Every append costs about as many array operations as there are block
    lengths, so the work grows with n log n and the pieces may have any size.
    Only periods up to ``longest`` are of interest.
    """

    def __init__(self, longest: int = 1 << 62) -> None:
        self.longest = longest
        self.words = np.empty(1024, np.int64)
        self.size = 0
        # Per block length: names of the stretches that end at the latest words.
        self.names: list[np.ndarray] = []
        # Period -> first word of the agreement that still lasts.
        self.open: dict[int, int] = {}
        # Finished squares: (start, end) -> smallest period.
        self.found: dict[tuple[int, int], int] = {}

    def append(self, piece: np.ndarray) -> None:
        """Read the next words."""
        old, self.size = self.size, self.size + len(piece)
        if self.size > len(self.words):
            self.words = np.concatenate([self.words[:old], np.empty(self.size, np.int64)])
        self.words[old:self.size] = piece
        # Per period: start and end of the agreement that was looked at last.
        latest = {q: self._follow(q, start, old) for q, start in list(self.open.items())}
        fresh, level = piece.astype(np.uint64), 0
        while len(fresh) and (2 << level) - 1 <= self.longest:
            length = 1 << level
            if level == len(self.names):
                self.names.append(np.empty(0, np.uint64))
            names = np.concatenate([self.names[level], fresh])
            self._catch(length, names, len(fresh), latest)
            self.names[level] = names[-5 * length:]
            # Stretches of twice the length that end at the new words.
            known = min(len(fresh), max(0, len(names) - length))
            fresh = _joined(names[len(names) - known - length:len(names) - length], names[len(names) - known:])
            level += 1

    def _catch(self, length: int, names: np.ndarray, n_new: int, latest: dict[int, tuple[int, int]]) -> None:
        """Compare the newest stretches of ``length`` words with the blocks that wait for them."""
        first = self.size - len(names)  # word at which the first named stretch ends
        shift = length - 1 - first  # from a stretch's first word to the place of its name
        begin, stop = max(self.size - n_new - length + 1, 2 * length - 1), self.size - length + 1
        if begin >= stop:
            return
        # Stretches that start in one row of ``length`` words are compared with the
        # same two blocks, whose names are repeated along the row.
        row = (begin + 1) // length
        rows = np.arange(row - 3, (stop + length) // length - 2) * length
        waiting = np.repeat(np.where(rows >= 0, names[np.maximum(rows + shift, 0)], 0), length)[(begin + 1) % length:]
        fresh = names[begin + shift:stop + shift]
        near = np.flatnonzero(waiting[length:][:len(fresh)] == fresh)
        far = np.flatnonzero(waiting[:len(fresh)] == fresh)
        starts = np.concatenate([near, far]) + begin
        blocks = (starts + 1) // length * length - 2 * length
        blocks[len(near):] -= length
        starts, blocks = starts[blocks >= 0], blocks[blocks >= 0]
        periods = starts - blocks
        # Squares of the greater periods hold two neighbouring blocks: wait for the second.
        before = blocks - length
        pair = (before >= 0) & (names[np.maximum(before + shift, 0)] == names[starts - length + shift])
        use = pair | (periods < 3 * length - 1)
        periods, blocks = periods[use], blocks[use]
        if not len(periods):
            return
        known = self._covered(periods, blocks, length, latest)
        order = np.lexsort((blocks[~known], periods[~known]))
        for q, block in zip(periods[~known][order].tolist(), blocks[~known][order].tolist(), strict=True):
            start, end = latest.get(q, (0, 0))
            if start <= block < end:
                continue
            # Backwards to the first word of the agreement, then forwards.
            start = block
            while start and self.words[start - 1] == self.words[start - 1 + q]:
                start -= 1
            latest[q] = self._follow(q, start, block + q)

    def _covered(self, periods: np.ndarray, blocks: np.ndarray, length: int,
                 latest: dict[int, tuple[int, int]]) -> np.ndarray:
        """Which returns lie inside a run whose period divides theirs, and so tell nothing new."""
        runs = self.runs()
        if not runs:
            return np.zeros(len(periods), bool)
        begin, size, period = np.array(runs).T
        end = begin + size
        # Of the runs that begin up to a block: the one that ends last, with the smallest period.
        order = np.lexsort((-period, end))
        rank = np.empty(len(runs), np.int64)
        rank[order] = np.arange(len(runs))
        at = np.searchsorted(begin, blocks, side="right") - 1
        run = order[np.maximum.accumulate(rank)[np.maximum(at, 0)]]
        return ((at >= 0) & (end[run] >= blocks + periods + length) & (periods % period[run] == 0)
                & (periods > period[run]))

    def _follow(self, q: int, start: int, at: int) -> tuple[int, int]:
        """Advance the comparison of period ``q``, which holds from ``start``, over the words from ``at`` on."""
        step = 16
        while at < self.size:
            stop = min(at + step, self.size)
            differs = self.words[at:stop] != self.words[at - q:stop - q]
            if differs.any():
                at += int(differs.argmax())
                self.open.pop(q, None)
                if at - start >= 2 * q:
                    self.found[start, at] = min(q, self.found.get((start, at), q))
                return start, at - q
            at, step = stop, 2 * step
        self.open[q] = start
        return start, at - q

    def runs(self, periods: int = 2, words: int = 2) -> list[tuple[int, int, int]]:
        """Runs (start, length, period) of at least that many ``periods`` and ``words`` so far, in order."""
        found = dict(self.found)
        for q, start in self.open.items():
            if self.size - start >= 2 * q:
                found[start, self.size] = min(q, found.get((start, self.size), q))
        return sorted((s, e - s, q) for (s, e), q in found.items() if e - s >= max(words, periods * q))


def runs_of(texts: list[list[bytes]], periods: int, words: int, piece: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text; all texts are read as one, each closed by a word of its own."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    numbers = dict(zip(dict.fromkeys(chain.from_iterable(texts)), count(len(texts)), strict=False))
    catcher = SquareCatcher(longest=max(map(len, texts)) // periods)
    stream = chain.from_iterable(chain(map(numbers.__getitem__, t), (i,)) for i, t in enumerate(texts))
    for at in range(0, int(ends[-1]), piece):
        catcher.append(np.fromiter(islice(stream, piece), np.int64, min(piece, int(ends[-1]) - at)))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in catcher.runs(periods, words):
        i = int(np.searchsorted(ends, start, side="right"))
        found[i].append((start - (int(ends[i - 1]) if i else 0), length, period))
    return found


def _groups(texts: list[list[bytes]], size: int) -> Iterator[list[list[bytes]]]:
    """Neighbouring texts in groups of at least ``size`` words, but for the last group."""
    group: list[list[bytes]] = []
    n = 0
    for text in texts:
        group.append(text)
        n += len(text)
        if n >= size:
            yield group
            group, n = [], 0
    if group:
        yield group


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return list(compress(words, kept.tolist()))


def find_runs(docs: DataFrame, periods: int = 4, words: int = 6, piece: int = 1 << 16) -> DataFrame:
    """Runs of at least ``periods`` periods and ``words`` words in ``docs`` (doc_id, text).

    Words are separated by space and tab to carriage return.  Returns doc_id,
    ``runs`` (array of start, length and period in words, in order) and
    ``collapsed``: the words, joined by one space, without those that a run
    holds after its first period.  Texts are read ``piece`` words at a time, short ones together.  A
    null or empty text has no runs; every row of ``docs`` gives a row.
    """
    schema = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    runs_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.split() knows exactly the white space named above.
            tokens = [(text.as_py() or b"").split() for text in batch.column(1)]
            found = [runs for group in _groups(tokens, piece) for runs in runs_of(group, periods, words, piece)]
            texts = [b" ".join(_collapsed(t, r) if r else t) for t, r in zip(tokens, found, strict=True)]
            listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(listed, runs_type), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(scan, schema)
