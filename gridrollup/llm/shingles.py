"""Word shingles of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from gridrollup.llm.common import WHITE_SPACE

# Texts are joined up to about this many bytes before they are hashed together.
CHUNK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[ord(c) for c in WHITE_SPACE]] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all bits (the splitmix64 finish)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class Shingler:
    """Sorted sets of hashed ``size``-word shingles; A-Z count as a-z.

    Words are separated by space and tab to carriage return.  A text with fewer
    words is one shingle, one without words an empty set.
    """

    def __init__(self, size: int):
        self.size = size
        self.base = int(_ODD)
        self.inverse = pow(self.base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def _word_hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every word: a polynomial of its bytes, independent of its place."""
        if len(self.up) <= len(data):
            self.up, self.down = _powers(self.base, len(data)), _powers(self.inverse, len(data))
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + _ODD) * self.up[:len(data)])])
        return starts, _mixed((sums[ends] - sums[starts]) * self.down[starts])

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        joined = b"\n".join(texts)
        starts, words = self._word_hashes(np.frombuffer(joined.lower(), dtype=np.uint8))
        firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        bounds = np.searchsorted(starts, firsts)
        scaled = [words * np.uint64(2 * i + 3) for i in range(self.size)]
        n = max(0, len(words) - self.size + 1)
        whole = _mixed(sum(s[i:i + n] ^ (s[i:i + n] >> np.uint64(29)) for i, s in enumerate(scaled))) if n else words[:0]
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= self.size:
                yield np.unique(whole[low:high - self.size + 1])
            elif high > low:
                short = sum(int(s[low + i]) for i, s in enumerate(scaled[:high - low])) + int(high - low)
                yield _mixed(np.array([short % (1 << 64)], dtype=np.uint64))
            else:
                yield words[:0]

    def __call__(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The set of each text, in order."""
        held: list[bytes] = []
        size = 0
        for text in texts:
            held.append((text or "").encode())
            size += len(held[-1])
            if size >= CHUNK_BYTES:
                yield from self._sets(held)
                held, size = [], 0
        if held:
            yield from self._sets(held)
