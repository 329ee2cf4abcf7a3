"""A cuckoo filter that fits in one table cell: set membership with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 16-byte key in one of two buckets.

    Answers "maybe" for every key it holds and for about one in 8,000 others.
    """

    def __init__(self, n_keys: int):
        buckets = 1
        while buckets * SLOTS * 0.8 < n_keys:
            buckets *= 2
        self.table = np.zeros((buckets, SLOTS), dtype=np.uint16)

    @classmethod
    def from_bytes(cls, raw: bytes) -> CuckooFilter:
        self = cls(0)
        self.table = np.frombuffer(raw, dtype=np.uint16).reshape(-1, SLOTS).copy()
        return self

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[8:10], "little") or 1
        first = int.from_bytes(key[:8], "little") % len(self.table)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % len(self.table))

    def add(self, key: bytes) -> bool:
        """False when there is no room; the filter must then be built anew, larger."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for turn in range(500):
            slot = turn % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def remove(self, key: bytes) -> None:
        """Remove a key that was added before."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return
        raise KeyError("the key was never added")

    def __contains__(self, key: bytes) -> bool:
        mark, first, second = self._places(key)
        return mark in self.table[first] or mark in self.table[second]
