"""As-of lookup of a timestamp against a short sorted list of instants.

Used to find, for every reading, the first scheduled run that can see it.
The instants come from a schedule (a run log), not from the data, so they
are few; they are compiled into a balanced comparison tree, giving an
O(log n) per-row lookup that stays inside whole-stage code generation and
needs neither a join nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridrollup.functions.buckets import micros_literal


def count_at_or_before(ts: Column, instants_us: Sequence[int]) -> Column:
    """Number of instants <= ``ts`` (instants sorted ascending); NULL for a NULL ts."""
    bounds = list(instants_us)
    if any(a > b for a, b in zip(bounds, bounds[1:])):
        raise ValueError("instants must be sorted ascending")

    def tree(lo: int, hi: int) -> Column:
        # ts is known to be >= bounds[lo-1] and < bounds[hi].
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(ts < micros_literal(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return F.when(ts.isNotNull(), tree(0, len(bounds)))


def lookup_by_index(index: Column, values: Sequence, data_type: str) -> Column:
    """``values[index]`` (0-based) from a literal array; NULL when out of range."""
    arr = F.array(*[F.lit(v).cast(data_type) for v in values])
    return F.when((index >= 0) & (index < len(values)), F.element_at(arr, (index + 1).cast("int")))
