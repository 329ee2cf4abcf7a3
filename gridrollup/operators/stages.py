"""Physical-plan helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Make ``df``'s columns opaque to the optimizer's rewrites below this point.

    Catalyst pushes a filter below the projections that define its columns
    by substituting their expressions.  For an expensive projection (the
    message decoder) that means a filter on ``reject_reason`` re-parses every
    line.  Passing the row through a one-element generator stops that: a
    filter on generated columns stays above the generator.  The generator
    also ends the whole-stage code-generation span, which keeps very wide
    projections from growing past the JVM's 64 KB method limit when fused
    with an aggregate.  It adds no shuffle and keeps the partitioning.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))
