"""Sessions: events of one key that follow each other closely enough."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrollup.functions.buckets import MICROS, bucket_start


def merge_sessions(sessions: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Sequence[Column] = ()) -> DataFrame:
    """Join sessions (keys, first_at, last_at, ...) of a key that lie at most ``gap_seconds`` apart.

    An event is a session whose first and last time are equal.  ``measures``
    are aggregates that combine the other columns under their own names.  The
    result has the same form and doesn't depend on the order of merges, so
    sessions can be kept up to date by merging new events into stored ones.
    Events are merged within each hour first, so a key's last merge sees few
    rows however many events it has.
    """
    hourly = sessions.withColumn("_hour", bucket_start("first_at", "hour"))
    return _merge(_merge(hourly, [*keys, "_hour"], gap_seconds, measures).drop("_hour"), keys, gap_seconds, measures)


def _merge(sessions: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Sequence[Column]) -> DataFrame:
    ordered = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    reached = F.max(F.unix_micros("last_at")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("first_at") > reached + gap_seconds * MICROS, F.lit(True))
    numbered = sessions.withColumn("_starts", starts.cast("int")).withColumn(
        "_session", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *measures).drop("_session")
