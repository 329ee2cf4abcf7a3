"""Closed form of a replayed refresh schedule, in one pass over the readings.

Replaying a run log refresh by refresh costs a few jobs per run.  When only
the end state matters (reports, what-if lookback sweeps), the same result
follows from three facts about the refresh rule:

* The mark seen by run k does not depend on the lookback: it is the prior
  mark raised to the newest bucket among readings visible to earlier runs
  (a refresh always stores the bucket of the newest reading it sees, since
  that reading is never behind its own cutoff's bucket).
* Marks never fall, so cutoffs never fall.
* Let v(r) be the first run that can see reading r.  Runs after v(r) have
  cutoffs at least as late, so r ends up in the final fact exactly when
  cutoff(v(r)) <= bucket(r).  A bucket's final row aggregates those
  readings; a prior row survives when no such reading exists.

v(r) is an as-of lookup of the arrival time against the run starts.  It is
worked out once per reading, and readings are then kept as mergeable partials
per (v, bucket, region): marks, facts and reports all come from that small
table.  Only the per-run marks are collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrollup.functions.buckets import MICROS, bucket_start, grain_seconds
from gridrollup.operators.asof import count_at_or_before, lookup_by_index
from gridrollup.operators.refresh import cutoff_for, lookback_micros
from gridrollup.operators.rollups import merge_partials, partials_to_fact, rollup_partials
from gridrollup.operators.upsert import high_water_mark_micros, upsert_by_key
from gridrollup.schemas import PARTIALS
from gridrollup.session import work_dir
from gridrollup.sources.tables import read_stored

# Stands for "no cutoff" (a full build) in comparisons.
_NO_CUTOFF = -(2 ** 62)


@dataclass(frozen=True)
class RunSchedule:
    """Run starts (ascending, epoch micros), the mark each run sees, and the
    readings as partials per first run that sees them (``run``; the number of
    runs when none does), bucket and region."""
    run_ids: tuple[int, ...]
    starts_us: tuple[int, ...]
    marks_us: tuple[int | None, ...]
    grain: str
    arrivals: DataFrame

    @property
    def runs(self) -> int:
        return len(self.starts_us)

    @property
    def visible(self) -> DataFrame:
        """Partials of the readings that arrived before the last run started."""
        return self.arrivals.filter(F.col("run") < self.runs)

    def cutoffs_us(self, lookback: dt.timedelta | int) -> list[int | None]:
        return [cutoff_for(m, lookback, self.grain) for m in self.marks_us]


def arrivals_by_run(readings: DataFrame, runs: DataFrame, grain: str, arrival_col: str = "sent_at") -> DataFrame:
    """Partials of ``readings`` per first run that sees them, bucket and region, stored."""
    starts = [r["start_us"] for r in _run_log(runs)]
    seen = readings.withColumn("run", count_at_or_before(F.col(arrival_col), starts)).filter(F.col("run").isNotNull())
    path = work_dir(readings.sparkSession, f"arrivals-{grain}")
    rollup_partials(seen, grain, ["run"]).write.parquet(path)
    return read_stored(readings.sparkSession, path, T.StructType([T.StructField("run", T.IntegerType()), *PARTIALS]))


def coarser_arrivals(arrivals: DataFrame, grain: str) -> DataFrame:
    """The same partials for a coarser grain."""
    return merge_partials(arrivals.withColumn("window_start", bucket_start("window_start", grain)),
                          ("run", "window_start", "region_id"))


def _run_log(runs: DataFrame) -> list:
    return (runs.select("run_id", F.unix_micros("started_at").alias("start_us"))
            .orderBy("start_us", "run_id").collect())


def plan_schedule(arrivals: DataFrame, runs: DataFrame, prior_fact: DataFrame | None, grain: str) -> RunSchedule:
    """Marks seen by each run of the log when replayed over ``arrivals``
    (see :func:`arrivals_by_run`)."""
    log = _run_log(runs)
    newest_by_run = dict(arrivals.groupBy("run").agg(F.unix_micros(F.max("window_start"))).collect())
    mark = high_water_mark_micros(prior_fact)
    marks = []
    for k in range(len(log)):
        marks.append(mark)
        mark = max((m for m in (mark, newest_by_run.get(k)) if m is not None), default=None)
    return RunSchedule(tuple(r["run_id"] for r in log), tuple(r["start_us"] for r in log), tuple(marks), grain, arrivals)


def replayed_fact(prior_fact: DataFrame | None, schedule: RunSchedule, lookback: dt.timedelta | int) -> DataFrame:
    """The fact after the last run, equal to replaying the runs one by one."""
    cutoffs = [_NO_CUTOFF if c is None else c for c in schedule.cutoffs_us(lookback)]
    kept = schedule.visible.filter(F.unix_micros("window_start") >= lookup_by_index(F.col("run"), cutoffs, "bigint"))
    fresh = partials_to_fact(merge_partials(kept))
    return fresh if prior_fact is None else upsert_by_key(prior_fact, fresh)


def lookback_sweep(schedule: RunSchedule, lookbacks: Sequence[dt.timedelta | int],
                   label: str, unit_seconds: int) -> DataFrame:
    """Readings counted by the final fact under each lookback.

    A reading in bucket b first seen by run v counts under lookback L when
    floor(mark_v - L) <= b, i.e. L > mark_v - b - grain.  Readings are summed
    per such gap first, so the lookbacks are compared with few rows.
    Columns: ``label`` (int, in ``unit_seconds``), visible, counted, missed.
    """
    marks = [_NO_CUTOFF if m is None else m for m in schedule.marks_us]
    grain_us = grain_seconds(schedule.grain) * MICROS
    mark = lookup_by_index(F.col("run"), marks, "bigint")
    gap = F.when(mark != _NO_CUTOFF, mark - F.unix_micros("window_start") - grain_us).otherwise(_NO_CUTOFF)
    gaps = schedule.visible.groupBy(gap.alias("gap")).agg(F.sum("samples").alias("samples"))
    steps = [lookback_micros(L) for L in lookbacks]
    totals = gaps.agg(F.coalesce(F.sum("samples"), F.lit(0)).alias("visible"), *(
        F.coalesce(F.sum(F.when(F.col("gap") < s, F.col("samples"))), F.lit(0)).alias(f"c{i}") for i, s in enumerate(steps)))
    rows = F.array(*[
        F.struct(F.lit(s // (unit_seconds * MICROS)).cast("int").alias(label),
                 F.col("visible").alias("visible"), F.col(f"c{i}").alias("counted"))
        for i, s in enumerate(steps)])
    return (totals.select(F.inline(rows))
            .select(label, "visible", "counted", (F.col("visible") - F.col("counted")).alias("missed")))


def sample_gap(rebuilt: DataFrame, fact: DataFrame) -> DataFrame:
    """Buckets whose sample count differs between a full rebuild and a fact.

    Columns: window_start, region_id, rebuilt_samples, fact_samples (0 when
    the fact lacks the key), missed_samples.  Keys only in the fact are absent.
    """
    f = fact.select("window_start", "region_id", F.col("total_samples").alias("fact_samples"))
    joined = (rebuilt.select("window_start", "region_id", F.col("total_samples").alias("rebuilt_samples"))
              .join(f, ["window_start", "region_id"], "left")
              .withColumn("fact_samples", F.coalesce("fact_samples", F.lit(0)).cast("long")))
    return (joined.filter(F.col("rebuilt_samples") != F.col("fact_samples"))
            .select("window_start", "region_id", "rebuilt_samples", "fact_samples",
                    (F.col("rebuilt_samples") - F.col("fact_samples")).alias("missed_samples")))


def run_audit(schedule: RunSchedule, lookback: dt.timedelta | int) -> DataFrame:
    """What each run of the log did, for one grain and lookback.

    Columns: run_id, started_at, mark, cutoff (NULL for a full build),
    arrived (readings first visible to this run) and missed (of those, the
    ones behind the run's cutoff: later runs never reopen their buckets, so
    only a backfill brings them in).  The run table is built from the schedule's literals, not collected data.
    """
    cutoffs = schedule.cutoffs_us(lookback)
    cut_or_floor = [_NO_CUTOFF if c is None else c for c in cutoffs]
    behind = F.unix_micros("window_start") < lookup_by_index(F.col("run"), cut_or_floor, "bigint")
    per_run = schedule.visible.groupBy(F.col("run").alias("v")).agg(
        F.sum("samples").alias("arrived"), F.sum(F.when(behind, F.col("samples"))).alias("missed"))
    k = F.col("id").cast("int")
    runs = schedule.arrivals.sparkSession.range(schedule.runs).select(
        k.alias("v"),
        lookup_by_index(k, list(schedule.run_ids), "bigint").alias("run_id"),
        F.timestamp_micros(lookup_by_index(k, list(schedule.starts_us), "bigint")).alias("started_at"),
        F.timestamp_micros(lookup_by_index(k, list(schedule.marks_us), "bigint")).alias("mark"),
        F.timestamp_micros(lookup_by_index(k, cutoffs, "bigint")).alias("cutoff"))
    return (runs.join(F.broadcast(per_run), "v", "left")
            .select("run_id", "started_at", "mark", "cutoff",
                    F.coalesce("arrived", F.lit(0)).cast("long").alias("arrived"),
                    F.coalesce("missed", F.lit(0)).cast("long").alias("missed")))
