"""Incremental maintenance of the regional power facts.

A refresh recomputes every bucket from a cutoff on and upserts it by
(window_start, region_id): the cutoff is the newest stored bucket minus a
lookback, floored to the grain so a partially seen bucket never replaces a
complete one.  Readings behind the cutoff are ignored even when their bucket
is missing; a longer lookback or a backfill repairs them.

Storage is plain Parquet partitioned by ``window_date``.  A refresh reads only
the date partitions its delta touches and replaces just those partitions.  The cutoff is saved under the run's
token before anything is written, so a retried run reuses it.  Writes are
not atomic across partitions: one writer per fact is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.functions.buckets import MICROS, floor_micros, micros_literal
from gridrollup.operators.rollups import regional_rollup
from gridrollup.operators.upsert import high_water_mark_micros, upsert_by_key
from gridrollup.sources.tables import (
    FACT_PARTITION, FACT_STORED, overwrite_fact_dates, read_fact, write_fact,
)
from gridrollup.schemas import FACT, FACT_KEYS
from gridrollup.sources.control import partition_values, read_json, write_json_once

@dataclass(frozen=True)
class RefreshOutcome:
    """What one refresh did: the mark it saw, the cutoff it used (epoch micros)."""
    run_token: str
    mark_us: int | None
    cutoff_us: int | None
    full_build: bool


def lookback_micros(lookback: dt.timedelta | int) -> int:
    if isinstance(lookback, dt.timedelta):
        return int(lookback // dt.timedelta(microseconds=1))
    return int(lookback) * MICROS


def stored_mark_micros(spark: SparkSession, fact_path: str) -> int | None:
    """Newest bucket start in a stored fact (epoch micros); None when the fact
    is missing or empty.

    The newest bucket lies in the newest date partition that has rows, so one
    folder listing picks that partition and only it is aggregated.
    """
    dates = partition_values(spark, fact_path, FACT_PARTITION)
    for newest in sorted((dt.date.fromisoformat(d) for d in dates), reverse=True):
        stored = spark.read.schema(FACT_STORED).parquet(fact_path)
        mark = high_water_mark_micros(stored.filter(F.col(FACT_PARTITION) == F.lit(newest)))
        if mark is not None:
            return mark
    return None


def cutoff_for(mark_us: int | None, lookback: dt.timedelta | int, grain: str) -> int | None:
    """Mark minus lookback, floored to the grain; None means a full build."""
    if mark_us is None:
        return None
    return floor_micros(mark_us - lookback_micros(lookback), grain)


def since_cutoff(readings: DataFrame, cutoff_us: int, time_col: str = "recorded_at") -> DataFrame:
    """Readings at or after the cutoff; adds a month predicate when the table
    is month-partitioned so whole folders are pruned."""
    out = readings.filter(F.col(time_col) >= micros_literal(cutoff_us))
    if "yyyymm" in readings.columns:
        d = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cutoff_us)
        out = out.filter(F.col("yyyymm") >= d.year * 100 + d.month)
    return out


def build_fact(readings: DataFrame, fact_path: str, grain: str) -> None:
    """First or full build: the whole rollup replaces any stored content."""
    write_fact(regional_rollup(readings, grain), fact_path, grain)


def upsert_into_fact(spark: SparkSession, delta: DataFrame, fact_path: str, grain: str) -> None:
    """Upsert fact rows by key, rewriting only the date partitions they touch.

    The delta (already aggregated, so small) is cached while its dates are
    collected; only those date partitions of the stored fact are read
    (partition pruning), merged with the delta by key, and replaced with a
    dynamic partition overwrite.  The overwrite replaces a partition only at
    job commit, after every task has read it, so reading and rewriting the
    same partitions in one job is safe, also when tasks are retried.
    """
    current = read_fact(spark, fact_path)
    if current is None:
        write_fact(delta, fact_path, grain)
        return
    delta = delta.select(*FACT.fieldNames()).persist()
    try:
        dates = [r[0] for r in delta.select(F.to_date("window_start")).distinct().collect()]
        if not dates:
            return
        touched = (spark.read.schema(FACT_STORED).parquet(fact_path)
                   .filter(F.col(FACT_PARTITION).isin(dates)).select(*FACT.fieldNames()))
        overwrite_fact_dates(upsert_by_key(touched, delta, FACT_KEYS), fact_path, grain)
    finally:
        delta.unpersist()


def _state_file(state_path: str, token: str) -> str:
    return f"{state_path}/run={token}.json"


def _saved_state(spark: SparkSession, state_path: str, token: str) -> RefreshOutcome | None:
    saved = read_json(spark, _state_file(state_path, token))
    if saved is None:
        return None
    return RefreshOutcome(token, saved["mark_us"], saved["cutoff_us"], bool(saved["full_build"]))


def _save_state(spark: SparkSession, state_path: str, outcome: RefreshOutcome) -> None:
    write_json_once(spark, _state_file(state_path, outcome.run_token),
                    {"mark_us": outcome.mark_us, "cutoff_us": outcome.cutoff_us,
                     "full_build": outcome.full_build})


def refresh_fact(spark: SparkSession, readings: DataFrame, fact_path: str, grain: str,
                 lookback: dt.timedelta | int = 0, state_path: str | None = None,
                 run_token: str | None = None, time_col: str = "recorded_at") -> RefreshOutcome:
    """One incremental refresh of a stored fact from ``readings``.

    A missing or empty fact gets a full build.  Otherwise the buckets from the
    cutoff on are recomputed and upserted.  With ``state_path``, the cutoff is
    stored under ``run_token`` before writing and reused when the same token
    runs again (a retry), so the retry recomputes exactly the same buckets.
    Repeating a refresh with the same readings changes nothing.
    """
    token = run_token or uuid.uuid4().hex
    outcome = _saved_state(spark, state_path, token) if state_path else None
    if outcome is None:
        mark = stored_mark_micros(spark, fact_path)
        cutoff = cutoff_for(mark, lookback, grain)
        outcome = RefreshOutcome(token, mark, cutoff, cutoff is None)
        if state_path:
            _save_state(spark, state_path, outcome)
    if outcome.full_build:
        build_fact(readings, fact_path, grain)
    else:
        delta = regional_rollup(since_cutoff(readings, outcome.cutoff_us, time_col), grain)
        upsert_into_fact(spark, delta, fact_path, grain)
    return outcome


def backfill_fact(spark: SparkSession, readings: DataFrame, fact_path: str, grain: str) -> None:
    """Fold a full rebuild into the stored fact: buckets with readings take the
    rebuilt values, stored buckets without readings survive.  Only the dates
    holding readings are rewritten."""
    upsert_into_fact(spark, regional_rollup(readings, grain), fact_path, grain)


def replay_refresh_runs(spark: SparkSession, readings: DataFrame, runs: DataFrame, fact_path: str,
                        grain: str, lookback: dt.timedelta | int = 0, state_path: str | None = None,
                        arrival_col: str = "sent_at") -> list[RefreshOutcome]:
    """Replay a refresh schedule against one stored fact, run by run.

    ``runs`` is the run log (run_id, started_at).  Run k sees only readings
    whose ``arrival_col`` is earlier than its start.  The log is a schedule,
    so it is small; it is the only thing collected.  ``readings`` should be
    materialized (a stored table), since every run scans it.
    """
    schedule = (runs.select("run_id", F.unix_micros("started_at").alias("start_us"))
                .orderBy("start_us", "run_id").collect())
    outcomes = []
    for run in schedule:
        visible = readings.filter(F.col(arrival_col) < micros_literal(run["start_us"]))
        outcomes.append(refresh_fact(spark, visible, fact_path, grain, lookback, state_path,
                                     run_token=f"run-{run['run_id']}-{run['start_us']}"))
    return outcomes
