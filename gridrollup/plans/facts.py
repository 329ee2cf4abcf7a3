"""Regional power facts: full builds, refreshes, backfills, schedule replays.

The facts hold, per (window_start, region_id), mean and peak megawatts, mean
price and the sample count, over every reading the stream ingest stores.  The
hourly fact refreshes with no lookback and the minutely fact reopens the five
minutes before its newest bucket, as the deployed schedule does; both
lookbacks are parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.functions.buckets import grain_seconds
from gridrollup.operators.quality import check_not_null
from gridrollup.operators.refresh import backfill_fact, build_fact, refresh_fact, replay_refresh_runs
from gridrollup.operators.rollups import merge_partials, partials_to_fact
from gridrollup.operators.schedule import (
    RunSchedule, arrivals_by_run, coarser_arrivals, lookback_sweep, plan_schedule, replayed_fact, run_audit,
    sample_gap,
)
from gridrollup.plans.inputs import open_inputs, staged_stream_readings, stream_readings
from gridrollup.schemas import FACT_COLUMNS
from gridrollup.session import work_dir
from gridrollup.sources.tables import FACT_SORT, read_fact, scan_table, write_fact

DEFAULT_LOOKBACK = {"hour": dt.timedelta(0), "minute": dt.timedelta(minutes=5)}
PRIOR_TABLE = {"hour": "fact_hourly_prior", "minute": "fact_minutely_prior"}
NOT_NULL_COLUMNS = ("window_start", "region_id", "avg_megawatts")


def _seed_fact(spark: SparkSession, data_dir: str, grain: str) -> str:
    """Copy the stored prior fact into a fact table this job maintains."""
    path = work_dir(spark, f"fact-{grain}")
    write_fact(scan_table(spark, data_dir, PRIOR_TABLE[grain]), path, grain)
    return path


def _read_back(spark: SparkSession, path: str, grain: str) -> DataFrame:
    return read_fact(spark, path).select(*FACT_COLUMNS)


def build_regional_fact(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    open_inputs(spark)
    path = work_dir(spark, f"fact-{grain}")
    build_fact(stream_readings(spark, data_dir), path, grain)
    return _read_back(spark, path, grain)


def build_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the hourly fact from all stored stream readings."""
    return build_regional_fact(spark, data_dir, "hour")


def build_minutely_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the minutely fact from all stored stream readings."""
    return build_regional_fact(spark, data_dir, "minute")


def refresh_once(spark: SparkSession, data_dir: str, grain: str,
                 lookback: dt.timedelta | None = None) -> DataFrame:
    open_inputs(spark)
    path = _seed_fact(spark, data_dir, grain)
    refresh_fact(spark, stream_readings(spark, data_dir), path, grain,
                 DEFAULT_LOOKBACK[grain] if lookback is None else lookback,
                 state_path=f"{path}_refresh_state")
    return _read_back(spark, path, grain)


def refresh_hourly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental refresh of the stored hourly fact (no lookback)."""
    return refresh_once(spark, data_dir, "hour")


def refresh_minutely_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental refresh of the stored minutely fact (5-minute lookback)."""
    return refresh_once(spark, data_dir, "minute")


def backfill(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    open_inputs(spark)
    path = _seed_fact(spark, data_dir, grain)
    backfill_fact(spark, stream_readings(spark, data_dir), path, grain)
    return _read_back(spark, path, grain)


def backfill_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold a full rebuild into the stored hourly fact, keeping unmatched rows."""
    return backfill(spark, data_dir, "hour")


def backfill_minutely_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold a full rebuild into the stored minutely fact, keeping unmatched rows."""
    return backfill(spark, data_dir, "minute")


def replay_runs(spark: SparkSession, data_dir: str, grain: str,
                lookback: dt.timedelta | None = None) -> DataFrame:
    """Replay the logged refresh runs against one stored fact, run by run."""
    open_inputs(spark)
    path = _seed_fact(spark, data_dir, grain)
    readings = staged_stream_readings(spark, data_dir)
    replay_refresh_runs(spark, readings, scan_table(spark, data_dir, "refresh_runs"), path, grain,
                        DEFAULT_LOOKBACK[grain] if lookback is None else lookback,
                        state_path=f"{path}_refresh_state")
    fact = _read_back(spark, path, grain)
    if grain == "minute":
        check_not_null(fact, NOT_NULL_COLUMNS, strict=True)
    return fact


def refresh_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact after replaying every logged refresh run."""
    return replay_runs(spark, data_dir, "hour")


def refresh_minutely_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minutely fact after replaying every logged refresh run."""
    return replay_runs(spark, data_dir, "minute")


# ---- reports on the end state of the schedule (closed form) -----------------

def _schedules(spark: SparkSession, data_dir: str, *grains: str) -> list[tuple[DataFrame, RunSchedule]]:
    """The prior fact and the planned schedule of each grain; the topic is decoded once."""
    open_inputs(spark)
    runs = scan_table(spark, data_dir, "refresh_runs")
    finest = "minute" if "minute" in grains else "hour"
    arrivals = arrivals_by_run(stream_readings(spark, data_dir, keep_arrival=True), runs, finest)
    out = []
    for grain in grains:
        prior = scan_table(spark, data_dir, PRIOR_TABLE[grain])
        own = arrivals if grain == finest else coarser_arrivals(arrivals, grain)
        out.append((prior, plan_schedule(own, runs, prior, grain)))
    return out


def scheduled_fact(spark: SparkSession, data_dir: str, grain: str,
                   lookback: dt.timedelta | None = None) -> DataFrame:
    """The fact after the logged runs, computed in one pass (closed form)."""
    [(prior, schedule)] = _schedules(spark, data_dir, grain)
    return replayed_fact(prior, schedule, DEFAULT_LOOKBACK[grain] if lookback is None else lookback)


def preview_hourly_fact(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """First rows of the refreshed hourly fact in its key order (region, time)."""
    fact = scheduled_fact(spark, data_dir, "hour")
    return fact.orderBy(*FACT_SORT["hour"]).limit(rows)


def minutely_fact_not_null_tests(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The declared not-null tests on the refreshed minutely fact."""
    return check_not_null(scheduled_fact(spark, data_dir, "minute"), NOT_NULL_COLUMNS, strict)


def late_event_gap(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    """Per bucket: samples in a full rebuild versus samples in the refreshed fact."""
    [(prior, schedule)] = _schedules(spark, data_dir, grain)
    fact = replayed_fact(prior, schedule, DEFAULT_LOOKBACK[grain])
    rebuilt = partials_to_fact(merge_partials(schedule.visible))
    return sample_gap(rebuilt, fact)


def late_event_gap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the hourly refreshes miss, per bucket."""
    return late_event_gap(spark, data_dir, "hour")


def late_event_gap_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the minutely refreshes miss, per bucket."""
    return late_event_gap(spark, data_dir, "minute")


def lookback_sweep_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the minutely fact counts under lookbacks of 0 to 120 minutes."""
    [(_, schedule)] = _schedules(spark, data_dir, "minute")
    steps = [dt.timedelta(minutes=m) for m in range(0, 121, 5)]
    return lookback_sweep(schedule, steps, "lookback_minutes", 60)


def lookback_sweep_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the hourly fact counts under lookbacks of 0 to 48 hours."""
    [(_, schedule)] = _schedules(spark, data_dir, "hour")
    steps = [dt.timedelta(hours=h) for h in range(0, 49)]
    return lookback_sweep(schedule, steps, "lookback_hours", 3600)


def refresh_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run and grain: the mark and cutoff it used, readings that
    first became visible to it, and how many of those it left behind its
    cutoff for good (with the default lookbacks)."""
    parts = []
    for label, (_, schedule) in zip(("hourly", "minutely"), _schedules(spark, data_dir, "hour", "minute")):
        parts.append(run_audit(schedule, DEFAULT_LOOKBACK[schedule.grain])
                     .select(F.lit(label).alias("fact"), "*"))
    return parts[0].unionByName(parts[1])


def fact_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact and region: the newest bucket the refreshed fact holds, the
    newest bucket among readings stored before the last logged run, and the
    lag between them in buckets (positive: the fact is behind).  Regions
    present on one side only get NULL on the other."""
    parts = []
    for label, (prior, schedule) in zip(("hourly", "minutely"), _schedules(spark, data_dir, "hour", "minute")):
        fact = replayed_fact(prior, schedule, DEFAULT_LOOKBACK[schedule.grain])
        newest_fact = fact.groupBy("region_id").agg(F.max("window_start").alias("newest_fact_bucket"))
        newest_data = schedule.visible.groupBy("region_id").agg(F.max("window_start").alias("newest_reading_bucket"))
        step = grain_seconds(schedule.grain)
        lag = ((F.unix_seconds("newest_reading_bucket") - F.unix_seconds("newest_fact_bucket")) / step)
        parts.append(newest_fact.join(newest_data, "region_id", "full_outer")
                     .select(F.lit(label).alias("fact"), "region_id", "newest_fact_bucket",
                             "newest_reading_bucket", lag.cast("long").alias("lag_buckets")))
    return parts[0].unionByName(parts[1])
