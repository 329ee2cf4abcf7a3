import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gridrollup.functions.buckets import month_key
from gridrollup.operators.quality import DataTestFailure, check_not_null
from gridrollup.operators.refresh import backfill_fact, refresh_fact, replay_refresh_runs
from gridrollup.operators.rollups import regional_rollup
from gridrollup.operators.schedule import arrivals_by_run, lookback_sweep, plan_schedule, replayed_fact
from gridrollup.sources.tables import read_fact

# Seven made-up readings in two batches crossing a month boundary; batch 1
# holds one on-time reading, one exactly on the minutely cutoff and one behind it.
WORKED = [
    (0, "2024-01-31 23:50:10", "NORTH", 100.0, 20.0),
    (0, "2024-01-31 23:58:20", "NORTH", 200.0, 40.0),
    (0, "2024-01-31 23:58:59", "SOUTH", 50.0, 30.0),
    (0, "2024-02-01 00:02:30", "NORTH", 300.0, 60.0),
    (1, "2024-02-01 00:02:45", "NORTH", 500.0, 80.0),
    (1, "2024-01-31 23:57:00", "NORTH", 600.0, 90.0),
    (1, "2024-01-31 23:50:50", "NORTH", 700.0, 50.0),
]
BATCH_SENT = {0: "2024-02-01 00:03:00", 1: "2024-02-01 00:04:00"}


def readings_frame(spark, rows):
    """(batch, time, region, mw, price) rows -> readings with sent_at and yyyymm."""
    df = spark.createDataFrame(
        [(b, t, r, mw, p, BATCH_SENT.get(b, t)) for b, t, r, mw, p in rows],
        "batch int, t string, region_id string, mw double, price double, sent string")
    return df.select(
        F.to_timestamp("t").alias("recorded_at"), "region_id", F.lit("GAS").alias("asset_type"),
        F.col("mw").cast("float").alias("megawatts"), F.col("price").cast("float").alias("pool_price_cad"),
        month_key(F.to_timestamp("t")).alias("yyyymm"), F.to_timestamp("sent").alias("sent_at"))


def as_dict(df):
    return {(r.window_start.strftime("%H:%M"), r.region_id):
            (round(r.avg_megawatts, 3), r.max_megawatts, round(r.avg_price_cad, 3), r.total_samples)
            for r in df.collect()}


def test_worked_example_full_rollup(spark):
    fact = as_dict(regional_rollup(readings_frame(spark, WORKED), "hour"))
    assert fact[("23:00", "NORTH")] == (400.0, 700.0, 50.0, 4)
    assert fact[("23:00", "SOUTH")] == (50.0, 50.0, 30.0, 1)
    assert fact[("00:00", "NORTH")] == (400.0, 500.0, 70.0, 2)


@pytest.mark.parametrize("grain,lookback,expected", [
    ("hour", 0, {("23:00", "NORTH"): (150.0, 200.0, 30.0, 2), ("23:00", "SOUTH"): (50.0, 50.0, 30.0, 1),
                 ("00:00", "NORTH"): (400.0, 500.0, 70.0, 2)}),
    ("minute", 300, {("23:50", "NORTH"): (100.0, 100.0, 20.0, 1), ("23:57", "NORTH"): (600.0, 600.0, 90.0, 1),
                     ("23:58", "NORTH"): (200.0, 200.0, 40.0, 1), ("23:58", "SOUTH"): (50.0, 50.0, 30.0, 1),
                     ("00:02", "NORTH"): (400.0, 500.0, 70.0, 2)}),
])
def test_worked_example_refreshed_per_batch(spark, scratch, grain, lookback, expected):
    readings = readings_frame(spark, WORKED)
    path = f"{scratch}/fact"
    first = refresh_fact(spark, readings.filter("sent_at <= '2024-02-01 00:03:00'"), path, grain, lookback)
    assert first.full_build
    refresh_fact(spark, readings, path, grain, lookback)
    assert as_dict(read_fact(spark, path)) == expected
    # the same refresh again changes nothing
    refresh_fact(spark, readings, path, grain, lookback)
    assert as_dict(read_fact(spark, path)) == expected
    # the closed form over a two-run log agrees
    runs = spark.createDataFrame([(1, "2024-02-01 00:03:30"), (2, "2024-02-01 00:04:30")], "run_id long, s string") \
        .select("run_id", F.to_timestamp("s").alias("started_at"))
    schedule = plan_schedule(arrivals_by_run(readings, runs, grain), runs, None, grain)
    assert as_dict(replayed_fact(None, schedule, lookback)) == expected


def test_retry_reuses_saved_cutoff(spark, scratch):
    readings = readings_frame(spark, WORKED)
    path, state = f"{scratch}/fact", f"{scratch}/state"
    refresh_fact(spark, readings.filter("sent_at <= '2024-02-01 00:03:00'"), path, "minute", 300)
    first = refresh_fact(spark, readings, path, "minute", 300, state_path=state, run_token="r1")
    # a later reading raises the mark; a retry of r1 must still use r1's cutoff
    later = readings_frame(spark, [(1, "2024-02-01 00:30:00", "NORTH", 1.0, 1.0)])
    refresh_fact(spark, readings.unionByName(later), path, "minute", 300)
    again = refresh_fact(spark, readings, path, "minute", 300, state_path=state, run_token="r1")
    assert again.cutoff_us == first.cutoff_us and not again.full_build


def test_empty_newest_date_does_not_hide_the_mark(spark, scratch):
    from gridrollup.operators.refresh import stored_mark_micros
    path = f"{scratch}/fact"
    refresh_fact(spark, readings_frame(spark, WORKED), path, "minute")
    mark = stored_mark_micros(spark, path)
    os.mkdir(f"{path}/window_date=2024-03-01")
    assert mark is not None and stored_mark_micros(spark, path) == mark


def test_strict_not_null_test_fails_on_a_null(spark):
    fact = spark.createDataFrame([("N", 1.0), (None, 2.0)], "region_id string, avg_megawatts double")
    found = check_not_null(fact, ["region_id", "avg_megawatts"]).collect()
    assert [tuple(r) for r in found] == [("region_id", 1, False), ("avg_megawatts", 0, True)]
    with pytest.raises(DataTestFailure, match="region_id"):
        check_not_null(fact, ["region_id"], strict=True)


def test_backfill_keeps_rows_without_readings(spark, scratch):
    path = f"{scratch}/fact"
    readings = readings_frame(spark, WORKED)
    prior = spark.createDataFrame(
        [("2024-01-31 22:00:00", "NORTH", 1.0, 1.0, 1.0, 9), ("2024-01-31 23:00:00", "NORTH", 1.0, 1.0, 1.0, 9)],
        "w string, region_id string, a double, m float, p double, n long",
    ).select(F.to_timestamp("w").alias("window_start"), "region_id", F.col("a").alias("avg_megawatts"),
             F.col("m").alias("max_megawatts"), F.col("p").alias("avg_price_cad"), F.col("n").alias("total_samples"))
    from gridrollup.sources.tables import write_fact
    write_fact(prior, path, "hour")
    backfill_fact(spark, readings, path, "hour")
    got = as_dict(read_fact(spark, path))
    assert got[("22:00", "NORTH")] == (1.0, 1.0, 1.0, 9)
    assert got[("23:00", "NORTH")] == (400.0, 700.0, 50.0, 4)
    backfill_fact(spark, readings, path, "hour")
    assert as_dict(read_fact(spark, path)) == got


def _random_case(spark, seed, n=300):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 31, 20, 0, 0)
    rows = []
    for _ in range(n):
        sent = base + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        late = rnd.choice([rnd.randint(0, 3659), rnd.randint(0, 600), rnd.randint(-300, 0), rnd.randint(0, 3 * 86400)])
        rec = sent - dt.timedelta(seconds=late)
        rows.append((rec.strftime("%Y-%m-%d %H:%M:%S"), rnd.choice(["NORTH", "SOUTH", "", "north"]),
                     round(rnd.uniform(-10, 900), 2), round(rnd.uniform(15, 150), 2),
                     sent.strftime("%Y-%m-%d %H:%M:%S.%f")))
    readings = spark.createDataFrame(rows, "t string, region_id string, mw double, price double, sent string").select(
        F.to_timestamp("t").alias("recorded_at"), "region_id", F.lit("GAS").alias("asset_type"),
        F.col("mw").cast("float").alias("megawatts"), F.col("price").cast("float").alias("pool_price_cad"),
        month_key(F.to_timestamp("t")).alias("yyyymm"), F.to_timestamp("sent").alias("sent_at"))
    starts = sorted(base + dt.timedelta(seconds=rnd.randint(0, 7 * 3600)) for _ in range(5))
    starts.append(starts[2] + dt.timedelta(seconds=30))  # a run repeated right after another
    runs = spark.createDataFrame([(i + 1, s.strftime("%Y-%m-%d %H:%M:%S")) for i, s in enumerate(sorted(starts))],
                                 "run_id long, s string").select("run_id", F.to_timestamp("s").alias("started_at"))
    return readings, runs


@pytest.mark.parametrize("seed,grain,lookback", [(1, "hour", 0), (2, "minute", 300), (3, "minute", 0),
                                                 (4, "hour", 7200)])
def test_closed_form_equals_run_by_run_replay(spark, scratch, seed, grain, lookback):
    readings, runs = _random_case(spark, seed)
    readings = readings.cache()
    path = f"{scratch}/fact"
    replay_refresh_runs(spark, readings, runs, path, grain, lookback, state_path=f"{scratch}/state")
    looped = sorted(tuple(r) for r in read_fact(spark, path).collect())
    schedule = plan_schedule(arrivals_by_run(readings, runs, grain), runs, None, grain)
    closed = sorted(tuple(r) for r in replayed_fact(None, schedule, lookback).collect())
    assert looped == closed
    # the sweep's count under this lookback equals the samples the fact holds
    sweep = lookback_sweep(schedule, [lookback], "lb", 60).collect()[0]
    assert sweep.counted == sum(r[5] for r in looped)
    visible = readings.filter(F.col("sent_at") < runs.agg(F.max("started_at")).first()[0]).count()
    assert sweep.visible == visible
