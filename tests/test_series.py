"""Series operators against plain loops, on small made-up series."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from gridrollup.operators import timeline
from gridrollup.operators.change_points import best_cut, level_shifts
from gridrollup.operators.clipping import clipped_baseline
from gridrollup.operators.sessions import merge_sessions
from gridrollup.operators.timeline import time_weighted_hourly
from gridrollup.plans import series


def _cost(x, w, cuts):
    edges = [*cuts, len(x)]
    return sum(float(np.sum(w[a:b] * (x[a:b] - np.average(x[a:b], weights=w[a:b])) ** 2)) for a, b in zip(edges, edges[1:], strict=False))


def test_best_cut_equals_exhaustive_search():
    rng = np.random.default_rng(7)
    for _ in range(60):
        n = int(rng.integers(1, 10))
        x, w = np.repeat(rng.integers(0, 4, n), 1) * 10.0 + rng.normal(size=n), rng.integers(1, 9, n).astype(float)
        penalty = float(rng.choice([0.5, 5.0, 80.0]))
        every = [(0, *more) for k in range(n) for more in combinations(range(1, n), k)]
        best = min(every, key=lambda c: (round(_cost(x, w, c) + penalty * len(c), 9), len(c)))
        assert best_cut(x, w, penalty) == list(best)
        assert best_cut(x + 1000, w, penalty) == list(best)
    assert best_cut(np.full(50, 3.3), np.ones(50), 0.0) == [0]


def test_planted_shifts_are_found(spark):
    rng = random.Random(3)
    rows = [(region, i * 3600, level + rng.gauss(0, 5), 4) for region, levels in (("N", (400, 300, 410)), ("S", (50,)))
            for i, level in enumerate(v for v in levels for _ in range(40))]
    frame = spark.createDataFrame(rows, "region_id string, s long, avg_megawatts double, total_samples long")
    found = level_shifts(frame.withColumn("window_start", F.timestamp_seconds("s"))).orderBy("region_id", "first_hour").select(
        "region_id", F.unix_seconds("first_hour") / 3600, F.unix_seconds("last_hour") / 3600, "total_samples").collect()
    assert [tuple(r) for r in found] == [("N", 0, 39, 160), ("N", 40, 79, 160), ("N", 80, 119, 160), ("S", 0, 39, 160)]


def _clipped(values):
    rest = list(values)
    while True:
        mean = math.fsum(rest) / len(rest)
        spread = math.sqrt(math.fsum((v - mean) ** 2 for v in rest) / len(rest))
        near = [v for v in rest if abs(v - mean) <= 3 * spread * (1 + 1e-9)]
        if len(near) == len(rest) or len(set(rest)) == 1:
            return len(values), len(values) - len(rest), round(mean, 6), round(spread, 6)
        rest = near


def test_baseline_equals_a_loop(spark):
    rng, groups = random.Random(5), defaultdict(list)
    for g in range(12):
        groups[g] = [rng.gauss(100, 1 + g) for _ in range(5 * g + 1)] + [100.0 * 4 ** k for k in range(g // 3)]
    groups["ten"] = [0.0] * 9 + [7.0]
    groups["same"] = [0.1] * 30
    rows = [(str(g), v) for g, values in groups.items() for v in values] + [("ten", None), ("none", float("nan"))]
    rng.shuffle(rows)
    found = clipped_baseline(spark.createDataFrame(rows, "g string, value double"), ["g"]).collect()
    assert {r.g: (r.readings, r.excluded, round(r.baseline, 6), round(r.spread, 6)) for r in found} == {
        str(g): _clipped(values) for g, values in groups.items()}


def test_baseline_job_counts_every_value(spark, data_root):
    found = series.seasonal_baseline(spark, f"{data_root}/odd")
    readings = spark.read.parquet(f"{data_root}/odd/grid_readings.parquet").filter("recorded_at IS NOT NULL")
    total = readings.selectExpr("count_if(megawatts IS NOT NULL AND NOT isnan(megawatts)) + "
                                "count_if(pool_price_cad IS NOT NULL AND NOT isnan(pool_price_cad))").first()[0]
    assert found.agg(F.sum("readings")).first()[0] == total
    assert found.filter("hour_of_week NOT BETWEEN 0 AND 167 OR readings <= 10 AND excluded > 0").count() == 0


def test_covered_time_and_repeats(spark):
    day = dt.datetime(2024, 2, 1)
    rows = [("N", "GAS", str(day + dt.timedelta(seconds=s)), float(mw), 1.0) for s, mw in ((0, 10), (900, 20), (9000, 30), (9000, 50))]
    frame = spark.createDataFrame(rows, "region_id string, asset_type string, t string, megawatts double, pool_price_cad double").withColumn(
        "recorded_at", F.to_timestamp("t"))
    once = sorted((r.window_start.hour, r.covered_seconds, round(r.avg_megawatts, 6), r.samples) for r in time_weighted_hourly(frame).collect())
    assert once == [(0, 3600, 17.5, 2), (1, 900, 20.0, 0), (2, 1800, 40.0, 2), (3, 1800, 40.0, 0)]
    twice = sorted((r.window_start.hour, r.covered_seconds, round(r.avg_megawatts, 6), r.samples)
                   for r in time_weighted_hourly(frame.union(frame)).collect())
    assert twice == [(*r[:3], 2 * r[3]) for r in once]


def test_sessions_merge_in_any_order(spark):
    rng = random.Random(9)
    events = [(rng.choice("ab"), rng.randrange(40_000)) for _ in range(300)]

    def sessions(rows):
        return spark.createDataFrame(rows, "k string, s long").select(
            "k", F.timestamp_seconds("s").alias("first_at"), F.timestamp_seconds("s").alias("last_at"), F.lit(1).cast("long").alias("n"))

    def merged(df):
        return merge_sessions(df, ["k"], 300, [F.sum("n").alias("n")])

    expected = []
    for key in "ab":
        times, start = sorted(s for k, s in events if k == key), 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > 300:
                expected.append((key, times[start], times[i - 1], i - start))
                start = i
    parts = merged(merged(sessions(events[:100])).unionByName(sessions(events[200:]))).unionByName(merged(sessions(events[100:200])))
    found = merged(parts).select("k", F.unix_seconds("first_at"), F.unix_seconds("last_at"), "n").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_nearest_in_time_takes_more_tasks_for_more_times(spark, monkeypatch):
    monkeypatch.setattr(timeline, "TASK_TIMES", 2)
    rows = spark.range(40).selectExpr("'N' AS region_id", "'wind' AS asset_type", "timestamp_seconds(id * 1000) AS recorded_at")
    live = rows.filter("unix_seconds(recorded_at) % 3000 = 0")
    found = timeline.nearest_in_time(rows, live, timeline.SERIES, F.struct("recorded_at"))
    gaps = [r[0] for r in found.orderBy("recorded_at").selectExpr("unix_seconds(nearest.recorded_at) - unix_seconds(recorded_at)").collect()]
    assert gaps == [(0, -1000, 1000)[i % 3] for i in range(40)]
    assert ", 28), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
