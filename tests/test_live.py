"""Sinks that keep quantiles, episodes, alarms and matches current: replays, restarts and any order.  All messages are made up."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridrollup.plans import streams
from gridrollup.plans.inputs import stream_readings
from gridrollup.schemas import READINGS_INPUT
from gridrollup.streaming.episodes import SilenceSink, SpikeSink
from gridrollup.streaming.ingest import QuantileFactSink, process_batch
from gridrollup.streaming.matching import COUNTS, FeedMatch, count_near
from tests.conftest import messages_frame

START = dt.datetime(2024, 2, 1)


def _message(sent, at=None, region="N", price=1.0):
    body = {"recorded_at": (START + dt.timedelta(seconds=sent if at is None else at)).isoformat(), "region_id": region,
            "asset_type": "GAS", "megawatts": 5, "pool_price_cad": price}
    return str(START + dt.timedelta(seconds=sent)), json.dumps(body)


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def _in_batches(spark, sink, bodies, size, twice=False):
    for i in range(0, len(bodies), size):
        batch = messages_frame(spark, bodies[i:i + size], start_offset=i)
        for _ in range(1 + twice):
            process_batch(spark, batch, i // size, [sink])
    return _rows(sink.read(spark))


def test_quantiles_stay_within_their_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    buckets = defaultdict(lambda: ([], []))
    for r in stream_readings(spark, data_dir).collect():
        mw, price = buckets[r.recorded_at.replace(minute=0, second=0), r.region_id]
        mw.append(r.megawatts)
        price.append(r.pool_price_cad)
    found = streams.quantile_fact_live(spark, data_dir).collect()
    assert len(found) == len(buckets)
    for r in found:
        for values, name in zip(buckets[r.window_start, r.region_id], ("megawatts", "price_cad"), strict=True):
            values.sort()
            n = len(values)
            assert r.total_samples == n
            for q, p in ((0.5, "p50"), (0.95, "p95")):
                value, rank = r[f"{p}_{name}"], math.ceil(q * n)
                first, last = values.index(value) + 1, n - values[::-1].index(value)
                assert first - 0.01 * n <= rank <= last + 0.01 * n


def test_a_replayed_batch_counts_once_in_quantiles(spark, scratch):
    bodies = [_message(i, price=float(i % 7)) for i in range(40)]
    once = _in_batches(spark, QuantileFactSink(f"{scratch}/a"), bodies, 40)
    assert _in_batches(spark, QuantileFactSink(f"{scratch}/b"), bodies, 15, twice=True) == once


def test_a_late_spike_joins_two_episodes(spark, scratch):
    bodies = [_message(0, at, price=200.0 + at / 1000) for at in (0, 3600, 1800, 9000)] + [_message(0, 20, price=180.0)]
    found = _in_batches(spark, SpikeSink(f"{scratch}/a"), bodies, 2, twice=True)
    assert [r[1][11:16] + r[2][11:16] + r[3] for r in found] == ["00:0001:003", "02:3002:301"]
    assert _in_batches(spark, SpikeSink(f"{scratch}/b"), bodies[::-1], 1) == found


def test_alarms_open_close_and_ignore_reading_order(spark, scratch):
    bodies = [_message(s, region=r) for r, s in (("N", 0), ("N", 3600), ("N", 8000), ("S", 100), ("S", 100), ("W", 12_000))]
    bodies.append((str(START + dt.timedelta(seconds=15_000)), None))  # a blank record still moves the clock
    expected = [("N", 3600, 8000), ("N", 8000, None), ("S", 100, None)]
    for i, size in enumerate((1, 3, 7)):
        random.Random(i).shuffle(bodies)
        sink = SilenceSink(f"{scratch}/{i}")
        _in_batches(spark, sink, bodies, size, twice=True)
        found = [(r.region_id, (r.last_sent_at - START).seconds, r.cleared_at and (r.cleared_at - START).seconds)
                 for r in sink.read(spark).orderBy("region_id", "last_sent_at").collect()]
        assert found == expected


def test_feeds_match_in_any_order_and_after_replays(spark, scratch):
    rng = random.Random(6)
    bodies = [_message(0, rng.randrange(600), rng.choice("NS")) for _ in range(40)]
    loads = [(1, START + dt.timedelta(seconds=rng.randrange(600), milliseconds=500), rng.choice("NS"), "GAS", 1.0, 1.0, None) for _ in range(40)]
    loads += loads[:5] + [(2, None, "N", "GAS", 1.0, 1.0, None)]
    timed = [(str(r[1]) if r[1] else None, r[2]) for r in loads]
    readings = spark.createDataFrame([(r[0], str(r[1]) if r[1] else None, *r[2:]) for r in loads],
                                     "load_id long, t string, region_id string, asset_type string, megawatts float, "
                                     "pool_price_cad float, grid_frequency_hz float").withColumn("recorded_at", F.to_timestamp("t"))
    readings = readings.select(*READINGS_INPUT.fieldNames())
    expected = []
    for i, (_, body) in enumerate(bodies):
        line = json.loads(body)
        at = dt.datetime.fromisoformat(line["recorded_at"])
        near = sum(r == line["region_id"] and t is not None and abs(dt.datetime.fromisoformat(t) - at) <= dt.timedelta(seconds=30) for t, r in timed)
        expected.append((i, near))
    messages = messages_frame(spark, bodies)
    first, second = F.col("msg_offset") < 25, F.col("load_id") == 1
    nothing = F.lit(False)
    for name, cuts in {"messages first": [(first, nothing), (~first, second), (nothing, ~second)],
                       "loads first": [(nothing, second | ~second), (first | ~first, nothing)]}.items():
        match = FeedMatch(f"{scratch}/{name[0]}", seconds=30)
        for batch_id, (some, loaded) in enumerate(cuts):
            for _ in range(2):
                match.write(spark, messages.filter(some), readings.filter(loaded), batch_id)
        assert sorted((r.msg_offset, r.confirmations) for r in match.read(spark).collect()) == expected, name


@pytest.mark.parametrize("seconds", [0, 1, 60, 2000])
def test_readings_near_a_time_are_counted_without_pairing_them(spark, capsys, seconds):
    rng = random.Random(seconds)

    def rows(size):
        # Made-up times around the start of a slot, before 1970 and in a year of more digits than a double holds.
        micros = {(rng.choice("NS"), rng.choice([0, -86_400, 10**11]) * 10**6 + rng.randrange(-3000, 3000) * 500_000) for _ in range(size)}
        return [(region, at, rng.randrange(1, 4)) for region, at in sorted(micros)]

    def frame(some):
        return spark.createDataFrame(some, "region_id string, at long, n long").selectExpr(
            "region_id", "'GAS' AS asset_type", "timestamp_micros(at) AS recorded_at", "n").to(spark.createDataFrame([], COUNTS).schema)

    times, counts = rows(300), rows(900)
    found = count_near(frame(times), frame(counts), seconds)
    near = {(region, at): sum(n for r, t, n in counts if r == region and abs(t - at) <= seconds * 10**6) for region, at, _ in times}
    assert {(r.region_id, r.at): r.n for r in found.selectExpr("region_id", "unix_micros(recorded_at) AS at", "n").collect()} == {
        k: n for k, n in near.items() if n}
    found.explain()
    assert "Join" not in capsys.readouterr().out
