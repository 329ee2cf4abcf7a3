"""Reports on small made-up readings with hand-written results, and on topics that hold only good or bad lines."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridrollup.functions.messages import decode_messages
from gridrollup.plans import analytics, batch, facts, messages, streams
from gridrollup.schemas import FACT, MESSAGES, READINGS_INPUT
from tests.conftest import messages_frame

READING = "load_id bigint, t string, region_id string, asset_type string, megawatts float, pool_price_cad float, grid_frequency_hz float"


def _readings(spark, rows):
    frame = spark.createDataFrame(rows, READING).withColumn("recorded_at", F.to_timestamp("t"))
    return frame.select(*READINGS_INPUT.fieldNames())


def _line(at, region="NORTH", mw=1.0, asset="GAS"):
    return json.dumps({"recorded_at": at, "region_id": region, "asset_type": asset, "megawatts": mw, "pool_price_cad": 2.0})


def _folder(spark, scratch, readings=(), bodies=()):
    """A data folder of these readings and message bodies, with one refresh run and empty facts."""
    _readings(spark, list(readings)).write.parquet(f"{scratch}/grid_readings.parquet")
    frame = messages_frame(spark, list(bodies)) if bodies else spark.createDataFrame([], MESSAGES)
    frame.write.parquet(f"{scratch}/grid_messages.parquet")
    spark.sql("SELECT 1L AS run_id, TIMESTAMP'2024-02-02 00:00:00' AS started_at").write.parquet(f"{scratch}/refresh_runs.parquet")
    for name in facts.PRIOR_TABLE.values():
        spark.createDataFrame([], FACT).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_generation_mix(spark):
    rows = [(1, "2024-02-01 01:00:00", "N", "GAS", 30.0, 10.0, None), (1, "2024-02-01 02:00:00", "N", "GAS", 10.0, 50.0, None),
            (1, "2024-02-01 02:00:00", "N", "WIND", 60.0, 5.0, None), (1, "2024-02-01 02:00:00", "S", "WIND", 0.0, 5.0, None)]
    found = {(r.region_id, r.asset_type): tuple(r)[3:] for r in analytics.generation_mix(_readings(spark, rows)).collect()}
    assert found == {("N", "GAS"): (2, 20.0, 0.4, 20.0), ("N", "WIND"): (1, 60.0, 0.6, 5.0), ("S", "WIND"): (1, 0.0, None, None)}


def test_outliers_use_positions_of_sorted_values(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, float("nan"), None]  # quartiles 2 and 5, limits -7 and 14
    rows = [(i, None, None, None, v, None, None) for i, v in enumerate(values)]
    found = [tuple(r) for r in analytics.outliers(_readings(spark, rows)).collect()]
    assert found == [(5, None, None, None, "megawatts", 100.0, -7.0, 14.0)]


def test_silences(spark):
    rows = [(1, f"2024-02-01 00:{m}:30", r, "GAS", 1.0, 1.0, None) for m, r in
            [("00", "n"), ("01", " N "), ("05", "N"), ("05", "n"), ("07", "N"), ("03", " "), ("09", "S")]]
    found = sorted((r.region, r.silent_from.minute, r.silent_until.minute, r.silent_minutes)
                   for r in analytics.silences(_readings(spark, rows)).collect())
    assert found == [("N", 2, 5, 3), ("N", 6, 7, 1)]


def test_watermark_sweep_equals_a_loop(spark):
    rng, base = random.Random(4), dt.datetime(2024, 2, 1)
    rows = []
    for _ in range(300):
        sent = base + dt.timedelta(seconds=rng.randint(0, 1200) * 3)
        rows.append((sent, sent - dt.timedelta(seconds=rng.choice([0, 60, 900, 4000, 9000]) + rng.randint(-50, 50))))
    dropped = defaultdict(int)
    for sent, at in rows:
        earlier = [a for s, a in rows if s < sent]
        for delay in range(0, 121, 5):
            end = at.replace(second=0) + dt.timedelta(minutes=1)
            dropped[delay] += bool(earlier) and end <= max(earlier) - dt.timedelta(minutes=delay)
    text = [(str(s), str(a)) for s, a in rows]
    frame = spark.createDataFrame(text, "s string, a string").select(F.to_timestamp("s").alias("sent_at"), F.to_timestamp("a").alias("recorded_at"))
    found = analytics.watermark_sweep(frame).collect()
    assert [tuple(r) for r in found] == [(d, 300, 300 - dropped[d], dropped[d]) for d in range(0, 121, 5)]


def test_a_line_is_one_object_and_a_measure_one_number(spark):
    good = '{"recorded_at": "2024-02-01T00:00:00", "megawatts": "12"}'
    bodies = [good, good + "]", good + "] junk", good + "] [{}", good + ",1", good.replace("12", "12\\n")]
    found = decode_messages(messages_frame(spark, bodies)).orderBy("msg_offset").collect()
    assert [r.reject_reason for r in found] == [None, *["bad_json"] * 4, "bad_measure"]


JOBS = [streams.stream_ingest_raw, streams.stream_rejects, streams.stream_minutely_summary, streams.stream_latest_readings,
        streams.stream_minutely_fact_live, streams.stream_refresh_per_batch, facts.late_event_gap_hourly, facts.fact_freshness_report,
        facts.lookback_sweep_hourly, messages.reject_reason_counts, batch.batch_load_readings, batch.batch_hourly_summary,
        batch.hourly_summary_backfill, batch.batch_load_audit, analytics.feed_reconciliation_hourly, analytics.stream_lateness_watermark_sweep]


@pytest.mark.parametrize(("bodies", "rows"), [
    ((), [0, 0, 0, 0, 0, 0, 0, 0, 49, 0, 0, 0, 0, 2, 0, 25]),
    (("junk", "{}"), [0, 2, 0, 0, 0, 0, 0, 0, 49, 2, 0, 0, 0, 2, 0, 25]),
    ((("2024-02-01 00:00:00", _line("2024-02-01T00:00:00")),), [1, 0, 1, 1, 1, 2, 0, 2, 49, 1, 0, 0, 0, 2, 1, 25]),
], ids=["no messages", "only bad lines", "only good lines"])
def test_one_sided_tables_give_results(spark, scratch, bodies, rows):
    timeless = [(1, None, "N", "GAS", 1.0, 1.0, None)]
    data_dir = _folder(spark, scratch, timeless, bodies)
    assert [job(spark, data_dir).count() for job in JOBS] == rows


def test_latest_reading_survives_any_order_and_three_passes(spark, scratch):
    bodies = [("2024-02-01 00:00:00", _line("2024-01-31T23:00:00", mw=1)), ("2024-02-01 01:00:00", _line("2024-02-01T02:00:00", mw=2)),
              ("2024-02-01 02:00:00", _line("2024-01-30T00:00:00", mw=3)), ("2024-02-01 03:00:00", _line("2024-02-01T02:00:00", mw=4)),
              ("2024-02-01 03:00:00", _line("2024-02-01T00:00:00", region="S", mw=5))]
    found = streams.stream_latest_readings(spark, _folder(spark, scratch, bodies=bodies))
    assert {(r.region_id, r.megawatts, r.sent_at.hour) for r in found.collect()} == {("NORTH", 4.0, 3), ("S", 5.0, 3)}


def test_backfilled_summary_equals_the_loaded_one(spark, scratch):
    rows = [(i % 3, f"2024-02-01 0{i % 4}:10:00", "N", "GAS", float(i), 2.0, None) for i in range(12)]
    data_dir = _folder(spark, scratch, rows)
    loaded, rebuilt = (sorted(map(tuple, job(spark, data_dir).collect())) for job in (batch.batch_hourly_summary, batch.hourly_summary_backfill))
    assert rebuilt == loaded and len(loaded) == 4


def test_reports_on_a_small_day(spark, scratch):
    """Two copies of a message, one with a good and a bad line, a blank one, and one a day late; a load that
    repeats a reading of the load before and holds one without a time."""
    copied = _line("2024-02-01T00:10:00")
    mixed = _line("2024-02-01T00:25:00", region="south", mw=3) + "\n" + _line("soon")
    bodies = [("2024-02-01 00:11:00", copied), ("2024-02-01 00:12:00", copied), ("2024-02-01 00:30:00", mixed),
              ("2024-02-01 01:00:00", ""), ("2024-02-02 00:01:00", _line("2024-01-31T23:00:00", mw=9))]
    rows = [(1, "2024-02-01 00:10:00", "N", "GAS", 10.0, 1.0, None), (1, "2024-02-01 00:20:00", "N", "GAS", 30.0, 3.0, None),
            (2, "2024-02-01 00:20:00", "N", "GAS", 30.0, 3.0, None), (2, None, "N", "GAS", 5.0, 1.0, None)]
    data_dir = _folder(spark, scratch, rows, bodies)
    spark.sql("SELECT 1L AS run_id, TIMESTAMP'2024-02-01 00:20:00' AS started_at UNION ALL "
              "SELECT 2L, TIMESTAMP'2024-02-02 00:02:00'").write.mode("overwrite").parquet(f"{data_dir}/refresh_runs.parquet")
    day, eve = "2024-02-01 00:{}:00", "2024-01-31 23:00:00"
    expected = {
        messages.reject_reason_counts: [("accepted", 4, 4), ("bad_time", 1, 1), ("no_line", 0, 1)],
        messages.message_field_profile: [(f, 5, True) for f in ("asset_type", "megawatts", "pool_price_cad", "recorded_at", "region_id")],
        messages.duplicate_message_report: [(copied, 2, day.format(11), day.format(12))],
        messages.event_lateness_profile: [("NORTH", 3, 0, 1, 60.0, 90060.0, 30080.0), ("south", 1, 0, 0, 300.0, 300.0, 300.0)],
        messages.category_value_profile: [
            ("grid_messages", "asset_type", "GAS", 5, True), ("grid_messages", "region_id", "NORTH", 4, True),
            ("grid_messages", "region_id", "south", 1, False), ("grid_readings", "asset_type", "GAS", 4, True),
            ("grid_readings", "region_id", "N", 4, False)],
        batch.hourly_summary_per_load: [(1, day.format("00"), "N", 20.0, 30.0, 2.0, 2), (2, day.format("00"), "N", 30.0, 30.0, 3.0, 1)],
        batch.hourly_summary_reference_merge: [(day.format("00"), "N", 50.0, 60.0, 5.0, 3)],
        batch.duplicate_reading_report: [(day.format(20), "N", "GAS", 30.0, 3.0, None, 2, 2)],
        batch.raw_month_counts: [("grid_telemetry", 202402, 3, day.format(10), day.format(20)),
                                 ("raw_kafka_telemetry", 202401, 1, eve, eve), ("raw_kafka_telemetry", 202402, 3, day.format(10), day.format(25))],
        facts.preview_hourly_fact: [(day.format("00"), "NORTH", 1.0, 1.0, 2.0, 2), (day.format("00"), "south", 3.0, 3.0, 2.0, 1)],
        facts.minutely_fact_not_null_tests: [(c, 0, True) for c in ("avg_megawatts", "region_id", "window_start")],
        facts.late_event_gap_hourly: [(eve, "NORTH", 1, 0, 1)],
        facts.late_event_gap_minutely: [(eve, "NORTH", 1, 0, 1)],
        facts.refresh_run_audit: [
            ("hourly", 1, day.format(20), None, None, 2, 0), ("hourly", 2, "2024-02-02 00:02:00", day.format("00"), day.format("00"), 2, 1),
            ("minutely", 1, day.format(20), None, None, 2, 0), ("minutely", 2, "2024-02-02 00:02:00", day.format(10), day.format("05"), 2, 1)],
        facts.fact_freshness_report: [
            ("hourly", "NORTH", day.format("00"), day.format("00"), 0), ("hourly", "south", day.format("00"), day.format("00"), 0),
            ("minutely", "NORTH", day.format(10), day.format(10), 0), ("minutely", "south", day.format(25), day.format(25), 0)],
    }
    for job, wanted in expected.items():
        found = sorted(tuple(map(str, r)) for r in job(spark, data_dir).collect())
        assert found == [tuple(map(str, r)) for r in wanted], job.__name__
