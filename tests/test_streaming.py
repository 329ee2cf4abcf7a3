import os

import pytest
from pyspark.errors import StreamingQueryException

from gridrollup.functions.messages import decode_messages
from gridrollup.operators.rollups import regional_rollup
from gridrollup.sources.tables import read_fact
from gridrollup.sources.topic import read_topic
from gridrollup.streaming.ingest import (
    LiveFactSink, MinutelySummarySink, RawSink, RejectSink, process_batch, start_ingest,
)
from tests.conftest import messages_frame

# Made-up records spread over three send slices; some bodies are malformed.
def _body(t, region, mw, price=50):
    return f'{{"recorded_at": "{t}", "region_id": "{region}", "asset_type": "GAS", "megawatts": {mw}, "pool_price_cad": {price}}}'


SLICES = [
    [_body("2024-01-31T23:50:10.5", "NORTH", 100), _body("2024-01-31T23:58:20", "SOUTH", 200), "{broken"],
    [_body("2024-02-01T00:02:30", "NORTH", 300) + "\n" + _body("2024-01-31T23:50:59", "NORTH", 700), _body("bad", "X", 1)],
    [_body("2024-01-31T23:57:00", "NORTH", 600), _body("2024-01-31T23:57:00", "NORTH", 600), "   "],
]


def _write_feed(spark, feed, slices):
    offset = 0
    for i, bodies in enumerate(slices):
        df = messages_frame(spark, bodies, start_offset=offset, sent_at=f"2024-02-01 00:0{i}:00")
        offset += len(bodies)
        df.coalesce(1).write.mode("append").parquet(feed)


def _all_records(spark):
    out, offset = None, 0
    for i, bodies in enumerate(SLICES):
        df = messages_frame(spark, bodies, start_offset=offset, sent_at=f"2024-02-01 00:0{i}:00")
        offset += len(bodies)
        out = df if out is None else out.unionByName(df)
    return out


def _sinks(root):
    return [RawSink(f"{root}/raw"), RejectSink(f"{root}/rejects"), MinutelySummarySink(f"{root}/summary"),
            LiveFactSink("hour", f"{root}/hp", f"{root}/hourly"), LiveFactSink("minute", f"{root}/mp", f"{root}/minutely")]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_across_restart(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/out"
    sinks = _sinks(root)
    _write_feed(spark, feed, SLICES[:2])
    q = start_ingest(read_topic(spark, feed, max_files_per_trigger=1), sinks, f"{root}/_cp", available_now=True)
    q.awaitTermination()
    # stop, more records arrive, restart from the checkpoint
    offset = sum(len(s) for s in SLICES[:2])
    messages_frame(spark, SLICES[2], start_offset=offset, sent_at="2024-02-01 00:02:00") \
        .coalesce(1).write.mode("append").parquet(feed)
    q = start_ingest(read_topic(spark, feed, max_files_per_trigger=1), sinks, f"{root}/_cp", available_now=True)
    q.awaitTermination()

    decoded = decode_messages(_all_records(spark))
    accepted = decoded.filter("reject_reason IS NULL")
    raw = sinks[0].read(spark)
    assert _rows(raw.drop("yyyymm")) == _rows(accepted.select("recorded_at", "region_id", "asset_type",
                                                              "megawatts", "pool_price_cad"))
    assert raw.count() == 6
    assert sorted(r.reject_reason for r in sinks[1].read(spark).collect()) == ["bad_json", "bad_time"]
    for sink, grain in ((sinks[3], "hour"), (sinks[4], "minute")):
        assert _rows(read_fact(spark, sink.fact_path)) == _rows(regional_rollup(accepted, grain))
    summary = {(r.window_start.strftime("%H:%M"), r.region_id): (r.avg_megawatts, r.total_samples)
               for r in sinks[2].read(spark).collect()}
    assert summary[("23:50", "NORTH")] == (400.0, 2)
    assert summary[("23:57", "NORTH")] == (600.0, 2)


def test_replaying_a_batch_changes_nothing(spark, scratch):
    root = f"{scratch}/out"
    sinks = _sinks(root)
    records = _all_records(spark)
    process_batch(spark, records.filter("msg_offset < 3"), 0, sinks)
    process_batch(spark, records.filter("msg_offset >= 3"), 1, sinks)
    before = [_rows(sinks[0].read(spark)), _rows(read_fact(spark, sinks[4].fact_path)), _rows(sinks[2].read(spark))]
    process_batch(spark, records.filter("msg_offset >= 3"), 1, sinks)
    after = [_rows(sinks[0].read(spark)), _rows(read_fact(spark, sinks[4].fact_path)), _rows(sinks[2].read(spark))]
    assert before == after


def test_strict_mode_fails_the_batch(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/out"
    _write_feed(spark, feed, SLICES[:1])
    q = start_ingest(read_topic(spark, feed), [RawSink(f"{root}/raw")], f"{root}/_cp", strict=True, available_now=True)
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()
    assert not os.path.exists(f"{root}/raw")


def test_replay_heals_a_batch_that_failed_between_writes(spark, scratch):
    from gridrollup.streaming.ingest import ConsolidatedPartials, accepted_readings
    records = _all_records(spark)
    first, second = records.filter("msg_offset < 3"), records.filter("msg_offset >= 3")
    sink = LiveFactSink("minute", f"{scratch}/p", f"{scratch}/f")
    process_batch(spark, first, 0, [sink])
    # batch 1 merged its partials, then failed before rewriting the fact
    ConsolidatedPartials(sink.partials_path, "minute").merge_batch(
        spark, accepted_readings(decode_messages(second)), 1)
    process_batch(spark, second, 1, [sink])  # the replay
    accepted = decode_messages(records).filter("reject_reason IS NULL")
    assert _rows(read_fact(spark, sink.fact_path)) == _rows(regional_rollup(accepted, "minute"))
    # state stays one row per key
    stored = spark.read.parquet(sink.partials_path)
    assert stored.count() == stored.select("window_start", "region_id").distinct().count()
