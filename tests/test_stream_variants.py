import math
import os

from pyspark.sql import functions as F

from gridrollup.functions.messages import decode_messages, encode_readings
from gridrollup.operators.profiles import lateness_quantiles
from gridrollup.operators.refresh import refresh_fact
from gridrollup.sources.tables import read_fact
from gridrollup.sources.topic import read_topic
from gridrollup.streaming.ingest import (
    BatchSink, RawSink, ReferenceMinutelySink, RefreshSink, process_batch, publish_stream, watermarked_minutely,
)
from tests.conftest import messages_frame


# Made-up readings; batch 0 and batch 1 both feed minute 23:50 NORTH.
def _body(t, region, mw):
    return f'{{"recorded_at": "{t}", "region_id": "{region}", "asset_type": "GAS", "megawatts": {mw}, "pool_price_cad": 10}}'


B0 = [_body("2024-01-31T23:50:10", "NORTH", 100), _body("2024-01-31T23:58:20", "NORTH", 200)]
B1 = [_body("2024-01-31T23:50:50", "NORTH", 700), _body("2024-02-01T00:02:30", "SOUTH", 300)]


def test_reference_minutely_merge_adds_means(spark, scratch):
    sink = ReferenceMinutelySink(f"{scratch}/ref")
    process_batch(spark, messages_frame(spark, B0), 0, [sink])
    process_batch(spark, messages_frame(spark, B1, start_offset=10), 1, [sink])
    process_batch(spark, messages_frame(spark, B1, start_offset=10), 1, [sink])  # replay
    got = {(r.window_start.strftime("%H:%M"), r.region_id): (r.avg_megawatts, r.total_samples)
           for r in sink.read(spark).collect()}
    assert got[("23:50", "NORTH")] == (800.0, 2)
    assert got[("23:58", "NORTH")] == (200.0, 1)


def test_lines_are_persisted_only_for_several_readers(spark):
    kept = []

    class Look(BatchSink):
        def write(self, spark, decoded, batch_id):
            kept.append(decoded.storageLevel.useMemory)

    process_batch(spark, messages_frame(spark, B0), 0, [Look()])
    process_batch(spark, messages_frame(spark, B0), 1, [Look(), Look()])
    process_batch(spark, messages_frame(spark, B0), 2, [Look()], strict=True)
    assert kept == [False, True, True, True]


def test_refresh_after_every_batch(spark, scratch):
    raw = RawSink(f"{scratch}/raw")
    sinks = [raw, RefreshSink(raw, "minute", f"{scratch}/fm", 300), RefreshSink(raw, "hour", f"{scratch}/fh", 0)]
    process_batch(spark, messages_frame(spark, B0), 0, sinks)
    process_batch(spark, messages_frame(spark, B1, start_offset=10), 1, sinks)
    # the same two refreshes run by hand
    dec0 = decode_messages(messages_frame(spark, B0)).filter("reject_reason IS NULL")
    dec1 = decode_messages(messages_frame(spark, B0 + B1)).filter("reject_reason IS NULL")
    for grain, lb, path in (("minute", 300, "fm"), ("hour", 0, "fh")):
        refresh_fact(spark, dec0, f"{scratch}/m-{path}", grain, lb)
        refresh_fact(spark, dec1, f"{scratch}/m-{path}", grain, lb)
        assert sorted(read_fact(spark, f"{scratch}/{path}").collect()) == \
            sorted(read_fact(spark, f"{scratch}/m-{path}").collect())


def test_watermark_emits_each_minute_once_and_drops_late_rows(spark, scratch):
    feed = f"{scratch}/feed"
    slices = [
        [_body("2024-02-01T00:00:10", "NORTH", 1), _body("2024-02-01T01:00:10", "NORTH", 2)],
        [_body("2024-02-01T00:00:20", "NORTH", 4), _body("2024-02-01T01:00:30", "NORTH", 8)],
        # behind the watermark by now: dropped, and minute 00:00 is not emitted again
        [_body("2024-02-01T00:00:40", "NORTH", 16), _body("2024-02-01T01:10:00", "NORTH", 32)],
    ]
    for i, bodies in enumerate(slices):
        messages_frame(spark, bodies, start_offset=10 * i).coalesce(1).write.mode("append").parquet(feed)
    q = (watermarked_minutely(read_topic(spark, feed, max_files_per_trigger=1), "5 minutes")
         .writeStream.outputMode("append").format("memory").queryName("wm_out")
         .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = [(r.window_start.strftime("%H:%M"), r.total_samples, r.max_megawatts)
            for r in spark.sql("SELECT * FROM wm_out").collect()]
    # Spark drops a row that is behind the previous batch's watermark; a row
    # in the very next batch may still join its window before it is emitted.
    assert sorted(rows) == [("00:00", 2, 4.0), ("01:00", 2, 8.0)]
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p["stateOperators"])
    assert dropped == 1


def test_lateness_quantiles_within_rank_error(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from gridrollup.sources.tables import scan_table
    accepted = decode_messages(scan_table(spark, data_dir, "grid_messages")).filter("reject_reason IS NULL")
    got = {r.region_id: r for r in lateness_quantiles(accepted).collect()}
    late = accepted.select("region_id", ((F.unix_micros("sent_at") - F.unix_micros("recorded_at")) / 1e6).alias("l"))
    exact = {}
    for r in late.collect():
        exact.setdefault(r.region_id, []).append(r.l)
    for region, values in exact.items():
        values.sort()
        n = len(values)
        assert got[region].readings == n
        for q, v in ((0.5, got[region].p50_s), (0.9, got[region].p90_s), (0.99, got[region].p99_s)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (region, q)


def test_publish_as_stream_equals_batch(spark, scratch):
    readings = decode_messages(messages_frame(spark, B0 + B1)).filter("reject_reason IS NULL") \
        .select("recorded_at", "region_id", "asset_type", "megawatts", "pool_price_cad")
    readings.write.parquet(f"{scratch}/readings")
    stream = spark.readStream.schema(readings.schema).parquet(f"{scratch}/readings")
    publish_stream(encode_readings(stream), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    streamed = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    batch = sorted(r.value for r in encode_readings(readings).collect())
    assert streamed == batch
