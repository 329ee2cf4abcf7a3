"""Stream jobs over the message topic, replayed from the archived topic table.

The archived records are laid out as a feed folder in send order and read as
a stream one file per trigger, so every job below runs as a real Structured
Streaming query through several micro-batches and a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridrollup.plans.facts import DEFAULT_LOOKBACK, PRIOR_TABLE
from gridrollup.plans.inputs import open_inputs
from gridrollup.schemas import FACT, FACT_COLUMNS, READINGS_INPUT
from gridrollup.session import work_dir
from gridrollup.sources.tables import FACT_STORED, read_stored, read_fact, scan_table, write_fact
from gridrollup.sources.topic import read_topic, sent_slices
from gridrollup.streaming.ingest import (
    LatestReadingSink, LiveFactSink, MinutelySummarySink, QuantileFactSink, RawSink, ReferenceMinutelySink, RefreshSink,
    RejectSink, start_ingest, watermarked_minutely,
)
from gridrollup.streaming.episodes import SilenceSink, SpikeSink
from gridrollup.streaming.matching import FeedMatch, start_match

FEED_SLICES = 4


def replay_topic(spark: SparkSession, data_dir: str, start: Callable[[DataFrame], StreamingQuery],
                 slices: int = FEED_SLICES) -> None:
    """Let a stream process the archived topic as it would have arrived.

    The records of one span of send time are added to a feed folder, in as many
    files as the scan has tasks, and ``start`` runs the stream over what is
    new; then the next span follows.  Every pass resumes from the checkpoint.
    """
    feed = work_dir(spark, "topic-feed")
    for records in sent_slices(scan_table(spark, data_dir, "grid_messages"), slices):
        records.write.mode("append").parquet(feed)
        start(read_topic(spark, feed)).awaitTermination()


def ingest_topic(spark: SparkSession, data_dir: str, sinks, root: str, strict: bool = False) -> None:
    """Run the ingest stream until every archived record is processed."""
    replay_topic(spark, data_dir, lambda records: start_ingest(
        records, sinks, f"{root}/_checkpoint", strict=strict, available_now=True))


def _root(spark: SparkSession, purpose: str) -> str:
    open_inputs(spark)
    return work_dir(spark, purpose)


def stream_ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every accepted reading into the month-partitioned raw table; return it."""
    root = _root(spark, "stream-ingest")
    raw = RawSink(f"{root}/raw_kafka_telemetry")
    ingest_topic(spark, data_dir, [raw, RejectSink(f"{root}/raw_kafka_telemetry_rejects")], root)
    return raw.read(spark)


def compact_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every accepted reading, merge the finished micro-batches, and return the raw table."""
    root = _root(spark, "stream-compact")
    raw = RawSink(f"{root}/raw_kafka_telemetry")
    ingest_topic(spark, data_dir, [raw], root)
    raw.compact(spark)
    return raw.read(spark)


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the quarantine of lines that could not be stored."""
    root = _root(spark, "stream-ingest")
    rejects = RejectSink(f"{root}/raw_kafka_telemetry_rejects")
    ingest_topic(spark, data_dir, [RawSink(f"{root}/raw_kafka_telemetry"), rejects], root)
    return rejects.read(spark)


def stream_minutely_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutely mean megawatts and count per region, merged from per-batch partials."""
    root = _root(spark, "stream-summary")
    summary = MinutelySummarySink(f"{root}/minutely_summary_partials")
    ingest_topic(spark, data_dir, [summary], root)
    return summary.read(spark)


def minutely_summary_reference_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summing-table minutely summary: per-batch means added together by key."""
    root = _root(spark, "stream-summary-reference")
    summary = ReferenceMinutelySink(f"{root}/mv_regional_power_minutely")
    ingest_topic(spark, data_dir, [summary], root)
    return summary.read(spark)


def live_fact(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    root = _root(spark, f"stream-fact-{grain}")
    sink = LiveFactSink(grain, f"{root}/partials", f"{root}/fact")
    ingest_topic(spark, data_dir, [sink], root)
    return read_stored(spark, sink.fact_path, FACT_STORED).select(*FACT_COLUMNS)


def stream_hourly_fact_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fact kept current by the stream itself, with no lateness limit."""
    return live_fact(spark, data_dir, "hour")


def stream_minutely_fact_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutely fact kept current by the stream itself, with no lateness limit."""
    return live_fact(spark, data_dir, "minute")


def stream_refresh_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both stored facts after every micro-batch of the ingest stream.

    Starts from the stored prior facts.  Returns both facts, tagged by grain.
    """
    root = _root(spark, "stream-refresh")
    raw = RawSink(f"{root}/raw_kafka_telemetry")
    paths = {g: f"{root}/fact_{g}" for g in ("hour", "minute")}
    for grain, path in paths.items():
        write_fact(scan_table(spark, data_dir, PRIOR_TABLE[grain]), path, grain)
    sinks = [raw] + [RefreshSink(raw, g, p, DEFAULT_LOOKBACK[g]) for g, p in paths.items()]
    ingest_topic(spark, data_dir, sinks, root)
    facts = [read_fact(spark, p).select(F.lit(g).alias("grain"), *FACT_COLUMNS) for g, p in paths.items()]
    return facts[0].unionByName(facts[1])


def minutely_watermarked_stream(spark: SparkSession, data_dir: str,
                                delay: str = "5 minutes") -> DataFrame:
    """Minutely rollup emitted once per minute behind an event-time watermark."""
    root = _root(spark, "stream-watermark")

    def start(records: DataFrame) -> StreamingQuery:
        return (watermarked_minutely(records, delay).writeStream.outputMode("append").format("parquet")
                .option("path", f"{root}/minutely").option("checkpointLocation", f"{root}/_checkpoint")
                .trigger(availableNow=True).start())

    replay_topic(spark, data_dir, start)
    return read_stored(spark, f"{root}/minutely", FACT)


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of every region and asset type, kept current by the stream."""
    root = _root(spark, "stream-latest")
    latest = LatestReadingSink(f"{root}/latest_readings")
    ingest_topic(spark, data_dir, [latest], root)
    return latest.read(spark)


def quantile_fact_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of output and price per hour and region, kept current by the stream."""
    root = _root(spark, "stream-quantiles")
    fact = QuantileFactSink(f"{root}/quantiles")
    ingest_topic(spark, data_dir, [fact], root)
    return fact.read(spark)


def live_silence_alarms(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Alarms for every region and asset type from which no message came for too long."""
    root = _root(spark, "stream-silences")
    alarms = SilenceSink(f"{root}/arrivals", limit_seconds)
    ingest_topic(spark, data_dir, [alarms], root)
    return alarms.read(spark)


def price_spike_episodes(spark: SparkSession, data_dir: str, price: float = 180.0, gap_seconds: int = 1800) -> DataFrame:
    """Episodes of price spikes per region, kept current by the stream."""
    root = _root(spark, "stream-spikes")
    episodes = SpikeSink(f"{root}/episodes", price, gap_seconds)
    ingest_topic(spark, data_dir, [episodes], root)
    return episodes.read(spark)


def feed_match_stream(spark: SparkSession, data_dir: str, seconds: int = 60, slices: int = FEED_SLICES) -> DataFrame:
    """Live readings with the number of batch readings that confirm them, while both feeds arrive.

    The archived topic is replayed by send time, the batch readings by load.
    """
    root = _root(spark, "stream-match")
    match = FeedMatch(root, seconds)
    messages, readings = scan_table(spark, data_dir, "grid_messages"), scan_table(spark, data_dir, "grid_readings")
    topic, loads = f"{root}/topic-feed", f"{root}/load-feed"
    low, high = readings.agg(F.min("load_id"), F.max("load_id")).first()
    step = ((high or 0) - (low or 0)) // slices + 1
    for i, records in enumerate(list(sent_slices(messages, slices)) or [messages] * slices):
        records.write.mode("append").parquet(topic)
        first = (low or 0) + i * step
        readings.filter(F.col("load_id").between(first, first + step - 1)).write.mode("append").parquet(loads)
        start_match(read_topic(spark, topic), spark.readStream.schema(READINGS_INPUT).parquet(loads),
                    match, f"{root}/_checkpoint").awaitTermination()
    return match.read(spark)
