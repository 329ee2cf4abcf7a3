"""Stream ingest: decode every micro-batch once and hand it to table sinks.

Each micro-batch of topic records is decoded (lines, JSON, event times,
measures) and passed to every configured sink; it is persisted when several
read it.  Append-style sinks write with dynamic partition overwrite into a
partition named by the micro-batch id, so when Spark replays a batch after a failure the rewrite
replaces exactly what the first attempt wrote; merging sinks stamp what they
merged with the batch id.  Either way, replaying changes nothing.  Batch ids restart with a
new checkpoint folder, so a table must always be fed through the same
checkpoint.

Offsets are kept in the checkpoint; a stopped query resumes from the saved
position.  Lateness is not limited: a reading is stored however old or far
ahead its time is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridrollup.functions.buckets import bucket_start
from gridrollup.functions.messages import decode_messages
from gridrollup.operators.rollups import (
    merge_partials, partials_to_fact, rollup_partials, sum_by_key,
)
from gridrollup.operators.refresh import refresh_fact
from gridrollup.plans.inputs import accepted_readings
from gridrollup.schemas import PARTIALS, RAW_STREAM, STREAM_REJECTS
from gridrollup.sources.control import partition_values
from gridrollup.sources.tables import (
    FACT_PARTITION, RAW_SORT, overwrite_fact_dates, overwrite_partitions, read_parquet, read_stored,
)

BATCH_COL = "ingest_batch"


class RejectedLines(RuntimeError):
    """Raised in strict mode when a micro-batch holds a line that cannot be stored."""


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """Quarantine rows of a decoded batch: record key, line, trimmed text, reason."""
    return (decoded.filter(F.col("reject_reason").isNotNull())
            .select("topic", "topic_partition", "msg_offset", "line_no", "sent_at",
                    F.col("line").alias("raw_line"), "reject_reason"))


class BatchSink:
    """Writes one table from each decoded micro-batch; must be replay-safe."""

    def receive(self, spark: SparkSession, records: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        """Take a micro-batch; most sinks need its decoded lines only."""
        self.write(spark, decoded, batch_id)

    def write(self, spark: SparkSession, decoded: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


def _tag(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))


@dataclass
class VersionedTable:
    """A small table of which every micro-batch writes a whole new version.

    A batch makes its version from the one before it, so a replayed batch
    writes the same version again.  Versions are found by folder listing.
    """
    path: str
    schema: T.StructType | str

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        """The newest version, or the newest of the batches before ``below``."""
        versions = [int(v) for v in partition_values(spark, self.path, BATCH_COL)]
        newest = max((v for v in versions if below is None or v < below), default=-1)
        return read_stored(spark, f"{self.path}/{BATCH_COL}={newest}", self.schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        overwrite_partitions(_tag(df, batch_id), self.path, [BATCH_COL])


@dataclass
class RawSink(BatchSink):
    """Accepted readings into the month-partitioned raw stream table.

    Each month holds one piece per micro-batch until :meth:`compact` merges the
    finished ones.  A piece numbered -(n + 1) replaces all up to batch n.
    """
    path: str

    def write(self, spark, decoded, batch_id):
        overwrite_partitions(_tag(accepted_readings(decoded), batch_id), self.path,
                             ["yyyymm", BATCH_COL], RAW_SORT[1:])

    def _pieces(self, spark: SparkSession) -> dict[int, list[int]]:
        """Piece numbers per month, from folder listings."""
        return {int(month): [int(v) for v in partition_values(spark, f"{self.path}/yyyymm={month}", BATCH_COL)]
                for month in partition_values(spark, self.path, "yyyymm")}

    def _current(self, spark: SparkSession, pieces: dict[int, list[int]]) -> DataFrame:
        """The table without the pieces that a merged one replaces."""
        rows = read_stored(spark, self.path, T.StructType([*RAW_STREAM.fields, T.StructField(BATCH_COL, T.LongType())]))
        for month, numbers in pieces.items():
            merged = min(numbers, default=0)
            if merged < 0:
                rows = rows.filter((F.col("yyyymm") != month) | (F.col(BATCH_COL) == merged) | (F.col(BATCH_COL) >= -merged))
        return rows

    def read(self, spark: SparkSession) -> DataFrame:
        return self._current(spark, self._pieces(spark)).select(*RAW_STREAM.fieldNames())

    def compact(self, spark: SparkSession) -> None:
        """Merge each month's finished micro-batches, in key order.

        The newest batch stays apart, so it can be replayed.  Readers turn to a
        month's merged piece once it is complete, so a stop halfway changes no
        row.  Replaced pieces are left for the storage's retention rules.
        """
        pieces = self._pieces(spark)
        newest = max((n for numbers in pieces.values() for n in numbers), default=0)
        months = [m for m, numbers in pieces.items() if any(-min(numbers) <= n < newest for n in numbers)]
        if newest <= 0 or not months:
            return
        finished = self._current(spark, pieces).filter(F.col("yyyymm").isin(months) & (F.col(BATCH_COL) < newest))
        overwrite_partitions(_tag(finished.repartitionByRange(*RAW_SORT), -newest), self.path,
                             ["yyyymm", BATCH_COL], RAW_SORT[1:])


@dataclass
class RejectSink(BatchSink):
    """Rejected lines into the quarantine table, with their reason."""
    path: str

    def write(self, spark, decoded, batch_id):
        overwrite_partitions(_tag(rejected_rows(decoded), batch_id), self.path, [BATCH_COL])

    def read(self, spark: SparkSession) -> DataFrame:
        return read_stored(spark, self.path, STREAM_REJECTS)


THROUGH_COL = "through_batch"
DATED_PARTIALS = T.StructType([*PARTIALS.fields, T.StructField(FACT_PARTITION, T.DateType())])
# A reading's time and its message's place; the measures only come along.
LATEST_ORDER = ("recorded_at", "sent_at", "topic", "topic_partition", "msg_offset", "line_no", "megawatts", "pool_price_cad")
LATEST = (
    "region_id string, asset_type string, latest struct<recorded_at: timestamp, sent_at: timestamp, topic: string, "
    "topic_partition: int, msg_offset: bigint, line_no: int, megawatts: float, pool_price_cad: float>")
BATCH_MEANS = T.StructType([*PARTIALS.fields[:2], T.StructField("avg_megawatts", T.DoubleType()),
                            T.StructField("total_samples", T.LongType())])


@dataclass
class ConsolidatedPartials:
    """Mergeable (sum, max, sum, count) partials per bucket and region, kept
    consolidated: one row per key, partitioned by bucket date.

    Each micro-batch merges its own partials into the stored rows of the dates
    it touches and rewrites just those date partitions, stamping them with
    the batch id.  Stored state therefore stays one row per key however long
    the stream runs.  A replayed batch finds its dates already stamped with
    its id (or a later one) and leaves them alone, so replays change nothing;
    dates whose rewrite did not commit are merged again.  Batch ids restart
    with a new checkpoint, so one table must always be fed through the same
    checkpoint.
    """
    path: str
    grain: str
    stored_schema: ClassVar[T.StructType] = DATED_PARTIALS

    def partials(self, accepted: DataFrame) -> DataFrame:
        return rollup_partials(accepted, self.grain)

    def merge(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        return merge_partials(partials, keys)

    def merge_batch(self, spark: SparkSession, accepted: DataFrame, batch_id: int) -> list:
        """Merge one batch; returns the bucket dates it touched."""
        fresh = (self.partials(accepted)
                 .withColumn(FACT_PARTITION, F.to_date("window_start"))).persist()
        try:
            dates = [r[0] for r in fresh.select(FACT_PARTITION).distinct().collect()]
            if not dates:
                return []
            stored = read_parquet(spark, self.path)
            todo = dates
            if stored is not None:
                stored = stored.filter(F.col(FACT_PARTITION).isin(dates))
                done = {r[0] for r in stored.filter(F.col(THROUGH_COL) >= batch_id)
                        .select(FACT_PARTITION).distinct().collect()}
                todo = [d for d in dates if d not in done]
            if todo:
                parts = fresh.filter(F.col(FACT_PARTITION).isin(todo))
                if stored is not None:
                    parts = parts.unionByName(stored.filter(F.col(FACT_PARTITION).isin(todo)).drop(THROUGH_COL))
                merged = self.merge(parts, (FACT_PARTITION, "window_start", "region_id"))
                overwrite_partitions(merged.withColumn(THROUGH_COL, F.lit(batch_id).cast("long"))
                                     .repartition(FACT_PARTITION), self.path, [FACT_PARTITION])
            return dates
        finally:
            fresh.unpersist()

    def read(self, spark: SparkSession, dates: list | None = None) -> DataFrame:
        df = read_stored(spark, self.path, self.stored_schema)
        return df if dates is None else df.filter(F.col(FACT_PARTITION).isin(dates))


QUANTILE_PARTIALS = T.StructType([
    *PARTIALS.fields[:2], T.StructField("samples", T.LongType()), T.StructField("megawatts", T.BinaryType()),
    T.StructField("pool_price_cad", T.BinaryType()), T.StructField(FACT_PARTITION, T.DateType())])


@dataclass
class QuantilePartials(ConsolidatedPartials):
    """Counts and mergeable quantile sketches per bucket and region.

    A sketch of ``size`` holds that many values exactly; beyond, ranks are off
    by about 2 / ``size`` of all values.
    """
    size: int = 2000
    stored_schema: ClassVar[T.StructType] = QUANTILE_PARTIALS

    def _sketches(self, function: str) -> list[Column]:
        return [F.call_function(function, F.col(c), F.lit(self.size)).alias(c) for c in ("megawatts", "pool_price_cad")]

    def partials(self, accepted):
        return (accepted.groupBy(bucket_start("recorded_at", self.grain).alias("window_start"), "region_id")
                .agg(F.count(F.lit(1)).alias("samples"), *self._sketches("kll_sketch_agg_float")))

    def merge(self, partials, keys):
        return partials.groupBy(*keys).agg(F.sum("samples").alias("samples"), *self._sketches("kll_merge_agg_float"))


@dataclass
class QuantileFactSink(BatchSink):
    """Median and 95th percentile of output and price per hour and region, whatever the batch split."""
    path: str

    def write(self, spark, decoded, batch_id):
        QuantilePartials(self.path, "hour").merge_batch(spark, accepted_readings(decoded), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        def quantile(measure: str, q: float) -> Column:
            return F.call_function("kll_sketch_get_quantile_float", F.col(measure), F.lit(q))
        return QuantilePartials(self.path, "hour").read(spark).select(
            "window_start", "region_id", F.col("samples").alias("total_samples"),
            quantile("megawatts", 0.5).alias("p50_megawatts"), quantile("megawatts", 0.95).alias("p95_megawatts"),
            quantile("pool_price_cad", 0.5).alias("p50_price_cad"), quantile("pool_price_cad", 0.95).alias("p95_price_cad"))


@dataclass
class MinutelySummarySink(BatchSink):
    """Mean megawatts and sample count per minute and region from consolidated
    (sum, count) partials, so a minute fed by several batches gets the true
    mean, whatever the batch split."""
    path: str

    def write(self, spark, decoded, batch_id):
        ConsolidatedPartials(self.path, "minute").merge_batch(spark, accepted_readings(decoded), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        p = ConsolidatedPartials(self.path, "minute").read(spark)
        return p.select("window_start", "region_id", (F.col("sum_megawatts") / F.col("samples")).alias("avg_megawatts"),
                        F.col("samples").cast("long").alias("total_samples"))


@dataclass
class ReferenceMinutelySink(BatchSink):
    """The per-insert minutely view of a summing table: each batch stores its
    own mean and count, and reading adds rows of equal key together, so a
    minute fed by several batches gets the sum of their means."""
    path: str

    def write(self, spark, decoded, batch_id):
        p = rollup_partials(accepted_readings(decoded), "minute")
        rows = p.select("window_start", "region_id",
                        (F.col("sum_megawatts") / F.col("samples")).alias("avg_megawatts"),
                        F.col("samples").cast("long").alias("total_samples"))
        overwrite_partitions(_tag(rows, batch_id), self.path, [BATCH_COL])

    def read(self, spark: SparkSession) -> DataFrame:
        return sum_by_key(read_stored(spark, self.path, BATCH_MEANS), ["window_start", "region_id"])


@dataclass
class LiveFactSink(BatchSink):
    """Keeps a regional fact current from the stream, with no lateness limit.

    The batch is merged into consolidated partials; then the fact's date
    partitions the batch touched are rewritten from them.  The fact equals a
    full build over every reading seen so far, independent of batch split and
    arrival order.  The fact rewrite is repeated on replay, so a failure
    between the two writes heals.
    """
    grain: str
    partials_path: str
    fact_path: str

    def write(self, spark, decoded, batch_id):
        partials = ConsolidatedPartials(self.partials_path, self.grain)
        dates = partials.merge_batch(spark, accepted_readings(decoded), batch_id)
        if dates:
            overwrite_fact_dates(partials_to_fact(partials.read(spark, dates)), self.fact_path, self.grain)


@dataclass
class RefreshSink(BatchSink):
    """Refreshes a stored fact from the raw table after each batch.

    Must follow the :class:`RawSink` it reads.  The refresh cutoff is saved
    under the batch id before writing, so a replayed batch reuses it.
    """
    raw: RawSink
    grain: str
    fact_path: str
    lookback: object = 0

    def write(self, spark, decoded, batch_id):
        refresh_fact(spark, self.raw.read(spark), self.fact_path, self.grain,
                     self.lookback, state_path=f"{self.fact_path}_refresh_state",
                     run_token=f"batch-{batch_id}")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, sinks: Sequence[BatchSink],
                  strict: bool = False) -> None:
    """Decode one micro-batch once and feed every sink.

    The lines are persisted only if they are read again: by a further sink or
    the strict check.  A sink that reads them more than once must persist what
    it needs of them.
    """
    decoded = decode_messages(batch, with_line=True)
    if strict or len(sinks) > 1:
        decoded.persist()
    try:
        if strict:
            bad = decoded.filter(F.col("reject_reason").isNotNull()).limit(1).collect()
            if bad:
                raise RejectedLines(f"batch {batch_id} holds a line rejected as {bad[0]['reject_reason']}")
        for sink in sinks:
            sink.receive(spark, batch, decoded, batch_id)
    finally:
        decoded.unpersist()


def start_ingest(records: DataFrame, sinks: Sequence[BatchSink], checkpoint: str, strict: bool = False,
                 available_now: bool = False, processing_time: str | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start the ingest query over a streaming frame of topic records."""
    spark = records.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, sinks, strict)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


@dataclass
class LatestReadingSink(BatchSink):
    """The newest reading per region and asset type.

    Equal times are settled by the later message.
    """
    path: str

    def write(self, spark, decoded, batch_id):
        table = VersionedTable(self.path, LATEST)
        fresh = (decoded.filter(F.col("reject_reason").isNull())
                 .select("region_id", "asset_type", F.struct(*LATEST_ORDER).alias("latest")))
        both = fresh.unionByName(table.read(spark, below=batch_id))
        table.write(both.groupBy("region_id", "asset_type").agg(F.max("latest").alias("latest")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return VersionedTable(self.path, LATEST).read(spark).select("region_id", "asset_type", *(
            f"latest.{c}" for c in ("recorded_at", "megawatts", "pool_price_cad", "sent_at")))


def watermarked_minutely(records: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """Minutely per-region rollup with an event-time watermark (append mode).

    Each minute is emitted once, when the watermark passes its end; readings
    later than the watermark are dropped.  State stays bounded by the delay,
    unlike the stored-partials summaries, which accept any lateness.
    """
    accepted = decode_messages(records).filter(F.col("reject_reason").isNull())
    return (accepted.withWatermark("recorded_at", delay)
            .groupBy(F.window("recorded_at", "1 minute"), F.col("region_id"))
            .agg(F.avg("megawatts").alias("avg_megawatts"), F.max("megawatts").alias("max_megawatts"),
                 F.avg("pool_price_cad").alias("avg_price_cad"), F.count(F.lit(1)).alias("total_samples"))
            .select(F.col("window.start").alias("window_start"), "region_id", "avg_megawatts",
                    "max_megawatts", "avg_price_cad", "total_samples"))


def publish_stream(messages: DataFrame, sink: str, checkpoint: str, fmt: str = "text",
                   topic: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream key/value messages to a text folder or a Kafka topic."""
    if fmt == "text":
        writer = messages.select("value").writeStream.format("text").option("path", sink)
    elif fmt == "kafka":
        writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", sink)
                  .option("topic", topic))
    else:
        raise ValueError(f"unknown message sink format {fmt!r}")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
