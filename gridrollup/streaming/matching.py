"""Confirms live readings by the batch feed while both keep arriving.

One query reads both feeds, so each micro-batch meets exactly what was stored
before it: new live times are looked up among all batch readings, and new
batch readings among the live times seen before.  Nothing waits for a
watermark, so nothing is too late.  Every table holds one piece per
micro-batch, which a replay writes again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridrollup.functions.buckets import MICROS
from gridrollup.functions.messages import decode_messages
from gridrollup.plans.batch import conform_readings
from gridrollup.schemas import MESSAGES, READINGS_INPUT
from gridrollup.sources.tables import overwrite_partitions, read_stored
from gridrollup.streaming.ingest import BATCH_COL

TIME = ("region_id", "asset_type", "recorded_at")
LINES = ("topic string, topic_partition int, msg_offset bigint, line_no int, recorded_at timestamp, "
         "region_id string, asset_type string")
COUNTS = "region_id string, asset_type string, recorded_at timestamp, n bigint"
# Least length of the slots in which readings are totalled.
SLOT_SECONDS = 900


def count_near(times: DataFrame, counts: DataFrame, seconds: int) -> DataFrame:
    """Sum of ``counts.n`` within ``seconds`` of each of ``times``, both ends included; no row for none.

    Both have one row per region, asset type and time.  Each time takes the
    running total at the end of its span less that before its start, so the
    work grows with the rows, however many lie close together.  Totals run
    within slots of time, so a region with most readings is spread over as many
    tasks as it has slots; a span reaches over two slots at most.
    """
    reach, slot = seconds * MICROS, max(2 * seconds, SLOT_SECONDS) * MICROS
    at = F.unix_micros("recorded_at")
    first, last = at - reach, at + reach

    def slot_of(place: Column) -> Column:
        """The start of the slot that holds ``place``."""
        return place - F.pmod(place, F.lit(slot))

    def total(place: Column, with_it: bool, sign: int) -> Column:
        """Ask for the running total before ``place``, or up to and with it."""
        return F.struct(slot_of(place).alias("slot"), place.alias("at"), F.lit(2 if with_it else 0).alias("turn"),
                        F.lit(sign).alias("sign"))

    start, end = total(first, False, -1), total(last, True, 1)
    asked = times.select(*TIME, F.inline(F.when(slot_of(first) == slot_of(last), F.array(start, end)).otherwise(
        F.array(start, total(slot_of(last) - 1, True, 1), end))), F.lit(0).cast("long").alias("n"))
    counted = counts.select(*TIME, slot_of(at).alias("slot"), at.alias("at"), F.lit(1).alias("turn"), F.lit(0).alias("sign"), "n")
    so_far = Window.partitionBy("region_id", "asset_type", "slot").orderBy("at", "turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (asked.unionByName(counted).withColumn("total", F.sum("n").over(so_far)).filter("sign != 0")
            .groupBy(*TIME).agg(F.sum(F.col("sign") * F.col("total")).alias("n")).filter("n > 0"))


@dataclass
class FeedMatch:
    """Tables behind the match of both feeds, under ``root``."""
    root: str
    seconds: int = 60

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        overwrite_partitions(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), f"{self.root}/{name}", [BATCH_COL])

    def _read(self, spark: SparkSession, name: str, schema: str, below: int | None = None) -> DataFrame:
        stored = read_stored(spark, f"{self.root}/{name}", f"{schema}, {BATCH_COL} bigint")
        return (stored if below is None else stored.filter(F.col(BATCH_COL) < below)).drop(BATCH_COL)

    def write(self, spark: SparkSession, records: DataFrame, readings: DataFrame, batch_id: int) -> None:
        """Store what one micro-batch brings of both feeds, and the matches it adds."""
        lines = decode_messages(records).filter(F.col("reject_reason").isNull())
        self._write(lines.select(*(c.split()[0] for c in LINES.split(", "))), "lines", batch_id)
        self._write(conform_readings(readings).groupBy(*TIME).agg(F.count(F.lit(1)).alias("n")), "readings", batch_id)
        before = self._read(spark, "times", COUNTS, below=batch_id).select(*TIME)
        own = read_stored(spark, f"{self.root}/lines/{BATCH_COL}={batch_id}", LINES).select(*TIME).distinct()
        self._write(own.join(before, list(TIME), "left_anti").withColumn("n", F.lit(0).cast("long")), "times", batch_id)

        times = read_stored(spark, f"{self.root}/times/{BATCH_COL}={batch_id}", COUNTS).select(*TIME)
        fresh = read_stored(spark, f"{self.root}/readings/{BATCH_COL}={batch_id}", COUNTS)
        earlier = self._read(spark, "readings", COUNTS, below=batch_id)
        found = count_near(times, earlier.unionByName(fresh), self.seconds).unionByName(count_near(before, fresh, self.seconds))
        self._write(found, "matches", batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every live line with the number of batch readings that confirm it."""
        confirmed = self._read(spark, "matches", COUNTS).groupBy(*TIME).agg(F.sum("n").alias("n"))
        return (self._read(spark, "lines", LINES).join(confirmed, list(TIME), "left")
                .select("topic", "topic_partition", "msg_offset", "line_no", "recorded_at", "region_id", "asset_type",
                        F.coalesce("n", F.lit(0)).alias("confirmations")))


def start_match(records: DataFrame, readings: DataFrame, match: FeedMatch, checkpoint: str) -> StreamingQuery:
    """Process what is new in both streaming frames, then stop; the next start resumes."""
    spark = records.sparkSession
    message, reading = F.struct(*MESSAGES.fieldNames()), F.struct(*READINGS_INPUT.fieldNames())
    both = records.select(message.alias("message"), F.lit(None).cast(READINGS_INPUT).alias("reading")).unionByName(
        readings.select(F.lit(None).cast(MESSAGES).alias("message"), reading.alias("reading")))

    def run(batch: DataFrame, batch_id: int) -> None:
        match.write(spark, batch.filter("message IS NOT NULL").select("message.*"),
                    batch.filter("reading IS NOT NULL").select("reading.*"), batch_id)

    return (both.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
