"""Sinks that keep stretches of time current from the stream: price spikes and silent feeds.

Both merge what a micro-batch brings into the stretches stored before it.  The
merge doesn't depend on order, so late and early messages need no special
treatment, and a replayed batch writes its version again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrollup.functions.buckets import MICROS, micros_literal
from gridrollup.operators.sessions import merge_sessions
from gridrollup.streaming.ingest import BatchSink, VersionedTable

FEED = ("region_id", "asset_type")
EPISODES = ("region_id string, first_at timestamp, last_at timestamp, spikes bigint, peak_price_cad float, "
            "sum_megawatts double")
ARRIVALS = "region_id string, asset_type string, first_at timestamp, last_at timestamp"


@dataclass
class SpikeSink(BatchSink):
    """Episodes of prices above ``price``: per region, spikes at most ``gap_seconds`` apart."""
    path: str
    price: float = 180.0
    gap_seconds: int = 1800

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.path, EPISODES)

    def write(self, spark, decoded, batch_id):
        spikes = decoded.filter(F.col("reject_reason").isNull() & (F.col("pool_price_cad") > self.price)).select(
            "region_id", F.col("recorded_at").alias("first_at"), F.col("recorded_at").alias("last_at"), F.lit(1).cast("long").alias("spikes"),
            F.col("pool_price_cad").alias("peak_price_cad"), F.col("megawatts").cast("double").alias("sum_megawatts"))
        measures = [F.sum("spikes").alias("spikes"), F.max("peak_price_cad").alias("peak_price_cad"),
                    F.sum("sum_megawatts").alias("sum_megawatts")]
        both = spikes.unionByName(self.table.read(spark, below=batch_id))
        self.table.write(merge_sessions(both, ["region_id"], self.gap_seconds, measures), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select("region_id", "first_at", "last_at", "spikes", "peak_price_cad",
                                             (F.col("sum_megawatts") / F.col("spikes")).alias("avg_megawatts"))


@dataclass
class SilenceSink(BatchSink):
    """Alarms for feeds (region and asset type) that stay silent for longer than ``limit_seconds``.

    Stored are the stretches in which a feed kept arriving.  The send times of
    all records, stored or not, count as one more feed without a name: the
    clock by which feeds that a micro-batch doesn't touch fall silent too.
    """
    path: str
    limit_seconds: int = 3600

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.path, ARRIVALS)

    def receive(self, spark, records, decoded, batch_id):
        nobody = [F.lit(None).cast("string").alias(c) for c in FEED]
        heard = decoded.filter(F.col("reject_reason").isNull()).select(*FEED, "sent_at").distinct()
        clock = records.agg(F.max("sent_at").alias("sent_at")).filter(F.col("sent_at").isNotNull()).select(*nobody, "sent_at")
        fresh = heard.unionByName(clock).select(*FEED, F.col("sent_at").alias("first_at"), F.col("sent_at").alias("last_at"))
        both = fresh.unionByName(self.table.read(spark, below=batch_id))
        self.table.write(merge_sessions(both, FEED, self.limit_seconds), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per alarm; ``cleared_at`` is null while it is open."""
        stretches = self.table.read(spark)
        now = stretches.filter(F.col("region_id").isNull()).agg(F.unix_micros(F.max("last_at"))).first()[0]
        cleared = F.lead("first_at").over(Window.partitionBy(*FEED).orderBy("first_at"))
        raised = F.timestamp_micros(F.unix_micros("last_at") + self.limit_seconds * MICROS)
        return (stretches.filter(F.col("region_id").isNotNull())
                .select(*FEED, F.col("last_at").alias("last_sent_at"), raised.alias("raised_at"), cleared.alias("cleared_at"))
                .filter(F.col("cleared_at").isNotNull() | (F.col("raised_at") < micros_literal(now or 0))))
