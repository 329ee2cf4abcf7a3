"""The message topic as a stream, and archived topics as replayable feeds.

``read_topic`` yields records in the archived topic's schema (topic,
topic_partition, msg_offset, sent_at, value) from either a Kafka broker or a
folder of Parquet files holding such records.  Offsets are tracked by the
streaming checkpoint, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.functions.buckets import micros_literal
from gridrollup.schemas import MESSAGES


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", topic: str | None = None,
               max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A streaming frame of topic records.

    ``fmt='kafka'``: ``source`` is the bootstrap server list and ``topic`` the
    topic to subscribe to (needs the Kafka connector on the classpath).
    ``fmt='parquet'``: ``source`` is a folder of record files, read with the
    declared schema; new files are picked up in modification order.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
               .option("subscribe", topic).options(**opts).load())
        return raw.select(F.col("topic"), F.col("partition").alias("topic_partition"),
                          F.col("offset").alias("msg_offset"), F.col("timestamp").alias("sent_at"),
                          F.col("value").cast("string").alias("value"))
    if fmt == "parquet":
        reader = spark.readStream.schema(MESSAGES).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(source).select(*MESSAGES.fieldNames())
    raise ValueError(f"unknown topic format {fmt!r}")


def sent_slices(messages: DataFrame, slices: int) -> Iterator[DataFrame]:
    """An archived topic cut into spans of equal send time, oldest first.

    Each span is a filter on ``sent_at`` bounds, which reaches the scan.  Only
    the range bounds reach the driver.
    """
    low, high = messages.agg(F.unix_micros(F.min("sent_at")), F.unix_micros(F.max("sent_at"))).first()
    if low is None:
        return
    step = (high - low) // slices + 1
    for start in range(low, high + 1, step):
        yield messages.filter((F.col("sent_at") >= micros_literal(start)) & (F.col("sent_at") < micros_literal(start + step)))
