"""Input preparation shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrollup.functions.buckets import month_key
from gridrollup.functions.messages import decode_messages
from gridrollup.schemas import RAW_STREAM
from gridrollup.session import configure, work_dir
from gridrollup.sources.tables import append_raw, read_stored, scan_table

STREAM_COLUMNS = tuple(RAW_STREAM.fieldNames())


def open_inputs(spark: SparkSession) -> SparkSession:
    """Session settings every job needs (UTC buckets, micros timestamps, AQE)."""
    return configure(spark)


def accepted_readings(decoded: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Stored form of accepted lines: the raw stream columns (+ sent_at)."""
    extra = ["sent_at"] if keep_arrival else []
    return (decoded.filter(F.col("reject_reason").isNull())
            .select("recorded_at", "region_id", "asset_type", "megawatts", "pool_price_cad",
                    month_key("recorded_at").alias("yyyymm"), *extra))


def stream_readings(spark: SparkSession, data_dir: str, keep_arrival: bool = False) -> DataFrame:
    """Every reading the stream ingest stores, decoded from the archived topic."""
    return accepted_readings(decode_messages(scan_table(spark, data_dir, "grid_messages")), keep_arrival)


def staged_stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored stream readings with their arrival time, written once to a
    month-partitioned table so jobs that scan them repeatedly decode once."""
    path = work_dir(spark, "raw-stream")
    append_raw(stream_readings(spark, data_dir, keep_arrival=True), path)
    stored = T.StructType([*RAW_STREAM.fields, T.StructField("sent_at", T.TimestampType())])
    return read_stored(spark, path, stored).select(*STREAM_COLUMNS, "sent_at")
