"""Batch loads of meter readings.

A load is stored as given: rows without a reading time go to a quarantine
table, the rest get declared types and defaults (text '' and measures 0 when
missing, frequency 60 Hz) and are appended to the month-partitioned raw table,
repeats included.  Each load also stores mergeable hourly partials (sum, max,
count) keyed by load, so the hourly summary merges correctly across loads,
unlike a summing table that adds per-load means together.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.functions.buckets import month_key
from gridrollup.functions.defaults import fill_defaults
from gridrollup.functions.messages import encode_readings
from gridrollup.operators.profiles import duplicate_readings
from gridrollup.operators.quality import month_partition_counts, row_counts
from gridrollup.operators.rollups import (
    merge_partials, partials_to_summary, rollup_partials, sum_by_key,
)
from gridrollup.plans.inputs import open_inputs, stream_readings
from gridrollup.schemas import DEFAULT_FREQUENCY_HZ, PARTIALS, RAW_READINGS, READING_REJECTS
from gridrollup.session import work_dir
from gridrollup.sources.tables import append_raw, read_stored, scan_table

LOG = logging.getLogger(__name__)
MISSING_TIME = "missing_time"
SUMMARY_KEYS = ("load_id", "window_start", "region_id")


# Stored value of an omitted field.
READING_DEFAULTS = {"region_id": "", "asset_type": "", "megawatts": 0.0, "pool_price_cad": 0.0,
                    "grid_frequency_hz": DEFAULT_FREQUENCY_HZ}


def conform_readings(readings: DataFrame) -> DataFrame:
    """Rows with a reading time, in stored form (see module docstring).

    Columns a producer omitted altogether get their defaults too.
    """
    filled = fill_defaults(readings.filter(F.col("recorded_at").isNotNull()), READING_DEFAULTS)
    return (filled
            .select(F.col("load_id").cast("long"),
                    F.date_trunc("millisecond", "recorded_at").alias("recorded_at"),
                    F.col("region_id").cast("string"), F.col("asset_type").cast("string"),
                    F.col("megawatts").cast("float"), F.col("pool_price_cad").cast("float"),
                    F.col("grid_frequency_hz").cast("float"))
            .withColumn("yyyymm", month_key("recorded_at")))


def reject_readings(readings: DataFrame) -> DataFrame:
    """Rows without a reading time, as given, with reject_reason 'missing_time'."""
    return (readings.filter(F.col("recorded_at").isNull())
            .select("load_id", "region_id", "asset_type", "megawatts", "pool_price_cad",
                    "grid_frequency_hz", F.lit(MISSING_TIME).alias("reject_reason")))


def hourly_partials(stored: DataFrame) -> DataFrame:
    """Mergeable hourly partials per (load_id, window_start, region_id)."""
    return rollup_partials(stored, "hour", extra_keys=["load_id"])


@dataclass(frozen=True)
class LoadTables:
    """Where a batch loader keeps its tables."""
    raw: str
    rejects: str
    summary_partials: str

    @classmethod
    def under(cls, root: str) -> "LoadTables":
        return cls(f"{root}/grid_telemetry", f"{root}/grid_telemetry_rejects",
                   f"{root}/hourly_regional_summary_partials")


def load_batch(spark: SparkSession, readings: DataFrame, tables: LoadTables) -> DataFrame:
    """Store one or more loads: raw rows, quarantine, hourly partials.

    Returns the load audit (rows in the raw table, keys in the summary).
    The input is read twice (raw rows and quarantine); partials are computed
    from the conformed rows in the same job as their own write.
    """
    stored = conform_readings(readings)
    append_raw(stored, tables.raw)
    reject_readings(readings).write.mode("append").parquet(tables.rejects)
    (hourly_partials(stored).write.mode("append").partitionBy("load_id")
     .parquet(tables.summary_partials))
    return load_audit(spark, tables)


def read_summary_partials(spark: SparkSession, tables: LoadTables) -> DataFrame:
    return read_stored(spark, tables.summary_partials, PARTIALS)


def merged_hourly_summary(partials: DataFrame) -> DataFrame:
    """window_start, region_id, avg_mw, max_mw, avg_price (floats), total_records."""
    return partials_to_summary(merge_partials(partials))


def backfill_summary_partials(raw: DataFrame, load_id: int) -> DataFrame:
    """Partials that summarize an existing raw table as one load."""
    return hourly_partials(raw.withColumn("load_id", F.lit(load_id).cast("long")))


def per_load_summary(stored: DataFrame) -> DataFrame:
    """The per-insert view: hourly measures of each load on its own."""
    return (hourly_partials(stored)
            .select("load_id", "window_start", "region_id",
                    (F.col("sum_megawatts") / F.col("samples")).cast("float").alias("avg_mw"),
                    F.col("max_megawatts").cast("float").alias("max_mw"),
                    (F.col("sum_price_cad") / F.col("samples")).cast("float").alias("avg_price"),
                    F.col("samples").cast("long").alias("total_records")))


def load_audit(spark: SparkSession, tables: LoadTables) -> DataFrame:
    """table_name, row_count: raw rows, and distinct summary keys after merging."""
    raw = read_stored(spark, tables.raw, RAW_READINGS)
    keys = read_summary_partials(spark, tables).select("window_start", "region_id").distinct()
    return row_counts({"grid_telemetry": raw, "hourly_regional_summary": keys})


# ---- jobs over a data folder ------------------------------------------------

def _load_all(spark: SparkSession, data_dir: str) -> LoadTables:
    open_inputs(spark)
    tables = LoadTables.under(work_dir(spark, "batch-load"))
    audit = load_batch(spark, scan_table(spark, data_dir, "grid_readings"), tables)
    for table, rows in audit.collect():
        LOG.info("%s holds %d rows after the load", table, rows)
    return tables


def batch_load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch of readings and return the stored raw table."""
    tables = _load_all(spark, data_dir)
    return read_stored(spark, tables.raw, RAW_READINGS)


def batch_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings without a reading time and return the quarantine table."""
    open_inputs(spark)
    path = work_dir(spark, "batch-rejects")
    reject_readings(scan_table(spark, data_dir, "grid_readings")).write.parquet(path)
    return spark.read.schema(READING_REJECTS).parquet(path)


def hourly_summary_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-region measures of each load on its own."""
    open_inputs(spark)
    return per_load_summary(conform_readings(scan_table(spark, data_dir, "grid_readings")))


def batch_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary after all loads, merged from stored per-load partials."""
    tables = _load_all(spark, data_dir)
    return merged_hourly_summary(read_summary_partials(spark, tables))


def hourly_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary rebuilt from the stored raw table, as if it were one load.

    Replaces the stored partials; later loads are merged into them as usual.
    """
    tables = _load_all(spark, data_dir)
    rebuilt = backfill_summary_partials(read_stored(spark, tables.raw, RAW_READINGS), load_id=-1)
    rebuilt.write.mode("overwrite").partitionBy("load_id").parquet(tables.summary_partials)
    return merged_hourly_summary(read_summary_partials(spark, tables))


def hourly_summary_reference_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summing-table merge of per-load summaries: per-load means and peaks
    are added together, as the older summary table did."""
    open_inputs(spark)
    per_load = hourly_summary_per_load(spark, data_dir).drop("load_id")
    return sum_by_key(per_load, ["window_start", "region_id"])


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the raw table and key count of the summary after all loads."""
    tables = _load_all(spark, data_dir)
    return load_audit(spark, tables)


def duplicate_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once, within a load or across loads."""
    open_inputs(spark)
    return duplicate_readings(scan_table(spark, data_dir, "grid_readings"))


def publish_readings_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored batch readings as JSON messages to a folder of text files
    (one message per line) and return the published key/value records."""
    open_inputs(spark)
    path = work_dir(spark, "published")
    publish_events(encode_readings(conform_readings(scan_table(spark, data_dir, "grid_readings"))), path)
    return spark.read.text(path).select(F.lit(None).cast("string").alias("key"), "value")


def publish_events(messages: DataFrame, sink: str, fmt: str = "text", topic: str | None = None) -> None:
    """Write key/value messages: to a text folder, or to a Kafka topic.

    Works for batch frames; streaming frames use
    :func:`gridrollup.streaming.ingest.publish_stream`.
    """
    if fmt == "text":
        messages.select("value").write.mode("append").text(sink)
    elif fmt == "kafka":
        (messages.write.format("kafka").option("kafka.bootstrap.servers", sink)
         .option("topic", topic).save())
    else:
        raise ValueError(f"unknown message sink format {fmt!r}")


def raw_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and time range per month partition of both raw tables."""
    open_inputs(spark)
    batch = conform_readings(scan_table(spark, data_dir, "grid_readings"))
    stream = stream_readings(spark, data_dir)
    return month_partition_counts({"grid_telemetry": batch, "raw_kafka_telemetry": stream})
