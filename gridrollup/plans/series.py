"""Jobs that look at readings as series in time: weighting, matching, shifts and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.functions.messages import decode_messages
from gridrollup.operators.change_points import level_shifts
from gridrollup.operators.clipping import clipped_baseline
from gridrollup.operators.rollups import regional_rollup, rollup_levels_hourly
from gridrollup.operators.timeline import SERIES, nearest_in_time, time_weighted_hourly
from gridrollup.plans.batch import conform_readings
from gridrollup.plans.inputs import open_inputs, stream_readings
from gridrollup.session import work_dir
from gridrollup.sources.tables import read_stored, scan_table


def time_weighted_fact_hourly(spark: SparkSession, data_dir: str, hold_seconds: int = 3600) -> DataFrame:
    """Hourly output and price per region and asset type, weighted by how long each reading held."""
    open_inputs(spark)
    return time_weighted_hourly(stream_readings(spark, data_dir), hold_seconds)


def nearest_reading_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch reading beside the live reading of its region and asset type nearest in time."""
    open_inputs(spark)
    batch = conform_readings(scan_table(spark, data_dir, "grid_readings"))
    live = decode_messages(scan_table(spark, data_dir, "grid_messages")).filter("reject_reason IS NULL")
    latest = F.struct("recorded_at", "sent_at", "topic", "topic_partition", "msg_offset", "line_no", "megawatts")
    matched = nearest_in_time(batch, live, SERIES, latest)
    gap = F.unix_micros("nearest.recorded_at") - F.unix_micros("recorded_at")
    return matched.select("load_id", "recorded_at", *SERIES, "megawatts", F.col("nearest.recorded_at").alias("live_recorded_at"),
                          F.col("nearest.megawatts").alias("live_megawatts"), (gap / 1000).cast("long").alias("gap_ms"))


def output_change_points(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Stretches of hours in which a region's output kept one level."""
    open_inputs(spark)
    return level_shifts(regional_rollup(stream_readings(spark, data_dir), "hour"), factor)


BASELINE = ("region_id string, hour_of_week int, measure string, readings bigint, excluded bigint, "
            "baseline double, spread double")


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual output and price per region and hour of the week, stored as a table and read back.

    Hour 0 is Monday 00:00 to 01:00 UTC.
    """
    open_inputs(spark)
    readings = scan_table(spark, data_dir, "grid_readings").filter(F.col("recorded_at").isNotNull())
    hour_of_week = (F.weekday("recorded_at") * 24 + F.hour("recorded_at")).cast("int")
    measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                         for m in ("megawatts", "pool_price_cad")))
    values = readings.select(F.coalesce("region_id", F.lit("")).alias("region_id"), hour_of_week.alias("hour_of_week"), F.inline(measures))
    path = work_dir(spark, "seasonal-baseline")
    clipped_baseline(values, ["region_id", "hour_of_week", "measure"]).write.parquet(path)
    return read_stored(spark, path, BASELINE)


def rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly power and price by region and asset type, region, asset type, and for the whole grid."""
    open_inputs(spark)
    return rollup_levels_hourly(stream_readings(spark, data_dir))
