"""Profiles of the feeds: duplicates, spellings, fields, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrollup.schemas import ASSET_TYPES, MESSAGE_FIELDS, REGIONS

READING_TUPLE = ("recorded_at", "region_id", "asset_type", "megawatts", "pool_price_cad", "grid_frequency_hz")


def duplicate_readings(readings: DataFrame, columns: Sequence[str] = READING_TUPLE,
                       load_col: str = "load_id") -> DataFrame:
    """Readings held by two or more rows: the reading's columns, copies, loads.

    Grouping treats NULL as equal to NULL.  Partial aggregation combines a hot
    reading map-side, so one frequent value does not overload a task.
    """
    return (readings.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(load_col).alias("loads"))
            .filter(F.col("copies") >= 2))


def duplicate_bodies(messages: DataFrame) -> DataFrame:
    """Message bodies sent in two or more records: value, copies, first/last sent_at.

    Null bodies and bodies blank after trimming are left out.
    """
    bodies = messages.filter(F.col("value").isNotNull()
                             & (F.regexp_replace("value", r"^\s+|\s+$", "") != ""))
    return (bodies.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at"))
            .filter(F.col("copies") >= 2))


def _canonical(column_name: Column, value: Column) -> Column:
    return (F.when(column_name == "region_id", value.isin(*REGIONS))
            .otherwise(value.isin(*ASSET_TYPES))).eqNullSafe(True)


def category_values(sources: dict[str, DataFrame]) -> DataFrame:
    """Spelling audit: source, column_name, value, rows, canonical.

    Each source frame has region_id and asset_type columns; exact text is
    kept (case, spaces, NULL).  Each source is aggregated on its own before
    the small results are unioned.
    """
    parts = []
    for name, df in sources.items():
        long = df.select(F.inline(F.array(
            F.struct(F.lit("region_id").alias("column_name"), F.col("region_id").alias("value")),
            F.struct(F.lit("asset_type").alias("column_name"), F.col("asset_type").alias("value")))))
        parts.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("source"), "column_name", "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("canonical", _canonical(F.col("column_name"), F.col("value")))


def field_profile(objects: DataFrame, keys_col: str) -> DataFrame:
    """Top-level JSON field names: field_name, lines having it, declared.

    ``keys_col`` holds each line's distinct field names.
    """
    return (objects.select(F.explode(keys_col).alias("field_name"))
            .groupBy("field_name").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("declared", F.col("field_name").isin(*MESSAGE_FIELDS)))


def lateness_seconds(sent_at: Column, recorded_at: Column) -> Column:
    """Arrival minus event time in seconds (negative when the event is ahead)."""
    return (F.unix_micros(sent_at) - F.unix_micros(recorded_at)) / F.lit(1_000_000.0)


def lateness_profile(accepted: DataFrame) -> DataFrame:
    """Per region: readings, ahead, over_hour, min/max/avg lateness in seconds."""
    late = lateness_seconds(F.col("sent_at"), F.col("recorded_at"))
    return (accepted.select("region_id", late.alias("lateness"))
            .groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("lateness") < 0).alias("ahead"),
                 F.count_if(F.col("lateness") > 3600).alias("over_hour"),
                 F.min("lateness").alias("min_lateness_s"),
                 F.max("lateness").alias("max_lateness_s"),
                 F.avg("lateness").alias("avg_lateness_s")))


def lateness_quantiles(accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: exact reading count and approximate p50/p90/p99 lateness.

    ``percentile_approx`` keeps a mergeable sketch per region, so the cost is
    one pass with partial aggregation; rank error is at most n / accuracy.
    """
    late = lateness_seconds(F.col("sent_at"), F.col("recorded_at"))
    q = F.percentile_approx(late, [0.5, 0.9, 0.99], accuracy)
    return (accepted.groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("region_id", "readings", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s")))
