"""Operators over readings in time order that need no series in a single task.

A series with most rows can't be cut by its key, so it is cut by hours: rows of
one hour are ordered among themselves, and what an hour needs from its
neighbours comes from a small table with one row per series and hour.  Readings
of equal time are combined first, so an hour holds at most its distinct times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrollup.functions.buckets import MICROS, bucket_start
from gridrollup.session import work_dir

SERIES = ("region_id", "asset_type")
# Times that one task puts in order.
TASK_TIMES = 500_000


def following_time(readings: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add ``next_at``: the next ``recorded_at`` of the series, null for its last.

    ``readings`` has one row per series and time.
    """
    hours = readings.withColumn("_hour", bucket_start("recorded_at", "hour"))
    firsts = hours.groupBy(*series, "_hour").agg(F.min("recorded_at").alias("_first"))
    by_hour = Window.partitionBy(*series).orderBy("_hour")
    after = firsts.select(*series, "_hour", F.lead("_first").over(by_hour).alias("_after_hour"))
    within = Window.partitionBy(*series, "_hour").orderBy("recorded_at")
    ordered = hours.withColumn("_next", F.lead("recorded_at").over(within))
    return (ordered.join(after, [*series, "_hour"])
            .select(*readings.columns, F.coalesce("_next", "_after_hour").alias("next_at")))


def time_weighted_hourly(readings: DataFrame, hold_seconds: int = 3600) -> DataFrame:
    """Hourly means per region and asset type in which every covered second counts equally.

    A reading holds until the next one of its series, at most ``hold_seconds``;
    readings of equal time act as one with their mean.  ``samples`` counts the
    readings taken within the hour, 0 if one only reaches over from before.
    """
    at_once = readings.groupBy(*SERIES, "recorded_at").agg(
        F.avg("megawatts").alias("mw"), F.avg("pool_price_cad").alias("price"), F.count(F.lit(1)).alias("n"))
    start = F.unix_micros("recorded_at")
    longest = start + hold_seconds * MICROS
    held = following_time(at_once, SERIES).select(
        *SERIES, "mw", "price", "n", start.alias("start"),
        F.least(F.coalesce(F.unix_micros("next_at"), longest), longest).alias("end"))
    hour = 3600 * MICROS
    first_hour = F.expr(f"start - pmod(start, {hour})")
    pieces = held.withColumn("first_hour", first_hour).select(
        "*", F.explode(F.sequence("first_hour", F.greatest("first_hour", F.col("end") - 1), F.lit(hour))).alias("hour"))
    micros = F.least("end", F.col("hour") + hour) - F.greatest("start", "hour")
    weighted = pieces.withColumn("held", micros).groupBy("hour", *SERIES).agg(
        F.sum("held").alias("covered"), F.sum(F.col("mw") * F.col("held")).alias("mw"), F.sum(F.col("price") * F.col("held")).alias("price"),
        F.sum(F.when(F.col("hour") == F.col("first_hour"), F.col("n")).otherwise(0)).alias("samples"))
    return weighted.select(
        F.timestamp_micros("hour").alias("window_start"), *SERIES, F.round(F.col("covered") / MICROS).cast("long").alias("covered_seconds"),
        (F.col("mw") / F.col("covered")).alias("avg_megawatts"), (F.col("price") / F.col("covered")).alias("avg_price_cad"), "samples")


def nearest_in_time(left: DataFrame, right: DataFrame, series: Sequence[str], chosen: Column) -> DataFrame:
    """``left`` with ``nearest``: the ``right`` row of its series nearest in time, earlier or later.

    ``chosen`` is a struct over ``right`` whose first field is ``recorded_at``;
    of rows with equal time the greatest struct counts, and of two equally near
    times the earlier.  Every row of ``left`` gives a row, with a null where the
    series has none in ``right``.  Keys and times of ``left`` must not be null.
    All times are stored once, which reads ``right`` once and tells how many
    tasks are needed to keep each of them small.
    """
    keys = [*series, "_hour"]
    right = right.groupBy(*series, "recorded_at").agg(F.max(chosen).alias("hit"))
    asked = left.select(*series, "recorded_at").distinct().withColumn("hit", F.lit(None).cast(right.schema["hit"].dataType))
    spark, path = left.sparkSession, work_dir(left.sparkSession, "times")
    times = right.unionByName(asked).withColumn("_hour", bucket_start("recorded_at", "hour"))
    times.write.parquet(path)
    stored = spark.read.schema(times.schema).parquet(path)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored.count() // TASK_TIMES + 1)
    times = stored.repartition(tasks, *keys)

    # One row per series and hour: the last row before the hour and the first after it.
    hours = times.groupBy(*keys).agg(F.min("hit").alias("first"), F.max("hit").alias("last"))
    by_hour = Window.partitionBy(*series).orderBy("_hour")
    around = hours.select(
        *keys, F.last("last", True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_hour"),
        F.first("first", True).over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("_after_hour"))

    within = Window.partitionBy(*keys).orderBy("recorded_at")
    later = Window.partitionBy(*keys).orderBy(F.desc("recorded_at"))
    ordered = times.select("*", F.last("hit", True).over(within).alias("_before"), F.last("hit", True).over(later).alias("_after"))
    found = ordered.filter(F.col("hit").isNull()).join(around, keys).select(
        *series, "recorded_at", F.coalesce("_before", "_before_hour").alias("before"), F.coalesce("_after", "_after_hour").alias("after"))
    at = F.unix_micros("recorded_at")
    earlier = at - F.unix_micros("before.recorded_at") <= F.unix_micros("after.recorded_at") - at
    nearest = found.select(*series, "recorded_at", F.when(F.col("after").isNull() | earlier, F.col("before")).otherwise(
        F.col("after")).alias("nearest"))
    return left.join(nearest, [*series, "recorded_at"], "left")
