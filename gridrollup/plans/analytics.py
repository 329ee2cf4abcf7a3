"""Reports that compare, explain or question the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrollup.functions.buckets import MICROS, bucket_start
from gridrollup.plans.batch import conform_readings
from gridrollup.plans.inputs import open_inputs, stream_readings
from gridrollup.session import work_dir
from gridrollup.sources.tables import scan_table

MEASURES = ("megawatts", "pool_price_cad", "grid_frequency_hz")


def generation_mix(stored: DataFrame) -> DataFrame:
    """Per day, region and asset type: mean output, share of the region's
    output, and the price weighted by output.  Shares and prices are NULL
    where the output they are divided by is 0."""
    mw = F.col("megawatts").cast("double")
    groups = stored.groupBy(F.to_date("recorded_at").alias("day"), "region_id", "asset_type").agg(
        F.count(F.lit(1)).alias("samples"), F.avg(mw).alias("avg_megawatts"), F.sum(mw).alias("output"),
        F.sum(mw * F.col("pool_price_cad")).alias("earned"))
    region_output = F.sum("output").over(Window.partitionBy("day", "region_id"))
    return groups.select("day", "region_id", "asset_type", "samples", "avg_megawatts",
                         F.try_divide("output", region_output).alias("output_share"),
                         F.try_divide("earned", "output").alias("earned_price_cad"))


def generation_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily generation mix per region from the stored batch readings."""
    open_inputs(spark)
    return generation_mix(conform_readings(scan_table(spark, data_dir, "grid_readings")))


def reconcile_feeds(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Samples and means of both feeds per hour and region; buckets of either feed appear."""
    columns = ("recorded_at", "region_id", "megawatts", "pool_price_cad")
    both = batch.select(*columns, F.lit("batch").alias("feed")).unionByName(
        stream.select(*columns, F.lit("stream").alias("feed")))
    feeds = {name: F.col("feed") == name for name in ("batch", "stream")}
    return both.groupBy(bucket_start("recorded_at", "hour").alias("window_start"), "region_id").agg(
        *(F.count_if(own).alias(f"{name}_samples") for name, own in feeds.items()),
        *(F.avg(F.when(own, F.col("megawatts"))).alias(f"{name}_avg_megawatts") for name, own in feeds.items()),
        *(F.avg(F.when(own, F.col("pool_price_cad"))).alias(f"{name}_avg_price_cad") for name, own in feeds.items()))


def feed_reconciliation_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the batch feed and the live stream hold, per hour and region."""
    open_inputs(spark)
    return reconcile_feeds(conform_readings(scan_table(spark, data_dir, "grid_readings")), stream_readings(spark, data_dir))


def silences(readings: DataFrame) -> DataFrame:
    """Stretches of minutes between two readings of a region in which it sent none.

    Regions are compared in upper case without surrounding white space; blank
    ones are left out.  Minutes are de-duplicated before they are ordered, so a
    region's window holds at most its minutes.
    """
    region = F.upper(F.regexp_replace("region_id", r"(?U)^\s+|\s+$", ""))  # (?U): no-break spaces too
    filled = (readings.select(region.alias("region"), bucket_start("recorded_at", "minute").alias("minute"))
              .filter(F.col("region") != "").distinct())
    before = F.lag("minute").over(Window.partitionBy("region").orderBy("minute"))
    gap = (F.unix_seconds("silent_until") - F.unix_seconds("silent_from")) / 60
    return (filled.select("region", (before + F.expr("INTERVAL 1 MINUTE")).alias("silent_from"),
                          F.col("minute").alias("silent_until"))
            .withColumn("silent_minutes", gap.cast("long")).filter(F.col("silent_minutes") > 0))


def region_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of the live feed per region."""
    open_inputs(spark)
    return silences(stream_readings(spark, data_dir))


def outliers(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Measures more than ``k`` interquartile ranges outside their asset type's quartiles.

    Quartiles are the values at positions ceil(n/4) and ceil(3n/4).  Equal
    values are counted first, so ordering works on distinct values only.
    """
    keys = ["load_id", "recorded_at", "region_id", "asset_type"]
    values = readings.select(*keys, F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES)))).filter(
        F.col("value").isNotNull() & ~F.isnan("value"))
    group = ["measure", "asset_type"]
    counted = values.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    ranked = counted.select(*group, "value", F.sum("n").over(whole.orderBy("value")).alias("upto"), F.sum("n").over(whole).alias("all"))

    def quartile(q: int):
        return F.min(F.when(4 * F.col("upto") >= q * F.col("all"), F.col("value"))).cast("double")

    quartiles = ranked.groupBy(*group).agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    spread = F.lit(float(k)) * (F.col("q3") - F.col("q1"))
    limits = quartiles.select(F.col("measure").alias("_measure"), F.col("asset_type").alias("_asset_type"),
                              (F.col("q1") - spread).alias("lower_limit"), (F.col("q3") + spread).alias("upper_limit"))
    # Stored, so that Spark knows how few they are and sends them to the readings.
    path = work_dir(readings.sparkSession, "outlier-limits")
    limits.write.parquet(path)
    limits = readings.sparkSession.read.schema(limits.schema).parquet(path)
    same = (F.col("measure") == F.col("_measure")) & F.col("asset_type").eqNullSafe(F.col("_asset_type"))
    return (values.join(limits, same)
            .filter((F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit")))
            .select(*keys, "measure", "value", "lower_limit", "upper_limit"))


def reading_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Batch readings with an output, price or frequency far outside the usual."""
    open_inputs(spark)
    return outliers(scan_table(spark, data_dir, "grid_readings"), k)


def watermark_sweep(readings: DataFrame, step_minutes: int = 5, steps: int = 25) -> DataFrame:
    """Readings a watermarked minutely rollup drops under each delay.

    The watermark a reading meets is the newest event time among all readings
    sent strictly earlier.  That running maximum is taken within each minute of
    sending, and over the minutes' maxima.
    """
    sent = readings.select(bucket_start("sent_at", "minute").alias("sent_minute"), F.unix_micros("sent_at").alias("sent"),
                           F.unix_micros("recorded_at").alias("event"),
                           F.unix_micros(bucket_start("recorded_at", "minute")).alias("minute"))
    per_minute = sent.groupBy("sent_minute").agg(F.max("event").alias("newest"))
    earlier = Window.orderBy("sent_minute").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_minute.select("sent_minute", F.max("newest").over(earlier).alias("minutes_before"))
    within = Window.partitionBy("sent_minute").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    seen = sent.withColumn("in_minute", F.max("event").over(within)).join(marks, "sent_minute")
    margin = F.greatest("in_minute", "minutes_before") - F.col("minute") - 60 * MICROS
    # The longest delay that still drops the reading; below 0 or null: none does.
    longest = F.when(margin.isNotNull(), F.least(F.floor(margin / (step_minutes * 60 * MICROS)), F.lit(steps)))
    counts = seen.groupBy(F.coalesce(longest, F.lit(-1)).alias("longest")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("readings"), *(
        F.coalesce(F.sum(F.when(F.col("longest") >= i, F.col("n"))), F.lit(0)).alias(f"d{i}") for i in range(steps)))
    rows = F.array(*(F.struct(F.lit(i * step_minutes).alias("delay_minutes"), F.col("readings").alias("readings"),
                              (F.col("readings") - F.col(f"d{i}")).alias("kept"), F.col(f"d{i}").alias("dropped"))
                     for i in range(steps)))
    return totals.select(F.inline(rows))


def stream_lateness_watermark_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings dropped under watermark delays of 0 to 120 minutes."""
    open_inputs(spark)
    return watermark_sweep(stream_readings(spark, data_dir, keep_arrival=True))
