"""Per-region rollups of power and price over tumbling time buckets.

One rollup serves the facts, the summaries and the stream: it groups by
(bucket start, region) and computes plain sample means, the peak and the
count.  Spark plans it as partial aggregation, one shuffle on the bucket key,
and a final aggregation, so a hot region or bucket is combined map-side
before it is shuffled.

Means are kept as mergeable partials (sum, count, max) wherever results are
combined across loads or micro-batches; dividing on read makes the merged
result independent of how rows were split.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrollup.functions.buckets import bucket_start
from gridrollup.schemas import FACT_COLUMNS


def regional_rollup(readings: DataFrame, grain: str, time_col: str = "recorded_at") -> DataFrame:
    """Fact rows: window_start, region_id, avg_megawatts (double), max_megawatts
    (float), avg_price_cad (double), total_samples (bigint)."""
    return (readings
            .groupBy(bucket_start(time_col, grain).alias("window_start"), F.col("region_id"))
            .agg(F.avg("megawatts").alias("avg_megawatts"),
                 F.max("megawatts").alias("max_megawatts"),
                 F.avg("pool_price_cad").alias("avg_price_cad"),
                 F.count(F.lit(1)).alias("total_samples"))
            .select(*FACT_COLUMNS))


def rollup_partials(readings: DataFrame, grain: str, extra_keys: Iterable[str] = (),
                    time_col: str = "recorded_at") -> DataFrame:
    """Mergeable partials per (extra keys, window_start, region_id):
    sum_megawatts, max_megawatts, sum_price_cad, samples."""
    keys = [F.col(k) for k in extra_keys]
    return (readings
            .groupBy(*keys, bucket_start(time_col, grain).alias("window_start"), F.col("region_id"))
            .agg(F.sum(F.col("megawatts").cast("double")).alias("sum_megawatts"),
                 F.max("megawatts").alias("max_megawatts"),
                 F.sum(F.col("pool_price_cad").cast("double")).alias("sum_price_cad"),
                 F.count(F.lit(1)).alias("samples")))


def merge_partials(partials: DataFrame, keys: Iterable[str] = ("window_start", "region_id")) -> DataFrame:
    """Combine partials that share a key; the result is again a partial."""
    return (partials.groupBy(*keys)
            .agg(F.sum("sum_megawatts").alias("sum_megawatts"),
                 F.max("max_megawatts").alias("max_megawatts"),
                 F.sum("sum_price_cad").alias("sum_price_cad"),
                 F.sum("samples").cast("long").alias("samples")))


def partials_to_fact(partials: DataFrame, keys: Iterable[str] = ("window_start", "region_id")) -> DataFrame:
    """Fact rows from merged partials (means divided on read)."""
    return partials.select(
        *keys,
        (F.col("sum_megawatts") / F.col("samples")).alias("avg_megawatts"),
        F.col("max_megawatts").cast("float").alias("max_megawatts"),
        (F.col("sum_price_cad") / F.col("samples")).alias("avg_price_cad"),
        F.col("samples").cast("long").alias("total_samples"))


def partials_to_summary(partials: DataFrame) -> DataFrame:
    """Hourly-summary rows (float means and peak) from merged partials."""
    return partials.select(
        "window_start", "region_id",
        (F.col("sum_megawatts") / F.col("samples")).cast("float").alias("avg_mw"),
        F.col("max_megawatts").cast("float").alias("max_mw"),
        (F.col("sum_price_cad") / F.col("samples")).cast("float").alias("avg_price"),
        F.col("samples").cast("long").alias("total_records"))


def sum_by_key(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Collapse rows with equal keys by summing every other column, keeping
    each column's type.

    This is how a summing table merges rows: correct for counts and sums,
    but it adds up means and peaks when a key was fed more than once.  Kept
    to reproduce such tables for parity checks.
    """
    keys = list(keys)
    types = dict(rows.dtypes)
    sums = [F.sum(c).cast(types[c]).alias(c) for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*sums)


def rollup_levels_hourly(readings: DataFrame) -> DataFrame:
    """Hourly fact measures at four levels: ``region_asset``, ``region``, ``asset`` and ``all``.

    Names that a level doesn't group by are null.  Readings are first combined
    per region and asset type; the higher levels merge those partials, so their
    means are still means of readings.
    """
    partials = rollup_partials(readings, "hour", extra_keys=["asset_type"])
    names = {"region_asset": ("region_id", "asset_type"), "region": ("region_id",), "asset": ("asset_type",), "all": ()}
    levels = F.array(*(F.struct(F.lit(level).alias("level"), *(
        (F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in ("region_id", "asset_type")))
        for level, kept in names.items()))
    measures = [c for c in partials.columns if c not in ("region_id", "asset_type")]
    keys = ("window_start", "level", "region_id", "asset_type")
    return partials_to_fact(merge_partials(partials.select(*measures, F.inline(levels)), keys), keys)
