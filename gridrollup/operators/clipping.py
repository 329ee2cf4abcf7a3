"""Mean and spread of groups of values, without their outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrollup.session import work_dir

# Room for rounding: in a group of ten a value can lie exactly three deviations off.
ROUNDING = 1e-9


def clipped_baseline(values: DataFrame, keys: Sequence[str], deviations: float = 3.0) -> DataFrame:
    """Per group: readings, excluded, baseline (mean) and spread (population deviation) of ``value``.

    Values farther than ``deviations`` from the mean are dropped, and mean and
    deviation taken again, until none is dropped.  Null and NaN take no part;
    keys must not be null.  Equal values are counted once at the start, and
    each pass writes only the groups' new bounds, so the readings are read
    once.
    """
    spark = values.sparkSession

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = work_dir(spark, purpose)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    counted = stored(values.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("n")), "value-counts")
    n, value = F.col("n"), F.col("value")
    # Sums are taken from a value of the group, which keeps them exact for equal values.
    groups = counted.groupBy(*keys).agg(F.sum("n").alias("readings"), F.min("value").alias("origin")).select(
        "*", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(0).cast("long").alias("left"))
    shifted = value - F.col("origin")
    while True:
        kept = counted.join(groups, list(keys)).filter((value >= F.col("low")) & (value <= F.col("high")))
        sums = kept.groupBy(*keys, "readings", "origin", "low", "high", F.col("left").alias("before")).agg(
            F.sum("n").alias("left"), F.sum(n * shifted).alias("sum"), F.sum(n * shifted * shifted).alias("squares"))
        mean = F.col("sum") / F.col("left")
        spread = F.sqrt(F.greatest(F.col("squares") / F.col("left") - mean * mean, F.lit(0.0)))
        reach = F.col("spread") * deviations * (1 + ROUNDING) + ROUNDING
        baseline = F.col("origin") + F.col("mean")
        groups = stored(sums.select(*keys, "readings", "origin", "low", "high", "before", "left", mean.alias("mean"), spread.alias("spread"))
                        .select(*keys, "readings", "origin", "before", "left", baseline.alias("baseline"), "spread",
                                F.greatest("low", baseline - reach).alias("low"),
                                F.least("high", baseline + reach).alias("high")), "baseline-pass")
        if not groups.filter("left != before").limit(1).count():
            return groups.select(*keys, "readings", (F.col("readings") - F.col("left")).alias("excluded"), "baseline", "spread")
