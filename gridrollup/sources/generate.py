"""Load-test telemetry generated on the executors, of any size.

Rows come from ``spark.range``; every random draw is a hash of (row id,
seed, draw number), so the output depends only on ``n``, ``end`` and
``seed``, never on the partition count (``rand(seed)`` would).

Profiles:

* ``history``: a batch of readings spread over the 7 days before ``end``
  (whole seconds); uniform regions; asset types GAS 50%, WIND 25%, SOLAR 15%,
  HYDRO 10%; megawatts uniform 10-850; price uniform 15-150; grid frequency
  normal with mean 60 Hz and deviation 0.02 Hz.
* ``late``: a message feed sent ten per second up to ``end``; each event time
  is 0 to 3,659 whole seconds before its send time; uniform regions and asset
  types; megawatts uniform 50-900 and price 20-180, two decimals; no
  frequency.  Has a ``sent_at`` column.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.functions.buckets import MICROS
from gridrollup.schemas import ASSET_TYPES, REGIONS

_UNIT = float(2 ** 53)


def _uniform(seed: int, draw: int) -> Column:
    """A uniform draw in [0, 1) from the row id."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(draw))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def _pick(values, u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def _weighted(u: Column, choices) -> Column:
    out, acc = None, 0.0
    for value, weight in choices[:-1]:
        acc += weight
        out = (F.when(u < acc, F.lit(value)) if out is None else out.when(u < acc, F.lit(value)))
    return out.otherwise(F.lit(choices[-1][0]))


def _epoch_micros(end: dt.datetime) -> int:
    if end.tzinfo is not None:
        end = end.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (end - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def generate_telemetry(spark: SparkSession, n: int, end: dt.datetime, seed: int = 0,
                       profile: str = "history", partitions: int | None = None) -> DataFrame:
    """``n`` synthetic readings ending at ``end`` (UTC) in the given profile."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    end_us = _epoch_micros(end)
    u = [_uniform(seed, k) for k in range(8)]
    if profile == "history":
        # Box-Muller: two uniforms to one standard normal draw.
        normal = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u[5])) * F.cos(F.lit(2 * math.pi) * u[6])
        return ids.select(
            F.timestamp_micros(F.lit(end_us) - F.floor(u[0] * 604801).cast("long") * MICROS).alias("recorded_at"),
            _pick(REGIONS, u[1]).alias("region_id"),
            _weighted(u[2], [("GAS", 0.50), ("WIND", 0.25), ("SOLAR", 0.15), ("HYDRO", 0.10)]).alias("asset_type"),
            (F.lit(10.0) + u[3] * 840.0).cast("float").alias("megawatts"),
            (F.lit(15.0) + u[4] * 135.0).cast("float").alias("pool_price_cad"),
            (F.lit(60.0) + F.lit(0.02) * normal).cast("float").alias("grid_frequency_hz"),
        )
    if profile == "late":
        sent_us = F.lit(end_us) - (F.lit(n - 1) - F.col("id")) * (MICROS // 10)
        return ids.select(
            F.timestamp_micros(sent_us - F.floor(u[0] * 3660).cast("long") * MICROS).alias("recorded_at"),
            _pick(REGIONS, u[1]).alias("region_id"),
            _pick(ASSET_TYPES, u[2]).alias("asset_type"),
            F.round(F.lit(50.0) + u[3] * 850.0, 2).cast("float").alias("megawatts"),
            F.round(F.lit(20.0) + u[4] * 160.0, 2).cast("float").alias("pool_price_cad"),
            F.timestamp_micros(sent_us).alias("sent_at"),
        )
    raise ValueError(f"unknown profile {profile!r}; use 'history' or 'late'")
