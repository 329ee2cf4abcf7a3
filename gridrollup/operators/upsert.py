"""Keyed upserts and high-water marks for incrementally maintained facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrollup.schemas import FACT_KEYS


def upsert_by_key(target: DataFrame, delta: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus all of ``delta``.

    An anti-join on the composite key: Spark shuffles both sides on the key
    (or broadcasts ``delta`` when adaptive execution measures it small).
    """
    keys = list(keys)
    return target.join(delta.select(*keys), keys, "left_anti").unionByName(delta.select(*target.columns))


def high_water_mark_micros(fact: DataFrame | None, col: str = "window_start") -> int | None:
    """Newest bucket start in a fact, as epoch microseconds; None when empty.

    Only this one scalar reaches the driver.
    """
    if fact is None:
        return None
    return fact.agg(F.unix_micros(F.max(col)).alias("mark")).first()["mark"]
