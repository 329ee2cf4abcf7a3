"""Declared column defaults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Give omitted values their declared default.

    A column missing from ``df`` is added with the default; an existing
    column keeps its values and its type, with NULLs replaced.
    """
    out = df
    for name, value in defaults.items():
        if name in df.columns:
            dtype = dict(df.dtypes)[name]
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(dtype)))
        else:
            out = out.withColumn(name, F.lit(value))
    return out
