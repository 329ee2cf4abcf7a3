"""Data-quality checks and load audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataTestFailure(AssertionError):
    """Raised by strict checks when a data test fails."""


def check_not_null(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """One row per tested column: column_name, failures (bigint), passed.

    All counts come from a single aggregate.  With ``strict`` the job fails
    when any column holds a NULL.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures"))
                     for c in columns])
    result = (counts.select(F.inline(rows))
              .select("column_name", "failures", (F.col("failures") == 0).alias("passed")))
    if strict:
        failed = [r["column_name"] for r in result.filter(~F.col("passed")).collect()]
        if failed:
            raise DataTestFailure(f"not-null test failed for: {', '.join(failed)}")
    return result


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count (bigint) for each named frame."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def month_partition_counts(tables: Mapping[str, DataFrame], time_col: str = "recorded_at") -> DataFrame:
    """Per table and month partition: rows, first_at, last_at."""
    parts = [df.groupBy("yyyymm")
             .agg(F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first_at"),
                  F.max(time_col).alias("last_at"))
             .select(F.lit(name).alias("table_name"), F.col("yyyymm").cast("int"), "rows", "first_at", "last_at")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
