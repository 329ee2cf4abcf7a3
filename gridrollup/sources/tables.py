"""Parquet tables: declared-schema readers and layout-aware writers.

Raw tables are partitioned by month (``yyyymm``) and sorted inside each file
by region, asset type and time, so month predicates prune folders and
row-group statistics stay tight.  Facts are partitioned by the bucket's
date (``window_date``) so an incremental refresh rewrites only the dates it
touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrollup.schemas import FACT, FACT_COLUMNS, INPUT_TABLES

RAW_SORT = ("yyyymm", "region_id", "asset_type", "recorded_at")
FACT_PARTITION = "window_date"
# Write order of each fact grain: the hourly fact by region then time, the
# minutely fact by time then region.
FACT_SORT = {"hour": ("region_id", "window_start"), "minute": ("window_start", "region_id")}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Read a stored table; None when the folder does not exist yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a stored table's declared columns; no rows when nothing was stored yet."""
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = read_parquet(spark, path, declared)
    return spark.createDataFrame([], declared) if df is None else df.select(*declared.fieldNames())


def append_raw(df: DataFrame, path: str, extra_partitions: Sequence[str] = ()) -> None:
    """Append readings to a month-partitioned raw table, creating it if absent.

    Duplicates are kept.  No shuffle: each task sorts its own rows by month,
    region, asset type and time and writes one file per month it holds.
    """
    partitions = ["yyyymm", *extra_partitions]
    (df.sortWithinPartitions(*partitions, *RAW_SORT[1:])
       .write.mode("append").partitionBy(*partitions).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partitions: Sequence[str], sort: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Replay-safe: writing the same rows again leaves the table unchanged.
    """
    out = df.sortWithinPartitions(*partitions, *sort) if sort else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions).parquet(path))


def with_fact_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(FACT_PARTITION, F.to_date("window_start"))


def _fact_layout(df: DataFrame, grain: str) -> DataFrame:
    """One task and one file per bucket date, rows in the grain's key order.

    A fact holds aggregates, at most (buckets per day x regions) rows per
    date, so hashing on the date keeps every write task small without the
    sampling job a range partitioning would need.
    """
    keys = FACT_SORT[grain]
    return (with_fact_partition(df.select(*FACT_COLUMNS))
            .repartition(FACT_PARTITION)
            .sortWithinPartitions(FACT_PARTITION, *keys))


def write_fact(df: DataFrame, path: str, grain: str) -> None:
    """First or full build: replace the whole stored fact, in key order."""
    _fact_layout(df, grain).write.mode("overwrite").partitionBy(FACT_PARTITION).parquet(path)


def overwrite_fact_dates(df: DataFrame, path: str, grain: str) -> None:
    """Rewrite the fact's date partitions that ``df`` holds rows for."""
    (_fact_layout(df, grain).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(FACT_PARTITION).parquet(path))


FACT_STORED = T.StructType([*FACT.fields, T.StructField(FACT_PARTITION, T.DateType())])


def read_fact(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored fact with its six columns; None when it does not exist."""
    df = read_parquet(spark, path, FACT_STORED)
    return None if df is None else df.select(*FACT_COLUMNS)
