"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.session import work_dir

# Characters that separate words and are stripped from line ends: space, and
# tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of a data folder, with the schema stored in its files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Cuts lineage and survives lost executors; empty tables keep their schema.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def salted_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], spread: Column,
                  how: str = "left", salts: int = 16) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, splitting hot keys.

    Every lookup row is repeated ``salts`` times and each row picks one copy by
    the hash of ``spread``, so a key held by a third of all rows meets in
    ``salts`` tasks instead of one.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("_salt", F.explode(F.array([F.lit(i) for i in range(salts)])))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
