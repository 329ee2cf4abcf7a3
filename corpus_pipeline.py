"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir), works on all documents that the
stage before it kept, and returns what it keeps with the same columns; the last
returns the packed pieces.  Stages are written to Parquet in between, so a
stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.llm import decontamination, jaccard_join, line_dedup, packing, quality
from gridrollup.llm.common import corpus_table, staged
from gridrollup.llm.queries import default_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    return quality.good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share; n_chars follows the text.

    Near copies count as one document, or else all lines of a text with many
    copies would go.  Rows without doc_id are told apart by their text.
    """
    named = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text")
    index = line_dedup.LineIndex(spark, min_documents=10, shards=line_dedup.shards_for(docs))
    index.insert(jaccard_join.one_of_each_group(named, size=5, percent=80).distinct())
    return index.clean(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles agree to 80%."""
    return jaccard_join.one_of_each_group(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2048."""
    return packing.pack_documents(docs, default_tokenizer(), capacity=2048)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
