"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns one operator's result over a
whole table, with texts and files reduced to counts and digests that are easy
to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.llm import (
    class_model,
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    manifest,
    packing,
    periodic_runs,
    personal_data,
    quality,
    warc,
)
from gridrollup.llm.common import corpus_table
from gridrollup.session import work_dir


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(corpus_table(spark, data_dir, "documents"), default_tokenizer(), capacity=2048)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text statistics and whether it is good enough to train on."""
    return quality.score_documents(corpus_table(spark, data_dir, "documents"), ["doc_id"])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because ten documents share them, and the rest's digest."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark, min_documents=10, shards=line_dedup.shards_for(docs))
    index.insert(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: personal data by kind, with the places of all of it."""
    kinds = F.array(*(F.lit(k) for k in personal_data.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count_of(kind: str) -> Column:
        of_kind = F.filter("known", lambda s: s["kind"] == personal_data.KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    found = personal_data.find_personal_data(corpus_table(spark, data_dir, "documents"))
    counts = [count_of(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its record in freshly written WARC archives, read back."""
    path = work_dir(spark, "archives")
    warc.write_archives(corpus_table(spark, data_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents with at most a fifth of their words edited."""
    return decontamination.find_leaks(corpus_table(spark, data_dir, "documents"),
                                      corpus_table(spark, data_dir, "benchmark"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links: 85% of their distinct 4-word shingles in common."""
    return jaccard_join.link_documents(corpus_table(spark, data_dir, "documents"), size=4, percent=85)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, with the family a trained classifier gives them."""
    docs = corpus_table(spark, data_dir, "documents")
    return licenses.LicenceClassifier(docs).scan(docs)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of ``docs``: its periodic runs of four periods or more, and the text without their repeats.

    The run with the most periods is given in full; ``runs_sha256`` covers all.
    """
    found = periodic_runs.find_runs(docs, periods=4, words=6)
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    thousandfold = 1000 * F.col("most.length")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        ((thousandfold - thousandfold % F.col("most.period")) / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_checks(docs: DataFrame) -> DataFrame:
    """Per document: its place in the corpus manifest, and whether its copy in column ``received`` is the same.

    ``received`` is a record with the document's columns.
    """
    leaves = docs.select("doc_id", "lang", manifest.record_digest([F.col(c) for c in RECORD]).alias("leaf"),
                         manifest.record_digest([F.col("received")[c] for c in RECORD]).alias("received_leaf"))
    proven = manifest.build_manifest(leaves, tree="lang", order="doc_id", fanout=2)
    folded = manifest.folded_root(F.col("received_leaf"), F.col("siblings"))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("siblings")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its probability in a class-based and in a unigram model, with one in seven documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return class_model.score_documents(corpus_table(spark, data_dir, "documents"), held_out)
