"""Removal of lines that many documents share, reversible as documents come and go.

:class:`LineIndex` counts in how many documents each line occurs.  Inserting
documents appends +1 entries to an exact count table and deleting them appends
-1 entries, so a deletion undoes an insertion exactly.  Lines that reach the
threshold are also held in cuckoo filters, one per shard of the key space,
which support deletion as well.  Cleaning a document probes the filters and
verifies the few lines they report against the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrollup.llm.common import WHITE_SPACE, salted_lookup, unused_name
from gridrollup.llm.cuckoo import CuckooFilter
from gridrollup.session import work_dir

_STRIPPED = WHITE_SPACE.encode()
COUNTS = "shard int, key binary, n bigint"
FILTERS = "shard int, filter binary"


# Lines whose filter and counts may pass through one task.
LINES_PER_SHARD = 2_000_000


def line_key(line: str) -> bytes | None:
    """16-byte key of a line: ends stripped, A-Z in lower case; None when blank."""
    text = line.encode().strip(_STRIPPED).lower()
    return hashlib.blake2b(text, digest_size=16).digest() if text else None


def _document_keys(docs: DataFrame, shards: int) -> DataFrame:
    """Distinct line keys of each document: doc_id, shard, key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = {k for line in (text.as_py() or "").split("\n") if (k := line_key(line))}
                ids += [doc_id] * len(own)
                found += own
            shard = [int.from_bytes(k[12:]) % shards for k in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(shard, pa.int32()), pa.array(found, pa.binary())],
                names=["doc_id", "shard", "key"])

    return docs.select("doc_id", "text").mapInArrow(keys, "doc_id bigint, shard int, key binary")


def shards_for(docs: DataFrame) -> int:
    """Shards for an index of ``docs``: one per ``LINES_PER_SHARD`` lines, 64 at least."""
    breaks = F.octet_length("text") - F.octet_length(F.translate("text", "\n", ""))
    lines = docs.agg(F.sum(breaks) + F.count("*")).first()[0] or 0
    return max(64, lines // LINES_PER_SHARD)


class LineIndex:
    """Lines found in at least ``min_documents`` documents, kept up to date.

    ``path`` is a new folder on shared storage.  Each change writes its own
    sub-folders and takes effect when both are complete, so a failed change
    leaves the index as it was.  Lines are spread over ``shards``, which limit
    the tasks that work at once: take them from :func:`shards_for`.  Every row of a table counts as one document,
    also when rows repeat.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, min_documents: int = 10, shards: int = 64):
        self.spark, self.min_documents, self.shards = spark, min_documents, shards
        self.path = path or work_dir(spark, "line-index")
        self.changes = 0

    def _counts(self, upto: int) -> DataFrame:
        """The exact document count of every line after the first ``upto`` changes."""
        if not upto:
            return self.spark.createDataFrame([], COUNTS)
        log = self.spark.read.schema(COUNTS).parquet(*(f"{self.path}/counts-{i}" for i in range(1, upto + 1)))
        return log.groupBy("shard", "key").agg(F.sum("n").alias("n")).where("n > 0")

    def _filters(self) -> DataFrame:
        if not self.changes:
            return self.spark.createDataFrame([], FILTERS)
        return self.spark.read.schema(FILTERS).parquet(f"{self.path}/filters-{self.changes}").where("filter is not null")

    def frequent(self) -> DataFrame:
        """Keys of the lines to drop, with their document counts."""
        return self._counts(self.changes).where(F.col("n") >= self.min_documents)

    def insert(self, docs: DataFrame) -> None:
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take back documents inserted before."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> None:
        this = self.changes + 1
        (_document_keys(docs, self.shards).groupBy("shard", "key").agg((sign * F.count("*")).alias("n"))
         .write.mode("overwrite").parquet(f"{self.path}/counts-{this}"))
        delta = self.spark.read.schema(COUNTS).parquet(f"{self.path}/counts-{this}")
        before = self._counts(self.changes).withColumnRenamed("n", "before")
        now = F.col("n") + F.coalesce("before", F.lit(0))
        least = self.min_documents
        moved = (delta.join(before, ["shard", "key"], "left")
                 .where((now >= least) != (F.coalesce("before", F.lit(0)) >= least))
                 .select("shard", "key", (now >= least).alias("added")))
        updated = self._filters().groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(_update, FILTERS)
        path = f"{self.path}/filters-{this}"
        updated.write.mode("overwrite").parquet(path)
        full = [r.shard for r in self.spark.read.schema(FILTERS).parquet(path).where("filter is null").collect()]
        if full:
            frequent = self._counts(this).where((F.col("n") >= least) & F.col("shard").isin(full))
            frequent.groupBy("shard").applyInPandas(_build, FILTERS).write.mode("append").parquet(path)
        self.changes = this

    def _reported(self, lines: DataFrame, salts: int = 8) -> DataFrame:
        """The rows of ``lines`` (doc_id, shard, key) that the filters report.

        Each filter travels to ``salts`` tasks and streams past ahead of its
        lines, so a task holds one filter at a time and no lines.
        """
        salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
        filters = self._filters().select(
            F.lit(None).cast("bigint").alias("doc_id"), "shard", F.col("filter").alias("key"),
            F.explode(F.array([F.lit(i) for i in range(salts)])).alias("salt"), F.lit(0).alias("kind"))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = current = None
            for batch in batches:
                keep = []
                for shard, key, kind in zip(*(batch.column(c).to_pylist() for c in (1, 2, 4)), strict=True):
                    if kind == 0:
                        held, current = CuckooFilter.from_bytes(key), shard
                    keep.append(kind == 1 and shard == current and key in held)
                yield batch.select([0, 1, 2]).filter(pa.array(keep, pa.bool_()))

        return (salted.withColumn("kind", F.lit(1)).select("doc_id", "shard", "key", "salt", "kind").union(filters)
                .repartition("shard", "salt").sortWithinPartitions("shard", "salt", "kind")
                .mapInArrow(probe, "doc_id bigint, shard int, key binary"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without its frequent lines, plus n_lines (before) and n_dropped.

        Lines end at line feeds only; the others stay as they are, joined by
        line feeds.  A null or empty text is one empty line and comes back as
        an empty text.  Further columns are kept; an n_lines or n_dropped of the
        input is replaced.
        """
        docs = docs.drop("n_lines", "n_dropped")
        gone_keys = unused_name(docs, "_keys")
        reported = self._reported(_document_keys(docs, self.shards))
        dropped = (salted_lookup(reported, self.frequent().select("shard", "key"), ["shard", "key"],
                                 F.col("doc_id"), "inner")
                   .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("key").alias(gone_keys)))
        joined = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_doc"]), "left").select(
            *(docs[c] for c in docs.columns), dropped[gone_keys])
        at = docs.columns.index("text")
        kept = docs.schema.names

        def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, before, gone = [], [], []
                for text, keys in zip(batch.column(at), batch.column(len(kept)), strict=True):
                    lines = (text.as_py() or "").split("\n")
                    drop = set(keys.as_py() or ())
                    left = [x for x in lines if line_key(x) not in drop] if drop else lines
                    texts.append("\n".join(left))
                    before.append(len(lines))
                    gone.append(len(lines) - len(left))
                columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:len(kept)],
                           pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_lines", "n_dropped"])

        schema = T.StructType([*docs.schema, T.StructField("n_lines", T.LongType()),
                               T.StructField("n_dropped", T.LongType())])
        return joined.mapInArrow(rebuild, schema)


def _build(frequent: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter over all its frequent lines, with room for as many more."""
    held = CuckooFilter(2 * len(frequent))
    while not all(held.add(key) for key in frequent["key"]):
        held = CuckooFilter(2 * held.table.size)
    return pd.DataFrame({"shard": [frequent["shard"].iloc[0]], "filter": [held.to_bytes()]})


def _update(filters: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after lines crossed the threshold; null when it is full."""
    if not len(filters):
        return _build(moved)
    if not len(moved):
        return filters
    held = CuckooFilter.from_bytes(filters["filter"].iloc[0])
    for key in moved.loc[~moved["added"], "key"]:
        held.remove(key)
    room = all(held.add(key) for key in moved.loc[moved["added"], "key"])
    return pd.DataFrame({"shard": [filters["shard"].iloc[0]], "filter": [held.to_bytes() if room else None]})
