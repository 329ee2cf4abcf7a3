"""Exact grouping of texts whose shingle sets have a high Jaccard similarity.

Jaccard distance is a metric, but nearly all documents of a corpus lie at
distance 1 from each other, where document pivots tell nothing apart.  So the
first pivots are single shingles: two linked documents must share one of their
rarest shingles, and a document belongs to the region of each of those.
Regions that overlap are joined as one while the whole fits one task; otherwise
they stay apart, if that is less to compare.  Inside a region documents are the
pivots: by the triangle inequality only documents at similar distances from
every pivot are compared.

A region too large for one task is cut into blocks, which all hold the same few
central documents, so that a large group of near copies is found as one without
comparing its blocks.  Only what stays outside the region's largest group then
meets the other blocks.

Tables with a row per document are merged, never sent whole to every executor:
they compress so well that Spark takes them for small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrollup.llm.common import salted_lookup, staged
from gridrollup.llm.components import connected_components
from gridrollup.llm.shingles import Shingler

# Shingles in one block of a region: two blocks meet in one task.
BLOCK_SHINGLES = 3_000_000
PIVOTS = 12
# Documents of a large region that all of its blocks hold.
CENTRES = 16


def _in_common(spare: int) -> int:
    """How many of the first shingles must be in common, for a set with ``spare``
    spare ones: of n shingles, n - ceil(percent% of n) may be missing in a linked set."""
    return 2 * spare // 3 + 1


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, set size, digest of the set, and its first shingles in hash order.

    A task gives the shingles of equal sets once; their other rows have a null.
    At most the spare shingles of a set come before its k-th one in common with
    a linked set, so the first spare + k of both sets have k in common.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        seen: set[bytes] = set()
        for batch in batches:
            sizes, digests, firsts = [], [], []
            for found in shingler([t.as_py() for t in batch.column(1)]):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                spare = len(found) * (100 - percent) // 100
                firsts.append(None if digests[-1] in seen else _signed(found[:spare + _in_common(spare)]))
                seen.add(digests[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64()))], names=["doc_id", "n", "digest", "firsts"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, n bigint, digest binary, firsts array<bigint>")


def _blocks(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES).cast("int")


def _regions(described: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """doc_id, n and region of all ``classes`` (doc_id, n, digest) that may be linked with another.

    Among the first shingles, those in one set only link nothing.  Of the
    others a set needs the rarest: as many as it can hold without having
    enough in common with any linked set.
    """
    alike = Window.partitionBy("shingle")
    short = F.xxhash64("digest").alias("short")  # names a set beside each of its shingles
    entries = described.select(short, F.explode("firsts").alias("shingle"))
    common = entries.select("short", "shingle", F.count("*").over(alike).alias("df"), F.min("short").over(alike).alias("low"),
                            F.max("short").over(alike).alias("high")).where("low != high")
    smallest = F.ceil(F.col("n") * percent / 100)  # the size of the smallest set that can be linked
    needed = F.floor(2 * F.floor(smallest * (100 - percent) / 100) / 3) + 1
    rarest = (common.groupBy("short").agg(F.array_sort(F.collect_set(F.struct("df", "shingle"))).alias("common"))
              .join(classes.select(short, "doc_id", "n").hint("merge"), "short")
              .where(F.size("common") >= needed)
              .select("doc_id", F.explode(F.slice("common", 1, F.size("common") - needed.cast("int") + 1)).alias("s"))
              .select("doc_id", F.col("s.shingle").alias("shingle")))
    pivots = staged(rarest, "pivots")
    together = connected_components(pivots.select(F.col("doc_id").alias("a"), F.min("doc_id").over(alike).alias("b")))
    regions = staged(together.select(F.col("node").alias("doc_id"), F.col("component").alias("region"))
                     .join(classes.select("doc_id", "n").hint("merge"), "doc_id").select("doc_id", "n", "region"), "regions")
    wide = regions.groupBy("region").agg(F.sum("n").alias("total")).where(F.col("total") > BLOCK_SHINGLES)
    return regions if wide.isEmpty() else _kept_apart(regions, wide, pivots)


def _kept_apart(regions: DataFrame, wide: DataFrame, pivots: DataFrame) -> DataFrame:
    """``regions`` with those of ``wide`` (region, total) split into one region for each pivot.

    Pivots with the same documents are one region.  A region stays whole if its
    pivots have so many documents in common that they would be more to compare.
    """
    held = staged(pivots.join(regions.hint("merge"), "doc_id").join(wide, "region"), "wide-regions")
    parts = staged(held.groupBy("region", "total", "shingle")
                   .agg(F.count("*").alias("members"), F.sum("n").alias("part"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
                   .where("members > 1")
                   .groupBy("region", "total", "members", "part", "who").agg(F.min("shingle").alias("shingle")), "parts")
    split = staged(parts.groupBy("region", "total").agg(F.sum(F.col("part") * _blocks(F.col("part"))).alias("cost"))
                   .where(F.col("cost") < F.col("total") * _blocks(F.col("total"))).select("region"), "split-regions")
    apart = (held.join(parts.select("region", "shingle"), ["region", "shingle"], "left_semi")
             .join(split, "region", "left_semi")
             .select("doc_id", "n", F.xxhash64("region", "shingle").alias("region")))
    return staged(regions.join(split, "region", "left_anti").select("doc_id", "n", "region").union(apart), "regions")


class _Groups:
    """Union-find over positions; the root is the smallest.  Positions of one label start as a group."""

    def __init__(self, labels: np.ndarray):
        _, first, label = np.unique(labels, return_index=True, return_inverse=True)
        self.root = first[label]

    def join(self, i: int, others: np.ndarray) -> None:
        roots = np.unique(self.root[np.append(others, i)])
        self.root[np.isin(self.root, roots[1:])] = roots[0]


def join_region(sets: list[np.ndarray], percent: int, labels: np.ndarray) -> np.ndarray:
    """For each set, the position of the first set reachable by links; sets of one label are known to be linked.

    Every set that is compared with the others becomes a pivot.  A set needs no
    comparison when each set outside its group is so much nearer or farther
    from some pivot that the two can't be linked.  Nor do the sets of the most
    frequent label, since all others are compared with them.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders = np.repeat(np.arange(n), sizes)[order]
    starts = np.searchsorted(token[order], np.arange(token.max() + 2))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    reach = 1 - percent / 100 + 1e-9
    groups = _Groups(labels)
    compared = groups.root != np.bincount(groups.root).argmax()
    pivots: list[np.ndarray] = []
    for i in np.argsort(-sizes, kind="stable"):
        if not compared[i]:
            continue
        near = groups.root != groups.root[i]
        near &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        for distance in pivots:
            near &= np.abs(distance - distance[i]) <= reach
        if not near.any():
            continue
        own = token[bounds[i]:bounds[i + 1]]
        shared = np.bincount(np.concatenate([holders[starts[t]:starts[t + 1]] for t in own]), minlength=n)
        union = sizes + sizes[i] - shared
        groups.join(i, np.flatnonzero(100 * shared >= percent * union))
        pivots = [*pivots[-PIVOTS + 1:], 1 - shared / union]
    return groups.root


def _joined(docs: DataFrame, places: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect documents as their links do, among those of each place.

    ``places`` has doc_id, label (equal for documents known to be linked), and
    region, block and part, which name a place.
    """
    shingler = Shingler(size)

    def join(place: pa.Table) -> pa.Table:
        place = place.sort_by("doc_id")
        ids = place["doc_id"].to_numpy()
        first = join_region(list(shingler(place["text"].to_pylist())), percent, place["label"].to_numpy())
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return docs.select("doc_id", "text").join(places.hint("merge"), "doc_id").groupBy("region", "block", "part").applyInArrow(
        join, "a bigint, b bigint")


def _links(docs: DataFrame, regions: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect the documents of each region as their links do."""
    sized = regions.groupBy("region").agg(_blocks(F.sum("n")).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    members = regions.join(sized.drop("members").hint("merge"), "region").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    place = ["doc_id", "label", "region", "block", "part"]
    alone = members.withColumns({"label": F.col("doc_id"), "part": F.lit(0)}).select(place)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return _joined(docs, alone, size, percent)

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    centres = (large.groupBy("region", "blocks", F.pmod(F.xxhash64("doc_id", F.lit(0)), F.lit(CENTRES)))
               .agg(F.min("doc_id").alias("doc_id")).withColumn("block", every_block))
    within = staged(_joined(docs, alone.union(centres.select("doc_id", F.col("doc_id").alias("label"), "region", "block", F.lit(0)))
                            .distinct(), size, percent), "block-links")

    groups = connected_components(within)
    known = staged(large.join(groups, F.col("doc_id") == F.col("node"), "left")
                   .withColumn("label", F.coalesce("component", "doc_id")).drop("node", "component"), "block-groups")
    largest = (known.groupBy("region", "label").agg(F.sum("n").alias("held"))
               .groupBy("region").agg(F.max_by("label", "held").alias("largest")))
    rest = staged(known.join(largest, "region").where("label != largest").drop("largest"), "outside")
    parts = rest.groupBy("region").agg(_blocks(F.sum("n")).alias("parts"))
    met = known.join(parts, "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    sent = (rest.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts").cast("int"))
            .withColumn("block", every_block))
    return within.union(_joined(docs, met.select(place).union(sent.select(place)).distinct(), size, percent))


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links between shingle sets of ``size`` words.

    Two documents are linked when the sets' intersection is at least ``percent``
    per cent of their union.  Returns doc_id, n_shingles and component_id: the
    smallest doc_id reachable by links, itself included.  Texts without words
    are linked with nothing.  Rows that share a doc_id count as one document,
    rows without one have no component.
    """
    described = staged(_described(docs, size, percent), "shingle-sets")
    classes = staged(described.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.count("*").alias("copies")), "set-classes")
    regions = _regions(described, classes, percent)
    groups = connected_components(_links(docs, regions, size, percent))
    named = (classes.join(groups.hint("merge"), F.col("doc_id") == F.col("node"), "left")
             .where("copies > 1 OR component IS NOT NULL")
             .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    return salted_lookup(described.drop("firsts"), named.hint("merge"), ["digest"], F.col("doc_id")).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of linked documents.

    Rows without doc_id or without words stay.
    """
    # Stored, so that Spark knows their size: few ids are sent to the documents, not the documents to them.
    others = staged(link_documents(docs, size, percent).where("doc_id != component_id")
                    .select(F.col("doc_id").alias("_copy_id")), "copies")
    return docs.join(others, docs["doc_id"] == others["_copy_id"], "left_anti")
