"""A Merkle manifest of a table: one root digest for all rows, and a proof per row.

Every row is a leaf.  The leaves of one tree are numbered in order and hashed
together in runs of ``fanout``, level by level, until one is left; the trees'
roots are then the leaves of a last tree.  A parent's children are spread into
one column per slot: all columns together give its digest, and all but a
child's own are that child's siblings.  Whoever holds a row and its siblings up
to the root can show that the row is part of the table.

Five levels are built between two shuffles, on blocks of neighbouring nodes, so
a table of any size takes few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrollup.llm.common import staged

LEVELS_PER_SHUFFLE = 5
SIBLINGS = "array<struct<before: string, after: string>>"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)), 256)


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place in their ``_tree`` by ``order``, and the tree's size.

    Rows are sorted over all tasks, so a tree with most rows is no single
    task's work; a task's first place comes from the counts of those before it.
    """
    spread = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = ["_tree", *order, "_tie"]
    ordered = staged(spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
                     .withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("_at", 33)
    parts = ordered.groupBy("_tree", task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("_tree")
    earlier = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_tree", "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(tree).alias("_n"))
    return (ordered.withColumn("_task", task).join(offsets, ["_tree", "_task"])
            .withColumn("_place", F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift"))


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Parents some levels above ``nodes`` (_tree, _n, _place, node, item).

    ``under`` lists the items of the nodes below each parent with their siblings up to it.
    A tree that has come down to one node stays as it is.
    """
    width = fanout ** LEVELS_PER_SHUFFLE
    level = nodes.select(
        "_tree", F.floor(F.col("_place") / width).alias("_block"), "_n", "_place", "node",
        F.array(F.struct("item", F.array().cast(SIBLINGS).alias("siblings"))).alias("under"),
    ).repartition("_tree", "_block")
    root = F.col("_n") == 1

    def siblings_of(i: int) -> Column:
        def side(slots: range) -> Column:
            return F.concat_ws("", *(F.col(f"_slot{k}.node") for k in slots)) if slots else F.lit("")
        return F.struct(side(range(i)).alias("before"), side(range(i + 1, fanout)).alias("after"))

    def below(i: int) -> Column:
        siblings = siblings_of(i)
        moved = F.transform(F.col(f"_slot{i}.under"), lambda u: F.struct(
            u["item"].alias("item"), F.when(root, u["siblings"]).otherwise(
                F.concat(u["siblings"], F.array(siblings))).alias("siblings")))
        return F.coalesce(moved, F.array())

    for _ in range(LEVELS_PER_SHUFFLE):
        slots = [F.first(F.when(F.col("_place") % fanout == i, F.struct("node", "under")), ignorenulls=True).alias(f"_slot{i}")
                 for i in range(fanout)]
        level = level.groupBy("_tree", "_block", "_n", F.floor(F.col("_place") / fanout).alias("_place")).agg(*slots)
        together = F.sha2(F.concat_ws("", *(F.col(f"_slot{i}.node") for i in range(fanout))), 256)
        level = level.select("_tree", "_block", F.ceil(F.col("_n") / fanout).alias("_next_n"), "_place",
                             F.when(root, F.col("_slot0.node")).otherwise(together).alias("node"),
                             F.concat(*map(below, range(fanout))).alias("under")).withColumnRenamed("_next_n", "_n")
    return level.select("_tree", F.col("_block").alias("_place"), "_n", "node", "under")


def _proofs(nodes: DataFrame, size: int, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Every item with its siblings up to the root, and the root of every tree; ``size`` is the largest tree's.

    Items travel with their blocks, so only the siblings of whole blocks are joined to them.
    """
    if size <= 1:
        return (nodes.select("_tree", "item", F.array().cast(SIBLINGS).alias("siblings"), F.col("node").alias("_root")),
                nodes.select("_tree", F.col("node").alias("_root")))
    blocks = staged(_blocks(nodes, fanout), "manifest-level")
    above, roots = _proofs(blocks.select("_tree", "_n", "_place", "node", F.col("_place").alias("item")),
                           -(-size // fanout ** LEVELS_PER_SHUFFLE), fanout)
    return (blocks.select("_tree", "_place", "under").join(above.withColumnRenamed("item", "_place"), ["_tree", "_place"])
            .select("_tree", "siblings", "_root", F.explode("under").alias("u"))
            .select("_tree", "u.item", F.concat("u.siblings", "siblings").alias("siblings"), "_root"), roots)


def build_manifest(leaves: DataFrame, tree: str, order: str, fanout: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``siblings`` to ``leaves``, whose column ``leaf`` holds the rows' digests.

    Rows with the same ``tree`` value, null included, form a tree, in the order
    of the column ``order``, nulls first and equal ones by their leaf.  The
    trees' roots, in the order of ``tree`` (null first, then by UTF-8 bytes),
    form the last tree.  ``siblings`` holds, per level, the digests before and
    after the row's own.  Repeated rows are leaves of their own; an empty table
    has no root.  Other columns are kept.
    """
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("_tree"),
                          F.col(order).alias("_order"), F.col("leaf").alias("node"), F.struct(*leaves.columns).alias("item"))
    rows = staged(_numbered(named, ["_order", "node"]), "manifest-leaves")

    def largest(df: DataFrame) -> int:
        return df.agg(F.max("_n")).first()[0] or 0

    proofs, subroots = _proofs(rows, largest(rows), fanout)
    tops = staged(_numbered(subroots.select(F.lit("").alias("_tree"), F.col("_tree").alias("item"), F.col("_root").alias("node")),
                            ["item"]), "manifest-trees")
    to_root, _ = _proofs(tops, largest(tops), fanout)
    to_root = to_root.select(F.col("item").alias("_tree"), F.col("siblings").alias("_last"), F.col("_root").alias("root"))
    names = [c for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    return proofs.join(to_root, "_tree").select(*(F.col("item")[c].alias(c) for c in names), F.col("_root").alias("subroot"), "root",
                                                F.concat("siblings", "_last").alias("siblings"))
