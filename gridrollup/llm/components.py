"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrollup.llm.common import salted_lookup, staged

# Parts of a node's links.  Adaptive execution splits those that are still too large.
SALTS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to its smallest neighbour.  That takes
    about log(nodes) rounds and never more edges than there were.  Nodes are
    merged with their links, not sent to every executor through the driver.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    now = staged(ordered.distinct(), "edges")
    seen = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # A node may have links to a large part of all others.
        larger = staged(salted_lookup(both.where("b > a"), least.hint("merge"), ["a"], F.col("b"), "inner", SALTS)
                        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = salted_lookup(larger, least.hint("merge"), ["a"], F.col("b"), "inner", SALTS)
        now = staged(tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        seen = state
