"""Connected components by alternating large-star and small-star steps.

Each step replaces a node's links by links to the smallest node it sees.  The
edge list never grows beyond its first size plus one row per node, and the
number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import checkpoint_root


def _towards_smallest(links: DataFrame, keep_center: bool) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the smallest node around ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(smallest, "a")
    if keep_center:  # small star: the centre itself also moves
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    else:            # large star: only the larger neighbours move
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph.

    ``edges`` has two integer columns ``a`` and ``b``; loops, repeated and
    null edges are ignored.  Returns ``node, component`` for every node with
    an edge, where ``component`` is the smallest node it can reach.  The loop
    ends when a pair of steps changes nothing.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("a", "b").where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        both = current.union(current.select("b", "a"))
        large = _towards_smallest(both, keep_center=False)
        current = _towards_smallest(large, keep_center=True).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
