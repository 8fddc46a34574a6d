"""Measures of a whole network: strength passed along weighted edges, and
triangles.  Both work on the list of distinct edges, joined on node keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import checkpoint_root

STEPS = 4       # steps of an iteration between two checkpoints


def passed_strength(nodes: DataFrame, edges: DataFrame, group: str, node: str, share: float = 0.85,
                    error: float = 1e-5, strength_col: str = "strength") -> DataFrame:
    """Strength of each node where every node keeps a base of its own and passes
    ``share`` of its strength on along its edges.

    ``nodes`` has distinct ``(group, node)``; ``edges`` has ``(group, source,
    target, weight)`` with the weights of a source summing to 1.  Groups stand
    alone and the strengths of a group sum to 1.  A node without outgoing edges
    passes its share to all nodes of its group alike.

    What such nodes pass adds the same to every node, so it only scales the
    solution: the strength without it is summed step by step and scaled at the
    end.  A step's gains are at most ``share`` of those before, which bounds what
    is still to come; the loop ends when that is below ``error`` of each value.
    """
    checkpoint_root(nodes.sparkSession)
    links = edges.select(group, F.col("source").alias(node), "target", (F.col("weight") * share).alias("_w")).checkpoint()
    state = nodes.select(group, node, F.lit(1.0).alias("_sum"), F.lit(1.0).alias("_gain"))
    to_come = F.sum("_gain") * share / (1 - share)
    while True:
        for _ in range(STEPS):
            passed = links.join(state, [group, node]).select(
                group, F.col("target").alias(node), F.lit(0.0).alias("_sum"), (F.col("_w") * F.col("_gain")).alias("_gain"))
            state = (state.select(group, node, "_sum", F.lit(0.0).alias("_gain")).union(passed)
                     .groupBy(group, node).agg((F.sum("_sum") + F.sum("_gain")).alias("_sum"), F.sum("_gain").alias("_gain")))
        state = state.checkpoint()
        if not state.groupBy(group).agg(to_come.alias("left")).where(F.col("left") > error).limit(1).collect():
            break
    total = state.groupBy(group).agg(F.sum("_sum").alias("_all"))
    return state.join(total, group).select(group, node, (F.col("_sum") / F.col("_all")).alias(strength_col))


def triangle_counts(edges: DataFrame, a: str, b: str, node: str) -> DataFrame:
    """Neighbours and triangles of every node of an undirected graph, as
    ``(node, neighbours, triangles)``.  ``edges`` holds each edge once.

    Each edge points to its end with more neighbours (the greater one of equal
    ends).  With ``m`` edges a node then has at most ``sqrt(2 m)`` outgoing ones,
    a hub mostly none, and every triangle is found once, at its lowest edge, as
    a common element of two short lists.
    """
    ends = F.array(F.struct(F.col(a).alias(node), F.col(b).alias("_other")), F.struct(F.col(b).alias(node), F.col(a).alias("_other")))
    degree = edges.select(F.inline(ends)).groupBy(node).agg(F.count(F.lit(1)).alias("neighbours"))
    low, high = (degree.select(F.col(node).alias(c), F.struct("neighbours", node).alias(f"_{c}")) for c in (a, b))
    ranked = edges.select(a, b).join(low, a).join(high, b)
    upward = ranked.select(F.least(f"_{a}", f"_{b}").getField(node).alias("_u"),
                           F.greatest(f"_{a}", f"_{b}").getField(node).alias("_v")).checkpoint()
    above = upward.groupBy("_u").agg(F.collect_list("_v").alias("_above"))
    common = (upward.join(above, "_u").join(above.select(F.col("_u").alias("_v"), F.col("_above").alias("_higher")), "_v")
              .select("_u", "_v", F.array_intersect("_above", "_higher").alias("_third")).where(F.size("_third") > 0))
    found = F.concat(F.array(F.struct(F.col("_u").alias(node), F.size("_third").alias("_n")),
                             F.struct(F.col("_v").alias(node), F.size("_third").alias("_n"))),
                     F.transform("_third", lambda w: F.struct(w.alias(node), F.lit(1).alias("_n"))))
    triangles = common.select(F.inline(found)).groupBy(node).agg(F.sum("_n").alias("triangles"))
    return degree.join(triangles, node, "left").select(node, "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))
