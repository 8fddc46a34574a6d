"""Property graphs held as vertex and edge tables, and traversals over them.

Vertices are ``(identifier, type, properties)`` and edges
``(subject_identifier, subject_type, object_identifier, object_type,
edge_type, properties)``, with properties as JSON text.

Connectivity through shared groups (players sharing a team in a game) is
computed on the bipartite member <-> group graph rather than on member pairs:
it has the same components and distances (halved) but grows with the number
of memberships, not with the square of group sizes.  Iterations cut their
lineage with ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import json_object

VERTEX_COLUMNS = ("identifier", "type", "properties")
EDGE_COLUMNS = ("subject_identifier", "subject_type", "object_identifier", "object_type",
                "edge_type", "properties")


def vertices(df: DataFrame, identifier: Column, vertex_type: str, **props: Column) -> DataFrame:
    """One vertex per row of ``df``."""
    return df.select(identifier.cast("string").alias("identifier"),
                     F.lit(vertex_type).alias("type"),
                     json_object(**props).alias("properties"))


def edges(df: DataFrame, subject: Column, subject_type: str, obj: Column, object_type: str,
          edge_type: str, **props: Column) -> DataFrame:
    """One typed directed edge per row of ``df``."""
    return df.select(subject.cast("string").alias("subject_identifier"),
                     F.lit(subject_type).alias("subject_type"),
                     obj.cast("string").alias("object_identifier"),
                     F.lit(object_type).alias("object_type"),
                     F.lit(edge_type).alias("edge_type"),
                     json_object(**props).alias("properties"))


def edge_property_agg(vertex_df: DataFrame, edge_df: DataFrame, vertex_prop: str,
                      edge_prop: str, edge_type: str, cast: str | None = "int",
                      out_name: str = "value", agg: Callable[[Column], Column] = F.max) -> DataFrame:
    """One hop: ``agg`` over ``edge_prop`` of each vertex's outgoing edges of
    ``edge_type``, grouped by the vertex property ``vertex_prop``.  With
    ``cast`` the property is compared as that type, otherwise as text."""
    v = vertex_df.select(F.col("identifier").alias("subject_identifier"),
                         F.col("type").alias("subject_type"),
                         F.get_json_object("properties", f"$.{vertex_prop}").alias(vertex_prop))
    e = (edge_df.where(F.col("edge_type") == edge_type)
         .select("subject_identifier", "subject_type",
                 F.get_json_object("properties", f"$.{edge_prop}").alias("_p")))
    value = F.col("_p").try_cast(cast) if cast else F.col("_p")
    return (v.join(e, ["subject_identifier", "subject_type"])
            .groupBy(vertex_prop).agg(agg(value).alias(out_name)))


def pair_counts(memberships: DataFrame, group: str, member: str, side: str) -> DataFrame:
    """For every two members of a group: (smaller, larger, same_side, groups).

    ``groups`` counts distinct groups in which the pair met on the same side
    (``same_side`` true) or on different sides.  Pairs are produced only
    within a group, joined on the group key.  A member is one row per group with
    all its sides, so a pair meets once per group and a plain count is exact:
    tasks keep a number per pair, not the groups of each.
    """
    m = memberships.groupBy(group, member).agg(F.collect_set(F.struct(F.col(side).alias("s"))).alias("_s"))
    a = m.select(F.col(group), F.col(member).alias("_a"), F.col("_s").alias("_sa"))
    b = m.select(F.col(group), F.col(member).alias("_b"), F.col("_s").alias("_sb"))
    one_each = (F.size("_sa") == 1) & (F.size("_sb") == 1)
    meetings = F.when(one_each, F.array(F.col("_sa")[0]["s"] == F.col("_sb")[0]["s"])).otherwise(
        F.array_distinct(F.flatten(F.transform("_sa", lambda x: F.transform("_sb", lambda y: x["s"] == y["s"])))))
    return (a.join(b, group).where(F.col("_a") < F.col("_b"))
            .select(F.col("_a").alias("member_a"), F.col("_b").alias("member_b"), F.explode(meetings).alias("same_side"))
            .groupBy("member_a", "member_b", "same_side").agg(F.count(F.lit(1)).alias("groups")))


def shared_group_pairs(rows: DataFrame, group: str, member: str, value: str,
                       min_groups: int = 2, block: int = 256) -> DataFrame:
    """Pairs of members found together in at least ``min_groups`` groups:
    ``(member_a, member_b, groups, first_value, last_value)`` with
    ``member_a < member_b``, ``groups`` the distinct shared groups and the
    values the least and greatest ``value`` of ``member_a``'s rows in them.

    Rows are first reduced to one per (group, member) holding its least and
    greatest value, so a pair meets at most once per group and a plain count
    is exact.  A group's members are dealt into blocks of about ``block``, and
    pairs are formed between two blocks at a time, so a task never holds the
    pairs of a whole group.
    """
    m = (rows.where(F.col(member).isNotNull() & F.col(group).isNotNull())
         .groupBy(group, F.col(member).alias("_m")).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")))
    blocks = m.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_n"))
    dealt = m.join(blocks, group).withColumn("_own", F.pmod(F.xxhash64("_m"), F.col("_n")).cast("int"))
    # every two blocks meet once for each order, the one with the smaller member counts
    left = dealt.select(group, F.col("_m").alias("_a"), "_lo", "_hi", F.col("_own").alias("_i"),
                        F.explode(F.expr("sequence(0, _n - 1)")).alias("_j"))
    right = dealt.select(group, F.col("_m").alias("_b"), F.col("_own").alias("_j"),
                         F.explode(F.expr("sequence(0, _n - 1)")).alias("_i"))
    return (left.join(right, [group, "_i", "_j"]).where(F.col("_a") < F.col("_b"))
            .groupBy(F.col("_a").alias("member_a"), F.col("_b").alias("member_b"))
            .agg(F.count(F.lit(1)).alias("groups"), F.min("_lo").alias("first_value"), F.max("_hi").alias("last_value"))
            .where(F.col("groups") >= min_groups))


def opposing_pairs(df: DataFrame, group: str, side: str, role: str, member: str,
                   other_col: str = "opponent_id") -> DataFrame:
    """Members of the same group and role on different sides, both orders.

    Rows are deduplicated first; a NULL role never matches.  Pairs form only
    within (group, role).
    """
    rows = df.where(F.col(role).isNotNull()).select(group, member, side, role).distinct()
    a = rows.select(group, role, member, F.col(side).alias("_sa"))
    b = rows.select(group, role, F.col(member).alias(other_col), F.col(side).alias("_sb"))
    return (a.join(b, [group, role]).where(F.col("_sa") != F.col("_sb"))
            .select(group, member, other_col, role).distinct())


def membership_counts(df: DataFrame, member: str, side: str, group: str,
                      count_col: str = "num_groups") -> DataFrame:
    """Distinct groups per (member, side), e.g. games per player and team."""
    return df.groupBy(member, side).agg(F.count_distinct(group).alias(count_col))


def _bipartite(memberships: DataFrame, member: str, groups: Sequence[str]) -> DataFrame:
    return (memberships.where(F.col(member).isNotNull())
            .select(F.col(member).alias("m"), F.struct(*[F.col(g) for g in groups]).alias("g"))
            .distinct())


def connected_components(memberships: DataFrame, member: str, groups: Sequence[str]) -> DataFrame:
    """Members connected through shared groups: one row per member with the
    smallest member reachable from it (``component_id``).

    Label propagation on the member <-> group graph: each round, a group
    takes the least label of its members and a member the least label of its
    groups.  A member then also takes the label of the member its label names,
    so labels travel ever farther and long chains need few rounds.  The loop
    ends when no label changes; a member of no shared group keeps itself.
    """
    links = _bipartite(memberships, member, groups).checkpoint()
    labels = links.select("m").distinct().withColumn("label", F.col("m")).checkpoint()
    while True:
        group_label = links.join(labels, "m").groupBy("g").agg(F.min("label").alias("gl"))
        proposed = links.join(group_label, "g").groupBy("m").agg(F.min("gl").alias("pl")).checkpoint()
        onward = proposed.select(F.col("m").alias("pl"), F.col("pl").alias("nl"))
        updated = (labels.join(proposed.join(onward, "pl"), "m")
                   .select("m", F.col("nl").alias("label"), (F.col("nl") < F.col("label")).alias("_changed"))
                   .checkpoint())
        if not updated.where("_changed").limit(1).collect():
            return updated.select(F.col("m").alias(member), F.col("label").alias("component_id"))
        labels = updated.drop("_changed")


def group_distances(memberships: DataFrame, member: str, groups: Sequence[str], source) -> DataFrame:
    """Fewest shared-group hops from ``source`` to every reachable member,
    by breadth-first search on the member <-> group graph.  Each step writes
    only the members it reaches first."""
    links = _bipartite(memberships, member, groups).checkpoint()
    spark = memberships.sparkSession
    id_type = memberships.schema[member].dataType.simpleString()
    frontier = seen = spark.createDataFrame([(source, 0)], f"m {id_type}, d int").checkpoint()
    step = 0
    while frontier.limit(1).collect():
        step += 1
        reached_groups = links.join(frontier.select("m"), "m").select("g").distinct()
        frontier = (links.join(reached_groups, "g").select("m").distinct()
                    .join(seen.select("m"), "m", "left_anti")
                    .withColumn("d", F.lit(step))).checkpoint()
        seen = seen.unionByName(frontier)
        if step % 20 == 0:      # keeps the plan of a long search short
            seen = seen.checkpoint()
    return seen.select(F.col("m").alias(member), F.col("d").alias("distance"))
