"""Property-graph jobs over the box scores: game, player and team vertices,
player-game, player-player and player-team edges, one-hop queries and
teammate connectivity.

Vertex loads share one ``vertices`` table partitioned by vertex type and
edge loads one ``edges`` table partitioned by edge type; each load replaces
only its own partition, so the loads are independent and rerunnable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.graph import (EDGE_COLUMNS, VERTEX_COLUMNS, connected_components,
                                      edge_property_agg, edges, group_distances, membership_counts,
                                      opposing_pairs, pair_counts, vertices)
from dimforge.operators.checks import record_key_check
from dimforge.operators.network import triangle_counts
from dimforge.operators.facts import dedup_by_key
from dimforge.plans.games import BOX_KEY
from dimforge.plans.common import in_even_tasks, raw
from dimforge.session import checkpoint_root, work_root
from dimforge.sources.storage import overwrite_partition, overwrite_partitions

EDGE_KEY = [c for c in EDGE_COLUMNS if c != "properties"]
VERTEX_KINDS = ("game", "player", "team")
EDGE_KINDS = ("plays_in", "plays_on", "shares_team", "plays_against")


def _box(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "game_details")


def _write(spark: SparkSession, df: DataFrame, root: str | None, table: str, part: str,
           values: list[str], columns) -> DataFrame:
    """Replace the partitions of ``table`` that ``df`` holds and return the
    rows of partitions ``values``."""
    path = f"{root or work_root(spark, 'graph')}/{table}"
    overwrite_partitions(df, path, part)
    return spark.read.parquet(path).where(F.col(part).isin(values)).select(*columns)


def game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    games = raw(spark, data_dir, "games").select(
        "game_id", "pts_home", "pts_away", "home_team_id", "visitor_team_id", "home_team_wins").distinct()
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return vertices(games, F.col("game_id"), "game", pts_home=F.col("pts_home"),
                    pts_away=F.col("pts_away"), winning_team=winner)


def player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    # only the columns of a vertex are read and shuffled
    per_key = dedup_by_key(_box(spark, data_dir).select(*BOX_KEY, "player_name", "pts"), BOX_KEY)
    players = per_key.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"), F.count(F.lit(1)).alias("number_of_games"),
        F.coalesce(F.sum("pts"), F.lit(0)).alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"))
    return vertices(players, F.col("player_id"), "player", player_name=F.col("player_name"),
                    number_of_games=F.col("number_of_games"), total_points=F.col("total_points"),
                    teams=F.col("teams"))


def team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    teams = raw(spark, data_dir, "teams").select(
        "team_id", "abbreviation", "nickname", "city", "arena", "yearfounded").distinct()
    return vertices(teams, F.col("team_id"), "team", abbreviation=F.col("abbreviation"),
                    nickname=F.col("nickname"), city=F.col("city"), arena=F.col("arena"),
                    year_founded=F.col("yearfounded"))


def plays_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _box(spark, data_dir).select("player_id", "game_id", "start_position", "pts", "team_id",
                                        "team_abbreviation").distinct()
    return edges(rows, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in",
                 start_position=F.col("start_position"), pts=F.col("pts"), team_id=F.col("team_id"),
                 team_abbreviation=F.col("team_abbreviation"))


def player_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _teams_in_games(spark, data_dir)
    # a game's pairs are many times its rows, so a task gets few games
    dealt = in_even_tasks(rows, rows.count(), ["game_id"], rows_per_task=250_000)
    pairs = pair_counts(dealt, "game_id", "player_id", "team_id")
    kinds = F.when(F.col("same_side"), F.lit("shares_team")).otherwise(F.lit("plays_against"))
    return pairs.select(
        F.col("member_a").cast("string").alias("subject_identifier"), F.lit("player").alias("subject_type"),
        F.col("member_b").cast("string").alias("object_identifier"), F.lit("player").alias("object_type"),
        kinds.alias("edge_type"),
        F.to_json(F.struct(F.col("groups").alias("num_games"))).alias("properties"))


def plays_on_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = membership_counts(_box(spark, data_dir), "player_id", "team_id", "game_id", "num_games")
    return edges(rows, F.col("player_id"), "player", F.col("team_id"), "team", "plays_on",
                 num_games=F.col("num_games"))


def graph_game_vertices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Game vertices, written to the ``vertices`` table; key violations on
    (identifier, type) are written to ``vertices_key_violations``."""
    root = root or work_root(spark, "graph")
    out = _write(spark, game_vertices(spark, data_dir), root, "vertices", "type", ["game"], VERTEX_COLUMNS)
    record_key_check(out, ["identifier", "type"], "vertices", f"{root}/vertices_key_violations")
    return out


def graph_player_vertices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Player vertices, written to the ``vertices`` table."""
    return _write(spark, player_vertices(spark, data_dir), root, "vertices", "type", ["player"],
                  VERTEX_COLUMNS)


def graph_team_vertices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Team vertices from the repeated team rows, written to ``vertices``."""
    return _write(spark, team_vertices(spark, data_dir), root, "vertices", "type", ["team"],
                  VERTEX_COLUMNS)


def dangling_endpoints(vertex_df: DataFrame, edge_df: DataFrame) -> DataFrame:
    """Edge endpoints with no vertex, as (identifier, type, role)."""
    v = vertex_df.select("identifier", "type")
    subj = edge_df.select(F.col("subject_identifier").alias("identifier"),
                          F.col("subject_type").alias("type")).distinct().withColumn("role", F.lit("subject"))
    obj = edge_df.select(F.col("object_identifier").alias("identifier"),
                         F.col("object_type").alias("type")).distinct().withColumn("role", F.lit("object"))
    return subj.unionByName(obj).join(v, ["identifier", "type"], "left_anti")


def graph_plays_in_edges(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Player-to-game edges, written to ``edges``.  Endpoints without a
    vertex (box rows of games missing from ``games``) are written to a
    ``dangling_endpoints`` report beside the table, and keys held by more than
    one edge to ``edges_key_violations``."""
    root = root or work_root(spark, "graph")
    out = _write(spark, plays_in_edges(spark, data_dir), root, "edges", "edge_type", ["plays_in"],
                 EDGE_COLUMNS)
    # every player of the box scores has a vertex, so their ids stand for these
    known = [raw(spark, data_dir, "games").select(F.col("game_id").alias("identifier"), F.lit("game").alias("type")),
             _box(spark, data_dir).select(F.col("player_id").alias("identifier"), F.lit("player").alias("type"))]
    dangling_endpoints(known[0].union(known[1]).distinct(), out).write.mode("overwrite").parquet(f"{root}/dangling_endpoints")
    record_key_check(out, EDGE_KEY, "edges", f"{root}/edges_key_violations")
    return out


def graph_player_pair_edges(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """shares_team and plays_against edges between players who met in a game."""
    return _write(spark, player_pair_edges(spark, data_dir), root, "edges", "edge_type",
                  ["shares_team", "plays_against"], EDGE_COLUMNS)


def graph_plays_on_edges(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Player-to-team edges with the number of games, written to ``edges``."""
    return _write(spark, plays_on_edges(spark, data_dir), root, "edges", "edge_type", ["plays_on"],
                  EDGE_COLUMNS)


def _replace_kinds(df: DataFrame, path: str, part: str, kinds: tuple[str, ...]) -> DataFrame:
    """Write ``df`` as the only rows of all ``kinds`` and return them; a kind
    without rows loses those of an earlier run."""
    seen = Observation()
    overwrite_partitions(df.observe(seen, *[F.count_if(F.col(part) == k).alias(k) for k in kinds]), path, part)
    for kind in (k for k in kinds if not seen.get[k]):
        overwrite_partition(df.limit(0), path, part, kind)
    return df.sparkSession.read.schema(df.schema).parquet(path).where(F.col(part).isin(*kinds))


def graph_report(vertex_df: DataFrame, edge_df: DataFrame) -> DataFrame:
    """Rows, repeated keys and dangling edges of each kind of vertex and edge.

    Rows are counted per key first.  Only endpoints without a vertex are joined
    back to the edges; they are few, so a vertex with very many edges never
    meets all of them in one task.
    """
    def summary(keyed: DataFrame, table: str, part: str, kinds: tuple[str, ...], dangling) -> DataFrame:
        counted = keyed.groupBy(F.col(part).alias("kind")).agg(
            F.sum("rows").alias("row_count"), F.count_if(F.col("rows") > 1).alias("repeated_keys"), dangling.alias("dangling_edges"))
        all_kinds = keyed.sparkSession.createDataFrame([(k,) for k in kinds], "kind string")
        return all_kinds.join(counted, "kind", "left").select(F.lit(table).alias("table_name"), "kind", *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "repeated_keys", "dangling_edges")])

    vertex_keys = vertex_df.groupBy("identifier", "type").agg(F.count(F.lit(1)).alias("rows"))
    # nearly every key is one edge's: they are dealt to tasks of equal size before they are counted
    edge_keys = in_even_tasks(edge_df, edge_df.count(), EDGE_KEY).groupBy(*EDGE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    missing = dangling_endpoints(vertex_keys, edge_df).select("identifier", "type").distinct()
    for role in ("subject", "object"):
        edge_keys = edge_keys.join(missing.select(F.col("identifier").alias(f"{role}_identifier"), F.col("type").alias(f"{role}_type"),
                                                  F.lit(True).alias(f"no_{role}")), [f"{role}_identifier", f"{role}_type"], "left")
    loose = F.sum(F.when(F.col("no_subject") | F.col("no_object"), F.col("rows")))
    return summary(vertex_keys, "vertices", "type", VERTEX_KINDS, F.lit(0)).union(
        summary(edge_keys, "edges", "edge_type", EDGE_KINDS, loose))


def property_graph_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build all vertices and edges into ``vertices`` and ``edges``, replacing
    the graph of an earlier run, and report each kind's rows, repeated keys and
    edges with a missing endpoint.  Such edges stay in the table."""
    root = root or work_root(spark, "graph")
    vertex_df = game_vertices(spark, data_dir).union(player_vertices(spark, data_dir)).union(team_vertices(spark, data_dir))
    edge_df = plays_in_edges(spark, data_dir).union(plays_on_edges(spark, data_dir)).union(player_pair_edges(spark, data_dir))
    return graph_report(_replace_kinds(vertex_df, f"{root}/vertices", "type", VERTEX_KINDS),
                        _replace_kinds(edge_df, f"{root}/edges", "edge_type", EDGE_KINDS))


def team_scoring_from_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points on the plays_in edges of each team vertex: how many edges have
    points, their total, mean, least and greatest, and the team's players.
    Edges are added up per team before they meet the vertices."""
    points = F.get_json_object("properties", "$.pts").cast("int")
    scored = (plays_in_edges(spark, data_dir).groupBy(F.get_json_object("properties", "$.team_id").alias("team_identifier"))
              .agg(F.count_distinct("subject_identifier").alias("players"), F.count(points).alias("scored_edges"),
                   F.sum(points).alias("total_points"), F.min(points).alias("min_points"), F.max(points).alias("max_points")))
    teams = team_vertices(spark, data_dir).select(
        F.col("identifier").alias("team_identifier"), F.get_json_object("properties", "$.nickname").alias("nickname"))
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("players", "scored_edges", "total_points")}
    return teams.join(scored, "team_identifier", "left").select(
        "team_identifier", "nickname", *count.values(),
        F.when(F.col("scored_edges") > 0, F.col("total_points") / F.col("scored_edges")).alias("mean_points"), "min_points", "max_points")


def teammate_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teammates of each player and how many pairs of them are teammates too:
    near 1 for players of one fixed circle, low for those who link several."""
    checkpoint_root(spark)
    members = _teams_in_games(spark, data_dir).distinct()
    pairs = (members.select("game_id", "team_id", F.col("player_id").alias("a"))
             .join(members.select("game_id", "team_id", F.col("player_id").alias("b")), ["game_id", "team_id"])
             .where("a < b").select("a", "b").distinct().checkpoint())
    counts = triangle_counts(pairs, "a", "b", "player_id")
    n = F.coalesce("neighbours", F.lit(0))
    return members.select("player_id").distinct().join(counts, "player_id", "left").select(
        "player_id", n.alias("teammates"), F.coalesce("triangles", F.lit(0)).alias("triangles"),
        F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)).alias("closed_share"))


def best_points_by_player_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest single-game points on each player's plays_in edges, by name."""
    best = edge_property_agg(player_vertices(spark, data_dir), plays_in_edges(spark, data_dir),
                             "player_name", "pts", "plays_in", cast="int", out_name="max_points")
    return best.select("player_name", "max_points")


def opposing_position_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of the same game and starting position on different teams,
    both orders.  Pairs form only within (game, position)."""
    return opposing_pairs(_box(spark, data_dir), "game_id", "team_id", "start_position", "player_id")


def _teams_in_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return _box(spark, data_dir).select("game_id", "team_id", "player_id")


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of players linked by sharing a team in a game."""
    comp = connected_components(_teams_in_games(spark, data_dir), "player_id", ["game_id", "team_id"])
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("player_id", "component_id", "component_size")


def teammate_distance_from_player(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Fewest shared-team hops from ``source`` (default: the smallest player
    id) to every reachable player."""
    members = _teams_in_games(spark, data_dir)
    if source is None:
        source = members.agg(F.min("player_id")).first()[0]
    return group_distances(members, "player_id", ["game_id", "team_id"], source)


# Expected-result SQL (DuckDB over the raw tables registered as views).

GRAPH_GAME_VERTICES_SQL = """
SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       CAST(json_object('pts_home', pts_home, 'pts_away', pts_away, 'winning_team',
            CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS VARCHAR) AS properties
FROM (SELECT DISTINCT game_id, pts_home, pts_away, home_team_id, visitor_team_id, home_team_wins FROM games)
"""

GRAPH_PLAYER_VERTICES_SQL = """
WITH k AS (SELECT DISTINCT ON (game_id, team_id, player_id) game_id, team_id, player_id, player_name, pts FROM game_details
           ORDER BY game_id, team_id, player_id, player_name NULLS FIRST, pts NULLS FIRST)
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       CAST(json_object('player_name', max(player_name), 'number_of_games', count(*),
            'total_points', coalesce(sum(pts), 0),
            'teams', list(DISTINCT team_id ORDER BY team_id)) AS VARCHAR) AS properties
FROM k GROUP BY player_id
"""

GRAPH_TEAM_VERTICES_SQL = """
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city, 'arena', arena,
            'year_founded', yearfounded) AS VARCHAR) AS properties
FROM (SELECT DISTINCT team_id, abbreviation, nickname, city, arena, yearfounded FROM teams)
"""

GRAPH_PLAYS_IN_EDGES_SQL = """
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
            'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
FROM (SELECT DISTINCT player_id, game_id, start_position, pts, team_id, team_abbreviation FROM game_details)
"""

GRAPH_PLAYER_PAIR_EDGES_SQL = """
WITH m AS (SELECT DISTINCT game_id, player_id, team_id FROM game_details)
SELECT CAST(a.player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(b.player_id AS VARCHAR) AS object_identifier, 'player' AS object_type,
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       CAST(json_object('num_games', count(DISTINCT a.game_id)) AS VARCHAR) AS properties
FROM m a JOIN m b ON a.game_id = b.game_id AND a.player_id < b.player_id
GROUP BY 1, 2, 3, 4, 5
"""

GRAPH_PLAYS_ON_EDGES_SQL = """
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(team_id AS VARCHAR) AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
       CAST(json_object('num_games', count(DISTINCT game_id)) AS VARCHAR) AS properties
FROM game_details GROUP BY player_id, team_id
"""

BEST_POINTS_BY_PLAYER_NAME_SQL = """
WITH k AS (SELECT DISTINCT game_id, team_id, player_id, player_name, pts FROM game_details),
v AS (SELECT player_id, max(player_name) AS player_name FROM k GROUP BY 1),
e AS (SELECT DISTINCT player_id, game_id, start_position, pts, team_id, team_abbreviation FROM game_details)
SELECT v.player_name, max(e.pts) AS max_points FROM v JOIN e USING (player_id) GROUP BY 1
"""

OPPOSING_POSITION_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT game_id, player_id, team_id, start_position FROM game_details
           WHERE start_position IS NOT NULL)
SELECT DISTINCT a.game_id, a.player_id, b.player_id AS opponent_id, a.start_position
FROM m a JOIN m b ON a.game_id = b.game_id AND a.start_position = b.start_position
                 AND a.team_id <> b.team_id
"""

TEAM_SCORING_FROM_GRAPH_SQL = """
WITH e AS (SELECT DISTINCT player_id, game_id, start_position, pts, team_id, team_abbreviation FROM game_details),
v AS (SELECT DISTINCT team_id, abbreviation, nickname, city, arena, yearfounded FROM teams)
SELECT CAST(v.team_id AS VARCHAR) AS team_identifier, any_value(nickname) AS nickname, count(DISTINCT player_id) AS players,
       count(pts) AS scored_edges, coalesce(sum(pts), 0) AS total_points, avg(pts) AS mean_points,
       min(pts) AS min_points, max(pts) AS max_points
FROM v LEFT JOIN e ON e.team_id = v.team_id GROUP BY v.team_id
"""

TEAMMATE_TRIANGLES_SQL = """
WITH m AS (SELECT DISTINCT game_id, team_id, player_id FROM game_details),
e AS (SELECT DISTINCT a.player_id AS a, b.player_id AS b
      FROM m a JOIN m b ON a.game_id = b.game_id AND a.team_id = b.team_id AND a.player_id <> b.player_id),
d AS (SELECT a, count(*) AS n FROM e GROUP BY a),
t AS (SELECT x.a, count(*) AS n FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT p.player_id, coalesce(d.n, 0) AS teammates, coalesce(t.n, 0) AS triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS closed_share
FROM (SELECT DISTINCT player_id FROM m) p LEFT JOIN d ON d.a = p.player_id LEFT JOIN t ON t.a = p.player_id
"""

PROPERTY_GRAPH_REFRESH_SQL = f"""
WITH v AS ({GRAPH_GAME_VERTICES_SQL} UNION ALL {GRAPH_PLAYER_VERTICES_SQL.replace("WITH k AS (", "SELECT * FROM (WITH k AS (")})
           UNION ALL {GRAPH_TEAM_VERTICES_SQL}),
e AS ({GRAPH_PLAYS_IN_EDGES_SQL} UNION ALL {GRAPH_PLAYS_ON_EDGES_SQL}
      UNION ALL SELECT * FROM ({GRAPH_PLAYER_PAIR_EDGES_SQL})),
kinds(table_name, kind) AS (VALUES ('vertices', 'game'), ('vertices', 'player'), ('vertices', 'team'), ('edges', 'plays_in'),
                            ('edges', 'plays_on'), ('edges', 'shares_team'), ('edges', 'plays_against')),
k AS (
  SELECT 'vertices' AS table_name, type AS kind, count(*) AS n, 0 AS loose FROM v GROUP BY identifier, type
  UNION ALL
  SELECT 'edges', edge_type, count(*), count(*) FILTER (WHERE (subject_identifier, subject_type) NOT IN (SELECT (identifier, type) FROM v)
                                                           OR (object_identifier, object_type) NOT IN (SELECT (identifier, type) FROM v))
  FROM e GROUP BY subject_identifier, subject_type, object_identifier, object_type, edge_type)
SELECT table_name, kind, coalesce(sum(n), 0) AS row_count, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       coalesce(sum(loose), 0) AS dangling_edges
FROM kinds LEFT JOIN k USING (table_name, kind) GROUP BY table_name, kind
"""
