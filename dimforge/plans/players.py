"""Player season jobs: the cumulative player dimension, its SCD2 history and
season-level reports, all from ``player_seasons``.

The player name (exact text) is the entity key.  The dimension carries every
season's stats so far, static attributes resolved as each one's greatest
value, a scoring class from the latest season's points and activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import SCORING_BOUNDS
from dimforge.operators.cumulative import (cumulative_dimension, cumulative_step, period_spine,
                                           snapshot_at, static_attributes)
from dimforge.operators.scd import missing_predecessors, scd2_build, scd2_diff, streak_ids
from dimforge.operators.ranking import top_k_with_ties
from dimforge.operators.checks import record_key_check
from dimforge.plans.common import raw, write_partitioned
from dimforge.session import work_root
from dimforge.plans.scd_tables import commit_scd, merge_scd, read_scd, replace_entities
from dimforge.sources.storage import current_version, has_partition, overwrite_partitions

KEY = ["player_name"]
STATIC = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
STATS = ["season", "gp", "pts", "reb", "ast"]
FIRST_SEASON, LAST_SEASON = 1996, 2022
DIMENSION_COLUMNS = ["player_name", *STATIC, "season_stats", "scoring_class",
                     "years_since_last_season", "current_season", "is_active"]
SCD_ATTRS = ["scoring_class", "is_active"]
SCD_COLUMNS = ["player_name", "scoring_class", "is_active", "start_season", "end_season",
               "current_season"]


def _seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "player_seasons")


def build_player_dimension(seasons: DataFrame, start: int = FIRST_SEASON,
                           end: int = LAST_SEASON) -> DataFrame:
    """The cumulative player dimension as a DataFrame (not written)."""
    return cumulative_dimension(
        seasons, KEY, "season", STATS, STATIC, "pts", SCORING_BOUNDS, start, end,
        history_col="season_stats", class_col="scoring_class",
        recency_col="years_since_last_season", current_col="current_season"
    ).select(*DIMENSION_COLUMNS)


def player_cumulative_dimension(spark: SparkSession, data_dir: str, start: int = FIRST_SEASON,
                                end: int = LAST_SEASON, root: str | None = None) -> DataFrame:
    """Build the player dimension and write it as ``players`` partitioned by
    ``current_season``; a rerun replaces only the seasons it builds."""
    dim = build_player_dimension(_seasons(spark, data_dir), start, end)
    return write_partitioned(spark, dim, "players", "players", "current_season",
                             DIMENSION_COLUMNS, root)


def player_cumulative_season_step(spark: SparkSession, data_dir: str, season: int = 2022,
                                  root: str | None = None) -> DataFrame:
    """Advance the ``players`` table by one season.

    Reads the prior season's partition (building the table through
    ``season - 1`` when it is missing) and this season's rows only, then
    overwrites partition ``current_season = season``.  Rerunning the step
    rewrites the same partition with the same rows.
    """
    root = root or work_root(spark, "players_step")
    path = f"{root}/players"
    seasons = _seasons(spark, data_dir)
    if not has_partition(spark, path, "current_season", season - 1):
        overwrite_partitions(build_player_dimension(seasons, FIRST_SEASON, season - 1), path,
                             "current_season")
    prior = spark.read.parquet(path).where(F.col("current_season") == season - 1)
    step = cumulative_step(prior, seasons.where(F.col("season") == season), KEY, "season",
                           STATS, STATIC, "pts", SCORING_BOUNDS, season,
                           history_col="season_stats", class_col="scoring_class",
                           recency_col="years_since_last_season", current_col="current_season")
    overwrite_partitions(step.select(*DIMENSION_COLUMNS), path, "current_season")
    return (spark.read.parquet(path).where(F.col("current_season") == season)
            .select(*DIMENSION_COLUMNS))



def entity_period_spine(spark: SparkSession, data_dir: str, start: int = FIRST_SEASON,
                        end: int = LAST_SEASON) -> DataFrame:
    """One row per player and season from the first season through ``end``."""
    return period_spine(_seasons(spark, data_dir), KEY, "season", start, end,
                        first_col="first_season", has_row_col="has_row")


def player_static_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slowly varying attribute's greatest value per player."""
    return static_attributes(_seasons(spark, data_dir), KEY, STATIC)


def player_snapshot_at_season(spark: SparkSession, data_dir: str, at: int = 2021) -> DataFrame:
    """The player dimension as of one season, reduced to tier and activity."""
    dim = snapshot_at(build_player_dimension(_seasons(spark, data_dir), FIRST_SEASON, at),
                      "current_season", at)
    last = F.try_element_at("season_stats", F.lit(-1))
    return dim.select("player_name", "scoring_class", "is_active", "years_since_last_season",
                      F.size("season_stats").alias("seasons_played"),
                      last.getField("pts").alias("last_pts"))


def player_scoring_class_counts_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per scoring class and activity state in each season."""
    dim = build_player_dimension(_seasons(spark, data_dir))
    return (dim.groupBy("current_season", "scoring_class", "is_active")
            .agg(F.count(F.lit(1)).alias("players")))


def player_change_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous tier and activity, change flag and streak number per player season."""
    dim = build_player_dimension(_seasons(spark, data_dir)).select(
        "player_name", "current_season", *SCD_ATTRS)
    out = streak_ids(dim, KEY, "current_season", SCD_ATTRS)
    return out.select("player_name", "current_season", "scoring_class", "is_active",
                      "prev_scoring_class", "prev_is_active", "change_indicator",
                      "streak_identifier")


def player_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players moving between scoring classes from one season to the next."""
    dim = build_player_dimension(_seasons(spark, data_dir)).select(
        "player_name", "current_season", "scoring_class")
    w = Window.partitionBy(*KEY).orderBy("current_season")
    moved = (dim.withColumn("_prev_season", F.lag("current_season").over(w))
             .withColumn("from_class", F.lag("scoring_class").over(w))
             .where((F.col("_prev_season") == F.col("current_season") - 1)
                    & (F.col("from_class") != F.col("scoring_class"))))
    return (moved.groupBy(F.col("current_season").alias("season"), "from_class",
                          F.col("scoring_class").alias("to_class"))
            .agg(F.count(F.lit(1)).alias("players")))


def player_null_predecessor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player seasons whose preceding row has NULL points, numbered per player."""
    rows = _seasons(spark, data_dir).distinct().select("player_name", *STATS)
    out = missing_predecessors(rows, KEY, STATS, "pts")
    return out.select("player_name", "season", F.col("rn").cast("int"))


SCD_VERSION_COLUMNS = [c for c in SCD_COLUMNS if c != "current_season"]


def _scd_build_frame(dim: DataFrame, as_of: int) -> DataFrame:
    """SCD2 versions through ``as_of`` (without the stamp column)."""
    return scd2_build(dim, KEY, "current_season", SCD_ATTRS, as_of, "start_season",
                      "end_season").select(*SCD_VERSION_COLUMNS)


def _stamped(frame: DataFrame, as_of: int) -> DataFrame:
    return frame.withColumn("current_season", F.lit(as_of)).select(*SCD_COLUMNS)


def player_scd2_build(spark: SparkSession, data_dir: str, as_of: int = 2021,
                      root: str | None = None) -> DataFrame:
    """SCD2 versions of (scoring_class, is_active) through ``as_of``, written
    as a new version of ``players_scd`` (replacing it whole) and key-checked
    on (player_name, start_season)."""
    return write_player_history(spark, _seasons(spark, data_dir), as_of, root or work_root(spark, "players_scd"))


def write_player_history(spark: SparkSession, seasons: DataFrame, as_of: int, root: str) -> DataFrame:
    """:func:`player_scd2_build` from given player seasons."""
    dim = build_player_dimension(seasons, FIRST_SEASON, as_of)
    entry = commit_scd(spark, f"{root}/players_scd", _scd_build_frame(dim, as_of), "end_season", as_of,
                       note=f"build as of {as_of}")
    out = read_scd(spark, entry, "current_season").select(*SCD_COLUMNS)
    record_key_check(out, ["player_name", "start_season"], "players_scd", f"{root}/_key_violations")
    return out


def player_scd2_change_labels(spark: SparkSession, data_dir: str, at: int = 2022) -> DataFrame:
    """Label each version and new player of the merge into season ``at``."""
    dim = build_player_dimension(_seasons(spark, data_dir), FIRST_SEASON, at)
    scd = _scd_build_frame(dim, at - 1)
    history, labelled = scd2_diff(scd, snapshot_at(dim, "current_season", at), KEY, SCD_ATTRS,
                                  at, "start_season", "end_season")
    new_rows = F.col("label") == "new"
    return (history.select("player_name", "start_season", "end_season",
                           F.lit("historical").alias("label"))
            .unionByName(labelled.select(
                "player_name",
                F.when(new_rows, F.lit(at)).otherwise(F.col("start_season")).alias("start_season"),
                F.when(new_rows, F.lit(at)).otherwise(F.col("end_season")).alias("end_season"),
                "label")))


def _dimension_table(spark: SparkSession, data_dir: str, path: str, through: int) -> DataFrame:
    """The ``players`` table at ``path``, written through ``through`` when
    that season's partition is missing."""
    if not has_partition(spark, path, "current_season", through):
        overwrite_partitions(build_player_dimension(_seasons(spark, data_dir), FIRST_SEASON, through),
                             path, "current_season")
    return spark.read.parquet(path)


def player_scd2_merge(spark: SparkSession, data_dir: str, at: int = 2022,
                      root: str | None = None) -> DataFrame:
    """Merge season ``at``'s partition of the ``players`` table into
    ``players_scd`` as of ``at - 1``.

    Only the open versions are read and rewritten; closed history parts are
    carried into the new table version unchanged.  The switch to the new
    version happens after its write succeeded, and every row reads back
    stamped with ``at``.
    """
    root = root or work_root(spark, "players_scd")
    table = f"{root}/players_scd"
    dim = _dimension_table(spark, data_dir, f"{root}/players", at)
    if current_version(spark, table) is None:
        commit_scd(spark, table, _scd_build_frame(dim, at - 1), "end_season", at - 1,
                   note=f"build as of {at - 1}")
    entry = merge_scd(spark, table, snapshot_at(dim, "current_season", at), KEY, SCD_ATTRS, at,
                      "start_season", "end_season")
    return read_scd(spark, entry, "current_season").select(*SCD_COLUMNS)


def player_scd2_rolling_merge(spark: SparkSession, data_dir: str, first: int = 2004,
                              last: int = LAST_SEASON, root: str | None = None) -> DataFrame:
    """Maintain ``players_scd`` by merging every season from ``first + 1`` to
    ``last`` in turn, as a scheduled job would.

    The dimension is written once; each merge commits a table version, so a
    stopped run resumes after the last season committed (the version's
    period) and never applies a season twice.
    """
    root = root or work_root(spark, "players_scd_rolling")
    table = f"{root}/players_scd"
    dim = _dimension_table(spark, data_dir, f"{root}/players", last)
    entry = current_version(spark, table)
    if entry is None:
        entry = commit_scd(spark, table, _scd_build_frame(dim, first), "end_season", first,
                           note=f"build as of {first}")
    for season in range(entry["period"] + 1, last + 1):
        entry = merge_scd(spark, table, snapshot_at(dim, "current_season", season), KEY, SCD_ATTRS,
                          season, "start_season", "end_season", entry)
    return read_scd(spark, entry, "current_season").select(*SCD_COLUMNS)


def correct_player_history(spark: SparkSession, seasons: DataFrame, late: DataFrame, root: str) -> DataFrame:
    """Bring ``players_scd`` up to date with rows of past seasons that arrived
    ``late``; ``seasons`` holds all rows, the late ones included.

    Only players with late rows are computed again, and only files with their
    versions are rewritten.  The table then equals a rebuild from all rows.
    Returns the versions that are gone ('removed') or new ('added'); applying
    the same rows again changes nothing.
    """
    table = f"{root}/players_scd"
    prev = current_version(spark, table)
    players = late.select(*KEY).distinct()
    fresh = _scd_build_frame(build_player_dimension(seasons.join(players, KEY, "left_semi"), FIRST_SEASON, prev["period"]),
                             prev["period"])
    entry = replace_entities(spark, table, prev, KEY, fresh, players, "end_season", note="late rows")
    sides = [read_scd(spark, v).join(players, KEY, "left_semi").select(*SCD_VERSION_COLUMNS) for v in (prev, entry)]
    change = F.when(F.col("_in_new"), "added").otherwise("removed")
    both = sides[0].withColumn("_in_new", F.lit(False)).union(sides[1].withColumn("_in_new", F.lit(True)))
    return (both.groupBy(*SCD_VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"), F.max("_in_new").alias("_in_new"))
            .where(F.col("_n") == 1)
            .select("player_name", change.alias("change"), "scoring_class", "is_active", "start_season", "end_season"))


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career span, gaps and per-game scoring per player."""
    rows = _seasons(spark, data_dir).distinct().select("player_name", *STATS)
    rated = F.col("pts").isNotNull()
    weighted_gp = F.sum(F.when(rated, F.col("gp"))).cast("double")
    return (rows.groupBy("player_name")
            .agg(F.min("season").alias("first_season"), F.max("season").alias("last_season"),
                 F.count_distinct("season").cast("int").alias("seasons"),
                 F.sum("gp").cast("long").alias("total_gp"),
                 F.sum(F.when(rated, F.col("pts").cast("double") * F.col("gp"))).alias("_w"),
                 weighted_gp.alias("_wgp"),
                 F.max("pts").alias("best_pts"))
            .select("player_name", "first_season", "last_season", "seasons",
                    (F.col("last_season") - F.col("first_season") + 1 - F.col("seasons")).cast("int").alias("gaps"),
                    "total_gp",
                    F.when(F.col("_wgp") != 0, F.col("_w") / F.col("_wgp")).alias("career_ppg"),
                    "best_pts"))


def season_scoring_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` rows per season by points per game, ties at the cut kept."""
    rows = (_seasons(spark, data_dir).distinct().select("player_name", *STATS)
            .where(F.col("pts").isNotNull()))
    top = top_k_with_ties(rows, ["season"], [F.col("pts").desc()], k)
    return top.select("season", "player_name", "pts", "gp", F.col("rank").cast("int"))


def approx_median_points_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of points per season
    (relative rank error at most 1%, from a mergeable sketch)."""
    rows = (_seasons(spark, data_dir).distinct().select("player_name", *STATS)
            .where(F.col("pts").isNotNull()))
    return (rows.groupBy("season")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col("pts").cast("double"), [0.5, 0.9], 10000).alias("_q"))
            .select("season", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# Expected-result SQL (DuckDB over the raw tables registered as views) stating what
# the jobs above return; the tests compare each job with it.

PLAYER_CUMULATIVE_DIMENSION_SQL = """
WITH facts AS (SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM player_seasons),
firsts AS (
  SELECT player_name, min(season) AS first_season, max(height) AS height, max(college) AS college,
         max(country) AS country, max(draft_year) AS draft_year, max(draft_round) AS draft_round,
         max(draft_number) AS draft_number
  FROM player_seasons GROUP BY player_name),
spine AS (
  SELECT f.*, y.range AS current_season
  FROM firsts f JOIN range(1996, 2023) y ON y.range >= f.first_season),
hist AS (
  SELECT s.player_name, s.current_season,
         list(struct_pack(season := h.season, gp := h.gp, pts := h.pts, reb := h.reb, ast := h.ast)
              ORDER BY h.season, h.gp NULLS FIRST, h.pts NULLS FIRST, h.reb NULLS FIRST,
                       h.ast NULLS FIRST) AS season_stats,
         max(h.season) AS last_season,
         bool_or(h.season = s.current_season) AS is_active
  FROM spine s JOIN facts h ON h.player_name = s.player_name AND h.season <= s.current_season
  GROUP BY s.player_name, s.current_season)
SELECT s.player_name, s.height, s.college, s.country, s.draft_year, s.draft_round, s.draft_number,
       h.season_stats,
       CASE WHEN h.season_stats[-1].pts > 20 THEN 'star' WHEN h.season_stats[-1].pts > 15 THEN 'good'
            WHEN h.season_stats[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(s.current_season - h.last_season AS INTEGER) AS years_since_last_season,
       CAST(s.current_season AS INTEGER) AS current_season, h.is_active
FROM spine s JOIN hist h ON s.player_name = h.player_name AND s.current_season = h.current_season
"""

ENTITY_PERIOD_SPINE_SQL = """
WITH f AS (SELECT player_name, min(season) AS first_season FROM player_seasons GROUP BY 1),
present AS (SELECT DISTINCT player_name, season FROM player_seasons)
SELECT f.player_name, CAST(y.range AS INTEGER) AS season, f.first_season,
       p.player_name IS NOT NULL AS has_row
FROM f JOIN range(1996, 2023) y ON y.range >= f.first_season
LEFT JOIN present p ON p.player_name = f.player_name AND p.season = y.range
"""

PLAYER_STATIC_ATTRIBUTES_SQL = """
SELECT player_name, max(height), max(college), max(country), max(draft_year), max(draft_round),
       max(draft_number)
FROM player_seasons GROUP BY player_name
"""

PLAYER_SNAPSHOT_AT_SEASON_SQL = f"""
WITH players AS ({PLAYER_CUMULATIVE_DIMENSION_SQL})
SELECT player_name, scoring_class, is_active, years_since_last_season,
       CAST(len(season_stats) AS INTEGER) AS seasons_played, season_stats[-1].pts AS last_pts
FROM players WHERE current_season = 2021
"""

PLAYER_SCORING_CLASS_COUNTS_BY_SEASON_SQL = f"""
WITH players AS ({PLAYER_CUMULATIVE_DIMENSION_SQL})
SELECT current_season, scoring_class, is_active, count(*) AS players
FROM players GROUP BY ALL
"""

PLAYER_CHANGE_STREAKS_SQL = f"""
WITH players AS ({PLAYER_CUMULATIVE_DIMENSION_SQL}),
lagged AS (
  SELECT player_name, current_season, scoring_class, is_active,
         lag(scoring_class) OVER w AS prev_scoring_class, lag(is_active) OVER w AS prev_is_active,
         lag(current_season) OVER w AS prev_season
  FROM players WINDOW w AS (PARTITION BY player_name ORDER BY current_season)),
flagged AS (
  SELECT *, CAST(CASE WHEN prev_season IS NOT NULL AND (scoring_class IS DISTINCT FROM prev_scoring_class
                  OR is_active IS DISTINCT FROM prev_is_active) THEN 1 ELSE 0 END AS INTEGER)
              AS change_indicator
  FROM lagged)
SELECT player_name, current_season, scoring_class, is_active, prev_scoring_class, prev_is_active,
       change_indicator,
       CAST(sum(change_indicator) OVER (PARTITION BY player_name ORDER BY current_season) AS INTEGER)
         AS streak_identifier
FROM flagged
"""

PLAYER_TIER_TRANSITIONS_SQL = f"""
WITH players AS ({PLAYER_CUMULATIVE_DIMENSION_SQL})
SELECT b.current_season AS season, a.scoring_class AS from_class, b.scoring_class AS to_class,
       count(*) AS players
FROM players a JOIN players b
  ON a.player_name = b.player_name AND b.current_season = a.current_season + 1
WHERE a.scoring_class <> b.scoring_class
GROUP BY ALL
"""

PLAYER_NULL_PREDECESSOR_AUDIT_SQL = """
WITH r AS (SELECT player_name, season, gp, pts, reb, ast FROM (SELECT DISTINCT * FROM player_seasons)),
o AS (
  SELECT *, row_number() OVER w AS rn_all, lag(pts) OVER w AS prev_pts
  FROM r WINDOW w AS (PARTITION BY player_name ORDER BY season, gp NULLS FIRST, pts NULLS FIRST,
                                                        reb NULLS FIRST, ast NULLS FIRST))
SELECT player_name, season,
       CAST(row_number() OVER (PARTITION BY player_name ORDER BY rn_all) AS INTEGER) AS rn
FROM o WHERE rn_all = 1 OR prev_pts IS NULL
"""


def player_scd2_build_sql(as_of: int) -> str:
    """SCD2 versions by gaps and islands, straight from the dimension."""
    return f"""
WITH players AS ({PLAYER_CUMULATIVE_DIMENSION_SQL}),
d AS (SELECT * FROM players WHERE current_season <= {as_of}),
c AS (
  SELECT *, CASE WHEN lag(current_season) OVER w IS NULL THEN 0
                 WHEN scoring_class IS DISTINCT FROM lag(scoring_class) OVER w
                   OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS chg
  FROM d WINDOW w AS (PARTITION BY player_name ORDER BY current_season)),
s AS (SELECT *, sum(chg) OVER (PARTITION BY player_name ORDER BY current_season) AS streak FROM c)
SELECT player_name, scoring_class, is_active, CAST(min(current_season) AS INTEGER) AS start_season,
       CAST(max(current_season) AS INTEGER) AS end_season, {as_of} AS current_season
FROM s GROUP BY player_name, streak, scoring_class, is_active
"""


PLAYER_SCD2_BUILD_SQL = player_scd2_build_sql(2021)
PLAYER_SCD2_MERGE_SQL = player_scd2_build_sql(2022)
PLAYER_SCD2_ROLLING_MERGE_SQL = player_scd2_build_sql(2022)

PLAYER_SCD2_CHANGE_LABELS_SQL = f"""
WITH scd AS ({player_scd2_build_sql(2021)}),
players AS ({PLAYER_CUMULATIVE_DIMENSION_SQL}),
snap AS (SELECT player_name, scoring_class, is_active FROM players WHERE current_season = 2022)
SELECT s.player_name, s.start_season, s.end_season,
       CASE WHEN s.end_season < 2021 THEN 'historical'
            WHEN n.player_name IS NULL THEN 'absent'
            WHEN s.scoring_class IS NOT DISTINCT FROM n.scoring_class
             AND s.is_active IS NOT DISTINCT FROM n.is_active THEN 'unchanged'
            ELSE 'changed' END AS label
FROM scd s LEFT JOIN snap n ON s.player_name = n.player_name AND s.end_season >= 2021
UNION ALL
SELECT n.player_name, 2022, 2022, 'new'
FROM snap n WHERE NOT EXISTS (SELECT 1 FROM scd s WHERE s.player_name = n.player_name
                                                    AND s.end_season >= 2021)
"""

PLAYER_CAREER_SUMMARY_SQL = """
WITH r AS (SELECT player_name, season, gp, pts, reb, ast FROM (SELECT DISTINCT * FROM player_seasons))
SELECT player_name, min(season) AS first_season, max(season) AS last_season,
       CAST(count(DISTINCT season) AS INTEGER) AS seasons,
       CAST(max(season) - min(season) + 1 - count(DISTINCT season) AS INTEGER) AS gaps,
       CAST(sum(gp) AS BIGINT) AS total_gp,
       sum(CASE WHEN pts IS NOT NULL THEN CAST(pts AS DOUBLE) * gp END)
         / nullif(sum(CASE WHEN pts IS NOT NULL THEN gp END), 0) AS career_ppg,
       max(pts) AS best_pts
FROM r GROUP BY player_name
"""

SEASON_SCORING_LEADERS_SQL = """
WITH r AS (SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM player_seasons
           WHERE pts IS NOT NULL),
k AS (SELECT *, rank() OVER (PARTITION BY season ORDER BY pts DESC) AS rk FROM r)
SELECT season, player_name, pts, gp, CAST(rk AS INTEGER) AS rank FROM k WHERE rk <= 10
"""
