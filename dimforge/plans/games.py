"""Box-score jobs: deduplication, the game-details fact table, validated
loads and season reports, from ``game_details``, ``games`` and ``teams``.

Game rows that share a game id are copies and count once.  Box rows are
deduplicated to one per (game, team, player) by a rule that depends only on
the rows themselves.  Joins to ``games`` are plain equi-joins on the game
id; AQE broadcasts the game side only when its measured size is small and
keeps a sort-merge join otherwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import ABSENCE_TOKENS, clock_minutes, contains_token
from dimforge.operators.checks import record_key_check
from dimforge.operators.facts import dedup_by_key, dedup_exact
from dimforge.operators.network import passed_strength
from dimforge.operators.ranking import longest_run, top_k_with_ties
from dimforge.plans.common import raw
from dimforge.session import checkpoint_root, work_root
from dimforge.sources.storage import overwrite_partition

BOX_KEY = ["game_id", "team_id", "player_id"]
FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]
MEASURES = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl",
            "blk", "TO", "pf", "pts", "plus_minus"]
FACT_COLUMNS = ["dim_game_date", "dim_season", "dim_team_id", "dim_player_id", "dim_player_name",
                "dim_start_position", "dim_is_playing_at_home", "dim_did_not_play",
                "dim_did_not_dress", "dim_not_with_team", "m_minutes",
                *[f"m_{'turnovers' if m == 'TO' else m}" for m in MEASURES]]


def _box(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "game_details")


def unique_games(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per game id (repeated game rows are identical copies)."""
    return raw(spark, data_dir, "games").select(*columns).distinct()


def game_details_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct box-score row once."""
    return dedup_exact(_box(spark, data_dir))


def game_details_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One box-score row per (game, team, player), independent of partitioning."""
    return dedup_by_key(_box(spark, data_dir), BOX_KEY)


def build_fact(box: DataFrame, games: DataFrame, dedup: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """The game-details fact table from raw box rows and unique game rows.

    Box rows of unknown games drop out.  Columns are bound by name.  With
    ``dedup`` off the box rows must already be one per key.  Columns named in
    ``keep`` stay beside those of the fact table.
    """
    # Joining first leaves only the wanted games' rows to deduplicate.
    joined = box.join(games, "game_id")
    joined = dedup_by_key(joined, BOX_KEY) if dedup else joined
    flags = [contains_token("comment", t) for t in ABSENCE_TOKENS]
    return joined.select(
        *keep, F.col("game_date_est").alias("dim_game_date"), F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"), F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        flags[0].alias("dim_did_not_play"), flags[1].alias("dim_did_not_dress"),
        flags[2].alias("dim_not_with_team"),
        clock_minutes("min").alias("m_minutes"),
        *[F.col(m).alias(f"m_{'turnovers' if m == 'TO' else m}") for m in MEASURES])


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    games = unique_games(spark, data_dir, ["game_id", "game_date_est", "season", "home_team_id"])
    return build_fact(_box(spark, data_dir), games)


def fct_game_details_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drop and rebuild ``fct_game_details``, then check its key: keys that
    repeat or hold a NULL are written to ``_key_violations`` beside it."""
    path = f"{root or work_root(spark, 'fct_game_details')}/fct_game_details"
    _fact(spark, data_dir).write.mode("overwrite").parquet(path)
    fact = spark.read.parquet(path)
    record_key_check(fact, FACT_KEY, "fct_game_details", f"{path}_key_violations")
    return fact.select(*FACT_COLUMNS)


def fct_game_details_season_load(spark: SparkSession, data_dir: str, season: int = 2022,
                                 root: str | None = None) -> DataFrame:
    """Load one season into ``fct_game_details``, replacing only partition
    ``dim_season = season``; reruns and restarts leave the same rows."""
    path = f"{root or work_root(spark, 'fct_game_details')}/fct_game_details"
    games = (raw(spark, data_dir, "games").where(F.col("season") == season)
             .select("game_id", "game_date_est", "season", "home_team_id").distinct())
    fact = build_fact(_box(spark, data_dir), games)
    overwrite_partition(fact, path, "dim_season", season)
    loaded = spark.read.parquet(path).where(F.col("dim_season") == season)
    return loaded.select("dim_game_date", "dim_season", "dim_team_id", "dim_player_id",
                         "dim_did_not_play", "m_minutes", "m_pts", "m_plus_minus")


def fact_by_player(spark: SparkSession, data_dir: str, root: str | None = None, buckets: int = 32) -> DataFrame:
    """Build the fact table stored by player and return it.

    Rows of a player lie in one of ``buckets`` files in order of the date, so
    reports per player read the table as it is and need no shuffle.  The table
    is registered in the session's catalog, which knows how it is stored, under
    a name made from its folder.
    """
    path = f"{root or work_root(spark, 'fct_game_details_by_player')}/fct_game_details_by_player"
    name = f"fct_by_player_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    (_fact(spark, data_dir).repartition(buckets, "dim_player_id").write.mode("overwrite").option("path", path)
     .bucketBy(buckets, "dim_player_id").sortBy("dim_game_date").saveAsTable(name))
    return spark.table(name)


def player_form(fact: DataFrame) -> DataFrame:
    """Each player's form on every date played: days of rest, games and mean
    points of the last 30 days, and mean points of the season so far."""
    played = fact.where(F.col("m_pts").isNotNull()).groupBy("dim_player_id", "dim_game_date", "dim_season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("m_pts").alias("points"))
    season = Window.partitionBy("dim_player_id", "dim_season").orderBy("dim_game_date")
    so_far = F.sum("points").over(season) / F.sum("games").over(season)
    # games of one date may belong to two seasons: the later one is the date's
    dates = played.withColumn("so_far", so_far).groupBy("dim_player_id", "dim_game_date").agg(
        F.sum("games").alias("games"), F.sum("points").alias("points"), F.max(F.struct("dim_season", "so_far")).alias("season"))
    player = Window.partitionBy("dim_player_id").orderBy("dim_game_date")
    recent = Window.partitionBy("dim_player_id").orderBy(F.unix_date("dim_game_date")).rangeBetween(-29, 0)
    games = F.sum("games").over(recent)
    return dates.select(
        "dim_player_id", "dim_game_date", F.datediff("dim_game_date", F.lag("dim_game_date").over(player)).alias("rest_days"),
        games.alias("games_30_days"), (F.sum("points").over(recent) / games).alias("mean_points_30_days"),
        F.col("season.so_far").alias("season_mean_points"))


def player_form_by_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the fact table by player and report each player's form from it."""
    return player_form(fact_by_player(spark, data_dir, root))


def player_season_box_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals per player from the fact table."""
    fact = _fact(spark, data_dir)
    played = (~F.col("dim_did_not_play") & ~F.col("dim_did_not_dress")
              & ~F.col("dim_not_with_team") & F.col("m_minutes").isNotNull())
    totals = fact.groupBy("dim_player_id", "dim_season").agg(
        F.max("dim_player_name").alias("player_name"),
        F.count(F.lit(1)).alias("games"),
        F.sum(played.cast("long")).alias("games_played"),
        F.coalesce(F.sum("m_minutes"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.sum("m_pts"), F.lit(0)).cast("long").alias("pts"))
    return totals.select("dim_player_id", "dim_season", "player_name", "games", "games_played",
                         "minutes", "pts",
                         F.when(F.col("games_played") > 0,
                                F.col("pts") / F.col("games_played")).alias("ppg"))


def player_season_fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season from the fact table: games, games started
    (a start position is recorded), the share started, and mean minutes when
    starting and when coming off the bench (NULL when there are none)."""
    fact = _fact(spark, data_dir)
    started = F.col("dim_start_position").isNotNull()
    out = fact.groupBy("dim_player_id", "dim_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(started.cast("long")).alias("games_started"),
        F.avg(F.when(started, F.col("m_minutes"))).alias("avg_minutes_started"),
        F.avg(F.when(~started, F.col("m_minutes"))).alias("avg_minutes_bench"))
    return out.select("dim_player_id", "dim_season", "games", "games_started",
                      (F.col("games_started") / F.col("games")).alias("start_share"),
                      "avg_minutes_started", "avg_minutes_bench")


def _team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per decided game, one per team, with win and home flags."""
    games = unique_games(spark, data_dir, ["game_id", "game_date_est", "season", "home_team_id",
                                           "visitor_team_id", "home_team_wins"])
    decided = games.where(F.col("home_team_wins").isNotNull())
    home_won = F.col("home_team_wins") == 1
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), home_won.alias("win"), F.lit(True).alias("home")),
        F.struct(F.col("visitor_team_id").alias("team_id"), (~home_won).alias("win"), F.lit(False).alias("home")))
    return decided.select("game_id", "game_date_est", "season", F.inline(sides))


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and home wins per team and season."""
    rows = _team_games(spark, data_dir)
    table = rows.groupBy("season", "team_id").agg(
        F.sum(F.col("win").cast("long")).alias("wins"),
        F.sum((~F.col("win")).cast("long")).alias("losses"),
        F.sum((F.col("win") & F.col("home")).cast("long")).alias("home_wins"))
    teams = raw(spark, data_dir, "teams").select("team_id", "abbreviation").distinct()
    return (table.join(teams, "team_id", "left")
            .select("season", "team_id", "abbreviation", "wins", "losses", "home_wins",
                    (F.col("wins") / (F.col("wins") + F.col("losses"))).alias("win_pct")))


def team_strength_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams rated by whom they beat: a team passes 85 % of its strength to the
    winners of the games it lost, in equal parts a game, and a team that never
    lost to all teams of the season.  Within 0.01 % of the exact solution."""
    checkpoint_root(spark)
    games = unique_games(spark, data_dir, ["game_id", "season", "home_team_id", "visitor_team_id", "home_team_wins"])
    home_won = F.col("home_team_wins") == 1
    results = games.where(F.col("home_team_wins").isNotNull()).select(
        "season", F.when(home_won, F.col("home_team_id")).otherwise(F.col("visitor_team_id")).alias("winner"),
        F.when(home_won, F.col("visitor_team_id")).otherwise(F.col("home_team_id")).alias("loser"))
    pairs = results.groupBy("season", "winner", "loser").agg(F.count(F.lit(1)).alias("games")).checkpoint()
    teams = pairs.select("season", "games", F.explode(F.array(
        F.struct(F.col("winner").alias("team_id"), F.col("games").alias("wins"), F.lit(0).alias("losses")),
        F.struct(F.col("loser").alias("team_id"), F.lit(0).alias("wins"), F.col("games").alias("losses")))).alias("t")).groupBy(
        "season", "t.team_id").agg(F.sum("t.wins").alias("wins"), F.sum("t.losses").alias("losses")).checkpoint()
    shares = pairs.join(teams.withColumnRenamed("team_id", "loser"), ["season", "loser"]).select(
        "season", F.col("loser").alias("source"), F.col("winner").alias("target"), (F.col("games") / F.col("losses")).alias("weight"))
    strength = passed_strength(teams, shares, "season", "team_id")
    return strength.join(teams, ["season", "team_id"]).select("season", "team_id", "wins", "strength")


def team_season_point_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points scored and allowed per team and season from final scores, with
    the differential per game.  Each game counts once; games without both
    scores count nowhere."""
    games = unique_games(spark, data_dir, ["game_id", "season", "home_team_id", "visitor_team_id",
                                           "pts_home", "pts_away"])
    scored = games.where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull())
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("pts_home").alias("pf"),
                 F.col("pts_away").alias("pa")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.col("pts_away").alias("pf"),
                 F.col("pts_home").alias("pa")))
    rows = scored.select("season", F.inline(sides))
    out = rows.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("pf").cast("long").alias("points_for"),
        F.sum("pa").cast("long").alias("points_against"))
    return out.select("season", "team_id", "games", "points_for", "points_against",
                      (F.col("points_for") - F.col("points_against")).alias("differential"),
                      ((F.col("points_for") - F.col("points_against")) / F.col("games"))
                      .alias("differential_per_game"))


def league_home_advantage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of decided games won by the home team per season."""
    games = unique_games(spark, data_dir, ["game_id", "season", "home_team_wins"])
    decided = games.where(F.col("home_team_wins").isNotNull())
    return (decided.groupBy("season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum((F.col("home_team_wins") == 1).cast("long")).alias("home_wins"))
            .withColumn("home_win_rate", F.col("home_wins") / F.col("games")))


def top_single_game_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest single-game point totals, ties at the cut kept.

    Each task keeps only its own top rows (with ties) before the final
    single-partition ranking, so the ranking never sees more than k rows plus
    ties per task.
    """
    rows = (game_details_key_dedup(spark, data_dir).where(F.col("pts").isNotNull())
            .select("game_id", "player_id", "player_name", "team_id", "pts"))
    top = top_k_with_ties(rows, [], [F.col("pts").desc()], k)
    return top.select("game_id", "player_id", "player_name", "team_id", "pts",
                      F.col("rank").cast("int"))


def team_longest_win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive wins per team and season, by game date."""
    rows = _team_games(spark, data_dir)
    runs = longest_run(rows, ["season", "team_id"], ["game_date_est", "game_id"], F.col("win"),
                       run_col="longest_win_streak", count_col="games")
    return runs.select("season", "team_id", F.col("games").cast("long"), "longest_win_streak")


def player_longest_20_point_streak(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Longest run of consecutive played games with at least ``threshold`` points."""
    played = _fact(spark, data_dir).where(F.col("m_pts").isNotNull())
    # 64-day spans of game dates: a long career is summarised span by span in
    # parallel, then the spans are folded in order.
    span = F.floor(F.datediff("dim_game_date", F.lit("1900-01-01").cast("date")) / 64)
    runs = longest_run(played, ["dim_player_id"], ["dim_game_date", "dim_team_id"],
                       F.col("m_pts") >= threshold, chunk=span, run_col="longest_streak",
                       count_col="games_played", flagged_col="games_20")
    return runs.select("dim_player_id", F.col("games_played").cast("long"), "games_20", "longest_streak")


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose recorded scores disagree with their players' points, or
    that lack box rows or a game record."""
    games = unique_games(spark, data_dir, ["game_id", "home_team_id", "visitor_team_id",
                                           "pts_home", "pts_away"]).withColumn("_game", F.lit(True))
    box = (game_details_key_dedup(spark, data_dir)
           .groupBy("game_id", "team_id").agg(F.sum("pts").alias("_pts")))
    per_game = (box.groupBy("game_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("team_id", "_pts"))).alias("_teams")))
    j = games.join(per_game, "game_id", "full")
    home_box = F.when(F.col("_game"), F.coalesce(F.element_at("_teams", F.col("home_team_id")), F.lit(0)))
    away_box = F.when(F.col("_game"), F.coalesce(F.element_at("_teams", F.col("visitor_team_id")), F.lit(0)))
    out = j.select("game_id", "pts_home", home_box.cast("long").alias("home_box"), "pts_away",
                   away_box.cast("long").alias("away_box"), "_game", "_teams")
    issue = (F.when(F.col("_game").isNull(), F.lit("no_game"))
             .when(F.col("_teams").isNull(), F.lit("no_box"))
             .when(F.col("pts_home").isNull() | F.col("pts_away").isNull(), F.lit("no_score"))
             .when((F.col("pts_home") != F.col("home_box")) | (F.col("pts_away") != F.col("away_box")),
                   F.lit("mismatch")))
    return (out.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("game_id", "issue", "pts_home", "home_box", "pts_away", "away_box"))


def game_details_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validated load of the box-score feed.

    Rows of unknown games or with unreadable minutes go to a quarantine
    table with a reason; the rest are written once per distinct row, with the
    parsed minutes.  A one-row report holds the counts read, written,
    repeated and quarantined.
    """
    root = root or work_root(spark, "game_details_load")
    box = _box(spark, data_dir)
    known = unique_games(spark, data_dir, ["game_id"]).withColumn("_known", F.lit(True))
    tagged = (box.join(known, "game_id", "left")
              .withColumn("minutes", clock_minutes("min"))
              .withColumn("reason",
                          F.when(F.col("_known").isNull(), F.lit("unknown_game"))
                          .when(F.col("min").isNotNull() & F.col("minutes").isNull(),
                                F.lit("unreadable_minutes")))
              .drop("_known"))
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    tagged.where(F.col("reason").isNull()).drop("reason").distinct() \
        .write.mode("overwrite").parquet(f"{root}/game_details")
    # Counts come from Parquet footers of the input and the two outputs.
    read = box.count()
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    written = spark.read.parquet(f"{root}/game_details")
    n_written = written.count()
    report = spark.createDataFrame(
        [(read, n_written, read - quarantined - n_written, quarantined)],
        "read long, written long, repeated long, quarantined long")
    report.write.mode("overwrite").json(f"{root}/_report")
    return written.select("game_id", "team_id", "player_id", "player_name", "start_position",
                          "comment", "min", "minutes", "pts", "plus_minus")


def team_roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, players returning from the team's previous
    season and players new to it."""
    games = unique_games(spark, data_dir, ["game_id", "season"])
    seen = (_box(spark, data_dir).select("game_id", "team_id", "player_id")
            .join(games, "game_id").select("season", "team_id", "player_id").distinct())
    prev = seen.select((F.col("season") + 1).alias("season"), "team_id", "player_id",
                       F.lit(1).alias("_ret"))
    j = seen.join(prev, ["season", "team_id", "player_id"], "left")
    out = j.groupBy("season", "team_id").agg(F.count(F.lit(1)).alias("players"),
                                             F.count("_ret").alias("returning"))
    return out.select("season", "team_id", "players", "returning",
                      (F.col("players") - F.col("returning")).alias("new_players"),
                      (F.col("returning") / F.col("players")).alias("returning_share"))


def approx_distinct_players_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per team and season (HyperLogLog++,
    about 1% relative error, fixed memory per group)."""
    games = unique_games(spark, data_dir, ["game_id", "season"])
    rows = _box(spark, data_dir).select("game_id", "team_id", "player_id").join(games, "game_id")
    return rows.groupBy("season", "team_id").agg(
        F.approx_count_distinct("player_id", 0.01).alias("players"))


# Expected-result SQL (DuckDB over the raw tables registered as views).

_MINUTES_SQL = """CASE
  WHEN min IS NULL THEN NULL
  WHEN position(':' IN min) = 0 THEN try_cast(min AS DOUBLE)
  WHEN split_part(min, ':', 2) <> '' AND try_cast(split_part(min, ':', 2) AS DOUBLE) IS NULL THEN NULL
  ELSE try_cast(split_part(min, ':', 1) AS DOUBLE)
       + coalesce(try_cast(nullif(split_part(min, ':', 2), '') AS DOUBLE), 0) / 60 END"""

# One box row per key: the least row when its other columns are compared in
# table order, NULLs first.
_OTHER_BOX_COLUMNS = ["team_abbreviation", "team_city", "player_name", "nickname", "start_position",
                      "comment", "min", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta",
                      "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", '"TO"', "pf", "pts",
                      "plus_minus"]
_KEY_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
                               ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in _OTHER_BOX_COLUMNS)}) AS rn
  FROM game_details)
WHERE rn = 1
"""

GAME_DETAILS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM game_details"
GAME_DETAILS_KEY_DEDUP_SQL = _KEY_DEDUP_SQL

FCT_GAME_DETAILS_BUILD_SQL = f"""
WITH g AS (SELECT DISTINCT game_id, game_date_est, season, home_team_id FROM games),
d AS ({_KEY_DEDUP_SQL})
SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, d.team_id AS dim_team_id,
       d.player_id AS dim_player_id, d.player_name AS dim_player_name,
       d.start_position AS dim_start_position, d.team_id = g.home_team_id AS dim_is_playing_at_home,
       coalesce(position('DNP' IN d.comment) > 0, false) AS dim_did_not_play,
       coalesce(position('DND' IN d.comment) > 0, false) AS dim_did_not_dress,
       coalesce(position('NWT' IN d.comment) > 0, false) AS dim_not_with_team,
       {_MINUTES_SQL} AS m_minutes,
       fgm AS m_fgm, fga AS m_fga, fg3m AS m_fg3m, fg3a AS m_fg3a, ftm AS m_ftm, fta AS m_fta,
       oreb AS m_oreb, dreb AS m_dreb, reb AS m_reb, ast AS m_ast, stl AS m_stl, blk AS m_blk,
       "TO" AS m_turnovers, pf AS m_pf, pts AS m_pts, plus_minus AS m_plus_minus
FROM d JOIN g ON d.game_id = g.game_id
"""

FCT_GAME_DETAILS_SEASON_LOAD_SQL = f"""
SELECT dim_game_date, dim_season, dim_team_id, dim_player_id, dim_did_not_play, m_minutes, m_pts,
       m_plus_minus
FROM ({FCT_GAME_DETAILS_BUILD_SQL}) WHERE dim_season = 2022
"""

PLAYER_SEASON_BOX_TOTALS_SQL = f"""
WITH f AS ({FCT_GAME_DETAILS_BUILD_SQL}),
t AS (
  SELECT dim_player_id, dim_season, max(dim_player_name) AS player_name, count(*) AS games,
         CAST(count(*) FILTER (WHERE NOT dim_did_not_play AND NOT dim_did_not_dress
                                 AND NOT dim_not_with_team AND m_minutes IS NOT NULL) AS BIGINT)
           AS games_played,
         coalesce(sum(m_minutes), 0) AS minutes, CAST(coalesce(sum(m_pts), 0) AS BIGINT) AS pts
  FROM f GROUP BY 1, 2)
SELECT *, CASE WHEN games_played > 0 THEN pts / games_played END AS ppg FROM t
"""

_TEAM_GAMES_SQL = """
WITH g AS (SELECT DISTINCT game_id, game_date_est, season, home_team_id, visitor_team_id,
                           home_team_wins FROM games WHERE home_team_wins IS NOT NULL)
SELECT game_id, game_date_est, season, home_team_id AS team_id, home_team_wins = 1 AS win,
       true AS home FROM g
UNION ALL
SELECT game_id, game_date_est, season, visitor_team_id, home_team_wins <> 1, false FROM g
"""

TEAM_SEASON_STANDINGS_SQL = f"""
WITH r AS ({_TEAM_GAMES_SQL}),
t AS (SELECT DISTINCT team_id, abbreviation FROM teams),
s AS (SELECT season, team_id, CAST(sum(CAST(win AS INT)) AS BIGINT) AS wins,
             CAST(sum(CAST(NOT win AS INT)) AS BIGINT) AS losses,
             CAST(sum(CAST(win AND home AS INT)) AS BIGINT) AS home_wins
      FROM r GROUP BY 1, 2)
SELECT s.season, s.team_id, t.abbreviation, wins, losses, home_wins, wins / (wins + losses) AS win_pct
FROM s LEFT JOIN t ON s.team_id = t.team_id
"""

LEAGUE_HOME_ADVANTAGE_BY_SEASON_SQL = """
WITH g AS (SELECT DISTINCT game_id, season, home_team_wins FROM games WHERE home_team_wins IS NOT NULL)
SELECT season, count(*) AS games, CAST(count(*) FILTER (WHERE home_team_wins = 1) AS BIGINT) AS home_wins,
       count(*) FILTER (WHERE home_team_wins = 1) / count(*) AS home_win_rate
FROM g GROUP BY season
"""

TOP_SINGLE_GAME_SCORES_SQL = f"""
WITH r AS (SELECT game_id, player_id, player_name, team_id, pts FROM ({_KEY_DEDUP_SQL})
           WHERE pts IS NOT NULL),
k AS (SELECT *, rank() OVER (ORDER BY pts DESC) AS rk FROM r)
SELECT game_id, player_id, player_name, team_id, pts, CAST(rk AS INTEGER) AS rank FROM k WHERE rk <= 10
"""

TEAM_LONGEST_WIN_STREAK_SQL = f"""
WITH r AS ({_TEAM_GAMES_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY game_date_est, game_id) AS i,
             row_number() OVER (PARTITION BY season, team_id, win ORDER BY game_date_est, game_id) AS j
      FROM r),
runs AS (SELECT season, team_id, count(*) AS len FROM n WHERE win GROUP BY season, team_id, i - j)
SELECT t.season, t.team_id, count(*) AS games,
       CAST(coalesce((SELECT max(len) FROM runs WHERE runs.season = t.season
                      AND runs.team_id = t.team_id), 0) AS INTEGER) AS longest_win_streak
FROM r t GROUP BY t.season, t.team_id
"""

PLAYER_LONGEST_20_POINT_STREAK_SQL = f"""
WITH f AS (SELECT * FROM ({FCT_GAME_DETAILS_BUILD_SQL}) WHERE m_pts IS NOT NULL),
n AS (SELECT dim_player_id, m_pts >= 20 AS hot,
             row_number() OVER (PARTITION BY dim_player_id ORDER BY dim_game_date, dim_team_id) AS i,
             row_number() OVER (PARTITION BY dim_player_id, m_pts >= 20
                                ORDER BY dim_game_date, dim_team_id) AS j
      FROM f),
runs AS (SELECT dim_player_id, count(*) AS len FROM n WHERE hot GROUP BY dim_player_id, i - j)
SELECT p.dim_player_id, count(*) AS games_played, count(*) FILTER (WHERE hot) AS games_20,
       CAST(coalesce((SELECT max(len) FROM runs WHERE runs.dim_player_id = p.dim_player_id), 0)
            AS INTEGER) AS longest_streak
FROM n p GROUP BY p.dim_player_id
"""

BOX_SCORE_RECONCILIATION_SQL = f"""
WITH g AS (SELECT DISTINCT game_id, home_team_id, visitor_team_id, pts_home, pts_away FROM games),
b AS (SELECT game_id, team_id, player_id, pts FROM ({_KEY_DEDUP_SQL})),
ids AS (SELECT game_id FROM g UNION SELECT game_id FROM b),
x AS (
  SELECT i.game_id, g.game_id IS NOT NULL AS has_game,
         EXISTS (SELECT 1 FROM b WHERE b.game_id = i.game_id) AS has_box,
         g.pts_home, g.pts_away,
         CASE WHEN g.game_id IS NOT NULL THEN coalesce((SELECT sum(pts) FROM b WHERE b.game_id = i.game_id
              AND b.team_id = g.home_team_id), 0) END AS home_box,
         CASE WHEN g.game_id IS NOT NULL THEN coalesce((SELECT sum(pts) FROM b WHERE b.game_id = i.game_id
              AND b.team_id = g.visitor_team_id), 0) END AS away_box
  FROM ids i LEFT JOIN g ON g.game_id = i.game_id)
SELECT game_id,
       CASE WHEN NOT has_game THEN 'no_game' WHEN NOT has_box THEN 'no_box'
            WHEN pts_home IS NULL OR pts_away IS NULL THEN 'no_score'
            WHEN pts_home <> home_box OR pts_away <> away_box THEN 'mismatch' END AS issue,
       pts_home, CAST(home_box AS BIGINT) AS home_box, pts_away, CAST(away_box AS BIGINT) AS away_box
FROM x
WHERE NOT has_game OR NOT has_box OR pts_home IS NULL OR pts_away IS NULL
   OR pts_home <> home_box OR pts_away <> away_box
"""

GAME_DETAILS_LOAD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM game_details
           WHERE game_id IN (SELECT game_id FROM games)
             AND (min IS NULL OR ({_MINUTES_SQL}) IS NOT NULL))
SELECT game_id, team_id, player_id, player_name, start_position, comment, min,
       {_MINUTES_SQL} AS minutes, pts, plus_minus
FROM r
"""

TEAM_ROSTER_TURNOVER_SQL = """
WITH g AS (SELECT DISTINCT game_id, season FROM games),
a AS (SELECT DISTINCT g.season, d.team_id, d.player_id FROM game_details d JOIN g USING (game_id)),
j AS (SELECT a.*, p.player_id IS NOT NULL AS ret FROM a LEFT JOIN a p
        ON p.season = a.season - 1 AND p.team_id = a.team_id AND p.player_id = a.player_id)
SELECT season, team_id, count(*) AS players, count(*) FILTER (WHERE ret) AS returning,
       count(*) FILTER (WHERE NOT ret) AS new_players,
       count(*) FILTER (WHERE ret) / count(*) AS returning_share
FROM j GROUP BY season, team_id
"""

TEAM_SEASON_POINT_DIFFERENTIAL_SQL = """
WITH g AS (SELECT DISTINCT game_id, season, home_team_id, visitor_team_id, pts_home, pts_away FROM games
           WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
r AS (SELECT season, home_team_id AS team_id, pts_home AS pf, pts_away AS pa FROM g
      UNION ALL SELECT season, visitor_team_id, pts_away, pts_home FROM g)
SELECT season, team_id, count(*) AS games, CAST(sum(pf) AS BIGINT) AS points_for,
       CAST(sum(pa) AS BIGINT) AS points_against, CAST(sum(pf) - sum(pa) AS BIGINT) AS differential,
       (sum(pf) - sum(pa)) / count(*) AS differential_per_game
FROM r GROUP BY season, team_id
"""

PLAYER_SEASON_FACT_ROLLUP_SQL = f"""
WITH f AS ({FCT_GAME_DETAILS_BUILD_SQL})
SELECT dim_player_id, dim_season, count(*) AS games,
       count(*) FILTER (WHERE dim_start_position IS NOT NULL) AS games_started,
       count(*) FILTER (WHERE dim_start_position IS NOT NULL) / count(*) AS start_share,
       avg(m_minutes) FILTER (WHERE dim_start_position IS NOT NULL) AS avg_minutes_started,
       avg(m_minutes) FILTER (WHERE dim_start_position IS NULL) AS avg_minutes_bench
FROM f GROUP BY 1, 2
"""

PLAYER_FORM_BY_DATE_SQL = f"""
WITH f AS (SELECT * FROM ({FCT_GAME_DETAILS_BUILD_SQL}) WHERE m_pts IS NOT NULL),
d AS (SELECT dim_player_id AS p, dim_game_date AS d, max(dim_season) AS s FROM f GROUP BY 1, 2)
SELECT p AS dim_player_id, d AS dim_game_date, d - lag(d) OVER (PARTITION BY p ORDER BY d) AS rest_days,
       (SELECT count(*) FROM f WHERE dim_player_id = p AND dim_game_date BETWEEN d - 29 AND d) AS games_30_days,
       (SELECT avg(m_pts) FROM f WHERE dim_player_id = p AND dim_game_date BETWEEN d - 29 AND d) AS mean_points_30_days,
       (SELECT avg(m_pts) FROM f WHERE dim_player_id = p AND dim_season = s AND dim_game_date <= d) AS season_mean_points
FROM d
"""
