"""The yearly entry point: the player and actor dimensions and their type-2
histories advance by one period, are checked, and report what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import TIER_LABELS
from dimforge.operators.checks import label_violation_count, repeated_key_count
from dimforge.plans import actors, players
from dimforge.session import work_root

LABELS = ("new", "changed", "unchanged")


class InvalidTable(ValueError):
    """A refreshed table repeats a key or holds an unknown label."""


def snapshot_changes(dim: DataFrame, key: str, period_col: str, at: int, tracked: list[str]) -> DataFrame:
    """Entities of period ``at`` by how they compare with period ``at - 1``:
    new, changed or unchanged in the ``tracked`` columns, NULLs being equal.
    One row per label, also without entities."""
    before = dim.where(F.col(period_col) == at - 1).select(key, F.struct(*tracked).alias("_before"))
    now = dim.where(F.col(period_col) == at).select(key, F.struct(*tracked).alias("_now")).join(before, key, "left")
    label = (F.when(F.col("_before").isNull(), "new").when(F.col("_now").eqNullSafe(F.col("_before")), "unchanged")
             .otherwise("changed"))
    counts = now.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("entities"))
    labels = dim.sparkSession.createDataFrame([(x,) for x in LABELS], "label string")
    return labels.join(counts, "label", "left").select("label", F.coalesce("entities", F.lit(0)).cast("long").alias("entities"))


def check_tables(tables: dict[str, tuple[DataFrame, list[str], str]], path: str) -> None:
    """Write how many keys each table repeats and how many rows have an unknown
    label to ``path``, and raise if there are any."""
    counts = [count.select(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"), "bad_rows")
              for name, (df, keys, label) in tables.items()
              for check, count in (("key", repeated_key_count(df, keys)), ("label", label_violation_count(df, label, TIER_LABELS)))]
    reduce(DataFrame.union, counts).write.mode("overwrite").parquet(path)
    bad = next(iter(tables.values()))[0].sparkSession.read.parquet(path).where("bad_rows > 0").collect()
    if bad:
        raise InvalidTable("; ".join(f"{r.table_name}: {r.bad_rows} bad by {r.check_name}" for r in bad))


def yearly_dimension_refresh(spark: SparkSession, data_dir: str, season: int = 2022, year: int = 2021,
                             root: str | None = None) -> DataFrame:
    """Advance ``players`` and ``players_scd`` to ``season`` and ``actors`` and
    ``actors_history_scd`` to ``year``, and count new, changed and unchanged
    entities of both dimensions.

    A step replaces its own partition or commits a new table version, and starts
    from the period before, which no step changes.  So a run that stopped between
    two tables is repeated as it is, with the same rows and tables.  Checks of
    keys and labels are written to ``_checks`` and must all be clean.
    """
    root = root or work_root(spark, "yearly_refresh")
    new_players = players.player_cumulative_season_step(spark, data_dir, season, root)
    player_history = players.player_scd2_merge(spark, data_dir, season, root)
    new_actors = actors.actor_cumulative_year_step(spark, data_dir, year, root)
    actor_history = actors.actor_scd2_merge(spark, data_dir, year, root)
    check_tables({"players": (new_players, ["player_name"], "scoring_class"),
                  "players_scd": (player_history, ["player_name", "start_season"], "scoring_class"),
                  "actors": (new_actors, ["actorid"], "quality_class"),
                  "actors_history_scd": (actor_history, ["actorid", "start_date"], "quality_class")}, f"{root}/_checks")
    changes = {
        ("players", season): snapshot_changes(spark.read.parquet(f"{root}/players"), "player_name", "current_season", season,
                                              players.SCD_ATTRS),
        ("actors", year): snapshot_changes(spark.read.parquet(f"{root}/actors"), "actorid", "current_year", year,
                                           ["quality_class", "is_active"]),
    }
    return reduce(DataFrame.union, [df.select(F.lit(name).alias("dimension"), F.lit(period).alias("period"), "label", "entities")
                                    for (name, period), df in changes.items()])


# Expected-result SQL (DuckDB over the raw tables registered as views).

def _changes_sql(dimension: str, table_sql: str, key: str, period_col: str, at: int, tracked: list[str]) -> str:
    same = " AND ".join(f"n.{c} IS NOT DISTINCT FROM b.{c}" for c in tracked)
    return f"""
SELECT '{dimension}' AS dimension, {at} AS period, l.label, count(x.label) AS entities
FROM (VALUES ('new'), ('changed'), ('unchanged')) l(label) LEFT JOIN (
  SELECT CASE WHEN b.{key} IS NULL THEN 'new' WHEN {same} THEN 'unchanged' ELSE 'changed' END AS label
  FROM (SELECT * FROM ({table_sql}) WHERE {period_col} = {at}) n
  LEFT JOIN (SELECT * FROM ({table_sql}) WHERE {period_col} = {at - 1}) b ON n.{key} = b.{key}) x ON x.label = l.label
GROUP BY l.label"""


YEARLY_DIMENSION_REFRESH_SQL = " UNION ALL ".join([
    _changes_sql("players", players.PLAYER_CUMULATIVE_DIMENSION_SQL, "player_name", "current_season", 2022, players.SCD_ATTRS),
    _changes_sql("actors", actors.ACTOR_CUMULATIVE_DIMENSION_SQL, "actorid", "current_year", 2021, ["quality_class", "is_active"])])
