"""Table checks: what primary keys and label sets would reject, on the raw
tables and on the built dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.columns import TIER_LABELS
from dimforge.operators.checks import (domain_violations, key_violations, label_violation_count,
                                       repeated_key_count)
from dimforge.plans.actors import ACTOR_CUMULATIVE_DIMENSION_SQL, build_actor_states
from dimforge.plans.common import raw
from dimforge.plans.players import PLAYER_CUMULATIVE_DIMENSION_SQL, build_player_dimension
from dimforge.sources.tables import DECLARED

# The key each raw table is expected to have.
RAW_KEYS = {
    "games": ["game_id"],
    "game_details": ["game_id", "team_id", "player_id"],
    "teams": ["team_id"],
    "devices": ["device_id"],
    "player_seasons": ["player_name", "season"],
    "actor_films": ["actorid", "filmid"],
}

# Enumerated raw columns and their allowed values.
RAW_DOMAINS = [
    ("game_details", "start_position", ["F", "C", "G"]),
    ("games", "home_team_wins", [0, 1]),
]


def raw_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or partly NULL keys of every raw table."""
    parts = [key_violations(raw(spark, data_dir, t), keys, t) for t, keys in RAW_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def raw_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed label sets, with counts."""
    parts = [domain_violations(raw(spark, data_dir, t), c, allowed, t) for t, c, allowed in RAW_DOMAINS]
    return reduce(DataFrame.unionByName, parts)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, exact number of distinct values and range of every column.

    Each column's values are counted first, so a value held by very many rows is
    one row per task before the shuffle.  Numbers have their range as numbers,
    text (by bytes) and dates as text.
    """
    def entry(field: T.StructField):
        value, name = F.col(f"`{field.name}`"), F.lit(field.name).alias("column_name")
        if isinstance(field.dataType, T.NumericType):       # adding 0 makes one value of both zeros
            return F.struct(name, (value + 0).cast("string").alias("value"), value.cast("double").alias("number"))
        return F.struct(name, value.cast("string").alias("value"), F.lit(None).cast("double").alias("number"))

    number = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]
    text = F.when(~F.col("column_name").isin(*number), F.col("value"))
    values = df.select(F.inline(F.array(*[entry(f) for f in df.schema]))).groupBy("column_name", "value", "number").count()
    found = values.groupBy("column_name").agg(
        F.sum("count").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"))
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")     # also of an empty table
    return columns.join(found, "column_name", "left").na.fill(0, ["row_count", "nulls", "distinct_values"]).select(
        F.lit(table_name).alias("table_name"), *found.columns)


def raw_tables_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of every column of a delivery of the raw tables."""
    return reduce(DataFrame.union, [profile(raw(spark, data_dir, t), t) for t in DECLARED])


def dimension_label_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a label outside the tier set and repeated keys, for the
    player and actor dimensions; one row per check, 0 when clean."""
    players = build_player_dimension(raw(spark, data_dir, "player_seasons"))
    actors = build_actor_states(raw(spark, data_dir, "actor_films"))
    checks = [
        ("players.scoring_class", label_violation_count(players, "scoring_class", TIER_LABELS)),
        ("actors.quality_class", label_violation_count(actors, "quality_class", TIER_LABELS)),
        ("players.key", repeated_key_count(players, ["player_name", "current_season"])),
        ("actors.key", repeated_key_count(actors, ["actorid", "current_year"])),
    ]
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(name).alias("check_name"), F.col("bad_rows")) for name, df in checks])


# Expected-result SQL (DuckDB over the raw tables registered as views).

def _key_sql(table: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, {text} AS key_text, "
            f"CASE WHEN {nulls} THEN 'null' ELSE 'duplicate' END AS reason, count(*) AS rows "
            f"FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR bool_or({nulls})")


RAW_KEY_VIOLATIONS_SQL = " UNION ALL ".join(_key_sql(t, k) for t, k in RAW_KEYS.items())

RAW_DOMAIN_VIOLATIONS_SQL = """
SELECT 'game_details' AS table_name, 'start_position' AS column_name, start_position AS value,
       count(*) AS rows
FROM game_details WHERE start_position NOT IN ('F', 'C', 'G') GROUP BY start_position
UNION ALL
SELECT 'games', 'home_team_wins', CAST(home_team_wins AS VARCHAR), count(*)
FROM games WHERE home_team_wins NOT IN (0, 1) GROUP BY home_team_wins
"""

DIMENSION_LABEL_CHECKS_SQL = f"""
WITH players AS ({PLAYER_CUMULATIVE_DIMENSION_SQL}), actors AS ({ACTOR_CUMULATIVE_DIMENSION_SQL})
SELECT 'players.scoring_class' AS check_name,
       count(*) FILTER (WHERE scoring_class IS NULL
                          OR scoring_class NOT IN ('star', 'good', 'average', 'bad')) AS bad_rows
FROM players
UNION ALL
SELECT 'actors.quality_class', count(*) FILTER (WHERE quality_class IS NULL
                          OR quality_class NOT IN ('star', 'good', 'average', 'bad')) FROM actors
UNION ALL
SELECT 'players.key', count(*) FROM (SELECT player_name, current_season FROM players
                                     GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'actors.key', count(*) FROM (SELECT actorid, current_year FROM actors
                                    GROUP BY ALL HAVING count(*) > 1)
"""


def _profile_sql(table: str, field: T.StructField) -> str:
    c, number = f'"{field.name}"', isinstance(field.dataType, T.NumericType)
    ends = [f"CAST({f}({c}) AS {'DOUBLE' if number else 'VARCHAR'})" for f in ("min", "max")]
    none = ["NULL", "NULL"]
    return (f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {c}) AS distinct_values, {', '.join(ends + none if number else none + ends)} FROM {table}")


RAW_TABLES_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t, f) for t, schema in DECLARED.items() for f in schema)
