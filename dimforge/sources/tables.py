"""Declared schemas and readers for the raw input tables.

Every raw table is one Parquet dataset named ``<name>.parquet`` under a data
folder.  Reads always use the declared schema, so a renamed or retyped column
fails the job up front instead of flowing NULLs downstream, and Parquet only
decodes the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _L, _S, _F, _D = T.IntegerType(), T.LongType(), T.StringType(), T.FloatType(), T.DateType()
_ID = T.DecimalType(20, 0)  # unsigned 64-bit ids, many above the signed range


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYER_SEASONS = _schema(
    ("player_name", _S), ("age", _I), ("height", _S), ("weight", _I), ("college", _S),
    ("country", _S), ("draft_year", _S), ("draft_round", _S), ("draft_number", _S),
    ("gp", _I), ("pts", _F), ("reb", _F), ("ast", _F), ("netrtg", _F), ("oreb_pct", _F),
    ("dreb_pct", _F), ("usg_pct", _F), ("ts_pct", _F), ("ast_pct", _F), ("season", _I))

ACTOR_FILMS = _schema(
    ("actor", _S), ("actorid", _S), ("film", _S), ("year", _I), ("votes", _I),
    ("rating", _F), ("filmid", _S))

GAMES = _schema(
    ("game_date_est", _D), ("game_id", _L), ("game_status_text", _S), ("home_team_id", _L),
    ("visitor_team_id", _L), ("season", _I), ("team_id_home", _L), ("pts_home", _I),
    ("fg_pct_home", _F), ("ast_home", _I), ("reb_home", _I), ("team_id_away", _L),
    ("pts_away", _I), ("fg_pct_away", _F), ("ast_away", _I), ("reb_away", _I),
    ("home_team_wins", _I))

GAME_DETAILS = _schema(
    ("game_id", _L), ("team_id", _L), ("team_abbreviation", _S), ("team_city", _S),
    ("player_id", _L), ("player_name", _S), ("nickname", _S), ("start_position", _S),
    ("comment", _S), ("min", _S), ("fgm", _I), ("fga", _I), ("fg_pct", _F), ("fg3m", _I),
    ("fg3a", _I), ("fg3_pct", _F), ("ftm", _I), ("fta", _I), ("ft_pct", _F), ("oreb", _I),
    ("dreb", _I), ("reb", _I), ("ast", _I), ("stl", _I), ("blk", _I), ("TO", _I),
    ("pf", _I), ("pts", _I), ("plus_minus", _I))

TEAMS = _schema(
    ("league_id", _S), ("team_id", _L), ("min_year", _I), ("max_year", _I),
    ("abbreviation", _S), ("nickname", _S), ("yearfounded", _I), ("city", _S),
    ("arena", _S), ("arenacapacity", _I), ("owner", _S), ("generalmanager", _S),
    ("headcoach", _S), ("dleagueaffiliation", _S))

WEB_EVENTS = _schema(
    ("url", _S), ("referrer", _S), ("user_id", _ID), ("device_id", _ID), ("host", _S),
    ("event_time", _S))

DEVICES = _schema(
    ("device_id", _ID), ("browser_type", _S), ("browser_version_major", _I),
    ("browser_version_minor", _I), ("browser_version_patch", _I), ("device_type", _S),
    ("device_version_major", _S), ("os_type", _S), ("os_version_major", _S))

DECLARED = {
    "player_seasons": PLAYER_SEASONS,
    "actor_films": ACTOR_FILMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "teams": TEAMS,
    "web_events": WEB_EVENTS,
    "devices": DEVICES,
}


class SchemaMismatch(ValueError):
    """A raw table does not carry a declared column with its declared type."""


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` when a declared column is missing or retyped."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    With ``strict`` the file footer's schema is compared with the declared one
    first (a metadata read, no data scan) and a mismatch raises.
    """
    declared = DECLARED[name]
    path = table_location(data_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)
