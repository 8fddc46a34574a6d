"""Film credit jobs: the cumulative actor dimension, its SCD2 history and
credit reports, all from ``actor_films``.

The actor id is the entity key; spellings of a name never split an actor
(the greatest spelling is kept).  A credit is one (actor id, film id); its
copies count once.  Quality comes from the mean rating of the latest year
with rated films and is held through years without.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import QUALITY_BOUNDS
from dimforge.operators.cumulative import (carry_forward, cumulative_dimension_multi,
                                           cumulative_multi_step, cumulative_states_multi)
from dimforge.operators.graph import shared_group_pairs
from dimforge.operators.ranking import top_k_with_ties
from dimforge.operators.scd import scd2_build, scd2_expand
from dimforge.plans.common import raw, write_partitioned
from dimforge.session import work_root
from dimforge.plans.scd_tables import commit_scd, merge_scd, read_scd
from dimforge.sources.storage import current_version, has_partition, overwrite_partitions

KEY = ["actorid"]
ITEM = ["year", "filmid", "film", "votes", "rating"]
FILM = ["film", "votes", "rating", "filmid"]
FIRST_YEAR, LAST_YEAR = 1970, 2023
DIMENSION_COLUMNS = ["actorid", "actor", "films", "quality_class", "is_active", "current_year"]
SCD_ATTRS = ["actor", "quality_class", "is_active"]
SCD_COLUMNS = ["actorid", *SCD_ATTRS, "start_date", "end_date"]


def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "actor_films")


def build_actor_dimension(credits: DataFrame, start: int = FIRST_YEAR,
                          end: int = LAST_YEAR) -> DataFrame:
    """The cumulative actor dimension as a DataFrame (not written)."""
    return cumulative_dimension_multi(
        credits, KEY, "year", ITEM, FILM, ["actor"], "rating", QUALITY_BOUNDS, start, end,
        history_col="films", class_col="quality_class", current_col="current_year"
    ).select(*DIMENSION_COLUMNS)


def build_actor_states(credits: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR) -> DataFrame:
    """The actor dimension without its film list, from yearly mean ratings."""
    return cumulative_states_multi(credits, KEY, "year", ["filmid", "rating"], ["actor"], "rating", QUALITY_BOUNDS,
                                   start, end, class_col="quality_class", current_col="current_year")


def actor_cumulative_dimension(spark: SparkSession, data_dir: str, start: int = FIRST_YEAR,
                               end: int = LAST_YEAR, root: str | None = None) -> DataFrame:
    """Build the actor dimension and write it as ``actors`` partitioned by
    ``current_year``; a rerun replaces only the years it builds."""
    dim = build_actor_dimension(_credits(spark, data_dir), start, end)
    return write_partitioned(spark, dim, "actors", "actors", "current_year", DIMENSION_COLUMNS, root)



def actor_cumulative_year_step(spark: SparkSession, data_dir: str, year: int = 2021,
                               root: str | None = None) -> DataFrame:
    """Advance the ``actors`` table by one year from the prior year's
    partition and that year's credits; overwrites partition ``year`` only."""
    root = root or work_root(spark, "actors_step")
    path = f"{root}/actors"
    credits = _credits(spark, data_dir)
    if not has_partition(spark, path, "current_year", year - 1):
        overwrite_partitions(build_actor_dimension(credits, FIRST_YEAR, year - 1), path, "current_year")
    prior = spark.read.parquet(path).where(F.col("current_year") == year - 1)
    step = cumulative_multi_step(prior, credits, KEY, "year", ITEM, FILM, ["actor"], "rating",
                                 QUALITY_BOUNDS, year, history_col="films",
                                 class_col="quality_class", current_col="current_year")
    overwrite_partitions(step.select(*DIMENSION_COLUMNS), path, "current_year")
    return spark.read.parquet(path).where(F.col("current_year") == year).select(*DIMENSION_COLUMNS)


def actor_rating_carry_forward(spark: SparkSession, data_dir: str, end: int = LAST_YEAR) -> DataFrame:
    """Yearly mean rating per actor, held through years without rated films."""
    return carry_forward(_credits(spark, data_dir), KEY, "year", ["filmid", "rating"], "rating", end,
                         count_col="films_this_year", mean_col="year_avg_rating",
                         carried_col="carried_rating")


def actor_quality_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors per quality class and activity state in each year."""
    dim = build_actor_states(_credits(spark, data_dir))
    return (dim.groupBy("current_year", "quality_class", "is_active")
            .agg(F.count(F.lit(1)).alias("actors")))


def _scd_frame(dim: DataFrame, as_of: int) -> DataFrame:
    return scd2_build(dim, KEY, "current_year", SCD_ATTRS, as_of, "start_date", "end_date")


def actor_scd2_build(spark: SparkSession, data_dir: str, as_of: int = 2020,
                     root: str | None = None) -> DataFrame:
    """SCD2 history of (actor, quality_class, is_active) through ``as_of``,
    written as a new version of ``actors_history_scd`` (replacing it whole)."""
    dim = build_actor_states(_credits(spark, data_dir), FIRST_YEAR, as_of)
    root = root or work_root(spark, "actors_history_scd")
    entry = commit_scd(spark, f"{root}/actors_history_scd", _scd_frame(dim, as_of), "end_date", as_of,
                       note=f"build as of {as_of}")
    return read_scd(spark, entry).select(*SCD_COLUMNS)


def actor_scd2_merge(spark: SparkSession, data_dir: str, at: int = 2021,
                     root: str | None = None) -> DataFrame:
    """Merge year ``at``'s snapshot into the actor history as of ``at - 1``,
    keeping both the closed and the new version on a change.  Only open
    versions are rewritten; the merged history is committed as a new table
    version, switched to after its write succeeded."""
    root = root or work_root(spark, "actors_history_scd")
    table = f"{root}/actors_history_scd"
    credits = _credits(spark, data_dir)
    if current_version(spark, table) is None:
        history = _scd_frame(build_actor_states(credits, FIRST_YEAR, at - 1), at - 1)
        commit_scd(spark, table, history, "end_date", at - 1, note=f"build as of {at - 1}")
    entry = merge_scd(spark, table, build_actor_states(credits, at, at), KEY, SCD_ATTRS, at, "start_date", "end_date")
    return read_scd(spark, entry).select(*SCD_COLUMNS)


def actor_scd2_expand(spark: SparkSession, data_dir: str, as_of: int = 2020) -> DataFrame:
    """Point-in-time actor state per year, expanded from the SCD2 history."""
    dim = build_actor_states(_credits(spark, data_dir), FIRST_YEAR, as_of)
    return scd2_expand(_scd_frame(dim, as_of), KEY, SCD_ATTRS, "start_date", "end_date",
                       as_of, "year")


def actor_costar_pairs(spark: SparkSession, data_dir: str, min_films: int = 2) -> DataFrame:
    """Pairs of actors credited together on at least ``min_films`` films.

    Actors with fewer credits than ``min_films`` can never qualify, so they
    are dropped first.
    """
    credits = _credits(spark, data_dir).select("actorid", "filmid", "year").distinct()
    busy = (credits.groupBy("actorid").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_films).select("actorid"))
    kept = credits.join(busy, "actorid", "left_semi")
    pairs = shared_group_pairs(kept, "filmid", "actorid", "year", min_films)
    return pairs.select(F.col("member_a").alias("actor_a"), F.col("member_b").alias("actor_b"),
                        F.col("groups").alias("films"), F.col("first_value").alias("first_year"),
                        F.col("last_value").alias("last_year"))


def actor_top_films_by_votes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each actor's ``k`` most-voted credits, ties at the cut kept."""
    credits = _credits(spark, data_dir).select("actorid", "filmid", "film", "year", "votes").distinct()
    top = top_k_with_ties(credits, KEY, [F.col("votes").desc()], k)
    return top.select("actorid", "filmid", "film", "year", "votes", F.col("rank").cast("int"))


def actor_credits_with_quality_asof(spark: SparkSession, data_dir: str, as_of: int = 2020) -> DataFrame:
    """Each credit up to ``as_of`` with the actor's quality class and activity
    as they stood in the film's year: a point-in-time join of the credits to
    the SCD2 history (equi-join on the actor, then the year inside the
    version's inclusive range; versions of an actor never overlap)."""
    credits = (_credits(spark, data_dir).where(F.col("year") <= as_of)
               .select("actorid", "filmid", "film", "year", "votes", "rating").distinct())
    dim = build_actor_states(_credits(spark, data_dir), FIRST_YEAR, as_of)
    scd = _scd_frame(dim, as_of).select("actorid", "quality_class", "is_active", "start_date", "end_date")
    joined = credits.join(scd, (credits.actorid == scd.actorid)
                          & credits.year.between(scd.start_date, scd.end_date), "left")
    return joined.select(credits.actorid, "filmid", "film", "year", "votes", "rating",
                         "quality_class", "is_active")


def quality_transitions(history: DataFrame) -> DataFrame:
    """Per year, actors whose quality class differs from the year before,
    counted by ``(from_class, to_class)``, from SCD2 versions.

    A transition is a version that starts the year after an earlier version
    of the same actor ends, with another class (versions also split on the
    name or activity, which are not transitions).  An actor has at most one
    version per year, so the window over its versions stays small.
    """
    w = Window.partitionBy(*KEY).orderBy("start_date")
    marked = (history.withColumn("_prev_end", F.lag("end_date").over(w))
              .withColumn("from_class", F.lag("quality_class").over(w)))
    moved = marked.where((F.col("_prev_end") == F.col("start_date") - 1)
                         & ~F.col("from_class").eqNullSafe(F.col("quality_class")))
    return (moved.groupBy(F.col("start_date").cast("int").alias("year"), "from_class",
                          F.col("quality_class").alias("to_class"))
            .agg(F.count(F.lit(1)).alias("actors")))


def actor_film_quality_transitions(spark: SparkSession, data_dir: str, as_of: int = 2020) -> DataFrame:
    """Quality-class moves per year through ``as_of``, read from the written
    actor SCD2 history rather than from the yearly dimension rows."""
    return quality_transitions(actor_scd2_build(spark, data_dir, as_of))


# Expected-result SQL (DuckDB over the raw tables registered as views).

ACTOR_CUMULATIVE_DIMENSION_SQL = """
WITH c AS (SELECT DISTINCT actorid, filmid, film, year, votes, rating FROM actor_films),
a AS (SELECT actorid, min(year) AS first_year, max(actor) AS actor FROM actor_films GROUP BY 1),
ym AS (SELECT actorid, year, avg(CAST(rating AS DOUBLE)) AS m FROM c
       WHERE rating IS NOT NULL GROUP BY 1, 2),
spine AS (SELECT a.*, y.range AS current_year FROM a JOIN range(1970, 2024) y
          ON y.range >= a.first_year),
films AS (
  SELECT s.actorid, s.current_year,
         list(struct_pack(film := c.film, votes := c.votes, rating := c.rating, filmid := c.filmid)
              ORDER BY c.year, c.filmid) AS films,
         bool_or(c.year = s.current_year) AS is_active
  FROM spine s JOIN c ON c.actorid = s.actorid AND c.year <= s.current_year
  GROUP BY 1, 2),
q AS (
  SELECT s.actorid, s.current_year, arg_max(ym.m, ym.year) AS m
  FROM spine s JOIN ym ON ym.actorid = s.actorid AND ym.year <= s.current_year
  GROUP BY 1, 2)
SELECT s.actorid, s.actor, f.films,
       CASE WHEN q.m > 8 THEN 'star' WHEN q.m > 7 THEN 'good' WHEN q.m > 6 THEN 'average'
            ELSE 'bad' END AS quality_class,
       f.is_active, CAST(s.current_year AS INTEGER) AS current_year
FROM spine s JOIN films f ON f.actorid = s.actorid AND f.current_year = s.current_year
LEFT JOIN q ON q.actorid = s.actorid AND q.current_year = s.current_year
"""

ACTOR_RATING_CARRY_FORWARD_SQL = """
WITH c AS (SELECT DISTINCT actorid, filmid, year, rating FROM actor_films),
a AS (SELECT actorid, min(year) AS first_year FROM c GROUP BY 1),
spine AS (SELECT a.actorid, y.range AS year FROM a JOIN range(1970, 2024) y ON y.range >= a.first_year),
ym AS (SELECT actorid, year, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS m FROM c GROUP BY 1, 2)
SELECT s.actorid, CAST(s.year AS INTEGER) AS year, coalesce(ym.n, 0) AS films_this_year,
       ym.m AS year_avg_rating,
       (SELECT arg_max(p.m, p.year) FROM ym p WHERE p.actorid = s.actorid AND p.year <= s.year
          AND p.m IS NOT NULL) AS carried_rating
FROM spine s LEFT JOIN ym ON ym.actorid = s.actorid AND ym.year = s.year
"""

ACTOR_QUALITY_COUNTS_BY_YEAR_SQL = f"""
WITH actors AS ({ACTOR_CUMULATIVE_DIMENSION_SQL})
SELECT current_year, quality_class, is_active, count(*) AS actors FROM actors GROUP BY ALL
"""


def actor_scd2_build_sql(as_of: int) -> str:
    return f"""
WITH actors AS ({ACTOR_CUMULATIVE_DIMENSION_SQL}),
d AS (SELECT * FROM actors WHERE current_year <= {as_of}),
c AS (
  SELECT *, CASE WHEN lag(current_year) OVER w IS NULL THEN 0
                 WHEN actor IS DISTINCT FROM lag(actor) OVER w
                   OR quality_class IS DISTINCT FROM lag(quality_class) OVER w
                   OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS chg
  FROM d WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
s AS (SELECT *, sum(chg) OVER (PARTITION BY actorid ORDER BY current_year) AS streak FROM c)
SELECT actorid, actor, quality_class, is_active, CAST(min(current_year) AS INTEGER) AS start_date,
       CAST(max(current_year) AS INTEGER) AS end_date
FROM s GROUP BY actorid, streak, actor, quality_class, is_active
"""


ACTOR_SCD2_BUILD_SQL = actor_scd2_build_sql(2020)
ACTOR_SCD2_MERGE_SQL = actor_scd2_build_sql(2021)

ACTOR_SCD2_EXPAND_SQL = f"""
WITH actors AS ({ACTOR_CUMULATIVE_DIMENSION_SQL})
SELECT actorid, current_year AS year, actor, quality_class, is_active
FROM actors WHERE current_year <= 2020
"""

ACTOR_FILM_QUALITY_TRANSITIONS_SQL = f"""
WITH actors AS ({ACTOR_CUMULATIVE_DIMENSION_SQL}),
d AS (SELECT *, lag(current_year) OVER w AS prev_year, lag(quality_class) OVER w AS from_class
      FROM actors WHERE current_year <= 2020 WINDOW w AS (PARTITION BY actorid ORDER BY current_year))
SELECT CAST(current_year AS INTEGER) AS year, from_class, quality_class AS to_class, count(*) AS actors
FROM d WHERE prev_year = current_year - 1 AND from_class IS DISTINCT FROM quality_class
GROUP BY ALL
"""

ACTOR_COSTAR_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT actorid, filmid, year FROM actor_films)
SELECT a.actorid AS actor_a, b.actorid AS actor_b, count(DISTINCT a.filmid) AS films,
       min(a.year) AS first_year, max(a.year) AS last_year
FROM c a JOIN c b ON a.filmid = b.filmid AND a.actorid < b.actorid
GROUP BY 1, 2 HAVING count(DISTINCT a.filmid) >= 2
"""

ACTOR_TOP_FILMS_BY_VOTES_SQL = """
WITH c AS (SELECT DISTINCT actorid, filmid, film, year, votes FROM actor_films),
r AS (SELECT *, rank() OVER (PARTITION BY actorid ORDER BY votes DESC) AS rk FROM c)
SELECT actorid, filmid, film, year, votes, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""

ACTOR_CREDITS_WITH_QUALITY_ASOF_SQL = f"""
WITH actors AS ({ACTOR_CUMULATIVE_DIMENSION_SQL}),
c AS (SELECT DISTINCT actorid, filmid, film, year, votes, rating FROM actor_films WHERE year <= 2020)
SELECT c.actorid, c.filmid, c.film, c.year, c.votes, c.rating, a.quality_class, a.is_active
FROM c LEFT JOIN actors a ON a.actorid = c.actorid AND a.current_year = c.year
"""
