"""Audience reports from ``web_events`` and ``devices``: visits, where users
come from, what leads to a sign-up, traffic by device, and reach over periods.

Signed-in hits are rows with a user and a readable event time.  Every report
first reduces hits to what it counts, with partial aggregation on the map side,
so a user or device behind a third of all hits is small before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import event_instant
from dimforge.operators.activity import calendar
from dimforge.operators.sessions import session_starts, time_slot
from dimforge.plans.common import raw
from dimforge.plans.web import MONTH_END, MONTH_START, browser_days
from dimforge.session import work_root
from dimforge.sources.storage import overwrite_partitions

PAUSE = dt.timedelta(minutes=30)
SIGNUP_PATH = "/signup"
OVERALL = "(overall)"
SKETCH_SIZE = 14        # log2 of a sketch's registers: 16 KB at most, 0.8 % standard error


def _signed_in_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-in hits with their instant (``ts``) and path (url without query)."""
    return (raw(spark, data_dir, "web_events")
            .select("user_id", "host", "referrer", F.substring_index("url", "?", 1).alias("path"),
                    event_instant("event_time").alias("ts"))
            .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))


def user_sessions(spark: SparkSession, data_dir: str, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Each user's visits: hits that follow one another within ``pause``, over
    all hosts and devices and past midnight, with the number of hits and of
    distinct pages and the path at which the visit began."""
    pages = (_signed_in_hits(spark, data_dir)
             .groupBy("user_id", time_slot("ts", pause).alias("slot"), "host", "path")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("hits")))
    slots = pages.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = session_starts(slots, ["user_id"], "first", "last", pause).select("user_id", "slot", "session_start")
    return (pages.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("hits").alias("hits"),
                 F.count_distinct(F.struct("host", "path")).alias("pages"),
                 F.min(F.struct("first", "path")).getField("path").alias("landing_path")))


def referring_site(referrer: str) -> Column:
    """The site a referrer names: what stands between '://' and the next '/',
    '?' or '#', the whole text without '://', and 'direct' without a referrer."""
    r = F.col(referrer)
    return (F.when(r.isNull(), F.lit("direct"))
            .when(r.contains("://"), F.regexp_extract(r, "(?s)^.*?://([^/?#]*)", 1)).otherwise(r))


def user_acquisition_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the site that brought them, from each user's earliest hit, and
    the share of them with a hit on a later day."""
    users = (_signed_in_hits(spark, data_dir).withColumn("source", referring_site("referrer"))
             .groupBy("user_id").agg(F.min(F.struct("ts", "source")).alias("came"), F.max("ts").alias("last")))
    back = F.to_date("last") > F.to_date("came.ts")
    return (users.groupBy(F.col("came.source").alias("source"))
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(back).alias("returned"))
            .withColumn("return_share", F.col("returned") / F.col("users")))


def signup_conversion_by_page(spark: SparkSession, data_dir: str, signup_path: str = SIGNUP_PATH) -> DataFrame:
    """For each page the users who saw it before they signed up, or who never
    did, and the share of them with a sign-up: the first hit on ``signup_path``
    of any host.  Any time may pass between the page and the sign-up."""
    seen = _signed_in_hits(spark, data_dir).groupBy("user_id", "host", "path").agg(F.min("ts").alias("first"))
    signups = seen.where(F.col("path") == signup_path).groupBy("user_id").agg(F.min("first").alias("signup"))
    visitors = seen.join(signups, "user_id", "left").where(F.col("signup").isNull() | (F.col("first") < F.col("signup")))
    return (visitors.groupBy("host", "path")
            .agg(F.count(F.lit(1)).alias("visitors"), F.count("signup").alias("signed_up"))
            .withColumn("signup_share", F.col("signed_up") / F.col("visitors")))


def device_traffic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct users overall, by browser, by operating system, by
    device type and by all three, in one pass.

    A device listed more than once belongs to every group one of its rows fits,
    and each of its hits counts once in a group.  Hits of unknown devices drop
    out; a row without a browser fits no group that names one.
    """
    columns = ["browser_type", "os_type", "device_type"]
    levels = {"overall": [], "browser": columns[:1], "os": columns[1:2], "device": columns[2:], "browser_os_device": columns}
    groups = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if c in named else F.lit(OVERALL)).alias(c) for c in columns]) for level, named in levels.items()])
    fits = (raw(spark, data_dir, "devices").select("device_id", F.inline(groups))
            .where(" AND ".join(f"{c} IS NOT NULL" for c in columns)).distinct())
    hits = (raw(spark, data_dir, "web_events").where(F.col("device_id").isNotNull())
            .groupBy("device_id", "user_id").agg(F.count(F.lit(1)).alias("hits")))
    return (hits.join(fits, "device_id").groupBy("level", *columns)
            .agg(F.sum("hits").alias("hits"), F.count_distinct("user_id").alias("users")))


# Reach from stored sketches ---------------------------------------------------

def store_user_sketches(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date, root: str) -> None:
    """Write a sketch of the users of each day and browser as ``user_sketches``,
    partitioned by day; only the days from ``first`` to ``last`` are replaced.

    A sketch has a fixed greatest size however many users it stands for, and
    the union of sketches counts users of several days or browsers once."""
    days = browser_days(spark, data_dir, None, first, last)
    sketches = days.groupBy("day", "browser_type").agg(
        F.hll_sketch_agg(F.col("user_id").cast("string"), SKETCH_SIZE).alias("users"))
    overwrite_partitions(sketches, f"{root}/user_sketches", "day")


def reach_from_sketches(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct users per browser, and over all browsers, of the seven days up
    to each day from ``start`` to ``end`` and of all days since ``start``,
    estimated from daily sketches alone.  Browsers active in the period have a
    row for every day."""
    day, until = F.col("day"), F.col("until")
    known = sketches.where(day.between(F.date_sub(F.lit(start), 6), F.lit(end))).select(
        "day", "users", F.explode(F.array("browser_type", F.lit(OVERALL))).alias("browser_type"))
    spread = known.withColumn("until", F.explode(F.sequence(F.greatest(day, F.lit(start)), F.lit(end))))

    def reach(counts: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(counts, F.col("users")))), F.lit(0))

    reached = spread.groupBy("browser_type", "until").agg(
        reach(day > F.date_sub(until, 7)).alias("users_7_days"), reach(day >= F.lit(start)).alias("users_to_date"))
    days = calendar(sketches.sparkSession, start, end)
    active = known.where(day >= F.lit(start)).select("browser_type").union(days.select(F.lit(OVERALL))).distinct()
    rows = active.withColumn("until", F.explode(F.sequence(F.lit(start), F.lit(end))))
    return rows.join(reached, ["browser_type", "until"], "left").select(
        "browser_type", until.alias("day"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("users_7_days", "users_to_date")])


def user_reach_from_daily_sketches(spark: SparkSession, data_dir: str, start: dt.date = MONTH_START,
                                   end: dt.date = MONTH_END, root: str | None = None) -> DataFrame:
    """Store the month's daily user sketches, and those of the six days before
    it, and report each day's reach from them."""
    root = root or work_root(spark, "user_reach")
    store_user_sketches(spark, data_dir, start - dt.timedelta(days=6), end, root)
    return reach_from_sketches(spark.read.parquet(f"{root}/user_sketches"), start, end)


# Expected-result SQL (DuckDB over the raw tables registered as views).

_SIGNED_IN_SQL = r"""
SELECT * FROM (
  SELECT user_id, host, referrer, split_part(url, '?', 1) AS path,
         try_strptime(event_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS ts
  FROM web_events
  WHERE user_id IS NOT NULL AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?'))
WHERE ts IS NOT NULL
"""

USER_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
  FROM ({_SIGNED_IN_SQL})),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits,
       count(DISTINCT (host, path)) AS pages, (list(path ORDER BY ts, path))[1] AS landing_path
FROM numbered GROUP BY user_id, visit
"""

USER_ACQUISITION_BY_REFERRER_SQL = f"""
WITH h AS (
  SELECT user_id, ts, CASE WHEN referrer IS NULL THEN 'direct' WHEN contains(referrer, '://')
    THEN regexp_extract(substr(referrer, instr(referrer, '://') + 3), '^[^/?#]*') ELSE referrer END AS source
  FROM ({_SIGNED_IN_SQL})),
u AS (SELECT user_id, (list(source ORDER BY ts, source))[1] AS source, max(ts)::DATE > min(ts)::DATE AS back
      FROM h GROUP BY user_id)
SELECT source, count(*) AS users, count(*) FILTER (WHERE back) AS returned,
       count(*) FILTER (WHERE back) / count(*) AS return_share
FROM u GROUP BY source
"""

SIGNUP_CONVERSION_BY_PAGE_SQL = f"""
WITH h AS ({_SIGNED_IN_SQL}),
s AS (SELECT user_id, min(ts) AS signup FROM h WHERE path = '/signup' GROUP BY user_id),
v AS (SELECT h.user_id, host, path, any_value(signup) AS signup FROM h LEFT JOIN s USING (user_id)
      GROUP BY ALL HAVING any_value(signup) IS NULL OR min(ts) < any_value(signup))
SELECT host, path, count(*) AS visitors, count(signup) AS signed_up, count(signup) / count(*) AS signup_share
FROM v GROUP BY host, path
"""

DEVICE_TRAFFIC_DASHBOARD_SQL = """
WITH h AS (SELECT row_number() OVER () AS hit, user_id, device_id FROM web_events),
d AS (SELECT DISTINCT device_id, browser_type, os_type, device_type FROM devices),
j AS (SELECT * FROM h JOIN d USING (device_id)),
g AS (
  SELECT hit, user_id, 'overall' AS level, '(overall)' AS browser_type, '(overall)' AS os_type, '(overall)' AS device_type FROM j
  UNION SELECT hit, user_id, 'browser', browser_type, '(overall)', '(overall)' FROM j WHERE browser_type IS NOT NULL
  UNION SELECT hit, user_id, 'os', '(overall)', os_type, '(overall)' FROM j
  UNION SELECT hit, user_id, 'device', '(overall)', '(overall)', device_type FROM j
  UNION SELECT hit, user_id, 'browser_os_device', browser_type, os_type, device_type FROM j WHERE browser_type IS NOT NULL)
SELECT level, browser_type, os_type, device_type, count(*) AS hits, count(DISTINCT user_id) AS users
FROM g GROUP BY ALL
"""
