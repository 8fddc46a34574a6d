"""Web activity jobs from ``web_events`` (hits) and ``devices``.

A hit's day is the calendar day of its event time, read as UTC text with or
without a fraction; hits whose time is NULL or unreadable are ignored (or,
in the load job, quarantined).  Signed-in activity needs a non-NULL user id.
A hit's browser comes from ``devices``; a device listed with several
browsers counts for each, and hits of unknown devices drop out.

Hits are first reduced to distinct (user, device, day) with map-side
partial aggregation, so a user who makes a third of all hits costs one row
per day and partition before any shuffle or join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import event_day, event_instant
from dimforge.operators.activity import (activity_flags, activity_lists, cohort_retention,
                                         datelist_backfill, datelist_bits, datelist_snapshot,
                                         datelist_step, day_n_retention, growth_states,
                                         rolling_active_counts)
from dimforge.operators.checks import record_key_check
from dimforge.operators.metrics import (daily_counts, metric_array_step, metric_array_sum,
                                        metric_array_to_daily, metric_arrays)
from dimforge.plans.common import in_even_tasks, raw, write_partitioned
from dimforge.session import work_root
from dimforge.sources.storage import commit_version, has_partition, overwrite_partition, overwrite_partitions, read_current

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
STEP_DAY = dt.date(2023, 1, 10)
USER = ["user_id"]
USER_BROWSER = ["user_id", "browser_type"]
SITE_HITS, API_HITS = "site_hits", "api_hits"
METRIC_COLUMNS = ["user_id", "month_start", "metric_name", "metric_array"]


def hits(spark: SparkSession, data_dir: str, first: dt.date | None = None,
         last: dt.date | None = None) -> DataFrame:
    """Raw hits with their UTC day (NULL when the time is unreadable), of all
    days or of ``first`` to ``last``.  Times are ISO text, so the range is also
    a text range, which the file scan applies before any parsing."""
    events = raw(spark, data_dir, "web_events")
    if first and last:
        events = events.where((F.col("event_time") >= first.isoformat())
                              & (F.col("event_time") < (last + dt.timedelta(days=1)).isoformat()))
    return events.withColumn("day", event_day("event_time"))


def user_days(spark: SparkSession, data_dir: str, first: dt.date | None = None,
              last: dt.date | None = None) -> DataFrame:
    """Hits reduced to (user_id, day) columns for signed-in activity."""
    return hits(spark, data_dir, first, last).select("user_id", "day")


def browser_days(spark: SparkSession, data_dir: str, day_hits: DataFrame | None = None,
                 first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Distinct (user_id, browser_type, day) of signed-in hits on known devices.

    ``day_hits`` (columns user_id, device_id, day) replaces the raw hits, for
    callers that already hold a parsed day of hits.
    """
    h = day_hits if day_hits is not None else hits(spark, data_dir, first, last)
    visits = (h.where(F.col("user_id").isNotNull() & F.col("day").isNotNull()
                      & F.col("device_id").isNotNull())
              .select("user_id", "device_id", "day").distinct())
    devices = (raw(spark, data_dir, "devices").where(F.col("browser_type").isNotNull())
               .select("device_id", "browser_type").distinct())
    return visits.join(devices, "device_id").select("user_id", "browser_type", "day").distinct()


def _user_lists(spark, data_dir, start=MONTH_START, end=MONTH_END, day_hits=None):
    days = user_days(spark, data_dir, start, end) if day_hits is None else day_hits.select("user_id", "day")
    return activity_lists(days, USER, "day", start, end)


def _browser_lists(spark, data_dir, start=MONTH_START, end=MONTH_END, day_hits=None):
    return activity_lists(browser_days(spark, data_dir, day_hits, start, end), USER_BROWSER, "day", start, end)


# Activity date lists ---------------------------------------------------------

def users_cumulated_backfill(spark: SparkSession, data_dir: str, root: str | None = None,
                             day_hits: DataFrame | None = None) -> DataFrame:
    """Every daily per-user date-list snapshot of the month in one pass,
    written as ``users_cumulated`` partitioned by date.

    ``day_hits`` (user_id, device_id, day), when given, supplies all parsed
    hits, e.g. a read of the loaded table."""
    lists = in_even_tasks(_user_lists(spark, data_dir, day_hits=day_hits), raw(spark, data_dir, "web_events").count(), USER)
    rows = datelist_backfill(lists, USER, MONTH_END, "dates_active")
    return write_partitioned(spark, rows, "users_cumulated", "users_cumulated", "date",
                             ["user_id", "dates_active", "date"], root)


def user_devices_cumulated_backfill(spark: SparkSession, data_dir: str, root: str | None = None,
                                    day_hits: DataFrame | None = None) -> DataFrame:
    """Every daily per-user, per-browser date-list snapshot of the month,
    written as ``user_devices_cumulated`` partitioned by date; key violations
    are written to ``_key_violations`` (``day_hits`` as in
    :func:`users_cumulated_backfill`)."""
    root = root or work_root(spark, "user_devices_cumulated")
    lists = in_even_tasks(_browser_lists(spark, data_dir, day_hits=day_hits), raw(spark, data_dir, "web_events").count(), USER_BROWSER)
    rows = datelist_backfill(lists, USER_BROWSER, MONTH_END, "device_activity_datelist")
    out = write_partitioned(spark, rows, "user_devices_cumulated", "user_devices_cumulated", "date",
                            ["user_id", "browser_type", "device_activity_datelist", "date"], root)
    record_key_check(out, ["user_id", "browser_type", "date"], "user_devices_cumulated",
                     f"{root or work_root(spark, 'user_devices_cumulated')}/_key_violations")
    return out



def _datelist_step_job(spark, path, lists_fn, active_today: DataFrame, keys, list_col, day):
    """Read partition ``day - 1`` (materialising that snapshot when the table
    lacks it), advance it by ``day`` and overwrite partition ``day`` only."""
    prev_day = day - dt.timedelta(days=1)
    prior = None
    if prev_day >= MONTH_START:
        if not has_partition(spark, path, "date", prev_day):
            overwrite_partition(datelist_snapshot(lists_fn(), keys, prev_day, list_col), path, "date", prev_day)
        prior = spark.read.parquet(path).where(F.col("date") == F.lit(prev_day))
    step = datelist_step(prior, active_today, keys, day, list_col)
    overwrite_partition(step, path, "date", day)
    return spark.read.parquet(path).where(F.col("date") == F.lit(day)).select(*keys, list_col, "date")


def users_cumulated_step(spark: SparkSession, data_dir: str, day: dt.date = STEP_DAY,
                         root: str | None = None, day_hits: DataFrame | None = None) -> DataFrame:
    """Advance ``users_cumulated`` by one day; rerunning the day changes nothing.

    ``day_hits`` (user_id, device_id, day), when given, supplies the day's
    parsed hits, e.g. a pruned read of the loaded day partition.
    """
    path = f"{root or work_root(spark, 'users_cumulated')}/users_cumulated"
    source = day_hits if day_hits is not None else user_days(spark, data_dir, day, day)
    today = source.where(F.col("user_id").isNotNull() & (F.col("day") == F.lit(day))).select(*USER)
    return _datelist_step_job(spark, path, lambda: _user_lists(spark, data_dir, MONTH_START, day),
                              today, USER, "dates_active", day)


def user_devices_cumulated_step(spark: SparkSession, data_dir: str, day: dt.date = STEP_DAY,
                                root: str | None = None, day_hits: DataFrame | None = None) -> DataFrame:
    """Advance ``user_devices_cumulated`` by one day (``day_hits`` as in
    :func:`users_cumulated_step`)."""
    path = f"{root or work_root(spark, 'user_devices_cumulated')}/user_devices_cumulated"
    today = (browser_days(spark, data_dir, day_hits, day, day).where(F.col("day") == F.lit(day))
             .select(*USER_BROWSER))
    return _datelist_step_job(spark, path, lambda: _browser_lists(spark, data_dir, MONTH_START, day),
                              today, USER_BROWSER, "device_activity_datelist", day)


def _bits(snapshot: DataFrame, keys: list[str], list_col: str, as_of: dt.date) -> DataFrame:
    bits = datelist_bits(list_col, as_of)
    return snapshot.select(*keys, bits.alias("datelist_int")).select(
        *keys, "datelist_int", *activity_flags("datelist_int"))


def user_activity_bits(spark: SparkSession, data_dir: str, as_of: dt.date = MONTH_END) -> DataFrame:
    """Last 31 days of activity per user packed into 32 bits, with monthly
    and weekly flags, read from the date-list snapshot of ``as_of``."""
    snap = datelist_snapshot(_user_lists(spark, data_dir), USER, as_of, "dates_active")
    return _bits(snap, USER, "dates_active", as_of)


def user_activity_bits_before_today(spark: SparkSession, data_dir: str, as_of: dt.date = MONTH_END) -> DataFrame:
    """Activity of the 30 days before ``as_of`` per user as a text of 32 bits,
    yesterday first, with flags; the unfinished day ``as_of`` does not count."""
    snap = datelist_snapshot(_user_lists(spark, data_dir), USER, as_of, "dates_active")
    bits = datelist_bits("dates_active", as_of, include_today=False)
    text = F.lpad(F.bin(bits), 32, "0")
    return snap.select("user_id", text.alias("datelist_bits"), text.contains("1").alias("monthly_active"),
                       F.substring(text, 1, 7).contains("1").alias("weekly_active"))


def user_browser_activity_bits(spark: SparkSession, data_dir: str,
                               as_of: dt.date = MONTH_END) -> DataFrame:
    """Activity bitmap and flags per user and browser as of ``as_of``."""
    snap = datelist_snapshot(_browser_lists(spark, data_dir), USER_BROWSER, as_of,
                             "device_activity_datelist")
    return _bits(snap, USER_BROWSER, "device_activity_datelist", as_of)


def user_devices_weekly_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, browser and week (weeks start on Monday) of the month's
    activity: a 7-bit encoding with Monday as the leftmost bit (64) and
    Sunday as bit 1, and the number of active days.  Days are distinct per
    group, so the sum of the day bits is their bitwise OR; the sums are
    partially aggregated before the shuffle."""
    days = browser_days(spark, data_dir, None, MONTH_START, MONTH_END)
    week = F.to_date(F.date_trunc("week", F.col("day")))
    bit = F.call_function("shiftleft", F.lit(1), (F.lit(6) - F.datediff(F.col("day"), week)).cast("int"))
    return (days.groupBy("user_id", "browser_type", week.alias("week_start"))
            .agg(F.sum(bit).cast("int").alias("week_bits"), F.count(F.lit(1)).cast("int").alias("active_days")))


# Active-user counts -----------------------------------------------------------

def _signed_in(spark, data_dir):
    return user_days(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct signed-in users per day."""
    return _signed_in(spark, data_dir).groupBy("day").agg(F.count_distinct("user_id").alias("users"))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct signed-in users per day (HyperLogLog++, about 1%
    relative error, fixed memory per day)."""
    return (_signed_in(spark, data_dir).groupBy("day")
            .agg(F.approx_count_distinct("user_id", 0.01).alias("users")))


def dau_wau_mau(spark: SparkSession, data_dir: str, start: dt.date = MONTH_START,
                end: dt.date = MONTH_END) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for each day of the
    range; earlier activity counts toward the trailing windows."""
    history_start = start - dt.timedelta(days=29)  # the longest window reaches back 29 days
    lists = activity_lists(user_days(spark, data_dir, history_start, end), USER, "day", history_start, end)
    return rolling_active_counts(lists, spark, start, end, {"dau": 1, "wau": 7, "mau": 30})


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per day in each growth state: new, retained, resurrected,
    churned or stale."""
    states = growth_states(_user_lists(spark, data_dir), MONTH_END)
    return states.groupBy("day", "state").agg(F.count(F.lit(1)).alias("users"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention of the month's cohorts by first active day."""
    return cohort_retention(_user_lists(spark, data_dir), MONTH_END)


def user_devices_cumulated_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per browser, day-N retention of the users first seen on that browser
    during the month, pooled over their first days (see
    :func:`day_n_retention`)."""
    return day_n_retention(_browser_lists(spark, data_dir), ["browser_type"], MONTH_END)


def daily_hits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per signed-in user per day, repeated hits included."""
    return daily_counts(user_days(spark, data_dir), USER, "day").select("user_id", "day", "hits")


def url_hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct signed-in users per day, host and path (the url
    without its query string)."""
    h = hits(spark, data_dir).where(F.col("day").isNotNull())
    return (h.groupBy("day", "host", F.substring_index("url", "?", 1).alias("path"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("users")))


def approx_monthly_users_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per browser over the month."""
    rows = browser_days(spark, data_dir, None, MONTH_START, MONTH_END)
    return rows.groupBy("browser_type").agg(F.approx_count_distinct("user_id", 0.01).alias("users"))


# Monthly metric arrays ---------------------------------------------------------

def _site_daily(spark, data_dir, first=MONTH_START, last=MONTH_END):
    return daily_counts(user_days(spark, data_dir, first, last), USER, "day")


def build_metric_arrays(spark: SparkSession, data_dir: str, through: dt.date = MONTH_END,
                        day_hits: DataFrame | None = None) -> DataFrame:
    daily = _site_daily(spark, data_dir) if day_hits is None else daily_counts(day_hits, USER, "day")
    return metric_arrays(daily, USER, "day", "hits", MONTH_START, through,
                         SITE_HITS).select(*METRIC_COLUMNS)


def array_metrics_backfill(spark: SparkSession, data_dir: str, through: dt.date = MONTH_END,
                           root: str | None = None, day_hits: DataFrame | None = None) -> DataFrame:
    """Each user's array of daily hits for the month in one pass, written as
    ``array_metrics`` partitioned by month_start (``day_hits`` as in
    :func:`users_cumulated_backfill`)."""
    return write_partitioned(spark, build_metric_arrays(spark, data_dir, through, day_hits), "array_metrics",
                             "array_metrics", "month_start", METRIC_COLUMNS, root)


def array_metrics_step(spark: SparkSession, data_dir: str, day: dt.date = STEP_DAY,
                       root: str | None = None, day_hits: DataFrame | None = None) -> DataFrame:
    """Upsert one day's hit counts into ``array_metrics`` by day-of-month slot.

    Each month of the table is versioned on its own (folder
    ``month_start=<month>``): a run reads the month's current version (seeded
    with the arrays through the previous day when empty), and commits a new
    one, so a day rewrites only its month, and a rerun of the day or a late
    run of a skipped day gives the same rows.
    """
    month = day.replace(day=1)
    table = f"{root or work_root(spark, 'array_metrics')}/array_metrics/month_start={month.isoformat()}"
    prior = read_current(spark, table)
    if prior is None and day > month:
        seed = metric_arrays(_site_daily(spark, data_dir, month, day), USER, "day", "hits", month,
                             day - dt.timedelta(days=1), SITE_HITS).select(*METRIC_COLUMNS)
        prior = commit_version(spark, table, seed, note=f"seed through {day - dt.timedelta(days=1)}")
    source = day_hits.select("user_id", "day") if day_hits is not None else user_days(spark, data_dir, day, day)
    today = daily_counts(source.where(F.col("day") == F.lit(day)), USER, "day")
    merged = metric_array_step(prior, today, USER, "hits", day, month, SITE_HITS)
    out = commit_version(spark, table, merged.select(*METRIC_COLUMNS), note=f"day {day}")
    return out.where(F.col("metric_name") == SITE_HITS).select(*METRIC_COLUMNS)


def array_metrics_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot-by-slot totals of the month's arrays, one row per metric and day."""
    totals = metric_array_sum(build_metric_arrays(spark, data_dir))
    return metric_array_to_daily(totals).select("metric_name", "day", "value")


def array_metrics_two_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrays of all hits and of hits on 'api.' hosts, keyed by metric."""
    h = hits(spark, data_dir, MONTH_START, MONTH_END).select("user_id", "day", "host")
    site = daily_counts(h, USER, "day")
    api = daily_counts(h.where(F.col("host").startswith("api.")), USER, "day")
    return (metric_arrays(site, USER, "day", "hits", MONTH_START, MONTH_END, SITE_HITS)
            .unionByName(metric_arrays(api, USER, "day", "hits", MONTH_START, MONTH_END, API_HITS))
            .select(*METRIC_COLUMNS))


# Validated load ------------------------------------------------------------------

def write_hits(loaded: DataFrame, rows: int, path: str, rows_per_task: int = 1_000_000) -> None:
    """Write clean hits, at most ``rows`` of them, as the days they hold.

    A task sorts its hits by day before it writes them.  Each gets a span of
    time with about ``rows_per_task`` hits, so its memory does not grow with the
    table, and it writes few files."""
    tasks = max(loaded.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
    overwrite_partitions(loaded.repartitionByRange(tasks, "event_ts", "url"), path, "event_day")


def web_events_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load hits with the declared schema, parse event times, quarantine rows
    with NULL or unreadable times (with a reason) and write the clean hits
    partitioned by event day; a one-row report holds the counts."""
    root = root or work_root(spark, "web_events_load")
    events = raw(spark, data_dir, "web_events")
    parsed = (events.withColumn("event_ts", event_instant("event_time"))
              .withColumn("event_day", event_day("event_time"))
              .withColumn("reason", F.when(F.col("event_time").isNull(), F.lit("null_event_time"))
                          .when(F.col("event_ts").isNull(), F.lit("unreadable_event_time"))))
    columns = ["url", "referrer", "user_id", "device_id", "host", "event_ts", "event_day"]
    n_read = events.count()     # from the file footers; shows a lost row
    parsed.where(F.col("reason").isNotNull()).select(*events.columns, "reason") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    write_hits(parsed.where(F.col("reason").isNull()).select(*columns), n_read, f"{root}/web_events")
    written = spark.read.parquet(f"{root}/web_events")
    n_written = written.count()
    n_quarantined = spark.read.parquet(f"{root}/quarantine").count()
    spark.createDataFrame([(n_read, n_written, n_quarantined)],
                          "read long, written long, quarantined long") \
        .write.mode("overwrite").json(f"{root}/_report")
    return written.select(*columns)


# Expected-result SQL (DuckDB over the raw tables registered as views).

_HITS_SQL = r"""
SELECT *, CAST(try_strptime(event_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS DATE) AS day
FROM web_events
WHERE regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
"""

_ACTIVE_SQL = f"""
SELECT DISTINCT user_id, day FROM ({_HITS_SQL})
WHERE user_id IS NOT NULL AND day IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
"""

_BROWSER_ACTIVE_SQL = f"""
SELECT DISTINCT h.user_id, d.browser_type, h.day
FROM ({_HITS_SQL}) h JOIN (SELECT DISTINCT device_id, browser_type FROM devices
                           WHERE browser_type IS NOT NULL) d ON h.device_id = d.device_id
WHERE h.user_id IS NOT NULL AND h.day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
"""

_CALENDAR_SQL = "SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-02-01', INTERVAL 1 DAY)"


def _datelist_sql(active: str, keys: str, list_name: str, only_date: str | None = None) -> str:
    where = f"WHERE c.date = DATE '{only_date}'" if only_date else ""
    return f"""
WITH a AS ({active}),
f AS (SELECT {keys}, min(day) AS first_day FROM a GROUP BY ALL),
s AS (SELECT f.*, c.date FROM f JOIN ({_CALENDAR_SQL}) c ON c.date >= f.first_day {where.replace('WHERE', 'AND')})
SELECT {', '.join('s.' + k.strip() for k in keys.split(','))},
       list(a.day ORDER BY a.day) AS {list_name}, s.date
FROM s JOIN a ON {' AND '.join(f's.{k.strip()} = a.{k.strip()}' for k in keys.split(','))} AND a.day <= s.date
GROUP BY ALL
"""


USERS_CUMULATED_BACKFILL_SQL = _datelist_sql(_ACTIVE_SQL, "user_id", "dates_active")
USERS_CUMULATED_STEP_SQL = _datelist_sql(_ACTIVE_SQL, "user_id", "dates_active", "2023-01-10")
USER_DEVICES_CUMULATED_BACKFILL_SQL = _datelist_sql(_BROWSER_ACTIVE_SQL, "user_id, browser_type",
                                                    "device_activity_datelist")
USER_DEVICES_CUMULATED_STEP_SQL = _datelist_sql(_BROWSER_ACTIVE_SQL, "user_id, browser_type",
                                                "device_activity_datelist", "2023-01-10")


def _bits_sql(active: str, keys: str) -> str:
    return f"""
WITH a AS ({active}),
b AS (SELECT {keys}, CAST(sum(CAST(pow(2, 31 - (DATE '2023-01-31' - day)) AS BIGINT)) AS BIGINT) AS datelist_int,
             CAST(count(*) AS INTEGER) AS active_days,
             bool_or(DATE '2023-01-31' - day <= 6) AS weekly_active
      FROM a WHERE DATE '2023-01-31' - day BETWEEN 0 AND 30 GROUP BY ALL),
u AS (SELECT DISTINCT {keys} FROM a)
SELECT {', '.join('u.' + k.strip() for k in keys.split(','))}, coalesce(datelist_int, 0) AS datelist_int,
       coalesce(active_days, 0) AS active_days, coalesce(active_days, 0) > 0 AS monthly_active,
       coalesce(weekly_active, false) AS weekly_active
FROM u LEFT JOIN b USING ({keys})
"""


USER_ACTIVITY_BITS_SQL = _bits_sql(_ACTIVE_SQL, "user_id")
USER_BROWSER_ACTIVITY_BITS_SQL = _bits_sql(_BROWSER_ACTIVE_SQL, "user_id, browser_type")

USER_ACTIVITY_BITS_BEFORE_TODAY_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, date_diff('day', day, DATE '2023-01-31') AS age FROM ({_HITS_SQL})
           WHERE user_id IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
b AS (SELECT user_id, string_agg(CASE WHEN k IN (SELECT age FROM a x WHERE x.user_id = u.user_id)
                                      AND k <= 30 THEN '1' ELSE '0' END, '' ORDER BY k) AS bits
      FROM (SELECT DISTINCT user_id FROM a) u, range(1, 33) r(k) GROUP BY user_id)
SELECT user_id, bits AS datelist_bits, contains(bits, '1') AS monthly_active,
       contains(left(bits, 7), '1') AS weekly_active FROM b
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT day, count(DISTINCT user_id) AS users FROM ({_HITS_SQL})
WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY day
"""

DAU_WAU_MAU_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, day FROM ({_HITS_SQL}) WHERE user_id IS NOT NULL AND day IS NOT NULL)
SELECT c.date AS day,
       count(DISTINCT a.user_id) FILTER (WHERE a.day = c.date) AS dau,
       count(DISTINCT a.user_id) FILTER (WHERE a.day > c.date - 7) AS wau,
       count(DISTINCT a.user_id) AS mau
FROM ({_CALENDAR_SQL}) c LEFT JOIN a ON a.day <= c.date AND a.day > c.date - 30
GROUP BY c.date
"""

USER_GROWTH_ACCOUNTING_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY 1),
g AS (
  SELECT c.date AS day, f.user_id, f.first_day,
         EXISTS (SELECT 1 FROM a WHERE a.user_id = f.user_id AND a.day = c.date) AS today,
         EXISTS (SELECT 1 FROM a WHERE a.user_id = f.user_id AND a.day = c.date - 1) AS yesterday
  FROM f JOIN ({_CALENDAR_SQL}) c ON c.date >= f.first_day)
SELECT day, CASE WHEN first_day = day THEN 'new' WHEN today AND yesterday THEN 'retained'
                 WHEN today THEN 'resurrected' WHEN yesterday THEN 'churned' ELSE 'stale' END AS state,
       count(*) AS users
FROM g GROUP BY ALL
"""

USER_COHORT_RETENTION_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY 1),
sz AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY 1),
grid AS (SELECT sz.*, CAST(n.range AS INTEGER) AS day_n FROM sz
         JOIN range(0, 31) n ON n.range <= DATE '2023-01-31' - sz.cohort_day),
act AS (SELECT f.cohort_day, CAST(a.day - f.cohort_day AS INTEGER) AS day_n, count(*) AS active_users
        FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_day, g.day_n, g.cohort_users, coalesce(act.active_users, 0) AS active_users,
       coalesce(act.active_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN act USING (cohort_day, day_n)
"""

USER_DEVICES_CUMULATED_RETENTION_SQL = f"""
WITH a AS ({_BROWSER_ACTIVE_SQL}),
f AS (SELECT user_id, browser_type, min(day) AS first_day FROM a GROUP BY 1, 2),
el AS (SELECT f.browser_type, CAST(n.range AS INTEGER) AS day_n, count(*) AS eligible_users
       FROM f JOIN range(0, 31) n ON n.range <= DATE '2023-01-31' - f.first_day GROUP BY 1, 2),
act AS (SELECT f.browser_type, CAST(a.day - f.first_day AS INTEGER) AS day_n, count(*) AS retained_users
        FROM a JOIN f USING (user_id, browser_type) GROUP BY 1, 2)
SELECT el.browser_type, el.day_n, el.eligible_users, coalesce(act.retained_users, 0) AS retained_users,
       coalesce(act.retained_users, 0) / el.eligible_users AS retention
FROM el LEFT JOIN act USING (browser_type, day_n)
"""

DAILY_HITS_PER_USER_SQL = f"""
SELECT user_id, day, count(*) AS hits FROM ({_HITS_SQL})
WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""


def _arrays_sql(through: str, metric: str = "site_hits", host_filter: str = "true") -> str:
    return f"""
WITH d AS (SELECT user_id, day, count(*) AS hits FROM ({_HITS_SQL})
           WHERE user_id IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '{through}'
             AND {host_filter} GROUP BY 1, 2),
u AS (SELECT DISTINCT user_id FROM d),
grid AS (SELECT u.user_id, s.range AS slot FROM u
         JOIN range(1, DATE '{through}' - DATE '2023-01-01' + 2) s ON true)
SELECT g.user_id, DATE '2023-01-01' AS month_start, '{metric}' AS metric_name,
       list(CAST(coalesce(d.hits, 0) AS DOUBLE) ORDER BY g.slot) AS metric_array
FROM grid g LEFT JOIN d ON d.user_id = g.user_id AND d.day = DATE '2023-01-01' + CAST(g.slot - 1 AS INTEGER)
GROUP BY g.user_id
"""


ARRAY_METRICS_BACKFILL_SQL = _arrays_sql("2023-01-31")
ARRAY_METRICS_STEP_SQL = _arrays_sql("2023-01-10")
ARRAY_METRICS_TWO_METRICS_SQL = (
    "SELECT * FROM (" + _arrays_sql("2023-01-31") + ") UNION ALL SELECT * FROM ("
    + _arrays_sql("2023-01-31", "api_hits", "starts_with(host, 'api.')") + ")")

ARRAY_METRICS_DAILY_TOTALS_SQL = f"""
WITH d AS (SELECT day, count(*) AS hits FROM ({_HITS_SQL})
           WHERE user_id IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY 1)
SELECT 'site_hits' AS metric_name, c.date AS day, CAST(coalesce(d.hits, 0) AS DOUBLE) AS value
FROM ({_CALENDAR_SQL}) c LEFT JOIN d ON d.day = c.date
"""

URL_HITS_BY_DAY_SQL = f"""
SELECT day, host, split_part(url, '?', 1) AS path, count(*) AS hits, count(DISTINCT user_id) AS users
FROM ({_HITS_SQL}) WHERE day IS NOT NULL GROUP BY 1, 2, 3
"""

WEB_EVENTS_LOAD_SQL = r"""
SELECT url, referrer, user_id, device_id, host,
       try_strptime(event_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS event_ts,
       CAST(try_strptime(event_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS DATE) AS event_day
FROM web_events
WHERE regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  AND try_strptime(event_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
"""

USER_DEVICES_DATELIST_AT_MONTH_END_SQL = _datelist_sql(_BROWSER_ACTIVE_SQL, "user_id, browser_type",
                                                       "device_activity_datelist", "2023-01-31")

USER_DEVICES_WEEKLY_BITS_SQL = f"""
WITH a AS ({_BROWSER_ACTIVE_SQL})
SELECT user_id, browser_type, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(sum(CAST(pow(2, 6 - (day - CAST(date_trunc('week', day) AS DATE))) AS INTEGER)) AS INTEGER)
         AS week_bits,
       CAST(count(*) AS INTEGER) AS active_days
FROM a GROUP BY 1, 2, 3
"""
