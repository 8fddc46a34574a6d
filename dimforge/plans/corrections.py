"""Corrections of the stored activity tables when past hits arrive late or turn
out to be no visits: ``users_cumulated``, ``user_devices_cumulated`` and
``array_metrics``.

Only users whose hits changed are computed again.  Their new rows are compared
with the stored ones, and only partitions in which a row differs are written.
A partition is replaced as a whole, so a correction that stopped half way is
repeated as it is and finishes the rest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.activity import activity_lists, datelist_backfill
from dimforge.operators.metrics import daily_counts, metric_arrays
from dimforge.plans.common import in_even_tasks, raw
from dimforge.plans.web import (METRIC_COLUMNS, MONTH_END, MONTH_START, SITE_HITS, USER, USER_BROWSER, array_metrics_backfill,
                                browser_days, hits, user_devices_cumulated_backfill, users_cumulated_backfill, web_events_load,
                                write_hits)
from dimforge.session import work_root
from dimforge.sources.storage import overwrite_partition, overwrite_partitions

CRAWLERS = ("Googlebot", "bingbot")
BROADCAST_IDS = 2_000_000      # ids that are sent to every task (some 60 MB); with more, Spark shuffles
COUNTS = ("rows_before", "rows_after", "rows_added", "rows_removed", "rows_changed")


def _user_tables(spark: SparkSession, data_dir: str, day_hits: DataFrame) -> dict[str, tuple[DataFrame, str, list[str], str]]:
    """The month's rows of each table from ``day_hits`` (user_id, device_id,
    day), with the table's partition column, keys and value column."""
    browsers = browser_days(spark, data_dir, day_hits)
    lists = {"users_cumulated": (day_hits, USER, "dates_active"),
             "user_devices_cumulated": (browsers, USER_BROWSER, "device_activity_datelist")}
    rows = day_hits.count()
    out = {name: (datelist_backfill(in_even_tasks(activity_lists(days, keys, "day", MONTH_START, MONTH_END), rows, keys),
                                    keys, MONTH_END, value),
                  "date", [*keys, "date"], value) for name, (days, keys, value) in lists.items()}
    arrays = metric_arrays(daily_counts(day_hits, USER, "day"), USER, "day", "hits", MONTH_START, MONTH_END, SITE_HITS)
    out["array_metrics"] = (arrays.select(*METRIC_COLUMNS), "month_start", METRIC_COLUMNS[:-1], METRIC_COLUMNS[-1])
    return out


def replace_users(fresh: DataFrame, users: DataFrame, path: str, part: str, keys: list[str], value: str, report: str) -> DataFrame:
    """Give ``users`` the rows of ``fresh`` in the table at ``path``.

    What is compared is written to ``report`` before the table is touched: per
    partition the rows before and after, and how many keys came, went or hold
    another value.  Returns that report."""
    spark = users.sparkSession
    stored = spark.read.parquet(path)
    rows = stored.count()
    old, new = (in_even_tasks(df.select(*keys, F.struct(value).alias(side)), rows, keys) for df, side in (
        (stored.join(users, USER, "left_semi"), "old"), (fresh, "new")))
    pairs = old.join(new, keys, "full").groupBy(part).agg(
        F.count_if(F.col("old").isNull()).alias("rows_added"), F.count_if(F.col("new").isNull()).alias("rows_removed"),
        F.count_if(F.col("old") != F.col("new")).alias("rows_changed"))
    totals = stored.groupBy(part).agg(F.count(F.lit(1)).alias("rows_before"))
    counts = totals.join(pairs, part, "full").na.fill(0).withColumn(
        "rows_after", F.col("rows_before") + F.col("rows_added") - F.col("rows_removed"))
    counts.select(F.col(part).alias("partition_date"), *COUNTS).write.mode("overwrite").parquet(report)
    changed = spark.read.parquet(report).where("rows_added + rows_removed + rows_changed > 0")
    parts = {r.partition_date: r.rows_after for r in changed.collect()}       # one row per partition
    if parts:
        here = F.col(part).isin(*parts)
        kept = stored.where(here).join(users, USER, "left_anti")
        overwrite_partitions(kept.unionByName(fresh.where(here).select(*kept.columns)), path, part)
    for empty in (p for p, rows in parts.items() if not rows):
        overwrite_partition(stored.limit(0), path, part, empty)
    return spark.read.parquet(report)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stored_ids(ids: DataFrame, path: str) -> DataFrame:
    """Distinct ids, written once.  Few of them are broadcast, so that joins
    leave the hits and tables where they are."""
    ids = _stored(ids.distinct(), path)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def correct_users(spark: SparkSession, data_dir: str, all_hits: DataFrame, users: DataFrame, root: str) -> DataFrame:
    """Compute ``users`` again from ``all_hits`` in the three tables below
    ``root``; returns their reports with a ``table_name``."""
    # both are written once: each of the three tables reads them several times
    users = _stored_ids(users.where(F.col("user_id").isNotNull()).select("user_id"), f"{root}/_corrections/_users")
    theirs = _stored(all_hits.select("user_id", "device_id", "day").join(users, USER, "left_semi"), f"{root}/_corrections/_hits")
    reports = [replace_users(fresh, users, f"{root}/{name}", part, keys, value, f"{root}/_corrections/{name}").select(
        F.lit(name).alias("table_name"), "partition_date", *COUNTS)
        for name, (fresh, part, keys, value) in _user_tables(spark, data_dir, theirs).items()]
    return reduce(DataFrame.union, reports)


def repair_day(spark: SparkSession, data_dir: str, day: dt.date, root: str) -> DataFrame:
    """Bring the tables up to date with hits of ``day`` that arrived after later
    days were loaded: per table and partition, the rows added and changed.
    Date lists of earlier days are not written."""
    late = hits(spark, data_dir, day, day).where(F.col("day") == F.lit(day))
    report = correct_users(spark, data_dir, hits(spark, data_dir, MONTH_START, MONTH_END), late, root)
    return report.where("rows_added + rows_changed > 0").select("table_name", "partition_date", "rows_added", "rows_changed")


def remove_crawlers(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Take hits of crawler devices out of the loaded ``web_events`` and the
    three tables: per table, the rows before and after and those changed.  A
    device is a crawler's if any of its rows names one."""
    crawlers = _stored_ids(raw(spark, data_dir, "devices").where(F.col("browser_type").isin(*CRAWLERS)).select("device_id"),
                           f"{root}/_corrections/_crawlers")
    every = hits(spark, data_dir, MONTH_START, MONTH_END)
    report = correct_users(spark, data_dir, every.join(crawlers, "device_id", "left_anti"),
                           every.join(crawlers, "device_id", "left_semi"), root)
    loaded, path = spark.read.parquet(f"{root}/web_events"), f"{root}/_corrections/web_events"
    counts = loaded.join(crawlers.withColumn("crawler", F.lit(True)), "device_id", "left").groupBy("event_day").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("crawler").isNull()).alias("rows_after"))
    counts.write.mode("overwrite").parquet(path)
    changed = {r.event_day: r.rows_after for r in spark.read.parquet(path).where("rows_before > rows_after").collect()}
    if changed:
        write_hits(loaded.where(F.col("event_day").isin(*changed)).join(crawlers, "device_id", "left_anti")
                   .select(*loaded.columns), sum(changed.values()), f"{root}/web_events")
    for empty in (d for d, rows in changed.items() if not rows):
        overwrite_partition(loaded.limit(0), f"{root}/web_events", "event_day", empty)
    both = report.select("table_name", "rows_before", "rows_after", "rows_changed").union(
        spark.read.parquet(path).select(F.lit("web_events"), "rows_before", "rows_after", F.lit(0)))
    tables = spark.createDataFrame([(t,) for t in ("web_events", "users_cumulated", "user_devices_cumulated", "array_metrics")],
                                   "table_name string")
    return tables.join(both, "table_name", "left").groupBy("table_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after", "rows_changed")])


def crawler_traffic_removal(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the hits, build the activity tables from them, and take the crawlers'
    traffic out of all four (see :func:`remove_crawlers`)."""
    root = root or work_root(spark, "crawler_removal")
    loaded = web_events_load(spark, data_dir, root=root)
    day_hits = loaded.select("user_id", "device_id", F.col("event_day").alias("day")).where(
        F.col("day").between(F.lit(MONTH_START), F.lit(MONTH_END)))
    for build in (users_cumulated_backfill, user_devices_cumulated_backfill, array_metrics_backfill):
        build(spark, data_dir, root=root, day_hits=day_hits)
    return remove_crawlers(spark, data_dir, root)
