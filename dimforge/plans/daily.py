"""The daily entry point for web activity: one day's load, the three
incremental state updates and their validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import event_instant
from dimforge.operators.checks import repeated_key_count
from dimforge.plans.web import (STEP_DAY, array_metrics_step, hits, user_devices_cumulated_step,
                                users_cumulated_step)
from dimforge.session import work_root
from dimforge.sources.storage import overwrite_partition


def load_day(spark: SparkSession, data_dir: str, day: dt.date, root: str) -> DataFrame:
    """Write the day's hits with readable times to ``web_events`` (partition
    event_day = day only) and return that partition.  Rows with unreadable
    times belong to no day; the full load job quarantines them."""
    parsed = (hits(spark, data_dir, day, day).withColumn("event_ts", event_instant("event_time"))
              .withColumnRenamed("day", "event_day"))
    clean = parsed.where(F.col("event_day") == F.lit(day)).select(
        "url", "referrer", "user_id", "device_id", "host", "event_ts", "event_day")
    overwrite_partition(clean, f"{root}/web_events", "event_day", day)
    return spark.read.parquet(f"{root}/web_events").where(F.col("event_day") == F.lit(day))


def daily_events_refresh(spark: SparkSession, data_dir: str, day: dt.date = STEP_DAY,
                         root: str | None = None) -> DataFrame:
    """Load day ``day``'s hits, advance ``users_cumulated``,
    ``user_devices_cumulated`` and ``array_metrics`` by that day, and check
    each output's key.  Returns one row per table: rows written for the day
    and repeated keys (0 when valid).  Rerunning the day is safe: every
    write replaces that day's partition or commits a new table version.
    """
    root = root or work_root(spark, "daily_events_refresh")
    loaded = load_day(spark, data_dir, day, root)
    # The steps read the loaded day partition, not the raw table.
    day_hits = loaded.select("user_id", "device_id", F.col("event_day").alias("day"))
    outputs = [
        ("web_events", loaded, None),
        ("users_cumulated", users_cumulated_step(spark, data_dir, day, root, day_hits), ["user_id", "date"]),
        ("user_devices_cumulated", user_devices_cumulated_step(spark, data_dir, day, root, day_hits),
         ["user_id", "browser_type", "date"]),
        ("array_metrics", array_metrics_step(spark, data_dir, day, root, day_hits),
         ["user_id", "month_start", "metric_name"]),
    ]
    rows = []
    for name, df, keys in outputs:
        n = df.count()
        bad = repeated_key_count(df, keys).first()[0] if keys else 0
        rows.append((name, day, n, bad))
    return spark.createDataFrame(rows, "table_name string, day date, rows long, repeated_keys long")
