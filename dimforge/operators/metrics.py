"""Reduced facts: one array of daily values per entity, month and metric.

Slot i (1-based) of a month's array holds day i's value.  Writes address a
slot by day of month instead of appending, so rerunning a day or loading a
skipped day later gives the same array.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _d(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def daily_counts(events: DataFrame, keys: Sequence[str], day: str, value_col: str = "hits") -> DataFrame:
    """Rows per (keys, day) with no NULL key part and a known day."""
    cond = F.col(day).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond).groupBy(*keys, day).agg(F.count(F.lit(1)).alias(value_col))


def metric_arrays(daily: DataFrame, keys: Sequence[str], day: str, value: str,
                  month_start: dt.date, through: dt.date, metric_name: str,
                  array_col: str = "metric_array") -> DataFrame:
    """One array per entity for the month starting ``month_start``, covering
    days up to ``through``: slot i is day i's value, 0 where none."""
    length = (through - month_start).days + 1
    slot = F.datediff(F.col(day), _d(month_start)) + 1
    per_key = (daily.where((F.col(day) >= _d(month_start)) & (F.col(day) <= _d(through)))
               .groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(F.struct(slot.alias("k"),
                                                               F.col(value).cast("double").alias("v")))).alias("_m")))
    arr = F.transform(F.sequence(F.lit(1), F.lit(length)),
                      lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    return per_key.select(*keys, _d(month_start).alias("month_start"),
                          F.lit(metric_name).alias("metric_name"), arr.alias(array_col))


def metric_array_step(prior: DataFrame | None, daily_today: DataFrame, keys: Sequence[str],
                      value: str, day: dt.date, month_start: dt.date, metric_name: str,
                      array_col: str = "metric_array") -> DataFrame:
    """Write one day's values into the month's arrays: the month is joined to the day once.

    ``daily_today`` holds one row per entity for ``day`` (a repeated key is
    rejected).  Each touched array gets slot ``day - month_start + 1`` set,
    gaps filled with 0 and its length extended as needed; entities without a
    value today get 0 in that slot; rows of other months and metrics are kept.
    """
    slot = (day - month_start).days + 1
    month_key = (F.col("month_start") == _d(month_start)) & (F.col("metric_name") == F.lit(metric_name))
    src = daily_today.select(*keys, F.col(value).cast("double").alias("_today"))
    dup = src.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"daily input repeats key {[dup[0][k] for k in keys]}")
    if prior is None:
        current = src.select(*keys).withColumn(array_col, F.array().cast("array<double>")).limit(0)
        others = None
    else:
        current = prior.where(month_key).select(*keys, array_col)
        others = prior.where(~month_key)
    joined = current.join(src, list(keys), "full")
    old = F.coalesce(F.col(array_col), F.array().cast("array<double>"))
    new = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(slot), F.size(old))),
                      lambda i: F.when(i == F.lit(slot), F.coalesce(F.col("_today"), F.lit(0.0)))
                      .otherwise(F.coalesce(F.try_element_at(old, i), F.lit(0.0))))
    updated = joined.select(*keys, _d(month_start).alias("month_start"),
                            F.lit(metric_name).alias("metric_name"), new.alias(array_col))
    if others is None:
        return updated
    return others.select(*updated.columns).unionByName(updated)


def metric_array_sum(arrays: DataFrame, group: Sequence[str] = ("metric_name", "month_start"),
                     array_col: str = "metric_array") -> DataFrame:
    """Slot-by-slot sums of the arrays in each group, as one array per group.

    Slots are summed with partial aggregation (one row per group and slot
    leaves each task); short arrays add nothing to slots they lack.
    """
    exploded = arrays.select(*group, F.posexplode(array_col).alias("_pos", "_v"))
    sums = exploded.groupBy(*group, "_pos").agg(F.sum("_v").alias("_s"))
    return (sums.groupBy(*group)
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "_s"))).alias("_slots"))
            .select(*group, F.transform("_slots", lambda x: x.getField("_s")).alias(array_col)))


def metric_array_to_daily(arrays: DataFrame, month_col: str = "month_start",
                          array_col: str = "metric_array", day_col: str = "day",
                          value_col: str = "value") -> DataFrame:
    """One row per slot of each array, dated month start + (slot - 1) days."""
    others = [c for c in arrays.columns if c not in (month_col, array_col)]
    return arrays.select(*others, F.col(month_col), F.posexplode(array_col).alias("_pos", value_col)) \
        .select(*others, F.date_add(F.col(month_col), F.col("_pos")).alias(day_col), value_col)
