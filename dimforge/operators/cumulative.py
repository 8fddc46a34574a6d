"""Cumulative dimensions: one row per entity per period, carrying its history.

The classic way to build such a table is a period spine joined to the facts
and a running ``array_agg`` window.  Here every entity's facts are gathered
once (one shuffle by entity key, with map-side partial aggregation) into a
sorted array, and each period's row is derived from that array with
higher-order functions after a local ``explode`` of the period range.  That
needs no join, no window and no second shuffle, and an entity's work is
bounded by its own number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import DEFAULT_TIER, classify


def period_spine(df: DataFrame, keys: Sequence[str], period: str, start: int, end: int,
                 first_col: str = "first_period", has_row_col: str = "has_row") -> DataFrame:
    """One row per entity and period from its first period (not before
    ``start``) through ``end``; entities first seen after ``end`` give none.

    ``has_row_col`` tells whether the entity has a fact in that period.
    """
    per_key = (df.where(F.col(period).isNotNull())
               .groupBy(*keys)
               .agg(F.min(period).alias(first_col),
                    F.array_sort(F.collect_set(period)).alias("_periods")))
    return (per_key.where(F.col(first_col) <= F.lit(end))
            .withColumn(period, F.explode(F.sequence(F.greatest(F.col(first_col), F.lit(start)),
                                                     F.lit(end))))
            .select(*keys, period, first_col,
                    F.array_contains("_periods", F.col(period)).alias(has_row_col)))


def static_attributes(df: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Each attribute's greatest non-NULL value per entity, over all its rows."""
    return df.groupBy(*keys).agg(*[F.max(a).alias(a) for a in attrs])


def running_history(df: DataFrame, keys: Sequence[str], period: str, fields: Sequence[str],
                    start: int, end: int, history_col: str = "history",
                    current_col: str = "current_period") -> DataFrame:
    """Per entity and period from its first period (not before ``start``)
    through ``end``: the distinct fact structs up to and including the
    period, sorted by their fields (the first field must be the period).
    Idle periods repeat the previous history."""
    assert fields[0] == period, "the history struct must start with the period"
    per_key = (df.where(F.col(period).isNotNull()).groupBy(*keys)
               .agg(F.array_sort(F.collect_set(F.struct(*[F.col(f) for f in fields]))).alias("_facts")))
    first = F.col("_facts").getItem(0).getField(period)
    rows = (per_key.where(first <= F.lit(end))
            .withColumn(current_col, F.explode(F.sequence(F.greatest(first, F.lit(start)), F.lit(end)))))
    return rows.select(*keys, F.col(current_col),
                       F.filter("_facts", lambda x: x.getField(period) <= F.col(current_col)).alias(history_col))


def activity_recency(df: DataFrame, keys: Sequence[str], period: str, present: str,
                     recency_col: str = "periods_since_last", active_col: str = "is_active") -> DataFrame:
    """Add whether the entity has a fact in the period and how many periods
    have passed since its latest fact (NULL before the first one)."""
    w = (Window.partitionBy(*keys).orderBy(period)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_seen = F.max(F.when(F.col(present), F.col(period))).over(w)
    return (df.withColumn(active_col, F.coalesce(F.col(present), F.lit(False)))
            .withColumn(recency_col, F.col(period) - last_seen))


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def cumulative_dimension(facts: DataFrame, keys: Sequence[str], period: str,
                         fields: Sequence[str], static: Sequence[str], metric: str,
                         bounds: Sequence[tuple[float, str]], start: int, end: int,
                         history_col: str, class_col: str, recency_col: str,
                         current_col: str, active_col: str = "is_active") -> DataFrame:
    """Cumulative dimension for sources with one fact per entity and period.

    ``fields`` name the struct kept in the history; the first must be the
    period.  Repeated facts count once; the history is sorted by the struct's
    fields.  The class comes from ``metric`` of the latest fact (a NULL metric
    gives the default class), ``recency_col`` counts periods since the latest
    fact and ``active_col`` says whether the period has a fact.
    """
    assert fields[0] == period, "the history struct must start with the period"
    hist = F.col("_facts")
    per_key = (facts.where(F.col(period).isNotNull())
               .groupBy(*keys)
               .agg(F.array_sort(F.collect_set(F.struct(*[F.col(f) for f in fields]))).alias("_facts"),
                    *[F.max(a).alias(a) for a in static]))
    first = hist.getItem(0).getField(period)
    rows = (per_key.where(first <= F.lit(end))
            .withColumn(current_col, F.explode(F.sequence(F.greatest(first, F.lit(start)), F.lit(end)))))
    so_far = F.filter(hist, lambda x: x.getField(period) <= F.col(current_col))
    rows = rows.withColumn(history_col, so_far)
    last = _last(F.col(history_col))
    return rows.select(
        *keys, *static, history_col,
        classify(last.getField(metric), bounds).alias(class_col),
        (F.col(current_col) - last.getField(period)).alias(recency_col),
        F.col(current_col),
        (last.getField(period) == F.col(current_col)).alias(active_col))


def _mean(arr: Column, value: str) -> Column:
    """Mean in double of a struct array's non-NULL ``value`` field; NULL if none."""
    acc = F.aggregate(
        arr, F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.when(x.getField(value).isNull(), a).otherwise(
            F.struct((a.getField("s") + x.getField(value).cast("double")).alias("s"),
                     (a.getField("n") + 1).alias("n"))))
    return F.when(acc.getField("n") > 0, acc.getField("s") / acc.getField("n"))


def period_means(items: Column, period: str, value: str) -> Column:
    """Per-period means of ``value`` over a period-sorted struct array, as an
    array of ``struct(period, mean)`` for periods with at least one non-NULL value."""
    rated_periods = F.array_distinct(F.transform(
        F.filter(items, lambda x: x.getField(value).isNotNull()), lambda x: x.getField(period)))
    return F.transform(rated_periods, lambda p: F.struct(
        p.alias(period),
        _mean(F.filter(items, lambda x: x.getField(period) == p), value).alias("mean")))


def gather_items(facts: DataFrame, keys: Sequence[str], item_fields: Sequence[str],
                 latest: Sequence[str] = ()) -> DataFrame:
    """Per entity: the distinct item structs sorted by their fields (period
    first) as ``_items``, and the greatest value of each ``latest`` column."""
    return (facts.groupBy(*keys)
            .agg(F.array_sort(F.collect_set(F.struct(*[F.col(f) for f in item_fields]))).alias("_items"),
                 *[F.max(c).alias(c) for c in latest]))


def cumulative_dimension_multi(facts: DataFrame, keys: Sequence[str], period: str,
                               item_fields: Sequence[str], history_fields: Sequence[str],
                               static: Sequence[str], metric: str,
                               bounds: Sequence[tuple[float, str]], start: int, end: int,
                               history_col: str, class_col: str, current_col: str,
                               active_col: str = "is_active") -> DataFrame:
    """Cumulative dimension for sources with many facts per entity and period.

    Items are the distinct structs of ``item_fields`` (period first, then the
    tie-break), kept in that order; the history holds ``history_fields`` of
    every item up to the period.  The class comes from the mean ``metric`` of
    the latest period that has one, held through periods without.
    """
    per_key = gather_items(facts.where(F.col(period).isNotNull()), keys, item_fields, static)
    items = F.col("_items")
    per_key = per_key.withColumn("_means", period_means(items, period, metric))
    first = items.getItem(0).getField(period)
    rows = (per_key.where(first <= F.lit(end))
            .withColumn(current_col, F.explode(F.sequence(F.greatest(first, F.lit(start)), F.lit(end)))))
    cur = F.col(current_col)
    history = F.transform(F.filter(items, lambda x: x.getField(period) <= cur),
                          lambda x: F.struct(*[x.getField(f).alias(f) for f in history_fields]))
    last_mean = _last(F.filter("_means", lambda m: m.getField(period) <= cur)).getField("mean")
    return rows.select(
        *keys, *static, history.alias(history_col),
        classify(last_mean, bounds).alias(class_col),
        F.exists(items, lambda x: x.getField(period) == cur).alias(active_col),
        cur)


def _yearly(facts: DataFrame, keys: Sequence[str], period: str, item_fields: Sequence[str], metric: str,
            static: Sequence[str] = ()) -> DataFrame:
    """Per entity: its periods in order as ``_periods``, each with the number of
    distinct items and their mean ``metric`` (double; NULL without any), and
    the greatest value of each ``static`` column.  An entity has one small
    struct per period, however many items a period holds."""
    items = facts.where(F.col(period).isNotNull()).groupBy(*keys, period, *item_fields).agg(
        *([F.max(a).alias(a) for a in static] or [F.lit(1).alias("_one")]))
    periods = items.groupBy(*keys, period).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(metric).cast("double")).alias("mean"),
        *[F.max(a).alias(a) for a in static])
    return periods.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(period, "n", "mean"))).alias("_periods"),
        *[F.max(a).alias(a) for a in static])


def _held_mean(period: str, at: Column) -> Column:
    """The mean of the latest period up to ``at`` that has one."""
    return _last(F.filter("_periods", lambda p: (p.getField(period) <= at) & p.getField("mean").isNotNull())
                 ).getField("mean")


def cumulative_states_multi(facts: DataFrame, keys: Sequence[str], period: str, item_fields: Sequence[str],
                            static: Sequence[str], metric: str, bounds: Sequence[tuple[float, str]],
                            start: int, end: int, class_col: str, current_col: str,
                            active_col: str = "is_active") -> DataFrame:
    """:func:`cumulative_dimension_multi` without its history column."""
    first = F.col("_periods").getItem(0).getField(period)
    rows = (_yearly(facts, keys, period, item_fields, metric, static).where(first <= F.lit(end))
            .withColumn(current_col, F.explode(F.sequence(F.greatest(first, F.lit(start)), F.lit(end)))))
    cur = F.col(current_col)
    return rows.select(*keys, *static, classify(_held_mean(period, cur), bounds).alias(class_col),
                       F.exists("_periods", lambda p: p.getField(period) == cur).alias(active_col), cur)


def carry_forward(facts: DataFrame, keys: Sequence[str], period: str, item_fields: Sequence[str],
                  metric: str, end: int, count_col: str, mean_col: str,
                  carried_col: str) -> DataFrame:
    """Per entity and period from its first through ``end``: number of items,
    mean of ``metric`` in the period, and that mean held at the last known
    value through periods without one."""
    first = F.col("_periods").getItem(0).getField(period)
    rows = (_yearly(facts, keys, period, item_fields, metric).where(first <= F.lit(end))
            .withColumn("_at", F.explode(F.sequence(first, F.lit(end)))))
    cur = F.col("_at")
    here = _last(F.filter("_periods", lambda p: p.getField(period) == cur))
    return rows.select(*keys, cur.alias(period), F.coalesce(here.getField("n"), F.lit(0).cast("long")).alias(count_col),
                       here.getField("mean").alias(mean_col), _held_mean(period, cur).alias(carried_col))


def snapshot_at(df: DataFrame, period: str, at: int) -> DataFrame:
    """The dimension as of one period (prunes partitions when read from disk)."""
    return df.where(F.col(period) == F.lit(at))


def cumulative_step(prior: DataFrame, facts_now: DataFrame, keys: Sequence[str], period: str,
                    fields: Sequence[str], static: Sequence[str], metric: str,
                    bounds: Sequence[tuple[float, str]], at: int, history_col: str,
                    class_col: str, recency_col: str, current_col: str,
                    active_col: str = "is_active") -> DataFrame:
    """Advance a one-fact-per-period dimension from period ``at - 1`` to ``at``.

    ``prior`` holds the rows of period ``at - 1``; ``facts_now`` the facts of
    period ``at``.  The period's distinct facts are appended in order, static
    attributes keep the greatest value seen, and idle entities carry over.
    """
    now = (facts_now.where(F.col(period) == F.lit(at))
           .groupBy(*keys)
           .agg(F.array_sort(F.collect_set(F.struct(*[F.col(f) for f in fields]))).alias("_new"),
                *[F.max(a).alias(f"_new_{a}") for a in static]))
    prev = prior.select(*keys, *static, F.col(history_col).alias("_old"))
    joined = prev.join(now, list(keys), "full")
    history = F.concat(F.coalesce(F.col("_old"), F.array()), F.coalesce(F.col("_new"), F.array()))
    rows = joined.select(*keys, *[F.greatest(F.col(a), F.col(f"_new_{a}")).alias(a) for a in static],
                         history.alias(history_col))
    rows = rows.withColumn(history_col, F.col(history_col).cast(prior.schema[history_col].dataType))
    last = _last(F.col(history_col))
    return rows.select(
        *keys, *static, history_col,
        classify(last.getField(metric), bounds).alias(class_col),
        (F.lit(at) - last.getField(period)).alias(recency_col),
        F.lit(at).alias(current_col),
        (last.getField(period) == F.lit(at)).alias(active_col))


def cumulative_multi_step(prior: DataFrame, facts_now: DataFrame, keys: Sequence[str], period: str,
                          item_fields: Sequence[str], history_fields: Sequence[str],
                          static: Sequence[str], metric: str, bounds: Sequence[tuple[float, str]],
                          at: int, history_col: str, class_col: str, current_col: str,
                          active_col: str = "is_active") -> DataFrame:
    """Advance a many-facts-per-period dimension from ``at - 1`` to ``at``.

    The class comes from this period's mean when there is one, otherwise the
    prior row's class; new entities without a rated item get the default.
    """
    now = (gather_items(facts_now.where(F.col(period) == F.lit(at)), keys, item_fields, static)
           .withColumnRenamed("_items", "_new"))
    for a in static:
        now = now.withColumnRenamed(a, f"_new_{a}")
    prev = prior.select(*keys, *static, F.col(history_col).alias("_old"),
                        F.col(class_col).alias("_old_class"))
    joined = prev.join(now, list(keys), "full")
    new_items = F.transform(F.coalesce(F.col("_new"), F.array()),
                            lambda x: F.struct(*[x.getField(f).alias(f) for f in history_fields]))
    history = F.concat(F.coalesce(F.col("_old"), F.array()), new_items)
    mean_now = _mean(F.coalesce(F.col("_new"), F.array()), metric)
    cls = F.when(mean_now.isNotNull(), classify(mean_now, bounds)).otherwise(
        F.coalesce(F.col("_old_class"), F.lit(DEFAULT_TIER)))
    out = joined.select(
        *keys, *[F.greatest(F.col(a), F.col(f"_new_{a}")).alias(a) for a in static],
        history.alias(history_col), cls.alias(class_col),
        (F.size(F.coalesce(F.col("_new"), F.array())) > 0).alias(active_col),
        F.lit(at).alias(current_col))
    return out.withColumn(history_col, F.col(history_col).cast(prior.schema[history_col].dataType))
