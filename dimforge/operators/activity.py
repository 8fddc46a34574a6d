"""Activity date lists, their 32-bit encoding and active-user counts.

An entity's active days inside a fixed window (a month) are gathered once as
the bits of a number — partially aggregated on the map side, so even an entity
that makes a third of all hits ships at most one number per partition —
and every daily snapshot is read off the sorted array made of them.  Snapshot rows,
bitmaps, DAU/WAU/MAU and retention are all per-row array functions or small
aggregates after that single shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WEEKLY_MASK = 0xFE000000  # bits of ages 0..6 in the 32-bit layout
WINDOW_DAYS = 31


def _d(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def activity_lists(events: DataFrame, keys: Sequence[str], day: str,
                   start: dt.date | None = None, end: dt.date | None = None,
                   days_col: str = "_days") -> DataFrame:
    """Per entity: its sorted distinct active days inside [start, end].

    Windows of up to 64 days fit the bits of a number, which a hash aggregate
    updates in place; sets of longer ones are gathered after a sort."""
    cond = F.col(day).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if start is not None:
        cond = cond & (F.col(day) >= _d(start))
    if end is not None:
        cond = cond & (F.col(day) <= _d(end))
    active = events.where(cond)
    if start is None or end is None or not 0 <= (end - start).days < 64:
        return active.groupBy(*keys).agg(F.array_sort(F.collect_set(day)).alias(days_col))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(day, _d(start)))
    return active.groupBy(*keys).agg(F.bit_or(bit).alias("_bits")).select(*keys, F.filter(
        F.sequence(_d(start), _d(end)), lambda d: F.getbit("_bits", F.datediff(d, _d(start))) == 1).alias(days_col))


def datelist_backfill(lists: DataFrame, keys: Sequence[str], end: dt.date, list_col: str,
                      date_col: str = "date", days_col: str = "_days") -> DataFrame:
    """Every daily snapshot in one pass: one row per entity and day from its
    first active day through ``end`` with the active days up to that day."""
    first = F.col(days_col).getItem(0)
    rows = (lists.where(first <= _d(end))
            .withColumn(date_col, F.explode(F.sequence(first, _d(end)))))
    return rows.select(*keys, F.filter(days_col, lambda x: x <= F.col(date_col)).alias(list_col),
                       F.col(date_col))


def datelist_snapshot(lists: DataFrame, keys: Sequence[str], as_of: dt.date, list_col: str,
                      date_col: str = "date", days_col: str = "_days") -> DataFrame:
    """The single snapshot of day ``as_of`` (the backfill's rows for that day)."""
    first = F.col(days_col).getItem(0)
    return (lists.where(first <= _d(as_of))
            .select(*keys, F.filter(days_col, lambda x: x <= _d(as_of)).alias(list_col),
                    _d(as_of).alias(date_col)))


def datelist_step(prior: DataFrame | None, today: DataFrame, keys: Sequence[str], day: dt.date,
                  list_col: str, date_col: str = "date") -> DataFrame:
    """Advance a date-list snapshot by one day.

    ``prior`` is the previous day's snapshot (None on the first day) and
    ``today`` the distinct keys active on ``day``.  Active entities get the
    day added (ascending, no repeats), idle ones carry over, new ones start a
    list.  Nothing expires.
    """
    t = today.select(*keys).distinct().withColumn("_active", F.lit(True))
    if prior is None:
        p = t.select(*keys).withColumn(list_col, F.array().cast("array<date>")).limit(0)
    else:
        p = prior.select(*keys, list_col)
    joined = p.join(t, list(keys), "full")
    old = F.coalesce(F.col(list_col), F.array().cast("array<date>"))
    new = F.when(F.col("_active"), F.array_sort(F.array_union(old, F.array(_d(day))))).otherwise(old)
    return joined.select(*keys, new.alias(list_col), _d(day).alias(date_col))


def datelist_bits(dates: str | Column, as_of: dt.date | Column, days: int = WINDOW_DAYS,
                  include_today: bool = True) -> Column:
    """Pack active days into a bigint: bit (31 - age) for ages 0 .. days - 1,
    so the snapshot day is the leftmost of 32 bits.  A fold over the array,
    with no calendar cross join.  Without ``include_today`` the snapshot day,
    which may be unfinished, has no bit and the day before it is leftmost."""
    ref = as_of if isinstance(as_of, Column) else _d(as_of)
    arr = F.col(dates) if isinstance(dates, str) else dates

    def add(acc, x):
        age = F.datediff(ref, x)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(31 if include_today else 32) - age).cast("int"))
        return F.when((age >= (0 if include_today else 1)) & (age < days), acc.bitwiseOR(bit)).otherwise(acc)

    return F.aggregate(arr, F.lit(0).cast("long"), add)


def activity_flags(bits: str | Column) -> list[Column]:
    """active_days, monthly_active and weekly_active from a 32-bit activity bitmap."""
    b = F.col(bits) if isinstance(bits, str) else bits
    return [F.bit_count(b).cast("int").alias("active_days"),
            (F.bit_count(b) > 0).alias("monthly_active"),
            (b.bitwiseAND(F.lit(WEEKLY_MASK)) != 0).alias("weekly_active")]


def calendar(spark: SparkSession, start: dt.date, end: dt.date, col: str = "day") -> DataFrame:
    """One row per day in [start, end]; its size is fixed by the arguments."""
    return spark.range(1).select(F.explode(F.sequence(_d(start), _d(end))).alias(col))


def rolling_active_counts(lists: DataFrame, spark: SparkSession, start: dt.date, end: dt.date,
                          windows: dict[str, int], days_col: str = "_days",
                          day_col: str = "day") -> DataFrame:
    """Distinct active entities per day over trailing windows of n days.

    Each entity's span from one active day to the next says which later days
    it covers with which age of its latest activity, so every (entity, day)
    is produced at most once and distinct counts become plain sums.
    """
    longest = max(windows.values())
    nxt = F.transform(F.col(days_col), lambda x, i: F.struct(
        x.alias("a"), F.try_element_at(F.col(days_col), i + 2).alias("b")))
    spans = lists.select(F.inline(nxt))
    stop = F.least(F.date_sub(F.coalesce(F.col("b"), F.date_add(_d(end), 1)), 1),
                   F.date_add(F.col("a"), longest - 1), _d(end))
    covered = (spans.where(stop >= F.greatest(F.col("a"), _d(start)))
               .select(F.col("a"), F.explode(F.sequence(F.greatest(F.col("a"), _d(start)), stop)).alias(day_col))
               .withColumn("_age", F.datediff(F.col(day_col), F.col("a"))))
    counts = covered.groupBy(day_col).agg(
        *[F.sum((F.col("_age") < n).cast("long")).alias(name) for name, n in windows.items()])
    return (calendar(spark, start, end, day_col).join(counts, day_col, "left")
            .select(day_col, *[F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) for n in windows]))


def growth_states(lists: DataFrame, end: dt.date, days_col: str = "_days",
                  day_col: str = "day", state_col: str = "state") -> DataFrame:
    """Per entity and day from its first active day through ``end``: new,
    retained, resurrected, churned or stale."""
    first = F.col(days_col).getItem(0)
    rows = lists.withColumn(day_col, F.explode(F.sequence(first, _d(end))))
    d = F.col(day_col)
    today = F.array_contains(days_col, d)
    yesterday = F.array_contains(days_col, F.date_sub(d, 1))
    state = (F.when(d == first, F.lit("new"))
             .when(today & yesterday, F.lit("retained"))
             .when(today, F.lit("resurrected"))
             .when(yesterday, F.lit("churned"))
             .otherwise(F.lit("stale")))
    return rows.select(d, state.alias(state_col))


def cohort_retention(lists: DataFrame, end: dt.date, days_col: str = "_days") -> DataFrame:
    """Day-N retention of cohorts formed by each entity's first active day."""
    first = F.col(days_col).getItem(0)
    with_cohort = lists.select(first.alias("cohort_day"), F.col(days_col))
    sizes = with_cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (with_cohort.select("cohort_day", F.explode(days_col).alias("_d"))
              .select("cohort_day", F.datediff("_d", "cohort_day").alias("day_n"))
              .groupBy("cohort_day", "day_n").agg(F.count(F.lit(1)).alias("active_users")))
    grid = sizes.withColumn("day_n", F.explode(F.sequence(F.lit(0), F.datediff(_d(end), "cohort_day"))))
    return (grid.join(active, ["cohort_day", "day_n"], "left")
            .select("cohort_day", F.col("day_n").cast("int"), "cohort_users",
                    F.coalesce("active_users", F.lit(0).cast("long")).alias("active_users"),
                    (F.coalesce("active_users", F.lit(0)) / F.col("cohort_users")).alias("retention")))


def day_n_retention(lists: DataFrame, groups: Sequence[str], end: dt.date,
                    days_col: str = "_days") -> DataFrame:
    """Day-N retention per group, pooled over first-day cohorts.

    For each group and N, ``eligible_users`` are the entities whose first
    active day is at least N days before ``end`` (so day N is observed) and
    ``retained_users`` those of them active exactly N days after their first
    day.  Cohort sizes are counted before they are spread over N, so the
    spread is one row per (group, first day, N), not per entity.
    """
    first = F.col(days_col).getItem(0)
    base = lists.select(*groups, first.alias("_first"), days_col)
    sizes = base.groupBy(*groups, "_first").agg(F.count(F.lit(1)).alias("_n"))
    eligible = (sizes.withColumn("day_n", F.explode(F.sequence(F.lit(0), F.datediff(_d(end), "_first"))))
                .groupBy(*groups, "day_n").agg(F.sum("_n").alias("eligible_users")))
    retained = (base.select(*groups, F.explode(days_col).alias("_d"), "_first")
                .select(*groups, F.datediff("_d", "_first").alias("day_n"))
                .groupBy(*groups, "day_n").agg(F.count(F.lit(1)).alias("retained_users")))
    kept = F.coalesce("retained_users", F.lit(0).cast("long"))
    return (eligible.join(retained, [*groups, "day_n"], "left")
            .select(*groups, F.col("day_n").cast("int"), "eligible_users", kept.alias("retained_users"),
                    (kept / F.col("eligible_users")).alias("retention")))
