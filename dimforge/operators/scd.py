"""Type-2 slowly changing dimensions: build, diff, merge and expand.

A version is a run of periods in which an entity's tracked attributes stay
equal, stored with inclusive first and last periods.  Attribute comparison is
NULL-safe throughout, so a change to or from NULL opens a version like any
other change.

The build is one window pass (partitioned by entity key) plus an aggregate
that reuses the window's partitioning, so it shuffles once.  The merge splits
history from open versions and joins only the open ones to the new snapshot:
closed history is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import null_safe_differs


def change_flags(df: DataFrame, keys: Sequence[str], period: str, attrs: Sequence[str],
                 prev_prefix: str = "prev_", flag_col: str = "change_indicator") -> DataFrame:
    """Add the previous period's attributes and a 0/1 change flag.

    The flag is 1 when a previous row exists and any attribute differs
    NULL-safely from it, 0 on the entity's first row.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    out = df.withColumn("_prev_period", F.lag(period).over(w))
    for a in attrs:
        out = out.withColumn(prev_prefix + a, F.lag(a).over(w))
    changed = F.col("_prev_period").isNotNull() & null_safe_differs(attrs, prev_prefix)
    return out.withColumn(flag_col, changed.cast("int")).drop("_prev_period")


def streak_ids(df: DataFrame, keys: Sequence[str], period: str, attrs: Sequence[str],
               flag_col: str = "change_indicator",
               streak_col: str = "streak_identifier") -> DataFrame:
    """Zero-based number of each run of equal attributes per entity."""
    w = (Window.partitionBy(*keys).orderBy(period)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    flagged = change_flags(df, keys, period, attrs, flag_col=flag_col)
    return flagged.withColumn(streak_col, F.sum(flag_col).over(w).cast("int"))


def scd2_build(df: DataFrame, keys: Sequence[str], period: str, attrs: Sequence[str],
               as_of: int, start_col: str, end_col: str, stamp_col: str | None = None) -> DataFrame:
    """One row per run of equal ``attrs`` per entity, over periods <= ``as_of``.

    A -> B -> A gives three versions; a missing period does not split a run.
    ``stamp_col``, when given, stamps every row with ``as_of``.
    """
    base = df.where(F.col(period) <= F.lit(as_of)).select(*keys, period, *attrs)
    streaks = streak_ids(base, keys, period, attrs)
    out = (streaks.groupBy(*keys, "streak_identifier", *attrs)
           .agg(F.min(period).alias(start_col), F.max(period).alias(end_col))
           .drop("streak_identifier"))
    cols = [*keys, *attrs, start_col, end_col]
    if stamp_col:
        out = out.withColumn(stamp_col, F.lit(as_of))
        cols.append(stamp_col)
    return out.select(*cols)


HISTORICAL, UNCHANGED, CHANGED, ABSENT, NEW = "historical", "unchanged", "changed", "absent", "new"


def scd2_diff(scd: DataFrame, snapshot: DataFrame, keys: Sequence[str], attrs: Sequence[str],
              at: int, start_col: str, end_col: str) -> tuple[DataFrame, DataFrame]:
    """Compare an SCD2 table as of ``at - 1`` with the snapshot of period ``at``.

    Returns ``(history, labelled)``: the versions closed before ``at - 1``
    (untouched), and one row per open version or snapshot entity with a
    ``label`` among unchanged, changed, absent and new, the open version's
    columns and the snapshot's attributes prefixed ``new_``.
    """
    prev = at - 1
    history = scd.where(F.col(end_col) < F.lit(prev))
    open_ = (scd.where(F.col(end_col) >= F.lit(prev))
             .select(*keys, *attrs, start_col, end_col).withColumn("_open", F.lit(True)))
    snap = snapshot.select(*keys, *[F.col(a).alias("new_" + a) for a in attrs]).withColumn("_snap", F.lit(True))
    joined = open_.join(snap, list(keys), "full")
    same = None
    for a in attrs:
        eq = F.col(a).eqNullSafe(F.col("new_" + a))
        same = eq if same is None else (same & eq)
    label = (F.when(F.col("_open") & F.col("_snap") & same, F.lit(UNCHANGED))
             .when(F.col("_open") & F.col("_snap"), F.lit(CHANGED))
             .when(F.col("_open"), F.lit(ABSENT))
             .otherwise(F.lit(NEW)))
    return history, joined.withColumn("label", label).drop("_open", "_snap")


def scd2_merge(scd: DataFrame, snapshot: DataFrame, keys: Sequence[str], attrs: Sequence[str],
               at: int, start_col: str, end_col: str, stamp_col: str | None = None) -> DataFrame:
    """Apply period ``at``'s snapshot to an SCD2 table built through ``at - 1``.

    Unchanged open versions are extended to ``at``; a change keeps the old
    version and opens ``[at, at]``; an entity missing from the snapshot keeps
    its version as is; a new or returning entity opens ``[at, at]``.  The
    result equals a rebuild through ``at`` when snapshots have no gaps.
    """
    history, labelled = scd2_diff(scd, snapshot, keys, attrs, at, start_col, end_col)

    def version(src: str, start, end):
        return F.struct(*[F.col(src + a).alias(a) for a in attrs],
                        start.alias(start_col), end.alias(end_col))

    old = version("", F.col(start_col), F.col(end_col))
    extended = version("", F.col(start_col), F.lit(at))
    opened = version("new_", F.lit(at), F.lit(at))
    versions = (F.when(F.col("label") == UNCHANGED, F.array(extended))
                .when(F.col("label") == CHANGED, F.array(old, opened))
                .when(F.col("label") == ABSENT, F.array(old))
                .otherwise(F.array(opened)))
    fresh = labelled.select(*keys, F.inline(versions))
    cols = [*keys, *attrs, start_col, end_col]
    merged = history.select(*cols).unionByName(fresh.select(*cols))
    if stamp_col:
        merged = merged.withColumn(stamp_col, F.lit(at))
    return merged


def scd2_expand(scd: DataFrame, keys: Sequence[str], attrs: Sequence[str], start_col: str,
                end_col: str, through: int, period_col: str) -> DataFrame:
    """Point-in-time view: one row per entity and period from its first
    version's start through ``through``, with the attributes of the version
    covering the period (both ends inclusive), NULL where none does."""
    per_key = scd.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(start_col).alias("s"), F.col(end_col).alias("e"),
                                             *[F.col(a) for a in attrs]))).alias("_v"))
    first = F.col("_v").getItem(0).getField("s")
    rows = (per_key.where(first <= F.lit(through))
            .withColumn(period_col, F.explode(F.sequence(first, F.lit(through)))))
    p = F.col(period_col)
    hit = F.try_element_at(F.filter("_v", lambda v: (v.getField("s") <= p) & (v.getField("e") >= p)),
                           F.lit(1))
    return rows.select(*keys, p, *[hit.getField(a).alias(a) for a in attrs])


def missing_predecessors(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         rn_col: str = "rn") -> DataFrame:
    """Rows whose preceding row (in ``order`` per entity) has a NULL ``value``,
    or that have no preceding row, numbered 1, 2, ... per entity."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    marked = (df.withColumn("_rn_all", F.row_number().over(w))
              .withColumn("_prev", F.lag(value).over(w)))
    qualifying = marked.where((F.col("_rn_all") == 1) | F.col("_prev").isNull())
    return qualifying.withColumn(rn_col, F.row_number().over(w)).drop("_rn_all", "_prev")
