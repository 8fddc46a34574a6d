"""SCD2 tables on disk: closed history written once, open versions rewritten.

A version of an SCD2 table is a list of parts: ``history`` parts hold
versions that ended before the table's period and never change again, and
one ``open`` part holds the versions that reach the period.  A merge of the
next period reads only the open part, writes the versions it closes as a new
history part and the versions it extends or opens as the new open part, and
lists the earlier history parts again.  The work of a merge therefore grows
with the number of current entities, not with the length of the history.

The table's period is kept in the version log; a stamp column such as
``current_season`` is added from it when the table is read, so restamping
every row costs nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.scd import scd2_merge
from dimforge.sources.storage import commit_parts, current_version, read_version

OPEN, HISTORY = "open", "history"


def commit_scd(spark: SparkSession, table: str, versions: DataFrame, end_col: str, period: int,
               keep: Sequence[dict] = (), note: str = "") -> dict:
    """Commit SCD2 ``versions`` as of ``period``: rows reaching the period go
    to a new open part, the others to a new history part; ``keep`` lists
    earlier history parts that stay in the table."""
    tagged = versions.withColumn(
        "_part", F.when(F.col(end_col) >= F.lit(period), F.lit(OPEN)).otherwise(F.lit(HISTORY)))
    return commit_parts(spark, table, tagged, kind_col="_part", kinds=[OPEN, HISTORY], keep=list(keep), period=period, note=note)


def read_scd(spark: SparkSession, version: dict, stamp_col: str | None = None) -> DataFrame:
    """All rows of an SCD2 table version, stamped with its period if asked."""
    rows = read_version(spark, version)
    return rows.withColumn(stamp_col, F.lit(version["period"])) if stamp_col else rows


def merge_scd(spark: SparkSession, table: str, snapshot: DataFrame, keys: Sequence[str],
              attrs: Sequence[str], at: int, start_col: str, end_col: str, prev: dict | None = None) -> dict:
    """Merge period ``at``'s snapshot into the table as of ``at - 1`` and commit
    the result.

    The version as of ``at - 1`` comes from the version log, so a merge can be
    repeated; ``prev`` gives it when the caller has just committed it.
    """
    prev = prev or current_version(spark, table, at - 1)
    if prev is None or prev["period"] != at - 1:
        raise ValueError(f"{table} has no version as of {at - 1}")
    open_rows = read_version(spark, prev, [OPEN])
    merged = scd2_merge(open_rows, snapshot, keys, attrs, at, start_col, end_col)
    keep = [p for p in prev["parts"] if p["kind"] == HISTORY]
    return commit_scd(spark, table, merged.select(*keys, *attrs, start_col, end_col), end_col, at,
                      keep, note=f"merge {at}")


def replace_entities(spark: SparkSession, table: str, prev: dict, keys: Sequence[str], fresh: DataFrame,
                     changed: DataFrame, end_col: str, note: str = "") -> dict:
    """Commit a version in which the entities of ``changed`` (distinct ``keys``)
    have the versions of ``fresh`` and all others keep theirs.

    Only files that hold a version of a changed entity are read and written
    anew; the new table version lists all other files as they are.
    """
    found = [(kind, r.file, r.hit) for kind in (OPEN, HISTORY) for r in
             read_version(spark, prev, [kind]).select(*keys, F.col("_metadata.file_path").alias("file"))
             .join(changed.select(*keys).withColumn("_hit", F.lit(True)), list(keys), "left")
             .groupBy("file").agg(F.max(F.coalesce("_hit", F.lit(False))).alias("hit")).collect()
             if any(p["kind"] == kind for p in prev["parts"])]
    touched, kept = ([{"path": file, "kind": kind} for kind, file, hit in found if hit == wanted] for wanted in (True, False))
    carried = read_version(spark, {**prev, "parts": touched}).join(changed, list(keys), "left_anti")
    return commit_scd(spark, table, carried.unionByName(fresh.select(*carried.columns)), end_col, prev["period"], kept, note)
