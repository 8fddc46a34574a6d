"""Top-k with ties and longest runs (gaps and islands).

``rank() <= k`` is planned by Spark as a ``WindowGroupLimit`` that trims
each partition before the shuffle, so a top-k never moves more than k rows
(plus ties) per group and task.

Longest runs are computed in two levels so that one entity with a huge
ordered history is not processed by a single task: rows are cut into chunks
(for instance 64-day spans of game dates), each chunk is summarised in
parallel (rows, leading run, trailing run, longest inner run, whether every
row qualifies), and the few summaries of an entity are folded in chunk
order.  The fold is exact because runs only cross chunk borders through the
trailing and leading runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead) is at most ``k``, per partition."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def _chunk_summaries(df: DataFrame, partition: Sequence[str], order: Sequence[str], flag: Column,
                     chunk: Column) -> DataFrame:
    keys = [*partition, "_chunk"]
    w = Window.partitionBy(*keys).orderBy(*order)
    marked = (df.withColumn("_chunk", chunk).withColumn("_f", flag.cast("int"))
              .withColumn("_breaks", F.sum(1 - F.col("_f")).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    runs = (marked.groupBy(*keys, "_breaks")
            .agg(F.sum("_f").alias("_len"), F.count(F.lit(1)).alias("_n")))
    breaks = F.max("_breaks")
    return runs.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        F.sum("_len").alias("hits"),
        F.coalesce(F.max("_len"), F.lit(0)).alias("best"),
        F.sum(F.when(F.col("_breaks") == 0, F.col("_len")).otherwise(0)).alias("lead"),
        F.max_by("_len", "_breaks").alias("trail"),
        (breaks == 0).alias("all"))


def longest_run(df: DataFrame, partition: Sequence[str], order: Sequence[str], flag: Column,
                chunk: Column | None = None, run_col: str = "longest_run", count_col: str = "rows",
                flagged_col: str | None = None) -> DataFrame:
    """Per partition: rows, optionally flagged rows, and the longest run of
    consecutive rows (in ``order``) where ``flag`` holds; 0 when none.

    ``chunk`` must be non-decreasing along ``order`` (for example a date
    bucket); without it each partition is one chunk.
    """
    summaries = _chunk_summaries(df, partition, order, flag,
                                 chunk if chunk is not None else F.lit(0))
    per_key = summaries.groupBy(*partition).agg(
        F.sum("n").alias(count_col), F.sum("hits").cast("long").alias("_hits"),
        F.array_sort(F.collect_list(F.struct("_chunk", "lead", "trail", "best", "all"))).alias("_c"))

    def fold(acc, c):
        joined = acc.getField("cur") + c.getField("lead")
        cur = F.when(c.getField("all"), joined).otherwise(c.getField("trail"))
        best = F.greatest(acc.getField("best"), c.getField("best"), joined)
        return F.struct(best.alias("best"), cur.alias("cur"))

    start = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("cur"))
    best = F.aggregate("_c", start, fold).getField("best")
    out = per_key.select(*partition, F.col(count_col), best.cast("int").alias(run_col), "_hits")
    if flagged_col:
        out = out.withColumnRenamed("_hits", flagged_col)
    else:
        out = out.drop("_hits")
    return out
