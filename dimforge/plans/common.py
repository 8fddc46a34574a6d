"""Shared plumbing for the jobs: reading raw tables and writing results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dimforge.session import work_root
from dimforge.sources.storage import overwrite_partitions
from dimforge.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table read with its declared schema (fails on a mismatch)."""
    return read_table(spark, data_dir, name)


def in_even_tasks(df: DataFrame, rows: int, keys: Sequence[str], rows_per_task: int = 2_000_000) -> DataFrame:
    """``df`` dealt by ``keys`` over one task for each ``rows_per_task`` of the
    ``rows`` it is made from, so that a task's memory does not grow with the table."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
    return df.repartition(tasks, *keys)


def write_partitioned(spark: SparkSession, df: DataFrame, job: str, table: str,
                      partition_by: str, columns: Sequence[str],
                      root: str | None = None) -> DataFrame:
    """Write ``df`` as ``table`` partitioned by ``partition_by`` (replacing only
    the partitions it holds) and return the written rows in ``columns`` order."""
    path = f"{root or work_root(spark, job)}/{table}"
    overwrite_partitions(df, path, partition_by)
    return spark.read.parquet(path).select(*columns)
