"""Shared pieces of the corpus operators: table access, written intermediate
results, size-checked broadcasts and grouping inside sorted partitions."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import work_root
from dimforge.sources.tables import table_location

# A side of a join is broadcast only when it was counted and holds at most so
# many rows of a few numbers each (some 60 MB); above it Spark shuffles.
BROADCAST_ROWS = 2_000_000

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH = 1000                  # texts or other large rows that a task has in memory at once


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, pages, labels, embeddings)."""
    return spark.read.parquet(table_location(data_dir, name))


def written(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs a reread and
    not the work before it, and Spark knows the size when it plans joins.
    Rows that hold a lot should reach Python functions ``batch_rows`` at a
    time: both sides keep whole batches in memory.
    """
    path, conf = work_root(df.sparkSession, job), df.sparkSession.conf
    usual = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, batch_rows or usual)
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it is counted to hold at most ``rows``
    rows, otherwise unchanged, so that the join shuffles.  Both give the same
    result.  ``df`` should be a written table of a few numeric columns."""
    return F.broadcast(df) if df.count() <= rows else df


def release_memory() -> None:
    """Return memory that this process has freed to the system.

    Spark keeps Python workers for later tasks.  Their allocators hold on to
    what large arrays and texts took, so that an executor would carry the peak
    of every earlier step besides the memory of the present one.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:        # glibc only
        trim(0)


def small_batches(batches: Iterator[pd.DataFrame], rows: int = BATCH) -> Iterator[pd.DataFrame]:
    """The rows of a task in frames of at most ``rows`` rows, after returning
    what earlier tasks left in this process."""
    release_memory()
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Complete groups from the batches of a partition sorted by ``keys``.

    A group that crosses a batch border is held back until its last row came,
    so memory holds one batch and one group.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        data = pd.concat([*held, batch], ignore_index=True) if held else batch.reset_index(drop=True)
        values = data[keys]
        starts = (values != values.shift()).any(axis=1).to_numpy().nonzero()[0]
        for start, end in zip(starts[:-1], starts[1:]):
            yield data.iloc[start:end]
        held = [data.iloc[starts[-1]:]]
    if held:
        yield held[0]
