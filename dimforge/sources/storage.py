"""Sinks: partition-scoped overwrites, versioned tables and upserts on Parquet.

Parquet has no transactions, so three write patterns cover the incremental
loads:

* :func:`overwrite_partitions` rewrites only the partitions present in the
  new data (dynamic partition overwrite).  A rerun of one day or season
  replaces that partition and leaves the rest alone; a stopped write leaves
  the old partition in place because Spark moves partitions only on commit.
* :func:`commit_parts` / :func:`commit_version` write new data into fresh
  folders and only then append a row to the table's small version log,
  which lists the folders (parts) of the new version.  Readers follow the
  log, so a failed write is never seen and a table can be rebuilt from
  itself (an SCD2 merge reads version n and writes n + 1).  Parts that do
  not change (closed SCD2 history) are listed again rather than rewritten.
* :func:`upsert` merges a keyed source into a target with one full outer
  join: new keys are inserted, the named columns of matched keys are
  replaced and everything else is kept.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite_partitions(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols)
       .parquet(path))


def overwrite_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Write ``df`` as the whole partition ``column = value`` of the table at
    ``path``.  Unlike :func:`overwrite_partitions` it also replaces the
    partition when ``df`` is empty, so a rerun without rows keeps no old ones."""
    (df.where(F.col(column) == F.lit(value)).drop(column)
       .write.mode("overwrite").parquet(f"{path}/{column}={value}"))


def read_partition(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """Read one partition of a table written by :func:`overwrite_partitions`.

    The filter on the partition column prunes the scan to one folder.
    """
    return spark.read.parquet(path).where(F.col(column) == F.lit(value))


def has_partition(spark: SparkSession, path: str, column: str, value) -> bool:
    """Whether the table at ``path`` holds rows in partition ``column = value``
    (False when the table does not exist yet)."""
    if not table_exists(spark, path):
        return False
    return bool(read_partition(spark, path, column, value).limit(1).collect())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there are data files at ``path``.  Any other read error is raised:
    a damaged table is not a missing one."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


LOG_SCHEMA = ("version long, parts array<struct<path:string,kind:string>>, schema string, "
              "period int, note string")


def current_version(spark: SparkSession, root: str, period: int | None = None) -> dict | None:
    """The latest committed version of a versioned table (with ``period``, the
    latest one built for it), or None.

    A version lists the folders (parts) that make up the table, each with a
    kind, plus the table's schema and the period it was built for.
    """
    if not table_exists(spark, _log_path(root)):
        return None
    log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    row = ((log if period is None else log.where(F.col("period") == period))
           .orderBy(F.col("version").desc()).limit(1).collect())
    if not row:
        return None
    latest = row[0].asDict(recursive=True)
    latest["schema"] = T.StructType.fromJson(json.loads(latest["schema"]))
    return latest


def read_version(spark: SparkSession, version: dict, kinds: list[str] | None = None) -> DataFrame:
    """The rows of a version's parts (optionally only parts of ``kinds``)."""
    paths = [p["path"] for p in version["parts"] if kinds is None or p["kind"] in kinds]
    reader = spark.read.schema(version["schema"])
    if not paths:
        return spark.createDataFrame([], version["schema"])
    return reader.parquet(*paths)


def read_current(spark: SparkSession, root: str, kinds: list[str] | None = None) -> DataFrame | None:
    latest = current_version(spark, root)
    return None if latest is None else read_version(spark, latest, kinds)


def commit_parts(spark: SparkSession, root: str, df: DataFrame, kind_col: str | None = None, kinds: list[str] = (),
                 keep: list[dict] = (), period: int | None = None, note: str = "") -> dict:
    """Write ``df`` as new parts of the table at ``root`` and switch to a
    version made of those parts plus the ``keep`` parts of earlier versions.

    With ``kind_col`` the rows are split by that column into one part for each
    of ``kinds`` that has rows (one write); without it ``df`` is a single part of kind ``all``.
    The data is written first; the version-log row that makes it current is
    appended only after the write succeeded, so readers never see a partial
    version and parts that are kept are never rewritten.
    """
    version = time.time_ns()
    path = f"{root.rstrip('/')}/v_{version}_{uuid.uuid4().hex[:8]}"
    data_cols = [c for c in df.columns if c != kind_col]
    if kind_col:
        seen = Observation()
        df.observe(seen, *[F.count_if(F.col(kind_col) == k).alias(k) for k in kinds]) \
            .write.mode("overwrite").partitionBy(kind_col).parquet(path)
        new_parts = [{"path": f"{path}/{kind_col}={k}", "kind": k} for k in kinds if seen.get[k]]
    else:
        df.write.mode("overwrite").parquet(path)
        new_parts = [{"path": path, "kind": "all"}]
    schema = df.select(*data_cols).schema
    entry = {"version": version, "parts": [*keep, *new_parts], "schema": schema,
             "period": period, "note": note}
    log = spark.createDataFrame([(version, entry["parts"], schema.json(), period, note)], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(_log_path(root))
    return entry


def commit_version(spark: SparkSession, root: str, df: DataFrame, note: str = "",
                   period: int | None = None) -> DataFrame:
    """Write ``df`` as the whole new version of the table at ``root`` and
    switch to it once written.  Returns the written data."""
    return read_version(spark, commit_parts(spark, root, df, period=period, note=note))


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
           update_cols: list[str] | None = None, check_unique: bool = True) -> DataFrame:
    """Insert-or-update ``source`` into ``target`` on ``keys``.

    New keys are inserted, ``update_cols`` of matching keys take the source's
    values (NULLs included) and target rows without a match are kept.  With
    ``check_unique`` a source with a repeated key is rejected, as a database
    would reject an upsert touching one row twice.
    """
    if check_unique:
        dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise ValueError(f"upsert source repeats key {[dup[0][k] for k in keys]}")
    if target is None:
        return source
    cols = [c for c in target.columns]
    update_cols = update_cols or [c for c in source.columns if c not in keys]
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*keys, *update_cols).withColumn("_in_source", F.lit(True))
    for c in update_cols:
        s = s.withColumnRenamed(c, f"_src_{c}")
    joined = t.join(s, keys, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_source"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
