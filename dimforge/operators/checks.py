"""Table constraints as Spark jobs: what a primary key or an enum type would reject."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import key_text


def key_violations(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values a primary key would reject: a NULL part ('null', which wins)
    or more than one row ('duplicate').  Counts are partially aggregated."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    bad = counted.where(any_null | (F.col("rows") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_text"),
                      F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"),
                      F.col("rows"))


def domain_violations(df: DataFrame, column: str, allowed: Iterable, table_name: str) -> DataFrame:
    """Non-NULL values outside ``allowed`` (exact comparison), with row counts."""
    allowed = list(allowed)
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "rows"))


def label_violation_count(df: DataFrame, column: str, allowed: Iterable) -> DataFrame:
    """Number of rows whose label is NULL or outside ``allowed``, as one row."""
    allowed = list(allowed)
    bad = F.col(column).isNull() | ~F.col(column).isin(allowed)
    return df.agg(F.coalesce(F.sum(bad.cast("long")), F.lit(0).cast("long")).alias("bad_rows"))


def repeated_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key values that occur more than once, as one row."""
    return (df.groupBy(*keys).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).cast("long").alias("bad_rows")))


def record_key_check(df: DataFrame, keys: Sequence[str], table_name: str, path: str) -> int:
    """Write the key violations of ``df`` to ``path`` and return how many
    key values are affected (0 when the key holds)."""
    bad = key_violations(df, keys, table_name)
    bad.write.mode("overwrite").parquet(path)
    return bad.sparkSession.read.parquet(path).count()
