"""Load checks and deduplication.

Deduplication sorts the rows of each key once and keeps the first.  Keys are
nearly unique here, so there is nothing to gain from combining rows before the
shuffle, and no key gathers many rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the one that no other precedes."""
    within = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_later", F.lag(F.lit(True)).over(within)).filter(F.col("_later").isNull()).select(*df.columns)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values.

    Ties on ``order`` are broken by the remaining columns, so the survivor is
    deterministic (exact copies collapse to one row).  NULL keys form their
    own group, as in ``GROUP BY``.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    return _first_by_key(df, keys, [F.asc(c) for c in [*order, *rest]])


def latest_by_key(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """One row per key: the row with the largest ``version`` (the last delivery wins)."""
    rest = [c for c in df.columns if c not in keys and c != version]
    return _first_by_key(df, keys, [F.desc(c) for c in [version, *rest]])


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key value, used to check a load."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return count_by_key(df, keys, name).filter(F.col(name) > 1)


def partition_profile(df: DataFrame, partition_cols: Sequence[str], name: str = "row_count") -> DataFrame:
    """Partition values of a stored table with their row counts (``SHOW PARTITIONS``)."""
    return count_by_key(df, partition_cols, name)


def reject_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the columns is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)
