"""Row-level changes as pure ``DataFrame -> DataFrame`` functions.

Plain Parquet has no MERGE, UPDATE or DELETE, so each statement is expressed
as a join or a projection whose result replaces the affected partitions (see
``paddock.operators.storage``).  Keys are compared with ``=``, so a NULL key
never matches; callers reject NULL keys first (``require_keys``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeKeyError(ValueError):
    """A merge source has NULL or repeated keys."""


def require_keys(source: DataFrame, keys: Sequence[str], name: str = "source") -> None:
    """Fail when a merge source has a NULL key or a key on more than one row.

    SQL MERGE fails when several source rows match one target row, and a NULL
    key would be inserted again on every replay; both are rejected up front.
    The check is one aggregation (partial aggregation before the shuffle).
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    stats = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)), F.lit(0)).alias("repeated"),
            F.coalesce(F.sum(F.when(null_key, F.col("_n")).otherwise(0)), F.lit(0)).alias("null_keys"),
        )
        .first()
    )
    if stats["null_keys"]:
        raise MergeKeyError(f"{name}: {stats['null_keys']} rows have a NULL merge key {list(keys)}")
    if stats["repeated"]:
        raise MergeKeyError(f"{name}: {stats['repeated']} merge keys {list(keys)} occur on more than one row")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched target rows with source rows, insert new ones, keep the rest."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert only the source rows whose key the target does not hold."""
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE: set columns where the predicate is true; every assignment sees old values."""
    hit = F.coalesce(predicate, F.lit(False))
    cols = []
    for name in df.columns:
        if name in assignments:
            cols.append(F.when(hit, assignments[name].cast(df.schema[name].dataType)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """DELETE: drop rows where the predicate is true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_update: Mapping[str, Column | str],
    on_insert: Mapping[str, Column | str],
    delete_when: Column | None = None,
) -> DataFrame:
    """Column-level MERGE.

    A matched key sets only the columns in ``on_update`` (expressions over the
    source columns, referenced as ``s.<name>``); an unmatched source row is
    inserted with ``on_insert``; ``delete_when`` (over source columns) removes a
    matched target row instead.  Target rows without a source row stay.  The
    result has the target's columns and types.
    """
    t = target.alias("t")
    s = source.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s.withColumn("_in_s", F.lit(True)), cond, "full_outer")
    joined = joined.withColumn("_in_t", F.col(f"t.{keys[0]}").isNotNull())
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.col("_in_t")
    drop = F.lit(False)
    if delete_when is not None:
        drop = in_s & in_t & F.coalesce(delete_when, F.lit(False))
        # A source row that only deletes never inserts.
        insertable = in_s & ~in_t & ~F.coalesce(delete_when, F.lit(False))
    else:
        insertable = in_s & ~in_t

    def _expr(e):
        return F.col(e) if isinstance(e, str) else e

    out = []
    for f in target.schema.fields:
        name = f.name
        old = F.col(f"t.{name}")
        upd = _expr(on_update[name]) if name in on_update else old
        ins = _expr(on_insert[name]) if name in on_insert else F.lit(None)
        value = F.when(in_t & in_s, upd).when(in_t, old).otherwise(ins)
        out.append(value.cast(f.dataType).alias(name))
    return joined.filter(~drop & (in_t | insertable)).select(*out)
