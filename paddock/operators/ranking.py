"""RANK without a single-task window.

``rank()`` over a window sends each window partition to one task, and a
window without ``partitionBy`` sends the whole table to one task.  Here the
rank of a row is computed as 1 plus the number of rows of its group that sort
strictly before it, from counts per distinct (group, order value):

1. count rows per (group, order value), combining map-side;
2. range-partition those distinct values, so a large group spreads over
   many tasks, and take running counts inside each range partition;
3. add the totals of the earlier range partitions of the same group
   (one small row per partition and group);
4. join the ranks back to the rows on (group, order value), NULL-safe.

Ties share a rank and leave a gap, as SQL ``RANK`` does.  NULL order values
sort last in descending order and first in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import settled


@dataclass(frozen=True)
class Order:
    column: str
    descending: bool = True

    def expr(self) -> Column:
        c = F.col(self.column)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_first()


def desc(column: str) -> Order:
    return Order(column, True)


def asc(column: str) -> Order:
    return Order(column, False)


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def rank_by(
    df: DataFrame,
    order: Sequence[Order],
    name: str = "rank",
    group: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = SQL ``RANK() OVER (PARTITION BY group ORDER BY order)``."""
    group = list(group)
    order = list(order)
    keys = group + [o.column for o in order]
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    values = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    sort_exprs = [F.col(g).asc_nulls_first() for g in group] + [o.expr() for o in order]
    # Stored once: the two uses below must see the same ranges, and ranges are sampled anew whenever they are computed.
    ranged = settled(values.repartitionByRange(n, *sort_exprs).withColumn("_pid", F.spark_partition_id()))

    part_key = ["_pid"] + group
    before_in_part = Window.partitionBy(*part_key).orderBy(*sort_exprs).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before_in_part), F.lit(0)))

    # Totals of each (range partition, group); at most a few rows per partition.
    totals = ranged.groupBy(*part_key).agg(F.sum("_n").alias("_pn"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_pn").over(earlier), F.lit(0))).drop("_pn")

    # No broadcast hint: the offsets grow with the number of groups, so the
    # join strategy is left to adaptive execution, which measures them.
    ranks = _null_safe_join(local, offsets, part_key).select(
        *keys, (F.lit(1) + F.col("_off") + F.col("_before")).cast("int").alias(name)
    )
    return _null_safe_join(df, ranks, keys)


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked k or better; ties at rank k can return more than k rows."""
    return ranked.filter(F.col(rank_col) <= k)
