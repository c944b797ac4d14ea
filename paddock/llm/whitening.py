"""Whiten vectors: turn them into uncorrelated components of equal variance.

Entries are first rounded to whole steps, so that sums over any number of vectors are
exact and reruns agree to the last digit.  Spark aggregates the covariance of the
different vectors; the leading components are found by spectrum slicing, on one matrix
as wide as a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.spectrum import leading_components
from paddock.session import delete_own_folder, new_run_folder

#: Steps per unit, and what is added to every entry.
STEPS, OFFSET = 64, 1_000_000
#: Vectors with larger entries are left out: their exact sums could overflow.
LARGEST = 1e9
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """``count`` different vectors with their exact ``sums``, their components and how good these are."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = float("nan")

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean; the whole part goes first, so that no digit is lost."""
        whole = self.sums // self.count
        return (x - whole) - (self.sums - whole * self.count) / self.count

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of ``(count * x - sums) ** 2`` per vector; null if too large for a long."""
        whole = self.sums // self.count
        rest = self.sums - whole * self.count
        x = x - whole
        # 64 bits are enough for most; the others are added as integers of any size.
        if (float(np.abs(x).max(initial=0)) + 1) ** 2 * self.count ** 2 * len(self.sums) < 2.0 ** 63:
            return ((x * self.count - rest) ** 2).sum(axis=1).tolist()
        exact = ((x.astype(object) * self.count - rest.astype(object)) ** 2).sum(axis=1)
        return [int(total) if total < 2 ** 63 else None for total in exact]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def stepped(rows: DataFrame, vector: str) -> DataFrame:
    """Columns ``vec_id`` and ``x``, the vector in whole steps; rows whose vector is null, empty or not finite are dropped."""
    values = F.col(vector).cast("array<double>")
    valid = F.forall(values, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= LARGEST), F.lit(False)))
    return rows.where(valid & (F.size(values) > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda c: F.floor(c * STEPS) + OFFSET).alias("x")
    )


def _covariance(vectors: DataFrame, count: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of ``change(x)``, which has a mean close to 0 already.

    Every task adds up its own vectors; Spark adds the tasks' sums, entry by entry.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = change(_matrix(batch.column("x")))
                rows = np.column_stack([rows, np.ones(len(rows))])
                total = total + rows.T @ rows
        if not isinstance(total, int):
            yield pa.record_batch({"line": pa.array(range(len(total)), pa.int32()), "entries": pa.array(list(total))})

    sums = vectors.select("x").mapInArrow(products, "line int, entries array<double>")
    sums = sums.select("line", F.posexplode("entries")).groupBy("line", "pos").agg(F.sum("col").alias("total"))
    found = sums.orderBy("line", "pos").toPandas()["total"].to_numpy()
    found = found.reshape(int(np.sqrt(len(found))), -1) / count
    return found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])


def fit_whitening(x: DataFrame, components: int) -> Whitening | None:
    """Fit the leading components to the different vectors ``x``; None if no vector or no variance is left.

    Of vectors of several lengths those of the most frequent one count, the shortest of equally frequent ones.
    """
    spark = x.sparkSession
    stored = new_run_folder(spark, "whitening")
    x.select("x").distinct().write.parquet(stored)
    try:
        distinct = spark.read.parquet(stored)
        length = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
        if length is None:
            return None
        distinct, count = distinct.where(F.size("x") == length["size"]), length["count"]
        sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        none = np.zeros((0, length["size"]))
        plain = Whitening(count, np.array([r["total"] for r in sums], dtype=np.int64), np.zeros(0), none, np.zeros(0))
        whole = np.rint(plain.sums / count).astype(np.int64)
        # Less a whole number, the entries are small integers, whose products add up exactly.
        covariance = _covariance(distinct, count, lambda rows: (rows - whole).astype(float))
        values, vectors = leading_components(covariance, components)
        if not len(values):
            return None
        found = Whitening(count, plain.sums, values, vectors, values / np.trace(covariance))
        error = float(np.abs(_covariance(distinct, count, found.whitened) - np.eye(len(values))).max())
        return Whitening(count, found.sums, values, vectors, found.explained, error)
    finally:
        delete_own_folder(spark, stored)


def whiten(rows: DataFrame, components: int = 16, vector: str = "embedding") -> DataFrame:
    """A row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Components are numbered from 1 by falling variance; those without variance are left
    out.  Copies of a vector count once in the fit, and each gets its own rows.  Vectors
    that are null, empty, of another length than most, or hold a null, non-finite or
    huge entry (above 1e9) are left out.  An empty table gives an empty result.
    """
    x = stepped(rows, vector)
    model = fit_whitening(x, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], WHITENED)
    size = len(model.values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, n = _matrix(batch.column("x")) if len(batch) else np.zeros((0, len(model.sums)), np.int64), len(batch)
            each = np.repeat(np.arange(n), size)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": np.tile(np.arange(1, size + 1, dtype=np.int32), n),
                "n": np.full(n * size, model.count),
                "deviation": pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                "whitened": model.whitened(x).ravel(),
                "explained": np.tile(model.explained, n),
                "identity_error": np.full(n * size, model.identity_error),
            })

    return x.where(F.size("x") == len(model.sums)).mapInArrow(apply, WHITENED)
