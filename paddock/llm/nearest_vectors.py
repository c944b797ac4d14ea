"""Find the nearest vectors to a set of query vectors, by inner product.

Vectors are hashed by direction: a pseudo-random rotation (sign flips and Hadamard
transforms, three times) turns a unit vector, and the signed axis it then lies closest
to is its bucket.  Every table has a rotation of its own.  A query looks into the
buckets of its nearest few axes in each table and compares itself exactly with what it
finds there.

The work is dealt out by bucket.  A crowded bucket is split into parts of bounded size,
and each part returns only the best few for each query, so no task holds more than a
part and no row per compared pair is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import settled

#: With 64 dimensions and neighbours hardly nearer than chance, these find 93 to 98 of 100 neighbours.
TABLES, PROBES = 8, 16
ALL_AXES = 1 << 20
#: Vectors of a bucket, and queries to it, that one task compares at a time.
PART = 4000
#: Candidates kept beyond the wanted number: the query's own vector, and near ties that the exact score may swap.
SPARE = 5


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; the length is a power of two."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, size // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return rows / np.sqrt(size)


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """The rows under the pseudo-random rotation of a table, padded with zeros to a power of two."""
    size = 1 << max(0, int(rows.shape[1] - 1).bit_length())
    rows = np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        rows = hadamard(rows * signs)
    return rows


def nearest_axes(rows: np.ndarray, table: int, n: int) -> np.ndarray:
    """The ``n`` signed axes closest to each row after the table's rotation, nearest first."""
    turned = rotate(rows, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :n]


def _hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Rows ``bucket, vec, values``, one for each table and probed axis."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["values"].str.len()):
                values = np.stack(rows["values"]).astype(np.float64)
                for table in range(tables):
                    axes = nearest_axes(values, table, probes)
                    for n in range(axes.shape[1]):
                        bucket = (size * tables + table) * (1 << 20) + axes[:, n]
                        yield pd.DataFrame({"bucket": bucket, "vec": rows["vec"].to_numpy(), "values": rows["values"].to_numpy()})

    return vectors.select("vec", "values").mapInPandas(run, "bucket long, vec long, values array<float>")


def _best_of_part(k: int):
    """Compare the queries and the vectors of one part; keep the best ``k`` for each query."""

    def compare(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "vec": [], "near": []})]
        if len(queries) and len(vectors):
            stored, ids = np.stack(vectors["values"]).astype(np.float64).T, vectors["vec"].to_numpy()
            for start in range(0, len(queries), 500):
                some = queries.iloc[start:start + 500]
                scores = np.stack(some["values"]).astype(np.float64) @ stored
                best = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
                near = np.take_along_axis(scores, best, axis=1)
                asked = np.repeat(some["vec"].to_numpy(), best.shape[1])
                found.append(pd.DataFrame({"query": asked, "vec": ids[best].ravel(), "near": near.ravel()}))
        return pd.concat(found)

    return compare


def _parts(rows: DataFrame, name: str) -> DataFrame:
    """How many parts of bounded size the rows of each bucket need."""
    return rows.groupBy("bucket").agg(F.ceil(F.count("*") / PART).alias(name))


def valid_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has direction: not null, not zero, and all components finite."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.where(finite & F.exists(values, lambda x: x != 0))


def _search(vectors: DataFrame, asking: DataFrame, tables: int, probes: int, k: int) -> DataFrame:
    """Rows ``query, vec``: the best ``k + SPARE`` vectors that each asking vector meets in its buckets."""
    stored = _hashed(vectors, tables, 1)
    asked = _hashed(asking, tables, probes)
    # The vectors and the queries of a crowded bucket are split, and every part of one meets every part of the other.
    sizes = settled(_parts(stored, "vector_parts").join(_parts(asked, "query_parts"), "bucket"))
    own = lambda parts: F.pmod(F.xxhash64("vec"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    stored = stored.join(sizes, "bucket").select("*", own("vector_parts").alias("v"), every("query_parts").alias("q"))
    asked = asked.join(sizes, "bucket").select("*", own("query_parts").alias("q"), every("vector_parts").alias("v"))
    key = ["bucket", "q", "v"]
    found = (
        asked.select(*key, "vec", "values").groupBy(*key)
        .cogroup(stored.select(*key, "vec", "values").groupBy(*key))
        .applyInPandas(_best_of_part(k + SPARE), "query long, vec long, near double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("near"), "vec")
    found = found.dropDuplicates(["query", "vec"]).withColumn("place", F.row_number().over(best))
    return settled(found.where(F.col("place") <= k + SPARE).select("query", "vec"))


def nearest(vectors: DataFrame, is_query, k: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` nearest other rows found: ``query_id, rank, vec_id, score``.

    Nearest is the largest inner product in double precision, ties by smaller id.
    Vectors that are null, zero or hold a null or non-finite component take no part,
    nor do rows without an id.  Only vectors of equal length are compared.  Copies of
    a vector are hashed and compared as one.
    """
    rows = valid_vectors(vectors.where(F.col(id_column).isNotNull()), vector)
    rows = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("values"), is_query.alias("asks")
    )
    rows = settled(rows.withColumn("digest", F.sha2(F.concat_ws(",", F.transform("values", lambda x: (x + 0.0).cast("string"))), 256)))
    distinct = settled(
        rows.groupBy("digest").agg(F.min("id").alias("vec"), F.max("asks").alias("asks")).join(
            rows.select("id", "digest", "values"), ["digest"]
        ).where("id = vec").dropDuplicates(["digest"]).select("vec", "digest", "asks", "values")
    )

    asking = distinct.where("asks")
    found = _search(distinct, asking, TABLES, PROBES, k)
    # Where the buckets hold too few vectors, every axis of one table is looked up, which finds all there are.
    enough = found.groupBy("query").count().where(F.col("count") > k)
    lacking = settled(asking.join(enough, asking["vec"] == enough["query"], "left_anti"))
    if not lacking.isEmpty():
        found = found.union(_search(distinct, lacking, 1, ALL_AXES, k)).distinct()

    # Back from distinct vectors to rows: each has its k + 1 copies of smallest id, and queries have their own.
    copies = rows.join(distinct.select("digest", "vec"), "digest")
    first = Window.partitionBy("vec").orderBy("id")
    lowest = copies.select("vec", "id", "values").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    asking = copies.where("asks").select(F.col("id").alias("query_id"), F.col("vec").alias("query"), F.col("values").alias("asked"))
    pairs = asking.join(found, "query").join(lowest.select("vec", F.col("id").alias("vec_id"), "values"), "vec")
    exact = F.aggregate(F.zip_with("asked", "values", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    pairs = pairs.where(F.col("query_id") != F.col("vec_id")).select("query_id", "vec_id", exact.alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
