"""Spectrum slicing and whitening against dense solutions; the quality classifier on texts it has not seen."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import quality as Q
from paddock.llm import whitening as W
from paddock.llm.spectrum import count_above, leading_components, tridiagonal
from tests.llm.conftest import prose


def test_counts_and_components_of_small_matrices():
    rng = np.random.default_rng(3)
    for _ in range(100):
        matrix = rng.integers(-2, 3, size=[rng.integers(1, 12)] * 2).astype(float)
        values = np.linalg.eigvalsh(matrix + matrix.T)
        shift = float(rng.normal())
        assert count_above(*tridiagonal(matrix + matrix.T), shift) == (values > shift).sum()
        square = matrix @ matrix.T
        found, vectors = leading_components(square, 5)
        expected = np.linalg.eigvalsh(square)[::-1]
        expected = expected[expected > 1e-11 * max(1, expected[0])][:5]
        assert np.allclose(found, expected, atol=1e-9) and len(found) == len(expected)
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
        assert np.allclose(square @ vectors.T, vectors.T * found, atol=1e-8)


@pytest.mark.parametrize("matrix,count", [(np.eye(4), 4), (np.diag([3.0, 3, 3, 1, 0, 0]), 4), (np.zeros((3, 3)), 0)])
def test_equal_and_missing_eigenvalues(matrix, count):
    values, vectors = leading_components(matrix, 16)
    assert len(values) == count and np.allclose(vectors @ vectors.T, np.eye(count))


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(8)
    data = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 700).tolist()
    rows = [(n, v) for n, v in enumerate(data)] + [(900, data[0]), (900, data[0])]
    odd = [(901, None), (902, []), (903, [1.0, 2.0]), (904, [float("nan")] * 6), (905, [1.0, None] * 3), (906, [1e300] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<DOUBLE>").withColumn("x", F.lit("clashes"))
    found = W.whiten(vectors, components=4).orderBy("vec_id", "component").toPandas()
    assert len(found) == 4 * len(rows) and set(found["n"]) == {300}

    x = np.floor(64 * np.array(data)).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert np.allclose(np.abs(found["whitened"][:1200].to_numpy().reshape(-1, 4)), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"][:4], values[:-5:-1] / values.sum()) and found["identity_error"].max() < 1e-9
    sums = x.sum(axis=0).tolist()
    exact = [sum((300 * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]
    assert found["deviation"][:1200:4].tolist() == exact
    assert (found[found.vec_id == 900]["whitened"].to_numpy() == np.tile(found["whitened"][:4], 2)[[0, 4, 1, 5, 2, 6, 3, 7]]).all()


def test_large_deviations_are_exact_or_null():
    x = np.array([[10 ** 9, 0], [-(10 ** 9), 3], [0, 0], [5, -3]])
    model = W.Whitening(4, x.sum(axis=0), np.ones(1), np.ones((1, 2)), np.ones(1))
    exact = [sum((4 * Fraction(int(c)) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    assert model.deviations(x) == [int(e) if e < 2 ** 63 else None for e in exact] and None in model.deviations(x)


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id LONG, embedding ARRAY<FLOAT>")
    assert W.whiten(one).count() == 0 == W.whiten(one.limit(0)).count()
    assert W.whiten(one.limit(0)).columns == W.whiten(one.union(spark.createDataFrame([(3, [0.0, 0.5])], one.schema))).columns


def junk(seed: int) -> str:
    """Made-up junk: shouted words, one word again and again, or words with signs."""
    words, rnd = prose(seed, 50).split(), random.Random(seed)
    kind = seed % 3
    return " ".join([w.upper() + "!!" if kind == 0 else words[rnd.randrange(3)] if kind == 1 else w + "%%$#" for w in words])


def sentences(seed: int) -> str:
    words = prose(seed, 30 + seed % 200).split()
    return " ".join(w.capitalize() + "." if n % 9 == 0 else w for n, w in enumerate(words))


def test_junk_is_told_from_texts_not_seen_before(spark):
    rows = [(n, junk(n) if n % 4 == 0 else sentences(n), int(n % 4 != 0)) for n in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, truth INT")
    labels = docs.where("doc_id < 800").select("doc_id", F.col("truth").alias("quality"))
    found = Q.score_quality(docs, labels).join(docs, "doc_id").where("doc_id >= 800")
    assert found.where("truth = predicted").count() >= 0.98 * found.count()
    # The same fit, from all rows at once.
    seen = [(truth, Q.statistics(text)) for n, text, truth in rows if n < 800]
    classes = Q.fit(spark.createDataFrame(seen, "label INT, x ARRAY<DOUBLE>"))
    good = np.array([x for truth, x in seen if truth])
    bad = np.array([x for truth, x in seen if not truth])
    within = (np.cov(good.T, bias=True) * len(good) + np.cov(bad.T, bias=True) * len(bad)) / len(seen)
    spread = np.diag(np.diag(np.cov(np.concatenate([good, bad]).T, bias=True)) * Q.RIDGE + 1e-9)
    own = (np.cov(good.T, bias=True) * len(good) + Q.SHRINKAGE * within) / (len(good) + Q.SHRINKAGE) + spread
    assert np.allclose(classes[1].factor @ classes[1].factor.T, own) and np.allclose(classes[1].mean, good.mean(axis=0))


def test_quality_of_odd_rows(odd_docs):
    some = odd_docs.where("doc_id IN (1, 7, 8)").select("doc_id", (F.col("doc_id") != 8).cast("int").alias("quality"))
    for labels in (some, some.where("quality = 1"), some.limit(0), some.withColumn("quality", F.lit(None).cast("int"))):
        found = Q.score_quality(odd_docs, labels)
        assert found.count() == odd_docs.count() == found.where("score BETWEEN 0 AND 1 AND predicted IN (0, 1)").count()
    assert Q.score_quality(odd_docs.limit(0), some).count() == 0
