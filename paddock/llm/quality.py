"""Tell good texts from junk by simple statistics of their characters, words and lines.

Each text becomes a few numbers that are close to normally distributed among good
texts.  A normal distribution is fitted to each class, with a mean and a covariance of
its own (quadratic discriminant analysis), from the means and covariances that Spark
aggregates over all labelled texts.  A text's score compares both densities.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import settled

#: What a text is described by; all but the first two are log-odds of shares.
STATISTICS = (
    "words", "letters_per_word", "distinct_words", "commonest_word", "repeated_neighbours", "words_without_letters",
    "sentence_ends", "capitals", "digits", "symbols", "repeated_lines",
)
#: The covariance of both classes together counts as so many more texts of each class.
SHRINKAGE = 50.0
#: Added to the variance of every statistic, as a share of its variance among all texts.
RIDGE = 0.01
BLANK, SMALL, CAPITAL, DIGIT, PAUSE, SYMBOL = range(6)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every character, by code point."""
    kinds = np.full(0x110000, SYMBOL, dtype=np.uint8)
    for point in range(0x110000):
        category = unicodedata.category(chr(point))
        if category in ("Lu", "Lt"):
            kinds[point] = CAPITAL
        elif category[0] in "LM":
            kinds[point] = SMALL
        elif category[0] == "N":
            kinds[point] = DIGIT
        elif category[0] in "ZC":
            kinds[point] = BLANK
    kinds[[ord(c) for c in ".,;:?'"]] = PAUSE
    return kinds


def _log_odds(part: float, whole: float) -> float:
    """Log-odds of a share; half a case on each side keeps it finite."""
    return float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5)))


def statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS``; those of a null text are those of an empty one."""
    text = text or ""
    words = text.split()
    kinds = np.bincount(_kinds()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)], minlength=6)
    letters, signs, n = int(kinds[SMALL] + kinds[CAPITAL]), int(kinds[BLANK + 1:].sum()), len(words)
    seen = Counter(words)
    lines = [line for line in text.split("\n") if line]
    return [
        float(np.log1p(n)),
        float(np.log((letters + 1) / (n + 1))),
        _log_odds(len(seen), n),
        _log_odds(max(seen.values(), default=0), n),
        _log_odds(sum(map(str.__eq__, words, words[1:])), n),
        _log_odds(sum(not any(map(str.isalpha, w)) * c for w, c in seen.items()), n),
        _log_odds(sum(c for w, c in seen.items() if w[-1] in ".?!"), n),
        _log_odds(int(kinds[CAPITAL]), letters),
        _log_odds(int(kinds[DIGIT]), signs),
        _log_odds(int(kinds[SYMBOL]), signs),
        _log_odds(len(lines) - len(set(lines)), len(lines)),
    ]


def text_statistics(text: Column) -> Column:
    """``statistics`` of each text, as an array."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts])

    return measure(text)


@dataclass(frozen=True)
class NormalClass:
    """A class as a normal distribution: its share, its mean and the Cholesky factor of its covariance."""

    share: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Up to a constant: the log-share, less half the squared Mahalanobis distance and the log-volume."""
        distance = (np.linalg.solve(self.factor, (rows - self.mean).T) ** 2).sum(axis=0)
        return np.log(self.share) - distance / 2 - np.log(np.diag(self.factor)).sum()


def fit(labelled: DataFrame) -> tuple[NormalClass, NormalClass] | float:
    """The classes 0 and 1 of rows ``label, x``; with only one class, its label, and 0.5 without rows.

    The means and covariances are aggregated by Spark over all rows; two small rows reach the caller.
    """
    places = range(len(STATISTICS))
    x = [F.get("x", F.lit(n)) for n in places]
    found = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("mean"),
        F.array(*[F.covar_pop(x[a], x[b]) for a in places for b in places if a <= b]).alias("covariance"),
    ).orderBy("label").collect()
    if len(found) < 2:
        return float(found[0]["label"]) if found else 0.5
    counts = np.array([r["n"] for r in found], dtype=float)
    means, own = np.array([r["mean"] for r in found]), []
    for row in found:
        half = np.zeros((len(STATISTICS),) * 2)
        half[np.triu_indices(len(half))] = row["covariance"]
        own.append(half + np.triu(half, 1).T)
    within = np.tensordot(counts, own, 1) / counts.sum()
    apart = (means - counts @ means / counts.sum()) * np.sqrt(counts / counts.sum())[:, None]
    ridge = np.diag(np.diag(within + apart.T @ apart) * RIDGE + 1e-9)
    return tuple(
        NormalClass(n / counts.sum(), mean, np.linalg.cholesky((n * cov + SHRINKAGE * within) / (n + SHRINKAGE) + ridge))
        for n, mean, cov in zip(counts, means, own)
    )


def _likely(x: Column, classes: tuple[NormalClass, NormalClass]) -> Column:
    """The probability of class 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype="float64")
        rows = np.stack(rows.to_numpy())
        gain = classes[1].log_density(rows) - classes[0].log_density(rows)
        return pd.Series(1 / (1 + np.exp(-np.clip(gain, -500, 500))))

    return score(x)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs``: ``doc_id, score, predicted``, learned from the rows ``doc_id, quality`` of ``labels``.

    ``score`` is the probability of quality 1.  Null and empty texts count as texts with no words.
    With labels of one kind alone that label is every score, without labels 0.5.
    Repeated rows stay, and repeated labels of a document count once; other columns are left out.
    """
    measured = settled(docs.select("doc_id", text_statistics(F.col("text")).alias("x")))
    labels = labels.select("doc_id", F.col("quality").alias("label")).distinct()
    classes = fit(measured.join(labels, "doc_id").select("label", "x"))
    score = F.lit(classes) if isinstance(classes, float) else _likely(F.col("x"), classes)
    return measured.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
