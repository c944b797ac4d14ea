"""Score texts for toxicity by how much their words look like known insults.

Two words are alike if they share many subsequences of ``LENGTH`` letters; gaps count
less, so an insult is still seen when letters or signs are put into it or an ending is
changed.  A sentence is compared with landmark words, and a support vector machine over
these similarities (after the Nyström method) tells toxic sentences from others.

Since the machine is linear in the similarities, and a similarity is a sum over shared
subsequences, the trained model is a table with one weight per subsequence.  Scoring a
text takes one lookup per subsequence, whatever the number of landmarks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import slices
from paddock.llm.samples import labelled_sample, marked
from paddock.llm.storage import settled

#: Letters in a subsequence, letters it may span, and what each skipped letter costs.
LENGTH, SPAN, DECAY = 4, 6, 0.5
LETTERS = 32
#: A sentence is a run of up to so many words, so that texts without punctuation have sentences too.
SENTENCE = 12
LANDMARKS = 128
#: Training bound: so many sampled texts of each label, so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 20_000
ROUNDS = 3
#: Single letters in a row, as in "i d i o t", are one word.
SPACED = re.compile(r"(?<![^\W_])[^\W\d_](?:[ ._*-][^\W\d_]){2,}(?![^\W_])")
#: Words remembered per Python worker; the memory is emptied when full.
REMEMBERED = 1_000_000

#: Places of a subsequence's letters after the first, with its weight.
PATTERNS = [(places, DECAY ** (places[-1] - LENGTH + 1)) for places in combinations(range(1, SPAN), LENGTH - 1)]


def words_of(text: str | None) -> list[str]:
    """Lower-case words between blanks; spelled-out words are joined."""
    return SPACED.sub(lambda m: re.sub(r"[\W_]", "", m[0]), text.lower()).split() if text else []


def _letter_codes() -> np.ndarray:
    """A code from 1 to 31 for letters and 0 for other characters, by code point up to U+024F."""
    codes = np.zeros(0x250, dtype=np.int64)
    for point in range(0x250):
        if chr(point).isalpha():
            codes[point] = point - 96 if 97 <= point <= 122 else 27 + point % 5
    return codes


CODES = _letter_codes()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of the words' letters: the word each is from, its code and its weight.

    Signs and digits inside a word are skipped.  Words shorter than a subsequence have none.
    """
    points = np.frombuffer("\n".join(words).encode("utf-32-le"), dtype=np.uint32)
    word = np.cumsum(points == 10)
    code = np.where(points < len(CODES), CODES[np.minimum(points, len(CODES) - 1)], 27 + points % 5)
    code[(points == 10)] = 0
    word, code = word[code > 0], code[code > 0]
    found: tuple[list, list, list] = [], [], []
    for places, weight in PATTERNS:
        n = len(code) - places[-1]
        if n <= 0:
            continue
        inside = np.flatnonzero(word[:n] == word[places[-1]:])
        value = code[inside]
        for place in places:
            value = value * LETTERS + code[inside + place]
        for part, values in zip(found, (word[inside], value, np.full(len(inside), weight))):
            part.append(values)
    if not found[0]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(part) for part in found)


def word_lengths(words: np.ndarray, codes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The norm of each word in the space of subsequences; 1 for words without any."""
    key = words * LETTERS ** LENGTH + codes
    found, at = np.unique(key, return_inverse=True)
    totals = np.bincount(at, weights, len(found))
    norms = np.sqrt(np.bincount(found // LETTERS ** LENGTH, totals ** 2, n))
    return np.where(norms > 0, norms, 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per subsequence, and the line that turns the best sentence's sum into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        at, codes, weights = subsequences(words)
        total = np.bincount(at, self.weights[codes] * weights, len(words))
        return total / word_lengths(at, codes, weights, len(words))

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _sentences(texts: list[str]) -> tuple[list[list[str]], np.ndarray]:
    """All sentences, and the text each is from."""
    sentences, owner = [], []
    for n, text in enumerate(texts):
        words = words_of(text)
        for at in range(0, len(words), SENTENCE):
            sentences.append(words[at:at + SENTENCE])
            owner.append(n)
    return sentences, np.array(owner, dtype=np.int64)


def _landmarks(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words to compare with: half of them those that toxic texts use most more often than others."""
    seen = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic.tolist()):
        seen[bool(label)].update(set(re.sub(r"[\W\d_]+", "", w) for w in words_of(text)))
    yes, no = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    words = sorted(w for w in seen[True] | seen[False] if len(w) >= LENGTH)
    excess = sorted(words, key=lambda w: seen[False][w] / no - seen[True][w] / yes)
    common = sorted(words, key=lambda w: -seen[False][w])
    return list(dict.fromkeys(excess[:LANDMARKS // 2] + common[:LANDMARKS // 2]))


def _support_vectors(features: np.ndarray, labels: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps over its support vectors."""
    rows = np.column_stack([features, np.ones(len(features), dtype=features.dtype)])
    sign = np.where(labels, 1.0, -1.0)
    line = np.zeros(rows.shape[1])
    penalty = np.diag(np.append(np.full(features.shape[1], ridge), 1e-6))
    for _ in range(30):
        inside = sign * (rows @ line) < 1
        held, weight = rows[inside], cost[inside]
        new = np.linalg.solve(penalty + (held * weight[:, None]).T @ held, held.T @ (weight * sign[inside]))
        if np.allclose(new, line, atol=1e-6):
            break
        line = new
    return line


def train(samples: list[tuple[bool, str]], share: float) -> ToxicityModel:
    """Fit a model to labelled texts; ``share`` is how common toxic texts are outside the sample.

    A toxic text has harmless sentences too.  At first all its sentences count as toxic;
    then, a few times, only the one that the last model finds worst.
    """
    texts, toxic = [t for _, t in samples], np.array([bool(label) for label, _ in samples], dtype=bool)
    blank = ToxicityModel(np.zeros(LETTERS ** LENGTH), 0.0, _odds(share))
    if not toxic.any() or toxic.all():
        return blank
    landmarks = _landmarks(texts, toxic)
    sentences, owner = _sentences(texts)
    if not landmarks or not sentences:
        return blank

    # The landmarks as rows over the subsequences that they have.
    at, codes, weights = subsequences(landmarks)
    weights = weights / word_lengths(at, codes, weights, len(landmarks))[at]
    known, column = np.unique(codes, return_inverse=True)
    marks = np.zeros((len(landmarks), len(known)))
    np.add.at(marks, (at, column), weights)
    scale, turn = np.linalg.eigh(marks @ marks.T)
    good = scale > 1e-6 * scale.max()
    project = turn[:, good] / np.sqrt(scale[good])

    # The sentences' similarities to the landmarks, as sums over their words.
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for s in sentences for w in s))}
    basis = (marks.T @ project).astype(np.float32)
    words, spelled = np.zeros((len(vocabulary), basis.shape[1]), dtype=np.float32), list(vocabulary)
    # Subsequences are many times larger than their words, so few words have theirs at a time.
    for first in range(0, len(spelled), 5_000):
        some = spelled[first:first + 5_000]
        at, codes, weights = subsequences(some)
        weights = weights / word_lengths(at, codes, weights, len(some))[at]
        place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        order = np.flatnonzero(known[place] == codes)
        order = order[np.argsort(at[order], kind="stable")]
        for start in range(0, len(order), 20_000):
            part = order[start:start + 20_000]
            begin = np.flatnonzero(np.diff(at[part], prepend=-1))
            sums = np.add.reduceat(basis[place[part]] * weights[part, None].astype(np.float32), begin)
            words[first + at[part][begin]] += sums
    features = np.stack([words[[vocabulary[w] for w in s]].sum(axis=0) for s in sentences])

    labels = toxic[owner]
    chosen = np.ones(len(sentences), dtype=bool)
    for _ in range(ROUNDS):
        part = labels[chosen].mean()
        cost = np.where(labels[chosen], 0.5 / part, 0.5 / (1 - part))
        line = _support_vectors(features[chosen], labels[chosen], cost)
        margins = features @ line[:-1]
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, margins)
        chosen = ~labels | (margins == worst[owner])

    table = np.zeros(LETTERS ** LENGTH)
    table[known] = marks.T @ (project @ line[:-1])
    worst = np.where(np.isfinite(worst), worst, 0.0)
    slope, offset = _log_odds(worst, toxic)
    return ToxicityModel(table.astype(np.float32), slope, offset + _odds(share) - _odds(toxic.mean()))


def _odds(share: float) -> float:
    """Log-odds of a share, kept finite."""
    share = min(max(share, 1e-4), 1 - 1e-4)
    return float(np.log(share / (1 - share)))


def _log_odds(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton steps."""
    rows, line = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        bend = (rows * (likely * (1 - likely))[:, None]).T @ rows + np.eye(2) * 1e-2
        step = np.linalg.solve(bend, rows.T @ (labels - likely) - 1e-2 * line)
        line = line + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


class Scorer:
    """Scores texts with one model, remembering the scores of words."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, float] = {}

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic, from its worst sentence; a text without words has margin 0."""
        split = [words_of(t) for t in texts]
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        new = list({w for words in split for w in words}.difference(self.known))
        if new:
            self.known.update(zip(new, self.model.word_scores(new).tolist()))
        margins = np.zeros(len(texts))
        for n, words in enumerate(split):
            if words:
                scores = np.fromiter(map(self.known.__getitem__, words), dtype=np.float64, count=len(words))
                margins[n] = np.add.reduceat(scores, np.arange(0, len(words), SENTENCE)).max()
        return self.model.probability(margins)


@lru_cache(maxsize=1)
def _scorer(model: Broadcast) -> Scorer:
    return Scorer(model.value)


def toxicity(text: Column, model: Broadcast) -> Column:
    """The probability that each text is toxic, by a broadcast model."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _scorer(model)
        for texts in batches:
            parts = slices(list(texts), lambda t: len(t or "") + 100, 500_000)
            yield pd.Series(np.concatenate([scorer(part) for part in parts]) if len(texts) else [], dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per document: ``doc_id, score, predicted``, learned from the rows ``doc_id, toxic`` of ``labels``.

    Null and empty texts get the score of a text without insults.  Without labels of
    both kinds all texts score the same.  Repeated rows stay; other columns are left out.
    """
    labelled = settled(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").join(marked(docs, "doc_id"), "doc_id"))
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    sample = labelled_sample(docs, labelled, "toxic", SAMPLE_TEXTS, SAMPLE_CHARS)
    model = train([(label == 1, text) for label, text in sample], share)
    scored = docs.select("doc_id", toxicity(F.col("text"), docs.sparkSession.sparkContext.broadcast(model)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
