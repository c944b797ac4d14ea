"""Remove passages that already stand in an earlier document.

A passage counts from ``WINDOW`` consecutive words on.  Comparing all windows of a
corpus would shuffle one row per word, so the search has two steps:

1. *Anchors.*  Only windows of ``ANCHOR`` words at cover positions are hashed.  The
   cover is a set of residues whose differences give every residue modulo
   ``PERIOD``, so two equal passages of ``WINDOW`` words, wherever they start, share
   at least one anchor at the same place inside them.
2. *Extension.*  Around anchors that several documents share, all full windows are
   hashed and compared; everything else cannot repeat.

Exact copies of a text are settled before: all their windows begin in the first copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import WordHashes, mix_bits, window_hashes

WINDOW = 50
#: A difference cover: every residue modulo 31 is the difference of two of these.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1
#: Stands for a missing document id, and for the starts of all windows of a text.
NO_ID, EVERYWHERE = -(1 << 63), -1


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII blanks, as UTF-8 (null: none)."""
    return text.encode().split() if text else []


def anchor_starts(n_words: int) -> np.ndarray:
    """Cover positions at which a whole anchor fits."""
    starts = np.arange(max(0, n_words - ANCHOR + 1))
    return starts[np.isin(starts % PERIOD, COVER)]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, doc_id, at) of all documents that hold a full window."""
    hashes = WordHashes()
    for batch in batches:
        anchors, docs, places = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = hashes.of(words_of(text.as_py()))
            if len(words) < WINDOW:
                continue
            at = anchor_starts(len(words))
            # 48 bits do for finding candidates and keep the shuffle small.
            anchors.append(window_hashes(words, ANCHOR)[at] >> np.uint64(16))
            docs.append(np.full(len(at), doc_id, dtype=np.int64))
            places.append(at)
        if anchors:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(anchors).view(np.int64)),
                    pa.array(np.concatenate(docs)),
                    pa.array(np.concatenate(places).astype(np.int32)),
                ],
                names=["anchor", "doc_id", "at"],
            )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (high, low, doc_id, version, start) of all full windows that hold a shared anchor.

    The 80 bits of ``high`` and ``low`` tell apart the windows of a corpus of trillions of words.
    """
    hashes = WordHashes()
    for batch in batches:
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for doc_id, version, text, anchors in zip(
            batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"], batch["anchors"]
        ):
            words = hashes.of(words_of(text.as_py()))
            n = len(words) - WINDOW + 1
            if n <= 0:
                continue
            at = np.asarray(anchors.values)
            # A window holds an anchor if it starts up to PERIOD - 1 words before it.
            opened = np.zeros(n + PERIOD + 1, dtype=np.int32)
            np.add.at(opened, np.clip(at - (PERIOD - 1), 0, n), 1)
            np.add.at(opened, np.clip(at + 1, 0, n), -1)
            starts = np.flatnonzero(np.cumsum(opened)[:n] > 0)
            high = window_hashes(words, WINDOW)[starts]
            low = window_hashes(mix_bits(words, 1), WINDOW)[starts]
            for column, values in zip(columns, (
                high.view(np.int64), low.view(np.int64).astype(np.int16), np.full(len(starts), doc_id, dtype=np.int64),
                np.full(len(starts), version, dtype=np.int16), starts.astype(np.int32),
            )):
                column.append(values)
        if columns[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in columns], names=["high", "low", "doc_id", "version", "start"]
            )


def _version(text: Column) -> Column:
    """A short hash of the text, enough to tell rows apart that share an id."""
    return (F.pmod(F.hash(text), F.lit(1 << 16)) - (1 << 15)).cast("short")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Rows ``doc_id, repeats``: the windows of a document that also stand in one with a smaller id.

    ``texts`` has ``doc_id`` and ``text``, without nulls in the id.  Each repeat names
    the ``start`` of a window, or ``EVERYWHERE``, and the ``version``, a hash of the
    text, which tells rows apart that share an id.
    """
    version = _version(F.col("text")).alias("version")
    named = texts.select("doc_id", version, F.xxhash64("text").alias("digest"), F.hash("text").alias("more")).where(F.col("doc_id") != NO_ID)
    firsts = named.groupBy("digest", "more").agg(F.min("doc_id").alias("first"))
    copies = named.join(firsts, ["digest", "more"]).where(F.col("doc_id") > F.col("first"))

    originals = texts.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    anchors = originals.mapInArrow(_anchors, "anchor long, doc_id long, at int")
    several = F.min("doc_id") < F.max("doc_id")
    shared = anchors.groupBy("anchor").agg(several.alias("several")).where("several").select("anchor")
    near = anchors.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("at").alias("anchors"))

    windows = texts.join(near, "doc_id").select("doc_id", version, "text", "anchors")
    windows = windows.mapInArrow(_windows, "high long, low short, doc_id long, version short, start int")
    first = windows.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = windows.join(first.where("first < last"), ["high", "low"]).where(F.col("doc_id") > F.col("first"))
    found = later.select("doc_id", "version", "start").union(copies.select("doc_id", "version", F.lit(EVERYWHERE)))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start")).alias("repeats"))


def covered(n_words: int, starts) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    edges = np.zeros(n_words + WINDOW + 1, dtype=np.int32)
    starts = np.asarray(starts, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return np.cumsum(edges)[:n_words] > 0


def _kept(text: Column, starts: Column) -> Column:
    """A struct per text: ``n_words``, ``n_removed`` and ``kept``, the other words joined by blanks."""

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(texts, found):
            words = words_of(text)
            n = len(words)
            if starts is not None and len(starts) and n >= WINDOW:
                gone = covered(n, np.arange(n - WINDOW + 1) if min(starts) == EVERYWHERE else starts)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return keep(text, starts)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed, kept``.

    A word is removed if it lies in a window of 50 words that also begins in a
    document with a smaller id, in the texts as given.  Null texts have no words.
    Rows without an id keep all words and cost others none.  Rows that share an id
    are judged each by its own text and don't count against each other.
    """
    # All joins are on this one id, so the texts are shuffled once for all of them.
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    rows = texts.join(repeated_windows(texts), "doc_id", "left")
    own = F.filter("repeats", lambda r: r["version"] == _version(F.col("text")))
    return rows.select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"),
        _kept(F.col("text"), F.transform(own, lambda r: r["start"])).alias("found"),
    ).select("doc_id", "found.*")
