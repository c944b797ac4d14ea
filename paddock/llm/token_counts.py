"""Exact token counts of texts and of their prefixes, for byte-level BPE vocabularies.

A piece of text (a word with its leading space, a run of digits, ...) is encoded
by dynamic programming over its prefixes: every prefix has exactly one last token
that can follow the encoding of what comes before it, so the count at a prefix is
the count before that token plus one.  The counts at all prefixes answer "how many
tokens do the first n characters take" and "where must this text be cut to fit a
budget" without encoding anything again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE tokenizers: contractions, words, numbers, symbols, blanks.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
#: Pieces remembered per Python worker; the memory is emptied when full.
REMEMBERED = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, as letter -> byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts the tokens of texts and prefixes for one vocabulary (the JSON text of a tokenizer file)."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in file["model"]["vocab"].items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.longest = max(map(len, self.ids))
        self.specials = [t["content"] for t in file["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)")
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._counts: dict[str, int] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at the right (side 1) or left (side 0) end while ``token`` was
        being merged, each with the rank of the merge that used it up."""
        found = self._edges.get((token, side))
        if found is None:
            found, part = [(token, float("inf"))], self.parts.get(token)
            while part:
                found.append((part[side], part[2]))
                part = self.parts.get(part[side])
            self._edges[token, side] = found
        return found

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' text is these two tokens: no merge across the
        border comes before the merges inside them (of equal merges the leftmost comes first)."""
        known = self._follows.get((left, right))
        if known is None:
            known = not any(
                (rank := self.merges.get((a, b))) is not None and rank < used_a and rank <= used_b
                for a, used_a in self._edge(left, 1)
                for b, used_b in self._edge(right, 0)
            )
            if len(self._follows) >= REMEMBERED:
                self._follows.clear()
            self._follows[left, right] = known
        return known

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens in the first 0, 1, ... bytes of one piece."""
        data, ids = piece.encode(), self.ids
        last: list[int | None] = [None]
        counts = [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ids.get(data[start:end])
                if token is not None and (not start or self._can_follow(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def _piece_total(self, piece: str) -> int:
        known = self._counts.get(piece)
        if known is None:
            if len(self._counts) >= REMEMBERED:
                self._counts.clear()
            known = self.piece_counts(piece)[-1]
            if len(piece) < 100:
                self._counts[piece] = known
        return known

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text between special tokens, and those tokens (True)."""
        at = 0
        for found in self._special.finditer(text):
            yield text[at:found.start()], False
            yield found[0], True
            at = found.end()
        yield text[at:], False

    def count(self, text: str) -> int:
        """Tokens of the whole text; special tokens written in it count as one each."""
        total, known = 0, self._counts
        for part, special in self._parts(text):
            if special:
                total += 1
                continue
            for piece in PIECES.findall(part):
                n = known.get(piece)
                total += self._piece_total(piece) if n is None else n
        return total

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens in the first 0, 1, ... characters of the text, each as if the text ended there."""
        out, settled = [0], 0
        for part, special in self._parts(text):
            if special:
                # Up to its last character a special token is ordinary text that joins what precedes it.
                start = len(out) - 1
                out += [self.count(text[:start + n]) for n in range(1, len(part))] + [settled + 1]
                settled += 1
                continue
            blanks, before_blanks = "", settled
            for piece in PIECES.findall(part):
                if piece in CONTRACTIONS:
                    counts = [self.count(piece[:n]) for n in range(1, len(piece) + 1)]
                else:
                    counts = self._char_counts(piece)
                counts = [settled + n for n in counts]
                if blanks and piece[0].isspace():
                    # At the end of a text a run of blanks is one piece; inside, its last blank is split off.
                    counts[0] = before_blanks + self._piece_total(blanks + piece[0])
                out += counts
                blanks, before_blanks = piece if piece.isspace() else "", settled
                settled += self._piece_total(piece)
        return out

    def _char_counts(self, piece: str) -> list[int]:
        """Tokens in the first 1, 2, ... characters of one piece."""
        counts, at, out = self.piece_counts(piece), 0, []
        for char in piece:
            at += len(char.encode())
            out.append(counts[at])
        return out

    def cut(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that takes at most ``budget`` tokens."""
        counts = self.prefix_counts(text)
        return max(n for n, tokens in enumerate(counts) if tokens <= budget)


@lru_cache(maxsize=2)
def _counter(file: str) -> PrefixCounter:
    """One counter per Python worker, from the vocabulary file that Spark shipped to it."""
    with open(SparkFiles.get(file), encoding="utf-8") as f:
        return PrefixCounter(f.read())


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each text (null: 0), for a vocabulary sent with ``ship_vocabulary``."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def prefix_token_counts(text: Column, vocabulary: str) -> Column:
    """Token counts after 0, 1, ... characters of each text, as an array (null: [0])."""

    @F.pandas_udf("array<int>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.prefix_counts(t or "") for t in texts])

    return counts(text)


def tokens_up_to(counts: Column, chars: Column | int) -> Column:
    """Tokens in the first ``chars`` characters, looked up in stored prefix counts."""
    at = F.least(F.lit(chars) if isinstance(chars, int) else chars, F.size(counts) - 1)
    return F.get(counts, at)


def chars_within(counts: Column, budget: Column | int) -> Column:
    """Length of the longest prefix within a token budget, looked up in stored prefix counts."""
    fits = F.transform(counts, lambda tokens, at: F.when(tokens <= budget, at))
    return F.array_max(fits)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_tokens, over_limit`` over its whole text.

    A null text is empty.  Repeated rows stay, other columns are left out, an
    empty table gives an empty result.
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary_path)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), name).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
