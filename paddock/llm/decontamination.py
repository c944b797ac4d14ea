"""Find and remove passages of test items in training documents.

All items go into one suffix automaton over their normalised words.  A document
is streamed through it word by word, which gives at each word the length of the
longest passage ending there that also stands in some item.  Passages of
``window`` words or more are contamination; an item shorter than that counts when
it occurs whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of letters a-z, digits and characters beyond ASCII; A-Z are lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Bytes of item text per automaton; a larger test set is searched in several blocks.
BLOCK_BYTES = 2_000_000

FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
#: What ``decontaminate`` needs of a text: its coverage and, if passages were cut out, what is left of it.
CLEANED = "n_words long, n_hit long, text string"


def normal_words(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8 (null: none)."""
    return text.encode().translate(_NORMAL).split() if text else []


class ItemAutomaton:
    """Suffix automaton over the words of all items, each item with an id (or None)."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in normal_words(text)]
            if words:
                coded.append((item, words))
                state = 0
                for word in words:
                    state = self._extend(state, word)
        self.shortest = min([window, *(len(words) for _, words in coded)])
        self._mark(coded)

    def _copy(self, state: int, word: int, target: int) -> int:
        """Split ``target`` so that the passages reached from ``state`` have their own state."""
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        known = self.next[state].get(word)
        if known is not None:
            return known if self.length[known] == self.length[state] + 1 else self._copy(state, word, known)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[state] + 1)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._copy(state, word, target)
        return new

    def _mark(self, coded: list[tuple[str | None, list[int]]]) -> None:
        """Note which items each window belongs to, and where short items are complete."""
        self.window_items: dict[int, set] = {}
        self.whole_items: dict[int, list[tuple[int, str | None]]] = {}
        for item, words in coded:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= self.window:
                    self.window_items.setdefault(self._window_state(state), set()).add(item)
            if len(words) < self.window:
                self.whole_items.setdefault(state, []).append((len(words), item))

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a passage."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _whole(self, state: int, matched: int) -> Iterator[tuple[int, str | None]]:
        """Short items that end a passage of ``matched`` words."""
        while state > 0:
            yield from (x for x in self.whole_items.get(state, ()) if x[0] <= matched)
            state = self.link[state]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Contaminated spans (word positions, end exclusive) and the items they come from."""
        codes = np.fromiter((self.vocabulary.get(w, 0) for w in words), dtype=np.int32, count=len(words))
        # Only stretches made of item words alone can match.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0]))))
        spans: list[tuple[int, int]] = []
        items: set = set()
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < self.shortest:
                continue
            state = matched = 0
            for at, word in enumerate(codes[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    matched += 1
                longest = 0
                if matched >= self.window:
                    longest = matched
                    items |= self.window_items[self._window_state(state)]
                if self.whole_items:
                    for length, item in self._whole(state, matched):
                        longest = max(longest, length)
                        items.add(item)
                if longest:
                    spans.append((at - longest, at))
        return merge_spans(spans), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


@lru_cache(maxsize=1)
def _automaton(items: tuple, window: int) -> ItemAutomaton:
    return ItemAutomaton(list(items), window)


def _scan_block(items: tuple, window: int):
    """A UDF that adds what one block of items finds to what earlier blocks have found."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(items, window)
        for texts, before in batches:
            rows = []
            for text, spans, ids in zip(texts, before["spans"], before["items"]):
                words = normal_words(text)
                new, found = automaton.scan(words)
                if len(spans):
                    new = merge_spans(new + [(s["start"], s["end"]) for s in spans])
                rows.append((len(words), [{"start": a, "end": b} for a, b in new], sorted({*ids, *found} - {None})))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple]:
    """The items as tuples of (id, text), about ``block_bytes`` at a time; empty items are left out."""
    rows = items.select(F.col("item_id").cast("string").alias("item"), "text").where(F.length("text") > 0).distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield tuple(sorted(((r["item"], r["text"]) for r in part.collect()), key=str))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> Column:
    """A struct per document: ``n_words``, merged ``spans`` of word positions, ``items`` found.

    The test items travel to the executors in blocks of bounded size, and every
    document is held against every block.  A null text or item has no words; an
    item without an id contaminates but is not listed; repeated items count once.
    """
    return _search(docs["text"], item_blocks(items), window)


def _search(text: Column, blocks: Iterable[tuple], window: int) -> Column:
    """What the blocks of items have found in a text, as ``FOUND``."""
    found = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in blocks:
        found = _scan_block(block, window)(text, found)
    return found


def covered_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    Repeated rows stay, other columns are left out, an empty table on either side
    gives no hits.
    """
    found = docs.select("doc_id", contamination(docs, items, window).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        covered_words(F.col("found.spans")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def cut_spans(text: str | None, spans) -> str | None:
    """The text without the given spans of words and what stands between their words."""
    if text is None or not len(spans):
        return text
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return "".join([*kept, text[at:]])


def _clean_block(items: tuple, window: int):
    """A UDF that searches the last block of items and cuts out what all blocks have found."""

    @F.pandas_udf(CLEANED)
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(items, window)
        for texts, before in batches:
            rows = []
            for text, known in zip(texts, before):
                words = normal_words(text)
                spans = merge_spans(automaton.scan(words)[0] + [(s["start"], s["end"]) for s in known])
                left = cut_spans(text, [{"start": a, "end": b} for a, b in spans]) if spans else None
                rows.append((len(words), sum(b - a for a, b in spans), left))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "text"]).astype({"text": "object"})

    # A function that may be repeated is run once for a filter on its result and once more for the result.
    return clean.asNondeterministic()


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Documents without test passages: contaminated spans are cut out of the text, and documents
    of which more than ``max_coverage`` is contaminated are dropped.

    All columns are kept; ``n_chars``, where there is one, counts the new text.
    Documents without contamination, with null or empty texts too, come back unchanged.
    """
    *blocks, last = item_blocks(items)
    spans = _search(docs["text"], blocks, window)["spans"]
    row = docs.select(F.struct("*").alias("doc"), _clean_block(last, window)(docs["text"], spans).alias("found"))
    row = row.where(F.col("found.n_hit") <= max_coverage * F.col("found.n_words"))
    touched = F.col("found.n_hit") > 0
    new = {"text": F.when(touched, F.col("found.text")).otherwise(F.col("doc.text"))}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(touched, F.length("found.text").cast(kind)).otherwise(F.col("doc.n_chars"))
    return row.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
