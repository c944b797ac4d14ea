"""Align the tokens of two tokenizers over the same texts, and count which tokens meet.

Tokens of both sides are linked where their bytes overlap.  How often a pair of tokens is
linked in all texts shows which tokens stand for each other, for example to carry
embeddings from one vocabulary to the other.

Pairs are counted outside memory.  Texts are read in blocks.  A block's records (pair,
document, links) are dealt over ``PARTS`` parts by the token of the second side, sorted
and compressed: one run per block and part.  Runs are merged, a bounded number at a time,
into one list of counts per part.  It is sorted by the second side's token, so each
token's highest count is known as soon as its pairs have passed.  Then every run meets
the counts of its part, and what the pairs add to each document goes back to its block.
No step holds more than a few runs and the counts of one part, which the vocabularies bound.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import slices
from paddock.llm.token_counts import byte_letters, ship_vocabulary
from paddock.session import new_run_folder

PARTS = 16
#: Characters of a block's texts, and runs that are merged or read at once.
BLOCK, RUNS = 3_000_000, 64
#: Pairs of a run that are unpacked at once while merging.
FRAME = 1 << 16
#: Chunks of text remembered per Python worker; the memory is emptied between blocks.
REMEMBERED = 300_000
#: Chunks that are aligned at once.
AT_ONCE = 2000
#: A blank after another: there a text can't be cut before every blank.
BLANKS = re.compile(r"(?:^|\s) ")

#: What a block leaves behind: a row per document (part -1) and its runs.
BLOCKS = (
    "block string, part int, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, pairs array<binary>, totals array<binary>, held binary, documents binary, links binary"
)
COUNTS = "part int, pairs array<binary>, totals array<binary>"
ADDED = "block string, best array<long>, counted array<long>"
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _arrow(schema: str) -> pa.Schema:
    """The Arrow schema of a list of names and types."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def chunks(text: str) -> list[str]:
    """Pieces of a text that tokenizers never join: cut at each blank that follows a visible character."""
    parts = text.split(" ")
    if not BLANKS.search(text):
        return parts
    found, held = [], []
    for part in parts:
        held.append(part)
        if part and not part[-1].isspace():
            found.append(" ".join(held))
            held = []
    return found + [" ".join(held)] if held else found


class Aligner:
    """The aligned tokens of chunks, each computed once; a chunk is known by its number."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = tokenizers.Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        letters = byte_letters()
        with open(byte_level, encoding="utf-8") as file:
            words = json.load(file)["model"]["vocab"]
        self.a_bytes = [b""] * (max(words.values()) + 1)
        for word, token in words.items():
            self.a_bytes[token] = bytes(letters[c] for c in word if c in letters)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.blank = self.b.piece_to_id("▁")
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("this vocabulary has pieces that go on after a blank, so texts can't be aligned in chunks")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.written = np.array([str(n) for n in range(max(len(self.a_bytes), len(names)))], dtype=object)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.sizes, self.links = array("q"), array("q")

    def learn(self, new: list[str]) -> None:
        """Align chunks not seen before, many at a time; those that end with white space go alone."""
        joining = [chunk for chunk in new if chunk and not chunk[-1].isspace()]
        for at in range(0, len(joining), AT_ONCE):
            self._learn(joining[at:at + AT_ONCE])
        for chunk in new:
            if not chunk or chunk[-1].isspace():
                self._learn([chunk])

    def _learn(self, new: list[str]) -> None:
        """Align chunks that stand next to each other; those that the tokens don't spell get no groups (None)."""
        text = " ".join(new)
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text) if text else [self.blank]
        spelled = b"".join(map(self.a_bytes.__getitem__, a)), b"".join(map(self.b_bytes.__getitem__, b))
        if not spelled[0] == spelled[1] == b" " + text.encode():
            if len(new) > 1:
                self._learn(new[:len(new) // 2])
                self._learn(new[len(new) // 2:])
            else:
                self.numbers[text] = len(self.groups)
                self.groups.append(None)
                self.sizes.extend((0, 0, 0, 0))
            return

        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        chunk_ends = np.cumsum([len(chunk.encode()) + 1 for chunk in new])
        # Between two neighbouring ends of either side lies what one pair of tokens shares.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        both = np.diff(ends, append=-1) == 0
        ends, group_ends = ends[~both], ends[both]
        self.links.frombytes((b[np.searchsorted(b_ends, ends)] << 32 | a[np.searchsorted(a_ends, ends)]).tobytes())
        counts = [np.bincount(np.searchsorted(chunk_ends, of)) for of in (a_ends, b_ends, group_ends, ends)]
        self.sizes.frombytes(np.column_stack(counts).astype(np.int64).tobytes())

        # The groups as text: each group's a tokens, then its b tokens, with what stands between.
        side = np.concatenate([np.searchsorted(group_ends, a_ends) * 2, np.searchsorted(group_ends, b_ends) * 2 + 1])
        order = np.argsort(side, kind="stable")
        side, chunk = side[order], np.searchsorted(chunk_ends, group_ends)[side[order] // 2]
        between = np.where(np.diff(side) == 0, ",", np.where(side[:-1] % 2 == 0, "|", np.where(np.diff(chunk) == 0, ";", "\n")))
        pieces = np.empty(2 * len(side) - 1, dtype=object)
        pieces[::2], pieces[1::2] = self.written[np.concatenate([a, b])[order]], between
        self.numbers.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += "".join(pieces.tolist()).split("\n")

    def numbered(self, texts: list[str | None]) -> list[list[int]]:
        """The chunk numbers of each text; null and empty texts have none."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        split = [chunks(text) if text else [] for text in texts]
        new = {chunk for parts in split for chunk in parts}.difference(self.numbers)
        if new:
            self.learn(list(new))
        return [[self.numbers[chunk] for chunk in parts] for parts in split]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(SparkFiles.get(byte_level), SparkFiles.get(pieces))


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpacked(data: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


def _frames(pairs: np.ndarray, totals: np.ndarray) -> dict[str, list[bytes]]:
    """Sorted pairs, as steps from one to the next, and their totals, in frames of bounded size."""
    cuts = range(0, len(pairs), FRAME)
    return {
        "pairs": [_packed(np.diff(pairs[at:at + FRAME], prepend=0)) for at in cuts],
        "totals": [_packed(totals[at:at + FRAME]) for at in cuts],
    }


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _block(aligner: Aligner, ids: list, texts: list, block: str) -> list[dict]:
    """Align a block of texts: a row for each document, then its runs."""
    numbers = aligner.numbered(texts)
    groups = [[aligner.groups[n] for n in parts] for parts in numbers]
    fine = [None not in parts for parts in groups]
    numbers = [np.array(parts if good else [], dtype=np.int64) for parts, good in zip(numbers, fine)]
    links, sizes = np.array(aligner.links, dtype=np.int64), np.array(aligner.sizes, dtype=np.int64).reshape(-1, 4)
    rows = []
    for place, (doc_id, parts, own) in enumerate(zip(ids, groups, numbers)):
        n_a, n_b, n_groups, n_links = sizes[own].sum(axis=0).tolist()
        digest = sha256(";".join(parts).encode()).hexdigest() if len(own) else ""
        rows.append(dict(block=block, part=-1, place=place, doc_id=doc_id, n_a=n_a, n_b=n_b, n_groups=n_groups,
                         n_links=n_links, groups_sha256=digest))

    # How often each chunk occurs in each document, then the same for the pairs that the chunks link.
    owner = np.repeat(np.arange(len(ids)), [len(own) for own in numbers])
    occurring, times = np.unique(np.concatenate(numbers) * len(ids) + owner, return_counts=True)
    chunk, owner = occurring // len(ids), occurring % len(ids)
    length = sizes[chunk, 3]
    starts = np.cumsum(sizes[:, 3]) - sizes[:, 3]
    at = np.repeat(starts[chunk] - np.cumsum(length) + length, length) + np.arange(length.sum())
    used, place = np.unique(links[at], return_inverse=True)
    part = (used >> 32) % PARTS
    order = np.argsort(part, kind="stable")
    rank = np.argsort(order)
    records, linked = _summed(rank[place] * len(ids) + np.repeat(owner, length), np.repeat(times, length))
    pair, owner = records // len(ids), records % len(ids)
    held = np.bincount(pair, minlength=len(used))
    totals = np.add.reduceat(linked, np.cumsum(held) - held) if len(used) else linked

    borders = np.searchsorted(part[order], np.arange(PARTS + 1))
    for number, (low, high) in enumerate(zip(borders, borders[1:])):
        if low < high:
            own = slice(*np.searchsorted(pair, [low, high]))
            rows.append(dict(
                block=block, part=number, **_frames(used[order[low:high]], totals[low:high]),
                held=_packed(held[low:high]), documents=_packed(owner[own].astype(np.uint32)),
                links=_packed(linked[own].astype(np.uint32)),
            ))
    return rows


def _merged(runs: list[dict]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs into one, piece by piece: different pairs in order with their sums.

    A heap tells which run's unpacked frame ends first; up to there all pairs are complete.
    """
    frames = [zip(run["pairs"], run["totals"]) for run in runs]
    open_runs, heap = {}, []

    def unpack(run: int) -> None:
        frame = next(frames[run], None)
        if frame:
            pairs = np.cumsum(_unpacked(frame[0]))
            open_runs[run] = pairs, _unpacked(frame[1])
            heapq.heappush(heap, (int(pairs[-1]), run))

    for run in range(len(runs)):
        unpack(run)
    while heap:
        last, done = heapq.heappop(heap)
        ready = []
        for run, (pairs, totals) in open_runs.items():
            cut = int(np.searchsorted(pairs, last, side="right"))
            ready.append((pairs[:cut], totals[:cut]))
            open_runs[run] = pairs[cut:], totals[cut:]
        yield _summed(*map(np.concatenate, zip(*ready)))
        del open_runs[done]
        unpack(done)


def _merge_runs(key: tuple, runs: pa.Table) -> pa.Table:
    """One run from a bounded number of them."""
    pairs, totals = map(np.concatenate, zip(*_merged(runs.to_pylist())))
    return pa.Table.from_pylist([dict(part=key[0].as_py(), **_frames(pairs, totals))], _arrow(COUNTS))


def _highest(counts: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a part with their counts, and whether no pair of the same second token has more."""
    pairs = np.concatenate([np.cumsum(_unpacked(frame)) for frame in counts["pairs"]])
    totals = np.concatenate([_unpacked(frame) for frame in counts["totals"]])
    first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(totals))))
    return pairs, totals, totals == highest


def _give_back(key: tuple, runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the pairs of each run add to the documents of its block."""
    out = []
    if runs.num_rows:
        pairs, totals, best = _highest(counts.slice(0, 1).to_pylist()[0])
        for run in runs.to_pylist():
            own = np.concatenate([np.cumsum(_unpacked(frame)) for frame in run["pairs"]])
            at = np.repeat(np.searchsorted(pairs, own), _unpacked(run["held"]))
            owner, links = _unpacked(run["documents"], np.uint32), _unpacked(run["links"], np.uint32).astype(np.int64)
            sums = np.zeros((2, int(owner.max()) + 1), dtype=np.int64)
            np.add.at(sums[0], owner, links * best[at])
            np.add.at(sums[1], owner, links * totals[at])
            out.append(dict(block=run["block"], best=sums[0].tolist(), counted=sums[1].tolist()))
    return pa.Table.from_pylist(out, _arrow(ADDED))


def _complete(key: tuple, documents: pa.Table, added: pa.Table) -> pa.Table:
    """The documents of a block with all that its runs brought back."""
    documents = documents.sort_by("place")
    sums = np.zeros((2, documents.num_rows), dtype=np.int64)
    for row in added.to_pylist():
        sums[:, :len(row["best"])] += np.array([row["best"], row["counted"]])
    found = documents.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))
    return found.select(_arrow(ALIGNED).names)


def _slice(slices: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(slices).cast("long"))


def _counted(runs: DataFrame, most: int) -> DataFrame:
    """The runs of each part merged into one; ``most`` is the largest number of runs that a part has."""
    while True:
        slices = max(1, -(-most // RUNS))
        runs = runs.groupBy("part", _slice(slices, "pairs").alias("slice")).applyInArrow(_merge_runs, COUNTS)
        if slices == 1:
            return runs
        most = slices


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of ``docs``: its tokens on both sides, their groups and links, and how common the links are.

    ``byte_level`` is the path of a byte-level tokenizer's JSON file (side a), ``pieces``
    that of a sentencepiece model (side b).  Side a reads each text after a blank, which
    side b adds itself.  A group ends where tokens of both sides end.  ``n_best`` counts the
    links whose pair is the most frequent one of its b token; ``count_sum`` adds up how
    often the pair of each link is linked in all texts.

    Null and empty texts, and texts that the tokens don't spell exactly, count 0 and have an
    empty digest.  Repeated rows stay, and each counts; other columns are left out.
    """
    spark = docs.sparkSession
    names = [ship_vocabulary(spark, path) for path in (byte_level, pieces)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, count = _aligner(*names), 0
        for batch in batches:
            rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()))
            for part in slices(rows, lambda row: len(row[1] or "") + 100, BLOCK):
                found = _block(aligner, *zip(*part), f"{TaskContext.get().partitionId()}-{count}")
                yield from pa.Table.from_pylist(found, _arrow(BLOCKS)).to_batches()
                count += 1

    stored = new_run_folder(spark, "alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, BLOCKS).write.parquet(stored)
    blocks = spark.read.parquet(stored)
    documents = blocks.where("part < 0").select("block", "place", *[n for n in _arrow(ALIGNED).names if n in blocks.columns])
    runs = blocks.where("part >= 0").select("block", "part", "pairs", "totals", "held", "documents", "links")

    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    counts = _counted(runs.select("part", "pairs", "totals"), most)
    # The runs of a part are read in slices, each with a copy of the part's counts.
    parts = max(1, -(-most // RUNS))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    added = (
        runs.groupBy("part", _slice(parts, "block").alias("slice"))
        .cogroup(counts.select("*", every.alias("slice")).groupBy("part", "slice"))
        .applyInArrow(_give_back, ADDED)
    )
    return documents.groupBy("block").cogroup(added.groupBy("block")).applyInArrow(_complete, ALIGNED)
