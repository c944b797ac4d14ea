"""Group documents that are near copies of each other.

Two texts are near copies if at least ``SIMILARITY`` of their word shingles are
common to both.  Exact copies are joined first and go on as one text.  Signatures
come from darts: every shingle is a region as tall as its weight, hashed darts fall
on it in an order that depends on the shingle alone, and each coordinate of the
signature keeps the earliest dart that hits the text.  A text throws about as many
darts as its signature needs, however long it is, and two texts agree in a
coordinate as often as they are similar.

Texts that agree in a band of coordinates share a bucket.  Large families of near
copies are joined first, without comparing all their pairs: each round holds one text
per group against the bucket's most connected text, with an exact count of common
shingles, and joins the groups that match, until no bucket gives a new match.  Then
all texts of a bucket that are still in different groups are compared where they are, by
their signatures and, if they may be near copies, exactly.  Only links that join two
groups leave the bucket, so that a large family gives no more links than it has texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_groups
from paddock.llm.decontamination import normal_words
from paddock.llm.hashing import WordHashes, as_unit, mix_bits, slices, window_hashes
from paddock.llm.storage import settled

SHINGLE, SIMILARITY = 5, 0.8
#: At a similarity of 0.8 two texts miss each other in all bands in about 3 of a million cases.
BANDS, BAND_ROWS = 32, 5
#: Coordinates in which near copies agree; at a similarity of 0.8 fewer agree in about 3 of a million cases.
AGREEING = 104
#: Texts of a bucket that are compared with each other, or with so many others, at a time; fewer if they are long.
PART, PART_BYTES = 2000, 64_000_000
#: Chance of at most 0, 1, 2, ... darts in a cell that gets one on average.
AT_MOST = np.cumsum(np.exp(-1.0) / np.cumprod(np.concatenate(([1.0], np.arange(1, 16)))))
LATE = np.uint64(2**64 - 1)
#: Darts that a text of a few words throws, and darts that are thrown at once.
DARTS, AT_ONCE = 1300, 50_000


def text_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation; of a text that has none, what stands between blanks."""
    return normal_words(text) or (text.encode().split() if text else [])


def shingles(words: np.ndarray, repeats: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of hashed words and their weights: 1, or with ``repeats`` their number.

    A text of fewer than five words is one shingle.
    """
    found, counts = np.unique(window_hashes(words, min(SHINGLE, max(1, len(words)))), return_counts=True)
    return found, counts.astype(np.float64) if repeats else np.ones(len(found))


def dart_signatures(elements: np.ndarray, weights: np.ndarray, texts: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures of ``n_texts`` weighted sets, one row each; a set without elements gets zeros.

    ``texts`` names the set of each element.  The plane of an element has its weight
    as height and time as width; it is cut into unit cells that hold one dart on
    average.  Darts above the weight or after the set's time limit miss.
    """
    out = np.zeros((n_texts, size), dtype=np.uint64)
    total = np.bincount(texts, weights, n_texts)
    open_texts = total > 0
    darts = size * (np.log(size) + 3)
    while open_texts.any():
        limit = np.divide(darts, total, out=np.zeros(n_texts), where=total > 0)
        chosen = np.flatnonzero(open_texts[texts])
        columns = np.ceil(limit[texts[chosen]]).astype(np.int64)
        cells = columns * np.ceil(weights[chosen]).astype(np.int64)
        of = np.repeat(np.arange(len(chosen)), cells)
        within = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
        row, column = within // columns[of], within % columns[of]
        seed = mix_bits(mix_bits(elements[chosen][of], row + 1), column + 1)
        hits = np.searchsorted(AT_MOST, as_unit(seed), side="right")
        cell = np.repeat(np.arange(len(of)), hits)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(hits) - hits, hits)
        dart = mix_bits(seed[cell], nth + 2)
        element = chosen[of[cell]]
        text = texts[element]
        time = column[cell] + as_unit(dart)
        height = row[cell] + as_unit(mix_bits(dart, 3))
        hit = (time <= limit[text]) & (height <= weights[element])
        dart, text, time = dart[hit], text[hit], time[hit]
        place = text * size + (mix_bits(dart, 5) % np.uint64(size)).astype(np.int64)
        # A dart's name begins with its time, so that the earliest is the smallest.
        name = (time * (1 << 18)).astype(np.uint64) << np.uint64(32) | dart & np.uint64(0xFFFFFFFF)
        earliest = np.full(n_texts * size, LATE, dtype=np.uint64)
        np.minimum.at(earliest, place, name)
        earliest = earliest.reshape(n_texts, size)
        full = open_texts & (earliest != LATE).all(axis=1)
        out[full] = earliest[full]
        open_texts &= ~full
        darts *= 2
    return out


def _digest(words: np.ndarray) -> bytes:
    """16 bytes that tell word sequences apart."""
    if not len(words):
        return b""
    return b"".join(window_hashes(w, len(w))[:1].tobytes() for w in (words, mix_bits(words, 7)))


def sign_texts(texts: list[str | None], hashes: WordHashes, repeats: bool) -> pd.DataFrame:
    """Per text: a ``digest`` of its words, the hashes of its signature's ``bands``, and a byte of each coordinate.

    Few texts at a time throw their darts, which bounds the memory.
    """
    digests, bands, signatures = [], [], []
    for part in slices(texts, lambda t: len(t or "") // 6 + DARTS, AT_ONCE):
        words = [hashes.of(text_words(t)) for t in part]
        found = [shingles(w, repeats) if len(w) else (w, w.astype(np.float64)) for w in words]
        owner = np.repeat(np.arange(len(part)), [len(s) for s, _ in found])
        signature = dart_signatures(
            np.concatenate([s for s, _ in found]), np.concatenate([w for _, w in found]),
            owner, len(part), BANDS * BAND_ROWS,
        ).reshape(len(part), BANDS, BAND_ROWS)
        band = np.zeros((len(part), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for n in range(BAND_ROWS):
            band = mix_bits(band, 11) + signature[:, :, n]
        band = mix_bits(band, 13).view(np.int64)
        signatures += [row.tobytes() for row in signature.reshape(len(part), -1).astype(np.uint8)]
        digests += [_digest(w) for w in words]
        bands += [b if len(w) else None for b, w in zip(band, words)]
    return pd.DataFrame({"digest": digests, "bands": bands, "signature": signatures})


def _signed(text: Column, repeats: bool) -> Column:
    """A struct per text: a ``digest`` of its words and the hashes of its signature's ``bands``."""

    @F.pandas_udf("digest binary, bands array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            yield sign_texts(list(texts), hashes, repeats)[["digest", "bands"]]

    # A function that may be repeated is run once for a filter on its result and once more for the result.
    return sign.asNondeterministic()(text)


def _alike(left: Column, right: Column, repeats: bool) -> Column:
    """Whether two texts are at least ``SIMILARITY`` similar, by their shingles themselves."""

    @F.pandas_udf("boolean")
    def alike(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        known: dict[str, tuple] = {}
        for lefts, rights in batches:
            out = []
            for pair in zip(lefts, rights):
                for text in pair:
                    if text not in known:
                        if len(known) >= 100:
                            known.clear()
                        known[text] = shingles(hashes.of(text_words(text)), repeats)
                (a, a_weight), (b, b_weight) = (known.get(t) or shingles(hashes.of(text_words(t)), repeats) for t in pair)
                _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                common = np.minimum(a_weight[at_a], b_weight[at_b]).sum()
                out.append(common >= SIMILARITY * (a_weight.sum() + b_weight.sum() - common))
            yield pd.Series(out, dtype="bool")

    return alike(left, right)


def near_duplicate_groups(docs: DataFrame, repeats: bool = False) -> DataFrame:
    """Per document: ``doc_id, text_id, group_id``.

    ``text_id`` is the smallest id among exact copies, letter case and punctuation
    aside; ``group_id`` is the smallest id among all documents that near copies link
    together.  With ``repeats`` a shingle weighs as often as it occurs.  Documents
    without words stand alone, and so do rows without an id, whose ids stay null.
    Rows that share an id count as one document that is close to what any of them is close to.
    """
    signed = docs.select("doc_id", _signed(F.col("text"), repeats).alias("s")).select("doc_id", "s.*")
    signed = settled(signed.where(F.col("bands").isNotNull() & F.col("doc_id").isNotNull()))
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    # One row stands for all copies of a text.
    members = signed.select("doc_id", "digest").join(copies, "digest")
    firsts = signed.join(copies, (signed["digest"] == copies["digest"]) & (signed["doc_id"] == copies["text_id"]))
    entries = firsts.select("text_id", F.explode("bands").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    entries = settled(entries.join(shared, "bucket"))

    # The text that meets most others stands closest to what its near copies have in common.
    meets = entries.groupBy("text_id").agg(F.sum("texts").alias("meets"))
    texts = docs.select("doc_id", "text").join(meets, F.col("doc_id") == F.col("text_id"), "left_semi")
    texts = settled(texts.where(F.length("text") > 0).groupBy("doc_id").agg(F.min("text").alias("text")))
    entries = settled(entries.select("bucket", "text_id").join(meets, "text_id"))
    groups = meets.select("text_id", F.col("text_id").alias("group_id"))
    groups = _grow(entries, texts, groups, repeats)
    groups = _join_rest(entries, texts, groups, repeats)

    ids = members.join(groups, "text_id", "left").select(
        "doc_id", "text_id", F.coalesce("group_id", "text_id").alias("group_id")
    )
    ids = ids.groupBy("doc_id").agg(F.min("text_id").alias("text_id"), F.min("group_id").alias("group_id"))
    rows = docs.select("doc_id").join(ids, "doc_id", "left")
    return rows.select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id"), F.coalesce("group_id", "doc_id").alias("group_id"))


def _compared(pairs: DataFrame, texts: DataFrame, repeats: bool) -> DataFrame:
    """The pairs ``left, right`` of text ids, and whether their texts are ``alike``."""
    left = texts.select(F.col("doc_id").alias("left"), F.col("text").alias("left_text"))
    right = texts.select(F.col("doc_id").alias("right"), F.col("text").alias("right_text"))
    pairs = pairs.join(left, "left").join(right, "right")
    return settled(pairs.select("left", "right", _alike(F.col("left_text"), F.col("right_text"), repeats).alias("alike")))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after those of linked texts have become one."""
    of = lambda side: groups.select(F.col("text_id").alias(side), F.col("group_id").alias(f"{side}_group"))
    joined = connected_groups(
        links.join(of("left"), "left").join(of("right"), "right").select("left_group", "right_group")
    )
    groups = groups.join(joined, groups["group_id"] == joined["node"], "left")
    return settled(groups.select("text_id", F.coalesce("root", "group_id").alias("group_id")))


def _grow(entries: DataFrame, texts: DataFrame, groups: DataFrame, repeats: bool) -> DataFrame:
    """Join groups (``text_id, group_id``) that match a bucket's leader, until none does."""
    tested = None
    while True:
        standing = entries.join(groups, "text_id").groupBy("bucket", "group_id").agg(
            F.max(F.struct("meets", "text_id")).alias("best")
        )
        leaders = standing.groupBy("bucket").agg(F.max("best").alias("leader"), F.count("*").alias("groups"))
        pairs = (
            standing.join(leaders.where("groups > 1"), "bucket")
            .where(F.col("best.text_id") != F.col("leader.text_id"))
            .select(
                F.least("best.text_id", "leader.text_id").alias("left"),
                F.greatest("best.text_id", "leader.text_id").alias("right"),
            )
            .distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["left", "right"], "left_anti")
        pairs = _compared(pairs, texts, repeats)
        untested = pairs.select("left", "right")
        tested = untested if tested is None else settled(tested.union(untested))
        links = pairs.where("alike").select("left", "right")
        if links.isEmpty():
            return groups
        groups = _joined(groups, links)


def _described(text: Column, repeats: bool) -> Column:
    """What texts are compared by: ``bands``, ``signature`` and their hashed shingles in order, as bytes.

    With ``repeats`` each occurrence of a shingle is one of its own.
    """

    @F.pandas_udf("bands array<long>, signature binary, elements binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            out = []
            for text in texts:
                found, weights = shingles(hashes.of(text_words(text)), repeats)
                times = weights.astype(np.int64)
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                out.append(np.sort(mix_bits(np.repeat(found, times), nth)).tobytes())
            yield sign_texts(list(texts), hashes, repeats)[["bands", "signature"]].assign(elements=out)

    return describe.asNondeterministic()(text)


def _join_rest(entries: DataFrame, texts: DataFrame, groups: DataFrame, repeats: bool) -> DataFrame:
    """Join groups of which any two texts that share a bucket match.

    Only texts in buckets of several groups take part.  They are few, so their signatures
    are made again here; keeping those of all texts would move much more data.
    """
    rows = entries.select("bucket", "text_id").join(groups, "text_id")
    mixed = rows.groupBy("bucket").agg(F.min("group_id").alias("least"), F.max("group_id").alias("most"))
    rows = settled(rows.join(mixed.where("least < most").select("bucket"), "bucket"))
    held = texts.join(rows.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
    held = held.select(F.col("doc_id").alias("text_id"), _described(F.col("text"), repeats).alias("s"))
    held = settled(held.select("text_id", "s.*"))
    # A crowded bucket is split, and every part of it meets every other part and itself.
    sizes = rows.join(held.select("text_id", F.length("elements").alias("bytes")), "text_id").groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / PART, F.sum("bytes") / PART_BYTES)).alias("parts")
    )
    rows = rows.join(sizes, "bucket")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("text_id"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )
    rows = rows.join(held, "text_id").select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "bucket",
        F.when(F.col("own") == F.col("other"), F.xxhash64("text_id")).otherwise(F.col("own")).alias("side"),
        F.xxhash64("group_id").alias("group"), "text_id", "signature", "bands", "elements",
    )
    kind = rows.schema["text_id"].dataType.simpleString()
    links = settled(rows.repartition("part").sortWithinPartitions("part").mapInArrow(_joining_links, f"left {kind}, right {kind}"))
    return groups if links.isEmpty() else _joined(groups, links)


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near copies, but not of a side, that join the groups of a part; rows are sorted by part."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        part = rows["part"].to_numpy()
        # The last part may go on in the next batch.
        whole = int(np.searchsorted(part, part[-1])) if len(part) else 0
        held = rows.slice(whole)
        yield from _links_within(rows.slice(0, whole))
    if held is not None:
        yield from _links_within(held)


def _links_within(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare every row with the next of its part, then with the one after that, and so on.

    Two texts that share several buckets are compared in the first of their common bands.
    """
    part, side, bucket = (rows[name].to_numpy() for name in ("part", "side", "bucket"))
    group = np.unique(rows["group"].to_numpy(), return_inverse=True)[1]
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint8).reshape(len(part), BANDS * BAND_ROWS)
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(part), BANDS)
    elements = [np.frombuffer(e.as_py(), dtype=np.uint64) for e in rows["elements"]]
    at, step, links = np.arange(len(part)), 1, []
    while len(at):
        at = at[at + step < len(part)]
        at = at[part[at] == part[at + step]]
        apart = at[(side[at] != side[at + step]) & (group[at] != group[at + step])]
        equal = signatures[apart] == signatures[apart + step]
        # Eight coordinates are added at a time, each in a byte of its own.
        agreeing = equal.view(np.uint64).sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=1)
        close = apart[agreeing >= AGREEING]
        common = bands[close] == bands[close + step]
        close = close[bands[close, common.argmax(axis=1)] == bucket[close]]
        for a in close.tolist():
            b = a + step
            if group[a] != group[b] and _similar(elements[a], elements[b]):
                links.append((a, b))
                group[group == group[b]] = group[a]
        step += 1
    if links:
        left, right = (rows["text_id"].take(pa.array(ids)) for ids in zip(*links))
        yield from pa.table({"left": left, "right": right}).combine_chunks().to_batches()


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have ``SIMILARITY`` of their elements in common."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common >= SIMILARITY * (len(both) - common)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; all columns unchanged.

    Documents without words or without an id stay.  Different texts that share an id are
    judged each by itself; of rows with the same id and text one stays.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    known = F.col("doc_id").isNotNull()
    groups = near_duplicate_groups(docs.select(
        F.when(known, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))).alias("doc_id"), "text"))
    others = groups.where(F.col("group_id") < F.col("doc_id")).select("doc_id.*").distinct()
    # Both steps go by the same columns, so that whole texts are shuffled once.
    key = ["doc_id", "text_hash"]
    kept = rows.where(known).join(others, key, "left_anti").dropDuplicates(key)
    return kept.select("doc.*").unionByName(docs.where(~known))
