"""Passage removal and near-duplicate groups against brute force."""

import random
import tracemalloc

import numpy as np
import pytest

from paddock.llm import near_duplicates as N
from paddock.llm import substring_dedup as S
from tests.llm.conftest import by_id, prose


def passages(seed: int, n: int) -> list[str]:
    """Documents that share passages of various lengths, some whole copies."""
    rnd = random.Random(seed)
    shared = [prose(1000 + i, rnd.randint(40, 130)) for i in range(4)]
    docs = [" ".join([prose(i, rnd.randint(0, 60)), rnd.choice(shared), prose(500 + i, rnd.randint(0, 60))]) for i in range(n)]
    return docs + docs[:3]


def test_removed_words_match_brute_force(spark):
    texts = passages(3, 25)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    first, want = {}, []
    words = [t.split() for t in texts]
    for doc, w in enumerate(words):
        for at in range(len(w) - S.WINDOW + 1):
            first.setdefault(tuple(w[at:at + S.WINDOW]), doc)
    for doc, w in enumerate(words):
        gone = set()
        for at in range(len(w) - S.WINDOW + 1):
            if first[tuple(w[at:at + S.WINDOW])] < doc:
                gone.update(range(at, at + S.WINDOW))
        want.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sum(row[2] for row in want) > 0
    assert by_id(S.drop_repeated_passages(docs), "doc_id", "n_words", "n_removed", "kept") == sorted(want, key=str)


def test_cover_aligns_any_two_windows():
    for shift in range(S.PERIOD):
        assert any((at + shift) % S.PERIOD in S.COVER for at in S.COVER)


def test_passages_of_odd_rows(odd_docs):
    found = by_id(S.drop_repeated_passages(odd_docs), "doc_id", "n_words", "n_removed")
    assert len(found) == odd_docs.count()
    assert (1, 80, 0) in found and found.count((2, 80, 80)) == 2 and (3, 0, 0) in found and (None, 60, 0) in found
    assert S.drop_repeated_passages(odd_docs.limit(0)).count() == 0


def jaccard(a: str, b: str) -> float:
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (N.text_words(a), N.text_words(b))]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_groups_match_brute_force(spark):
    rnd = random.Random(5)
    texts = []
    for base in range(6):
        words = prose(base, 150).split()
        texts.append(" ".join(words))
        for _ in range(5):
            copy = list(words)
            for _ in range(rnd.randint(0, 6)):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if jaccard(texts[a], texts[b]) >= N.SIMILARITY and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    assert by_id(N.near_duplicate_groups(docs), "doc_id", "group_id") == sorted(enumerate(group), key=str)


def test_pairs_within_a_family_of_similar_texts_are_found(spark, monkeypatch):
    core = prose(1, 80)
    texts = [" ".join([core, prose(100 + n // 2, 10), prose(1000 + n, 10)]) for n in range(400)]
    assert jaccard(texts[0], texts[1]) >= N.SIMILARITY > 0.7 > jaccard(texts[0], texts[2])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    want = [(n, n - n % 2) for n in range(400)]
    for part in (N.PART, 90):
        monkeypatch.setattr(N, "PART", part)
        assert by_id(N.near_duplicate_groups(docs), "doc_id", "group_id") == sorted(want, key=str)


def test_signatures_agree_as_often_as_weighted_sets_are_alike():
    left = {1: 3.0, 2: 1.0, 3: 0.5, 4: 2.0}
    right = {1: 1.0, 2: 1.0, 3: 1.5, 5: 2.0}
    alike = sum(min(left.get(k, 0), right.get(k, 0)) for k in range(6)) / sum(max(left.get(k, 0), right.get(k, 0)) for k in range(6))
    elements = np.array([*left, *right], dtype=np.uint64) * np.uint64(7919)
    signatures = N.dart_signatures(elements, np.array([*left.values(), *right.values()]), np.repeat([0, 1], 4), 2, 4000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(alike, abs=0.03)


def test_groups_of_odd_rows(odd_docs):
    found = by_id(N.near_duplicate_groups(odd_docs), "doc_id", "group_id")
    assert len(found) == odd_docs.count()
    assert found.count((2, 1)) == 2 and (3, 3) in found and (4, 4) in found and found.count((None, None)) == 2
    assert N.near_duplicate_groups(odd_docs.limit(0)).count() == 0
    kept = N.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 3, 4, 5, 6, 7, 8, 10, 10]


def test_texts_that_share_an_id_are_judged_each_by_itself(spark):
    rows = [(1, prose(1, 60)), (2, prose(1, 60)), (2, prose(2, 60)), (2, prose(2, 60)), (3, prose(2, 60)), (3, prose(3, 60))]
    kept = N.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert by_id(kept, "doc_id", "text") == sorted([rows[0], rows[2], rows[5]], key=str)


def test_many_very_short_texts_take_little_memory():
    tracemalloc.start()
    signed = N.sign_texts([f"a{n} b{n}" for n in range(10_000)], N.WordHashes(), False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(signed) == 10_000 and peak < 100_000_000
