"""Language, toxicity, url reputation, mixing and vector search on small invented data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import language_id as L
from paddock.llm import mixing as M
from paddock.llm import nearest_vectors as V
from paddock.llm import toxicity as X
from paddock.llm import url_reputation as U
from paddock.llm.samples import labelled_sample, marked
from tests.llm.conftest import by_id, prose

ALPHABETS = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "nopqrstu"}


def test_languages_are_told_apart(spark, odd_docs):
    known = {lang: prose(0, 150, letters).split() for lang, letters in ALPHABETS.items()}
    rows = [(n, " ".join(random.Random(n).choices(words, k=40)), lang) for lang, words in known.items() for n in range(100)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    found = L.identify_languages(docs.where("doc_id >= 60").withColumn("doc_id", F.struct("doc_id", "lang")), docs.where("doc_id < 60"))
    assert found.where("doc_id.lang = lang_pred AND accepted").count() >= 0.98 * found.count()
    odd = {r.doc_id: r.lang_pred for r in L.identify_languages(odd_docs, odd_docs).collect()}
    assert odd[3] == odd[4] == odd[5] == "und"
    signs = spark.createDataFrame([(1, "½ ² ①"), (2, "½ " + rows[0][1])], "doc_id LONG, text STRING")
    assert [r.lang_pred for r in L.identify_languages(signs, docs.where("doc_id < 60")).orderBy("doc_id").collect()] == ["und", "aa"]
    assert L.keep_identified(odd_docs, odd_docs).columns == odd_docs.columns
    assert L.identify_languages(odd_docs.limit(0), odd_docs.limit(0)).count() == 0


def test_copies_enter_a_sample_once(spark):
    rows = [("aa", prose(n, 20)) for n in range(40)] + [("aa", prose(0, 20))] * 200
    docs = spark.createDataFrame(rows, "lang STRING, text STRING")
    assert labelled_sample(docs, marked(docs, "lang"), "lang", 40, 1000) == sorted(rows[:40])
    pieces = labelled_sample(docs, marked(docs, "lang"), "lang", 40, 30)
    assert len(pieces) == 40 and {len(text) for _, text in pieces} == {30}
    assert not all(any(text.startswith(piece) for _, text in rows) for _, piece in pieces)


#: Invented insults; the corpus below is made up for the test.
INSULTS = ("zorgblat", "fumblewick", "snorkelpuff")


def insulted(seed: int, insult: str) -> str:
    words = prose(seed, 60).split()
    words[seed % 60] = insult
    return " ".join(words)


def test_insults_are_found_in_texts_not_seen_before():
    train = [(False, prose(n, 60)) for n in range(300)] + [(True, insulted(n, INSULTS[n % 3])) for n in range(300, 500)]
    score = X.Scorer(X.train(train, 0.4))
    toxic = score([insulted(n, INSULTS[n % 3]) for n in range(600, 700)])
    clean = score([prose(n, 60) for n in range(700, 800)])
    assert (toxic > 0.5).mean() > 0.95 and (clean > 0.5).mean() < 0.05
    bent = score([insulted(900, w) for w in ("zorg-bl.at", "zorxgblat", "zorgblats", "z o r g b l a t")])
    assert (bent > clean.mean()).all()


def test_toxicity_of_odd_rows(odd_docs):
    labelled = odd_docs.select("doc_id", F.when(F.col("doc_id") == 1, 1).when(F.col("doc_id") == 7, 0).alias("toxic"))
    for labels in (labelled, labelled.limit(0)):
        scores = [r.score for r in X.score_documents(odd_docs, labels).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def plain_targets(sizes: dict, weights, cap):
    """Fill sources by weight; one that reaches its cap stops, and the rest goes to the others."""
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_names, targets = sum(sizes.values()), list(names), {}
    while True:
        level = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if level * weight[s] > cap * sizes[s]]
        if not full:
            return targets | {s: level * weight[s] for s in open_names}
        for s in full:
            targets[s] = cap * sizes[s]
            left -= targets[s]
            open_names.remove(s)


def test_mix_meets_its_targets(spark):
    rnd = random.Random(1)
    rows = [(n, prose(n, rnd.randint(1, 90)), source) for n, source in enumerate(
        ["big"] * 200 + ["mid"] * 60 + ["tiny"] * 3 + [None] * 20)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = plain_targets(sizes, (1, 2, 3), 3)
    plan = M.plan_mix(docs).groupBy("source").agg(F.first("target"), F.sum("taken"), F.max(F.col("taken") / F.col("size")))
    for source, target, taken, most in plan.collect():
        assert target == pytest.approx(want[source]) and abs(taken - target) <= 1 and most <= 3
    assert by_id(M.plan_mix(docs), "*") == by_id(M.plan_mix(docs.repartition(7)), "*")
    mixed = M.mix(docs).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(M.WORD))))
    assert all(abs(words - want[source]) <= 1 for source, words in mixed.collect())


def test_mix_of_odd_rows(odd_docs):
    assert M.plan_mix(odd_docs).count() == odd_docs.count()
    assert M.mix(odd_docs).columns == [*odd_docs.columns, "mix_copy"]
    assert M.mix(odd_docs.limit(0)).count() == 0


def test_urls_rules_and_reputation(spark):
    urls = ["https://WWW.good.org/a?x=1", "http://bad.net/es/1#t", "http://worse.com", "no url", None, "x://sub.bad.net/fr", "https://spam.org/p",
            "https://new.spam.org/p", "https://new.good.org/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id LONG, url STRING")
    judged = [("https://spam.org/1", 1)] * 60 + [("https://www.good.org/1", 0)] * 60
    outcomes = spark.createDataFrame(judged, "url STRING, bad INT")
    found = U.judge_urls(pages, outcomes, [("block", "net/es/"), ("allow", "com/"), ("allow", "bad.net/es/1")])
    assert by_id(found, "page_id", "host", "path", "rule", "verdict") == [
        (0, "www.good.org", "/a", None, "allow"), (1, "bad.net", "/es/1", "bad.net/es/1", "allow"),
        (2, "worse.com", "", None, "allow"), (3, "", "", None, "allow"), (4, "", "", None, "allow"),
        (5, "sub.bad.net", "/fr", None, "allow"), (6, "spam.org", "/p", None, "block"),
        (7, "new.spam.org", "/p", None, "block"), (8, "new.good.org", "/p", None, "allow"),
    ]
    assert U.judge_urls(pages, outcomes.limit(0), []).where("verdict = 'allow'").count() == len(urls)


def test_prior_strength_is_learned_from_the_hosts(spark):
    """Hosts drawn from a known beta distribution show how many pages it counts for."""
    draw = np.random.default_rng(5)

    def strength(a, b):
        rows = [(f"h{n}", "d", int(draw.binomial(20, draw.beta(a, b))), 20) for n in range(2000)]
        hosts = spark.createDataFrame([*rows, ("new", "d", 0, 0)], "host STRING, domain STRING, host_bad LONG, host_judged LONG")
        return U.prior_strength(*U._variation(hosts, "host", "domain").first()[1:])

    assert strength(2, 6) == pytest.approx(8, rel=0.15) and strength(15, 25) == pytest.approx(40, rel=0.25)
    assert U.prior_strength(None, None, None) == U.prior_strength(0.0, 0.0, 0.0) == U.STRENGTH


def test_few_bad_pages_on_a_new_suffix_do_not_block(spark):
    rows = [("a.org", 0)] * 45 + [("b.com", 0)] * 45 + [("x.new", 1)] * 5
    found = {r.host: r["mean"] for r in U.host_reputation(spark.createDataFrame(rows, "host STRING, bad INT")).collect()}
    assert found["a.org"] < 0.05 and 0.3 < found["x.new"] < 0.5


def test_neighbours_against_brute_force(spark):
    rows = np.random.default_rng(4).normal(size=(600, 32))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(rows)], "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = V.nearest(vectors, F.col("vec_id") % 20 == 0, k=10).collect()
    scores = rows[::20] @ rows.T
    scores[np.arange(30), np.arange(0, 600, 20)] = -9
    want = {(20 * q, int(v)) for q, near in enumerate(np.argsort(-scores, axis=1)[:, :10]) for v in near}
    assert len(found) == 300 and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [1.0, None]),
            (20, [2.0, 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = V.nearest(vectors, F.col("vec_id") % 20 == 0, k=2)
    assert by_id(found, "query_id", "rank", "vec_id", "score") == [(0, 1, 20, 2.0), (0, 2, 1, 1.0), (20, 1, 0, 2.0), (20, 2, 1, 2.0)]
    assert V.nearest(vectors.limit(0), F.col("vec_id") % 20 == 0, k=2).count() == 0
