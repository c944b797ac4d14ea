"""Benchmark passages, personal data and token counts against plain versions."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from paddock.llm import decontamination as D
from paddock.llm import personal_data as P
from paddock.llm import token_counts as T
from tests.llm.conftest import by_id, prose


def plain_scan(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        known = D.normal_words(text)
        size = min(window, len(known))
        windows = {tuple(known[i:i + size]) for i in range(len(known) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if size and tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item)
    return hit, found


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_brute_force(seed):
    rnd = random.Random(seed)
    text = lambda n: " ".join(rnd.choice("ab") for _ in range(n))
    items = [(str(i), text(rnd.randint(0, 12))) for i in range(rnd.randint(0, 5))]
    words = D.normal_words(text(60))
    spans, found = D.ItemAutomaton(items, 6).scan(words)
    hit, want = plain_scan(words, items, 6)
    assert {i for a, b in spans for i in range(a, b)} == hit and found == want


def test_passages_are_found_and_cut(spark):
    item = prose(1, 14)
    docs = spark.createDataFrame(
        [(1, f"Start {item.upper()}, end.", 9), (2, "clean text", 10), (3, item, 1), (4, None, None)],
        "doc_id LONG, text STRING, n_chars LONG",
    )
    items = spark.createDataFrame([(7, item), (7, item), (8, ""), (None, None)], "item_id LONG, text STRING")
    report = by_id(D.contamination_report(docs, items), "doc_id", "n_words", "n_hit", "n_items", "contaminated")
    assert report == [(1, 16, 14, 1, True), (2, 2, 0, 0, False), (3, 14, 14, 1, True), (4, 0, 0, 0, False)]
    kept = by_id(D.decontaminate(docs, items, max_coverage=0.9), "doc_id", "text", "n_chars")
    assert kept == [(1, "Start , end.", 12), (2, "clean text", 10), (4, None, None)]


def test_blocks_of_items_add_up(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 12)) for i in range(9)], "item_id LONG, text STRING")
    docs = spark.createDataFrame([(i, " ".join(prose(n, 12) for n in range(i))) for i in range(4)], "doc_id LONG, text STRING")
    once = by_id(D.contamination_report(docs, items), "*")
    blocks = list(D.item_blocks(items, 200))
    assert len(blocks) > 1 and sum(map(len, blocks)) == 9
    monkeypatch.setattr(D, "item_blocks", lambda _: iter(blocks))
    assert by_id(D.contamination_report(docs, items), "*") == once
    assert by_id(D.decontaminate(docs, items, max_coverage=1.0), "*") == [(0, ""), (1, ""), (2, ""), (3, "")]


def test_documents_go_through_python_once(spark):
    items = spark.createDataFrame([(1, prose(1, 12))], "item_id LONG, text STRING")
    docs = spark.createDataFrame([(1, f"start {prose(1, 12)} end"), (2, "clean")], "doc_id LONG, text STRING")
    kept = D.decontaminate(docs, items, max_coverage=0.9)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert by_id(kept, "*") == [(1, "start  end"), (2, "clean")]


#: Made up for the test: none of these values belongs to anyone.
PERSONAL = [
    "mail a.b@c-d.org, or x@y.zz_q@w.com now", "1.2.3.4.5.6.7.8 and 300.1.1.1", "call +1 (555) 010-0199!",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "é😀 q@r.st", "1 " * 3000, "@@ ++ 12", "", None,
]


def plain_spans(text):
    digits = lambda v: re.sub(r"\D", "", v)
    luhn = lambda v: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits(v)))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(v)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, rule, good) in enumerate(rules)
             for m in re.finditer(rule, text or "") if good(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_ruled_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id LONG, text STRING")
    found = P.label_personal_data(docs).select("doc_id", P.as_text(F.col("ruled")).alias("ruled"))
    assert by_id(found, "*") == [(i, plain_spans(t)) for i, t in enumerate(PERSONAL)]


def test_redaction_keeps_the_rest(spark, odd_docs):
    docs = spark.createDataFrame([(1, PERSONAL[0], 1)], "doc_id LONG, text STRING, n_chars LONG")
    row = P.redact(docs).first()
    assert row.text == "mail [email], or [email][email] now" and row.n_chars == len(row.text)
    assert by_id(P.redact(odd_docs), "*") == by_id(odd_docs, "*")
    assert P.personal_data_report(odd_docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_is_counted_as_the_library_does(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as f:
        counter = T.PrefixCounter(f.read())
    rnd = random.Random(2)
    texts = ["", "they're  here\n\n ok", "a<|endoftext|> b", "日本 🎉é", "aaaaaaaaaaaa 12345"]
    texts += ["".join(rnd.choice("ab eE'rslt  \n\t19!.é日<|") for _ in range(40)) for _ in range(60)]
    for text in texts:
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert counter.prefix_counts(text) == want and counter.count(text) == want[-1]


def test_stored_counts_answer_budget_questions(spark, odd_docs, vocabulary):
    name = T.ship_vocabulary(spark, vocabulary)
    docs = spark.createDataFrame([(1, "the quick brown fox"), (2, None)], "doc_id LONG, text STRING")
    counts = docs.select("doc_id", T.prefix_token_counts(F.col("text"), name).alias("counts"))
    answers = counts.select("doc_id", T.tokens_up_to(F.col("counts"), 9), T.chars_within(F.col("counts"), 2))
    assert by_id(answers, "*") == [(1, 2, 9), (2, 0, 0)]
    assert T.count_tokens(odd_docs, vocabulary, 512).count() == odd_docs.count()
