"""Token alignment against a plain version that looks at all pairs of tokens."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from paddock.llm import alignment as A
from paddock.llm.token_counts import byte_letters
from tests.llm.conftest import prose

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.isfile, FILES)), reason="needs tokenizer files")

#: Made up for the test: runs of blanks, all kinds of line ends, marks that one side spells in other ways.
TEXTS = [
    "The cat sat on the mat. The cat's hat!", "a  b   c", " leading", "trailing ", "   ", " ", "tabs\tand\nlines\r\n  mixed \n x",
    "½ ﬁ é é naïve Ünïcödé 😀 漢字", "a▁b is not a blank", "<s> and <|endoftext|> are text", "x" * 3000, None, "",
    " no break   x", prose(1, 400), prose(1, 400), prose(2, 50), "\n", "a\n", "\x1f y", "12,345.67 (8)",
]


def plain(texts):
    """Whole texts through both tokenizers, then every pair of tokens compared."""
    import sentencepiece
    import tokenizers

    a_side = tokenizers.Tokenizer.from_file(FILES[0])
    a_side.encode_special_tokens = True
    b_side, letters = sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_letters()

    def ends(tokens, spelled):
        at, out = 0, []
        for token in tokens:
            out.append((at, at := at + len(spelled(token))))
        return out

    a_bytes = lambda t: bytes(letters[c] for c in a_side.id_to_token(t))
    b_bytes = lambda t: bytes([t - 3]) if b_side.is_byte(t) else b_side.id_to_piece(t).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not text or not b"".join(map(a_bytes, a)) == b"".join(map(b_bytes, b)) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        a_at, b_at = ends(a, a_bytes), ends(b, b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_at) for y, (t, f) in zip(b, b_at) if s < f and t < e]
        shared = sorted({e for _, e in a_at} & {e for _, e in b_at})
        groups = []
        for low, high in zip([0, *shared], shared):
            side = lambda tokens, at: ",".join(str(t) for t, (s, e) in zip(tokens, at) if low <= s and e <= high)
            groups.append(f"{side(a, a_at)}|{side(b, b_at)}")
        counts.update(links)
        rows.append((a, b, groups, links))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
         sum(counts[p] for p in links), sha256(";".join(groups).encode()).hexdigest() if a else "")
        for a, b, groups, links in rows
    ]


@pytest.mark.parametrize("runs", [64, 2])
def test_alignment_equals_the_plain_version(spark, monkeypatch, runs):
    monkeypatch.setattr(A, "RUNS", runs)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id LONG, text STRING").repartition(7)
    found = {r[0]: tuple(r)[1:] for r in A.align_tokens(docs, *FILES).collect()}
    assert [found[n] for n in range(len(TEXTS))] == plain(TEXTS)


def test_alignment_of_odd_rows(spark, odd_docs):
    found = A.align_tokens(odd_docs, *FILES)
    assert found.count() == odd_docs.count()
    assert found.where("doc_id IN (3, 4) AND n_a + n_b + n_links + count_sum = 0 AND groups_sha256 = ''").count() == 2
    assert A.align_tokens(odd_docs.limit(0), *FILES).count() == 0


def test_merged_runs_add_up():
    import numpy as np

    rng = np.random.default_rng(5)
    runs, expected = [], Counter()
    for _ in range(7):
        pairs = np.unique(rng.integers(0, 400_000, 150_000))
        totals = rng.integers(1, 9, len(pairs))
        expected.update(dict(zip(pairs.tolist(), totals.tolist())))
        runs.append(A._frames(pairs, totals))
    merged = [(p, t) for pairs, totals in A._merged(runs) for p, t in zip(pairs.tolist(), totals.tolist())]
    assert merged == sorted(expected.items())
