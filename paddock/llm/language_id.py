"""Tell the language of texts by how well they compress.

Each language has a zstandard dictionary of raw sample text.  A text is cut into
blocks, every block is compressed with every dictionary, and the language with the
smallest total wins: its dictionary holds most of the text's strings already.  A
narrow margin to the runner-up rejects the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.samples import labelled_sample, marked

UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
#: Training bound: so many sampled texts of a language, so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 200, 500
#: Characters compressed at a time, so that a long text does not become its own dictionary.
BLOCK_CHARS = 2000
LEVEL = 6
#: How much smaller than the runner-up, as a share of it, the best size must be for acceptance.
MIN_MARGIN = 0.002
#: The margin at which the score is one half.
HALF_SURE = 0.01


def letters_only(text: str) -> str:
    """Lower-case words of letters, one blank between them."""
    return NO_LETTERS.sub(" ", text.lower()).strip()


def fit_languages(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> tuple[tuple[str, bytes], ...]:
    """One dictionary of raw text per language, from a bounded sample of the rows with ``text`` and ``lang``."""
    samples = defaultdict(list)
    for lang, text in labelled_sample(docs, marked(docs, "lang"), "lang", texts, chars):
        samples[lang].append(letters_only(text))
    return tuple((lang, "\n".join(found).encode()) for lang, found in sorted(samples.items()))


@lru_cache(maxsize=2)
def _compressors(languages: tuple) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, sample in languages:
        held = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        out.append((lang, zstandard.ZstdCompressor(dict_data=held, write_content_size=False)))
    return out


def classify(text: str | None, compressors: list) -> tuple[str, float]:
    """The language of one text and the margin to the runner-up, as a share of the runner-up's size."""
    text = letters_only(text or "")
    # Signs such as a superscript 2 or a circled 1 count as word characters, but are no letters.
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    blocks = [text[at:at + BLOCK_CHARS].encode() for at in range(0, len(text), BLOCK_CHARS)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def language(text: Column, languages: tuple) -> Column:
    """A struct per text: ``lang`` and ``margin``; ``und`` for texts that are null or have no letter."""

    @F.pandas_udf("lang string, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(languages)
        for texts in batches:
            yield pd.DataFrame([classify(t, compressors) for t in texts], columns=["lang", "margin"])

    return predict(text)


def identify_languages(docs: DataFrame, train: DataFrame) -> DataFrame:
    """Per document: ``doc_id, lang_pred, score, accepted``, learned from the rows of ``train``.

    ``accepted`` is false for ``und`` and for margins under ``MIN_MARGIN``.  Repeated
    rows stay; other columns are left out.  Without training rows all texts are ``und``.
    """
    found = docs.select("doc_id", language(F.col("text"), fit_languages(train)).alias("found"))
    return found.select(
        "doc_id",
        F.col("found.lang").alias("lang_pred"),
        (F.col("found.margin") / (F.col("found.margin") + HALF_SURE)).alias("score"),
        ((F.col("found.lang") != UNDETERMINED) & (F.col("found.margin") >= MIN_MARGIN)).alias("accepted"),
    )


def keep_identified(docs: DataFrame, train: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
    """The documents whose language is clear, all columns unchanged."""
    row = docs.select(F.struct("*").alias("doc"), language(F.col("text"), fit_languages(train)).alias("found"))
    row = row.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.margin") >= min_margin))
    return row.select("doc.*")
