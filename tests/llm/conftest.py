"""Small made-up corpora with odd rows."""

import random

import pytest

DOCUMENTS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
#: Columns that no operator asks for, named like ones they might use inside.
CLASHING = {"size": 1, "key": "k", "version": 7, "found": True, "spans": "s", "doc": "d", "group_id": 5, "words": 3}


def prose(seed: int, words: int, letters: str = "abcdefghijklmnop") -> str:
    """Invented words, the same for the same seed."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and ids, clashing extra columns."""
    from pyspark.sql import functions as F

    rows = [
        (1, prose(1, 80), "aa", "s1", 400), (2, prose(1, 80), "aa", "s2", 400), (2, prose(1, 80), "aa", "s2", 400),
        (3, None, "aa", "s1", None), (4, "", None, None, 0), (5, " \n\t ", "bb", "s3", 4), (6, "one", "bb", None, 3),
        (7, prose(7, 20_000), None, "s1", None), (8, "x" * 50_000, "bb", "s1", 50_000), (None, prose(9, 60), "bb", "s2", 1),
        (None, None, None, None, None), (10, "12 !! 34 ??", "aa", "s2", 11), (10, prose(11, 70), "aa", "s2", 11),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return docs.withColumns({name: F.lit(value) for name, value in CLASHING.items()})


def by_id(df, *columns):
    """Rows as tuples, in a stable order."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)
