"""The operators applied to whole tables of a folder, with production settings.

Each job takes ``(spark, folder)``; the folder holds ``documents.parquet`` and the
other tables a job reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    alignment,
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    nearest_vectors,
    personal_data,
    quality,
    substring_dedup,
    token_counts,
    toxicity,
    url_reputation,
    whitening,
)
from paddock.llm.shipping import ship_package

TOKEN_LIMIT = 512
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: str, folds: int):
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix in which sources weigh 1, 2, 3, 1, 2, 3, ..."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"), weights=(1, 2, 3), share=1.0, cap=3.0)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has, as counts and a digest."""
    found = substring_dedup.drop_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest document id."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds; the fourth is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of two of three folds; the third is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    found = toxicity.score_documents(docs, labels.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, in passages of ten words or more."""
    return decontamination.contamination_report(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Exact byte-level BPE token counts of every document; the vocabulary lies in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary, TOKEN_LIMIT)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules, else by what is known of its host.

    A page shows the document whose number ends its path.  Where that document is
    labelled, the page counts as judged: bad if it is toxic or of low quality.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels")
    bad = labels.groupBy("doc_id").agg(F.max(((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")).alias("bad"))
    number = F.regexp_extract(url_reputation.split_url(F.col("url"))[1], r"/([0-9]+)(?:\.html|/)?$", 1).try_cast("long")
    outcomes = pages.select("url", number.alias("doc_id")).join(bad, "doc_id")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return nearest_vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document; the vocabularies lie in ``TOKENIZER_DIR``."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokens(_table(spark, folder, "documents"), *files)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every vector."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=16)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good, learned from the labels of four of five folds; the fifth is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    found = quality.score_quality(docs, labels.where(~held_out), threshold=0.3)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
