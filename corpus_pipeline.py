"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps; ``folder``
holds the tables that a stage needs besides its documents.  All but the last return
the columns of ``docs``; the last adds ``mix_copy``, which counts repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import decontamination, language_id, mixing, near_duplicates, personal_data
from paddock.llm.shipping import ship_package
from paddock.session import delete_own_folder, new_run_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a clear language; learned from the documents that state theirs."""
    ship_package(spark)
    return language_id.keep_identified(docs, train=docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ship_package(spark)
    return near_duplicates.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents that are mostly such passages."""
    ship_package(spark)
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources by weight, better documents first, as many words as there are in all."""
    return mixing.mix(docs, weights=(1, 2, 3), share=1.0, cap=3.0)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is stored in the session's shared folder before the next
    begins, and removed once the next is stored.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        stored = new_run_folder(spark, name)
        stage(spark, docs, folder).write.parquet(stored)
        if before:
            delete_own_folder(spark, before)
        docs, before = spark.read.parquet(stored), stored
    return docs
