"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def marked(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns, a ``mark`` that tells texts apart, and the text's ``chance`` to be sampled; empty texts are left out."""
    docs = docs.where(F.length("text") > 0)
    return docs.select(*columns, F.xxhash64("text").alias("mark"), unit_hash(F.col("text")).alias("chance"))


def labelled_sample(docs: DataFrame, labelled: DataFrame, label: str, per_label: int, chars: int) -> list[tuple]:
    """About ``per_label`` different texts of each label as (label, text), at most ``chars`` characters of each.

    ``labelled`` has a row ``label, mark, chance`` for every labelled text of ``docs`` (see
    ``marked``), so that whole texts are neither joined nor shuffled.  Texts are chosen by
    their hash: reruns and any partitioning give the same sample, and copies count once.  Of
    a longer text a piece from anywhere in it is taken.  Rows without a label are left out.
    At most the bound times the number of labels reaches the driver, sorted.
    """
    known = labelled.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), "mark", "chance").distinct()
    sizes = known.groupBy("label").agg(F.count("*").alias("texts"))
    chosen = known.join(sizes, "label").where(F.col("chance") < F.lit(per_label) / F.col("texts")).select("label", "mark")
    kind = chosen.schema["label"].dataType.simpleString()
    chosen = docs.sparkSession.createDataFrame(chosen.collect(), f"label {kind}, mark long")
    # The list is bounded, so it is sent to where the texts are.
    texts = docs.where(F.length("text") > 0).select("text", F.xxhash64("text").alias("mark")).join(F.broadcast(chosen), "mark")
    start = F.floor(unit_hash(F.col("text"), seed=1) * F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    pieces = texts.select("label", "mark", F.substring("text", start, F.lit(chars)).alias("text")).distinct()
    return sorted((r["label"], r["text"]) for r in pieces.collect())


def unit_hash(*columns: Column, seed: int = 0) -> Column:
    """A number from 0 to 1, exclusive, that depends on the columns and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits + 0.5) / float(1 << 53)
