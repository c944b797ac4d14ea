"""Mix the sources of a corpus to target shares, better documents first.

Every source gets a target in words.  A source is taken whole as often as its
target allows; the rest is a weighted sample without replacement: each document
draws an exponential key divided by its quality, keys are sorted within the source
and documents are taken until their sizes add up to the rest; of the last one only
the words that are still missing.

The sort never holds a whole source in one place.  Keys are dealt into about as
many bins as the square root of the source's documents; bin totals tell where the
budget ends, and only the documents of that one bin are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.samples import unit_hash
from paddock.llm.storage import settled

#: Words are what stands between ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: The least weight a document can have, so that every document can be drawn.
LEAST_QUALITY = 0.05


def text_quality(text: Column) -> Column:
    """The share of letters and blanks in a text, from ``LEAST_QUALITY`` to 1; junk and markup score low."""
    clean = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text))
    return F.greatest(F.coalesce(clean, F.lit(0.0)), F.lit(LEAST_QUALITY))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Each row as ``doc``, with its source, size in words, quality and sampling key."""
    text = F.col("text")
    return docs.select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        text_quality(text).alias("quality"),
        unit_hash(F.col("doc_id"), text, seed=seed).alias("draw"),
    ).withColumn("key", -F.log("draw") / F.col("quality"))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Add ``target``: the words each source should give to the mix.

    ``sources`` has one row per source with its ``source_size``.  In code point
    order, null last, sources take the weights in turn and split ``share`` of all
    words by them.  No target exceeds ``cap`` times its source's size; what is over
    goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
    # Sources fill up in the order of size by weight.  The level that the others share is the highest
    # one reached when the first 0, 1, 2, ... sources in this order stop at their caps.
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * cap
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.withColumn("target", F.least(F.col("weight") * F.col("level"), cap * F.col("source_size")))


def _bin() -> Column:
    """The bin of a key: keys of a source spread about evenly over ``bins`` bins."""
    return F.least(F.floor(F.col("bins") * (1 - F.exp(-F.col("key") * F.col("mean_quality")))), F.col("bins") - 1)


def _plan(sized: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """One row per source: its target, how often it is taken whole, and the last bin and key of the rest."""
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("bins"),
        F.avg("quality").alias("mean_quality"),
    )
    sources = source_targets(sources, weights, share, cap).select(
        F.col("source").alias("of"), "source_size", "target", "bins", "mean_quality",
        F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).alias("epochs"),
    )
    sources = settled(sources.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    # Equal keys belong to rows that agree in id and text; they are taken together.
    keys = _of_source(sized, sources).withColumn("bin", _bin())
    bins = keys.groupBy("of", "bin").agg(F.sum("size").alias("bin_size"), F.first("rest").alias("rest"))
    before = F.sum("bin_size").over(Window.partitionBy("of").orderBy("bin")) - F.col("bin_size")
    last = (
        bins.withColumn("before", before)
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("bin_size") > F.col("rest")))
        .select(F.col("of").alias("last_of"), F.col("bin").alias("last_bin"), "before")
    )
    inside = keys.join(last, keys["of"].eqNullSafe(last["last_of"]) & (keys["bin"] == last["last_bin"]))
    inside = inside.groupBy("of", "last_bin", "before", "rest", "key").agg(F.sum("size").alias("size"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("key"))
    missing = F.col("rest") - (F.col("reached") - F.col("size"))
    cuts = (
        inside.withColumn("reached", reached)
        .where((F.col("reached") > F.col("rest")) & (missing >= 0))
        .select(F.col("of").alias("cut_of"), "last_bin", F.col("key").alias("last_key"), (missing / F.col("size")).alias("part"))
    )
    return settled(sources.join(cuts, sources["of"].eqNullSafe(cuts["cut_of"]), "left").drop("cut_of"))


def _of_source(sized: DataFrame, sources: DataFrame) -> DataFrame:
    return sized.join(sources, sized["source"].eqNullSafe(sources["of"]))


def _sampled_words() -> Column:
    """Words that the sample takes of a row, beyond the whole epochs."""
    earlier = (_bin() < F.col("last_bin")) | ((_bin() == F.col("last_bin")) & (F.col("key") < F.col("last_key")))
    last = (_bin() == F.col("last_bin")) & (F.col("key") == F.col("last_key"))
    words = F.when(earlier, F.col("size")).when(last, F.round(F.col("size") * F.col("part")).cast("long"))
    return F.coalesce(words, F.lit(0).cast("long"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first ``words`` words."""
    pattern = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), words.cast("string"), F.lit("}+"))
    return F.regexp_substr(text, pattern)


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, cap: float = 3.0, seed: int = 0
) -> DataFrame:
    """Per document: ``doc_id, source, size, source_size, target, taken``; the last is in words.

    A null text has no words and is never taken.  Rows without a source form a
    source of their own, the last one.  Rows that agree in id and text are taken or
    left together.  The result depends on the rows and the seed alone.
    """
    sized = settled(_sized(docs, seed).select(F.col("doc.doc_id"), "source", "size", "quality", "key"))
    return _of_source(sized, _plan(sized, weights, share, cap)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + _sampled_words()).alias("taken"),
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, cap: float = 3.0, seed: int = 0
) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns and
    ``mix_copy``, which counts its repeats from 1.

    One document per source may end with a cut text, its ``n_chars`` too.
    Documents without words are left out.
    """
    sized = _sized(docs, seed)
    plan = _plan(settled(sized.select("source", "size", "quality", "key")), weights, share, cap)
    sizes = F.concat(F.array_repeat("size", F.col("epochs").cast("int")), F.array(_sampled_words()))
    taken = _of_source(sized, plan).select("doc", "size", F.posexplode(F.filter(sizes, lambda n: n > 0)).alias("at", "words"))
    cut = F.col("words") < F.col("size")
    text = F.when(cut, first_words(F.col("doc.text"), F.col("words"))).otherwise(F.col("doc.text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(cut, F.length(text).cast(kind)).otherwise(F.col("doc.n_chars"))
    columns = [new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns if c.lower() != "mix_copy"]
    return taken.select(*columns, (F.col("at") + 1).alias("mix_copy"))
