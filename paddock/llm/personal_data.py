"""Find personal data in texts, in DataFrame expressions alone.

Four kinds have exact rules: email, ip, card and phone.  Their spans always count.
Beyond them there are candidates that no rule settles: long keys and long numbers.
For these, three labelers vote on every span: one on its format, one with lists of
known values, one on the words before it.  Expectation-maximisation estimates how far
each labeler can be trusted and how likely each span is personal; with these
likelihoods as labels a naive Bayes classifier over the spans' shapes is trained, and
it decides on the candidates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import settled

RULED = ("email", "ip", "card", "phone")
KINDS = (*RULED, "key", "number")

# Repetitions are possessive and starts are pinned to the start of a run, so that the time stays
# proportional to the text even for very long runs of one kind of character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Runs of at least 12 digits; shorter ones can't be cards and can't hide one.
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
KEY = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{24,}+"
NUMBER = r"[0-9](?:[\x20-]?[0-9]){8,}+"
BYTE_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"

#: Formats of issued values: hashes and keys of usual lengths, evenly grouped numbers.
ISSUED = r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?:[0-9]{4}[\x20-]){3}[0-9]{4}|[0-9]{12,19})$"
#: Values that stand for nobody: addresses for examples and private networks, repeated digits.
PUBLIC = r"^(?:10\.|127\.|192\.168\.|192\.0\.2\.|0\.0\.0\.0)|^([0-9])\1+$|@example\.(?:com|org|net)$"
#: Beginnings of issued values: card networks, country codes, key prefixes.
KNOWN = r"^(?:4[0-9]|5[1-5]|3[47]|6011|\+[1-9]|AKIA|ghp_|sk-|xox)"
#: Words before a value that say it is personal, or that it is not.
PERSONAL_CUE = r"(?i)(?:mail|contact|call|tel|phone|fax|card|account|iban|token|key|secret|password|login|user)\P{L}*$"
PUBLIC_CUE = r"(?i)(?:version|isbn|issn|doi|order|article|page|commit|checksum|build)\P{L}*$"

ROUNDS = 15


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts double, digit by digit."""
    backwards = F.reverse(_digits(value))
    single = F.regexp_replace(backwards, "(.).?", "$1")
    double = F.translate(F.regexp_replace(backwards, ".(.?)", "$1"), "0123456789", "0246813579")
    total = F.aggregate(F.split(F.concat(single, double), ""), F.lit(0), lambda n, d: n + F.coalesce(d.try_cast("int"), F.lit(0)))
    return total % 10 == 0


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & _passes_luhn(value)


def _matches(text: Column, kind: str, pattern: str, accept: Callable[[Column], Column], hint: Column) -> Column:
    """Accepted matches of one pattern as structs, in order; ``hint`` is a quick test that a text may have any."""
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,before:string>>")
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            piece["value"].alias("value"), F.right(piece["gap"], F.lit(24)).alias("before"),
        )
        good = piece["value"].isNotNull() & accept(piece["value"])
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])
    return F.coalesce(F.when(hint, found), empty)


def find_spans(docs: DataFrame) -> DataFrame:
    """Add ``ruled`` and ``open``: the spans that rules settle, and the candidates that overlap none of them."""
    text = F.col("text")
    has = lambda pattern: text.rlike(pattern)
    yes = lambda value: F.lit(True)
    ruled = F.concat(
        _matches(text, "email", EMAIL, yes, text.contains("@")),
        _matches(text, "ip", IP, lambda v: v.rlike(BYTE_PARTS), has(IP)),
        _matches(text, "card", CARD, _is_card, has(CARD)),
        _matches(text, "phone", PHONE, lambda v: F.length(_digits(v)).between(9, 15), text.contains("+")),
    )
    candidates = F.concat(
        _matches(text, "key", KEY, yes, has(KEY)), _matches(text, "number", NUMBER, lambda v: ~_is_card(v), has(NUMBER))
    )
    docs = docs.withColumn("ruled", ruled).withColumn("candidates", candidates)
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    apart = F.filter("candidates", lambda c: ~F.exists("ruled", lambda r: meets(c, r)))
    return docs.withColumn("open", apart).drop("candidates")


def votes(span: Column) -> list[Column]:
    """What the format, list and context labelers say of a span: 1 personal, -1 not, 0 no opinion."""
    value, before = span["value"], span["before"]
    ruled = span["rank"] < len(RULED)
    return [
        F.when(ruled | value.rlike(ISSUED), 1).otherwise(-1),
        F.when(value.rlike(PUBLIC), -1).when(value.rlike(KNOWN), 1).otherwise(0),
        F.when(before.rlike(PERSONAL_CUE), 1).when(before.rlike(PUBLIC_CUE), -1).otherwise(0),
    ]


def shape(span: Column) -> list[Column]:
    """The features of the span classifier."""
    value = span["value"]
    digits = F.round(F.length(_digits(value)) * 4 / F.length(value)).cast("int")
    return [
        F.concat(F.lit("length "), F.least(F.floor(F.length(value) / 4), F.lit(16)).cast("string")),
        F.concat(F.lit("digits "), digits.cast("string")),
        F.concat(F.lit("parts "), F.least(F.size(F.split(value, "[^A-Za-z0-9]+")), F.lit(8)).cast("string")),
    ]


def label_likelihoods(spans: DataFrame) -> DataFrame:
    """Add ``personal``, the likelihood of each vote pattern, to rows ``v0, v1, v2, n``.

    Expectation-maximisation over the counted patterns: given how often each labeler
    says what of personal and of other spans, weigh the patterns; from the weighted
    patterns count anew how often the labelers say what.
    """
    names = ("v0", "v1", "v2")
    personal = F.lit(1.0) / (1 + F.exp(-(F.col("v0") + F.col("v1") + F.col("v2")).cast("double")))
    for _ in range(ROUNDS):
        sides = {"yes": F.col("n") * personal, "no": F.col("n") * (1 - personal)}
        sums = [F.sum(weight).alias(side) for side, weight in sides.items()]
        sums += [
            F.sum(F.when(F.col(v) == vote, weight).otherwise(0.0)).alias(f"{side} {v} {vote}")
            for side, weight in sides.items() for v in names for vote in (-1, 0, 1)
        ]
        seen = spans.agg(*sums).first()
        if not seen["yes"] or not seen["no"]:
            break
        odds = F.lit(seen["yes"] / seen["no"])
        for v in names:
            says = F.lit(1.0)
            for vote in (-1, 0, 1):
                rate = lambda side: (seen[f"{side} {v} {vote}"] + 1) / (seen[side] + 3)
                says = F.when(F.col(v) == vote, rate("yes") / rate("no")).otherwise(says)
            odds = odds * says
        personal = odds / (1 + odds)
    return spans.withColumn("personal", personal)


def train_classifier(found: DataFrame) -> Callable[[Column], Column]:
    """A test for spans, trained on all spans of ``found`` (the result of ``find_spans``)."""
    span = F.col("span")
    spans = found.select(F.explode(F.concat("ruled", "open")).alias("span"))
    rows = spans.select(*(v.alias(f"v{n}") for n, v in enumerate(votes(span))), F.array(*shape(span)).alias("shape"))
    rows = settled(rows.groupBy("v0", "v1", "v2", "shape").agg(F.count("*").alias("n")).coalesce(1))
    labelled = label_likelihoods(rows)
    totals = labelled.agg(F.sum(F.col("n") * F.col("personal")), F.sum(F.col("n") * (1 - F.col("personal")))).first()
    yes, no = (total or 0.0 for total in totals)
    seen = labelled.select(F.explode("shape").alias("feature"), "n", "personal").groupBy("feature").agg(
        F.sum(F.col("n") * F.col("personal")).alias("yes"), F.sum(F.col("n") * (1 - F.col("personal"))).alias("no")
    )
    weight = F.log((F.col("yes") + 1) / (yes + 2)) - F.log((F.col("no") + 1) / (no + 2))
    weights = {r["feature"]: r["weight"] for r in seen.select("feature", weight.alias("weight")).collect()}
    if not weights:
        return lambda span: F.lit(False)
    known = F.create_map(*(F.lit(x) for item in sorted(weights.items()) for x in item))
    prior = F.log(F.lit((yes + 1) / (no + 1)))
    return lambda span: prior + sum((F.coalesce(known[f], F.lit(0.0)) for f in shape(span)), F.lit(0.0)) > 0


def label_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``ruled`` and ``spans`` to the documents: arrays of ``start, rank, end, kind, value, before``
    in code points, end exclusive, sorted by start and kind.

    ``spans`` has the ruled ones and those candidates that the classifier takes for
    personal.  A null text has none.
    """
    found = find_spans(docs)
    personal = train_classifier(find_spans(docs.select("text")))
    spans = F.concat("ruled", F.filter("open", personal))
    return found.withColumn("spans", F.array_sort(spans)).withColumn("ruled", F.array_sort("ruled")).drop("open")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the number of ruled spans of each kind, their digest, and all spans as text.

    Repeated rows stay; other columns are left out.
    """
    found = label_personal_data(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("ruled", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, RULED), F.sha2(as_text(F.col("ruled")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans")
    )


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets, such as ``[email]``.

    Of overlapping spans the later one goes with the earlier.  All columns are kept;
    ``n_chars``, where there is one, counts the new text.
    """
    found = label_personal_data(docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.col("text")))

    def step(state: Column, span: Column) -> Column:
        text = F.col("text").substr(state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], text, mark).alias("out"))

    rest = lambda state: F.concat(state["out"], F.col("text").substr(state["at"] + 1, F.length("text")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(F.col("text"))
    found = found.withColumn("clean", text)
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.size("spans") > 0, F.length("clean").cast(kind)).otherwise(F.col("doc.n_chars"))
    return found.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
