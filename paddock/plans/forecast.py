"""Podium forecasts: how likely each entry of the latest season is to finish in the first three.

A logistic regression learns from all earlier seasons.  What it sees of an entry is known
before the start: the grid place, and how often the driver and the team reached the podium
in the seasons before.  Those shares are drawn towards the general one, the more so the
fewer entries stand behind them, so a newcomer starts as an average driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.quality import dedupe_by_key

# Entries at the general podium share that every driver and team is given beforehand.
PRIOR_ENTRIES = 10.0


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _form(entries: DataFrame, who: str, general: float) -> DataFrame:
    """Per season and driver or team: log odds of a podium, from the seasons before it."""
    seasons = entries.groupBy(who, "race_year").agg(F.count("podium").alias("n"), F.sum("podium").alias("podiums"))
    before = Window.partitionBy(who).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    podiums = F.coalesce(F.sum("podiums").over(before), F.lit(0))
    share = (podiums + F.lit(PRIOR_ENTRIES * general)) / (n + F.lit(PRIOR_ENTRIES))
    return seasons.select(who, "race_year", _log_odds(share).alias(f"{who}_form"))


def podium_forecast(results: DataFrame, races: DataFrame) -> DataFrame:
    """A chance from 0 to 1 for every race and driver of the latest season with results.

    Of several results for a race and driver, the lowest ``result_id`` counts.  Entries
    without a driver or a known season are left out.  Without earlier seasons, or if these
    saw no podium or nothing else, all entries share one chance.
    """
    entries = dedupe_by_key(
        results.filter("driver_id IS NOT NULL").select("race_id", "driver_id", "result_id", "constructor_id", "grid", "position"),
        ["race_id", "driver_id"], ["result_id"],
    ).join(races.filter("race_year IS NOT NULL").select("race_id", "race_year").distinct(), "race_id")
    latest = entries.agg(F.max("race_year")).first()[0]
    past = F.col("race_year") < F.lit(latest)
    # Outcomes of the season to forecast are erased here, so nothing later can use them.
    entries = entries.select(
        "race_id", "driver_id", "race_year", F.coalesce("constructor_id", F.lit(-1)).alias("constructor_id"), "grid",
        F.when(past, F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("int")).alias("podium"),
    )
    count, podiums = entries.agg(F.count("podium"), F.coalesce(F.sum("podium"), F.lit(0))).first()
    if podiums in (0, count):
        general = podiums / count if count else 0.5
        return entries.filter(~past).select("race_id", "driver_id", F.lit(float(general)).alias("podium_chance"))
    general = podiums / count
    # A start from the pit lane (0) or an unknown place tells little; a flag each lets the data decide.
    placed = F.col("grid") > 0
    known = (
        entries.join(_form(entries, "driver_id", general), ["driver_id", "race_year"])
        .join(_form(entries, "constructor_id", general), ["constructor_id", "race_year"])
        .withColumns({
            "place": F.when(placed, F.col("grid").cast("double")).otherwise(0.0),
            "front": F.when(placed, 1 / F.col("grid")).otherwise(0.0),
            "pit_lane": F.coalesce((F.col("grid") <= 0).cast("double"), F.lit(0.0)),
            "no_place": F.col("grid").isNull().cast("double"),
        })
    )
    seen = ["place", "front", "pit_lane", "no_place", "driver_id_form", "constructor_id_form"]
    rows = VectorAssembler(inputCols=seen, outputCol="seen").transform(known)
    model = LogisticRegression(featuresCol="seen", labelCol="podium", regParam=0.001).fit(rows.filter(past))
    # The last digits depend on the order in which tasks add up, hence the rounding.
    chance = F.round(vector_to_array("probability")[1], 4)
    return model.transform(rows.filter(~past)).select("race_id", "driver_id", chance.alias("podium_chance"))
