"""Ratings across eras: drivers apart from their cars, and how certain a ranking is."""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalar import fn_position_score
from paddock.plans.checks import first_result_per_entry
from paddock.plans.dominance import driver_ranking
from paddock.session import settled

#: The solver stops when the squared error has fallen to this share of what it was.
PRECISION = 1e-14
REDRAWS = 1000


def driver_and_car_ratings(results: DataFrame, races: DataFrame, penalty: float = 10.0) -> DataFrame:
    """The score that each driver would be expected to get in an average car: ``driver_id, starts, rating``.

    A score (11 less the position in the top ten, else 0) is the sum of a common level, the
    driver's effect and the effect of the car, which is a team's in one season.  The effects
    are those of a ridge regression with the given penalty.  It is solved by conjugate
    gradients over the links between drivers and cars.  Each step is one join and one sum,
    so no task and no driver process ever holds the system of equations.
    """
    years = races.select("race_id", "race_year").distinct()
    score = F.when(F.col("position") <= 10, fn_position_score("position")).otherwise(0)
    rows = first_result_per_entry(results).join(years, "race_id").dropna(subset=["race_year", "driver_id", "constructor_id"])
    seats = settled(
        rows.select(
            F.struct(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), F.lit(0).alias("year")).alias("driver"),
            F.struct(F.lit("car").alias("kind"), F.col("constructor_id").alias("id"), F.col("race_year").alias("year")).alias("car"),
            score.cast("long").alias("score"),
        ).groupBy("driver", "car").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    )
    links = seats.select(F.col("driver").alias("node"), F.col("car").alias("other"), "n", "score").union(
        seats.select(F.col("car").alias("node"), F.col("driver").alias("other"), "n", "score")
    )
    total = seats.agg(F.sum("n").alias("n"), F.sum("score").alias("score")).first()
    if not total["n"]:
        return seats.select(F.col("driver.id").alias("driver_id"), F.col("n").alias("starts"), F.lit(0.0).alias("rating"))

    # Every unknown is scaled by the root of its diagonal entry, which leaves ones there.
    nodes = links.groupBy("node").agg(F.sum("n").alias("n"), F.sum("score").alias("score"))
    nodes = nodes.withColumn("scale", F.sqrt(F.col("n") + penalty))
    scales = nodes.select("node", "scale")
    links = links.join(scales, "node").join(scales.withColumnsRenamed({"node": "other", "scale": "other_scale"}), "other")
    links = settled(links.select("node", "other", (F.col("n") / F.col("scale") / F.col("other_scale")).alias("weight")))
    level_scale = sqrt(total["n"])
    state = nodes.select(
        "node", "n", "scale", (F.col("n") / F.col("scale") / level_scale).alias("to_level"), F.lit(0.0).alias("x"),
        (F.col("score") / F.col("scale")).alias("rest"), (F.col("score") / F.col("scale")).alias("way"),
    )
    state = settled(state)
    # The common level touches every row, so it is kept apart, as plain numbers.
    level, level_rest = 0.0, total["score"] / level_scale
    level_way = level_rest
    error = first_error = state.agg(F.sum(F.col("rest") ** 2)).first()[0] + level_rest ** 2
    while error > PRECISION * first_error:
        near = links.join(state.select(F.col("node").alias("other"), "way"), "other")
        near = near.groupBy("node").agg(F.sum(F.col("weight") * F.col("way")).alias("near"))
        state = settled(state.join(near, "node").withColumn(
            "pull", F.col("way") + F.col("near") + F.col("to_level") * level_way).drop("near"))
        sums = state.agg(
            F.sum(F.col("to_level") * F.col("way")).alias("level"), F.sum(F.col("way") * F.col("pull")).alias("way"),
            F.sum(F.col("rest") * F.col("pull")).alias("rest"), F.sum(F.col("pull") ** 2).alias("pull"),
            F.sum(F.col("rest") ** 2).alias("error"),
        ).first()
        # Summed anew each time: carried on from step to step, the rounding of the first, large
        # error would stay in it and keep it above the precision for good.
        error = sums["error"] + level_rest ** 2
        level_pull = level_way + sums["level"]
        step = error / (sums["way"] + level_way * level_pull)
        after = error - 2 * step * (sums["rest"] + level_rest * level_pull) + step ** 2 * (sums["pull"] + level_pull ** 2)
        after = max(after, 0.0)
        turn = after / error
        level, level_rest = level + step * level_way, level_rest - step * level_pull
        level_way, error = level_rest + turn * level_way, after
        rest = F.col("rest") - step * F.col("pull")
        state = state.select(
            "node", "n", "scale", "to_level", (F.col("x") + step * F.col("way")).alias("x"), rest.alias("rest"),
            (rest + turn * F.col("way")).alias("way"),
        )
    return state.where(F.col("node.kind") == "driver").select(
        F.col("node.id").alias("driver_id"), F.col("n").alias("starts"),
        (F.lit(level / level_scale) + F.col("x") / F.col("scale")).alias("rating"),
    )


def ranking_certainty(calculated: DataFrame, min_races: int = 50) -> DataFrame:
    """The driver ranking with the ranks that bound the middle 90 percent of ``REDRAWS`` redraws.

    A redraw gives every driver as many finishes as they have, drawn from their own.  A
    driver's finishes go in as the number of each score, so that one task draws all of a
    driver's averages from a few numbers; the ranks are then taken redraw by redraw.
    """
    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for drivers in batches:
            drawn = []
            for name, points, finishes in zip(drivers["driver_name"], drivers["points"], drivers["finishes"]):
                # The name is the seed, so that any partitioning draws the same.
                random = np.random.default_rng(crc32((name or "").encode()))
                order = np.argsort(points)
                points, finishes = np.asarray(points)[order], np.asarray(finishes)[order]
                total = finishes.sum()
                drawn.append(random.multinomial(total, finishes / total, size=REDRAWS) @ points / total)
            yield pd.DataFrame({"driver_name": drivers["driver_name"], "drawn": drawn})

    ranking = driver_ranking(calculated, min_races)
    counts = calculated.groupBy("driver_name", "calculated_points").agg(F.count("*").alias("finishes"))
    known = F.coalesce("driver_name", F.lit("\0"))
    ranked = ranking.select(known.alias("key"))
    counts = counts.withColumn("key", known).join(ranked, "key", "left_semi").groupBy("driver_name").agg(
        F.collect_list("calculated_points").alias("points"), F.collect_list("finishes").alias("finishes"),
    )
    drawn = counts.mapInPandas(redraw, "driver_name string, drawn array<double>")
    place = Window.partitionBy("pos").orderBy(F.desc("col"))
    ranks = drawn.select("driver_name", F.posexplode("drawn")).withColumn("place", F.rank().over(place))
    bound = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY place)").cast("int")
    bounds = ranks.groupBy(known.alias("key")).agg(bound(0.05).alias("rank_low"), bound(0.95).alias("rank_high"))
    return ranking.withColumn("key", known).join(bounds, "key").select(
        "driver_name", "total_races", "avg_points", "driver_rank", "rank_low", "rank_high"
    )
