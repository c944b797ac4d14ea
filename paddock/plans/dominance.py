"""Dominance analyses over era-neutral scores (calculated_race_results).

Every analysis reports ``total_points`` (sum of scores), ``total_races`` (the
number of scored top-ten finishes, not of races: two drivers of one team in
one race count twice) and ``avg_points``.  One function, parameterised by
entity, serves drivers and teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import desc, rank_by, top_k_with_ties

DRIVER = "driver_name"
TEAM = "team_name"


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.count(F.lit(1)).alias("total_races"),
        F.avg("calculated_points").alias("avg_points"),
    )


def dominant(df: DataFrame, entity: str, min_races: int, first: int | None = None,
             last: int | None = None) -> DataFrame:
    """Entities with at least ``min_races`` scored finishes, largest total first.

    With ``first``/``last`` only seasons in that inclusive range count, and the
    threshold applies inside the period.
    """
    if first is not None or last is not None:
        df = df.filter(F.col("race_year").between(first, last))
    out = _totals(df, [entity]).filter(F.col("total_races") >= min_races)
    return out.orderBy(F.col("total_points").desc(), F.col(entity).asc_nulls_first())


def ranking(df: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    """Dominant entities ranked by average score; the threshold applies before ranking."""
    kept = _totals(df, [entity]).filter(F.col("total_races") >= min_races)
    ranked = rank_by(kept, [desc("avg_points")], rank_name)
    return ranked.select(entity, "total_points", "total_races", "avg_points", rank_name).orderBy(
        F.col("avg_points").desc(), F.col(entity).asc_nulls_first()
    )


def trend(df: DataFrame, entity: str, min_races: int, rank_name: str, k: int) -> DataFrame:
    """Per-season figures of the entities ranked k or better (ties at k included).

    The top entities are selected with a semi join, so no list of names
    passes through the driver.  No per-season threshold applies.
    """
    ranked = ranking(df, entity, min_races, rank_name)
    top = top_k_with_ties(ranked, rank_name, k).select(entity)
    # A NULL name is one group, so it must be able to match itself.
    chosen = df.join(top.withColumnRenamed(entity, "_top"), F.col(entity).eqNullSafe(F.col("_top")), "left_semi")
    out = _totals(chosen, [entity, "race_year"]).select(entity, "race_year", "total_points", "total_races",
                                                        "avg_points")
    return out.orderBy(F.col("race_year").desc(), F.col("avg_points").desc(), F.col(entity).asc_nulls_first())


def dominant_drivers(df: DataFrame, min_races: int = 50) -> DataFrame:
    return dominant(df, DRIVER, min_races)


def dominant_drivers_in_period(df: DataFrame, first: int = 2011, last: int = 2020, min_races: int = 50) -> DataFrame:
    return dominant(df, DRIVER, min_races, first, last)


def dominant_teams(df: DataFrame, min_races: int = 100) -> DataFrame:
    return dominant(df, TEAM, min_races)


def dominant_teams_in_period(df: DataFrame, first: int = 2011, last: int = 2020, min_races: int = 100) -> DataFrame:
    return dominant(df, TEAM, min_races, first, last)


def driver_ranking(df: DataFrame, min_races: int = 50) -> DataFrame:
    return ranking(df, DRIVER, min_races, "driver_rank")


def team_ranking(df: DataFrame, min_races: int = 100) -> DataFrame:
    return ranking(df, TEAM, min_races, "team_rank")


def top_driver_trend(df: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    return trend(df, DRIVER, min_races, "driver_rank", k)


def top_team_trend(df: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    return trend(df, TEAM, min_races, "team_rank", k)
