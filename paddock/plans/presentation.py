"""Presentation tables: race results, season standings and era-neutral scores.

Each table has two routes that end in the same rows:

* ``*_rows`` / ``*_from_*``: pure DataFrame functions.  Given the processed
  rows of one delivery they build that delivery's rows; given every delivery
  at once (rows keyed by ``file_date``) they build the final table in one
  pass, the route for backfills and rebuilds.
* ``refresh_*``: the incremental job for one delivery against stored tables
  (``paddock.plans.lakehouse``), rewriting only what the delivery touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalar import fn_position_score
from paddock.operators.quality import latest_by_key
from paddock.operators.ranking import desc, rank_by

RACE_RESULTS_KEYS = ("driver_name", "race_id")
CALCULATED_KEYS = ("driver_id", "race_id")

RACE_RESULTS_COLUMNS = [
    "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position", "race_id",
    "file_date", "created_date",
]
CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date",
]
# Top-ten finishes score; positions beyond this (or NULL) do not.
SCORED_POSITIONS = 10


def _now(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


def race_results_rows(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, now: Column | None = None) -> DataFrame:
    """Denormalised results of a delivery: the star join of results to its dimensions.

    Every input carries ``file_date``; each result joins the dimension rows of
    its own delivery, so the same function builds one run or all runs at once.
    Results missing any dimension row are dropped (inner joins).  Rows with a
    NULL driver name, or whose (driver_name, race_id) occurs more than once in
    a run, are rejected: they cannot be merged unambiguously.
    """
    r = results.select("file_date", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position")
    ra = races.select("file_date", "race_id", "circuit_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"))
    ci = circuits.select("file_date", "circuit_id", F.col("location").alias("circuit_location"))
    dr = drivers.select("file_date", "driver_id", F.col("name").alias("driver_name"),
                        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"))
    co = constructors.select("file_date", "constructor_id", F.col("name").alias("team"))
    joined = (
        r.join(ra, ["file_date", "race_id"])
        .join(ci, ["file_date", "circuit_id"])
        .join(dr, ["file_date", "driver_id"])
        .join(co, ["file_date", "constructor_id"])
        .filter(F.col("driver_name").isNotNull())
    )
    per_key = Window.partitionBy("file_date", *RACE_RESULTS_KEYS)
    unique = joined.withColumn("_n", F.count(F.lit(1)).over(per_key)).filter(F.col("_n") == 1)
    return unique.withColumn("created_date", _now(now).cast("timestamp")).select(*RACE_RESULTS_COLUMNS)


def race_results_from_runs(run_rows: DataFrame) -> DataFrame:
    """The race_results table after upserting every run in ``file_date`` order."""
    return latest_by_key(run_rows, list(RACE_RESULTS_KEYS)).select(*RACE_RESULTS_COLUMNS)


def _total_points() -> Column:
    """Exact sum of points: the same in whatever order rows are added, so that equal totals rank equally."""
    return F.sum(F.col("points").cast("decimal(12,4)")).cast("double")


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per driver: points, wins, and rank by points then wins."""
    totals = race_results.groupBy("race_year", "driver_name", "driver_nationality").agg(
        _total_points().alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_by(totals, [desc("total_points"), desc("wins")], "rank", group=["race_year"]).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per team; a driver's points go to the team on each row."""
    totals = race_results.groupBy("race_year", "team").agg(
        _total_points().alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_by(totals, [desc("total_points"), desc("wins")], "rank", group=["race_year"]).select(
        "race_year", "team", "total_points", "wins", "rank"
    )


def calculated_run_rows(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                        races: DataFrame) -> DataFrame:
    """Each delivery's results joined to that delivery's drivers, teams and races.

    Repeated dimension rows are exact copies, so the joined rows collapse to
    one per (file_date, driver_id, race_id).  ``qualifies`` marks top-ten finishes.
    """
    r = results.select("file_date", "race_id", "driver_id", "constructor_id", "position", "points")
    dr = drivers.select("file_date", "driver_id", F.col("name").alias("driver_name")).distinct()
    co = constructors.select("file_date", "constructor_id", F.col("name").alias("team_name")).distinct()
    ra = races.select("file_date", "race_id", "race_year").distinct()
    joined = r.join(dr, ["file_date", "driver_id"]).join(co, ["file_date", "constructor_id"]).join(
        ra, ["file_date", "race_id"]
    )
    return joined.select(
        "file_date",
        "race_year",
        "team_name",
        "driver_id",
        "driver_name",
        "race_id",
        F.col("position").cast("int").alias("position"),
        F.col("points").cast("int").alias("points"),
        fn_position_score("position").cast("int").alias("calculated_points"),
        F.coalesce(F.col("position") <= SCORED_POSITIONS, F.lit(False)).alias("qualifies"),
    )


def calculated_from_runs(run_rows: DataFrame, today: Column | None = None) -> DataFrame:
    """calculated_race_results after merging every run in ``file_date`` order.

    Per key, the last non-qualifying run removes the row; the qualifying runs
    after it form the current stretch.  Its first run inserted the row (year,
    team and driver name stay from it) and its last run set position, points
    and score.  A stretch of more than one run has been updated.
    """
    day = (today if today is not None else F.current_date()).cast("date")
    per_key = Window.partitionBy(*CALCULATED_KEYS)
    marked = run_rows.withColumn(
        "_last_removal", F.max(F.when(~F.col("qualifies"), F.col("file_date"))).over(per_key)
    )
    stretch = marked.filter(
        F.col("qualifies") & (F.col("_last_removal").isNull() | (F.col("file_date") > F.col("_last_removal")))
    )
    agg = stretch.groupBy(*CALCULATED_KEYS).agg(
        F.min(F.struct("file_date", "race_year", "team_name", "driver_name")).alias("first"),
        F.max(F.struct("file_date", "position", "points", "calculated_points")).alias("last"),
        F.count(F.lit(1)).alias("runs"),
    )
    return agg.select(
        F.col("first.race_year").alias("race_year"),
        F.col("first.team_name").alias("team_name"),
        "driver_id",
        F.col("first.driver_name").alias("driver_name"),
        "race_id",
        F.col("last.position").alias("position"),
        F.col("last.points").alias("points"),
        F.col("last.calculated_points").alias("calculated_points"),
        day.alias("created_date"),
        F.when(F.col("runs") > 1, day).cast("date").alias("updated_date"),
    )


def merge_calculated(target: DataFrame, run: DataFrame, today: Column | None = None) -> DataFrame:
    """One delivery's column-level merge into calculated_race_results.

    A qualifying row updates position, points, score and ``updated_date`` of a
    stored key, or inserts a new row with ``created_date``; a stored key whose
    run row no longer qualifies is removed.
    """
    from paddock.operators.changes import merge_columns

    day = (today if today is not None else F.current_date()).cast("date")
    on_update = {
        "position": F.col("s.position"),
        "points": F.col("s.points"),
        "calculated_points": F.col("s.calculated_points"),
        "updated_date": day,
    }
    on_insert = {c: F.col(f"s.{c}") for c in CALCULATED_COLUMNS if c not in ("created_date", "updated_date")}
    on_insert["created_date"] = day
    on_insert["updated_date"] = F.lit(None).cast("date")
    return merge_columns(target, run, list(CALCULATED_KEYS), on_update, on_insert,
                         delete_when=~F.col("s.qualifies"))


CALCULATED_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, position INT, "
    "points INT, calculated_points INT, created_date DATE, updated_date DATE"
)
