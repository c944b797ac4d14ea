"""Runnable jobs.

Each job takes a SparkSession and the folder of delivered feed tables
(``<folder>/<feed>.parquet``, every delivery with its ``file_date``) and
returns a DataFrame.  Jobs that maintain stored tables write them under a
fresh folder below the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import derived, dominance
from paddock.sources.delivered import DeliveredTables


def _tables(spark: SparkSession, folder: str) -> DeliveredTables:
    return DeliveredTables(spark, folder)


# Dominance analyses over era-neutral scores ---------------------------------

def dominant_drivers(spark: SparkSession, folder: str, min_races: int = 50) -> DataFrame:
    """Drivers with at least ``min_races`` top-ten finishes, largest total first."""
    return dominance.dominant_drivers(derived.calculated_state(_tables(spark, folder)), min_races)


def dominant_drivers_in_period(spark: SparkSession, folder: str, first: int = 2011, last: int = 2020,
                               min_races: int = 50) -> DataFrame:
    """Dominant drivers counted over the seasons ``first`` to ``last`` only."""
    return dominance.dominant_drivers_in_period(derived.calculated_state(_tables(spark, folder)), first, last,
                                                min_races)


def dominant_teams(spark: SparkSession, folder: str, min_races: int = 100) -> DataFrame:
    """Teams with at least ``min_races`` top-ten finishes, largest total first."""
    return dominance.dominant_teams(derived.calculated_state(_tables(spark, folder)), min_races)


def dominant_teams_in_period(spark: SparkSession, folder: str, first: int = 2011, last: int = 2020,
                             min_races: int = 100) -> DataFrame:
    """Dominant teams counted over the seasons ``first`` to ``last`` only."""
    return dominance.dominant_teams_in_period(derived.calculated_state(_tables(spark, folder)), first, last,
                                              min_races)


def driver_ranking(spark: SparkSession, folder: str, min_races: int = 50) -> DataFrame:
    """Dominant drivers ranked by average score per top-ten finish."""
    return dominance.driver_ranking(derived.calculated_state(_tables(spark, folder)), min_races)


def team_ranking(spark: SparkSession, folder: str, min_races: int = 100) -> DataFrame:
    """Dominant teams ranked by average score per top-ten finish."""
    return dominance.team_ranking(derived.calculated_state(_tables(spark, folder)), min_races)


def top_driver_trend(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Season-by-season figures of the top ``k`` ranked drivers, for charting."""
    return dominance.top_driver_trend(derived.calculated_state(_tables(spark, folder)), k)


def top_team_trend(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Season-by-season figures of the top ``k`` ranked teams."""
    return dominance.top_team_trend(derived.calculated_state(_tables(spark, folder)), k)


# Standings ------------------------------------------------------------------

def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    """Who led each season: every driver ranked first in the final standings."""
    st = derived.driver_standings_state(_tables(spark, folder))
    return st.filter(F.col("rank") == 1).select("race_year", "driver_name", "driver_nationality",
                                                "total_points", "wins")


def standings_two_seasons(spark: SparkSession, folder: str, season_a: int = 2018, season_b: int = 2020) -> DataFrame:
    """Drivers standing in both seasons, with both seasons' figures side by side.

    A self-join of the standings on the driver name; namesakes pair in every
    combination and NULL names never pair.
    """
    st = derived.driver_standings_state(_tables(spark, folder))

    def side(year: int, suffix: str) -> DataFrame:
        return st.filter(F.col("race_year") == year).select(
            F.col("driver_name").alias(f"driver_name_{suffix}"),
            F.col("total_points").alias(f"total_points_{suffix}"),
            F.col("wins").alias(f"wins_{suffix}"),
            F.col("rank").alias(f"rank_{suffix}"),
        )

    a, b = side(season_a, "a"), side(season_b, "b")
    return a.join(b, F.col("driver_name_a") == F.col("driver_name_b")).select(
        F.col("driver_name_a").alias("driver_name"), "total_points_a", "wins_a", "rank_a",
        "total_points_b", "wins_b", "rank_b",
    )


# Presentation tables built delivery by delivery ------------------------------

def _lake(spark: SparkSession, label: str):
    from paddock.plans.lakehouse import Lakehouse
    from paddock.session import new_run_folder

    root = new_run_folder(spark, label)
    name = root.rpartition("-")[2]
    return Lakehouse(root, processed_db=f"f1_processed_{name}", presentation_db=f"f1_presentation_{name}")


def build_race_results(spark: SparkSession, folder: str, last: str | None = None) -> DataFrame:
    """race_results after upserting each delivery's denormalised results, up to ``last``."""
    from paddock.plans.refresh import DeliveredInputs, refresh_race_results

    tables = _tables(spark, folder)
    lake = _lake(spark, "race-results")
    inputs = DeliveredInputs(tables)
    for d in tables.delivery_dates():
        if last is not None and d > last:
            break
        refresh_race_results(spark, lake, d, inputs=inputs)
    return lake.read(spark, "race_results")


def _build_with_standings(spark: SparkSession, folder: str, table: str) -> DataFrame:
    from paddock.plans.refresh import DeliveredInputs, refresh_race_results, refresh_standings

    tables = _tables(spark, folder)
    lake = _lake(spark, table.replace("_", "-"))
    inputs = DeliveredInputs(tables)
    for d in tables.delivery_dates():
        refresh_race_results(spark, lake, d, inputs=inputs)
        refresh_standings(spark, lake, d)
    return lake.read(spark, table)


def build_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings kept up to date delivery by delivery (touched seasons only)."""
    return _build_with_standings(spark, folder, "driver_standings")


def build_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Team standings kept up to date delivery by delivery (touched seasons only)."""
    return _build_with_standings(spark, folder, "constructor_standings")


def build_calculated_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Era-neutral scores merged delivery by delivery by (driver_id, race_id)."""
    from paddock.plans.refresh import DeliveredInputs, refresh_calculated

    tables = _tables(spark, folder)
    lake = _lake(spark, "calculated")
    inputs = DeliveredInputs(tables)
    for d in tables.delivery_dates():
        refresh_calculated(spark, lake, d, inputs=inputs)
    return lake.read(spark, "calculated_race_results")


def rebuild_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every processed and presentation table by replaying all deliveries in order."""
    from paddock.plans.replay import rebuild_from_deliveries as rebuild

    return rebuild(spark, _lake(spark, "rebuild"), _tables(spark, folder))


def resume_after_stop(spark: SparkSession, folder: str, stop_delivery: int = 7) -> DataFrame:
    """A replay that stops inside the ``stop_delivery``-th delivery, then restarts and finishes.

    The stop falls after the delivery's dimension loads and before its fact
    loads; the restart skips steps the progress log records as done.
    """
    from paddock.plans.ingestion import table_counts
    from paddock.plans.replay import ALL_TABLES, ReplayStopped, replay

    tables = _tables(spark, folder)
    lake = _lake(spark, "resume")
    dates = tables.delivery_dates()
    stop_date = dates[min(stop_delivery, len(dates)) - 1]
    try:
        replay(spark, lake, tables, dates, stop_at=(stop_date, "results"))
    except ReplayStopped:
        pass
    replay(spark, lake, tables, dates)
    return table_counts(spark, lake, ALL_TABLES)


def replay_delivery_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, then load and build the last delivery again; count changed rows per table."""
    from paddock.plans.replay import replay, replay_last_delivery
    from paddock.session import new_run_folder

    tables = _tables(spark, folder)
    lake = _lake(spark, "replay")
    replay(spark, lake, tables)
    return replay_last_delivery(spark, lake, tables, new_run_folder(spark, "replay-before"))


# Processed tables after all deliveries (one-pass state) -------------------------

def _state(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    from paddock.plans.state import processed_state

    return processed_state(_tables(spark, folder), name, columns=columns)


def _last_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _state(spark, folder, name)


# Exploration ------------------------------------------------------------------

def nationalities_over_50_drivers(spark: SparkSession, folder: str, more_than: int = 50) -> DataFrame:
    """Nationalities with more than ``more_than`` rows in the processed drivers table."""
    from paddock.plans.explore import nationalities_over

    return nationalities_over(_last_dimension(spark, folder, "drivers"), more_than)


def youngest_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers ranked by age within their nationality, youngest first."""
    from paddock.plans.explore import youngest_by_nationality as rank_young

    return rank_young(_last_dimension(spark, folder, "drivers"))


def driver_display_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Derived text fields of the processed drivers."""
    from paddock.plans.explore import driver_display_fields as fields

    return fields(_last_dimension(spark, folder, "drivers"))


def races_early_rounds(spark: SparkSession, folder: str, season: int = 2019, max_round: int = 5) -> DataFrame:
    """Races of one season up to a given round."""
    from paddock.plans.explore import races_up_to_round

    return races_up_to_round(_last_dimension(spark, folder, "races"), season, max_round)


def _pairs(spark: SparkSession, folder: str, how: str, season: int = 2019) -> DataFrame:
    from paddock.plans.explore import circuits_and_races

    return circuits_and_races(_last_dimension(spark, folder, "circuits"), _last_dimension(spark, folder, "races"),
                              season, how)


def circuits_with_races(spark: SparkSession, folder: str) -> DataFrame:
    """Circuits paired with the races they hosted in 2019 (inner join)."""
    return _pairs(spark, folder, "inner")


def circuits_left_races(spark: SparkSession, folder: str) -> DataFrame:
    """All selected circuits with their 2019 races, keeping circuits without one (left join)."""
    return _pairs(spark, folder, "left")


def races_right_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """All 2019 races with their circuit, keeping races whose circuit is unknown (right join)."""
    return _pairs(spark, folder, "right")


def circuits_races_full(spark: SparkSession, folder: str) -> DataFrame:
    """Circuits and 2019 races keeping unmatched rows of both sides (full join)."""
    return _pairs(spark, folder, "full")


def circuits_without_races(spark: SparkSession, folder: str, season: int = 2019) -> DataFrame:
    """Selected circuits that hosted no race in the season (anti join)."""
    from paddock.plans.explore import circuits_without_races as anti

    return anti(_last_dimension(spark, folder, "circuits"), _last_dimension(spark, folder, "races"), season)


def season_summary(spark: SparkSession, folder: str, season: int = 2020) -> DataFrame:
    """Distinct races, points awarded and result rows of one season."""
    from paddock.plans.explore import season_summary as summary

    return summary(derived.race_results_state(_tables(spark, folder)), season)


def driver_points_and_races(spark: SparkSession, folder: str) -> DataFrame:
    """Points and races per driver in 2019 and 2020, ranked by points within each season."""
    from paddock.plans.explore import driver_points_and_races as points

    return points(derived.race_results_state(_tables(spark, folder)), [2019, 2020])


# Load checks -------------------------------------------------------------------

def duplicate_result_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Races where one driver holds more than one stored result."""
    from paddock.plans.checks import duplicate_result_keys as dups

    return dups(_state(spark, folder, "results", []))


def rows_per_race(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results and lap rows per race."""
    from paddock.plans.checks import rows_per_race as per_race

    return per_race(_state(spark, folder, "results", []), _state(spark, folder, "lap_times", []))


def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results the star join would drop, with the missing dimension flagged."""
    from paddock.plans.checks import orphan_results as orphans

    return orphans(_state(spark, folder, "results", ["constructor_id"]), _state(spark, folder, "races"),
                   _state(spark, folder, "drivers"), _state(spark, folder, "constructors"))


def lap_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose lap rows disagree with the laps their result reports."""
    from paddock.plans.checks import lap_count_check as check

    return check(_state(spark, folder, "results", ["laps"]), _state(spark, folder, "lap_times", []))


# Race insights -------------------------------------------------------------------

def fastest_lap_per_race(spark: SparkSession, folder: str) -> DataFrame:
    """The fastest recorded lap of each race and who set it."""
    from paddock.plans.insights import fastest_lap_per_race as fastest

    return fastest(_state(spark, folder, "lap_times", ["milliseconds"]))


def laps_led_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Laps led per driver and season, ranked within the season."""
    from paddock.plans.insights import laps_led_per_season as led

    return led(_state(spark, folder, "lap_times", ["position"]), _state(spark, folder, "races"))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pit stops, total and fastest stop time per race and team."""
    from paddock.plans.insights import pit_stop_summary as summary

    return summary(_state(spark, folder, "pit_stops", ["milliseconds"]), _state(spark, folder, "results", ["constructor_id"]))


def grid_to_finish_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Average places gained from grid to finish per driver and season."""
    from paddock.plans.insights import grid_to_finish_gain as gain

    return gain(_state(spark, folder, "results", ["grid", "position"]), _state(spark, folder, "races"))


def pole_to_win(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, how often the pole sitter won."""
    from paddock.plans.insights import pole_to_win as conversion

    return conversion(_state(spark, folder, "qualifying", ["driver_id", "position"]), _state(spark, folder, "results", ["position"]),
                      _state(spark, folder, "races"))


# Row history of the drivers table ----------------------------------------------

DRIVER_HISTORY_COLUMNS = ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"]


def _driver_snapshots(tables: DeliveredTables) -> DataFrame:
    """Processed drivers of every delivery (repeats once), numbered by delivery order from 0."""
    from paddock.plans.state import shaped_all

    versions = _versions(tables)
    snaps = shaped_all(tables, "drivers").select(*DRIVER_HISTORY_COLUMNS, "file_date").distinct()
    return snaps.join(versions, ["file_date"]).drop("file_date")


def _versions(tables: DeliveredTables) -> DataFrame:
    """file_date -> version number; one row per delivery."""
    dates = tables.delivery_dates()
    return tables.spark.createDataFrame(list(zip(dates, range(len(dates)))), "file_date STRING, version INT")


def drivers_history_table(tables: DeliveredTables) -> DataFrame:
    """The drivers history over all deliveries, built in one pass."""
    from paddock.operators.history import history_from_snapshots

    last = len(tables.delivery_dates()) - 1
    return history_from_snapshots(_driver_snapshots(tables), ["driver_id"], "version", last)


def drivers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Row history of the drivers table: each delivery recorded as the next version.

    Each version closes changed or removed rows and opens new states; the
    history is written after every version, so lineage stays short.
    """
    from paddock.operators.history import record_version, start_history
    from paddock.plans.state import dimension_state

    tables = _tables(spark, folder)
    lake = _lake(spark, "drivers-history")
    path = f"{lake.root}/drivers_history"
    for version, d in enumerate(tables.delivery_dates()):
        snap = dimension_state(tables, "drivers", d).select(*DRIVER_HISTORY_COLUMNS).distinct()
        if version == 0:
            history = start_history(snap, 0)
        else:
            history = record_version(spark.read.parquet(f"{path}/v{version - 1}"), snap, ["driver_id"], version)
        history.write.mode("overwrite").parquet(f"{path}/v{version}")
    return spark.read.parquet(f"{path}/v{len(tables.delivery_dates()) - 1}")


def drivers_as_of(spark: SparkSession, folder: str, version: int = 1) -> DataFrame:
    """The drivers table as it stood at a version (deliveries numbered from 0)."""
    from paddock.operators.history import read_as_of

    return read_as_of(drivers_history_table(_tables(spark, folder)), version).select(*DRIVER_HISTORY_COLUMNS)


def drivers_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted, updated and deleted per version of the drivers history."""
    from paddock.operators.history import change_history

    return change_history(drivers_history_table(_tables(spark, folder)), ["driver_id"])


def restore_removed_drivers(spark: SparkSession, folder: str, ending_digit: int = 0) -> DataFrame:
    """Delete drivers whose id ends in a digit (a version), then restore them from the version before.

    Both the delete and the restore are recorded as versions of the history;
    the result is the state after the restore.
    """
    from paddock.operators.history import current_state, read_as_of, record_version, restore_missing

    tables = _tables(spark, folder)
    lake = _lake(spark, "restore")
    history = drivers_history_table(tables)
    last = len(tables.delivery_dates()) - 1
    after_delete = current_state(history).filter(F.col("driver_id") % 10 != ending_digit)
    history = record_version(history, after_delete, ["driver_id"], last + 1)
    history.write.mode("overwrite").parquet(f"{lake.root}/deleted")
    history = spark.read.parquet(f"{lake.root}/deleted")
    restored = restore_missing(history, ["driver_id"], last, last + 2)
    return read_as_of(restored, last + 2).select(*DRIVER_HISTORY_COLUMNS)


def expire_drivers_history(spark: SparkSession, folder: str, keep_from: int = 10) -> DataFrame:
    """Rewrite the stored drivers history without rows no version from ``keep_from`` on needs."""
    from paddock.operators.history import expire_history
    from paddock.operators.storage import rewrite_table

    lake = _lake(spark, "expire")
    path = f"{lake.root}/drivers_history"
    drivers_history_table(_tables(spark, folder)).write.mode("overwrite").parquet(path)
    rewrite_table(spark, path, lambda h: expire_history(h, keep_from))
    return spark.read.parquet(path).select(*DRIVER_HISTORY_COLUMNS, "valid_from", "valid_to")


def start_history(spark: SparkSession, folder: str) -> DataFrame:
    """Turn the stored processed circuits (a plain table) into version 0 of a history."""
    from paddock.operators.history import start_history as start

    lake = _lake(spark, "start-history")
    path = lake.path("circuits")
    _state(spark, folder, "circuits").write.mode("overwrite").parquet(path)
    return start(spark.read.parquet(path), 0).select("circuit_id", "name", "location", "race_country",
                                                     "valid_from", "valid_to")


# Dates of the three daily driver merges.
MERGE_DAYS = ("2024-03-01", "2024-03-02", "2024-03-03")


def driver_merge_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Three overlapping daily merges of driver records with created and updated dates.

    Day 1 brings ids up to 10; day 2 ids 6 to 15 upper-cased; day 3 ids 1 to 5
    and 16 to 20 upper-cased.  A match updates birth date, names and the
    updated date; a new id is inserted with its created date.  Every merge is
    recorded as a version of a history table.
    """
    from paddock.operators.changes import merge_columns
    from paddock.operators.history import record_version, start_history as start

    tables = _tables(spark, folder)
    cutover = tables.delivery_dates()[0]
    base = tables.batch("drivers", cutover).select(
        F.col("driverId").alias("driver_id"), "dob",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
    ).distinct()
    upper = {"forename": F.upper("forename"), "surname": F.upper("surname")}
    days = [
        base.filter(F.col("driver_id") <= 10),
        base.filter(F.col("driver_id").between(6, 15)).withColumns(upper),
        base.filter(F.col("driver_id").between(1, 5) | F.col("driver_id").between(16, 20)).withColumns(upper),
    ]
    schema = "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date DATE, updated_date DATE"
    lake = _lake(spark, "driver-merge")
    target = spark.createDataFrame([], schema)
    history = start(target, 0)
    for version, (day, source) in enumerate(zip(MERGE_DAYS, days), start=1):
        when = F.lit(day).cast("date")
        target = merge_columns(
            target, source, ["driver_id"],
            on_update={"dob": F.col("s.dob"), "forename": F.col("s.forename"), "surname": F.col("s.surname"),
                       "updated_date": when},
            on_insert={"driver_id": F.col("s.driver_id"), "dob": F.col("s.dob"), "forename": F.col("s.forename"),
                       "surname": F.col("s.surname"), "created_date": when},
        )
        target.write.mode("overwrite").parquet(f"{lake.root}/drivers_merge/v{version}")
        target = spark.read.parquet(f"{lake.root}/drivers_merge/v{version}")
        history = record_version(history, target, ["driver_id"], version)
    history.write.mode("overwrite").parquet(f"{lake.root}/drivers_merge_history")
    return target


# Writes, tables and views --------------------------------------------------------

def export_to_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write race_results to a folder with no catalog entry, replacing it; refuse in error mode."""
    from paddock.operators.storage import TableExistsError, write_path

    rr = derived.race_results_state(_tables(spark, folder))
    target = _lake(spark, "export").root + "/race_results"
    write_path(rr, target, "overwrite")
    try:
        write_path(rr, target, "error")
        raise AssertionError("error mode wrote over existing data")
    except TableExistsError:
        pass
    return spark.read.parquet(target).select("race_id", "driver_name", "race_year", "points", "position")


def _table_name(prefix: str) -> str:
    import uuid

    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def external_table_keeps_files(spark: SparkSession, folder: str, season: int = 2020) -> DataFrame:
    """Store a season's race results as a named table at a chosen location, drop it, read the files."""
    from paddock.operators.storage import write_external

    rows = derived.race_results_state(_tables(spark, folder)).filter(F.col("race_year") == season)
    location = _lake(spark, "external").root + "/race_results"
    name = _table_name("race_results_ext")
    write_external(spark, rows, name, location)
    spark.sql(f"DROP TABLE {name}")
    return spark.read.parquet(location).select("race_id", "driver_name", "team", "points", "position")


def insert_select_by_position(spark: SparkSession, folder: str, season: int = 2020) -> DataFrame:
    """Create a typed table if absent, then append a season's rows by column position."""
    from paddock.operators.storage import insert_select

    rows = derived.race_results_state(_tables(spark, folder)).filter(F.col("race_year") == season)
    name = _table_name("season_results")
    schema = "race_year INT, race_name STRING, driver_name STRING, team STRING, points FLOAT, position INT"
    location = _lake(spark, "insert-select").root + "/season_results"
    insert_select(spark, name, schema, rows.select("race_year", "race_name", "driver_name", "team", "points",
                                                   "position"), location)
    return spark.table(name)


def create_table_as_select(spark: SparkSession, folder: str) -> DataFrame:
    """Store every scored top-ten finish, joined to driver, team and season, in one statement."""
    from paddock.operators.storage import create_table_as
    from paddock.plans.explore import top_ten_scores

    query = top_ten_scores(_state(spark, folder, "results"), _state(spark, folder, "drivers"),
                           _state(spark, folder, "constructors"), _state(spark, folder, "races"))
    name = _table_name("top_ten_scores")
    create_table_as(spark, name, query, _lake(spark, "ctas").root + "/top_ten_scores")
    return spark.table(name)


def race_results_through_views(spark: SparkSession, folder: str, season: int = 2019) -> DataFrame:
    """Query race results through a session view and a view shared between sessions."""
    from paddock.plans.views import season_through_views

    _, shared = season_through_views(spark, derived.race_results_state(_tables(spark, folder)), season)
    return shared


# Row-level changes on stored results --------------------------------------------

RESULT_CHANGE_COLUMNS = ["result_id", "race_id", "driver_id", "position", "points"]


def _stored_results(spark: SparkSession, folder: str, label: str):
    from paddock.operators.storage import write_partitioned

    lake = _lake(spark, label)
    rows = lake.with_partition("results", _state(spark, folder, "results"))
    write_partitioned(rows, lake.path("results"), "race_bucket")
    return lake


def score_top_ten_results(spark: SparkSession, folder: str) -> DataFrame:
    """UPDATE in place: points become 11 minus position for every top-ten finish."""
    from paddock.functions.scalar import fn_position_score
    from paddock.operators.storage import update_in_place

    lake = _stored_results(spark, folder, "score")
    update_in_place(spark, lake.path("results"), F.col("position") <= 10,
                    {"points": fn_position_score("position")}, "race_bucket")
    return lake.read(spark, "results").select(*RESULT_CHANGE_COLUMNS)


def delete_pointless_results(spark: SparkSession, folder: str) -> DataFrame:
    """DELETE in place every result with zero points; emptied partitions are dropped."""
    from paddock.operators.storage import delete_in_place

    lake = _stored_results(spark, folder, "delete")
    delete_in_place(spark, lake.path("results"), F.col("points") == 0, "race_bucket")
    return lake.read(spark, "results").select(*RESULT_CHANGE_COLUMNS)


def insert_new_results_only(spark: SparkSession, folder: str) -> DataFrame:
    """Add later deliveries' results only where their key is not stored yet (no corrections)."""
    from paddock.operators.changes import insert_missing
    from paddock.operators.quality import dedupe_by_key
    from paddock.plans.state import cleaned_batches

    tables = _tables(spark, folder)
    cutover = tables.delivery_dates()[0]
    batches = cleaned_batches(tables, "results")
    target = batches.filter(F.col("file_date") == cutover)
    later = dedupe_by_key(batches.filter(F.col("file_date") > cutover), ["result_id", "race_id"], ["file_date"])
    cols = ["result_id", "race_id", "driver_id", "position", "points", "file_date"]
    return insert_missing(target.select(*cols), later.select(*cols), ["result_id", "race_id"])


def reload_result_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load results by replacing whole races: each delivery's races are dropped, then appended."""
    from paddock.operators.storage import reload_partitions
    from paddock.plans.state import cleaned_batches

    tables = _tables(spark, folder)
    lake = _lake(spark, "reload")
    path = lake.path("results")
    batches = cleaned_batches(tables, "results")
    for d in tables.delivery_dates():
        reload_partitions(spark, batches.filter(F.col("file_date") == d), path, "race_id")
    stored = spark.read.parquet(path)
    return stored.select("result_id", F.col("race_id").cast("bigint").alias("race_id"), "driver_id", "position",
                         "points", "file_date")


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Partition values of the stored results (partitioned by race) with their row counts."""
    from paddock.operators.quality import partition_profile as profile
    from paddock.operators.storage import write_partitioned

    path = _lake(spark, "profile").path("results")
    write_partitioned(_state(spark, folder, "results"), path, "race_id", small=True)
    return profile(spark.read.parquet(path), ["race_id"]).select(F.col("race_id").cast("bigint"), "row_count")


def constructor_champions(spark: SparkSession, folder: str) -> DataFrame:
    """Which team led each season: every team ranked first in the final constructor standings."""
    st = derived.constructor_standings_state(_tables(spark, folder))
    return st.filter(F.col("rank") == 1).select("race_year", "team", "total_points", "wins")


def qualifying_gap_to_pole(spark: SparkSession, folder: str) -> DataFrame:
    """Best qualifying lap of each driver per race, and the gap to the fastest lap of that race."""
    from paddock.plans.insights import qualifying_gap_to_pole as gaps

    return gaps(_state(spark, folder, "qualifying", ["driver_id", "q1", "q2", "q3"]))


# Careers and races in detail -----------------------------------------------------

def championship_progression(spark: SparkSession, folder: str) -> DataFrame:
    """How each season's title race unfolded, round by round."""
    from paddock.plans.careers import championship_progression as progression

    return progression(derived.race_results_state(_tables(spark, folder)), _last_dimension(spark, folder, "races"))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One career record per driver."""
    from paddock.plans.careers import driver_career_summary as summary

    return summary(_last_dimension(spark, folder, "drivers"), _state(spark, folder, "results"),
                   _last_dimension(spark, folder, "races"), _state(spark, folder, "lap_times", ["position"]))


def results_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Published results that a later delivery changed, before and after."""
    from paddock.plans.careers import results_corrections as corrections
    from paddock.plans.state import cleaned_batches

    return corrections(cleaned_batches(_tables(spark, folder), "results"))


def lap_gaps_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed time and gap to the fastest driver after every lap."""
    from paddock.plans.careers import lap_gaps_to_leader as gaps

    return gaps(_state(spark, folder, "lap_times", ["milliseconds"]))


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Length and pace of every stint between pit stops."""
    from paddock.plans.careers import stint_pace as stints

    return stints(_state(spark, folder, "lap_times", ["milliseconds"]), _state(spark, folder, "pit_stops", ["lap"]))


def pit_stop_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered pit stop durations as milliseconds, compared with the milliseconds column."""
    from paddock.plans.careers import pit_stop_durations as durations

    return durations(_state(spark, folder, "pit_stops", ["duration", "milliseconds"]))


def undercut_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Places won or lost around every pit stop."""
    from paddock.plans.careers import undercut_gains as gains

    return gains(_state(spark, folder, "pit_stops", ["lap"]), _state(spark, folder, "lap_times", ["position"]))


def lap_pace_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Fast, median and slow lap times per circuit and season."""
    from paddock.plans.careers import lap_pace_percentiles as percentiles
    from paddock.plans.careers import race_pace

    return percentiles(race_pace(_state(spark, folder, "lap_times", ["milliseconds"])), _last_dimension(spark, folder, "races"))


# Ratings and links between drivers -------------------------------------------------

def driver_and_car_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The score each driver would be expected to get in an average car."""
    from paddock.plans.ratings import driver_and_car_ratings as ratings

    return ratings(_state(spark, folder, "results", ["constructor_id", "position"]), _last_dimension(spark, folder, "races"))


def podium_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each entry of the latest season is to finish on the podium."""
    from paddock.plans.forecast import podium_forecast as forecast

    return forecast(_state(spark, folder, "results", ["result_id", "constructor_id", "grid", "position"]),
                    _last_dimension(spark, folder, "races"))


def ranking_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """The driver ranking with the range of ranks that each driver could plausibly hold."""
    from paddock.plans.ratings import ranking_certainty as certainty

    return certainty(derived.calculated_state(_tables(spark, folder)))


def teammate_links(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """How many teammate links lead from one driver to every other."""
    from paddock.plans.links import teammate_links as links

    return links(_state(spark, folder, "results", ["constructor_id"]), start)


def similar_driver_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of driver ids whose names are the same or nearly so in any delivery."""
    from paddock.plans.links import similar_driver_names as similar
    from paddock.plans.state import shaped_all

    return similar(shaped_all(_tables(spark, folder), "drivers").select("driver_id", "name", "file_date"))


# Deliveries followed one by one ------------------------------------------------------

def refresh_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each named table shows after every delivery."""
    from paddock.plans.replay import refresh_named_tables as refresh

    return refresh(spark, _lake(spark, "named-tables"), _tables(spark, folder))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered fact rows by outcome, per delivery and feed; all rows are stored with theirs."""
    from paddock.plans.quarantine import quarantine_bad_rows as quarantine
    from paddock.session import new_run_folder

    return quarantine(spark, _tables(spark, folder), new_run_folder(spark, "quarantine"))


def dominance_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The drivers and teams whose era-neutral totals each delivery changed."""
    from functools import reduce

    from paddock.plans.refresh import DeliveredInputs, refresh_dominance

    tables = _tables(spark, folder)
    lake, inputs = _lake(spark, "dominance"), DeliveredInputs(tables)
    return reduce(DataFrame.union, [refresh_dominance(spark, lake, d, inputs) for d in tables.delivery_dates()])
