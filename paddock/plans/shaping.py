"""Shape delivered feed rows into processed rows.

Each function maps the declared raw columns of one feed to the processed
table's columns: camelCase becomes snake_case, a few columns are renamed or
dropped, and the lineage columns ``source``, ``file_date`` and
``ingestion_date`` are added.  ``file_date`` may be a literal (one delivery)
or the ``file_date`` column of a delivered table (all deliveries at once), so
the same code serves an incremental load and a full recomputation.

Fact feeds are then cleaned per delivery (``clean_fact``): rows missing a
required key are rejected and repeats collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalar import fn_concat, fn_to_timestamp
from paddock.operators.quality import dedupe_by_key, reject_null
from paddock.sources.feeds import FeedSpec, feed

PROCESSED_COLUMNS = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "race_country", "latitude", "longitude",
                 "altitude", "source", "file_date", "ingestion_date"],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "ingestion_date", "race_timestamp",
              "source", "file_date"],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality", "ingestion_date", "source",
                     "file_date"],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", "ingestion_date",
                "source", "file_date"],
    "results": ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
                "position_text", "position_order", "points", "laps", "time", "milliseconds", "fastest_lap",
                "rank", "fastest_lap_time", "fastest_lap_speed", "ingestion_date", "source", "file_date"],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds", "ingestion_date",
                  "source", "file_date"],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "ingestion_date", "source",
                  "file_date"],
    "qualifying": ["qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1", "q2", "q3",
                   "ingestion_date", "source", "file_date"],
}

# Audit stamps: set at load time, ignored when two loads are compared.
AUDIT_COLUMNS = ("ingestion_date", "created_date", "updated_date")


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _lineage(source, file_date, now) -> dict[str, Column]:
    return {
        "source": _lit(source).cast("string"),
        "file_date": _lit(file_date).cast("string"),
        "ingestion_date": (now if now is not None else F.current_timestamp()).cast("timestamp"),
    }


def shape_circuits(df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    lin = _lineage(source, file_date, now)
    return df.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        F.col("country").alias("race_country"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        lin["source"].alias("source"),
        lin["file_date"].alias("file_date"),
        lin["ingestion_date"].alias("ingestion_date"),
    )


def shape_races(df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    lin = _lineage(source, file_date, now)
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        lin["ingestion_date"].alias("ingestion_date"),
        fn_to_timestamp("date", "time").alias("race_timestamp"),
        lin["source"].alias("source"),
        lin["file_date"].alias("file_date"),
    )


def shape_constructors(df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    lin = _lineage(source, file_date, now)
    return df.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
        lin["ingestion_date"].alias("ingestion_date"),
        lin["source"].alias("source"),
        lin["file_date"].alias("file_date"),
    )


def shape_drivers(df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    lin = _lineage(source, file_date, now)
    return df.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        fn_concat(F.col("name.forename"), F.lit(" "), F.col("name.surname")).alias("name"),
        "dob",
        "nationality",
        lin["ingestion_date"].alias("ingestion_date"),
        lin["source"].alias("source"),
        lin["file_date"].alias("file_date"),
    )


def shape_results(df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    lin = _lineage(source, file_date, now)
    return df.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "grid",
        "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points",
        "laps",
        "time",
        "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
        lin["ingestion_date"].alias("ingestion_date"),
        lin["source"].alias("source"),
        lin["file_date"].alias("file_date"),
    )


def shape_pit_stops(df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    lin = _lineage(source, file_date, now)
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "lap",
        "time",
        "duration",
        "milliseconds",
        lin["ingestion_date"].alias("ingestion_date"),
        lin["source"].alias("source"),
        lin["file_date"].alias("file_date"),
    )


def shape_lap_times(df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    lin = _lineage(source, file_date, now)
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
        lin["ingestion_date"].alias("ingestion_date"),
        lin["source"].alias("source"),
        lin["file_date"].alias("file_date"),
    )


def shape_qualifying(df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    lin = _lineage(source, file_date, now)
    return df.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "position",
        "q1",
        "q2",
        "q3",
        lin["ingestion_date"].alias("ingestion_date"),
        lin["source"].alias("source"),
        lin["file_date"].alias("file_date"),
    )


SHAPERS = {
    "circuits": shape_circuits,
    "races": shape_races,
    "constructors": shape_constructors,
    "drivers": shape_drivers,
    "results": shape_results,
    "pit_stops": shape_pit_stops,
    "lap_times": shape_lap_times,
    "qualifying": shape_qualifying,
}


def shape(spec: FeedSpec | str, df: DataFrame, source, file_date, now: Column | None = None) -> DataFrame:
    spec = feed(spec) if isinstance(spec, str) else spec
    return SHAPERS[spec.name](df, source, file_date, now)


def clean_fact(spec: FeedSpec | str, shaped: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per-delivery cleaning of a shaped fact feed.

    Rows missing a required key are rejected.  Results keep one row per race
    and driver (NULL driver counts as a value): the lowest ``result_id``.
    The other facts collapse exact repeats; their promise is that rows equal
    on the merge key and delivery are copies, so one row per key remains.
    Grouping includes ``file_date``, so this works on one delivery or on all
    deliveries at once.  ``columns`` keeps only those columns (plus keys):
    projecting before the deduplication keeps unused columns out of the
    shuffle, since Spark cannot prune fields of the packed row.
    """
    spec = feed(spec) if isinstance(spec, str) else spec
    df = reject_null(shaped, spec.required)
    if columns is not None:
        keep = ["file_date", *spec.merge_keys, *spec.required]
        if spec.name == "results":
            keep += ["race_id", "driver_id", "result_id"]
        keep += [c for c in columns if c not in keep]
        df = df.select(*[c for c in shaped.columns if c in keep])
    if spec.name == "results":
        return dedupe_by_key(df, ["file_date", "race_id", "driver_id"], ["result_id"])
    return dedupe_by_key(df, ["file_date", *spec.merge_keys], [])
