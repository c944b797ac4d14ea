"""The eight motor-racing feeds, described as data.

Each feed names its delivered file, its format and reader options, its
declared schema, how raw camelCase columns map to processed snake_case
columns, and, for fact feeds, the merge key and the columns a row must carry.
One ingestion function serves all eight feeds from these specifications.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Declared raw schemas of the delivered feeds, in file column order.
CIRCUITS_SCHEMA = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES_SCHEMA = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING"
)
CONSTRUCTORS_SCHEMA = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)
DRIVERS_SCHEMA = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
)
RESULTS_SCHEMA = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
    "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
    "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING"
)
PIT_STOPS_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, milliseconds INT"
)
LAP_TIMES_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
)
QUALIFYING_SCHEMA = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, position INT, "
    "q1 STRING, q2 STRING, q3 STRING"
)


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is delivered and how it is stored once processed."""

    name: str
    file: str
    fmt: str  # "csv" or "json"
    schema: str
    options: dict = field(default_factory=dict)
    kind: str = "dimension"  # "dimension" (replaced whole) or "fact" (upserted by key)
    merge_keys: tuple = ()
    required: tuple = ()  # processed columns that must not be NULL
    description: str = ""

    @property
    def is_fact(self) -> bool:
        return self.kind == "fact"


CIRCUITS = FeedSpec(
    "circuits", "circuits.csv", "csv", CIRCUITS_SCHEMA, {"header": "true"},
    description="CSV with a header line",
)
RACES = FeedSpec(
    "races", "races.csv", "csv", RACES_SCHEMA, {"header": "true"},
    description="CSV with a header line",
)
CONSTRUCTORS = FeedSpec(
    "constructors", "constructors.json", "json", CONSTRUCTORS_SCHEMA,
    description="JSON lines",
)
DRIVERS = FeedSpec(
    "drivers", "drivers.json", "json", DRIVERS_SCHEMA,
    description="JSON lines with a nested name object",
)
RESULTS = FeedSpec(
    "results", "results.json", "json", RESULTS_SCHEMA, kind="fact",
    merge_keys=("result_id", "race_id"), required=("race_id",),
    description="JSON lines",
)
PIT_STOPS = FeedSpec(
    "pit_stops", "pit_stops.json", "json", PIT_STOPS_SCHEMA, {"multiLine": "true"}, kind="fact",
    merge_keys=("race_id", "driver_id", "stop"), required=("race_id", "driver_id", "stop"),
    description="multi-line JSON documents",
)
LAP_TIMES = FeedSpec(
    "lap_times", "lap_times", "csv", LAP_TIMES_SCHEMA, {"header": "false"}, kind="fact",
    merge_keys=("race_id", "driver_id", "lap"), required=("race_id", "driver_id", "lap"),
    description="folder of headerless CSV files",
)
QUALIFYING = FeedSpec(
    "qualifying", "qualifying", "json", QUALIFYING_SCHEMA, {"multiLine": "true"}, kind="fact",
    merge_keys=("qualify_id", "race_id"), required=("race_id",),
    description="folder of multi-line JSON documents",
)

# Load order of one delivery: dimensions first, then facts.
FEEDS: tuple[FeedSpec, ...] = (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING,
)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
DIMENSIONS = tuple(f for f in FEEDS if not f.is_fact)
FACTS = tuple(f for f in FEEDS if f.is_fact)


def feed(name: str) -> FeedSpec:
    return FEEDS_BY_NAME[name]
