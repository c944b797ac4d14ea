"""A small two-delivery data set with ties, NULL positions, half points, a duplicate and a correction.

All names, places and results are made up for the tests.
"""

from __future__ import annotations

import datetime

from paddock.sources.feeds import feed

D1, D2, D3 = "2024-01-07", "2024-01-14", "2024-01-21"

CIRCUITS = [(1, "alpha", "Alpha Ring", "Alphaville", "Land", 1.0, 2.0, 10, "u")]
RACES = [
    (1, 2020, 1, 1, "Alpha GP 2020", datetime.date(2020, 5, 1), "14:00:00", "u"),
    (2, 2021, 1, 1, "Alpha GP 2021", datetime.date(2021, 5, 1), "\\N", "u"),
    (3, 2021, 2, 1, "Beta GP 2021", datetime.date(2021, 6, 1), "25:61:00", "u"),
]
CONSTRUCTORS = [(1, "one", "Team One", "X", "u"), (2, "two", "Team Two", "Y", "u")]
DRIVERS = [(i, f"d{i}", i, f"D{i}", (f"First{i}", f"Last{i}"), datetime.date(1990, 1, i), "N", "u")
           for i in range(1, 6)]

# resultId, raceId, driverId, constructorId, position, points
BATCH_1 = [(1, 1, 1, 1, 1, 25.0), (2, 1, 2, 2, 2, 18.0), (3, 2, 1, 1, 1, 12.5), (4, 2, 2, 2, 2, 9.0),
           (5, 2, 3, 2, 3, 7.5), (6, 2, 4, 1, None, 0.0), (7, 2, 4, 1, 12, 0.0), (8, 2, 5, 1, 11, 0.0)]
BATCH_2 = [(5, 2, 3, 2, 4, 6.0), (9, 3, 2, 2, 1, 25.0), (10, 3, 3, 1, 2, 18.0), (11, 3, 1, 1, 10, 1.0)]
# A third delivery demotes the tenth place of race 3 to eleventh.
BATCH_3 = [(11, 3, 1, 1, 11, 0.0)]


def _result_row(r, file_date):
    rid, race, drv, con, pos, pts = r
    return (rid, race, drv, con, drv, 3, pos, str(pos) if pos else "R", pos or 20, pts, 50, "\\N", None, None,
            None, "\\N", None, "1", file_date)


def write_delivered(spark, folder: str, batches: list[tuple[str, list]]) -> None:
    """Write the delivered feed tables (every delivery, with file_date) as Parquet."""
    dates = [d for d, _ in batches]
    dims = {"circuits": CIRCUITS, "races": RACES, "constructors": CONSTRUCTORS, "drivers": DRIVERS}
    for name, rows in dims.items():
        spec = feed(name)
        data = [tuple(r) + (d,) for d in dates for r in rows]
        spark.createDataFrame(data, f"{spec.schema}, file_date STRING").write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    spec = feed("results")
    data = [_result_row(r, d) for d, rows in batches for r in rows]
    spark.createDataFrame(data, f"{spec.schema}, file_date STRING").write.mode("overwrite").parquet(
        f"{folder}/results.parquet")
    for name in ("pit_stops", "lap_times", "qualifying"):
        spec = feed(name)
        spark.createDataFrame([], f"{spec.schema}, file_date STRING").write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
