"""Live timing boards from streamed laps, and podium forecasts, with rows made up for the tests."""

import random

import pytest

from paddock.plans.forecast import podium_forecast
from paddock.streaming.timing import TimingBoards, follow_laps

LAPS = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT, file_date STRING"
FIRST = [
    (1, 10, 1, 2, "", 900, "2024-01-01"), (1, 10, 2, 1, "", 800, "2024-01-01"),
    (1, 11, 1, 1, "", 850, "2024-01-01"), (1, 11, 2, 2, "", 950, "2024-01-01"),
    (1, 12, 2, 3, "", 990, "2024-01-01"),  # its first lap arrives late
    (2, 10, 1, None, r"\N", None, "2024-01-01"),
    (1, None, 1, 1, "", 1, "2024-01-01"), (None, 10, 1, 1, "", 1, "2024-01-01"), (1, 10, 0, 1, "", 1, "2024-01-01"),
]
SECOND = [
    (1, 12, 1, 3, "", 700, "2024-01-15"),
    (1, 11, 2, 3, "", 960, "2024-01-15"),  # corrects a lap
    (1, 10, 3, 1, "", 810, "2024-01-15"), (1, 10, 3, 1, "", 810, "2024-01-15"),
]
BOARD = [
    (1, 10, 3, 1, 800, 0, 2510, 0), (1, 11, 2, 3, 850, 1, 1810, 120), (1, 12, 2, 3, 700, 1, 1690, 0),
    (2, 10, 1, None, None, 0, None, None),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("arrivals", [(FIRST, SECOND), (SECOND, FIRST)])
def test_boards_follow_the_stream_in_any_order(spark, workdir, arrivals):
    boards = TimingBoards(spark, f"{workdir}/timing", races_per_partition=2)
    assert rows(boards.read()) == []
    for laps in arrivals:
        spark.createDataFrame(laps, LAPS).write.mode("append").partitionBy("file_date").parquet(f"{workdir}/landing")
        follow_laps(spark, f"{workdir}/landing", boards, f"{workdir}/checkpoint")
    assert rows(boards.read()) == BOARD
    boards.add(spark.createDataFrame(FIRST, LAPS))  # a delivery that is taken in again
    assert rows(boards.read()) == BOARD


def test_each_delivery_is_read_from_its_own_files(spark, workdir):
    landing, taken = f"{workdir}/lap deliveries", []

    class Boards:
        def add(self, delivered):
            taken.append((delivered.count(), {f.split("file_date=")[1][:10] for f in delivered.inputFiles()}))

    spark.createDataFrame(FIRST + SECOND, LAPS).write.partitionBy("file_date").parquet(landing)
    follow_laps(spark, landing, Boards(), f"{workdir}/checkpoint")
    assert taken == [(len(FIRST), {"2024-01-01"}), (len(SECOND), {"2024-01-15"})]


RESULTS = "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, grid INT, position INT"
RACES = "race_id BIGINT, race_year INT"


@pytest.fixture(scope="module")
def seasons():
    """Three seasons of ten races; low driver ids start and finish in front more often."""
    pick, results = random.Random(3), []
    for race in range(30):
        grid = sorted(range(1, 13), key=lambda d: d + pick.gauss(0, 3))
        finish = sorted(grid, key=lambda d: grid.index(d) + pick.gauss(0, 2))
        results += [(race * 100 + d, race, d, d // 2, grid.index(d) + 1, finish.index(d) + 1) for d in grid]
    return results, [(race, 2000 + race // 10) for race in range(30)]


def forecast(spark, results, races):
    return {(r[0], r[1]): r[2] for r in podium_forecast(
        spark.createDataFrame(results, RESULTS), spark.createDataFrame(races, RACES)).collect()}


def test_forecast_beats_the_general_share_and_sees_no_outcome(spark, seasons):
    results, races = seasons
    results = [*results, (9001, 25, 77, None, None, None), (9002, 25, None, 1, 1, 1), (9003, 999, 1, 1, 1, 1)]
    chances = forecast(spark, results, [*races, races[0], (998, None)])
    real = {(r[1], r[2]): float((r[5] or 99) <= 3) for r in results if r[2] and 20 <= r[1] < 30}
    assert chances.keys() == real.keys() and all(0 <= c <= 1 for c in chances.values())
    error = sum((chances[k] - y) ** 2 for k, y in real.items())
    assert error < 0.85 * sum((0.25 - y) ** 2 for y in real.values())
    changed = [(*r[:5], 13 - r[5]) if 20 <= r[1] < 30 and r[5] else r for r in results]
    assert forecast(spark, changed, races) == chances


def test_forecast_without_a_past(spark):
    races = [(1, 2000), (2, 2001)]
    assert forecast(spark, [], races) == {}
    assert forecast(spark, [(1, 1, 5, 1, 1, 1)], races) == {(1, 5): 0.5}
    assert forecast(spark, [(1, 1, 5, 1, 1, 9), (2, 2, 5, 1, 1, 1)], races) == {(2, 5): 0.0}
