"""Ratings, ranking certainty, teammate chains and similar names against plain versions on made-up rows."""

import random
from collections import defaultdict

import numpy as np

from paddock.plans import ratings
from paddock.plans.links import similar_driver_names, teammate_links
from paddock.plans.ratings import driver_and_car_ratings, ranking_certainty

RESULTS = "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT"


def seasons(drivers: int = 30, races: int = 60):
    """Invented results: better drivers and cars finish further up; teams change their drivers each season."""
    rnd, rows = random.Random(4), []
    for race in range(races):
        order = sorted(range(drivers), key=lambda d: d + rnd.gauss(0, 8) + (d * 7 + race // 10) % 9)
        for place, driver in enumerate(order, 1):
            rows.append((len(rows), race, driver, (driver * 7 + race // 10) % 9, place if place < 25 else None))
    return rows, [(race, 2000 + race // 10) for race in range(races)]


def test_ratings_equal_a_dense_solution(spark):
    rows, years = seasons()
    extra = [(9000, 3, 5, 1, 1), (9001, 3, None, 1, 1), (9002, 3, 77, None, 1), (9003, 999, 5, 1, 1)]
    results = spark.createDataFrame(rows + extra, RESULTS)
    races = spark.createDataFrame(years + years[:3], "race_id BIGINT, race_year INT")
    found = {r.driver_id: (r.starts, r.rating) for r in driver_and_car_ratings(results, races).collect()}

    year = dict(years)
    cars = {c: 31 + n for n, c in enumerate(sorted({(team, year[race]) for _, race, _, team, _ in rows}))}
    x, y = np.zeros((len(rows), 31 + len(cars))), np.zeros(len(rows))
    for n, (_, race, driver, team, place) in enumerate(rows):
        x[n, [0, 1 + driver, cars[team, year[race]]]] = 1
        y[n] = 11 - place if place and place <= 10 else 0
    effects = np.linalg.solve(x.T @ x + np.diag([0] + [10] * (x.shape[1] - 1)), x.T @ y)
    assert set(found) == set(range(30)) and {starts for starts, _ in found.values()} == {60}
    for driver, (_, rating) in found.items():
        assert abs(rating - effects[0] - effects[1 + driver]) <= 1e-3 * abs(effects[0] + effects[1 + driver])


def test_ratings_do_not_depend_on_numbers(spark):
    rows, years = seasons(12, 20)
    races = spark.createDataFrame(years, "race_id BIGINT, race_year INT")
    other = [(i, race, 900 - driver, 50 - team, place) for i, race, driver, team, place in rows]
    plain = driver_and_car_ratings(spark.createDataFrame(rows, RESULTS), races).collect()
    turned = {900 - r.driver_id: r.rating for r in driver_and_car_ratings(spark.createDataFrame(other, RESULTS), races).collect()}
    assert all(abs(r.rating - turned[r.driver_id]) < 1e-5 for r in plain)
    assert driver_and_car_ratings(spark.createDataFrame([], RESULTS), races).count() == 0


def test_solver_reaches_a_finer_precision(spark, monkeypatch):
    rows, years = seasons(12, 20)
    races = spark.createDataFrame(years, "race_id BIGINT, race_year INT")
    steps, settled = [], ratings.settled

    def counted(frame):
        steps.append(frame)
        assert len(steps) < 25, "the solver does not come to an end"
        return settled(frame)

    plain = driver_and_car_ratings(spark.createDataFrame(rows, RESULTS), races).collect()
    monkeypatch.setattr(ratings, "PRECISION", 1e-18)
    monkeypatch.setattr(ratings, "settled", counted)
    finer = {r.driver_id: r.rating for r in driver_and_car_ratings(spark.createDataFrame(rows, RESULTS), races).collect()}
    assert len(finer) == 12 and all(abs(r.rating - finer[r.driver_id]) < 1e-5 for r in plain)


def test_ranks_of_redraws(spark):
    points = {"A": [10, 9] * 30, "B": [6, 4] * 30, "C": [5, 5] * 30, None: [1] * 60, "few": [10] * 49}
    rows = [(name, n, 2000, p) for name, values in points.items() for n, p in enumerate(values)]
    calculated = spark.createDataFrame(rows, "driver_name STRING, race_id BIGINT, race_year INT, calculated_points INT")
    found = {r.driver_name: (r.driver_rank, r.rank_low, r.rank_high) for r in ranking_certainty(calculated).collect()}
    # B averages 5 with luck either way, C always 5: half of all redraws put B first.
    assert found == {"A": (1, 1, 1), "B": (2, 2, 3), "C": (2, 2, 3), None: (4, 4, 4)}
    again = ranking_certainty(calculated.repartition(7, "race_id")).collect()
    assert {r.driver_name: (r.driver_rank, r.rank_low, r.rank_high) for r in again} == found


def test_teammate_chains(spark):
    rows = [(1, 1, 1), (1, 1, 2), (2, 1, 2), (2, 1, 3), (3, 5, 3), (3, 5, 4), (3, 6, 5), (4, None, 1), (4, None, 6), (5, 1, None), (2, 2, 7)]
    results = spark.createDataFrame(rows + rows[:2], "race_id BIGINT, constructor_id BIGINT, driver_id BIGINT")
    assert dict(map(tuple, teammate_links(results).collect())) == {1: 0, 2: 1, 3: 2, 4: 3, 5: None, 6: None, 7: None}
    assert {r.steps for r in teammate_links(results, start=99).collect()} == {None}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rnd, names = random.Random(2), ["", "a", "ab", "é b", "Éb", "x" * 41, "x" * 43]
    for n in range(60):
        base = "".join(rnd.choice("abé ") for _ in range(rnd.choice([3, 5, 9, 14, 39, 41, 44, 60, 150])))
        for _ in range(3):
            text = list(base)
            for _ in range(rnd.randint(0, 3)):
                at = rnd.randrange(len(text) + 1)
                text[at:at + rnd.randint(0, 1)] = rnd.choice(["", "a", "É", "zz"[:1]])
            names.append("".join(text))
    rows = [(n, name, "2024-01-01") for n, name in enumerate(names)]
    rows += [(3, "renamed", "2024-02-01"), (3, None, "2024-03-01"), (5, "RENAMED", "2024-02-01"), rows[1]]
    drivers = spark.createDataFrame(rows, "driver_id BIGINT, name STRING, file_date STRING")
    held, latest = defaultdict(set), {}
    for driver, name, _ in rows:
        if name is not None:
            held[driver].add(name.lower())
            latest[driver] = name if driver != 1 else names[1]
    want = {}
    for a in held:
        for b in held:
            if a < b and (near := min(edits(x, y) for x in held[a] for y in held[b])) <= 2:
                want[a, b] = (latest[a], latest[b], near)
    found = {(r[0], r[1]): tuple(r)[2:] for r in similar_driver_names(drivers).collect()}
    assert len(want) > 100 and found == want


def test_names_are_compared_without_a_broadcast(spark, capsys):
    drivers = spark.createDataFrame([(1, "Ann Lee", "2024-01-01"), (2, "Ann Lea", "2024-01-01")],
                                    "driver_id BIGINT, name STRING, file_date STRING")
    similar_driver_names(drivers).explain()
    plan = capsys.readouterr().out
    compared = next(line for line in plan.splitlines() if "levenshtein" in line and "Join" in line)
    assert "SortMergeJoin" in compared
