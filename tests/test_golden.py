"""Standings, scores and rankings on a hand-checked two-delivery fixture."""

import os

import pytest

from paddock import jobs
from paddock.plans import derived
from paddock.sources.delivered import DeliveredTables
from tests import golden as G


@pytest.fixture
def two_deliveries(spark, workdir):
    folder = os.path.join(workdir, "delivered")
    G.write_delivered(spark, folder, [(G.D1, G.BATCH_1), (G.D2, G.BATCH_2)])
    return folder


def standings(df, key):
    return {(r.race_year, r[key]): (r.total_points, r.wins, r.rank) for r in df.collect()}


def test_driver_standings_after_two_deliveries(spark, two_deliveries):
    got = standings(jobs.build_driver_standings(spark, two_deliveries), "driver_name")
    name = {i: f"First{i} Last{i}" for i in range(1, 6)}
    assert got[(2020, name[1])] == (25.0, 1, 1)
    assert got[(2020, name[2])] == (18.0, 0, 2)
    assert got[(2021, name[2])] == (34.0, 1, 1)
    assert got[(2021, name[3])] == (24.0, 0, 2)
    assert got[(2021, name[1])] == (13.5, 1, 3)
    assert got[(2021, name[4])] == (0.0, 0, 4)
    assert got[(2021, name[5])] == (0.0, 0, 4)


def test_constructor_standings_after_two_deliveries(spark, two_deliveries):
    got = standings(jobs.build_constructor_standings(spark, two_deliveries), "team")
    assert got[(2021, "Team Two")] == (40.0, 1, 1)
    assert got[(2021, "Team One")] == (31.5, 1, 2)
    assert got[(2020, "Team One")] == (25.0, 1, 1)


def test_ranking_and_dominance_with_low_threshold(spark, two_deliveries):
    from paddock.plans.dominance import dominant_drivers, driver_ranking

    calc = derived.calculated_state(DeliveredTables(spark, two_deliveries))
    ranked = {r.driver_name: (r.total_points, r.total_races, r.driver_rank)
              for r in driver_ranking(calc, 1).collect()}
    assert ranked == {"First2 Last2": (28, 3, 1), "First3 Last3": (16, 2, 2), "First1 Last1": (21, 3, 3)}
    order = [r.driver_name for r in dominant_drivers(calc, 1).collect()]
    assert order == ["First2 Last2", "First1 Last1", "First3 Last3"]


def test_race_start_times_parse_or_become_null(spark, two_deliveries):
    from paddock.plans.state import dimension_state

    races = {r.race_id: r.race_timestamp for r in
             dimension_state(DeliveredTables(spark, two_deliveries), "races", G.D2).collect()}
    assert races[1] is not None and races[1].hour == 14
    assert races[2] is None and races[3] is None
