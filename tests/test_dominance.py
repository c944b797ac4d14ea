"""Dominance analyses and standings match their expected SQL."""

import pytest

from paddock import jobs
from paddock.plans import expected_sql as R
from tests.compare import assert_same_rows

CASES = [
    ("dominant_drivers", R.DOMINANT_DRIVERS_SQL),
    ("dominant_drivers_in_period", R.DOMINANT_DRIVERS_IN_PERIOD_SQL),
    ("dominant_teams", R.DOMINANT_TEAMS_SQL),
    ("dominant_teams_in_period", R.DOMINANT_TEAMS_IN_PERIOD_SQL),
    ("driver_ranking", R.DRIVER_RANKING_SQL),
    ("team_ranking", R.TEAM_RANKING_SQL),
    ("top_driver_trend", R.TOP_DRIVER_TREND_SQL),
    ("top_team_trend", R.TOP_TEAM_TREND_SQL),
    ("season_champions", R.SEASON_CHAMPIONS_SQL),
    ("standings_two_seasons", R.STANDINGS_TWO_SEASONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, medium_dir, name, sql):
    df = getattr(jobs, name)(spark, medium_dir)
    assert_same_rows(df, medium_dir, sql)


def test_dominant_drivers_sorted_by_total(spark, medium_dir):
    totals = [r.total_points for r in jobs.dominant_drivers(spark, medium_dir).collect()]
    assert totals == sorted(totals, reverse=True)
    assert totals


def test_trend_sorted_by_year_then_average(spark, medium_dir):
    rows = jobs.top_driver_trend(spark, medium_dir).collect()
    keys = [(r.race_year, r.avg_points) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0], -k[1]))
