"""Exploration, check, insight and change queries match their expected SQL."""

import pytest

from paddock import jobs
from paddock.plans import expected_sql as R
from tests.compare import assert_same_rows

CASES = {
    "nationalities_over_50_drivers": R.NATIONALITIES_OVER_50_DRIVERS_SQL,
    "youngest_by_nationality": R.YOUNGEST_BY_NATIONALITY_SQL,
    "races_early_rounds": R.RACES_EARLY_ROUNDS_SQL,
    "circuits_with_races": R.CIRCUITS_WITH_RACES_SQL,
    "circuits_left_races": R.CIRCUITS_LEFT_RACES_SQL,
    "races_right_circuits": R.RACES_RIGHT_CIRCUITS_SQL,
    "circuits_races_full": R.CIRCUITS_RACES_FULL_SQL,
    "circuits_without_races": R.CIRCUITS_WITHOUT_RACES_SQL,
    "season_summary": R.SEASON_SUMMARY_SQL,
    "driver_points_and_races": R.DRIVER_POINTS_AND_RACES_SQL,
    "duplicate_result_keys": R.DUPLICATE_RESULT_KEYS_SQL,
    "rows_per_race": R.ROWS_PER_RACE_SQL,
    "orphan_results": R.ORPHAN_RESULTS_SQL,
    "lap_count_check": R.LAP_COUNT_CHECK_SQL,
    "fastest_lap_per_race": R.FASTEST_LAP_PER_RACE_SQL,
    "laps_led_per_season": R.LAPS_LED_PER_SEASON_SQL,
    "pit_stop_summary": R.PIT_STOP_SUMMARY_SQL,
    "grid_to_finish_gain": R.GRID_TO_FINISH_GAIN_SQL,
    "pole_to_win": R.POLE_TO_WIN_SQL,
    "insert_new_results_only": R.INSERT_NEW_RESULTS_ONLY_SQL,
    "score_top_ten_results": R.SCORE_TOP_TEN_RESULTS_SQL,
    "delete_pointless_results": R.DELETE_POINTLESS_RESULTS_SQL,
    "partition_profile": R.PARTITION_PROFILE_SQL,
    "create_table_as_select": R.CREATE_TABLE_AS_SELECT_SQL,
    "export_to_folder": R.RACE_RESULTS_SQL,
    "constructor_champions": R.CONSTRUCTOR_CHAMPIONS_SQL,
    "qualifying_gap_to_pole": R.QUALIFYING_GAP_TO_POLE_SQL,
}


def test_lap_time_parsing(spark):
    from paddock.functions.scalar import fn_lap_time_ms

    # Made-up lap strings, including the tokens feeds send for "no time".
    df = spark.createDataFrame([("1:41.958",), ("\\N",), ("",), (None,), ("12:05.001",), ("1:4.9",)], "t STRING")
    got = [r[0] for r in df.select(fn_lap_time_ms("t")).collect()]
    assert got == [101958, None, None, None, 725001, None]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, medium_dir, name):
    df = getattr(jobs, name)(spark, medium_dir)
    assert_same_rows(df, medium_dir, CASES[name])


def test_youngest_first_within_nationality(spark, medium_dir):
    rows = jobs.youngest_by_nationality(spark, medium_dir).collect()
    by_nat = {}
    for r in rows:
        by_nat.setdefault(r.nationality, []).append(r)
    for group in by_nat.values():
        ranks = [r.age_rank for r in group]
        assert ranks == sorted(ranks)
        assert ranks[0] == 1
