"""Plans stay JVM-side: no Python UDFs, no cartesian products, filters reach the scan."""

import pytest

from paddock import jobs

QUERIES = ["dominant_drivers", "driver_ranking", "top_team_trend", "season_champions", "pit_stop_summary",
           "laps_led_per_season", "fastest_lap_per_race", "lap_count_check", "orphan_results", "pole_to_win"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_delivery_filter_reaches_scan(spark, small_dir):
    from paddock.sources.delivered import DeliveredTables

    tables = DeliveredTables(spark, small_dir)
    df = tables.batch("results", tables.delivery_dates()[-1]).select("resultId")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in text
    assert "ReadSchema: struct<resultId:bigint,file_date:string>" in text


def test_rows_of_a_partition_are_brought_together_at_once(spark, workdir):
    from paddock.plans.lakehouse import Lakehouse
    from paddock.plans.state import fact_state, stored_fact_state
    from paddock.sources.delivered import DeliveredTables

    stops = [(race, 1, "1", lap, date) for date, lap in (("2024-01-01", 5), ("2024-01-15", 6)) for race in range(40)]
    spark.createDataFrame(stops, "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, file_date STRING").write.parquet(
        f"{workdir}/pit_stops.parquet")
    tables, lake = DeliveredTables(spark, workdir), Lakehouse(f"{workdir}/lake", bucket_width=10)
    stored = stored_fact_state(tables, lake, "pit_stops", "2024-01-15")
    assert plan_text(stored).count("Exchange") == 1
    columns = ["race_id", "driver_id", "stop", "lap", "file_date"]
    plain = fact_state(tables, "pit_stops", "2024-01-15").select(*columns)
    assert sorted(stored.select(*columns).collect()) == sorted(plain.collect())
    assert {row["race_id"]: row["race_bucket"] for row in stored.collect()} == {race: race // 10 for race in range(40)}
