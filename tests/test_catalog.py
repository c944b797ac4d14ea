"""Catalog entries follow the stored tables and never endanger their files."""

import os

import pytest

from paddock.operators.storage import upsert_table
from paddock.plans.lakehouse import Lakehouse

RUN = "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, wins BIGINT, rank INT"


@pytest.fixture
def lake(spark, workdir):
    found = Lakehouse(os.path.join(workdir, "lake"), processed_db="test_processed", presentation_db="test_presentation")
    yield found
    found.drop_databases(spark)


def upsert_season(spark, lake, year, driver):
    rows = spark.createDataFrame([(year, driver, "X", 10.0, 1, 1)], RUN)
    upsert_table(spark, rows, lake.path("driver_standings"), ["race_year", "driver_name"], "race_year")


def test_sql_sees_rows_of_later_loads(spark, lake):
    for n, (year, driver) in enumerate([(2020, "A"), (2021, "B"), (2020, "C")], 1):
        upsert_season(spark, lake, year, driver)
        lake.register(spark)
        assert spark.sql("SELECT * FROM test_presentation.driver_standings").count() == n


def test_dropping_the_databases_keeps_the_files(spark, lake):
    upsert_season(spark, lake, 2020, "A")
    lake.register(spark)
    lake.drop_databases(spark)
    assert not spark.catalog.databaseExists("test_presentation")
    assert lake.read(spark, "driver_standings").count() == 1


def test_databases_of_another_lakehouse_are_left_alone(spark, lake, workdir):
    upsert_season(spark, lake, 2020, "A")
    lake.register(spark)
    other = Lakehouse(os.path.join(workdir, "other"), processed_db="test_processed", presentation_db="test_presentation")
    other.drop_databases(spark)
    assert spark.sql("SELECT * FROM test_presentation.driver_standings").count() == 1
    with pytest.raises(ValueError):
        other.register(spark)


def test_feeds_of_the_latest_races_have_narrow_partitions(spark):
    races = spark.createDataFrame([(1,), (40_000,)], "race_id BIGINT")
    buckets = {t: Lakehouse("unused").with_partition(t, races).select("race_bucket").distinct().count()
               for t in ("results", "pit_stops", "qualifying", "lap_times")}
    assert buckets == {"results": 1, "pit_stops": 2, "qualifying": 2, "lap_times": 2}
