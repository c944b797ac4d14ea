"""A load that stops at any point leaves the stored table as it was, and can be run again."""

import os

import pytest
from paddock.operators.storage import upsert_table

COLUMNS = "k INT, bucket INT, v STRING"


class Stop(Exception):
    pass


def rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("k", "bucket", "v").collect())


@pytest.fixture
def table(spark, workdir):
    path = os.path.join(workdir, "facts")
    upsert_table(spark, spark.createDataFrame([(k, k // 10, "old") for k in range(30)], COLUMNS), path, ["k"], "bucket")
    return path


@pytest.fixture
def change(spark):
    """Replaces a row in two stored buckets and opens a new one."""
    return spark.createDataFrame([(5, 0, "new"), (15, 1, "new"), (99, 9, "new")], COLUMNS)


def stop_at(bucket):
    def placing(partition):
        if partition == f"bucket={bucket}":
            raise Stop(partition)

    return placing


@pytest.mark.parametrize("bucket", [0, 1, 9])
def test_a_failed_load_leaves_no_trace(spark, table, change, bucket):
    before = rows(spark, table)
    with pytest.raises(Stop):
        upsert_table(spark, change, table, ["k"], "bucket", placing=stop_at(bucket))
    assert rows(spark, table) == before
    assert sorted(os.listdir(table)) == ["bucket=0", "bucket=1", "bucket=2"]
    upsert_table(spark, change, table, ["k"], "bucket")
    changed = {(5, 0, "new"), (15, 1, "new"), (99, 9, "new")}
    assert rows(spark, table) == sorted({r for r in before if r[0] not in (5, 15)} | changed)


def test_a_first_load_that_stops_leaves_no_rows(spark, workdir, change):
    path = os.path.join(workdir, "fresh")
    with pytest.raises(Stop):
        upsert_table(spark, change, path, ["k"], "bucket", placing=stop_at(1))
    assert os.listdir(path) == []
    upsert_table(spark, change, path, ["k"], "bucket")
    assert len(rows(spark, path)) == 3


def test_partitions_of_another_process_are_kept_aside(spark, workdir, change):
    path = os.path.join(workdir, "foreign")
    spark.createDataFrame([(1, 0, "old"), (2, 7, "old")], COLUMNS).write.partitionBy("bucket").parquet(path)
    upsert_table(spark, change, path, ["k"], "bucket")
    aside = [name for name in os.listdir(path) if name.startswith(".replaced-")]
    assert len(aside) == 1 and os.listdir(f"{path}/{aside[0]}/old") == ["bucket=0"]
    assert len(rows(spark, path)) == 5
