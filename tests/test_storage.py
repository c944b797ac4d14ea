"""Partition-scoped writes: upserts touch only their partitions; deletes drop emptied ones."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators.storage import (
    TableExistsError, delete_in_place, reload_partitions, update_in_place, upsert_table, write_path,
)


def files_by_partition(path):
    out = {}
    for name in sorted(os.listdir(path)):
        full = os.path.join(path, name)
        if os.path.isdir(full):
            out[name] = sorted((f, os.path.getmtime(os.path.join(full, f))) for f in os.listdir(full))
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_rewrites_only_touched_partitions(spark, workdir):
    path = os.path.join(workdir, "facts")
    first = spark.createDataFrame([(k, k // 10, f"v{k}") for k in range(40)], "k INT, bucket INT, v STRING")
    upsert_table(spark, first, path, ["k"], "bucket")
    before = files_by_partition(path)
    change = spark.createDataFrame([(12, 1, "new"), (45, 4, "added")], "k INT, bucket INT, v STRING")
    upsert_table(spark, change, path, ["k"], "bucket")
    after = files_by_partition(path)
    for part in ("bucket=0", "bucket=2", "bucket=3"):
        assert after[part] == before[part]
    assert after["bucket=1"] != before["bucket=1"]
    assert "bucket=4" in after
    stored = spark.read.parquet(path)
    assert stored.count() == 41
    assert rows(stored.filter("k IN (12, 45)").select("k", "v")) == [(12, "new"), (45, "added")]


def test_merge_leaves_stored_rows_in_place(spark, workdir, monkeypatch):
    """A delivery's few keys go to the stored rows; only with very many keys are stored rows moved."""
    from paddock.operators import storage

    plans, written = [], storage.write_partitioned

    def watched(df, *args, **options):
        plans.append((options.get("spread"), "strategy=broadcast" in df._jdf.queryExecution().optimizedPlan().toString()))
        written(df, *args, **options)

    monkeypatch.setattr(storage, "write_partitioned", watched)
    path = os.path.join(workdir, "facts")
    upsert_table(spark, spark.range(40).selectExpr("id AS k", "id div 10 AS bucket", "'old' AS v"), path, ["k"], "bucket")
    change = spark.createDataFrame([(12, 1, "new"), (45, 4, "added")], "k BIGINT, bucket BIGINT, v STRING")
    for most, plan in ((storage.SENT_KEYS, (False, True)), (1, (True, False))):
        monkeypatch.setattr(storage, "SENT_KEYS", most)
        upsert_table(spark, change, path, ["k"], "bucket")
        assert plans[-1] == plan
        stored = spark.read.parquet(path)
        assert stored.count() == 41 and rows(stored.where("v != 'old'").select("k", "v")) == [(12, "new"), (45, "added")]


def test_replaying_an_upsert_changes_nothing(spark, workdir):
    path = os.path.join(workdir, "facts")
    batch = spark.createDataFrame([(k, k % 3, k * 2) for k in range(12)], "k INT, bucket INT, v INT")
    upsert_table(spark, batch, path, ["k"], "bucket")
    once = rows(spark.read.parquet(path))
    upsert_table(spark, batch, path, ["k"], "bucket")
    assert rows(spark.read.parquet(path)) == once


def test_delete_drops_emptied_partitions(spark, workdir):
    path = os.path.join(workdir, "results")
    df = spark.createDataFrame([(1, 0, 0.0), (2, 0, 0.0), (3, 1, 5.0), (4, 1, 0.0), (5, 2, None)],
                               "k INT, bucket INT, points DOUBLE")
    df.write.partitionBy("bucket").parquet(path)
    delete_in_place(spark, path, F.col("points") == 0, "bucket")
    assert "bucket=0" not in os.listdir(path)
    assert rows(spark.read.parquet(path).select("k")) == [(3,), (5,)]


def test_update_in_place(spark, workdir):
    path = os.path.join(workdir, "results")
    df = spark.createDataFrame([(1, 0, 3, 0.0), (2, 1, 12, 1.0), (3, 1, None, 2.0)],
                               "k INT, bucket INT, position INT, points DOUBLE")
    df.write.partitionBy("bucket").parquet(path)
    update_in_place(spark, path, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")}, "bucket")
    assert rows(spark.read.parquet(path).select("k", "points")) == [(1, 8.0), (2, 1.0), (3, 2.0)]


def test_reload_replaces_whole_partitions(spark, workdir):
    path = os.path.join(workdir, "by_race")
    reload_partitions(spark, spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "k INT, race_id INT"), path, "race_id")
    reload_partitions(spark, spark.createDataFrame([(9, 10)], "k INT, race_id INT"), path, "race_id")
    assert rows(spark.read.parquet(path).select("k", "race_id")) == [(3, 20), (9, 10)]


def test_write_path_error_mode_refuses_existing_data(spark, workdir):
    path = os.path.join(workdir, "export")
    df = spark.createDataFrame([(1,)], "k INT")
    write_path(df, path, "overwrite")
    with pytest.raises(TableExistsError):
        write_path(df, path, "error")
    write_path(df, path, "overwrite")
    assert spark.read.parquet(path).count() == 1


def test_two_level_partitions_rewrite_only_touched_pairs(spark, workdir):
    path = os.path.join(workdir, "two_level")
    first = spark.createDataFrame([(k, 2000 + k % 2, k // 10, k) for k in range(40)],
                                  "k INT, season INT, bucket INT, v INT")
    upsert_table(spark, first, path, ["k"], ["season", "bucket"])
    season_dir = os.path.join(path, "season=2000")
    before = {b: sorted(os.listdir(os.path.join(season_dir, b))) for b in os.listdir(season_dir)}
    upsert_table(spark, spark.createDataFrame([(12, 2000, 1, -1)], "k INT, season INT, bucket INT, v INT"),
                 path, ["k"], ["season", "bucket"])
    after = {b: sorted(os.listdir(os.path.join(season_dir, b))) for b in os.listdir(season_dir)}
    assert after["bucket=0"] == before["bucket=0"] and after["bucket=2"] == before["bucket=2"]
    assert after["bucket=1"] != before["bucket=1"]
    assert rows(spark.read.parquet(path).filter("k = 12").select("v")) == [(-1,)]
    assert spark.read.parquet(path).count() == 40


def test_delete_reaches_every_one_of_many_partitions(spark, workdir):
    path = os.path.join(workdir, "many")
    pairs = spark.range(2100).selectExpr("CAST(id % 60 AS INT) season", "CAST(id DIV 60 AS INT) bucket")
    table = pairs.selectExpr("explode(array(0.0D, 5.0D)) points", "season", "bucket")
    table.union(spark.sql("SELECT 0.0D, 99, 99")).write.partitionBy("season", "bucket").parquet(path)
    delete_in_place(spark, path, F.col("points") == 0, ["season", "bucket"])
    left = spark.read.parquet(path)
    assert left.count() == 2100 and left.filter("points = 0").count() == 0
    assert not os.path.exists(os.path.join(path, "season=99", "bucket=99"))
