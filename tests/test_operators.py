"""Row-level changes, deduplication and ranking on small rows built here."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.changes import (
    MergeKeyError, delete_where, insert_missing, merge_columns, require_keys, update_where, upsert,
)
from paddock.operators.quality import dedupe_by_key, duplicate_keys, latest_by_key
from paddock.operators.ranking import asc, desc, rank_by


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=str)


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k INT, v STRING")
    source = spark.createDataFrame([(2, "B"), (4, "D")], "k INT, v STRING")
    assert rows(upsert(target, source, ["k"])) == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]


def test_insert_missing_ignores_matches(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    source = spark.createDataFrame([(2, "B"), (5, "E")], "k INT, v STRING")
    assert rows(insert_missing(target, source, ["k"])) == [(1, "a"), (2, "b"), (5, "E")]


def test_update_sees_old_values(spark):
    df = spark.createDataFrame([(1, 3, 0.0), (2, None, 5.0), (3, 12, 1.0)], "id INT, position INT, points DOUBLE")
    out = update_where(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position"),
                                                     "position": F.col("position") + 100})
    assert rows(out) == [(1, 103, 8.0), (2, None, 5.0), (3, 12, 1.0)]


def test_delete_keeps_rows_with_null_predicate(spark):
    df = spark.createDataFrame([(1, 0.0), (2, None), (3, 4.0)], "id INT, points DOUBLE")
    assert rows(delete_where(df, F.col("points") == 0)) == [(2, None), (3, 4.0)]


def test_require_keys_rejects_nulls_and_repeats(spark):
    dup = spark.createDataFrame([(1,), (1,)], "k INT")
    nul = spark.createDataFrame([(None,), (2,)], "k INT")
    with pytest.raises(MergeKeyError):
        require_keys(dup, ["k"])
    with pytest.raises(MergeKeyError):
        require_keys(nul, ["k"])
    require_keys(spark.createDataFrame([(1,), (2,)], "k INT"), ["k"])


def test_merge_columns_updates_inserts_and_deletes(spark):
    target = spark.createDataFrame([(1, "x", 5, None), (2, "y", 7, None), (3, "z", 1, None)],
                                   "k INT, name STRING, score INT, updated STRING")
    source = spark.createDataFrame([(1, "X", 9, True), (2, "Y", 0, False), (4, "W", 3, True), (5, "V", 2, False)],
                                   "k INT, name STRING, score INT, ok BOOLEAN")
    out = merge_columns(
        target, source, ["k"],
        on_update={"score": F.col("s.score"), "updated": F.lit("today")},
        on_insert={"k": F.col("s.k"), "name": F.col("s.name"), "score": F.col("s.score")},
        delete_when=~F.col("s.ok"),
    )
    # 1 updated (name stays), 2 deleted, 3 untouched, 4 inserted, 5 neither stored nor qualifying.
    assert rows(out) == [(1, "x", 9, "today"), (3, "z", 1, None), (4, "W", 3, None)]


def test_dedupe_keeps_lowest_and_collapses_copies(spark):
    df = spark.createDataFrame(
        [("d1", 1, None, 7, "a"), ("d1", 1, None, 5, "b"), ("d1", 1, None, 5, "b"), ("d1", 1, 2, 9, "c")],
        "file_date STRING, race_id INT, driver_id INT, result_id INT, v STRING",
    )
    out = dedupe_by_key(df, ["file_date", "race_id", "driver_id"], ["result_id"])
    assert rows(out, "driver_id", "result_id", "v") == sorted([(None, 5, "b"), (2, 9, "c")], key=str)


def test_latest_by_key_takes_last_delivery(spark):
    df = spark.createDataFrame([(1, "2024-01-01", "old"), (1, "2024-02-01", "new"), (2, "2024-01-01", "only")],
                               "k INT, file_date STRING, v STRING")
    assert rows(latest_by_key(df, ["k"]), "k", "v") == [(1, "new"), (2, "only")]


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a INT, b INT")
    assert rows(duplicate_keys(df, ["a", "b"])) == [(1, None, 2)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_by_equals_window_rank(spark, seed):
    rnd = random.Random(seed)
    data = [(rnd.choice([None, "g1", "g2", "g3"]), rnd.choice([None, 1.0, 2.0, 2.5, 3.0]), rnd.randint(0, 3))
            for _ in range(300)]
    df = spark.createDataFrame(data, "g STRING, a DOUBLE, b INT")
    got = rank_by(df, [desc("a"), desc("b")], "r", group=["g"], num_partitions=5)
    w = Window.partitionBy("g").orderBy(F.col("a").desc_nulls_last(), F.col("b").desc_nulls_last())
    want = df.withColumn("r", F.rank().over(w))
    assert rows(got, "g", "a", "b", "r") == rows(want, "g", "a", "b", "r")
    glob = rank_by(df, [asc("a")], "r", num_partitions=4)
    want_glob = df.withColumn("r", F.rank().over(Window.orderBy(F.col("a").asc_nulls_first())))
    assert rows(glob, "g", "a", "b", "r") == rows(want_glob, "g", "a", "b", "r")


def test_rank_by_spreads_one_large_group(spark):
    # One group holds most rows; the ranks must still match a plain window.
    data = [("hot", float(i % 97)) for i in range(2000)] + [("cold", 1.0)]
    df = spark.createDataFrame(data, "g STRING, v DOUBLE")
    got = rank_by(df, [desc("v")], "r", group=["g"], num_partitions=8)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert rows(got) == rows(want)


def test_ranks_hold_when_no_shuffle_is_reused(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(60_000).select((F.xxhash64("id") % 1_000_000).alias("v"))
        ranked = rank_by(rows, [desc("v")], "place", num_partitions=50).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    ordered, expected = sorted((r["v"] for r in ranked), reverse=True), {}
    for place, value in enumerate(ordered, 1):
        expected.setdefault(value, place)
    assert len(ranked) == 60_000 and all(r["place"] == expected[r["v"]] for r in ranked)
