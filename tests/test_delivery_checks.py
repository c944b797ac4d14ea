"""Quarantine, stops and their laps, lap pace, named tables and running totals on made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import derived
from paddock.plans.lakehouse import Lakehouse
from paddock.plans.quarantine import judged_rows
from paddock.sources.delivered import DeliveredTables
from paddock.sources.feeds import FEEDS


def test_every_row_gets_the_first_outcome_that_fits(spark):
    rows = [
        ("d1", 1, 1, 5), ("d1", 1, 1, 5), ("d1", 1, 1, 5), ("d1", 1, 1, None), ("d1", 1, 1, None), ("d2", 1, 1, 5),
        ("d1", None, 1, 5), ("d1", None, 1, 5), ("d1", 2, 1, 5), ("d1", 1, 9, 5), ("d1", 1, None, 5),
    ]
    facts = spark.createDataFrame(rows, "file_date STRING, raceId BIGINT, driverId BIGINT, lap INT")
    races = spark.createDataFrame([("d1", 1), ("d1", 1), ("d2", 2)], "file_date STRING, raceId BIGINT")
    drivers = spark.createDataFrame([("d1", 1), ("d2", 1)], "file_date STRING, driverId BIGINT")
    judged = judged_rows(facts, ["raceId", "lap"], {"raceId": races, "driverId": drivers})
    found = {(tuple(r)[:-1], r.outcome): 0 for r in judged.collect()}
    for r in judged.collect():
        found[tuple(r)[:-1], r.outcome] += 1
    assert found == {
        (("d1", 1, 1, 5), "accepted"): 1, (("d1", 1, 1, 5), "repeated"): 2, (("d1", 1, 1, None), "null_key"): 1,
        (("d1", 1, 1, None), "repeated"): 1, (("d2", 1, 1, 5), "unknown_id"): 1, (("d1", None, 1, 5), "null_key"): 1,
        (("d1", None, 1, 5), "repeated"): 1, (("d1", 2, 1, 5), "unknown_id"): 1, (("d1", 1, 9, 5), "unknown_id"): 1,
        (("d1", 1, None, 5), "unknown_id"): 1,
    }


def test_known_ids_are_not_sent_to_every_task(spark, capsys):
    facts = spark.createDataFrame([("d1", 1, 5), ("d1", 9, 5)], "file_date STRING, raceId BIGINT, lap INT")
    races = spark.range(1, 6).selectExpr("'d1' AS file_date", "id AS raceId")
    judged = judged_rows(facts, ["raceId"], {"raceId": races})
    assert {r.raceId: r.outcome for r in judged.collect()} == {1: "accepted", 9: "unknown_id"}
    judged.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_outcomes_add_up(spark, small_dir):
    report = jobs.quarantine_bad_rows(spark, small_dir)
    assert report.where("repeated + null_key + unknown_id + accepted != delivered").count() == 0
    tables = DeliveredTables(spark, small_dir)
    for feed in ("results", "lap_times"):
        assert report.where(F.col("feed") == feed).agg(F.sum("delivered")).first()[0] == tables.table(feed).count()


def test_names_exist_before_their_first_row(spark, workdir):
    lake = Lakehouse(f"{workdir}/lake", processed_db="early_processed", presentation_db="early_presentation")
    lake.register(spark)
    lake.register(spark)
    try:
        assert spark.table("early_processed.results").count() == 0 == spark.table("early_presentation.race_results").count()
    finally:
        lake.drop_databases(spark)


def test_names_show_what_is_stored_after_each_delivery(spark, small_dir, monkeypatch):
    dates = DeliveredTables(spark, small_dir).delivery_dates()
    monkeypatch.setattr(DeliveredTables, "delivery_dates", lambda self: dates[:1] + dates[-1:])
    shown = {(r.file_date, r.table_name): r.row_count for r in jobs.refresh_named_tables(spark, small_dir).collect()}
    assert len(shown) == 24
    rebuilt = {r.table_name: r.row_count for r in jobs.rebuild_from_deliveries(spark, small_dir).collect()}
    assert {name: n for (d, name), n in shown.items() if d == dates[-1]} == rebuilt


def test_running_totals_equal_a_recomputation(spark, small_dir):
    updates = jobs.dominance_updates(spark, small_dir).toPandas()
    scores = derived.calculated_state(DeliveredTables(spark, small_dir))
    for kind in ("driver", "team"):
        own = updates[updates["kind"] == kind].sort_values("file_date").groupby("name", dropna=False)
        found = {n if isinstance(n, str) else None: (int(g.total_points.iloc[-1]), int(g.total_races.iloc[-1])) for n, g in own}
        sums = {n if isinstance(n, str) else None: (int(g.points_change.sum()), int(g.races_change.sum())) for n, g in own}
        full = {r[0]: (r[1], r[2]) for r in scores.groupBy(f"{kind}_name").agg(F.sum("calculated_points"), F.count("*")).collect()}
        assert sums == found and {n: t for n, t in found.items() if t != (0, 0)} == full


def test_deliveries_without_circuits_are_listed(spark, small_dir, workdir):
    tables = DeliveredTables(spark, small_dir)
    first = tables.delivery_dates()[0]
    for spec in FEEDS:
        rows = tables.table(spec.name)
        rows = rows if spec.name == "results" else rows.where(F.col("file_date") == first)
        rows.write.parquet(f"{workdir}/{spec.name}.parquet")
    delivered = {r[0] for r in tables.table("results").select("file_date").distinct().collect()}
    assert DeliveredTables(spark, workdir).delivery_dates() == sorted(delivered) and len(delivered) > 1
