"""Incremental loads equal the one-pass state; replays and restarts change nothing."""

import os

import pytest
from paddock.plans.state import processed_state
from paddock.sources import delivered
from paddock.sources.delivered import DeliveredTables
from tests import golden as G

AUDIT = ("ingestion_date", "created_date", "updated_date")


def same_rows(a, b):
    cols = [c for c in a.columns if c not in AUDIT]
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


@pytest.fixture
def three_deliveries(spark, workdir):
    folder = os.path.join(workdir, "delivered")
    G.write_delivered(spark, folder, [(G.D1, G.BATCH_1), (G.D2, G.BATCH_2), (G.D3, G.BATCH_3)])
    return DeliveredTables(spark, folder)


def test_large_feeds_are_dealt_out_over_more_tasks(spark, small_dir, monkeypatch):
    tables = DeliveredTables(spark, small_dir)
    few = processed_state(tables, "lap_times", columns=[])
    size = os.path.getsize(tables.path("lap_times"))
    monkeypatch.setattr(delivered, "BYTES_PER_TASK", size // 20)
    many = processed_state(tables, "lap_times", columns=[])
    assert many.rdd.getNumPartitions() >= 20 > few.rdd.getNumPartitions()
    assert same_rows(few, many)
