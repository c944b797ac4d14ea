"""Named tables, readers without a schema, and streamed deliveries, with rows written by hand."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators.storage import insert_select, write_external
from paddock.plans.lakehouse import Lakehouse
from paddock.sources.feeds import RESULTS
from paddock.sources.readers import scan_csv_untyped, scan_json_inferred
from paddock.streaming.deliveries import run_results_stream
from tests import golden as G


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def database(spark, workdir):
    spark.sql(f"CREATE DATABASE tables_test LOCATION '{workdir}/db'")
    yield "tables_test"
    spark.sql("DROP DATABASE tables_test CASCADE")


def test_external_table_outlives_its_name(spark, database, workdir):
    location = os.path.join(workdir, "external")
    write_external(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id INT, name STRING"), f"{database}.kept", location)
    assert rows(spark.table(f"{database}.kept")) == [(1, "a"), (2, "b")]
    spark.sql(f"DROP TABLE {database}.kept")
    assert rows(spark.read.parquet(location)) == [(1, "a"), (2, "b")]


def test_insert_binds_by_position(spark, database):
    for value in (7, 8):
        query = spark.createDataFrame([(value, 2.5)], "second INT, first FLOAT")
        insert_select(spark, f"{database}.typed", "first BIGINT, second DOUBLE", query)
    assert rows(spark.table(f"{database}.typed")) == [(7, 2.5), (8, 2.5)]


def test_readers_without_a_schema(spark, workdir):
    for name, text in (("a.csv", "1,x\n2,\n"), ("a.json", '{"n": 3, "s": "t"}\n{"n": null, "s": "u"}\n')):
        with open(os.path.join(workdir, name), "w") as f:
            f.write(text)
    csv, json = scan_csv_untyped(spark, f"{workdir}/a.csv"), scan_json_inferred(spark, f"{workdir}/a.json")
    assert csv.columns == ["_c0", "_c1"] and rows(csv) == [("1", "x"), ("2", None)]
    assert json.dtypes == [("n", "bigint"), ("s", "string")] and rows(json) == [(3, "t"), (None, "u")]


def test_stream_upserts_each_delivery_once(spark, workdir):
    lake = Lakehouse(f"{workdir}/lake")

    def deliver(date, batch):
        sent = spark.createDataFrame([G._result_row(r, date) for r in batch], f"{RESULTS.schema}, file_date STRING")
        lines = sent.drop("file_date").select(F.to_json(F.struct("*"))).collect()
        os.makedirs(f"{workdir}/landing/{date}")
        with open(f"{workdir}/landing/{date}/{RESULTS.file}", "w") as f:
            f.write("\n".join(r[0] for r in lines))

    stored = lambda: rows(lake.read(spark, "results").select("result_id", "position", "points", "file_date"))
    deliver(G.D1, G.BATCH_1[:5])
    run_results_stream(spark, f"{workdir}/landing", lake, f"{workdir}/checkpoint")
    first = [(1, 1, 25.0), (2, 2, 18.0), (3, 1, 12.5), (4, 2, 9.0), (5, 3, 7.5)]
    assert stored() == [(*r, G.D1) for r in first]
    deliver(G.D2, G.BATCH_2)
    for _ in range(2):  # the second run is a restart with nothing new
        run_results_stream(spark, f"{workdir}/landing", lake, f"{workdir}/checkpoint")
        second = [(5, 4, 6.0), (9, 1, 25.0), (10, 2, 18.0), (11, 10, 1.0)]
        assert stored() == sorted([*[(*r, G.D1) for r in first[:4]], *[(*r, G.D2) for r in second]], key=str)
