"""Arriving delivery folders as a Structured Streaming source.

New ``<raw root>/<file_date>/results.json`` files are picked up by the file
stream source; each micro-batch is split by delivery date (taken from the
file path) and each delivery is upserted into the processed results table in
date order.  The stream's checkpoint records which files are done, so a
restart skips finished deliveries and a failed batch is retried whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.ingestion import load_feed
from paddock.plans.lakehouse import Lakehouse
from paddock.plans.state import DEFAULT_SOURCE
from paddock.sources.feeds import RESULTS

DATE_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/[^/]+\.json"


def results_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stream of delivered results rows with their delivery date."""
    rows = spark.readStream.schema(RESULTS.schema).json(f"{raw_root.rstrip('/')}/*/{RESULTS.file}")
    return rows.withColumn(
        "_delivery", F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/", 1)
    )


def upsert_deliveries(spark: SparkSession, lake: Lakehouse, batch: DataFrame, source: str = DEFAULT_SOURCE) -> None:
    """Upsert each delivery of a micro-batch, oldest first (a handful of dates per batch)."""
    dates = sorted(r[0] for r in batch.select("_delivery").distinct().collect())
    for d in dates:
        rows = batch.filter(F.col("_delivery") == d).drop("_delivery")
        load_feed(spark, lake, RESULTS, rows, d, source)


def run_results_stream(spark: SparkSession, raw_root: str, lake: Lakehouse, checkpoint: str,
                       source: str = DEFAULT_SOURCE) -> None:
    """Process every delivery that has arrived and not been processed yet, then stop."""
    query = (
        results_stream(spark, raw_root)
        .writeStream.foreachBatch(lambda batch, _id: upsert_deliveries(spark, lake, batch, source))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
