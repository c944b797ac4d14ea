"""SQL tables declared over the raw feed files of a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.feeds import FEEDS
from paddock.sources.readers import batch_path

RAW_DATABASE = "f1_raw"


def external_table_sql(database: str, spec, path: str) -> str:
    """``CREATE TABLE`` over a feed's files with its declared schema and reader options."""
    options = {"path": path, **spec.options}
    opts = ", ".join(f"{k} '{v}'" for k, v in options.items())
    return f"CREATE TABLE IF NOT EXISTS {database}.{spec.name} ({spec.schema}) USING {spec.fmt} OPTIONS ({opts})"


def register_raw_tables(spark: SparkSession, raw_root: str, file_date: str,
                        database: str = RAW_DATABASE) -> DataFrame:
    """Declare one external table per feed over ``file_date``'s files and count each table's rows.

    Dropping a raw table leaves the files in place, since the tables are external.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for spec in FEEDS:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{spec.name}")
        spark.sql(external_table_sql(database, spec, batch_path(raw_root, file_date, spec)))
        counts.append((spec.name, spark.table(f"{database}.{spec.name}").count()))
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")
