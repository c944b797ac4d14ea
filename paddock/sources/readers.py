"""Readers for delivered files.

Every reader takes an explicit path: a single delivery is read from
``<raw root>/<file_date>/<feed file>``, so a load never lists other
deliveries.  Multi-line JSON documents cannot be split by Spark, so such a
feed scales by the number of files in its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.feeds import FeedSpec


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV with no schema and no header: every field is text, named _c0, _c1, ..."""
    return spark.read.csv(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from the data (integers come out as BIGINT)."""
    return spark.read.json(path)


def scan_feed(spark: SparkSession, spec: FeedSpec, path: str) -> DataFrame:
    """Read a delivered feed file (or folder) with its declared schema and options."""
    reader = spark.read.schema(spec.schema)
    for key, value in spec.options.items():
        reader = reader.option(key, value)
    if spec.fmt == "csv":
        return reader.csv(path)
    if spec.fmt == "json":
        return reader.json(path)
    raise ValueError(f"unknown feed format {spec.fmt!r}")


def batch_path(raw_root: str, file_date: str, spec: FeedSpec) -> str:
    """Where one delivery of a feed lives: ``<raw root>/<file_date>/<file>``."""
    return f"{raw_root.rstrip('/')}/{file_date}/{spec.file}"


def scan_batch(spark: SparkSession, raw_root: str, file_date: str, spec: FeedSpec) -> DataFrame:
    """Read only one dated delivery of a feed."""
    return scan_feed(spark, spec, batch_path(raw_root, file_date, spec))
