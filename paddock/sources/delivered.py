"""Delivered feed tables: every delivery of a feed in one Parquet table.

Landing zones often keep each feed as one table with a ``file_date`` column
naming the delivery a row came in.  This module reads such tables with the
feed's declared columns, lists the deliveries, and cuts out one delivery, so
the same shaping code serves a single delivery or all of them at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import hadoop_path
from paddock.sources.feeds import FEEDS, FeedSpec, feed


def _declared_columns(spec: FeedSpec) -> list[str]:
    from pyspark.sql.types import _parse_datatype_string

    return [f.name for f in _parse_datatype_string(spec.schema).fields]


# Stored bytes of a feed that one task takes when its rows are dealt out anew.  Feeds are
# stored in a few bytes a row, but sorting a row takes some hundred.
BYTES_PER_TASK = 4_000_000

# Delivery dates already listed, per (folder, modification stamp).
_DATES: dict[tuple[str, tuple[int, ...]], list[str]] = {}


class DeliveredTables:
    """The delivered feed tables of one folder: ``<folder>/<feed>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """All deliveries of a feed: the declared columns plus ``file_date``.

        The declared schema is given to the reader, so no job is spent
        inferring it from file footers.
        """
        spec = feed(name)
        df = self.spark.read.schema(f"{spec.schema}, file_date STRING").parquet(self.path(name))
        return df.select(*_declared_columns(spec), "file_date")

    def batch(self, name: str, file_date: str) -> DataFrame:
        """One delivery of a feed, with the declared columns only (as if read from its file)."""
        spec = feed(name)
        return self.table(name).filter(F.col("file_date") == F.lit(file_date)).select(*_declared_columns(spec))

    def dealt_out(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Rows of a whole feed, those of a key together, over more tasks the larger the feed is.

        Spark sizes tasks by compressed bytes, of which a few megabytes become gigabytes in
        memory.  Rows of a small feed are left to it.
        """
        fs, path = hadoop_path(self.spark, self.path(name))
        tasks = int(fs.getContentSummary(path).getLength()) // BYTES_PER_TASK
        return rows.repartition(tasks, *keys) if tasks > self.spark.sparkContext.defaultParallelism else rows

    def delivery_dates(self) -> list[str]:
        """The dates on which any feed was delivered, in order; the list has one entry per delivery."""
        key = (self.folder, self._stamp())
        if key not in _DATES:
            feeds = [self.table(spec.name).select("file_date").distinct() for spec in FEEDS]
            rows = reduce(DataFrame.union, feeds).distinct().where("file_date IS NOT NULL").collect()
            _DATES[key] = sorted(r[0] for r in rows)
        return list(_DATES[key])

    def _stamp(self) -> tuple[int, ...]:
        """Modification times of the feeds, so that a rewritten landing zone is listed again."""
        jvm = self.spark.sparkContext._jvm
        paths = [jvm.org.apache.hadoop.fs.Path(self.path(spec.name)) for spec in FEEDS]
        fs = paths[0].getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return tuple(int(fs.getFileStatus(path).getModificationTime()) for path in paths)

    def last_delivery(self) -> str:
        return self.delivery_dates()[-1]


def declared_columns(spec: FeedSpec) -> list[str]:
    return _declared_columns(spec)


__all__ = ["DeliveredTables", "declared_columns", "FEEDS"]
