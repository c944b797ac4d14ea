"""Raw delivery folders: ``<raw root>/<file_date>/<feed file>``, as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.feeds import feed
from paddock.sources.readers import scan_batch


class RawDeliveries:
    """Dated delivery folders of CSV and JSON feed files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch(self, name: str, file_date: str) -> DataFrame:
        """One delivery of a feed, read with its declared schema and format."""
        return scan_batch(self.spark, self.root, file_date, feed(name))

    def delivery_dates(self) -> list[str]:
        """Names of the dated delivery folders, in order (one entry per delivery)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        return sorted(n for n in names if not n.startswith(("_", ".")))
