"""Make this package importable in Python workers of executors that do not have it installed."""

from __future__ import annotations

import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

import paddock


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to all executors, once per application."""
    _ship(spark, spark.sparkContext.applicationId)


@lru_cache(maxsize=1)
def _ship(spark: SparkSession, application: str) -> None:
    root = Path(paddock.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="paddock-source-")) / "paddock-source.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, file.relative_to(root.parent))
    spark.sparkContext.addPyFile(str(archive))
