"""Session helpers: a configured SparkSession and a per-run work folder.

Stored tables, staging folders and checkpoints live under the folder that the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Each run takes its own sub-folder, so a run only ever rewrites what
it created itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Season-partitioned tables have about a hundred folders; listing them
    # from the driver is cheaper than a distributed listing job on every read.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "paddock", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or set with ``setCheckpointDir``.

    All executors must reach it, so there is no default: a folder on one
    machine would lose what the other machines write.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return f"{root}/paddock-{label}-{uuid.uuid4().hex[:12]}"


def settled(rows: DataFrame) -> DataFrame:
    """Compute the rows once and keep them in the shared checkpoint folder, for steps that build on each other."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be checked with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def hadoop_path(spark: SparkSession, path: str):
    """A path's file system and the path itself, as Hadoop objects, so any file system works."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds at least one file that Spark would read (no name on the way starts with _ or .)."""
    fs, folder = hadoop_path(spark, path)
    if not fs.exists(folder):
        return False
    status = fs.getFileStatus(folder)
    if status.isFile():
        return not _hidden(folder.getName())
    inside = [s for s in fs.listStatus(folder) if not _hidden(s.getPath().getName())]
    return any(s.isFile() for s in inside) or any(has_data_files(spark, s.getPath().toString()) for s in inside)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in a folder; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging data once it is no longer needed)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


__all__ = [
    "build_session",
    "checkpoint_root",
    "new_run_folder",
    "hadoop_path",
    "path_exists",
    "has_data_files",
    "delete_own_folder",
    "file_names",
    "make_marker",
    "settled",
    "local_path",
]
