"""Writing tables: overwrites, partition-scoped rewrites and keyed upserts.

Stored tables are Parquet folders addressed by path; a catalog entry can be
laid over them for SQL access.  Plain Parquet has no transaction log, so a
keyed upsert works partition by partition: the partitions that incoming rows
touch are read, changed as DataFrames, written beside the old ones and then put
in their place, all of them or none (``paddock.operators.replacement``).
This assumes one writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.changes import require_keys
from paddock.operators.replacement import replace_partitions, undo_stopped_loads
from paddock.session import delete_own_folder, has_data_files

# Stands for NULL among partition values written as text.
_NULL = "\u0000"

# Keys of incoming rows that are sent to all tasks at most; it takes some ten megabytes.
SENT_KEYS = 1_000_000


class TableExistsError(RuntimeError):
    """Raised by ``write_path(mode="error")`` when the folder already holds data."""


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace a table folder whole."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str | Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False, small: bool = False, spread: bool = True) -> None:
    """Write a table partitioned by one or more columns (a folder per value).

    Rows of a partition are brought together, so it gets few files; adaptive
    execution splits a large partition over several tasks.  With ``dynamic``
    only the partitions present in ``df`` are replaced.  ``small`` is for very
    many partitions of a few rows each: creating their files takes longer than
    writing the rows, so they are dealt out to all tasks, and each task puts its
    own files in place instead of leaving them all to the end of the write.
    Without ``spread`` rows are written by the tasks that hold them.
    """
    cols = _columns(column)
    if small:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(tasks, *cols).write.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    else:
        writer = (df.hint("rebalance", *[F.col(c) for c in cols]) if spread else df).write
    writer = writer.mode(mode).partitionBy(*cols)
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def write_path(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write files with no catalog entry: ``overwrite`` replaces, ``error`` refuses existing data."""
    if mode == "error" and has_data_files(df.sparkSession, path):
        raise TableExistsError(f"{path} already holds data")
    df.write.mode(mode).parquet(path)


def _staging_folder(path: str) -> str:
    return f"{path.rstrip('/')}.__staging_{uuid.uuid4().hex[:10]}"


def _columns(partition_col: str | Sequence[str]) -> list[str]:
    return [partition_col] if isinstance(partition_col, str) else list(partition_col)


def _as_text(values: Sequence) -> str:
    return "/".join(_NULL if v is None else str(v) for v in values)


def in_partitions(cols: Sequence[str], values: Sequence[tuple]):
    """A predicate for rows of the listed partitions.

    It reads partition columns alone, so Spark applies it to the list of
    partitions and opens only the files of those that match.
    """
    name = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit(_NULL)) for c in cols])
    return name.isin([_as_text(v) for v in values])


def _partition_folder(cols: Sequence[str], values: Sequence) -> str:
    folder = ["__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values]
    return "/".join(f"{c}={v}" for c, v in zip(cols, folder))


def _read_for_change(spark: SparkSession, path: str) -> DataFrame:
    """A stored table about to be changed, without the traces of a load that died."""
    undo_stopped_loads(spark, path)
    return spark.read.parquet(path)


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str | Sequence[str],
    incoming: DataFrame,
    change,
    touched: Sequence[tuple] | None = None,
    schema: str | None = None,
    placing: Callable[[str], None] | None = None,
    spread: bool = True,
) -> None:
    """Apply ``change(touched_target, incoming) -> new rows`` to the touched partitions.

    ``touched`` lists partition values, by default those of ``incoming``.
    ``change`` returns the full new contents of those partitions, which
    replace them; a partition left without rows is dropped.  Other partitions
    keep their files.  ``schema`` (DDL, partition columns included) is the
    stored table's schema; giving it saves inferring it on every read.
    A stop at any point leaves the table as it was; ``placing`` follows the
    load partition by partition (see ``replace_partitions``).  Without ``spread``
    the new contents are written by the tasks that hold them, which suits changes
    that leave stored rows where they are read.
    """
    cols = _columns(partition_col)
    undo_stopped_loads(spark, path)
    if not has_data_files(spark, path):
        first = change(None, incoming)
        replace_partitions(spark, path, [], len(cols), lambda folder: write_partitioned(first, folder, cols), placing)
        return
    current = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    if touched is None:
        touched = [tuple(r) for r in incoming.select(*cols).distinct().collect()]
    if not touched:
        return
    new_rows = change(current.filter(in_partitions(cols, touched)), incoming).select(*current.columns)
    replace_partitions(spark, path, [_partition_folder(cols, v) for v in touched], len(cols),
                       lambda folder: write_partitioned(new_rows, folder, cols, spread=spread), placing)


def merge_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str | Sequence[str],
    source: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame] = lambda held, incoming: incoming,
    touched: Sequence[tuple] | None = None,
    schema: str | None = None,
    placing: Callable[[str], None] | None = None,
) -> None:
    """Keyed merge of rows into the touched partitions of a stored table.

    ``merge(held, incoming)`` gives the rows that take the place of ``held``, the
    stored rows with an incoming key (None if there is no table yet); by default the
    incoming ones.  ``source`` is used several times and should come from files.

    A delivery changes few rows of a large table.  Its keys are therefore sent to all
    tasks, and the other rows are written where they are read; only if there are more
    than ``SENT_KEYS`` are all rows moved, by key and then by partition.
    """
    few = source.count() <= SENT_KEYS
    names = F.broadcast(source.select(*keys)) if few else source.select(*keys)

    def change(target, incoming):
        if target is None:
            return merge(None, incoming)
        new = merge(target.join(names, list(keys), "left_semi"), incoming).select(*target.columns)
        if few:
            new = new.hint("rebalance", *[F.col(c) for c in _columns(partition_col)])
        return target.join(names, list(keys), "left_anti").select(*target.columns).unionByName(new)

    rewrite_partitions(spark, path, partition_col, source, change, touched=touched, schema=schema, placing=placing,
                       spread=not few)


def upsert_table(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str | Sequence[str],
    key_may_move: bool = False,
    validate: bool = True,
    schema: str | None = None,
    placing: Callable[[str], None] | None = None,
) -> None:
    """Keyed upsert into a stored table, rewriting only the touched partitions.

    The first load creates the table.  NULL or repeated source keys are
    rejected.  When a key's partition value can change between loads
    (``key_may_move``), the partitions that already hold incoming keys are
    rewritten too, so a moved key never stays behind in its old partition.
    ``validate=False`` skips the key check for sources that are unique by
    construction (cleaned deliveries), saving a pass over the data.
    """
    if validate:
        require_keys(source, keys, name=path)
    touched = None
    cols = _columns(partition_col)
    undo_stopped_loads(spark, path)
    if not has_data_files(spark, path):
        rewrite_partitions(spark, path, cols, source, lambda _, incoming: incoming, schema=schema, placing=placing)
        return
    staging = _staging_folder(path)
    try:
        source.write.parquet(staging)
        source = spark.read.schema(source.schema).parquet(staging)
        if key_may_move:
            stored = spark.read.parquet(path).select(*keys, *cols)
            holding = stored.join(source.select(*keys), list(keys), "left_semi").select(*cols)
            touched = [tuple(r) for r in source.select(*cols).union(holding).distinct().collect()]
        merge_partitions(spark, path, cols, source, keys, touched=touched, schema=schema, placing=placing)
    finally:
        delete_own_folder(spark, staging)


def reload_partitions(spark: SparkSession, source: DataFrame, path: str, partition_col: str) -> None:
    """Replace whole partitions: drop each partition the source holds, then append its rows.

    Nothing stored is read, and partitions may be many and small (see ``write_partitioned``).
    """
    undo_stopped_loads(spark, path)
    replace_partitions(spark, path, [], 1, lambda folder: write_partitioned(source, folder, partition_col, small=True))


def delete_in_place(spark: SparkSession, path: str, predicate, partition_col: str) -> None:
    """DELETE on a stored table: rewrite the partitions holding matching rows, drop emptied ones."""
    current = _read_for_change(spark, path)
    hit = current.filter(F.coalesce(predicate, F.lit(False))).select(*_columns(partition_col)).distinct()
    rewrite_partitions(
        spark,
        path,
        partition_col,
        hit,
        lambda target, _: target.filter(~F.coalesce(predicate, F.lit(False))),
    )


def update_in_place(spark: SparkSession, path: str, predicate, assignments, partition_col: str) -> None:
    """UPDATE on a stored table: rewrite only the partitions holding matching rows."""
    from paddock.operators.changes import update_where

    current = _read_for_change(spark, path)
    hit = current.filter(F.coalesce(predicate, F.lit(False))).select(*_columns(partition_col)).distinct()
    rewrite_partitions(
        spark,
        path,
        partition_col,
        hit,
        lambda target, _: update_where(target, predicate, assignments),
    )


def insert_select(spark: SparkSession, table: str, schema: str, query: DataFrame, location: str | None = None) -> None:
    """Create an empty typed table if absent, then append the query's rows by position."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet{loc}")
    query.write.insertInto(table)


def create_table_as(spark: SparkSession, table: str, query: DataFrame, location: str | None = None) -> None:
    """Create and fill a table from a query in one statement (CTAS)."""
    view = f"_ctas_{uuid.uuid4().hex[:10]}"
    query.createOrReplaceTempView(view)
    loc = f" LOCATION '{location}'" if location else ""
    try:
        spark.sql(f"CREATE TABLE {table} USING parquet{loc} AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def write_external(spark: SparkSession, df: DataFrame, table: str, location: str) -> None:
    """A named table at a chosen location; dropping the table keeps its files."""
    df.write.mode("overwrite").option("path", location).format("parquet").saveAsTable(table)


def rewrite_table(spark: SparkSession, path: str, transform) -> None:
    """Rewrite a whole unpartitioned table through a transform (read, stage, replace)."""
    staging = _staging_folder(path)
    transform(spark.read.parquet(path)).write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    delete_own_folder(spark, staging)
