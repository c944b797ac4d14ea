"""Intermediate results that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.session import checkpoint_root


def settled(rows: DataFrame) -> DataFrame:
    """Compute the rows once and keep them in the session's shared checkpoint folder.

    Later steps read the files, so a lost executor costs a read and not the work
    before it.  Spark removes the files with the last reference to the result.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
