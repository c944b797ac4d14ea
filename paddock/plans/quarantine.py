"""Set bad rows of a delivery aside before they are loaded, each with its reason.

Every row of a feed goes to one of four outcomes.  They are written as
partitions of one folder, so that a load reads the accepted rows alone and whoever
repairs the others finds all their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.delivered import DeliveredTables
from paddock.sources.feeds import FACTS

#: In the order in which they are tried; the first that fits counts.
OUTCOMES = ("repeated", "null_key", "unknown_id", "accepted")
#: Columns that a row can't be stored without, and the dimension that must know each id.
KEYS = {
    "results": ["raceId"], "qualifying": ["raceId"],
    "pit_stops": ["raceId", "driverId", "stop"], "lap_times": ["raceId", "driverId", "lap"],
}
DIMENSIONS = {"raceId": "races", "driverId": "drivers", "constructorId": "constructors"}


def judged_rows(rows: DataFrame, keys: list[str], known: dict[str, DataFrame]) -> DataFrame:
    """The rows with their ``outcome``.

    ``known`` has, per id column, a table with that column and ``file_date``: the ids that
    each delivery's dimension holds.  Further copies of a row are ``repeated``; the first is
    judged by its values.  Rows meet only the ids that are missing there.  These are few and
    sent to all tasks, so that neither the rows nor a whole dimension have to move for it.
    """
    columns = rows.columns
    judged = rows.groupBy(*columns).agg(F.count("*").alias("copies"))
    unknown = F.col("file_date").isNull() if known else F.lit(False)
    for column, ids in known.items():
        pair = ["file_date", column]
        missing = rows.select(*pair).distinct().join(ids.select(*pair).hint("merge"), pair, "left_anti")
        judged = judged.join(F.broadcast(missing.withColumn(f"lacks_{column}", F.lit(True))), pair, "left")
        unknown = unknown | F.col(column).isNull() | F.col(f"lacks_{column}").isNotNull()
    no_key = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in keys))
    first = F.when(no_key, "null_key").when(unknown, "unknown_id").otherwise("accepted")
    copies = F.array_repeat(F.lit("repeated"), (F.col("copies") - 1).cast("int"))
    return judged.select(*columns, F.explode(F.concat(F.array(first), copies)).alias("outcome"))


def quarantine_bad_rows(spark: SparkSession, tables: DeliveredTables, folder: str) -> DataFrame:
    """Write all fact rows to ``<folder>/<feed>/outcome=...`` and count each outcome per delivery and feed."""
    reports = []
    for spec in FACTS:
        rows = tables.table(spec.name)
        known = {c: tables.table(d).select("file_date", c) for c, d in DIMENSIONS.items() if c in rows.columns}
        judged = judged_rows(rows, KEYS[spec.name], known)
        judged.write.partitionBy("outcome").parquet(f"{folder}/{spec.name}")
        stored = spark.read.schema(judged.schema).parquet(f"{folder}/{spec.name}")
        reports.append(stored.groupBy("file_date").agg(
            F.count("*").alias("delivered"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
        ).select("file_date", F.lit(spec.name).alias("feed"), "delivered", *OUTCOMES))
    return reduce(DataFrame.unionByName, reports)
