"""Live timing: every race's board, kept current from a stream of lap deliveries.

Deliveries arrive as Parquet files under ``<landing>/file_date=<date>/``.  For each,
the laps are merged into a stored table with one row per race, driver and lap (the
latest delivery's), and the boards of the races it touches are worked out again from
their stored laps.  Both tables are split by ranges of races, so a delivery reads and
writes only the ranges it touches.  Neither step depends on the order of arrival, and
repeating one changes nothing, so a batch that is retried after a stop counts once.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.quality import latest_by_key
from paddock.operators.storage import in_partitions, rewrite_partitions
from paddock.plans.lakehouse import RACE_BUCKET_WIDTHS, race_bucket
from paddock.session import has_data_files
from paddock.sources.feeds import feed

LAP_KEY = ["race_id", "driver_id", "lap"]
LAPS = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, milliseconds INT, file_date STRING, race_bucket BIGINT"
BOARD = ("race_id BIGINT, driver_id BIGINT, last_lap INT, position INT, best_ms INT, laps_behind INT, "
         "elapsed_ms BIGINT, gap_ms BIGINT")


def timing_board(laps: DataFrame) -> DataFrame:
    """Each driver's latest lap, position on it, best lap, and distance to the race's front.

    ``laps`` has one row per race, driver and lap.  The elapsed time is NULL unless every
    lap from the first on has a time; the gap is to the quickest driver on the same lap.
    """
    drivers = laps.groupBy("race_id", "driver_id").agg(
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("position"),
        F.min("milliseconds").alias("best_ms"),
        F.sum("milliseconds").alias("total_ms"),
        F.count("milliseconds").alias("timed_laps"),
    ).withColumn("elapsed_ms", F.when(F.col("timed_laps") == F.col("last_lap"), F.col("total_ms")))
    race, same_lap = Window.partitionBy("race_id"), Window.partitionBy("race_id", "last_lap")
    return drivers.select(
        "race_id", "driver_id", "last_lap", "position", "best_ms",
        (F.max("last_lap").over(race) - F.col("last_lap")).alias("laps_behind"),
        "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(same_lap)).alias("gap_ms"),
    )


class TimingBoards:
    """Stored laps and boards below one folder."""

    def __init__(self, spark: SparkSession, root: str, races_per_partition: int = RACE_BUCKET_WIDTHS["lap_times"]):
        self.spark, self.width = spark, races_per_partition
        self.laps_path, self.board_path = f"{root.rstrip('/')}/laps", f"{root.rstrip('/')}/board"

    def read(self) -> DataFrame:
        """The board of every race; empty before the first delivery."""
        if not has_data_files(self.spark, self.board_path):
            return self.spark.createDataFrame([], BOARD)
        return self.spark.read.schema(f"{BOARD}, race_bucket BIGINT").parquet(self.board_path).drop("race_bucket")

    def add(self, delivered: DataFrame) -> None:
        """Merge delivered laps (feed columns and ``file_date``) and renew the boards of their races.

        Rows without race, driver or lap, or with a lap below 1, are ignored.
        """
        laps = delivered.select(
            F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "milliseconds",
            F.col("file_date").cast("string").alias("file_date"),
        ).filter("race_id IS NOT NULL AND driver_id IS NOT NULL AND lap >= 1").withColumn("race_bucket", race_bucket(self.width))
        touched = [tuple(r) for r in laps.select("race_bucket").distinct().collect()]
        if not touched:
            return
        rewrite_partitions(
            self.spark, self.laps_path, "race_bucket", laps,
            lambda stored, new: latest_by_key(new if stored is None else stored.unionByName(new), LAP_KEY),
            touched=touched, schema=LAPS,
        )
        # Boards are renewed for whole ranges of races: a stop between the two steps leaves nothing stale for good.
        stored = self.spark.read.schema(LAPS).parquet(self.laps_path).filter(in_partitions(["race_bucket"], touched))
        board = timing_board(stored).withColumn("race_bucket", race_bucket(self.width))
        rewrite_partitions(self.spark, self.board_path, "race_bucket", board, lambda _, new: new, touched=touched,
                           schema=f"{BOARD}, race_bucket BIGINT")


def follow_laps(spark: SparkSession, landing: str, boards: TimingBoards, checkpoint: str) -> None:
    """Take in every lap delivery that has arrived since the last call, then stop.

    Each delivery of a batch is added by itself, from its own files: a filter on the batch
    would read all deliveries for each.  The checkpoint remembers which files are done.
    """
    schema = f"{feed('lap_times').schema}, file_date STRING"
    stream = spark.readStream.schema(schema).parquet(landing).select("file_date", F.col("_metadata.file_path").alias("file"))

    def add_deliveries(batch: DataFrame, _: int) -> None:
        files = defaultdict(list)
        for date, file in batch.distinct().collect():
            files[date].append(unquote(file))
        for date in sorted(files):
            boards.add(spark.read.schema(schema).option("basePath", landing).parquet(*sorted(files[date])))

    query = (stream.writeStream.foreachBatch(add_deliveries).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
