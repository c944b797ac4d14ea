"""Stored processed and presentation tables under one root folder.

Tables are Parquet folders.  Processed facts are partitioned by a range
bucket of ``race_id`` (``race_bucket``), so an upsert rewrites only the
buckets a delivery touches without creating one folder per race.  Race
results and scores are partitioned by season and then race bucket: seasons
grow with the data, so a delivery rewrites only its (season, bucket)
partitions, while standings still prune whole seasons.  Standings are
partitioned by season.  The helper partition column
is dropped when a table is read.  Each table can also be registered in the
catalog under the ``processed`` and ``presentation`` databases.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.presentation import CALCULATED_COLUMNS, RACE_RESULTS_COLUMNS
from paddock.plans.shaping import PROCESSED_COLUMNS
from paddock.session import has_data_files, path_exists

# Races per partition.  A race has a few dozen rows of most facts, but about a thousand
# laps.  A delivery rewrites whole partitions.  Results of all years are corrected, but
# laps, pit stops and qualifying come for the latest races alone, so their partitions are
# kept narrow: wide ones would be written anew by every delivery.
RACE_BUCKET_WIDTH = 50_000
RACE_BUCKET_WIDTHS = {"lap_times": 250, "pit_stops": 5_000, "qualifying": 5_000}

PROCESSED_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
                    "qualifying")
PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")

PRESENTATION_COLUMNS = {
    "race_results": RACE_RESULTS_COLUMNS,
    "driver_standings": ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"],
    "constructor_standings": ["race_year", "team", "total_points", "wins", "rank"],
    "calculated_race_results": CALCULATED_COLUMNS,
}
PARTITION_COLUMN = {
    "results": "race_bucket",
    "pit_stops": "race_bucket",
    "lap_times": "race_bucket",
    "qualifying": "race_bucket",
    "race_results": ("race_year", "race_bucket"),
    "driver_standings": "race_year",
    "constructor_standings": "race_year",
    "calculated_race_results": ("race_year", "race_bucket"),
}


# Declared schemas of the stored tables, in column order.
SCHEMAS = {
    "circuits": "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, race_country STRING, "
                "latitude DOUBLE, longitude DOUBLE, altitude INT, source STRING, file_date STRING, "
                "ingestion_date TIMESTAMP",
    "races": "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, ingestion_date TIMESTAMP, "
             "race_timestamp TIMESTAMP, source STRING, file_date STRING",
    "constructors": "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
                    "ingestion_date TIMESTAMP, source STRING, file_date STRING",
    "drivers": "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
               "nationality STRING, ingestion_date TIMESTAMP, source STRING, file_date STRING",
    "results": "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT, "
               "position INT, position_text STRING, position_order INT, points FLOAT, laps INT, time STRING, "
               "milliseconds INT, fastest_lap INT, rank INT, fastest_lap_time STRING, fastest_lap_speed FLOAT, "
               "ingestion_date TIMESTAMP, source STRING, file_date STRING",
    "pit_stops": "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
                 "milliseconds INT, ingestion_date TIMESTAMP, source STRING, file_date STRING",
    "lap_times": "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, "
                 "ingestion_date TIMESTAMP, source STRING, file_date STRING",
    "qualifying": "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
                  "position INT, q1 STRING, q2 STRING, q3 STRING, ingestion_date TIMESTAMP, source STRING, "
                  "file_date STRING",
    "race_results": "race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
                    "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, grid INT, "
                    "fastest_lap INT, race_time STRING, points FLOAT, position INT, race_id BIGINT, "
                    "file_date STRING, created_date TIMESTAMP",
    "driver_standings": "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, "
                        "wins BIGINT, rank INT",
    "constructor_standings": "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT",
    "calculated_race_results": "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, "
                               "race_id BIGINT, position INT, points INT, calculated_points INT, "
                               "created_date DATE, updated_date DATE",
}


def partition_columns(table: str) -> list[str]:
    part = PARTITION_COLUMN.get(table)
    if part is None:
        return []
    return [part] if isinstance(part, str) else list(part)


def race_bucket(width: int):
    return F.floor(F.col("race_id") / F.lit(width)).cast("bigint")


@dataclass
class Lakehouse:
    """Where the processed and presentation tables of one deployment live."""

    root: str
    processed_db: str = "f1_processed"
    presentation_db: str = "f1_presentation"
    bucket_width: int | None = None

    def path(self, table: str) -> str:
        layer = "processed" if table in PROCESSED_TABLES else "presentation"
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def columns(self, table: str) -> list[str]:
        if table in PROCESSED_COLUMNS:
            return PROCESSED_COLUMNS[table]
        return PRESENTATION_COLUMNS[table]

    def exists(self, spark: SparkSession, table: str) -> bool:
        return has_data_files(spark, self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A stored table in its declared schema and column order, helper columns dropped.

        A table that holds no data yet (for example after an empty delivery)
        reads as an empty DataFrame of the declared schema.
        """
        if not self.exists(spark, table):
            return spark.createDataFrame([], SCHEMAS[table])
        schema = SCHEMAS[table]
        if "race_bucket" in partition_columns(table):
            schema += ", race_bucket BIGINT"
        return spark.read.schema(schema).parquet(self.path(table)).select(*self.columns(table))

    def stored_schema(self, table: str) -> str:
        """The stored layout's schema: declared columns plus partition helper columns."""
        schema = SCHEMAS[table]
        if "race_bucket" in partition_columns(table):
            schema += ", race_bucket BIGINT"
        return schema

    def read_stored(self, spark: SparkSession, table: str) -> DataFrame:
        """A stored table with its partition columns, as written."""
        return spark.read.schema(self.stored_schema(table)).parquet(self.path(table))

    def with_partition(self, table: str, df: DataFrame) -> DataFrame:
        """Add the helper partition column a stored table needs (``race_bucket``)."""
        if "race_bucket" in partition_columns(table):
            return df.withColumn(
                "race_bucket", race_bucket(self.bucket_width or RACE_BUCKET_WIDTHS.get(table, RACE_BUCKET_WIDTH)))
        return df

    def _database_folder(self, db: str) -> str:
        """A database's own folder, apart from the tables, so that dropping it can't reach their files."""
        return f"{self.root.rstrip('/')}/_catalog/{db}"

    def _owns(self, spark: SparkSession, db: str) -> bool:
        return spark.catalog.getDatabase(db).locationUri.rstrip("/").endswith(self._database_folder(db).split(":", 1)[-1])

    def table_name(self, table: str) -> str:
        """The name under which SQL finds a table."""
        return f"{self.processed_db if table in PROCESSED_TABLES else self.presentation_db}.{table}"

    def register(self, spark: SparkSession) -> None:
        """Declare all tables in the catalog, or bring their entries up to date.

        Call it after each load: SQL then sees new partitions and changed files.  A table
        without rows has a name too.
        """
        for db in (self.processed_db, self.presentation_db):
            if not spark.catalog.databaseExists(db):
                spark.sql(f"CREATE DATABASE {db} LOCATION '{self._database_folder(db)}'")
            elif not self._owns(spark, db):
                raise ValueError(f"database {db} belongs to other tables; give this lakehouse other database names")
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda table: self._declare(spark, table), PROCESSED_TABLES + PRESENTATION_TABLES))

    def _declare(self, spark: SparkSession, table: str) -> None:
        name, columns = self.table_name(table), ", ".join(partition_columns(table))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.stored_schema(table)}) USING parquet "
            f"{f'PARTITIONED BY ({columns})' if columns else ''} LOCATION '{self.path(table)}'"
        )
        if columns and path_exists(spark, self.path(table)):
            spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)

    def drop_databases(self, spark: SparkSession) -> None:
        """Drop this lakehouse's databases from the catalog; the tables' files stay."""
        for db in (self.processed_db, self.presentation_db):
            if spark.catalog.databaseExists(db) and self._owns(spark, db):
                spark.sql(f"DROP DATABASE {db} CASCADE")
