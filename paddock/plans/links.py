"""Links between drivers: through teammates, and through names that are nearly the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import settled

#: Names up to this length are matched by what is left of them without two characters.
SHORT = 40


def teammate_links(results: DataFrame, start: int = 1) -> DataFrame:
    """How many teammate links lead from one driver to each other driver: ``driver_id, steps``.

    A breadth-first search: each round joins the drivers found last to the crews they raced in,
    and those to their members.  It ends when a round finds nobody new.  Drivers that
    no chain reaches have NULL steps.
    """
    crew = ["race_id", "constructor_id"]
    seats = settled(results.where(F.col("driver_id").isNotNull()).select(*crew, "driver_id").distinct())
    teams = seats.dropna(subset=crew)
    found = latest = settled(seats.where(F.col("driver_id") == start).select("driver_id", F.lit(0).alias("steps")).distinct())
    steps = 0
    while not latest.isEmpty():
        steps += 1
        crews = teams.join(latest, "driver_id", "left_semi").select(*crew).distinct()
        reached = teams.join(crews, crew, "left_semi").select("driver_id").distinct().join(found, "driver_id", "left_anti")
        latest = settled(reached.withColumn("steps", F.lit(steps)))
        found = found.union(latest)
    return seats.select("driver_id").distinct().join(found, "driver_id", "left")


def _without_one(text: Column) -> Column:
    """The text without its 1st, 2nd, ... character; of an empty text, itself."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))


def _near_keys(name: Column) -> Column:
    """Keys of a name; any two names within two edits have one in common.

    Short names: the name without any none, one or two characters.  Nearly the whole name is
    left, so even very common parts make no large group.  Long names have too many of these.
    They are cut into thirds instead: two edits leave one third as it is, at most two places
    from where it was.
    """
    once = F.array_union(F.array(name), _without_one(name))
    short = F.array_distinct(F.flatten(F.transform(once, lambda part: F.array_union(F.array(part), _without_one(part)))))
    length = F.length(name)

    def thirds(of: Column) -> Column:
        """The parts of this name that are a third of a name of length ``of``, give or take two places."""
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda n: F.transform(
            F.sequence(F.lit(-2), F.lit(2)), lambda moved: F.concat_ws(
                "\0", n, of, F.substring(name, F.floor(of * n / 3).cast("int") + 1 + moved, F.floor(of / 3).cast("int"))))))

    long = F.array_distinct(F.flatten(F.transform(F.sequence(length - 2, length + 2), thirds)))
    return F.concat(
        F.when(length <= SHORT + 2, short).otherwise(F.array().cast("array<string>")),
        F.when(length > SHORT, long).otherwise(F.array().cast("array<string>")),
    )


def similar_driver_names(drivers: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of driver ids that ever had names within two edits: ``driver_id_a, driver_id_b, name_a, name_b, distance``.

    ``drivers`` has the processed drivers of every delivery.  Upper and lower case are equal.
    Different names are compared once, however many drivers have them.  A name has about a
    hundred keys, which Spark can't foresee from the size of the table: the names are spread
    over all tasks before they get them, and the joins are kept from broadcasting any side.
    """
    tasks = int(drivers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = drivers.where(F.col("name").isNotNull() & F.col("driver_id").isNotNull())
    held = settled(named.select("driver_id", F.lower("name").alias("name")).distinct())
    keyed = held.select("name").repartition(tasks, "name").distinct().select("name", F.explode(_near_keys(F.col("name"))).alias("key"))
    keyed = settled(keyed.select("name", F.xxhash64("key").alias("key")))
    others = keyed.withColumnRenamed("name", "other").hint("merge")
    pairs = keyed.join(others, "key").where("name < other").select("name", "other").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("name", "other", most)).where("distance >= 0")
    pairs = pairs.union(held.select("name", F.col("name").alias("other"), F.lit(0).alias("distance")).distinct())

    a = held.select(F.col("driver_id").alias("a"), "name")
    b = held.select(F.col("driver_id").alias("b"), F.col("name").alias("other"))
    ids = pairs.join(a.hint("merge"), "name").join(b.hint("merge"), "other").where("a != b").groupBy(
        F.least("a", "b").alias("driver_id_a"), F.greatest("a", "b").alias("driver_id_b")
    ).agg(F.min("distance").alias("distance"))
    latest = named.groupBy("driver_id").agg(F.max_by("name", F.struct("file_date", "name")).alias("name"))
    of = lambda side: latest.select(F.col("driver_id").alias(f"driver_id_{side}"), F.col("name").alias(f"name_{side}"))
    return ids.join(of("a"), "driver_id_a").join(of("b"), "driver_id_b").select(
        "driver_id_a", "driver_id_b", "name_a", "name_b", "distance"
    )
