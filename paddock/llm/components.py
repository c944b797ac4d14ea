"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import settled


def connected_groups(links: DataFrame) -> DataFrame:
    """Rows ``node, root`` for every linked node but the roots; ``root`` is the smallest node connected to it.

    ``links`` has two columns of nodes.  Every round points each node's larger, then
    its smaller neighbours to the smallest node around it.  Paths get shorter by a
    large part each time, and it ends when every node points to its root.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    links, size = settled(links), None
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select(F.col("node").alias("near"), F.least("near", "least").alias("least"))
        larger = links.join(least, links["root"] == least["near"]).select("node", F.col("least").alias("root"))
        larger = larger.distinct()

        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        smaller = settled(smaller.where("node > root").union(least).distinct())

        state = smaller.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == size:
            return smaller
        links, size = smaller, state
