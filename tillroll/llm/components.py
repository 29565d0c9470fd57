"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: id, component_id.

    ``links`` has two id columns, a and b. Each pass lets every id join the
    neighbour of the lowest random rank, then redraws the links between those
    neighbours; a constant share of the ids goes in each pass, however long the
    chains are. Each pass starts from written tables.
    """
    links = materialise(links.select(F.col(links.columns[0]).alias("a"), F.col(links.columns[1]).alias("b"))
                        .where("a <> b").distinct())
    roots = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    turn = 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("id"))
        joined = materialise(
            links.unionAll(links.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("next"))
            .select(F.col("a").alias("from_id"), F.least(rank("a"), F.col("next")).getField("id").alias("to_id")))
        end = lambda side: joined.select(F.col("from_id").alias(side), F.col("to_id").alias(f"to_{side}"))
        links = materialise(links.join(end("a"), "a").join(end("b"), "b").where("to_a <> to_b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        roots = materialise(roots.join(joined, F.col("root") == F.col("from_id"), "left")
                            .select("id", F.coalesce("to_id", "root").alias("root")))
        turn += 1
    least = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return roots.join(least, "root").select("id", "component_id")
