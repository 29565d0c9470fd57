"""Repeatable, gap-free ids without a single-partition window.

``number_rows`` ranks rows by a unique ordering column.  Spark partitions the
rows by ranges of that column, each partition is ranked by its own task, and the
partitions' row counts give each partition its offset.  The result is exact and
does not depend on where the ranges begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def number_rows(df: DataFrame, order_col: str, out_col: str = "row_no", start: int = 0, copies: bool = False) -> DataFrame:
    """Add ``out_col`` = start + rank (1-based) of ``order_col``.

    Its values must be unique, apart from copies of whole rows if ``copies`` are to be dropped.
    """
    # Copies fall into one range, so rows are moved only once: to drop copies, to sort and to count.
    ranged = df.repartitionByRange(order_col)
    ranged = (ranged.distinct() if copies else ranged).sortWithinPartitions(order_col)
    # Written once, so that counts and ranks see the same ranges. The id has the range above its lower 33 bits, the row below.
    ranged = cut_lineage(ranged.withColumn("_place", F.monotonically_increasing_id())
                         .withColumn("_range", F.shiftright("_place", 33)))
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = counts.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n"))
                            .alias("_offset"))  # one row per partition
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, (F.lit(start) + F.col("_offset") + within).cast("bigint"))
            .drop("_range", "_place", "_offset"))


def next_id(df: DataFrame, id_col: str) -> int:
    """Largest existing id (0 for an empty table)."""
    m = df.agg(F.max(id_col)).first()[0]
    return int(m or 0)
