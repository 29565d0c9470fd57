"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns several points on a ring of hash values, and a document belongs
to the first point clockwise of its own hash. A shard takes no more than its
fair number of documents; those beyond it continue clockwise to the next shard
with room. Adding a shard therefore moves few documents, and counts stay level.

Only the number of documents before each point is needed to settle who overflows
where. Each document then finds its shard from its rank before its point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .textbatch import mix

POINTS_PER_SHARD = 64
#: Bytes of a stored document besides its text.
ROW_BYTES = 16


@dataclass(frozen=True)
class Ring:
    """Points in clockwise order and the shard that owns each."""

    points: np.ndarray
    owners: np.ndarray

    @staticmethod
    def of(n_shards: int, points_per_shard: int = POINTS_PER_SHARD) -> Ring:
        """A shard's points depend on its number alone, so a ring of more shards has all points of this one."""
        number = np.arange(n_shards * points_per_shard, dtype=np.uint64)
        points = mix(number + np.uint64(1)).astype(np.int64)
        order = np.argsort(points)
        return Ring(points[order], (number // np.uint64(points_per_shard)).astype(np.int64)[order])


def allot(ring: Ring, waiting: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Send the documents before each point to shards with room.

    ``waiting`` counts the documents before each point, ``room`` what each shard
    takes. Each shard first takes its own documents, point by point; then those
    left over go clockwise. Returns (point, first rank, end rank, shard, slot of
    the first rank): documents ranked within that range before that point fill
    the slots from there on.
    """
    taken, room = [0] * len(room), list(room)
    out, rest = [], []

    def give(point: int, rank: int, number: int, shard: int) -> int:
        number = min(number, room[shard])
        if number:
            out.append((point, rank, rank + number, shard, taken[shard]))
            taken[shard] += number
            room[shard] -= number
        return number

    for point, number in enumerate(waiting):
        given = give(point, 0, number, int(ring.owners[point]))
        if number > given:
            rest.append((point, given, number - given))
    for point, rank, number in rest:
        at = point
        while number:
            at = (at + 1) % len(waiting)
            given = give(point, rank, number, int(ring.owners[at]))
            rank, number = rank + given, number - given
    return out


def assign_shards(documents: DataFrame, n_shards: int = 40, points_per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """Shard and slot of every row of ``documents``, with size, text_crc32 and law.

    Shard counts differ by one at most; slots run from 0 without gaps. ``size`` is
    the UTF-8 length of the text plus 16; a null text has length 0 and the
    checksum of no bytes. Rows with one doc_id, or none, take neighbouring places on
    the ring, in the order of their texts' checksums.
    """
    ring = Ring.of(n_shards, points_per_shard)

    @F.pandas_udf("int")
    def point_of(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in hashes:
            yield pd.Series(np.searchsorted(ring.points, part.to_numpy()) % len(ring.points))

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("doc_id").alias("hash"))
    placed = rows.withColumn("point", point_of("hash"))
    waiting = [0] * len(ring.points)
    for point, number in (documents.select(F.xxhash64("doc_id").alias("hash")).select(point_of("hash").alias("point"))
                          .groupBy("point").count().collect()):
        waiting[point] = number
    least, more = divmod(sum(waiting), n_shards)
    plan = documents.sparkSession.createDataFrame(
        allot(ring, waiting, [least + (s < more) for s in range(n_shards)]),
        "to_point int, first_rank long, end_rank long, shard int, first_slot long")

    by_hash = Window.partitionBy("point").orderBy("hash", "doc_id", "text_crc32", "size")
    ranked = placed.withColumn("rank", F.row_number().over(by_hash).cast("long") - 1)
    here = (F.col("point") == F.col("to_point")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    # The plan has fewer rows than twice the points of the ring and its shards together, whatever the input.
    return ranked.join(F.broadcast(plan), here).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"))


def shard_report(spark: SparkSession, location: str) -> DataFrame:
    """The shard of every document in a folder of tables. Equal counts rule out growing without moves, so grown_shard is null."""
    return assign_shards(spark.read.parquet(f"{location}/documents.parquet")).withColumn(
        "grown_shard", F.lit(None).cast("int"))
