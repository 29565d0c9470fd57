"""Lookup joins that stay safe when a key is hot or null.

``attach_by_key`` left-joins a lookup table (one row per key).  When Spark's
size estimate of the lookup is under the broadcast threshold, the lookup is
broadcast and nothing is shuffled, so a hot key costs nothing extra.  Beyond
the threshold the join shuffles, and rows with a null key — which can never
match but would all hash to one task — are routed around the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and plan statistics; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())


def fits_broadcast(df: DataFrame) -> bool:
    limit = broadcast_limit(df)
    return limit > 0 and estimated_bytes(df) <= limit


def attach_by_key(rows: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Left join ``lookup`` (one row per ``key``) onto ``rows``."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, "left")
    extra = [c for c in lookup.columns if c != key]
    matched = rows.filter(F.col(key).isNotNull()).join(lookup, key, "left")
    nulls = rows.filter(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(lookup.schema[c].dataType).alias(c) for c in extra])
    return matched.unionByName(nulls)
