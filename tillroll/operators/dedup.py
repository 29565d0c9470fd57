"""Distinct rows of logs that deliver some rows more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of a log whose repeated keys repeat the whole row.

    Because copies are identical, ``distinct`` over the (already projected)
    columns is exact; it plans as a hash aggregate on the row with a map-side
    partial step, so copies inside one input split vanish before the shuffle.
    Project to the needed columns first: the shuffle then carries only those.
    """
    return df.distinct()


def top_distinct(df: DataFrame, key: str, order: list, k: int | None) -> DataFrame:
    """The first ``k`` distinct-``key`` rows in ``order`` without deduplicating the whole log.

    Copies are identical rows, so they sit next to each other in any order that
    ends with ``key``.  The top ``m`` rows are taken with a per-partition top-k
    (no full shuffle); if they hold fewer than ``k`` distinct keys while more
    rows exist, ``m`` doubles.  Only the ``k`` requested rows ever meet in one
    place.  ``k=None`` returns the whole log, distinct and ordered.
    """
    if k is None:
        return distinct_by(df, key).orderBy(*order)
    k = int(k)
    if k <= 0:
        return df.limit(0)
    m = k
    while True:
        cand = df.orderBy(*order).limit(m).cache()
        rows, distinct = cand.agg(F.count("*"), F.count_distinct(key)).first()
        if distinct >= k or rows < m:
            out = distinct_by(cand, key).orderBy(*order).limit(k)
            return out
        cand.unpersist()
        m *= 2
