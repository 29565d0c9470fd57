"""Last-writer-wins and first-per-key selection as aggregates.

``max_by``/``min_by`` over a struct keep the winning row per key with a
map-side partial aggregate, so a key holding a large share of the rows is
reduced inside each task before the shuffle; nothing collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """For each key, ``cols`` of the row with the largest ``order`` (a null value can win)."""
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return df.groupBy(*keys).agg(win.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """For each key, ``cols`` of the row with the smallest ``order``."""
    win = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return df.groupBy(*keys).agg(win.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def first_reason(*checks) -> F.Column:
    """The label of the first ``(label, condition)`` that holds, else null."""
    out = F.lit(None).cast("string")
    for label, cond in reversed(checks):
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out
