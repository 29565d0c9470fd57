"""Running sums per key that stay parallel when one key holds a large share of rows.

A plain ``sum().over(Window.partitionBy(key).orderBy(seq))`` sends every row
of a key to one task.  Here rows are also split into ranges of ``seq``: each
(key, range) is summed by its own window task, the per-range totals — one row
per (key, range) — get their own prefix, and the two are added.  The result is
exactly the plain running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ_RANGE = 1 << 16


def running_sums(df: DataFrame, key: str, seq: str, values: dict[str, Column],
                 range_width: int = SEQ_RANGE) -> DataFrame:
    """Add, per output name, the sum of its value over rows of the same key with a smaller ``seq``.

    ``seq`` must be unique within a key.  Sums are exclusive (the row itself is
    not included).
    """
    names = list(values)
    base = df.withColumn("_rng", F.floor(F.col(seq) / F.lit(range_width)))
    for n, v in values.items():
        base = base.withColumn(f"_v_{n}", v)
    local = Window.partitionBy(key, "_rng").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    for n in names:
        base = base.withColumn(f"_l_{n}", F.coalesce(F.sum(f"_v_{n}").over(local), F.lit(0)))
    totals = base.groupBy(key, "_rng").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(key).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_rng", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
                                           for n in names])
    out = base.join(offsets, [key, "_rng"])
    for n in names:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.col(f"_l_{n}"))
    drop = ["_rng"] + [f"_{p}_{n}" for n in names for p in ("v", "l", "o")]
    return out.drop(*drop)


def next_values(df: DataFrame, key: str, seq: str, cols: list[str], prefix: str = "next_",
                range_width: int = SEQ_RANGE) -> DataFrame:
    """Add ``next_<col>``: the values of the row with the next larger ``seq`` in the same key.

    Same split as ``running_sums``: ``lead`` within each (key, range) of ``seq``,
    and for the last row of a range the first row of the key's next non-empty
    range, found from one summary row per (key, range).
    """
    base = df.withColumn("_rng", F.floor(F.col(seq) / F.lit(range_width)))
    local = Window.partitionBy(key, "_rng").orderBy(seq)
    for c in cols + [seq]:
        base = base.withColumn(f"_n_{c}", F.lead(c).over(local))
    firsts = (base.groupBy(key, "_rng")
              .agg(F.min_by(F.struct(*[F.col(c).alias(c) for c in cols + [seq]]), F.col(seq)).alias("_f")))
    following = Window.partitionBy(key).orderBy("_rng")
    nxt = firsts.select(key, "_rng", F.lead("_f").over(following).alias("_g"))
    out = base.join(nxt, [key, "_rng"], "left")
    last_in_range = F.col(f"_n_{seq}").isNull()
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(last_in_range, F.col(f"_g.{c}")).otherwise(F.col(f"_n_{c}")))
    return out.drop("_rng", "_g", *[f"_n_{c}" for c in cols + [seq]])


def latest_before(df: DataFrame, key: str, seq: str, value: str, out: str, range_width: int = SEQ_RANGE) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same key with a smaller ``seq``, split as above."""
    base = df.withColumn("_rng", F.floor(F.col(seq) / F.lit(range_width)))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("_near", F.last(value, ignorenulls=True).over(earlier(key, "_rng").orderBy(seq)))
    lasts = base.where(F.col(value).isNotNull()).groupBy(key, "_rng").agg(F.max_by(value, seq).alias("_last"))
    carried = (base.select(key, "_rng").distinct().join(lasts, [key, "_rng"], "left")
               .select(key, "_rng", F.last("_last", ignorenulls=True).over(earlier(key).orderBy("_rng")).alias("_far")))
    return base.join(carried, [key, "_rng"], "left").withColumn(out, F.coalesce("_near", "_far")).drop("_rng", "_near", "_far")
