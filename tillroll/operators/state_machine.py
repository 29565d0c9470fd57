"""Ordered application of state-changing requests without collecting a key's history.

A request moves a key (an order) from state ``s`` to ``to`` only when the
move is allowed; a rejected request leaves the state alone.  Because the
allowed moves form an acyclic graph, a key accepts at most ``depth`` moves
(the longest path).  Each round finds, per key, the first request after the
last accepted one whose move is allowed from the current state — a join and
a ``min`` aggregate with a map-side partial step — so a key with millions of
requests is handled like any other.  ``depth`` rounds replay the whole fold
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _longest_path(moves: dict[str, tuple[str, ...]]) -> int:
    memo: dict[str, int] = {}

    def depth(s: str) -> int:
        if s not in memo:
            memo[s] = 0
            memo[s] = max([1 + depth(n) for n in moves.get(s, ())], default=0)
        return memo[s]

    return max([depth(s) for s in moves], default=0)


def apply_moves(start: DataFrame, requests: DataFrame, moves: dict[str, tuple[str, ...]],
                key: str = "key", seq: str = "seq", target: str = "to") -> DataFrame:
    """Accepted moves per key, in order.

    ``start``: one row per key with ``state`` (the stored state).
    ``requests``: ``key, seq, to`` for requests that passed every other check.
    Returns ``key, seq, from_state, to_state`` for accepted requests only.
    """
    allowed = F.create_map(*[x for s, tos in moves.items() for x in (F.lit(s), F.array(*[F.lit(x) for x in tos]))])
    state = start.select(F.col(key), F.col("state"), F.lit(None).cast("bigint").alias("pos"))
    accepted = None
    reqs = requests.select(F.col(key), F.col(seq).alias("_seq"), F.col(target).alias("_to"))
    for _ in range(_longest_path(moves)):
        cand = (reqs.join(state, key)
                .filter((F.col("pos").isNull() | (F.col("_seq") > F.col("pos")))
                        & F.coalesce(F.array_contains(F.coalesce(allowed[F.col("state")],
                                                                 F.array().cast("array<string>")),
                                                      F.col("_to")), F.lit(False))))
        step = (cand.groupBy(key).agg(F.min_by(F.struct("_seq", "_to", "state"), "_seq").alias("m"))
                .select(key, F.col("m._seq").alias(seq), F.col("m.state").alias("from_state"),
                        F.col("m._to").alias("to_state")))
        step = cut_lineage(step)
        accepted = step if accepted is None else accepted.unionByName(step)
        state = step.select(key, F.col("to_state").alias("state"), F.col(seq).alias("pos"))
    if accepted is None:
        return requests.select(key, seq).limit(0).withColumn("from_state", F.lit(None).cast("string")) \
            .withColumn("to_state", F.lit(None).cast("string"))
    return accepted
