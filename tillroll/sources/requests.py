"""The shop API's raw request log as typed, de-duplicated commands.

Retried requests are delivered twice as identical rows, so every consumer
starts from ``distinct_requests``.  Bodies are parsed once with strict JSON
rules (``functions.json``) into a variant column that later steps read fields
from without re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import strip_ws
from ..operators.dedup import distinct_by
from ..sources.tables import Tables

PUBLIC_KINDS = ("login", "signup", "shop_products")
CART_KINDS = ("cart_add", "cart_change", "cart_remove", "cart_buy_now", "cart_checkout")
ORDER_KINDS = ("place_order", "checkout")


def distinct_requests(t: Tables, kinds: tuple[str, ...] | None = None,
                      cols: list[str] | None = None) -> DataFrame:
    """One row per request_id, optionally of some kinds and columns only.

    The kind filter and the projection are applied before the de-duplication
    shuffle, so it moves only the needed rows and columns.
    """
    rl = t.request_log
    if kinds is not None:
        rl = rl.filter(F.col("kind").isin(*kinds))
    if cols is not None:
        rl = rl.select(*cols)
    return distinct_by(rl, "request_id")


def with_body(df: DataFrame) -> DataFrame:
    """Add ``obj``: the body as a variant when it is a strict JSON object, else null."""
    return df.withColumn("obj", J.parse_object(F.col("body")))


def module_key(c) -> F.Column:
    """Module names as the permission check compares them: white space trimmed, lower-cased."""
    return F.lower(strip_ws(c))


def ingest_request_log(t: Tables) -> DataFrame:
    """One typed row per distinct request with body checks and lateness."""
    r = with_body(distinct_requests(t))
    items = J.json_array(F.col("obj"), "items", "array<variant>")
    n_items = F.when(F.col("kind").isin(*ORDER_KINDS) & F.col("obj").isNotNull(), F.size(items))
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(3600 * 1_000_000)
    return r.select("request_id", "received_at", "ts", "realm", "kind",
                    module_key(F.col("module")).alias("module"), "token", "target_id", "cart_id",
                    (F.col("body").isNull() | F.col("obj").isNotNull()).alias("body_ok"),
                    n_items.cast("int").alias("n_items"),
                    late.alias("late"))


def _not_in(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` whose request_id is not yet in the Parquet table at ``path``, which may not exist."""
    try:
        seen = rows.sparkSession.read.parquet(path).select("request_id")
    except Exception as exc:  # first run: nothing written yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return rows
    return rows.join(seen, "request_id", "left_anti")


def write_ingested(t: Tables, out_dir: str) -> dict[str, int]:
    """Append newly seen requests to ``out_dir/commands`` and bad bodies to ``out_dir/quarantine``.

    Each table is compared with its own contents, so a run that stopped between the two is
    completed by the next one, and no request is added twice.
    """
    typed = ingest_request_log(t)
    bad = distinct_requests(t).join(typed.where("not body_ok").select("request_id"), "request_id", "left_semi")
    added = []
    for rows, name in ((typed, "commands"), (bad, "quarantine")):
        path = f"{out_dir.rstrip('/')}/{name}"
        new = _not_in(rows, path).cache()
        added.append(new.count())
        new.write.mode("append").parquet(path)
        new.unpersist()
    return {"added": added[0], "quarantined": added[1]}
