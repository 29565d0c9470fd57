"""Sales that the shop missed: demand without stock, and carts that never became a paid order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.prefix import latest_before
from ..session import cut_lineage
from ..sources.requests import distinct_requests, with_body
from ..sources.tables import Tables
from .all_requests import apply_all_requests
from .catalog import Outcome

FILLING = ("cart_add", "cart_buy_now")
DAY = 24 * 3600 * 1_000_000
#: Carts and shoppers with very many events are searched month by month.
SEARCH_RANGE = 30 * DAY * 2


def lost_sales(t: Tables, shop: Outcome | None = None) -> DataFrame:
    """Per product, the requests and units turned away because stock had run out, at today's price.

    ``shop`` is the outcome of ``apply_all_requests`` if it is at hand already.
    """
    short = (shop or apply_all_requests(t)).tables["unmet_demand"].where("units > in_stock")
    lost = short.groupBy("product_id").agg(
        F.count("*").alias("requests"), F.sum("units").cast("bigint").alias("units"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    return (lost.join(t.products.select("product_id", "price"), "product_id")
            .select("product_id", "requests", "units", (F.col("units") * F.col("price")).cast("decimal(22,2)").alias("value"),
                    "first_at", "last_at").orderBy("product_id"))


def _next_after(starts: DataFrame, events: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """``starts`` with ``out``, the value of the key's first event at or after ``start``.

    Both have ``key``; ``events`` has at most one row per key and ``ts``. Going back in time, that event is the last
    one before the start, so a busy key can be split among tasks.
    """
    back = lambda at, turn: -(F.unix_micros(at) * 2 + turn)
    marks = (starts.withColumn("_value", F.lit(None).cast(events.schema[value].dataType)).withColumn("_back", back("start", 0))
             .unionByName(events.select(key, F.col(value).alias("_value"), back("ts", 1).alias("_back")), allowMissingColumns=True))
    return latest_before(marks, key, "_back", "_value", out, SEARCH_RANGE).where("start is not null").drop("_value", "_back")


def shop_funnel(t: Tables, shop: Outcome | None = None) -> DataFrame:
    """Per day: carts filled, those whose shopper placed an order within 24 hours, and those with such an order paid.

    A guest's cart belongs to whoever signs in with it next.
    """
    r = with_body(distinct_requests(t, (*FILLING, "cart_sign_in"), ["request_id", "ts", "kind", "cart_id", "body"]))
    r = r.where("cart_id is not null and obj is not null")
    filled = cut_lineage(r.where(F.col("kind").isin(*FILLING)).groupBy("cart_id", F.to_date("ts").alias("day")).agg(F.min("ts").alias("start")))
    who = F.struct(J.json_int(F.col("obj"), "customer_id").alias("id"))
    sign_ins = r.where("kind = 'cart_sign_in'").groupBy("cart_id", "ts").agg(F.min_by(who, "request_id").alias("who"))
    owner = F.regexp_extract("cart_id", "^c([0-9]+)$", 1).try_cast("bigint")
    carts = cut_lineage(_next_after(filled, sign_ins, "cart_id", "who", "signed")
                        .select("cart_id", "day", "start", F.coalesce(owner, "signed.id").alias("customer_id")))

    tables = (shop or apply_all_requests(t)).tables
    paid = tables["invoices"].where("status = 'paid'").select("order_id", F.lit(True).alias("paid")).distinct()
    orders = cut_lineage(tables["placed_orders"].where("kind = 'checkout'").join(paid, "order_id", "left")
                         .groupBy("customer_id", "ts").agg(F.bool_or(F.coalesce("paid", F.lit(False))).alias("paid")))
    known = carts.where("customer_id is not null")
    for name, some in (("ordered", orders), ("paid", orders.where("paid"))):
        known = _next_after(known, some.withColumn("at", F.unix_micros("ts")), "customer_id", "at", f"{name}_at")
    soon = lambda at: F.count_if(F.col(at) < F.unix_micros("start") + DAY)
    led = known.groupBy("day").agg(soon("ordered_at").alias("ordered"), soon("paid_at").alias("paid"))
    return (carts.groupBy("day").agg(F.count("*").alias("carts")).join(led, "day", "left")
            .select("day", "carts", F.coalesce("ordered", F.lit(0)).alias("ordered"), F.coalesce("paid", F.lit(0)).alias("paid"))
            .orderBy("day"))
