"""Staff dashboard activity feed and its age labels."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables
from ..operators.joins import attach_by_key
from ..session import cut_lineage

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def feed_order() -> list:
    return [F.desc("created_at"), F.asc("type"), F.asc("record_id")]


def feed_types(role: str) -> list[str]:
    """Item types each role sees on the dashboard."""
    if role in ("Admin", "Sales"):
        return ["signup", "order", "invoice"]
    if role == "Cashier":
        return ["order", "invoice"]
    return ["order"]


def _label(prefix: str, record_id: str, name: str):
    # A missing customer name counts as empty text, so the dash and space stay.
    return F.concat_ws("", F.lit(prefix), F.col(record_id).cast("string"), F.lit(" — "),
                       F.coalesce(F.col(name), F.lit("")))


def feed_items(customers: DataFrame, orders: DataFrame, invoices: DataFrame,
               order_customers: DataFrame, role: str, all_customers: DataFrame | None = None) -> DataFrame:
    """All feed items for ``role`` from the three sources (unordered, unlimited).

    ``order_customers`` maps ``order_id`` to the customer's name for invoices;
    ``all_customers`` (default ``customers``) names the customers of orders.
    """
    names = (customers if all_customers is None else all_customers) \
        .select("customer_id", F.col("name").alias("cname"))
    parts = []
    types = feed_types(role)
    if "signup" in types:
        parts.append(customers.select(F.lit("signup").alias("type"),
                                      F.col("customer_id").alias("record_id"),
                                      F.col("name").alias("label"), "created_at"))
    if "order" in types:
        o = attach_by_key(orders.select("order_id", "customer_id", "created_at"), "customer_id", names)
        parts.append(o.select(F.lit("order").alias("type"), F.col("order_id").alias("record_id"),
                              _label("Order #", "order_id", "cname").alias("label"), "created_at"))
    if "invoice" in types:
        i = invoices.select("invoice_id", "order_id", "issued_at").join(order_customers, "order_id", "left")
        parts.append(i.select(F.lit("invoice").alias("type"), F.col("invoice_id").alias("record_id"),
                              _label("Invoice #", "invoice_id", "cname").alias("label"),
                              F.col("issued_at").alias("created_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_customer_names(customers: DataFrame, orders: DataFrame) -> DataFrame:
    names = customers.select("customer_id", F.col("name").alias("cname"))
    return attach_by_key(orders.select("order_id", "customer_id"), "customer_id", names).select("order_id", "cname")


def activity_feed(t: Tables, role: str = "Admin", limit: int = 20) -> DataFrame:
    """Newest signups, orders and invoices the role may see.

    The order of the feed needs no names, so the newest ``limit`` ids are taken
    first. Only their rows are then looked up and labelled.
    """
    keys = {"signup": (t.shop_customers, "customer_id", "created_at"), "order": (t.shop_orders, "order_id", "created_at"),
            "invoice": (t.invoices, "invoice_id", "issued_at")}
    ids = [keys[kind][0].select(F.lit(kind).alias("type"), F.col(keys[kind][1]).alias("record_id"),
                                F.col(keys[kind][2]).alias("created_at")) for kind in feed_types(role)]
    newest = cut_lineage(reduce(DataFrame.unionAll, ids).orderBy(*feed_order()).limit(int(limit)))

    def picked(kind: str) -> DataFrame:
        table, key, _ = keys[kind]
        return table.join(newest.filter(F.col("type") == kind).select(F.col("record_id").alias(key)), key, "left_semi")

    invoices = picked("invoice")
    billed = t.shop_orders.join(invoices.select("order_id"), "order_id", "left_semi")
    orders = picked("order")
    buyers = t.shop_customers.join(orders.select("customer_id").unionAll(billed.select("customer_id")),
                                   "customer_id", "left_semi")
    items = feed_items(picked("signup"), orders, invoices, order_customer_names(buyers, billed), role, buyers)
    return items.orderBy(*feed_order()).limit(int(limit))


def age_label(created_at, as_of: dt.datetime):
    """'Ns ago', 'Nm ago', 'Nh ago', else 'Mon D, hh:mm AM'."""
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(created_at)
    s = F.round(micros.cast("decimal(38,6)") / 1000000, 0).cast("bigint")
    return (F.when(s < 60, F.concat(s.cast("string"), F.lit("s ago")))
            .when(s < 3600, F.concat(F.floor(s / 60).cast("string"), F.lit("m ago")))
            .when(s < 86400, F.concat(F.floor(s / 3600).cast("string"), F.lit("h ago")))
            .otherwise(F.date_format(created_at, "MMM d, hh:mm a")))


def feed_ages(t: Tables, as_of: dt.datetime = AS_OF, role: str = "Admin", limit: int = 20) -> DataFrame:
    feed = activity_feed(t, role, limit)
    return feed.select("type", "record_id", age_label(F.col("created_at"), as_of).alias("age"))


# DuckDB statement of what the Admin feed returns (tables as views by name).
ACTIVITY_FEED_SQL = """
WITH items AS (
  SELECT 'signup' AS type, customer_id AS record_id, name AS label, created_at FROM shop_customers
  UNION ALL
  SELECT 'order', o.order_id, 'Order #' || o.order_id || ' — ' || COALESCE(c.name, ''), o.created_at
  FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  UNION ALL
  SELECT 'invoice', v.invoice_id, 'Invoice #' || v.invoice_id || ' — ' || COALESCE(c.name, ''), v.issued_at
  FROM invoices v LEFT JOIN shop_orders o ON o.order_id = v.order_id
  LEFT JOIN shop_customers c ON c.customer_id = o.customer_id)
SELECT * FROM items ORDER BY created_at DESC, type, record_id LIMIT 20
"""
