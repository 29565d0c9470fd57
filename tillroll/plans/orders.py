"""Order and invoice processing from the request log.

Jobs decide every request of a kind at once: reject rules are one projection,
"first accepted per key" is an aggregate, ordered state changes use the
bounded-round state machine (``operators.state_machine``), and stock
admission uses ``operators.admission``.  New ids continue after the current
maximum and are ranked by request id (``operators.identity``), so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.money import line_subtotal, line_value
from ..operators.admission import admit
from ..operators.identity import next_id, number_rows
from ..operators.latest import first_reason
from ..operators.state_machine import apply_moves
from ..session import cut_lineage
from ..sources.requests import distinct_requests, with_body
from ..sources.tables import Tables
from .catalog import Outcome, requests_of
from .commands import order_items

ORDER_MOVES = {"pending": ("confirmed", "cancelled"), "confirmed": ("shipped", "cancelled"),
               "shipped": ("completed",)}


# ---------------------------------------------------------------- totals and pricing

def recompute_order_totals(t: Tables) -> Outcome:
    """Recompute each order's total from its lines and flag stored totals that differ."""
    sums = (t.order_items.groupBy("order_id")
            .agg(F.sum(line_subtotal(F.col("quantity"), F.col("unit_price"))).alias("_lt")))
    o = t.shop_orders.join(sums, "order_id", "left")
    line_total = F.coalesce(F.col("_lt"), F.lit(0)).cast("decimal(12,2)")
    result = o.select("order_id", F.col("total_amount").alias("stored_total"),
                      line_total.alias("line_total"),
                      (F.col("total_amount") == line_total).alias("matches")).orderBy("order_id")
    orders = o.withColumn("total_amount", line_total).select(*t.shop_orders.columns)
    return Outcome(result, {"shop_orders": orders})


def request_lines(requests: DataFrame) -> DataFrame:
    """One row per element of the body's items array: ``request_id, line_no, product_id, quantity``."""
    items = order_items(F.col("obj"))
    exploded = requests.select("request_id", F.posexplode(items).alias("line_no", "item"))
    return exploded.select("request_id", F.col("line_no").cast("int").alias("line_no"),
                           J.json_int(F.col("item"), "product_id").alias("product_id"),
                           J.json_int(F.col("item"), "quantity").alias("quantity"))


def price_order_lines(t: Tables) -> DataFrame:
    """Order and checkout requests exploded into lines priced at the current price."""
    r = with_body(distinct_requests(t, ("place_order", "checkout")))
    lines = request_lines(r.filter(F.col("obj").isNotNull()))
    prices = t.products.select("product_id", F.col("price").alias("unit_price"))
    return (lines.join(prices, "product_id", "left")
            .select("request_id", "line_no", "product_id", "quantity", "unit_price",
                    line_subtotal(F.col("quantity"), F.col("unit_price")).alias("subtotal"))
            .orderBy("request_id", "line_no"))


def check_order_stock(t: Tables) -> DataFrame:
    """Each order request tested alone against current stock; first failing line reported."""
    r = with_body(distinct_requests(t, ("place_order", "checkout")))
    r = r.filter(F.coalesce(F.size(order_items(F.col("obj"))) > 0, F.lit(False)))
    lines = request_lines(r).join(
        t.products.select("product_id", "is_active", F.col("stock_qty").alias("available")),
        "product_id", "left")
    reason = (F.when(F.col("is_active").isNull() | ~F.col("is_active"), F.lit("product_unavailable"))
              .when(F.col("quantity") > F.col("available"), F.lit("insufficient_stock")))
    failing = (lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())
               .groupBy("request_id")
               .agg(F.min_by(F.struct("reason", "product_id", "quantity", "available"), "line_no").alias("f")))
    return (r.select("request_id").join(failing, "request_id", "left")
            .select("request_id", F.col("f").isNull().alias("ok"), F.col("f.reason").alias("reason"),
                    F.col("f.product_id").alias("product_id"), F.col("f.quantity").alias("requested"),
                    F.col("f.available").alias("available"))
            .orderBy("request_id"))


# ---------------------------------------------------------------- admission

def _order_requests(t: Tables, kinds: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Order requests with actor, customer and pre-admission reject reason, and their priced lines.

    The parsed requests are materialised once; lines and per-request checks
    are derived from that copy, so the request log is parsed a single time.
    """
    r = requests_of(t, kinds)
    body_cust = J.json_int(F.col("obj"), "customer_id")
    r = r.withColumn("customer_id", F.when(F.col("kind") == "checkout", F.col("customer_id"))
                     .otherwise(body_cust))
    r = r.withColumn("user_id", F.when(F.col("kind") == "place_order", F.col("account_id")))
    known = t.shop_customers.select("customer_id", F.lit(True).alias("_cust_ok"))
    r = cut_lineage(r.join(known, "customer_id", "left"))
    lines = request_lines(r.filter(F.col("rule").isNull()).select("request_id", "obj"))
    prod = t.products.select("product_id", "is_active", "price")
    priced = cut_lineage(lines.join(prod, "product_id", "left"))
    per_req = (priced.groupBy("request_id")
               .agg(F.bool_or(F.col("is_active").isNull() | ~F.col("is_active")).alias("_unavail"),
                    F.sum(line_value(F.col("quantity"), F.col("price"))).alias("_total")))
    r = r.drop("obj", "body").join(per_req, "request_id", "left")
    unknown_customer = F.when(F.col("kind") == "checkout",
                              F.col("customer_id").isNull() | F.col("_cust_ok").isNull()) \
        .otherwise(F.col("customer_id").isNotNull() & F.col("_cust_ok").isNull())
    reason = first_reason(("unauthenticated", F.col("verdict") == "unauthenticated"),
                          ("forbidden", F.col("verdict") == "forbidden"),
                          ("bad_request", F.col("rule").isNotNull()),
                          ("unknown_customer", unknown_customer),
                          ("product_unavailable", F.coalesce("_unavail", F.lit(False))))
    return r.withColumn("pre_reason", reason), priced


def admit_orders(t: Tables, kinds: tuple[str, ...]) -> Outcome:
    """Admit requests of ``kinds`` in request-id order against current stock, all or nothing."""
    r, priced = _order_requests(t, kinds)
    r = cut_lineage(r)
    candidates = r.filter(F.col("pre_reason").isNull()).select("request_id")
    demand = (priced.join(candidates, "request_id", "left_semi")
              .groupBy(F.col("request_id").alias("seq"), "product_id")
              .agg(F.sum(F.col("quantity").cast("decimal(20,0)")).alias("qty")))
    decisions = cut_lineage(admit(demand, t.products.select("product_id", "stock_qty")))
    d = (r.join(decisions.withColumnRenamed("seq", "request_id"), "request_id", "left")
         .withColumn("reason", F.coalesce("pre_reason",
                                          F.when(~F.col("accepted"), F.lit("insufficient_stock"))))
         .withColumn("accepted", F.col("reason").isNull()))
    d = cut_lineage(d)
    accepted_ids = d.filter("accepted").select("request_id")
    numbered = number_rows(accepted_ids, "request_id", "order_id", next_id(t.shop_orders, "order_id"))
    inv_numbered = number_rows(d.filter(F.col("accepted") & (F.col("kind") == "checkout")).select("request_id"),
                               "request_id", "invoice_id", next_id(t.invoices, "invoice_id"))
    d = d.join(numbered, "request_id", "left").join(inv_numbered, "request_id", "left")
    acc = F.col("accepted")
    d = d.select("request_id", "kind", "accepted", "reason", "user_id", "customer_id",
                 F.when(acc, F.col("_total").try_cast("decimal(12,2)")).alias("total_amount"),
                 "order_id", "invoice_id",
                 F.when(acc & (F.col("kind") == "checkout"), F.date_add(F.to_date("received_at"), 14))
                 .alias("due_date"), "received_at")
    d = cut_lineage(d)

    def tables() -> dict[str, DataFrame]:
        new_orders = d.filter("accepted").select(
            "order_id", "customer_id", "user_id", "total_amount", F.lit("pending").alias("status"),
            F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
        line_rows = (priced.join(d.filter("accepted").select("request_id", "order_id"), "request_id")
                     .select("order_id", "request_id", "line_no", "product_id", "quantity",
                             F.col("price").alias("unit_price")))
        line_rows = line_rows.withColumn("_k", F.struct("request_id", "line_no"))
        lines_out = (number_rows(line_rows, "_k", "item_id", next_id(t.order_items, "item_id"))
                     .select("item_id", "order_id", "product_id", "quantity", "unit_price"))
        used = (demand.join(d.filter("accepted").select(F.col("request_id").alias("seq")), "seq", "left_semi")
                .groupBy("product_id").agg(F.sum("qty").cast("bigint").alias("_used")))
        products = (t.products.join(used, "product_id", "left")
                    .withColumn("stock_qty", F.col("stock_qty") - F.coalesce("_used", F.lit(0)))
                    .drop("_used").select(*t.products.columns))
        invoices = d.filter(F.col("accepted") & (F.col("kind") == "checkout")).select(
            "invoice_id", "order_id", F.col("received_at").alias("issued_at"), "due_date",
            F.lit(None).cast("timestamp").alias("paid_at"), F.lit("unpaid").alias("status"),
            F.lit(None).cast("string").alias("notes"))
        rejects = d.filter(~F.col("accepted")).select("request_id", "kind", "reason")
        return {
            "shop_orders": t.shop_orders.unionByName(new_orders),
            "order_items": t.order_items.unionByName(lines_out),
            "products": products,
            "invoices": t.invoices.unionByName(invoices),
            "rejected_requests": rejects,
        }

    return Outcome(d.drop("received_at").orderBy("request_id"), tables)


def process_staff_orders(t: Tables) -> Outcome:
    o = admit_orders(t, ("place_order",))
    o.result = o.result.select("request_id", "accepted", "reason", "user_id", "customer_id",
                               "total_amount", "order_id")
    return o


def process_checkouts(t: Tables) -> Outcome:
    o = admit_orders(t, ("checkout",))
    o.result = o.result.select("request_id", "accepted", "reason", "customer_id", "total_amount",
                               "due_date", "order_id", "invoice_id")
    return o


def admit_all_orders(t: Tables) -> Outcome:
    o = admit_orders(t, ("place_order", "checkout"))
    o.result = o.result.select("request_id", "kind", "accepted", "reason", "customer_id", "total_amount")
    return o


# ---------------------------------------------------------------- status changes

def status_decisions(t: Tables) -> DataFrame:
    """Per order_status request: from/to status, accepted and reason; plus ``received_at``."""
    r = requests_of(t, "order_status")
    stored = t.shop_orders.select(F.col("order_id").alias("target_id"), F.col("status").alias("stored"))
    r = r.join(stored, "target_id", "left")
    to = J.json_string(F.col("obj"), "status")
    pre = first_reason(("unauthenticated", F.col("verdict") == "unauthenticated"),
                       ("forbidden", F.col("verdict") == "forbidden"),
                       ("bad_request", F.col("rule").isNotNull()),
                       ("unknown_order", F.col("stored").isNull()))
    r = cut_lineage(r.withColumn("to_status", to).withColumn("pre", pre))
    cands = r.filter(F.col("pre").isNull()).select(F.col("target_id").alias("key"),
                                                    F.col("request_id").alias("seq"),
                                                    F.col("to_status").alias("to"))
    start = (r.filter(F.col("pre").isNull())
             .select(F.col("target_id").alias("key"), F.col("stored").alias("state")).distinct())
    moves = apply_moves(start, cands, ORDER_MOVES)
    timeline = (moves.groupBy("key")
                .agg(F.sort_array(F.collect_list(F.struct("seq", "to_state"))).alias("moves")))
    acc_ids = moves.select(F.col("seq").alias("request_id"), F.lit(True).alias("_acc"))
    j = (r.join(timeline.withColumnRenamed("key", "target_id"), "target_id", "left")
         .join(acc_ids, "request_id", "left"))
    earlier = F.filter(F.coalesce("moves", F.array().cast("array<struct<seq:bigint,to_state:string>>")),
                       lambda m: m["seq"] < F.col("request_id"))
    from_status = F.when(F.size(earlier) > 0, F.element_at(earlier, -1)["to_state"]).otherwise(F.col("stored"))
    reason = F.coalesce("pre", F.when(F.col("_acc").isNull(), F.lit("invalid_transition")))
    return j.select("request_id", F.col("target_id").alias("order_id"),
                    F.when(F.col("stored").isNotNull(), from_status).alias("from_status"),
                    "to_status", reason.isNull().alias("accepted"), reason.alias("reason"),
                    "received_at")


def newly_cancelled(decisions: DataFrame) -> DataFrame:
    return (decisions.filter(F.col("accepted") & (F.col("to_status") == "cancelled"))
            .select("order_id").distinct())


def apply_order_status_changes(t: Tables) -> Outcome:
    d = cut_lineage(status_decisions(t))
    last = (d.filter("accepted").groupBy("order_id")
            .agg(F.max_by(F.struct("to_status", "received_at"), "request_id").alias("m")))
    orders = (t.shop_orders.join(last, "order_id", "left")
              .withColumn("status", F.coalesce("m.to_status", "status"))
              .withColumn("updated_at", F.coalesce("m.received_at", "updated_at"))
              .select(*t.shop_orders.columns))
    restock = _restock_for(t, newly_cancelled(d))
    return Outcome(d.drop("received_at").orderBy("request_id"),
                   {"shop_orders": orders, "products": restock.tables["products"]})


def _restock_for(t: Tables, cancelled: DataFrame) -> Outcome:
    units = (t.order_items.join(cancelled, "order_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("units_returned")))
    result = (units.join(t.products.select("product_id", "stock_qty"), "product_id")
              .select("product_id", F.col("units_returned").cast("bigint").alias("units_returned"),
                      (F.col("stock_qty") + F.col("units_returned")).cast("bigint").alias("new_stock_qty"))
              .orderBy("product_id"))
    products = (t.products.join(units, "product_id", "left")
                .withColumn("stock_qty", F.col("stock_qty") + F.coalesce("units_returned", F.lit(0)))
                .select(*t.products.columns))
    return Outcome(result, {"products": products})


def restock_cancelled_orders(t: Tables) -> Outcome:
    """Return the stock of orders the status job newly cancelled, once per order."""
    return _restock_for(t, newly_cancelled(status_decisions(t)))


# ---------------------------------------------------------------- invoices and payments

def issue_invoices(t: Tables) -> Outcome:
    r = requests_of(t, "issue_invoice")
    obj = F.col("obj")
    r = r.withColumn("order_id", J.json_int(obj, "order_id")) \
         .withColumn("due_days", F.coalesce(J.json_int(obj, "due_days"), F.lit(14)))
    orders = t.shop_orders.select("order_id", F.col("status").alias("_ostatus"))
    has_inv = t.invoices.select("order_id").distinct().withColumn("_has_inv", F.lit(True))
    r = r.join(orders, "order_id", "left").join(has_inv, "order_id", "left")
    pre = first_reason(("unauthenticated", F.col("verdict") == "unauthenticated"),
                       ("forbidden", F.col("verdict") == "forbidden"),
                       ("bad_request", F.col("rule").isNotNull()),
                       ("unknown_order", F.col("_ostatus").isNull()),
                       ("order_cancelled", F.col("_ostatus") == "cancelled"),
                       ("already_invoiced", F.col("_has_inv").isNotNull()))
    r = cut_lineage(r.withColumn("pre", pre))
    firsts = (r.filter(F.col("pre").isNull()).groupBy("order_id")
              .agg(F.min("request_id").alias("request_id")).withColumn("_first", F.lit(True)))
    r = r.join(firsts.drop("order_id"), "request_id", "left")
    reason = F.coalesce("pre", F.when(F.col("_first").isNull(), F.lit("already_invoiced")))
    d = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ids = number_rows(d.filter("accepted").select("request_id"), "request_id", "invoice_id",
                      next_id(t.invoices, "invoice_id"))
    d = d.join(ids, "request_id", "left").withColumn(
        "due_date", F.when(F.col("accepted"), F.date_add(F.to_date("received_at"), F.col("due_days").cast("int"))))
    d = cut_lineage(d)
    result = d.select("request_id", "order_id", "accepted", "reason", "due_date", "invoice_id").orderBy("request_id")
    new = d.filter("accepted").select("invoice_id", "order_id", F.col("received_at").alias("issued_at"),
                                      "due_date", F.lit(None).cast("timestamp").alias("paid_at"),
                                      F.lit("unpaid").alias("status"), F.lit(None).cast("string").alias("notes"))
    rejects = d.filter(~F.col("accepted")).select("request_id", "order_id", "reason")
    return Outcome(result, {"invoices": t.invoices.unionByName(new), "rejected_requests": rejects})


def _pay(t: Tables, payments: DataFrame) -> DataFrame:
    """Invoices with accepted payments (``invoice_id, request_id, received_at``) marked paid."""
    paid = payments.groupBy("invoice_id").agg(F.min_by("received_at", "request_id").alias("_paid_at"))
    return (t.invoices.join(paid, "invoice_id", "left")
            .withColumn("status", F.when(F.col("_paid_at").isNotNull(), F.lit("paid")).otherwise(F.col("status")))
            .withColumn("paid_at", F.coalesce("_paid_at", "paid_at"))
            .select(*t.invoices.columns))


def _confirm(t: Tables, order_ids: DataFrame) -> DataFrame:
    """Orders with the given pending orders moved to confirmed."""
    hit = order_ids.select("order_id").distinct().withColumn("_hit", F.lit(True))
    return (t.shop_orders.join(hit, "order_id", "left")
            .withColumn("status", F.when(F.col("_hit") & (F.col("status") == "pending"), F.lit("confirmed"))
                        .otherwise(F.col("status")))
            .select(*t.shop_orders.columns))


def settle_invoice_payments(t: Tables) -> Outcome:
    """Staff payments: unpaid invoices become paid; their pending orders are confirmed."""
    r = requests_of(t, "pay_invoice")
    inv = t.invoices.select(F.col("invoice_id").alias("target_id"), F.col("order_id").alias("_order"),
                            F.col("status").alias("_istatus"))
    orders = t.shop_orders.select(F.col("order_id").alias("_order"), F.col("status").alias("_ostatus"))
    r = r.join(inv, "target_id", "left").join(orders, "_order", "left")
    pre = first_reason(("unauthenticated", F.col("verdict") == "unauthenticated"),
                       ("forbidden", F.col("verdict") == "forbidden"),
                       ("unknown_invoice", F.col("_istatus").isNull()),
                       ("not_unpaid", F.col("_istatus") != "unpaid"))
    r = cut_lineage(r.withColumn("pre", pre))
    firsts = (r.filter(F.col("pre").isNull()).groupBy("target_id")
              .agg(F.min("request_id").alias("request_id")).withColumn("_first", F.lit(True)))
    r = r.join(firsts.drop("target_id"), "request_id", "left")
    reason = F.coalesce("pre", F.when(F.col("_first").isNull(), F.lit("not_unpaid")))
    d = cut_lineage(r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    after = F.when(F.col("accepted") & F.col("_ostatus").isNotNull(),
                   F.when(F.col("_ostatus") == "pending", F.lit("confirmed")).otherwise(F.col("_ostatus")))
    result = d.select("request_id", F.col("target_id").alias("invoice_id"), "accepted", "reason",
                      after.alias("order_status_after")).orderBy("request_id")
    acc = d.filter("accepted").select(F.col("target_id").alias("invoice_id"), "request_id", "received_at",
                                      F.col("_order").alias("order_id"))
    invoices = _pay(t, acc)
    return Outcome(result, {"invoices": invoices, "shop_orders": _confirm(t, acc.filter(F.col("order_id").isNotNull()))})


# DuckDB statement of what the totals check returns (tables as views by name).
RECOMPUTE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, SUM(CAST(quantity * unit_price AS DECIMAL(12, 2))) AS s FROM order_items GROUP BY 1)
SELECT o.order_id, o.total_amount AS stored_total, CAST(COALESCE(l.s, 0) AS DECIMAL(12, 2)) AS line_total,
       o.total_amount = CAST(COALESCE(l.s, 0) AS DECIMAL(12, 2)) AS matches
FROM shop_orders o LEFT JOIN l USING (order_id) ORDER BY o.order_id
"""
