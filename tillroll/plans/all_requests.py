"""Stock, order, invoice and payment requests of both logs, applied to one shared state.

An order may be placed, invoiced, paid and cancelled in one run, and what it
takes from stock or gives back decides on later orders. Every decision depends only
on earlier requests. So all are decided at once from the orders assumed to be
placed, and again from the outcome, until nothing changes: decisions are then
those of going through the requests one by one. Each pass settles at least the
first wrong one; in practice a few passes settle all. A pass only goes through products
that the one before may have changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.money import line_value
from ..operators.identity import next_id, number_rows
from ..operators.latest import first_reason
from ..operators.prefix import latest_before, running_sums
from ..operators.replay import replay
from ..session import cut_lineage
from ..sources.requests import with_body
from ..sources.tables import Tables
from .access import authorize
from .catalog import Outcome
from .commands import command_rule
from .orders import ORDER_MOVES, request_lines

KINDS = ("place_order", "checkout", "restock", "set_product_active", "order_status", "issue_invoice", "pay_invoice",
         "pay_my_order")
PLACING = ("place_order", "checkout")
#: An order's state is the number of its status times four and the number of its invoice's status.
STATUSES = ("pending", "confirmed", "shipped", "completed", "cancelled")
OTHER_STATUS = len(STATUSES)
NO_INVOICE, UNPAID, PAID, OTHER_INVOICE = range(4)
ALL_STATES = range(4 * (OTHER_STATUS + 1))
#: Up to so many product ids, 8 MB, are sent to every task.
FEW_PRODUCTS = 1 << 20


def order_step(state: int, event: dict) -> tuple[int, str | None]:
    """The order's next state, and why the request is rejected if it is."""
    status, invoice = divmod(state, 4)
    kind, reason = event["kind"], event["reason"]
    if reason is None and kind == "order_status":
        known = STATUSES[status] if status < OTHER_STATUS else None
        if event["to_status"] in ORDER_MOVES.get(known, ()):
            status = STATUSES.index(event["to_status"])
        else:
            reason = "invalid_transition"
    elif reason is None and kind == "issue_invoice":
        if STATUSES[status:status + 1] == ("cancelled",):
            reason = "order_cancelled"
        elif invoice != NO_INVOICE:
            reason = "already_invoiced"
        else:
            invoice = UNPAID
    elif reason is None:
        refused = {"pay_invoice": {NO_INVOICE: "unknown_invoice", PAID: "not_unpaid", OTHER_INVOICE: "not_unpaid"},
                   "pay_my_order": {PAID: "already_paid"}}
        reason = refused[kind].get(invoice)
        if reason is None:
            invoice = PAID if invoice == UNPAID else invoice
            status = 1 if status == 0 else status
    return 4 * status + invoice, reason


def both_logs(t: Tables, kinds: tuple[str, ...] | None = None, desk_columns: tuple[str, ...] = ("order_ref",)) -> DataFrame:
    """Distinct requests of some kinds (or all) from both logs with source_log, and seq, their place in arrival order.

    ``desk_columns`` are those that only the order desk's log has; they are null for the shop's.
    """
    cols = ["request_id", "received_at", "ts", "realm", "token", "client_ip", "kind", "module", "target_id", "body"]
    wanted = F.lit(True) if kinds is None else F.col("kind").isin(*kinds)
    missing = [F.lit(None).cast(t.desk_requests.schema[c].dataType).alias(c) for c in desk_columns]
    shop = t.request_log.where(wanted).select(*cols, *missing)
    desk = t.desk_requests.where(wanted).select(*cols, *desk_columns)
    rows = shop.withColumn("source_log", F.lit("request_log")).unionAll(desk.withColumn("source_log", F.lit("desk_requests")))
    return number_rows(rows.withColumn("_at", F.struct("received_at", "source_log", "request_id")), "_at", "seq", copies=True).drop("_at")


def signed_in(t: Tables, requests: DataFrame) -> DataFrame:
    """``requests`` of both logs with account_id, customer_id and verdict. Ids may occur in both logs, seq is unique.

    Bodies are large and don't matter for signing in, so they aren't moved along.
    """
    known = authorize(t, requests.select(F.col("seq").alias("request_id"), "realm", "token", "kind", "module", "received_at"))
    return requests.join(known.select(F.col("request_id").alias("seq"), "account_id", "customer_id", "verdict"), "seq")


def status_code(status: Column, invoice: Column) -> Column:
    """The state of a stored order from its status and its invoice's (null without one)."""
    place = F.array_position(F.array(*map(F.lit, STATUSES)), F.coalesce(status, F.lit("")))
    number = F.when(place > 0, place - 1).otherwise(OTHER_STATUS)
    paid = (F.when(invoice.isNull(), NO_INVOICE).when(invoice == "unpaid", UNPAID).when(invoice == "paid", PAID)
            .otherwise(OTHER_INVOICE))
    return (number * 4 + paid).cast("long")


def _prepared(t: Tables, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Requests of both logs with what their field rules, sign-in and fixed tables say about them."""
    r = with_body(signed_in(t, both_logs(t, kinds)))
    obj, kind = F.col("obj"), F.col("kind")
    bodied = ~kind.isin("pay_invoice", "pay_my_order")
    due_ok = ~J.has_field(obj, "due_days") | F.coalesce(J.json_int(obj, "due_days") > 0, F.lit(False))
    by_ref = (kind == "issue_invoice") & F.col("order_ref").isNotNull()
    bad = F.when(by_ref, obj.isNull() | ~due_ok).otherwise(bodied & command_rule(kind, F.col("realm"), obj, kinds).isNotNull())
    shopper = kind.isin("checkout", "pay_my_order")
    r = r.select(
        "seq", "source_log", "request_id", "received_at", "ts", "kind", "target_id", "order_ref", "obj",
        F.when(kind == "place_order", F.col("account_id")).alias("user_id"),
        F.when(kind == "place_order", J.json_int(obj, "customer_id")).otherwise(F.col("customer_id")).alias("customer_id"),
        J.json_string(obj, "status").alias("to_status"), J.json_int(obj, "add_qty").alias("add_qty"),
        J.json_bool(obj, "is_active").alias("flag"),
        F.coalesce(J.json_int(obj, "due_days"), F.lit(14)).cast("int").alias("due_days"),
        F.when(kind == "issue_invoice", J.json_int(obj, "order_id")).otherwise(F.col("target_id")).alias("named"),
        first_reason(("unauthenticated", (F.col("verdict") == "unauthenticated")
                      | (shopper & ((F.col("realm") != "customer") | (F.col("verdict") != "allowed")))),
                     ("forbidden", F.col("verdict") == "forbidden"),
                     ("bad_request", F.coalesce(bad, F.lit(False)))).alias("reason"))
    customers = t.shop_customers.select("customer_id", F.lit(True).alias("_customer"))
    products = t.products.select(F.col("product_id").alias("target_id"), F.lit(True).alias("_product"))
    r = r.join(customers, "customer_id", "left").join(products, "target_id", "left")
    stranger = F.col("_customer").isNull() & ((kind == "checkout") | F.col("customer_id").isNotNull())
    on_product = kind.isin("restock", "set_product_active")
    return cut_lineage(r.withColumn("reason", F.coalesce("reason", first_reason(
        ("unknown_customer", kind.isin(*PLACING) & stranger),
        ("unknown_product", on_product & F.col("_product").isNull())))).drop("_customer", "_product"))


def _demand(t: Tables, r: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Priced lines of order requests, and seq with the reason of those that ask for a product not on sale then."""
    lines = request_lines(r.where(F.col("kind").isin(*PLACING) & F.col("reason").isNull())
                          .select(F.col("seq").alias("request_id"), "obj")).withColumnRenamed("request_id", "seq")
    flags = r.where("kind = 'set_product_active' and reason is null").select("seq", F.col("target_id").alias("product_id"), "flag")
    asked = lines.select("seq", "product_id").distinct().withColumn("flag", F.lit(None).cast("boolean"))
    active = latest_before(asked.unionByName(flags), "product_id", "seq", "flag", "now_active").where("flag is null")
    priced = cut_lineage(lines.join(active.select("seq", "product_id", "now_active"), ["seq", "product_id"])
                         .join(t.products.select("product_id", "is_active", "price"), "product_id", "left")
                         .withColumn("on_sale", F.col("is_active").isNotNull() & F.coalesce("now_active", "is_active")))
    return priced, priced.groupBy("seq").agg(F.bool_and("on_sale").alias("on_sale"))


def _lives(events: DataFrame) -> DataFrame:
    """Replayed requests on orders; events without an order keep their reason."""
    return cut_lineage(replay(events, order_step, lambda event: ALL_STATES))


def _stored_lives(t: Tables, r: DataFrame) -> DataFrame:
    """What requests that name a stored order or invoice do, in order."""
    kind = F.col("kind")
    r = r.where(~kind.isin(*PLACING, "restock", "set_product_active") & F.col("order_ref").isNull())
    invoices = t.invoices.groupBy("order_id").agg(
        F.when(F.bool_or(F.col("status") == "paid"), F.lit("paid")).otherwise(F.min_by("status", "invoice_id")).alias("_invoice"))
    by_invoice = t.invoices.select(F.col("invoice_id").alias("_invoice_id"), F.col("order_id").alias("_invoiced"))
    orders = t.shop_orders.select("order_id", F.col("customer_id").alias("_owner"), F.col("status").alias("stored"))
    r = (r.join(by_invoice, (kind == "pay_invoice") & (F.col("named") == F.col("_invoice_id")), "left")
         .withColumn("order_id", F.when(kind == "pay_invoice", F.col("_invoiced")).otherwise(F.col("named")))
         .join(orders, "order_id", "left").join(invoices, "order_id", "left"))
    absent = F.col("stored").isNull()
    reason = first_reason(
        ("unknown_invoice", (kind == "pay_invoice") & F.col("_invoiced").isNull()),
        ("unknown_order", kind.isin("order_status", "issue_invoice") & absent),
        ("not_found", (kind == "pay_my_order") & (absent | ~F.coalesce(F.col("_owner") == F.col("customer_id"), F.lit(False)))))
    # Requests that name nothing are spread over all tasks, each under a key of its own.
    key = F.coalesce(F.col("order_id").cast("string"), F.concat(F.lit("none "), F.col("seq").cast("string")))
    return _lives(r.select("seq", key.alias("key"), "kind", "to_status", "order_id", "stored", "received_at", "due_days",
                           F.coalesce("reason", reason).alias("reason"),
                           status_code(F.col("stored"), F.col("_invoice")).alias("start")))


def _new_lives(r: DataFrame, placed: DataFrame) -> DataFrame:
    """What later requests do to the orders in ``placed`` (seq, order_ref, customer_id, kind), which they name by order_ref."""
    kind = F.col("kind")
    later = r.where(~kind.isin(*PLACING) & F.col("order_ref").isNotNull())
    marks = (later.select("seq", "order_ref", F.lit(None).cast("long").alias("made"))
             .unionAll(placed.where("order_ref is not null").select("seq", "order_ref", F.col("seq").alias("made"))))
    found = latest_before(marks, "order_ref", "seq", "made", "order_seq").where("made is null").select("seq", "order_seq")
    of = placed.select(F.col("seq").alias("order_seq"), F.col("customer_id").alias("_owner"), F.col("kind").alias("_made_by"))
    r = later.join(found, "seq").join(of, "order_seq", "left")
    absent = F.col("order_seq").isNull()
    reason = first_reason(
        ("unknown_invoice", (kind == "pay_invoice") & absent),
        ("unknown_order", kind.isin("order_status", "issue_invoice") & absent),
        ("not_found", (kind == "pay_my_order") & (absent | ~F.coalesce(F.col("_owner") == F.col("customer_id"), F.lit(False)))))
    key = F.coalesce(F.col("order_seq").cast("string"), F.concat(F.lit("none "), F.col("seq").cast("string")))
    start = F.when(F.col("_made_by") == "checkout", UNPAID).otherwise(NO_INVOICE).cast("long")
    return _lives(r.select("seq", key.alias("key"), "kind", "to_status", "order_seq", "received_at", "due_days",
                           F.coalesce("reason", reason).alias("reason"), start.alias("start")))


def _cancelled(lives: DataFrame, order: str) -> DataFrame:
    return lives.where("kind = 'order_status' and note is null and to_status = 'cancelled'").select("seq", order)


def apply_all_requests(t: Tables) -> Outcome:
    """Outcome of every request, and the products, orders, lines and invoices that all of them leave.

    The result has one row per request of each log: source_log, request_id, kind,
    accepted, reason and order_status, the status afterwards of the order that it
    created or names. Beside the shop's tables there are rejected_requests; placed_orders, which
    says what order a request became; unmet_demand, the products and units of orders that failed for
    want of stock, with the stock at that moment; and row_changes, what each accepted request
    inserted or changed (product flags aside).
    """
    r = _prepared(t)
    priced, on_sale = _demand(t, r)
    stored = _stored_lives(t, r)
    flow = lambda df, units: df.groupBy("seq", "product_id").agg(F.sum(units).cast("decimal(20,0)").alias("units"))
    lines = t.order_items.select("order_id", "product_id", "quantity")
    fixed = cut_lineage(
        flow(r.where("kind = 'restock' and reason is null").withColumn("product_id", F.col("target_id")), "add_qty")
        .unionAll(flow(_cancelled(stored, "order_id").join(lines, "order_id"), "quantity")))

    wanted = r.where(F.col("kind").isin(*PLACING) & F.col("reason").isNull()).join(on_sale.where("on_sale"), "seq", "left_semi")
    wanted = wanted.select("seq", "kind", "order_ref", "customer_id", "user_id", "received_at")
    demand = flow(priced, F.col("quantity").cast("decimal(20,0)")).withColumnRenamed("units", "need")
    demand = cut_lineage(demand.join(wanted, "seq", "left_semi").join(t.products.select("product_id", "stock_qty"), "product_id"))
    placed, lacking, cancelled = wanted, demand.where("false").select("seq", "product_id"), None
    while True:
        lives = _new_lives(r, placed)
        before, cancelled, touched = cancelled, _cancelled(lives, "order_seq"), None
        if before is not None:
            # Only orders cancelled in one of both passes can change what is in stock.
            changed = before.unionAll(cancelled).groupBy("seq", "order_seq").count().where("count = 1")
            touched = _products_of(demand, changed.select(F.col("order_seq").alias("seq")))
            if touched.isEmpty():
                break
        back = cancelled.join(demand.select(F.col("seq").alias("order_seq"), "product_id", F.col("need").alias("units")), "order_seq")
        flows = fixed.unionAll(back.select(*fixed.columns))
        lacking = _lacking(demand, flows, lacking, touched)
        short = lacking.withColumn("_short", F.lit(True))
        accepted = cut_lineage(demand.join(short, ["seq", "product_id"], "left").groupBy("seq").agg(
            F.bool_and(F.when(F.col("_short"), False).when(F.col("stock_qty").isNotNull(), True)).alias("fits")))
        placed = cut_lineage(wanted.join(accepted.where("fits"), "seq", "left_semi"))
    return _outcome(t, r, priced, on_sale, accepted, placed, stored, lives, flows, _stock_before(demand, flows, lacking))


def _stock_before(demand: DataFrame, flows: DataFrame, lacking: DataFrame) -> DataFrame:
    """``demand`` with ``earlier``, what earlier ``flows`` and orders without a line in ``lacking`` changed in stock."""
    refused = lacking.select("seq").distinct().withColumn("_refused", F.lit(True))
    taken = demand.join(refused, "seq", "left").select(
        "seq", "product_id", F.when(F.col("_refused"), 0).otherwise(-F.col("need")).alias("units"), "need", "stock_qty")
    moves = taken.unionByName(flows.select("seq", "product_id", "units"), allowMissingColumns=True)
    return running_sums(moves, "product_id", "seq", {"earlier": F.col("units")}).where("need is not null")


def _products_of(demand: DataFrame, orders: DataFrame) -> DataFrame:
    return cut_lineage(demand.join(orders, "seq", "left_semi").select("product_id").distinct())


def _lacking(demand: DataFrame, flows: DataFrame, lacking: DataFrame, touched: DataFrame | None) -> DataFrame:
    """The order lines (seq, product_id) for which there isn't enough in stock.

    ``lacking`` has those found so far and ``touched`` the products whose stock may be different now (None: all). Only
    their lines are tried again, then those of products in orders that this admits or refuses, until none changes.
    """
    while True:
        if touched is None or touched.count() > FEW_PRODUCTS:
            some, kept = (lambda df: df), lacking.where("false")
        else:
            # Sent to all tasks, so that the lines of a popular product needn't meet in one.
            ids = F.broadcast(touched)
            some, kept = (lambda df: df.join(ids, "product_id", "left_semi")), lacking.join(ids, "product_id", "left_anti")
        found = _stock_before(some(demand), some(flows), lacking).where("stock_qty + earlier < need")
        now = cut_lineage(kept.select("seq", "product_id").unionAll(found.select("seq", "product_id")))
        changed = (lacking.select("seq", F.lit(1).alias("was"), F.lit(0).alias("is")).unionAll(now.select("seq", F.lit(0), F.lit(1)))
                   .groupBy("seq").agg(F.max("was").alias("was"), F.max("is").alias("is")).where("was <> is"))
        lacking, touched = now, _products_of(demand, changed)
        if touched.isEmpty():
            return lacking


def _status_name(code: Column, stored: Column) -> Column:
    return F.coalesce(F.get(F.array(*map(F.lit, STATUSES)), F.floor(code / 4).cast("int")), stored)


def _last_states(lives: DataFrame, key: str) -> DataFrame:
    """The state each order ends in, and when it last changed its status on request."""
    return lives.where("note is null").groupBy(key).agg(
        F.max_by("after", "seq").alias("_after"),
        F.max(F.when(F.col("kind") == "order_status", F.col("received_at"))).alias("_moved_at"))


def _moved_orders(t: Tables, lives: DataFrame) -> DataFrame:
    return (t.shop_orders.join(_last_states(lives, "order_id"), "order_id", "left")
            .withColumn("status", F.when(F.col("_after").isNull(), F.col("status")).otherwise(_status_name(F.col("_after"), F.col("status"))))
            .withColumn("updated_at", F.coalesce("_moved_at", "updated_at")).select(*t.shop_orders.columns))


def _settled_invoices(invoices: DataFrame, lives: DataFrame) -> DataFrame:
    """``invoices`` with those paid that accepted requests in ``lives`` paid."""
    paid = (lives.where(f"note is null and before % 4 = {UNPAID} and after % 4 = {PAID}")
            .groupBy("order_id").agg(F.min("received_at").alias("_paid_at")))
    settled = F.col("_paid_at").isNotNull() & (F.col("status") == "unpaid")
    return (invoices.join(paid, "order_id", "left")
            .withColumn("paid_at", F.when(settled, F.col("_paid_at")).otherwise(F.col("paid_at")))
            .withColumn("status", F.when(settled, F.lit("paid")).otherwise(F.col("status"))).select(*invoices.columns))


def settle_customer_payments(t: Tables) -> Outcome:
    """Shoppers' payments for their own stored orders from both logs, and the orders and invoices they leave.

    A payment is accepted even for a cancelled order or one without an invoice; only an
    unpaid invoice becomes paid, and only a pending order confirmed. order_status is the status
    that the order really has then.
    """
    r = _prepared(t, ("pay_my_order",)).where("order_ref is null")
    lives = _stored_lives(t, r)
    status = F.when(F.col("stored").isNotNull(), _status_name(F.col("after"), F.col("stored")))
    result = (r.select("seq", "source_log", "request_id").join(lives, "seq")
              .select("source_log", "request_id", "order_id", F.col("note").isNull().alias("accepted"),
                      F.col("note").alias("reason"), status.alias("order_status")).orderBy("source_log", "request_id"))
    return Outcome(result, {"invoices": _settled_invoices(t.invoices, lives), "shop_orders": _moved_orders(t, lives)})


def _outcome(t: Tables, r: DataFrame, priced: DataFrame, on_sale: DataFrame, accepted: DataFrame, placed: DataFrame,
             stored: DataFrame, lives: DataFrame, returned: DataFrame, known: DataFrame) -> Outcome:
    """The result and the final tables from settled decisions."""
    named = (stored.select("seq", "note", F.when(F.col("stored").isNotNull(), _status_name(F.col("after"), F.col("stored"))).alias("order_status"))
             .unionAll(lives.select("seq", "note", F.when(F.col("order_seq").isNotNull(), _status_name(F.col("after"), F.lit(None)))
                                    .alias("order_status"))))
    placing = F.col("kind").isin(*PLACING)
    d = r.join(named, "seq", "left").join(on_sale, "seq", "left").join(accepted, "seq", "left")
    reason = F.coalesce("reason", "note", F.when(placing & ~F.col("on_sale"), F.lit("product_unavailable")),
                        F.when(placing & ~F.col("fits"), F.lit("insufficient_stock")))
    d = cut_lineage(d.select("seq", "source_log", "request_id", "kind", reason.isNull().alias("accepted"), reason.alias("reason"),
                             F.when(placing & reason.isNull(), F.lit("pending")).otherwise(F.col("order_status")).alias("order_status")))

    def tables() -> dict[str, DataFrame]:
        # Orders: stored ones move on, placed ones get ids in the order of their requests.
        orders = _moved_orders(t, stored)
        ids = cut_lineage(number_rows(placed.select("seq"), "seq", "order_id", next_id(t.shop_orders, "order_id")))
        totals = priced.groupBy("seq").agg(F.sum(line_value(F.col("quantity"), F.col("price"))).try_cast("decimal(12,2)").alias("total_amount"))
        made = (placed.join(ids, "seq").join(totals, "seq")
                .join(_last_states(lives, "order_seq").withColumnRenamed("order_seq", "seq"), "seq", "left"))
        new_orders = made.select("order_id", "customer_id", "user_id", "total_amount",
                                 F.coalesce(_status_name(F.col("_after"), F.lit(None)), F.lit("pending")).alias("status"),
                                 F.col("received_at").alias("created_at"), F.coalesce("_moved_at", "received_at").alias("updated_at"))
        new_lines = number_rows(priced.join(ids, "seq").withColumn("_at", F.struct("seq", "line_no")), "_at", "item_id",
                                next_id(t.order_items, "item_id")).select(
            "item_id", "order_id", "product_id", "quantity", F.col("price").alias("unit_price"))

        # Invoices: those issued on request, and one for every checkout.
        by_seq = ids.select(F.col("seq").alias("order_seq"), F.col("order_id").alias("new_order_id"))
        done = (stored.select("seq", "kind", "note", "received_at", "due_days", "before", "after", "order_id")
                .unionAll(lives.join(by_seq, "order_seq").select("seq", "kind", "note", "received_at", "due_days", "before", "after", "new_order_id"))
                .where("note is null"))
        issued = (done.where("kind = 'issue_invoice'").select("seq", "order_id", "received_at", "due_days")
                  .unionAll(placed.where("kind = 'checkout'").join(ids, "seq").select("seq", "order_id", "received_at", F.lit(14))))
        numbered = number_rows(issued, "seq", "invoice_id", next_id(t.invoices, "invoice_id"))
        issued = numbered.select(
            "invoice_id", "order_id", F.col("received_at").alias("issued_at"),
            F.date_add(F.to_date("received_at"), F.col("due_days")).alias("due_date"), F.lit(None).cast("timestamp").alias("paid_at"),
            F.lit("unpaid").alias("status"), F.lit(None).cast("string").alias("notes"))
        invoices = _settled_invoices(t.invoices.unionByName(issued), done)

        used = priced.join(placed, "seq", "left_semi").select("seq", "product_id", (-F.col("quantity")).cast("decimal(20,0)").alias("units"))
        flows = returned.select("seq", "product_id", "units").unionAll(used)
        change = flows.groupBy("product_id").agg(F.sum("units").cast("long").alias("_change"))
        flags = (r.where("kind = 'set_product_active' and reason is null").groupBy(F.col("target_id").alias("product_id"))
                 .agg(F.max_by("flag", "seq").alias("_flag")))
        products = (t.products.join(change, "product_id", "left").join(flags, "product_id", "left")
                    .withColumn("stock_qty", F.col("stock_qty") + F.coalesce("_change", F.lit(0)))
                    .withColumn("is_active", F.coalesce("_flag", "is_active")).select(*t.products.columns))
        asked = r.select("seq", "source_log", "request_id", "kind", "received_at", "ts")
        unmet = (known.join(accepted.where("not fits"), "seq", "left_semi").join(asked, "seq")
                 .select("seq", "source_log", "request_id", "received_at", "product_id", F.col("need").alias("units"),
                         (F.col("stock_qty") + F.col("earlier")).alias("in_stock")))
        became = (placed.select("seq", "customer_id").join(ids, "seq").join(asked, "seq")
                  .select("source_log", "request_id", "kind", "ts", "customer_id", "order_id"))
        return {
            "products": products, "shop_orders": orders.unionByName(new_orders),
            "order_items": t.order_items.unionByName(new_lines), "invoices": invoices,
            "rejected_requests": d.where("not accepted").select("source_log", "request_id", "kind", "reason"),
            "placed_orders": became, "unmet_demand": unmet,
            "row_changes": _row_changes(t, r, ids, done, numbered, flows).join(asked.select("seq", "source_log", "request_id"), "seq").drop("seq")}

    return Outcome(d.drop("seq").orderBy("source_log", "request_id"), tables)


def _row_changes(t: Tables, r: DataFrame, ids: DataFrame, done: DataFrame, issued: DataFrame, flows: DataFrame) -> DataFrame:
    """Per accepted request on orders, invoices or stock: table_affected, record_id, old_value and new_value."""
    row = lambda df, table, record, old=F.lit(None), new=F.lit(None): df.select(
        "seq", F.lit(table).alias("table_affected"), F.col(record).alias("record_id"),
        old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    named = r.where("kind = 'pay_invoice' and order_ref is null").select("seq", F.col("named").alias("_named"))
    paid = (done.where("kind = 'pay_invoice'").join(named, "seq", "left")
            .join(issued.select("order_id", "invoice_id"), "order_id", "left").withColumn("invoice_id", F.coalesce("_named", "invoice_id")))
    restocks = r.where("kind = 'restock' and reason is null").select("seq", F.col("target_id").alias("product_id"), "add_qty")
    moved = (flows.join(restocks.select("product_id").distinct(), "product_id", "left_semi")
             .groupBy("seq", "product_id").agg(F.sum("units").alias("units")))
    stock = (running_sums(moved, "product_id", "seq", {"earlier": F.col("units")}).join(restocks, ["seq", "product_id"])
             .join(t.products.select("product_id", "stock_qty"), "product_id")
             .withColumn("_had", (F.col("stock_qty") + F.col("earlier")).cast("bigint")))
    return (row(ids, "orders", "order_id")
            .unionAll(row(issued.join(done.where("kind = 'issue_invoice'"), "seq", "left_semi"), "invoices", "invoice_id"))
            .unionAll(row(done.where("kind = 'order_status'"), "orders", "order_id",
                          _status_name(F.col("before"), F.lit(None)), _status_name(F.col("after"), F.lit(None))))
            .unionAll(row(paid, "invoices", "invoice_id", F.lit("unpaid"), F.lit("paid")))
            .unionAll(row(stock, "products", "product_id", F.col("_had"), F.col("_had") + F.col("add_qty"))))
