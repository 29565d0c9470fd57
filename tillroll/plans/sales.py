"""Sales reports: orders, lines, invoices, revenue and customer views.

Order-level aggregates are computed before joining names in, so the joins see
one row per order or product.  A null ``customer_id`` (walk-in sale) is the
most common single key; joins on it are left joins whose null keys never
match, and the null rows are split off before the shuffle (see
``operators.joins.attach_by_key``) so that they do not all land in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import line_subtotal
from ..operators.joins import attach_by_key
from ..sources.tables import Tables

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

ITEM_STRUCT = "array<struct<item_id:bigint,product:string,quantity:bigint,unit_price:decimal(10,2),subtotal:decimal(12,2)>>"


def _customer_names(t: Tables) -> DataFrame:
    return t.shop_customers.select("customer_id", F.col("name").alias("customer"))


def order_listing(t: Tables) -> DataFrame:
    """Staff-processed orders, newest first, with customer and staff names."""
    staff = t.accounts.select(F.col("account_id").alias("user_id"),
                              F.col("login_name").alias("processed_by"))
    o = t.shop_orders.filter(F.col("user_id").isNotNull()).join(staff, "user_id")
    return (attach_by_key(o, "customer_id", _customer_names(t))
            .select("order_id", "customer", "processed_by", "total_amount", "status", "created_at")
            .orderBy(F.desc("created_at"), F.desc("order_id")))


def _only(rows: DataFrame, order_ids: DataFrame | None) -> DataFrame:
    """``rows`` of the given orders, or all rows when none are given."""
    return rows if order_ids is None else rows.join(order_ids.select("order_id"), "order_id", "left_semi")


def order_lines(t: Tables, order_ids: DataFrame | None = None) -> DataFrame:
    """Every line whose order and product exist, with names, subtotal and order state."""
    orders = _only(t.shop_orders.select("order_id", "customer_id", "total_amount", "status"), order_ids)
    orders = attach_by_key(orders, "customer_id", _customer_names(t))
    return (t.order_items
            .join(t.products.select("product_id", F.col("name").alias("product")), "product_id")
            .join(orders, "order_id")
            .select("item_id", "order_id", "customer", "product", "quantity", "unit_price",
                    line_subtotal(F.col("quantity"), F.col("unit_price")).alias("subtotal"),
                    "total_amount", "status")
            .orderBy("item_id"))


def nested_items(t: Tables, order_ids: DataFrame | None = None) -> DataFrame:
    """One row per order that has lines: ``order_id, items`` sorted by item id.

    Lines are grouped per order; an order's lines are bounded by what one order
    can hold, so the array is small.
    """
    items = t.order_items
    if order_ids is not None:
        items = items.join(order_ids, "order_id", "left_semi")
    named = items.join(t.products.select("product_id", F.col("name").alias("product")),
                       "product_id", "left")
    line = F.struct(F.col("item_id"), F.col("product"), F.col("quantity"), F.col("unit_price"),
                    line_subtotal(F.col("quantity"), F.col("unit_price")).alias("subtotal"))
    return named.groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("items"))


def with_items(t: Tables, orders: DataFrame, few: bool = True) -> DataFrame:
    """Add the nested ``items`` array to a frame of orders (empty when none).

    With ``few`` the lines are first narrowed to the given orders (worth it
    when they are a small share of all orders); otherwise all lines are
    grouped and the left join keeps the ones needed.
    """
    lines = nested_items(t, orders.select("order_id") if few else None)
    return (orders.join(lines, "order_id", "left")
            .withColumn("items", F.coalesce("items", F.array().cast(ITEM_STRUCT))))


def export_order_documents(t: Tables, order_ids: DataFrame | None = None) -> DataFrame:
    """One nested document per staff-processed order, or per given one (a table with order_id)."""
    staff = t.accounts.select(F.col("account_id").alias("user_id"),
                              F.col("login_name").alias("processed_by"))
    o = _only(t.shop_orders.filter(F.col("user_id").isNotNull()), order_ids).join(staff, "user_id")
    o = attach_by_key(o, "customer_id", _customer_names(t))
    o = o.select("order_id", "customer", "processed_by", "total_amount", "status", "created_at")
    return with_items(t, o, few=order_ids is not None).select("order_id", "customer", "processed_by", "total_amount",
                                   "status", "created_at", "items")


def requested_orders(t: Tables) -> DataFrame:
    """order_id of every order that a status change or a shopper's payment names, in both request logs."""
    asked = [log.filter(F.col("kind").isin("order_status", "pay_my_order")).select(F.col("target_id").alias("order_id"))
             for log in (t.request_log, t.desk_requests)]
    return asked[0].unionAll(asked[1]).dropna().distinct()


def write_order_documents(t: Tables, path: str) -> None:
    """Write one JSON document per staff-processed order, items nested."""
    export_order_documents(t).write.mode("overwrite").json(path)


def invoice_listing(t: Tables) -> DataFrame:
    orders = attach_by_key(t.shop_orders.select("order_id", "customer_id", "total_amount"),
                           "customer_id", _customer_names(t))
    return (t.invoices.join(orders, "order_id")
            .select("invoice_id", "order_id", "customer", "total_amount",
                    F.col("status").alias("invoice_status"), "issued_at", "due_date", "paid_at")
            .orderBy(F.desc("issued_at"), F.desc("invoice_id")))


def revenue_by_status(t: Tables) -> DataFrame:
    return (t.shop_orders.groupBy("status")
            .agg(F.count("*").alias("order_count"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), "status"))


def top_products(t: Tables) -> DataFrame:
    """Units and revenue per product over all lines, cancelled orders included.

    Lines are aggregated per product first (partial aggregation before the
    shuffle), so a product in a tenth of all lines costs no more than others.
    """
    per_product = (t.order_items.groupBy("product_id")
                   .agg(F.sum("quantity").alias("total_sold"),
                        F.sum(line_subtotal(F.col("quantity"), F.col("unit_price")))
                        .alias("total_revenue")))
    names = t.products.select("product_id", F.col("name").alias("product_name"), "category_id")
    cats = t.categories.select("category_id", F.col("name").alias("category"))
    return (per_product.join(names, "product_id")
            .join(cats, "category_id", "left")
            .select("product_id", "product_name", "category",
                    F.col("total_sold").cast("bigint").alias("total_sold"),
                    F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy(F.desc("total_sold"), "product_id"))


def customer_history(t: Tables, customer_name: str) -> DataFrame:
    """Orders of the one customer with this exact name; several matches fail the job."""
    cid = (t.shop_customers.filter(F.col("name") == F.lit(customer_name))
           .select("customer_id").scalar())
    inv = t.invoices.select("order_id", F.col("status").alias("invoice_status"))
    return (t.shop_orders.filter(F.col("customer_id") == cid)
            .join(inv, "order_id", "left")
            .select("order_id", "total_amount", "status", "invoice_status", "created_at")
            .orderBy(F.desc("created_at"), F.desc("order_id")))


def overdue_invoices(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Unpaid invoices past due at ``as_of``, with fractional days overdue."""
    due_ts = F.col("due_date").cast("timestamp")
    inv = t.invoices.filter((F.col("status") == "unpaid") & F.col("due_date").isNotNull()
                            & (due_ts < F.lit(as_of)))
    orders = attach_by_key(t.shop_orders.select("order_id", "customer_id", "total_amount"),
                           "customer_id", _customer_names(t))
    secs = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(due_ts)
    return (inv.join(orders, "order_id")
            .select("invoice_id", "order_id", "customer", "total_amount", "due_date",
                    (secs.cast("double") / 1e6 / 86400.0).alias("days_overdue"))
            .orderBy(F.desc("days_overdue"), "invoice_id"))


def customer_directory(t: Tables) -> DataFrame:
    return (t.shop_customers.select("customer_id", "name", "phone", "email", "address")
            .orderBy("name", "customer_id"))


def orders_of_customers(t: Tables, customer_ids: DataFrame) -> DataFrame:
    """Orders of the given customers with invoice status (``no invoice`` when none)."""
    inv = t.invoices.select("order_id", F.col("status").alias("invoice_status"))
    ids = customer_ids.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return (t.shop_orders.join(ids, "customer_id", "left_semi")
            .join(inv, "order_id", "left")
            .select("customer_id", "order_id", "total_amount", "status",
                    F.coalesce("invoice_status", F.lit("no invoice")).alias("invoice_status"),
                    "created_at")
            .orderBy("customer_id", F.desc("created_at"), F.desc("order_id")))


def customer_value_summary(t: Tables) -> DataFrame:
    """Per customer: orders, spend, first and last order and open balance."""
    inv = t.invoices.select("order_id", F.col("status").alias("inv_status"))
    o = (t.shop_orders.filter(F.col("customer_id").isNotNull())
         .join(inv, "order_id", "left"))
    per = (o.groupBy("customer_id")
           .agg(F.count("*").alias("orders"),
                F.sum(F.when(F.col("status") != "cancelled", F.col("total_amount"))).alias("spend"),
                F.min("created_at").alias("first_order_at"),
                F.max("created_at").alias("last_order_at"),
                F.sum(F.when(F.col("inv_status").isin("unpaid", "overdue"), F.col("total_amount")))
                .alias("open_balance")))
    zero = F.lit(0).cast("decimal(22,2)")
    return (t.shop_customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.col("spend").cast("decimal(22,2)"), zero).alias("spend"),
                    "first_order_at", "last_order_at",
                    F.coalesce(F.col("open_balance").cast("decimal(22,2)"), zero)
                    .alias("open_balance")))


def customer_statements(t: Tables) -> DataFrame:
    """Account statement per customer and month: opening balance, invoiced, paid and closing balance.

    An invoice counts in the month it was issued and again in the month it was
    paid. Invoices are summed per month first, so the running balance sees one
    row per customer and month.
    """
    orders = (t.shop_orders.filter(F.col("customer_id").isNotNull())
              .join(t.shop_customers.select("customer_id"), "customer_id", "left_semi")
              .select("order_id", "customer_id", "total_amount"))
    month = lambda at: F.trunc(F.to_date(at), "month").alias("month")
    none = F.lit(0).cast("decimal(12,2)")
    issued = F.struct(month("issued_at"), F.col("total_amount").alias("invoiced"), none.alias("paid"))
    paid = F.struct(month("paid_at"), none.alias("invoiced"), F.col("total_amount").alias("paid"))
    was_paid = (F.col("status") == "paid") & F.col("paid_at").isNotNull()
    monthly = (t.invoices.filter("status <> 'cancelled'").join(orders, "order_id")
               .select("customer_id", F.inline(F.when(was_paid, F.array(issued, paid)).otherwise(F.array(issued))))
               .groupBy("customer_id", "month").agg(F.sum("invoiced").alias("invoiced"), F.sum("paid").alias("paid")))
    closing = F.sum(F.col("invoiced") - F.col("paid")).over(Window.partitionBy("customer_id").orderBy("month"))
    money = lambda value, name: value.cast("decimal(22,2)").alias(name)
    return (monthly.withColumn("closing", closing)
            .select("customer_id", "month", money(F.col("closing") - F.col("invoiced") + F.col("paid"), "opening"),
                    money(F.col("invoiced"), "invoiced"), money(F.col("paid"), "paid"), money(F.col("closing"), "closing"))
            .orderBy("customer_id", "month"))


def refund_ledger(t: Tables) -> DataFrame:
    """Refunds per day for orders that were cancelled after they had been paid."""
    first_paid = (t.invoices.filter(F.col("paid_at").isNotNull()).groupBy("order_id")
                  .agg(F.min("paid_at").alias("first_paid_at")))
    cancelled = t.shop_orders.filter("status = 'cancelled'").select("order_id")
    return (t.refunds.filter(F.col("refunded_at").isNotNull()).join(cancelled, "order_id", "left_semi")
            .join(first_paid, "order_id").filter("first_paid_at <= cancelled_at")
            .groupBy(F.to_date("refunded_at").alias("refund_date"))
            .agg(F.count("*").alias("refunds"), F.count_distinct("order_id").alias("orders"),
                 F.sum("amount").cast("decimal(22,2)").alias("amount"))
            .orderBy("refund_date"))


def reconcile_refunds(t: Tables) -> DataFrame:
    """Orders with money still owed after cancellation, or with more returned than was paid.

    A payment counts once per order, however many invoices are paid. Refunds that have not gone out
    don't count, and those of unknown orders are excess.
    """
    paid = t.invoices.filter("status = 'paid'").select("order_id", F.lit(True).alias("_paid")).distinct()
    back = (t.refunds.filter("refunded_at is not null and order_id is not null").groupBy("order_id")
            .agg(F.sum("amount").cast("decimal(22,2)").alias("refunded")))
    none = F.lit(0).cast("decimal(22,2)")
    o = (t.shop_orders.select("order_id", "customer_id", "status", "total_amount").join(paid, "order_id", "left")
         .join(back, "order_id", "full")
         .withColumn("paid", F.when(F.col("_paid"), F.col("total_amount")).otherwise(0).cast("decimal(12,2)"))
         .withColumn("refunded", F.coalesce("refunded", none)))
    owed = F.when((F.col("status") == "cancelled") & (F.col("paid") > F.col("refunded")), F.col("paid") - F.col("refunded"))
    excess = F.when(F.col("refunded") > F.col("paid"), F.col("refunded") - F.col("paid"))
    return (o.select("order_id", "customer_id", "paid", "refunded", F.coalesce(owed, none).cast("decimal(22,2)").alias("owed"),
                     F.coalesce(excess, none).cast("decimal(22,2)").alias("excess"))
            .filter("owed <> 0 or excess <> 0").orderBy("order_id"))


def receivables_aging(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Unpaid invoice amounts by days past due at ``as_of``."""
    inv = t.invoices.filter(F.col("status").isin("unpaid", "overdue")).select("order_id", "due_date")
    o = t.shop_orders.select("order_id", "total_amount")
    d = F.datediff(F.lit(as_of).cast("date"), F.col("due_date"))
    bucket = (F.when(F.col("due_date").isNull() | (d <= 0), "not_due")
              .when(d <= 30, "1_30").when(d <= 60, "31_60").when(d <= 90, "61_90")
              .otherwise("over_90"))
    return (inv.join(o, "order_id").groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("invoices"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("amount"))
            .orderBy("bucket"))


def payment_delay_stats(t: Tables) -> DataFrame:
    """Per issue month: paid invoices, mean days to pay, share paid late."""
    paid = t.invoices.filter((F.col("status") == "paid") & F.col("paid_at").isNotNull())
    days = (F.unix_micros("paid_at") - F.unix_micros("issued_at")).cast("double") / 1e6 / 86400.0
    late_edge = F.date_add("due_date", 1).cast("timestamp")
    late = F.when(F.col("due_date").isNotNull(),
                  (F.col("paid_at") >= late_edge).cast("int"))
    return (paid.groupBy(F.trunc(F.to_date("issued_at"), "month").alias("month"))
            .agg(F.count("*").alias("paid_invoices"),
                 F.avg(days).alias("mean_days_to_pay"),
                 F.avg(late).alias("late_share"))
            .orderBy("month"))


# DuckDB statements of what the reports above return (tables as views by name).
ORDER_LISTING_SQL = """
SELECT o.order_id, c.name AS customer, a.login_name AS processed_by, o.total_amount, o.status, o.created_at
FROM shop_orders o JOIN accounts a ON a.account_id = o.user_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
ORDER BY o.created_at DESC, o.order_id DESC
"""

ORDER_LINES_SQL = """
SELECT i.item_id, i.order_id, c.name AS customer, p.name AS product, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(12, 2)) AS subtotal, o.total_amount, o.status
FROM order_items i JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
ORDER BY i.item_id
"""

INVOICE_LISTING_SQL = """
SELECT v.invoice_id, v.order_id, c.name AS customer, o.total_amount, v.status AS invoice_status, v.issued_at,
       v.due_date, v.paid_at
FROM invoices v JOIN shop_orders o USING (order_id) LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
ORDER BY v.issued_at DESC, v.invoice_id DESC
"""

REVENUE_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS order_count, CAST(SUM(total_amount) AS DECIMAL(22, 2)) AS total_revenue
FROM shop_orders GROUP BY status ORDER BY total_revenue DESC, status
"""

TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.name AS product_name, c.name AS category, SUM(i.quantity)::BIGINT AS total_sold,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(22, 2)) AS total_revenue
FROM order_items i JOIN products p USING (product_id) LEFT JOIN categories c ON c.category_id = p.category_id
GROUP BY p.product_id, p.name, c.name
ORDER BY total_sold DESC, p.product_id
"""

OVERDUE_INVOICES_SQL = """
SELECT v.invoice_id, v.order_id, c.name AS customer, o.total_amount, v.due_date,
       (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(CAST(v.due_date AS TIMESTAMP) AT TIME ZONE 'UTC'))
         / 1e6 / 86400.0 AS days_overdue
FROM invoices v JOIN shop_orders o USING (order_id) LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE v.status = 'unpaid' AND v.due_date IS NOT NULL AND v.due_date < DATE '2027-01-01'
ORDER BY days_overdue DESC, v.invoice_id
"""

CUSTOMER_DIRECTORY_SQL = """
SELECT customer_id, name, phone, email, address FROM shop_customers ORDER BY name, customer_id
"""

CUSTOMER_VALUE_SUMMARY_SQL = """
WITH o AS (
  SELECT o.customer_id, COUNT(*) AS orders,
         SUM(o.total_amount) FILTER (WHERE o.status <> 'cancelled') AS spend,
         MIN(o.created_at) AS first_order_at, MAX(o.created_at) AS last_order_at,
         SUM(o.total_amount) FILTER (WHERE v.status IN ('unpaid', 'overdue')) AS open_balance
  FROM shop_orders o LEFT JOIN invoices v USING (order_id)
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id)
SELECT c.customer_id, COALESCE(o.orders, 0)::BIGINT AS orders,
       CAST(COALESCE(o.spend, 0) AS DECIMAL(22, 2)) AS spend, o.first_order_at, o.last_order_at,
       CAST(COALESCE(o.open_balance, 0) AS DECIMAL(22, 2)) AS open_balance
FROM shop_customers c LEFT JOIN o USING (customer_id)
"""

RECEIVABLES_AGING_SQL = """
WITH v AS (
  SELECT o.total_amount, DATE '2027-01-01' - v.due_date AS d, v.due_date
  FROM invoices v JOIN shop_orders o USING (order_id) WHERE v.status IN ('unpaid', 'overdue'))
SELECT CASE WHEN due_date IS NULL OR d <= 0 THEN 'not_due' WHEN d <= 30 THEN '1_30' WHEN d <= 60 THEN '31_60'
            WHEN d <= 90 THEN '61_90' ELSE 'over_90' END AS bucket,
       COUNT(*) AS invoices, CAST(SUM(total_amount) AS DECIMAL(22, 2)) AS amount
FROM v GROUP BY 1 ORDER BY 1
"""

PAYMENT_DELAY_STATS_SQL = """
SELECT CAST(date_trunc('month', issued_at AT TIME ZONE 'UTC') AS DATE) AS month, COUNT(*) AS paid_invoices,
       AVG((epoch_us(paid_at) - epoch_us(issued_at)) / 1e6 / 86400.0) AS mean_days_to_pay,
       AVG(CASE WHEN due_date IS NOT NULL THEN
             CASE WHEN paid_at >= (CAST(due_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') THEN 1.0 ELSE 0.0 END END)
         AS late_share
FROM invoices WHERE status = 'paid' AND paid_at IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def stale_open_orders(t: Tables, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Orders still pending, confirmed or shipped more than ``days`` after they were placed.

    ``age_days`` is the fractional age at ``as_of``; ``idle_days`` the time since
    the last update.  Oldest first.
    """
    ts = F.lit(as_of).cast("timestamp")
    age = (F.unix_micros(ts) - F.unix_micros("created_at")).cast("double") / 1e6 / 86400.0
    idle = (F.unix_micros(ts) - F.unix_micros("updated_at")).cast("double") / 1e6 / 86400.0
    o = t.shop_orders.filter(F.col("status").isin("pending", "confirmed", "shipped") & (F.col("created_at") <= ts))
    o = o.select("order_id", "customer_id", "user_id", "status", "total_amount", "created_at",
                 age.alias("age_days"), idle.alias("idle_days")).filter(F.col("age_days") > days)
    inv = t.invoices.groupBy("order_id").agg(F.min_by("status", "invoice_id").alias("invoice_status"))
    return (o.join(inv, "order_id", "left")
            .select("order_id", "customer_id", "user_id", "status", "invoice_status", "total_amount",
                    "created_at", "age_days", "idle_days")
            .orderBy(F.desc("age_days"), "order_id"))


def invoice_status_conflicts(t: Tables) -> DataFrame:
    """Invoices whose state contradicts their order's.

    Kinds: ``paid_but_cancelled`` (a paid invoice on a cancelled order),
    ``open_on_cancelled`` (an unpaid or overdue invoice that can still be paid on
    a cancelled order), ``unpaid_but_completed`` (a completed order whose invoice
    is unpaid or overdue), ``paid_without_time`` (status paid but no paid_at)
    and ``time_without_paid`` (paid_at set on an invoice not marked paid).
    """
    o = t.shop_orders.select("order_id", F.col("status").alias("order_status"))
    j = t.invoices.join(o, "order_id")
    open_ = F.col("status").isin("unpaid", "overdue")
    kinds = F.array_compact(F.array(
        F.when((F.col("status") == "paid") & (F.col("order_status") == "cancelled"), F.lit("paid_but_cancelled")),
        F.when(open_ & (F.col("order_status") == "cancelled"), F.lit("open_on_cancelled")),
        F.when(open_ & (F.col("order_status") == "completed"), F.lit("unpaid_but_completed")),
        F.when((F.col("status") == "paid") & F.col("paid_at").isNull(), F.lit("paid_without_time")),
        F.when((F.col("status") != "paid") & F.col("paid_at").isNotNull(), F.lit("time_without_paid"))))
    return (j.select("invoice_id", "order_id", F.col("status").alias("invoice_status"), "order_status", "paid_at",
                     F.explode(kinds).alias("conflict"))
            .orderBy("invoice_id", "conflict"))


# DuckDB statement of what the conflict report returns (tables as views by name).
INVOICE_STATUS_CONFLICTS_SQL = """
WITH j AS (SELECT v.invoice_id, v.order_id, v.status AS invoice_status, o.status AS order_status, v.paid_at
           FROM invoices v JOIN shop_orders o USING (order_id))
SELECT * FROM (
  SELECT *, 'paid_but_cancelled' AS conflict FROM j WHERE invoice_status = 'paid' AND order_status = 'cancelled'
  UNION ALL SELECT *, 'open_on_cancelled' FROM j
    WHERE invoice_status IN ('unpaid', 'overdue') AND order_status = 'cancelled'
  UNION ALL SELECT *, 'unpaid_but_completed' FROM j
    WHERE invoice_status IN ('unpaid', 'overdue') AND order_status = 'completed'
  UNION ALL SELECT *, 'paid_without_time' FROM j WHERE invoice_status = 'paid' AND paid_at IS NULL
  UNION ALL SELECT *, 'time_without_paid' FROM j WHERE invoice_status <> 'paid' AND paid_at IS NOT NULL)
ORDER BY invoice_id, conflict
"""

STALE_OPEN_ORDERS_SQL = """
WITH o AS (
  SELECT order_id, customer_id, user_id, status, total_amount, created_at,
         (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(created_at)) / 1e6 / 86400.0 AS age_days,
         (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(updated_at)) / 1e6 / 86400.0 AS idle_days
  FROM shop_orders
  WHERE status IN ('pending', 'confirmed', 'shipped') AND created_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'),
v AS (SELECT order_id, arg_min(status, invoice_id) AS invoice_status FROM invoices GROUP BY 1)
SELECT o.order_id, o.customer_id, o.user_id, o.status, v.invoice_status, o.total_amount, o.created_at,
       o.age_days, o.idle_days
FROM o LEFT JOIN v USING (order_id) WHERE o.age_days > 7
ORDER BY age_days DESC, order_id
"""

CUSTOMER_STATEMENTS_SQL = """
WITH i AS (SELECT o.customer_id, v.issued_at, o.total_amount AS amount,
                  CASE WHEN v.status = 'paid' THEN v.paid_at END AS paid_at
           FROM invoices v JOIN shop_orders o ON o.order_id = v.order_id
           WHERE v.status <> 'cancelled' AND o.customer_id IN (SELECT customer_id FROM shop_customers)),
e AS (SELECT customer_id, date_trunc('month', issued_at AT TIME ZONE 'UTC') AS m, amount AS invoiced, 0 AS paid FROM i
      UNION ALL
      SELECT customer_id, date_trunc('month', paid_at AT TIME ZONE 'UTC'), 0, amount FROM i WHERE paid_at IS NOT NULL),
s AS (SELECT customer_id, CAST(m AS DATE) AS month, SUM(invoiced) AS invoiced, SUM(paid) AS paid FROM e GROUP BY 1, 2),
c AS (SELECT *, SUM(invoiced - paid) OVER (PARTITION BY customer_id ORDER BY month) AS closing FROM s)
SELECT customer_id, month,
       CAST(COALESCE(LAG(closing) OVER (PARTITION BY customer_id ORDER BY month), 0) AS DECIMAL(22, 2)) AS opening,
       CAST(invoiced AS DECIMAL(22, 2)) AS invoiced, CAST(paid AS DECIMAL(22, 2)) AS paid,
       CAST(closing AS DECIMAL(22, 2)) AS closing
FROM c ORDER BY customer_id, month
"""

REFUND_LEDGER_SQL = """
SELECT CAST(r.refunded_at AT TIME ZONE 'UTC' AS DATE) AS refund_date, COUNT(*) AS refunds,
       COUNT(DISTINCT r.order_id) AS orders, CAST(SUM(r.amount) AS DECIMAL(22, 2)) AS amount
FROM refunds r
WHERE r.refunded_at IS NOT NULL
  AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id AND o.status = 'cancelled')
  AND EXISTS (SELECT 1 FROM invoices v WHERE v.order_id = r.order_id AND v.paid_at <= r.cancelled_at)
GROUP BY 1 ORDER BY 1
"""

RECONCILE_REFUNDS_SQL = """
WITH back AS (SELECT order_id, SUM(amount) AS refunded FROM refunds WHERE refunded_at IS NOT NULL GROUP BY 1),
o AS (SELECT COALESCE(o.order_id, b.order_id) AS order_id, o.customer_id, o.status,
             CASE WHEN o.order_id IN (SELECT order_id FROM invoices WHERE status = 'paid') THEN o.total_amount ELSE 0 END AS paid,
             COALESCE(b.refunded, 0) AS refunded
      FROM shop_orders o FULL JOIN back b ON b.order_id = o.order_id),
d AS (SELECT order_id, customer_id, paid::DECIMAL(12, 2) AS paid, refunded::DECIMAL(22, 2) AS refunded,
             CASE WHEN status = 'cancelled' THEN greatest(paid - refunded, 0) ELSE 0 END::DECIMAL(22, 2) AS owed,
             greatest(refunded - paid, 0)::DECIMAL(22, 2) AS excess FROM o)
SELECT * FROM d WHERE owed <> 0 OR excess <> 0 ORDER BY order_id
"""
