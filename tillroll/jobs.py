"""Entry points of every job as ``fn(spark, location, **params) -> DataFrame``.

``location`` is the folder holding the tables (one Parquet file per table).
Jobs that change tables return their per-request outcome here; the full set
of new table versions is available from the ``plans`` functions (``Outcome``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (access, accounts, all_requests, analytics, audit, carts, catalog, commands, customers, dashboard, integrity,
                    missed, orders, recommendations, requeue, sales, sessions, settings, snapshot, staff, stock)
from .session import checkpoint_dir
from .sources import requests
from .streaming import streams
from .sources.tables import Tables, load_tables


def _t(spark: SparkSession, location: str) -> Tables:
    return load_tables(spark, location)


# ---- stock reports
def product_listing(spark, location, active_only=True): return stock.product_listing(_t(spark, location), active_only)
def low_stock(spark, location, threshold=100): return stock.low_stock(_t(spark, location), threshold)
def category_summary(spark, location): return stock.category_summary(_t(spark, location))
def product_search(spark, location, pattern="tea"): return stock.product_search(_t(spark, location), pattern)
def stock_value(spark, location): return stock.stock_value(_t(spark, location))
def supplier_directory(spark, location): return stock.supplier_directory(_t(spark, location))
def category_directory(spark, location): return stock.category_directory(_t(spark, location))
def discontinued_products(spark, location): return stock.discontinued_products(_t(spark, location))
def shop_catalog(spark, location): return stock.shop_catalog(_t(spark, location))
def browse_catalog(spark, location, category=None, search=""): return stock.browse_catalog(_t(spark, location), category, search)
def catalog_categories(spark, location): return stock.catalog_categories(_t(spark, location))


def supplier_products(spark, location, supplier_name=None):
    """Products of one supplier; by default the uniquely named supplier with the most products."""
    t = _t(spark, location)
    if supplier_name is None:
        supplier_name = _busiest_unique_name(
            t.shop_suppliers, "supplier_id", t.products.groupBy("supplier_id").count())
    return stock.supplier_products(t, supplier_name)


def product_lookup(spark, location, names=None):
    """Catalogue rows of the named products; by default of those that requests target."""
    keys = None if names is None else spark.createDataFrame([(n,) for n in names], "name string")
    return stock.product_lookup(_t(spark, location), keys)


def _busiest_unique_name(entities: DataFrame, key: str, counts: DataFrame) -> str | None:
    unique = entities.groupBy("name").agg(F.count("*").alias("_n"), F.min(key).alias(key)) \
        .filter(F.col("_n") == 1)
    row = (unique.join(counts, key).orderBy(F.desc("count"), key).select("name").first())
    return row[0] if row else None


# ---- stock changes
def apply_restocks(spark, location): return catalog.apply_restocks(_t(spark, location)).result
def add_products(spark, location): return catalog.add_products(_t(spark, location)).result
def set_product_active(spark, location): return catalog.set_product_active(_t(spark, location)).result
def assign_product_images(spark, location): return catalog.assign_product_images(_t(spark, location)).result
def register_images(spark, location): return catalog.register_images(_t(spark, location)).result
def catalogue_image_uploads(spark, location): return catalog.catalogue_image_uploads(_t(spark, location)).result
def extend_image_library(spark, location): return catalog.extend_image_library(_t(spark, location)).result
def book_deliveries(spark, location): return catalog.book_deliveries(_t(spark, location)).result
def image_library(spark, location): return catalog.image_library(_t(spark, location))
def assign_identities(spark, location): return catalog.assign_identities(_t(spark, location))
def stock_movement_ledger(spark, location): return catalog.stock_movement_ledger(_t(spark, location))


# ---- sales reports
def order_listing(spark, location): return sales.order_listing(_t(spark, location))
def invoice_listing(spark, location): return sales.invoice_listing(_t(spark, location))
def revenue_by_status(spark, location): return sales.revenue_by_status(_t(spark, location))
def top_products(spark, location): return sales.top_products(_t(spark, location))
def overdue_invoices(spark, location, as_of=sales.AS_OF): return sales.overdue_invoices(_t(spark, location), as_of)
def merge_duplicate_customers(spark, location): return customers.merge_duplicate_customers(_t(spark, location)).result
def customer_directory(spark, location): return sales.customer_directory(_t(spark, location))
def export_order_documents(spark, location): return sales.export_order_documents(_t(spark, location))
def customer_statements(spark, location): return sales.customer_statements(_t(spark, location))
def refund_ledger(spark, location): return sales.refund_ledger(_t(spark, location))
def reconcile_refunds(spark, location): return sales.reconcile_refunds(_t(spark, location))
def lost_sales(spark, location): return missed.lost_sales(_t(spark, location))
def shop_funnel(spark, location): return missed.shop_funnel(_t(spark, location))
def customer_value_summary(spark, location): return sales.customer_value_summary(_t(spark, location))
def receivables_aging(spark, location, as_of=sales.AS_OF): return sales.receivables_aging(_t(spark, location), as_of)
def payment_delay_stats(spark, location): return sales.payment_delay_stats(_t(spark, location))


def _order_ids(spark, order_ids):
    return spark.createDataFrame([(i,) for i in order_ids], "order_id long")


def order_lines(spark, location, order_ids=None):
    """Order lines with names, of all orders or of the listed ones."""
    return sales.order_lines(_t(spark, location), None if order_ids is None else _order_ids(spark, order_ids))


def order_lookup(spark, location, order_ids=None):
    """Nested documents of the listed orders; by default those that requests and payments name."""
    t = _t(spark, location)
    asked = sales.requested_orders(t) if order_ids is None else _order_ids(spark, order_ids)
    return sales.export_order_documents(t, asked)


def customer_history(spark, location, customer_name=None):
    """One customer's orders; by default the uniquely named customer with the most orders."""
    t = _t(spark, location)
    if customer_name is None:
        customer_name = _busiest_unique_name(
            t.shop_customers, "customer_id", t.shop_orders.groupBy("customer_id").count())
    return sales.customer_history(t, customer_name)


def customer_orders(spark, location):
    """Orders of the customers behind allowed my_orders requests."""
    t = _t(spark, location)
    asked = access.authorized_kind(t, ("my_orders",)).filter(
        (F.col("verdict") == "allowed") & (F.col("realm") == "customer"))
    return sales.orders_of_customers(t, asked.select("customer_id"))


def customer_order_documents(spark, location):
    """Nested documents of the orders shoppers paid for, when the order is theirs."""
    t = _t(spark, location)
    asked = access.authorized_kind(t, ("pay_my_order",)).filter(F.col("verdict") == "allowed")
    pairs = asked.select("customer_id", F.col("target_id").alias("order_id")).dropna().distinct()
    own = sales.orders_of_customers(t, pairs.select("customer_id")).join(pairs, ["customer_id", "order_id"],
                                                                           "left_semi")
    docs = sales.with_items(t, own)
    return docs.select("customer_id", "order_id", "total_amount", "status", "invoice_status", "created_at",
                       "items").orderBy("customer_id", "order_id")


# ---- order processing
def recompute_order_totals(spark, location): return orders.recompute_order_totals(_t(spark, location)).result
def price_order_lines(spark, location): return orders.price_order_lines(_t(spark, location))
def check_order_stock(spark, location): return orders.check_order_stock(_t(spark, location))
def process_staff_orders(spark, location): return orders.process_staff_orders(_t(spark, location)).result
def process_checkouts(spark, location): return orders.process_checkouts(_t(spark, location)).result
def admit_all_orders(spark, location): return orders.admit_all_orders(_t(spark, location)).result
def apply_order_status_changes(spark, location): return orders.apply_order_status_changes(_t(spark, location)).result
def restock_cancelled_orders(spark, location): return orders.restock_cancelled_orders(_t(spark, location)).result
def issue_invoices(spark, location): return orders.issue_invoices(_t(spark, location)).result
def settle_invoice_payments(spark, location): return orders.settle_invoice_payments(_t(spark, location)).result
def settle_customer_payments(spark, location): return all_requests.settle_customer_payments(_t(spark, location)).result
def apply_all_requests(spark, location): return all_requests.apply_all_requests(_t(spark, location)).result
def request_requeue(spark, location): return requeue.request_requeue(_t(spark, location)).result
def audit_data_changes(spark, location): return snapshot.audit_data_changes(_t(spark, location)).result
def write_next_snapshot(spark, location): return snapshot.next_snapshot(_t(spark, location)).result


# ---- carts
def replay_carts(spark, location): return carts.replay_carts(_t(spark, location)).result
def cart_totals(spark, location): return carts.cart_totals(_t(spark, location))
def adopt_guest_carts(spark, location): return carts.adopt_guest_carts(_t(spark, location)).result


# ---- accounts and access
def user_listing(spark, location, order="id"): return accounts.user_listing(_t(spark, location), order)
def user_lookup(spark, location): return accounts.user_lookup(_t(spark, location))
def active_users(spark, location): return accounts.active_users(_t(spark, location))
def users_per_role(spark, location): return accounts.users_per_role(_t(spark, location))
def role_permissions(spark, location): return accounts.role_permissions(_t(spark, location))
def login_activity(spark, location): return accounts.login_activity(_t(spark, location))
def staff_activity(spark, location): return accounts.staff_activity(_t(spark, location))
def apply_account_commands(spark, location): return staff.apply_account_commands(_t(spark, location)).result
def signup_customers(spark, location): return staff.signup_customers(_t(spark, location)).result
def sync_staff_roster(spark, location): return staff.sync_staff_roster(_t(spark, location)).result
def delete_with_references(spark, location, cutoff=staff.PURGE_CUTOFF):
    return staff.delete_with_references(_t(spark, location), cutoff).result


def authorize_requests(spark, location): return access.authorize_requests(_t(spark, location))
def validate_customer_sessions(spark, location): return access.validate_customer_sessions(_t(spark, location))
def validate_staff_sessions(spark, location): return access.validate_staff_sessions(_t(spark, location))
def stale_open_orders(spark, location): return sales.stale_open_orders(_t(spark, location))
def invoice_status_conflicts(spark, location): return sales.invoice_status_conflicts(_t(spark, location))
def validate_commands(spark, location): return commands.validate_commands(_t(spark, location))
def ingest_request_log(spark, location): return requests.ingest_request_log(_t(spark, location))


# ---- sessions
def process_logins(spark, location): return sessions.process_logins(_t(spark, location)).result
def apply_logouts(spark, location): return sessions.apply_logouts(_t(spark, location)).result
def sweep_expired_sessions(spark, location, as_of=sessions.AS_OF):
    return sessions.sweep_expired_sessions(_t(spark, location), as_of).result

def revoke_sessions(spark, location): return sessions.revoke_sessions(_t(spark, location)).result
def active_sessions(spark, location, as_of=sessions.AS_OF): return sessions.active_sessions(_t(spark, location), as_of)
def session_audit_events(spark, location): return sessions.session_audit_events(_t(spark, location))
def failed_login_bursts(spark, location): return sessions.failed_login_bursts(_t(spark, location))
def session_concurrency_peaks(spark, location): return sessions.session_concurrency_peaks(_t(spark, location))
def account_ip_spread(spark, location): return sessions.account_ip_spread(_t(spark, location))


# ---- audit and dashboard
def audit_log(spark, location, limit=200): return audit.audit_log(_t(spark, location), limit)
def audit_by_action(spark, location, action="LOGIN", limit=200): return audit.audit_by_action(_t(spark, location), action, limit)
def audit_by_range(spark, location, start=audit.RANGE_START, end=audit.AS_OF): return audit.audit_by_range(_t(spark, location), start, end)
def activity_by_table(spark, location): return audit.activity_by_table(_t(spark, location))
def daily_revenue(spark, location): return audit.daily_revenue(_t(spark, location))
def system_summary(spark, location, as_of=audit.AS_OF): return audit.system_summary(_t(spark, location), as_of)
def activity_feed(spark, location, role="Admin", limit=20): return dashboard.activity_feed(_t(spark, location), role, limit)
def feed_ages(spark, location, as_of=dashboard.AS_OF, role="Admin", limit=20):
    return dashboard.feed_ages(_t(spark, location), as_of, role, limit)


def config_listing(spark, location):
    """Every setting of the shop with the name of its last editor."""
    return settings.config_listing(spark.read.parquet(f"{location}/system_config.parquet"), _t(spark, location).accounts)


def config_value(spark, location, key="session_ttl_hours"):
    """The value of one setting, as zero or one row."""
    return settings.config_value(_t(spark, location).system_config, key)


def update_config(spark, location): return settings.apply_setting_requests(_t(spark, location)).result


def audit_by_user(spark, location, username=None):
    """One staff user's audit events; by default the user with the most events."""
    t = _t(spark, location)
    if username is None:
        top = (t.audit_logs.filter(F.col("user_id").isNotNull()).groupBy("user_id").count()
               .join(t.accounts.filter(F.col("realm") == "staff")
                     .select(F.col("account_id").alias("user_id"), "login_name"), "user_id")
               .orderBy(F.desc("count"), "user_id").select("login_name").first())
        username = top[0] if top else ""
    return audit.audit_by_user(t, username)


# ---- integrity
def check_row_rules(spark, location): return integrity.check_row_rules(_t(spark, location))
def check_unique_keys(spark, location): return integrity.check_unique_keys(_t(spark, location))
def check_foreign_keys(spark, location): return integrity.check_foreign_keys(_t(spark, location))
def check_audit_json(spark, location): return integrity.check_audit_json(_t(spark, location))
def integrity_report(spark, location): return integrity.integrity_report(_t(spark, location))
def conform_tables(spark, location): return integrity.conform_tables(_t(spark, location))


# ---- analytics
def approx_daily_buyers(spark, location): return analytics.approx_daily_buyers(_t(spark, location))
def order_value_quantiles(spark, location): return analytics.order_value_quantiles(_t(spark, location))
def product_heavy_hitters(spark, location): return analytics.product_heavy_hitters(_t(spark, location))
def basket_pairs(spark, location): return analytics.basket_pairs(_t(spark, location))
def cohort_retention(spark, location): return analytics.cohort_retention(_t(spark, location))
def late_payment_risk(spark, location, as_of=analytics.AS_OF): return analytics.late_payment_risk(_t(spark, location), as_of)
def restock_demand_forecast(spark, location): return analytics.restock_demand_forecast(_t(spark, location))
def recommend_products(spark, location): return recommendations.recommend_products(_t(spark, location))
def supplier_reorder_plan(spark, location): return analytics.supplier_reorder_plan(_t(spark, location))


# ---- streams
def _work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream run under the session's shared checkpoint folder."""
    import uuid
    root = checkpoint_dir(spark)
    if root is None:
        raise RuntimeError("streams need spark.checkpoint.dir (a folder on shared storage)")
    return f"{root.rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def stream_activity_feed(spark, location): return streams.stream_activity_feed(spark, location, _work_dir(spark, "activity_feed"))
def stream_sessions(spark, location): return streams.stream_sessions(spark, location, _work_dir(spark, "sessions"))
def stream_order_status(spark, location): return streams.stream_order_status(spark, location, _work_dir(spark, "order_status"))
def stream_carts(spark, location): return streams.stream_carts(spark, location, _work_dir(spark, "carts"))
def stream_request_health(spark, location): return streams.stream_request_health(spark, location, _work_dir(spark, "request_health"))
def stream_hourly_demand(spark, location): return streams.stream_hourly_demand(spark, location, _work_dir(spark, "hourly_demand"))
