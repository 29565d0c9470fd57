"""Audit log and admin dashboard reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import distinct_by, top_distinct
from ..operators.joins import attach_by_key
from ..sources.tables import Tables

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
RANGE_START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def newest_first() -> list:
    return [F.desc("timestamp"), F.desc("log_id")]

PAGE_MAX = 1000


def _with_actor(t: Tables, logs: DataFrame) -> DataFrame:
    """Add ``actor``: the account's login name, or ``(deleted)`` for system or removed users."""
    names = t.accounts.select(F.col("account_id").alias("user_id"), F.col("login_name").alias("actor"))
    return (attach_by_key(logs, "user_id", names)
            .withColumn("actor", F.coalesce("actor", F.lit("(deleted)"))))


def _page(t: Tables, logs: DataFrame, limit: int | None) -> DataFrame:
    if limit is not None and not 0 < limit <= PAGE_MAX:
        raise ValueError(f"an audit page has 1 to {PAGE_MAX} events, not {limit}")
    logs = logs.select("log_id", "user_id", "action", "table_affected", "record_id", "ip_address", "timestamp")
    top = top_distinct(logs, "log_id", newest_first(), limit)
    return (_with_actor(t, top)
            .select("log_id", "actor", "action", "table_affected", "record_id", "ip_address",
                    "timestamp")
            .orderBy(*newest_first()))


def audit_log(t: Tables, limit: int | None = 200) -> DataFrame:
    """The newest audit events (at most 1000; ``None`` for the whole log)."""
    return _page(t, t.audit_logs, limit)


def audit_by_action(t: Tables, action: str = "LOGIN", limit: int | None = 200) -> DataFrame:
    """The newest events of one action; the filter is applied before the limit."""
    return _page(t, t.audit_logs.filter(F.col("action") == F.lit(action.upper())), limit)


def audit_by_user(t: Tables, username: str) -> DataFrame:
    """Every event of one staff user, newest first."""
    ids = (t.accounts.filter((F.col("realm") == "staff") & (F.col("login_name") == F.lit(username)))
           .select(F.col("account_id").alias("user_id")))
    logs = (t.audit_logs.filter(F.col("user_id").isNotNull()).join(ids, "user_id", "left_semi")
            .select("log_id", "action", "table_affected", "record_id", "ip_address", "timestamp"))
    return (distinct_by(logs, "log_id")
            .select("log_id", "action", "table_affected", "record_id", "ip_address", "timestamp")
            .orderBy(*newest_first()))


def audit_by_range(t: Tables, start: dt.datetime = RANGE_START, end: dt.datetime = AS_OF) -> DataFrame:
    """Events in ``[start, end)``; the range filter reaches the Parquet scan."""
    logs = (t.audit_logs.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
            .select("log_id", "user_id", "action", "table_affected", "timestamp"))
    return (_with_actor(t, distinct_by(logs, "log_id"))
            .select("log_id", "actor", "action", "table_affected", "timestamp")
            .orderBy(*newest_first()))


def activity_by_table(t: Tables) -> DataFrame:
    logs = t.audit_logs.filter(F.col("table_affected").isNotNull()).select("log_id", "table_affected", "action")
    return (distinct_by(logs, "log_id").groupBy("table_affected", "action")
            .agg(F.count("*").alias("event_count"))
            .orderBy("table_affected", "action"))


def daily_revenue(t: Tables) -> DataFrame:
    """Orders, gross revenue and completed revenue per UTC day, newest first."""
    o = t.shop_orders
    return (o.groupBy(F.to_date("created_at").alias("sale_date"))
            .agg(F.count("*").alias("orders_placed"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("gross_revenue"),
                 F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("total_amount"))),
                            F.lit(0)).cast("decimal(22,2)").alias("confirmed_revenue"))
            .orderBy(F.desc("sale_date")))


def system_summary(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Ten headline counts as (metric, value) rows; one aggregate per table."""
    ts = F.lit(as_of)
    staff = t.accounts.filter(F.col("realm") == "staff").agg(
        F.count("*").alias("Total Users"), F.count_if(F.col("is_active")).alias("Active Users"))
    products = t.products.agg(F.count("*").alias("Total Products"),
                              F.count_if(F.col("is_active")).alias("Active Products"))
    customers = t.shop_customers.agg(F.count("*").alias("Total Customers"))
    orders = t.shop_orders.agg(F.count("*").alias("Total Orders"),
                               F.count_if(F.col("status") == "completed").alias("Completed Orders"))
    invoices = t.invoices.agg(F.count_if(F.col("status") == "unpaid").alias("Unpaid Invoices"))
    sessions = t.login_sessions.agg(F.count_if(
        (F.col("realm") == "staff") & F.col("is_active") & (F.col("expires_at") > ts))
        .alias("Active Sessions"))
    audit = t.audit_logs.agg(F.count_distinct("log_id").alias("Audit Log Entries"))
    parts = [staff, products, customers, orders, invoices, sessions, audit]
    order = F.array(*[F.lit(name) for part in parts for name in part.columns])
    rows = reduce(DataFrame.unionAll, [part.unpivot([], part.columns, "metric", "value") for part in parts])
    return rows.select("metric", F.col("value").cast("string")).orderBy(F.array_position(order, F.col("metric")))


# DuckDB statements of what the reports above return (tables as views by name).
DAILY_REVENUE_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, COUNT(*) AS orders_placed,
       CAST(SUM(total_amount) AS DECIMAL(22, 2)) AS gross_revenue,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(22, 2)) AS confirmed_revenue
FROM shop_orders GROUP BY 1 ORDER BY 1 DESC
"""

AUDIT_LOG_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs)
SELECT l.log_id, COALESCE(a.login_name, '(deleted)') AS actor, l.action, l.table_affected, l.record_id,
       l.ip_address, l."timestamp"
FROM l LEFT JOIN accounts a ON a.account_id = l.user_id
ORDER BY l."timestamp" DESC, l.log_id DESC LIMIT 200
"""

AUDIT_BY_ACTION_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs WHERE action = 'LOGIN')
SELECT l.log_id, COALESCE(a.login_name, '(deleted)') AS actor, l.action, l.table_affected, l.record_id,
       l.ip_address, l."timestamp"
FROM l LEFT JOIN accounts a ON a.account_id = l.user_id
ORDER BY l."timestamp" DESC, l.log_id DESC LIMIT 200
"""

AUDIT_BY_RANGE_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs
           WHERE "timestamp" >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2027-01-01 00:00:00+00')
SELECT l.log_id, COALESCE(a.login_name, '(deleted)') AS actor, l.action, l.table_affected, l."timestamp"
FROM l LEFT JOIN accounts a ON a.account_id = l.user_id
ORDER BY l."timestamp" DESC, l.log_id DESC
"""

ACTIVITY_BY_TABLE_SQL = """
SELECT table_affected, action, COUNT(DISTINCT log_id) AS event_count
FROM audit_logs WHERE table_affected IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

SYSTEM_SUMMARY_SQL = """
SELECT 'Total Users' AS metric, CAST(COUNT(*) AS VARCHAR) AS value FROM accounts WHERE realm = 'staff'
UNION ALL SELECT 'Active Users', CAST(COUNT(*) AS VARCHAR) FROM accounts WHERE realm = 'staff' AND is_active
UNION ALL SELECT 'Total Products', CAST(COUNT(*) AS VARCHAR) FROM products
UNION ALL SELECT 'Active Products', CAST(COUNT(*) AS VARCHAR) FROM products WHERE is_active
UNION ALL SELECT 'Total Customers', CAST(COUNT(*) AS VARCHAR) FROM shop_customers
UNION ALL SELECT 'Total Orders', CAST(COUNT(*) AS VARCHAR) FROM shop_orders
UNION ALL SELECT 'Completed Orders', CAST(COUNT(*) AS VARCHAR) FROM shop_orders WHERE status = 'completed'
UNION ALL SELECT 'Unpaid Invoices', CAST(COUNT(*) AS VARCHAR) FROM invoices WHERE status = 'unpaid'
UNION ALL SELECT 'Active Sessions', CAST(COUNT(*) AS VARCHAR) FROM login_sessions
  WHERE realm = 'staff' AND is_active AND expires_at > TIMESTAMPTZ '2027-01-01 00:00:00+00'
UNION ALL SELECT 'Audit Log Entries', CAST(COUNT(DISTINCT log_id) AS VARCHAR) FROM audit_logs
"""
