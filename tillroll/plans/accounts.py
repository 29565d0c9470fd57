"""Staff account reports: user lists, roles, permissions and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.dedup import distinct_by
from ..sources.tables import Tables


def staff_accounts(t: Tables) -> DataFrame:
    """Staff-realm accounts with their role (accounts whose role is missing are left out)."""
    roles = t.staff_roles.select("role_id", "role_name", "can_admin", "can_sales", "can_stock",
                                 "can_view")
    return t.accounts.filter(F.col("realm") == "staff").join(roles, "role_id")


def user_listing(t: Tables, order: str = "id") -> DataFrame:
    """Staff users with role, active flag, creation time and last login."""
    u = staff_accounts(t).select(F.col("account_id").alias("user_id"),
                                 F.col("login_name").alias("username"), "role_name", "is_active",
                                 "created_at", "last_login")
    if order == "role":
        return u.orderBy("role_name", "username", "user_id")
    if order != "id":
        raise ValueError("order must be 'id' or 'role'")
    return u.orderBy("user_id")


def user_lookup(t: Tables, usernames: DataFrame | None = None) -> DataFrame:
    """Full permission profile of the named staff users.

    By default the names are the usernames of staff login attempts in the log.
    """
    if usernames is None:
        body = J.parse_object(F.col("body"))
        usernames = (t.request_log
                     .filter((F.col("kind") == "login") & (F.col("realm") == "staff"))
                     .select(J.json_string(body, "username").alias("login_name"))
                     .filter(F.col("login_name").isNotNull()))
    else:
        usernames = usernames.select(F.col("username").alias("login_name"))
    return (staff_accounts(t).join(usernames, "login_name", "left_semi")
            .select(F.col("account_id").alias("user_id"), F.col("login_name").alias("username"),
                    "role_name", "can_admin", "can_sales", "can_stock", "can_view", "is_active",
                    "last_login")
            .orderBy("user_id"))


def active_users(t: Tables) -> DataFrame:
    return (staff_accounts(t).filter(F.col("is_active"))
            .select(F.col("account_id").alias("user_id"), F.col("login_name").alias("username"),
                    "role_name", "last_login", "role_id")
            .orderBy("role_id", "username", "user_id").drop("role_id"))


def users_per_role(t: Tables) -> DataFrame:
    per_role = (t.accounts.filter(F.col("realm") == "staff").groupBy("role_id")
                .agg(F.count("*").alias("total_users"),
                     F.count_if(F.col("is_active")).alias("active_users")))
    return (t.staff_roles.select("role_id", "role_name").join(per_role, "role_id", "left")
            .select("role_name", F.coalesce("total_users", F.lit(0)).cast("bigint").alias("total_users"),
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
                    "role_id")
            .orderBy("role_id").drop("role_id"))


def role_permissions(t: Tables) -> DataFrame:
    return (t.staff_roles.select("role_id", "role_name",
                                 F.col("can_admin").alias("admin_module"),
                                 F.col("can_sales").alias("sales_module"),
                                 F.col("can_stock").alias("stock_module"),
                                 F.col("can_view").alias("view_module"))
            .orderBy("role_id"))


def login_activity(t: Tables) -> DataFrame:
    """Recorded logins per staff user, most first.

    Copies are removed per ``log_id`` after filtering to LOGIN rows, so only
    login events are shuffled.
    """
    logins = distinct_by(t.audit_logs.filter((F.col("action") == "LOGIN") & F.col("user_id").isNotNull())
                         .select("log_id", "user_id", "timestamp"), "log_id")
    per_user = (logins.groupBy("user_id")
                .agg(F.count("*").alias("total_logins"), F.max("timestamp").alias("last_login_recorded")))
    users = staff_accounts(t).select(F.col("account_id").alias("user_id"),
                                     F.col("login_name").alias("username"), "role_name")
    return (per_user.join(users, "user_id")
            .select("username", "role_name", "total_logins", "last_login_recorded")
            .orderBy(F.desc("total_logins"), "username"))


def staff_activity(t: Tables) -> DataFrame:
    """Orders processed per staff user, users without orders included."""
    per_user = (t.shop_orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count("*").alias("orders_processed"),
                     F.sum("total_amount").cast("decimal(22,2)").alias("total_value_handled"),
                     F.max("created_at").alias("last_order_at")))
    users = staff_accounts(t).select(F.col("account_id").alias("user_id"),
                                     F.col("login_name").alias("username"), "role_name")
    return (users.join(per_user, "user_id", "left")
            .select("user_id", "username", "role_name",
                    F.coalesce("orders_processed", F.lit(0)).cast("bigint").alias("orders_processed"),
                    "total_value_handled", "last_order_at")
            .orderBy(F.desc("orders_processed"), "user_id"))


# DuckDB statements of what the reports above return (tables as views by name).
USER_LISTING_SQL = """
SELECT a.account_id AS user_id, a.login_name AS username, r.role_name, a.is_active, a.created_at, a.last_login
FROM accounts a JOIN staff_roles r USING (role_id) WHERE a.realm = 'staff' ORDER BY user_id
"""

ACTIVE_USERS_SQL = """
SELECT a.account_id AS user_id, a.login_name AS username, r.role_name, a.last_login
FROM accounts a JOIN staff_roles r USING (role_id) WHERE a.realm = 'staff' AND a.is_active
ORDER BY r.role_id, username, user_id
"""

USERS_PER_ROLE_SQL = """
SELECT r.role_name, COUNT(a.account_id) AS total_users, COUNT(a.account_id) FILTER (WHERE a.is_active) AS active_users
FROM staff_roles r LEFT JOIN accounts a ON a.role_id = r.role_id AND a.realm = 'staff'
GROUP BY r.role_id, r.role_name ORDER BY r.role_id
"""

ROLE_PERMISSIONS_SQL = """
SELECT role_id, role_name, can_admin AS admin_module, can_sales AS sales_module, can_stock AS stock_module,
       can_view AS view_module
FROM staff_roles ORDER BY role_id
"""

LOGIN_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT log_id, user_id, "timestamp" FROM audit_logs WHERE action = 'LOGIN' AND user_id IS NOT NULL)
SELECT a.login_name AS username, r.role_name, COUNT(*) AS total_logins, MAX(l."timestamp") AS last_login_recorded
FROM l JOIN accounts a ON a.account_id = l.user_id AND a.realm = 'staff' JOIN staff_roles r USING (role_id)
GROUP BY a.login_name, r.role_name ORDER BY total_logins DESC, username
"""

STAFF_ACTIVITY_SQL = """
SELECT a.account_id AS user_id, a.login_name AS username, r.role_name, COUNT(o.order_id) AS orders_processed,
       CAST(SUM(o.total_amount) AS DECIMAL(22, 2)) AS total_value_handled, MAX(o.created_at) AS last_order_at
FROM accounts a JOIN staff_roles r USING (role_id) LEFT JOIN shop_orders o ON o.user_id = a.account_id
WHERE a.realm = 'staff'
GROUP BY a.account_id, a.login_name, r.role_name ORDER BY orders_processed DESC, user_id
"""
