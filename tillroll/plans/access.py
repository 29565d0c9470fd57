"""Session resolution and permission checks over the request log.

Every request's bearer token is resolved to the session that was valid when
the request arrived.  Public requests and requests without a token skip the
session join entirely, so the join shuffles only tokens that can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.requests import CART_KINDS, PUBLIC_KINDS, distinct_requests, module_key
from ..sources.tables import Tables

MODULES = ("admin", "sales", "stock", "view")


def is_public(kind) -> F.Column:
    return kind.isin(*PUBLIC_KINDS) | kind.startswith("cart_")


def resolve_sessions(sessions: DataFrame, requests: DataFrame, at: str = "received_at") -> DataFrame:
    """For each request with a token, the session valid at time ``at`` (latest created if several).

    Returns ``request_id, session_id, account_id``.  The join is on
    ``(realm, token)`` with the validity window as a residual condition; the
    pick of the latest session is an aggregate on ``request_id`` with a
    map-side partial step, so a token shared by many requests does not gather
    in one task.
    """
    s = sessions.select(F.col("realm").alias("s_realm"), F.col("token_hash"), "session_id",
                        "account_id", F.col("created_at").alias("s_created"),
                        F.col("expires_at").alias("s_expires"))
    r = requests.filter(F.col("token").isNotNull()).select("request_id", "realm", "token", at)
    cond = ((r.realm == s.s_realm) & (r.token == s.token_hash)
            & (s.s_created <= r[at]) & (r[at] < s.s_expires))
    m = r.join(s, cond)
    best = F.max_by(F.struct("session_id", "account_id"), F.struct("s_created", "session_id"))
    return (m.groupBy("request_id").agg(best.alias("s"))
            .select("request_id", "s.session_id", "s.account_id"))


def authorize(t: Tables, requests: DataFrame) -> DataFrame:
    """Verdict per request: public, unauthenticated, allowed or forbidden.

    ``requests`` needs request_id, realm, token, kind, module and received_at
    (one row per request).  Output adds ``account_id``, ``customer_id``
    (customer realm), ``role_name`` and ``verdict`` to the request's columns.

    The requests are moved once, to the sessions of their token: each token has one row with all its sessions,
    from which every request picks the latest valid one. Rows that need no session (public kinds, no
    token) get a join key of their own request id, which spreads them over all
    tasks and can never match, instead of all hashing to one task as null keys
    would.
    """
    cols = requests.columns
    pub = is_public(F.col("kind"))
    needs = ~pub & F.col("token").isNotNull()
    r = requests.withColumn("_needs", needs).withColumn(
        "_tok", F.when(needs, F.col("token")).otherwise(F.concat(F.lit("~"), F.col("request_id").cast("string"))))
    s = t.login_sessions.groupBy(F.col("realm").alias("s_realm"), "token_hash").agg(F.collect_list(F.struct(
        "created_at", "session_id", "account_id", "expires_at")).alias("_sessions"))
    valid = F.filter("_sessions", lambda x: (x["created_at"] <= F.col("received_at")) & (F.col("received_at") < x["expires_at"]))
    picked = (r.join(s, (r.realm == s.s_realm) & (r._tok == s.token_hash) & r._needs, "left")
              .select(*cols, F.array_max(valid)["account_id"].alias("_sess_account")))
    accts = t.accounts.select(F.col("account_id").alias("_sess_account"), F.col("account_id"),
                              "role_id", F.col("customer_id").alias("a_customer_id"))
    roles = t.staff_roles.select("role_id", "role_name", "can_admin", "can_sales", "can_stock", "can_view")
    j = picked.join(accts, "_sess_account", "left").join(roles, "role_id", "left")
    mod = module_key(F.col("module"))
    flag = (F.when(mod == "admin", F.col("can_admin")).when(mod == "sales", F.col("can_sales"))
            .when(mod == "stock", F.col("can_stock")).when(mod == "view", F.col("can_view")))
    verdict = (F.when(pub, "public")
               .when(F.col("account_id").isNull(), "unauthenticated")
               .when(F.col("realm") == "customer", "allowed")
               .when(F.col("realm") != "staff", "forbidden")
               .when(F.col("module").isNull(), "allowed")
               .when(F.coalesce(flag, F.lit(False)), "allowed")
               .otherwise("forbidden"))
    signed_in = ~pub & F.col("account_id").isNotNull()
    return j.select(*cols,
                    F.when(signed_in, F.col("account_id")).alias("account_id"),
                    F.when(signed_in & (F.col("realm") == "customer"), F.col("a_customer_id")).alias("customer_id"),
                    F.when(signed_in & (F.col("realm") == "staff"), F.col("role_name")).alias("role_name"),
                    verdict.alias("verdict"))


def authorize_requests(t: Tables) -> DataFrame:
    """Verdict for every distinct request in the log."""
    r = distinct_requests(t, cols=["request_id", "realm", "token", "kind", "module", "received_at"])
    return (authorize(t, r).select("request_id", "realm", "account_id", "role_name", "verdict")
            .orderBy("request_id"))


def authorized_kind(t: Tables, kinds: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct requests of ``kinds`` with their verdict, account and body columns."""
    cols = ["request_id", "realm", "token", "kind", "module", "received_at", "ts", "target_id",
            "client_ip", "cart_id", "body", *extra]
    r = distinct_requests(t, kinds, cols)
    return authorize(t, r)


def denial(verdict_col: str = "verdict") -> F.Column:
    """The reject reason for a request that failed the permission check, else null."""
    v = F.col(verdict_col)
    return F.when(v.isin("unauthenticated", "forbidden"), v)


def validate_customer_sessions(t: Tables) -> DataFrame:
    """Resolve shopper profile requests to account and customer details."""
    r = distinct_requests(t, ("customer_me",)).filter(F.col("realm") == "customer")
    sess = resolve_sessions(t.login_sessions, r.select("request_id", "realm", "token", "received_at"))
    accts = t.accounts.filter(F.col("realm") == "customer").select(
        "account_id", "customer_id", F.col("login_name").alias("email"))
    cust = t.shop_customers.select("customer_id", "name", "phone")
    return (sess.join(accts, "account_id").join(cust, "customer_id")
            .select("request_id", "account_id", "customer_id", "email", "name", "phone")
            .orderBy("request_id"))


def validate_staff_sessions(t: Tables) -> DataFrame:
    """Resolve staff profile requests to the user, role and permission flags behind the token.

    The session must be valid when the request arrived; accounts whose role is
    missing give no row.
    """
    r = distinct_requests(t, ("me",), ["request_id", "realm", "token", "received_at"]) \
        .filter(F.col("realm") == "staff")
    sess = resolve_sessions(t.login_sessions, r)
    accts = t.accounts.filter(F.col("realm") == "staff").select(
        "account_id", F.col("login_name").alias("username"), "role_id", "is_active")
    roles = t.staff_roles.select("role_id", "role_name", "can_admin", "can_sales", "can_stock", "can_view")
    return (sess.join(accts, "account_id").join(roles, "role_id")
            .select("request_id", F.col("account_id").alias("user_id"), "username", "role_name", "can_admin",
                    "can_sales", "can_stock", "can_view", "is_active")
            .orderBy("request_id"))


__all__ = ["authorize", "authorize_requests", "authorized_kind", "denial", "resolve_sessions",
           "validate_customer_sessions", "validate_staff_sessions", "CART_KINDS", "MODULES"]


# DuckDB statement of what the shopper profile lookup returns (tables as views by name).
VALIDATE_CUSTOMER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, realm, token, received_at FROM request_log
           WHERE kind = 'customer_me' AND realm = 'customer'),
s AS (SELECT r.request_id, s.account_id FROM r JOIN login_sessions s
        ON s.realm = r.realm AND s.token_hash = r.token AND s.created_at <= r.received_at
       AND r.received_at < s.expires_at
      QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY s.created_at DESC, s.session_id DESC) = 1)
SELECT s.request_id, a.account_id, a.customer_id, a.login_name AS email, c.name, c.phone
FROM s JOIN accounts a ON a.account_id = s.account_id AND a.realm = 'customer'
JOIN shop_customers c ON c.customer_id = a.customer_id
ORDER BY s.request_id
"""
