"""Account administration: staff commands, shopper signup, roster sync, purges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.identity import next_id, number_rows
from ..operators.latest import first_reason, last_per_key
from ..session import cut_lineage
from ..sources.tables import Tables
from .catalog import Outcome, requests_of
from .sessions import revoke_sessions

PURGE_CUTOFF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def apply_account_commands(t: Tables) -> Outcome:
    """Add users, change roles and enable or disable users, in request order."""
    r = requests_of(t, ("add_user", "set_role", "set_user_active"))
    obj = F.col("obj")
    roles = t.staff_roles.select(F.col("role_name").alias("_role"), F.col("role_id").alias("_role_id"))
    r = r.withColumn("_role", J.json_string(obj, "role_name")).join(roles, "_role", "left")
    r = r.withColumn("_username", J.json_string(obj, "username"))
    staff = t.accounts.filter(F.col("realm") == "staff")
    taken = staff.select(F.col("login_name").alias("_username")).distinct().withColumn("_taken", F.lit(True))
    known = staff.select(F.col("account_id").alias("target_id")).withColumn("_known", F.lit(True))
    r = r.join(taken, "_username", "left").join(known, "target_id", "left")
    is_add = F.col("kind") == "add_user"
    pre = first_reason(("unauthenticated", F.col("verdict") == "unauthenticated"),
                       ("forbidden", F.col("verdict") == "forbidden"),
                       ("bad_request", F.col("rule").isNotNull()),
                       ("unknown_role", (F.col("kind") != "set_user_active") & F.col("_role_id").isNull()),
                       ("username_taken", is_add & F.col("_taken").isNotNull()))
    r = cut_lineage(r.withColumn("pre", pre))
    # Among add_user requests that pass, the first per username wins; later ones find it taken.
    adds = r.filter(is_add & F.col("pre").isNull())
    first_add = adds.groupBy("_username").agg(F.min("request_id").alias("_first"))
    added = (adds.join(first_add, "_username").filter(F.col("request_id") == F.col("_first"))
             .select("request_id", "_username", "_role_id", "received_at", "obj"))
    added = cut_lineage(number_rows(added, "request_id", "new_account_id", next_id(t.accounts, "account_id")))
    r = r.join(added.select("request_id", F.lit(True).alias("_won")), "request_id", "left")
    # A set_* request may target an account added by an earlier request of this run.
    new_ids = added.select(F.col("new_account_id").alias("target_id"), F.col("request_id").alias("_added_by"))
    r = r.join(new_ids, "target_id", "left")
    reason = F.coalesce(
        "pre",
        F.when(is_add & F.col("_won").isNull(), F.lit("username_taken")),
        F.when(~is_add & F.col("_known").isNull()
               & ~F.coalesce(F.col("_added_by") < F.col("request_id"), F.lit(False)), F.lit("unknown_user")))
    d = cut_lineage(r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    result = d.select("request_id", "kind",
                      F.when(~is_add, F.col("target_id")).alias("target_account_id"),
                      "accepted", "reason").orderBy("request_id")
    new_accounts = added.select(
        F.col("new_account_id").alias("account_id"), F.lit("staff").alias("realm"),
        F.col("_username").alias("login_name"),
        J.json_string(F.col("obj"), "password_hash").alias("password_hash"),
        F.col("_role_id").alias("role_id"), F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(True).alias("is_active"), F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("last_login"))
    accounts = t.accounts.unionByName(new_accounts)
    acc = d.filter("accepted")
    role_set = last_per_key(acc.filter(F.col("kind") == "set_role").select("target_id", "request_id", "_role_id"),
                            ["target_id"], "request_id", ["_role_id"])
    flag_set = last_per_key(acc.filter(F.col("kind") == "set_user_active")
                            .select("target_id", "request_id", J.json_bool(F.col("obj"), "is_active").alias("_flag")),
                            ["target_id"], "request_id", ["_flag"])
    accounts = (accounts.join(role_set.withColumnRenamed("target_id", "account_id"), "account_id", "left")
                .join(flag_set.withColumnRenamed("target_id", "account_id"), "account_id", "left")
                .withColumn("role_id", F.coalesce("_role_id", "role_id"))
                .withColumn("is_active", F.coalesce("_flag", "is_active"))
                .select(*t.accounts.columns))
    # An account that is enabled again later has still lost the sessions it had.
    disabled = (acc.filter((F.col("kind") == "set_user_active") & ~J.json_bool(F.col("obj"), "is_active"))
                .select(F.col("target_id").alias("account_id")))
    sessions = revoke_sessions(t, t.accounts.join(disabled, "account_id", "left_semi")
                               .withColumn("is_active", F.lit(False))).tables["login_sessions"]
    return Outcome(result, {"accounts": accounts, "login_sessions": sessions,
                            "added_users": added.select("request_id", F.col("new_account_id").alias("account_id"))})


def signup_customers(t: Tables) -> Outcome:
    """Register shopper accounts, linking to or creating customers, with a 24-hour session."""
    r = requests_of(t, "signup")
    obj = F.col("obj")
    r = r.withColumn("_email", J.json_string(obj, "email"))
    taken = (t.accounts.filter(F.col("realm") == "customer").select(F.col("login_name").alias("_email"))
             .distinct().withColumn("_taken", F.lit(True)))
    match = (t.shop_customers.filter(F.col("email").isNotNull())
             .groupBy(F.col("email").alias("_email")).agg(F.min("customer_id").alias("_match")))
    r = r.join(taken, "_email", "left").join(match, "_email", "left")
    pre = first_reason(("bad_request", F.col("rule").isNotNull()),
                       ("email_taken", F.col("_taken").isNotNull()),
                       ("email_too_long", F.col("_match").isNull() & (F.char_length("_email") > 150)))
    r = cut_lineage(r.withColumn("pre", pre))
    first = (r.filter(F.col("pre").isNull()).groupBy("_email").agg(F.min("request_id").alias("request_id"))
             .withColumn("_won", F.lit(True)).drop("_email"))
    r = r.join(first, "request_id", "left")
    reason = F.coalesce("pre", F.when(F.col("_won").isNull(), F.lit("email_taken")))
    d = cut_lineage(r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    acc = F.col("accepted")
    result = d.select("request_id", "accepted", "reason",
                      F.when(acc, F.col("_match")).alias("linked_customer_id"),
                      F.when(acc, F.col("_match").isNull()).alias("new_customer")).orderBy("request_id")
    ok = d.filter("accepted")
    creating = number_rows(ok.filter(F.col("_match").isNull()).select("request_id"), "request_id",
                           "_new_cid", next_id(t.shop_customers, "customer_id"))
    ok = number_rows(ok.join(creating, "request_id", "left"), "request_id", "_acct",
                     next_id(t.accounts, "account_id"))
    ok = cut_lineage(number_rows(ok, "request_id", "_sess", next_id(t.login_sessions, "session_id")))
    customers = ok.filter(F.col("_new_cid").isNotNull()).select(
        F.col("_new_cid").alias("customer_id"), J.json_string(obj, "full_name").alias("name"),
        J.json_string(obj, "phone").alias("phone"), F.col("_email").alias("email"),
        F.lit(None).cast("string").alias("address"), F.col("received_at").alias("created_at"))
    accounts = ok.select(F.col("_acct").alias("account_id"), F.lit("customer").alias("realm"),
                         F.col("_email").alias("login_name"),
                         J.json_string(obj, "password_hash").alias("password_hash"),
                         F.lit(None).cast("bigint").alias("role_id"),
                         F.coalesce("_match", "_new_cid").alias("customer_id"), F.lit(True).alias("is_active"),
                         F.col("received_at").alias("created_at"), F.lit(None).cast("timestamp").alias("last_login"))
    sessions = ok.select(F.col("_sess").alias("session_id"), F.lit("customer").alias("realm"),
                         F.col("_acct").alias("account_id"), J.json_string(obj, "token").alias("token_hash"),
                         F.col("received_at").alias("created_at"),
                         (F.col("received_at") + F.expr("INTERVAL 24 HOURS")).alias("expires_at"),
                         F.col("client_ip").alias("ip_address"), F.lit(True).alias("is_active"))
    return Outcome(result, {"shop_customers": t.shop_customers.unionByName(customers),
                            "accounts": t.accounts.unionByName(accounts),
                            "login_sessions": t.login_sessions.unionByName(sessions)})


def sync_staff_roster(t: Tables, roster: DataFrame | None = None) -> Outcome:
    """Upsert staff users by username; counts added, updated and skipped entries.

    ``roster`` has ``username, password_hash, role_name, is_active``.  By default
    it is built from the add_user requests of the log (the last entry per name).
    """
    if roster is None:
        r = requests_of(t, "add_user").filter(F.col("obj").isNotNull())
        entries = r.select("request_id", J.json_string(F.col("obj"), "username").alias("username"),
                           J.json_string(F.col("obj"), "password_hash").alias("password_hash"),
                           J.json_string(F.col("obj"), "role_name").alias("role_name"))
        entries = entries.filter(F.col("username").isNotNull())
        roster = last_per_key(entries, ["username"], "request_id", ["password_hash", "role_name"]) \
            .withColumn("is_active", F.lit(True))
    roles = t.staff_roles.select(F.col("role_name"), "role_id")
    staff = t.accounts.filter(F.col("realm") == "staff").select(F.col("login_name").alias("username"),
                                                                 F.col("account_id").alias("_existing"))
    e = cut_lineage(roster.join(roles, "role_name", "left").join(staff, "username", "left"))
    valid = e.filter(F.col("role_id").isNotNull())
    counts = e.agg(F.count_if(F.col("role_id").isNotNull() & F.col("_existing").isNull()).alias("added"),
                   F.count_if(F.col("role_id").isNotNull() & F.col("_existing").isNotNull()).alias("updated"),
                   F.count_if(F.col("role_id").isNull()).alias("skipped"))
    upd = valid.filter(F.col("_existing").isNotNull()).select(
        F.col("_existing").alias("account_id"), F.col("password_hash").alias("_h"), F.col("role_id").alias("_r"),
        F.col("is_active").alias("_a"))
    accounts = (t.accounts.join(upd, "account_id", "left")
                .withColumn("password_hash", F.coalesce("_h", "password_hash"))
                .withColumn("role_id", F.when(F.col("_r").isNotNull(), F.col("_r")).otherwise(F.col("role_id")))
                .withColumn("is_active", F.coalesce("_a", "is_active")).select(*t.accounts.columns))
    new = number_rows(valid.filter(F.col("_existing").isNull()).select("username", "password_hash", "role_id",
                                                                       "is_active"),
                      "username", "account_id", next_id(t.accounts, "account_id"))
    new = new.select("account_id", F.lit("staff").alias("realm"), F.col("username").alias("login_name"),
                     "password_hash", "role_id", F.lit(None).cast("bigint").alias("customer_id"), "is_active",
                     F.current_timestamp().alias("created_at"), F.lit(None).cast("timestamp").alias("last_login"))
    return Outcome(counts, {"accounts": accounts.unionByName(new)})


# Declared references between the tables and what deleting a parent does to the child rows:
# (child table, child column, parent table, parent column, rule).
DELETE_RULES = [
    ("accounts", "role_id", "staff_roles", "role_id", "restrict"),
    ("login_sessions", "account_id", "accounts", "account_id", "cascade"),
    ("products", "category_id", "categories", "category_id", "set_null"),
    ("products", "supplier_id", "shop_suppliers", "supplier_id", "set_null"),
    ("accounts", "customer_id", "shop_customers", "customer_id", "cascade"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id", "set_null"),
    ("shop_orders", "user_id", "accounts", "account_id", "restrict"),
    ("order_items", "order_id", "shop_orders", "order_id", "cascade"),
    ("order_items", "product_id", "products", "product_id", "restrict"),
    ("invoices", "order_id", "shop_orders", "order_id", "restrict"),
    ("audit_logs", "user_id", "accounts", "account_id", "set_null"),
]


class DeleteRestricted(Exception):
    """A delete would orphan rows that a restricting reference protects."""


def delete_rows(t: Tables, table: str, keys: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame],
                                                                  dict[str, DataFrame]]:
    """Delete the rows of ``table`` whose first column is in ``keys`` (one column), following the rules.

    Cascades delete child rows (recursively), set-null references are cleared,
    and a restricting reference to any row being deleted rejects the whole
    delete (``DeleteRestricted``).  Returns ``(new tables, deleted keys per
    table, updated keys per table)``; inputs are not modified.
    """
    from ..sources.tables import PRIMARY_KEYS

    deleted: dict[str, DataFrame] = {}
    pending = [(table, keys.select(F.col(keys.columns[0]).alias("k")).distinct())]
    while pending:
        name, ks = pending.pop()
        deleted[name] = ks if name not in deleted else deleted[name].unionByName(ks).distinct()
        for child, col, parent, pcol, rule in DELETE_RULES:
            if parent != name:
                continue
            pk = PRIMARY_KEYS[child]
            hit = (t.table(child).filter(F.col(col).isNotNull())
                   .join(ks.withColumnRenamed("k", col), col, "left_semi"))
            if rule == "restrict":
                if hit.limit(1).count():
                    raise DeleteRestricted(f"{child}.{col} still references {name}")
            elif rule == "cascade":
                pending.append((child, hit.select(F.col(pk).alias("k"))))
    new_tables: dict[str, DataFrame] = {}
    updated: dict[str, DataFrame] = {}
    for name, ks in deleted.items():
        pk = PRIMARY_KEYS[name]
        new_tables[name] = t.table(name).join(ks.withColumnRenamed("k", pk), pk, "left_anti")
    for child, col, parent, pcol, rule in DELETE_RULES:
        if rule != "set_null" or parent not in deleted:
            continue
        base = new_tables.get(child, t.table(child))
        gone = deleted[parent].select(F.col("k").alias(col), F.lit(True).alias("_gone"))
        marked = base.join(gone, col, "left")
        updated[child] = marked.filter(F.col("_gone").isNotNull()).select(PRIMARY_KEYS[child])
        new_tables[child] = (marked.withColumn(col, F.when(F.col("_gone").isNull(), F.col(col)))
                             .select(*t.table(child).columns))
    return new_tables, deleted, updated


def delete_with_references(t: Tables, cutoff: dt.datetime = PURGE_CUTOFF) -> Outcome:
    """Purge customers created before ``cutoff`` under the schema's delete rules.

    Orders keep the sale with a null customer (set null); the customers'
    accounts and those accounts' sessions are deleted (cascade).
    """
    ts = F.lit(cutoff).cast("timestamp")
    gone = t.shop_customers.filter(F.col("created_at") < ts).select("customer_id")
    tables, deleted, updated = delete_rows(t, "shop_customers", gone)
    rows = None
    for name in ("shop_customers", "shop_orders", "accounts", "login_sessions"):
        d = deleted[name].agg(F.count("*").alias("n")) if name in deleted else None
        u = updated[name].agg(F.count("*").alias("n")) if name in updated else None
        part = t.spark.range(1).select(
            F.lit(name).alias("table_name"),
            (d.select("n").scalar() if d is not None else F.lit(0)).cast("bigint").alias("rows_deleted"),
            (u.select("n").scalar() if u is not None else F.lit(0)).cast("bigint").alias("rows_updated"))
        rows = part if rows is None else rows.unionByName(part)
    return Outcome(rows.orderBy("table_name"), tables)


# DuckDB statement of what the customer purge reports (tables as views by name).
DELETE_WITH_REFERENCES_SQL = """
WITH gone AS (SELECT customer_id FROM shop_customers WHERE created_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'),
acc AS (SELECT account_id FROM accounts WHERE customer_id IN (SELECT customer_id FROM gone))
SELECT 'accounts' AS table_name, (SELECT COUNT(*) FROM acc) AS rows_deleted, 0::BIGINT AS rows_updated
UNION ALL SELECT 'login_sessions', (SELECT COUNT(*) FROM login_sessions WHERE account_id IN (SELECT account_id FROM acc)), 0
UNION ALL SELECT 'shop_customers', (SELECT COUNT(*) FROM gone), 0
UNION ALL SELECT 'shop_orders', 0, (SELECT COUNT(*) FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM gone))
ORDER BY table_name
"""
