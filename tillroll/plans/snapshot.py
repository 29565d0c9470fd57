"""The next state of the whole business: everything that both request logs ask for, with its audit trail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import clean_url
from ..operators.identity import next_id, number_rows
from ..operators.prefix import latest_before
from ..session import cut_lineage
from ..sources.tables import SCHEMAS, SIDE_SCHEMAS, Tables
from .catalog import Outcome, assign_product_images, library_with_uploads
from .requeue import Fates, request_fates, stock_left
from .sessions import AS_OF, apply_logouts, revoke_sessions, session_audit_events
from .settings import apply_setting_requests

#: What an accepted request of each kind does: action, table and changed field.
CHANGES = {
    "place_order": ("INSERT", "orders", None), "issue_invoice": ("INSERT", "invoices", None),
    "add_product": ("INSERT", "products", None), "upload_image": ("INSERT", "product_images", None),
    "add_user": ("INSERT", "users", None), "order_status": ("UPDATE", "orders", "status"),
    "pay_invoice": ("UPDATE", "invoices", "status"), "restock": ("UPDATE", "products", "stock_qty"),
    "set_product_active": ("UPDATE", "products", "is_active"), "set_product_image": ("UPDATE", "products", "image_url"),
    "set_role": ("UPDATE", "users", "role_name"), "set_user_active": ("UPDATE", "users", "is_active"),
    "set_config": ("UPDATE", "system_config", None),
}
#: Kinds that set a value of one row, whatever it was before.
SETTING_KINDS = ("set_product_active", "set_product_image", "set_role", "set_user_active", "set_config")


def _by_kind(part: int) -> Column:
    pairs = [F.lit(x) for kind, change in CHANGES.items() if change[part] for x in (kind, change[part])]
    return F.create_map(*pairs)[F.col("kind")]


def _set_values(t: Tables, fates: Fates) -> DataFrame:
    """Accepted requests that set a value, with old_value and new_value."""
    obj, kind = F.col("obj"), F.col("kind")
    flag = J.json_bool(obj, "is_active").cast("string")
    value = (F.when(kind == "set_product_image", clean_url(J.json_string(obj, "image_url")))
             .when(kind == "set_role", J.json_string(obj, "role_name"))
             .when(kind == "set_config", J.json_string(obj, "config_value")).otherwise(flag))
    holder = lambda what, key: F.concat(F.lit(f"{what} "), F.col(key).cast("string")).alias("holder")
    named = F.coalesce(F.when(kind == "set_config", F.col("config_key")), F.col("target_id").cast("string"))
    accepted = fates.requests.where("reason is null")
    asked = accepted.where(kind.isin(*SETTING_KINDS)).select(
        "seq", "source_log", "request_id", F.concat_ws(" ", kind, named).alias("holder"), F.struct(value.alias("v")).alias("value"))
    # What the rows held before, and what new users start with.
    held = lambda df, what, key, column, seq=F.lit(0): df.select(
        seq.cast("bigint").alias("seq"), holder(what, key), F.struct(F.col(column).cast("string").alias("v")).alias("value"))
    staff = t.accounts.where("realm = 'staff'").join(t.staff_roles.select("role_id", "role_name"), "role_id", "left")
    adding = accepted.where("kind = 'add_user' and source_log = 'request_log'").select("request_id", "seq", "obj")
    new = (fates.users.tables["added_users"].join(adding, "request_id")
           .select("seq", F.col("account_id").alias("id"), J.json_string(obj, "role_name").alias("role_name"), F.lit(True).alias("is_active")))
    before = held(t.products, "set_product_active", "product_id", "is_active")
    for more in (held(t.products, "set_product_image", "product_id", "image_url"), held(staff, "set_role", "account_id", "role_name"),
                 held(staff, "set_user_active", "account_id", "is_active"), held(t.system_config, "set_config", "config_key", "config_value"),
                 held(new, "set_role", "id", "role_name", F.col("seq")), held(new, "set_user_active", "id", "is_active", F.col("seq"))):
        before = before.unionAll(more)
    before = before.join(asked.select("holder").distinct(), "holder", "left_semi")
    history = latest_before(asked.unionByName(before, allowMissingColumns=True), "holder", "seq", "value", "old")
    return history.where("request_id is not null").select(
        "source_log", "request_id", F.col("old.v").alias("old_value"), F.col("value.v").alias("new_value"))


def data_changes(t: Tables, fates: Fates, uploads: DataFrame) -> DataFrame:
    """One row per accepted staff request that inserts or updates a row."""
    made = lambda df, key: df.select(F.lit("request_log").alias("source_log"), "request_id", F.col(key).alias("new_id"))
    ids = (made(fates.products.result.where("accepted"), "product_id").unionAll(made(uploads, "image_id"))
           .unionAll(made(fates.users.tables["added_users"], "account_id")))
    values = (fates.shop.tables["row_changes"].select("source_log", "request_id", "record_id", "old_value", "new_value")
              .unionByName(_set_values(t, fates), allowMissingColumns=True)
              .unionByName(ids.withColumnRenamed("new_id", "record_id"), allowMissingColumns=True))
    setting = F.col("kind") == "set_config"
    target = F.when(F.col("kind").isin(*SETTING_KINDS) & ~setting, F.col("target_id"))
    return (fates.requests.where((F.col("realm") == "staff") & F.col("kind").isin(*CHANGES) & F.col("reason").isNull())
            .join(values, ["source_log", "request_id"], "left")
            .select("source_log", "request_id", F.col("account_id").alias("user_id"), _by_kind(0).alias("action"),
                    _by_kind(1).alias("table_affected"), F.coalesce("record_id", target).alias("record_id"),
                    F.when(setting, F.col("config_key")).otherwise(_by_kind(2)).alias("field"), "old_value", "new_value",
                    F.col("client_ip").alias("ip_address"), F.col("received_at").alias("timestamp")))


def _audited(t: Tables, changes: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """The audit log without repeated rows, followed by the changes and session events in order of time."""
    as_json = lambda c: F.when(F.col("field").isNotNull(), F.to_json(F.create_map("field", c), {"ignoreNullFields": "false"}))
    rows = changes.select("user_id", "action", "table_affected", "record_id", as_json("old_value").alias("old_value"),
                          as_json("new_value").alias("new_value"), "ip_address", "timestamp",
                          F.struct("timestamp", "source_log", F.col("request_id").alias("id"), "action").alias("_at"))
    if sessions is not None:
        none = F.lit(None).cast("string")
        rows = rows.unionByName(sessions.select(
            "user_id", "action", "table_affected", "record_id", none.alias("old_value"), none.alias("new_value"), "ip_address",
            F.col("event_time").alias("timestamp"),
            F.struct(F.col("event_time").alias("timestamp"), F.lit("sessions").alias("source_log"), F.col("source_id").alias("id"), "action").alias("_at")))
    new = number_rows(rows, "_at", "log_id", next_id(t.audit_logs, "log_id"))
    return t.audit_logs.distinct().unionByName(new.select(*t.audit_logs.columns))


def audit_data_changes(t: Tables, fates: Fates | None = None) -> Outcome:
    """Who inserted or changed which row, from what to what, for every accepted staff request."""
    changes = cut_lineage(data_changes(t, fates or request_fates(t), library_with_uploads(t)[1]))
    return Outcome(changes.orderBy("source_log", "request_id"), {"audit_logs": _audited(t, changes)})


def _next_sessions(t: Tables, fates: Fates, accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stored and new sessions; those superseded, logged out, revoked or expired are no longer active."""
    held = fates.signups.tables["login_sessions"]
    opened = number_rows(fates.logins.tables["new_sessions"], "source_request_id", "session_id", next_id(held, "session_id"))
    sessions = cut_lineage(held.unionByName(opened.select(*held.columns)))
    sessions = apply_logouts(t.replace(login_sessions=sessions)).tables["login_sessions"]
    sessions = revoke_sessions(t.replace(login_sessions=sessions), accounts).tables["login_sessions"]
    last_login = opened.groupBy("account_id").agg(F.max("created_at").alias("_superseded"))
    disabled = (fates.requests.where((F.col("kind") == "set_user_active") & F.col("reason").isNull() & ~J.json_bool(F.col("obj"), "is_active"))
                .groupBy(F.col("target_id").alias("account_id")).agg(F.max("received_at").alias("_disabled")))
    ended = (F.coalesce(F.col("created_at") < F.col("_superseded"), F.lit(False))
             | F.coalesce(F.col("created_at") <= F.col("_disabled"), F.lit(False)) | (F.col("expires_at") <= F.lit(as_of).cast("timestamp")))
    return (sessions.join(last_login, "account_id", "left").join(disabled, "account_id", "left")
            .withColumn("is_active", F.col("is_active") & ~ended).select(*held.columns))


def next_snapshot(t: Tables, as_of: dt.datetime = AS_OF, fates: Fates | None = None) -> Outcome:
    """All tables after every accepted request of both logs, and the number of rows each table gained.

    The tables agree with each other: ids are fresh and every new reference has its row. ``rejected_requests``
    holds the requests without effect and their reasons.
    """
    fates = fates or request_fates(t)
    library, uploads = library_with_uploads(t)
    changes = cut_lineage(data_changes(t, fates, uploads))
    images = assign_product_images(t).result.select("product_id", F.struct("image_url").alias("_image"))
    left = stock_left(t, fates).withColumnRenamed("is_active", "_active").withColumnRenamed("stock_qty", "_stock")
    products = (t.products.join(left, "product_id").join(images, "product_id", "left")
                .withColumn("stock_qty", F.col("_stock")).withColumn("is_active", F.col("_active"))
                .withColumn("image_url", F.when(F.col("_image").isNotNull(), F.col("_image.image_url")).otherwise(F.col("image_url")))
                .select(*t.products.columns))
    new_products = fates.products.tables["products"].join(t.products.select("product_id"), "product_id", "left_anti")
    logged_in = fates.logins.tables["accounts"].select("account_id", F.col("last_login").alias("_login"))
    accounts = cut_lineage(fates.signups.tables["accounts"].join(logged_in, "account_id", "left")
                           .withColumn("last_login", F.coalesce("_login", "last_login")).select(*t.accounts.columns))
    tables = {name: t.table(name) for name in SCHEMAS | SIDE_SCHEMAS if name not in ("request_log", "desk_requests")}
    tables |= {name: fates.shop.tables[name] for name in ("shop_orders", "order_items", "invoices")}
    tables |= {"products": products.unionByName(new_products.select(*products.columns)), "accounts": accounts,
               "shop_customers": fates.signups.tables["shop_customers"],
               "login_sessions": _next_sessions(t, fates, accounts, as_of),
               "system_config": apply_setting_requests(t).tables["system_config"],
               "product_images": library.unionByName(uploads.drop("request_id")),
               "audit_logs": _audited(t, changes, session_audit_events(t, as_of))}
    counted = None
    for name, new in tables.items():
        old = t.table(name).distinct() if name == "audit_logs" else t.table(name)
        for df, kept in ((old, F.lit(0)), (new, F.lit(1))):
            n = df.select(F.lit(name).alias("table_name"), kept.alias("_new"))
            counted = n if counted is None else counted.unionAll(n)
    result = (counted.groupBy("table_name").agg(F.count_if(F.col("_new") == 0).alias("rows_before"), F.sum("_new").alias("rows_after"))
              .select("table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("inserted"), "rows_after"))
    rejected = fates.requests.where("reason is not null").select("source_log", "request_id", "kind", "reason")
    return Outcome(result.orderBy("table_name"), tables | {"rejected_requests": rejected})
