"""Permission checks and command rules against plain-Python versions over a whole table set."""

import json
import os

import pandas as pd

from tillroll.plans import access, commands
from tillroll.sources import requests
from tillroll.sources.tables import load_tables

from . import tinyshop
from .conftest import data_dir


def _strict(text):
    """Python's json with the strict rules: no repeated keys, no NaN/Infinity."""
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def bad_constant(_):
        raise ValueError("constant")

    return json.loads(text, object_pairs_hook=pairs, parse_constant=bad_constant)


def _load(name):
    return pd.read_parquet(os.path.join(data_dir("sf0.01"), f"{name}.parquet"))


def test_authorize_requests_matches_loop(spark):
    rl = _load("request_log").drop_duplicates("request_id")
    sessions = _load("login_sessions")
    accounts = _load("accounts").set_index("account_id")
    roles = _load("staff_roles").set_index("role_id")
    by_token = {k: g for k, g in sessions.groupby(["realm", "token_hash"])}
    want = {}
    for r in rl.itertuples():
        if r.kind in ("login", "signup", "shop_products") or r.kind.startswith("cart_"):
            want[r.request_id] = "public"
            continue
        g = by_token.get((r.realm, r.token))
        acct = None
        if g is not None:
            ok = g[(g.created_at <= r.received_at) & (r.received_at < g.expires_at)]
            if len(ok):
                acct = ok.sort_values(["created_at", "session_id"]).iloc[-1].account_id
        if acct is None or acct not in accounts.index:
            want[r.request_id] = "unauthenticated"
        elif r.realm == "customer":
            want[r.request_id] = "allowed"
        elif r.module is None:
            want[r.request_id] = "allowed"
        else:
            m = r.module.strip().lower()
            role_id = accounts.loc[acct].role_id
            flag = None
            if m in ("admin", "sales", "stock", "view") and pd.notna(role_id) and role_id in roles.index:
                flag = bool(roles.loc[role_id][f"can_{m}"])
            want[r.request_id] = "allowed" if flag else "forbidden"
    got = {row.request_id: row.verdict for row in access.authorize_requests(load_tables(spark, data_dir("sf0.01")))
           .select("request_id", "verdict").collect()}
    assert got == want


def test_body_checks_match_python_json(spark):
    rl = _load("request_log").drop_duplicates("request_id")
    want = {}
    for r in rl.itertuples():
        if r.body is None:
            want[r.request_id] = True
            continue
        try:
            want[r.request_id] = isinstance(_strict(r.body), dict)
        except ValueError:
            want[r.request_id] = False
    got = {row.request_id: row.body_ok
           for row in requests.ingest_request_log(load_tables(spark, data_dir("sf0.01"))).collect()}
    assert got == want


def test_item_rules_match_python(spark):
    rl = _load("request_log").drop_duplicates("request_id")
    rl = rl[rl.kind.isin(["place_order", "checkout", "restock"])]
    want = {}
    for r in rl.itertuples():
        try:
            body = _strict(r.body) if r.body is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            want[r.request_id] = "body_json"
            continue

        def is_int(v):
            return isinstance(v, int) and not isinstance(v, bool)

        if r.kind == "restock":
            want[r.request_id] = None if is_int(body.get("add_qty")) and body["add_qty"] > 0 else "add_qty"
            continue
        items = body.get("items")
        good = isinstance(items, list) and len(items) > 0 and all(
            isinstance(i, dict) and is_int(i.get("product_id")) and is_int(i.get("quantity")) and i["quantity"] > 0
            for i in items)
        want[r.request_id] = None if good else "items"
    got = {row.request_id: row.rule for row in commands.validate_commands(load_tables(spark, data_dir("sf0.01")))
           .filter("kind in ('place_order', 'checkout', 'restock')").collect()}
    assert got == want


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _len_ok(v, lo, hi):
    return isinstance(v, str) and lo <= len(v) <= hi


def python_rule(kind, realm, body):
    """The first broken field rule of a command, written out rule by rule."""
    if not isinstance(body, dict):
        return "body_json"
    if kind in ("place_order", "checkout"):
        items = body.get("items")
        if not (isinstance(items, list) and items and all(
                isinstance(i, dict) and _is_int(i.get("product_id")) and _is_int(i.get("quantity"))
                and i["quantity"] > 0 for i in items)):
            return "items"
    if kind == "order_status" and body.get("status") not in ("confirmed", "shipped", "completed", "cancelled"):
        return "status"
    if kind == "issue_invoice":
        if not _is_int(body.get("order_id")) or (body.get("due_days") is not None
                                                 and not (_is_int(body["due_days"]) and body["due_days"] > 0)):
            return "due_days"
    if kind == "restock" and not (_is_int(body.get("add_qty")) and body["add_qty"] > 0):
        return "add_qty"
    if kind == "add_product":
        price = body.get("price")
        stock = body.get("stock_qty")
        if not (_len_ok(body.get("name"), 1, 150) and isinstance(price, (int, float)) and not isinstance(price, bool)
                and price >= 0 and (stock is None or (_is_int(stock) and stock >= 0))):
            return "name"
    if kind in ("add_product", "set_product_image"):
        url = body.get("image_url")
        if isinstance(url, str) and len(url) > 500:
            return "url"
    if kind == "upload_image" and not _len_ok(body.get("label"), 1, 150):
        return "label"
    if kind == "add_user" and not (_len_ok(body.get("username"), 1, 100) and body.get("role_name") is not None):
        return "username"
    if kind == "signup" and not (_len_ok(body.get("email"), 3, 255) and _len_ok(body.get("full_name"), 1, 150)):
        return "email"
    if kind in ("set_product_active", "set_user_active") and not isinstance(body.get("is_active"), bool):
        return "flag"
    if kind == "login":
        name = body.get("email") if realm == "customer" else body.get("username")
        if not isinstance(name, str):
            return "credentials"
    return None


def test_all_command_rules_match_python(spark):
    rl = _load("request_log").drop_duplicates("request_id")
    rl = rl[rl.kind.isin(list(commands.COMMAND_KINDS))]
    want = {}
    for r in rl.itertuples():
        try:
            body = _strict(r.body) if r.body is not None else None
        except ValueError:
            body = None
        want[r.request_id] = python_rule(r.kind, r.realm, body)
    got = {row.request_id: row.rule for row in commands.validate_commands(load_tables(spark, data_dir("sf0.01")))
           .collect()}
    assert got == want


def test_unique_keys_match_pandas(spark):
    from tillroll.plans.integrity import UNIQUE_KEYS, check_unique_keys
    location = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.01")
    want = set()
    for table, cols in UNIQUE_KEYS:
        df = pd.read_parquet(os.path.join(location, f"{table}.parquet"), columns=cols).dropna()
        counts = df.groupby(cols).size()
        for key, n in counts[counts > 1].items():
            key = key if isinstance(key, tuple) else (key,)
            want.add((table, ",".join(cols), "|".join(str(k) for k in key), int(n)))
    got = {tuple(r) for r in check_unique_keys(load_tables(spark, location)).collect()}
    assert got == want


def test_keys_are_counted_as_small_entries(spark, tmp_path):
    from tillroll.plans.integrity import UNIQUE_KEYS, check_unique_keys, key_entries
    tables = tinyshop.base_tables()
    tables["products"].append(tables["products"][0])
    tables["login_sessions"].append((5, *tables["login_sessions"][0][1:]))
    t = load_tables(spark, tinyshop.write(spark, str(tmp_path), tables))
    entries = key_entries(t)
    assert dict(entries.dtypes) == {"place": "int", "number": "bigint", "texts": "array<string>"}
    as_text = {UNIQUE_KEYS[r.place][1][-1] for r in entries.where("texts is not null").select("place").distinct().collect()}
    assert as_text == {"role_name", "name", "login_name", "token_hash"}
    assert entries.where("(number is null) = (texts is null)").isEmpty()
    assert [tuple(r) for r in check_unique_keys(t).collect()] == [
        ("audit_logs", "log_id", "1", 2), ("login_sessions", "realm,token_hash", f"staff|{tinyshop.ADMIN_TOKEN}", 2),
        ("products", "product_id", "1", 2)]


def test_audit_json_matches_python(spark):
    from tillroll.plans.integrity import check_audit_json
    logs = _load("audit_logs").drop_duplicates("log_id")
    want = set()
    for r in logs.itertuples():
        for col in ("old_value", "new_value"):
            v = getattr(r, col)
            if v is None:
                continue
            try:
                _strict(v)
            except ValueError:
                want.add((r.log_id, col))
    got = {tuple(r) for r in check_audit_json(load_tables(spark, data_dir("sf0.01"))).collect()}
    assert got == want


def test_conform_counts_match_pandas(spark):
    from tillroll.plans.integrity import SHOP_TABLES, conform_tables
    want = {}
    for name in SHOP_TABLES:
        df = _load(name)
        blanks = 0
        for c in df.columns:
            if df[c].dtype == object:
                blanks += int(df[c].map(lambda v: isinstance(v, str) and v.strip() == "").sum())
        want[name] = (len(df), blanks)
    got = {r.table_name: (r.rows, r.blanks_nulled) for r in conform_tables(load_tables(spark, data_dir("sf0.01"))).collect()}
    assert got == want


def test_failed_login_bursts_match_python(spark):
    from tillroll.plans.sessions import failed_login_bursts
    rl = _load("request_log").drop_duplicates("request_id")
    accounts = _load("accounts")
    creds = {(a.realm, a.login_name, a.password_hash): a.is_active for a in accounts.itertuples()}
    counts = {}
    for r in rl[rl.kind == "login"].itertuples():
        try:
            body = _strict(r.body) if r.body is not None else None
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        name = body.get("email") if r.realm == "customer" else body.get("username")
        name = name if isinstance(name, str) else None
        active = creds.get((r.realm, name, body.get("password_hash") if isinstance(body.get("password_hash"), str)
                            else None))
        if active is True:
            continue
        hour = r.received_at.floor("h").to_pydatetime().replace(tzinfo=None)
        if name is not None:
            k = (r.realm, "name", name.strip().lower(), hour)
            counts[k] = counts.get(k, 0) + 1
        if r.client_ip is not None:
            k = (r.realm, "ip", r.client_ip, hour)
            counts[k] = counts.get(k, 0) + 1
    want = {k: v for k, v in counts.items() if v >= 5}
    got = {(r.realm, r.subject_kind, r.subject, r.window_start): r.failures
           for r in failed_login_bursts(load_tables(spark, data_dir("sf0.01"))).collect()}
    assert got == want


def test_customer_orders_match_python(spark):
    from tillroll import jobs
    location = data_dir("sf0.01")
    verdicts = {r.request_id: r for r in access.authorize_requests(load_tables(spark, location)).collect()}
    rl = _load("request_log").drop_duplicates("request_id")
    accounts = _load("accounts").set_index("account_id")
    asked = set()
    for r in rl[(rl.kind == "my_orders") & (rl.realm == "customer")].itertuples():
        v = verdicts[r.request_id]
        if v.verdict == "allowed":
            cid = accounts.loc[v.account_id].customer_id
            if pd.notna(cid):
                asked.add(int(cid))
    orders = _load("shop_orders")
    inv = _load("invoices").set_index("order_id")["status"].to_dict()
    want = {(int(o.customer_id), o.order_id, inv.get(o.order_id, "no invoice"))
            for o in orders.itertuples() if pd.notna(o.customer_id) and int(o.customer_id) in asked}
    got = {(r.customer_id, r.order_id, r.invoice_status) for r in jobs.customer_orders(spark, location).collect()}
    assert got == want and got
