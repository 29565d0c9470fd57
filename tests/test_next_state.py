"""Failed requests, missed sales, the audit trail and the next snapshot against going through the requests one by one."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tillroll.plans import catalog, missed, requeue, sessions, snapshot, staff
from tillroll.sources.tables import load_tables

from .conftest import data_dir
from .test_all_requests import KINDS, Shop

PUBLIC = {"login", "signup", "shop_products", "delivery"}


class Diary(Shop):
    """A shop that notes what was short, and what each request changed."""

    def __init__(self, location):
        super().__init__(location)
        self.unmet, self.changed, self.reasons = {}, {}, {}
        for r in self.requests(KINDS):
            key = r["log"], r["request_id"]
            stock = {p: v["stock_qty"] for p, v in self.products.items()}
            target = self.refs.get(r["order_ref"]) if r["order_ref"] is not None else r["target_id"]
            status = self.orders.get(target, {}).get("status")
            reason = self.reasons[key] = self.apply(r)[0]
            if reason == "insufficient_stock":
                need = Counter()
                for i in json.loads(r["body"])["items"]:
                    need[i["product_id"]] += i["quantity"]
                self.unmet[key] = r, need, stock
            elif reason is None and r["kind"] == "restock":
                self.changed[key] = str(stock[r["target_id"]]), str(self.products[r["target_id"]]["stock_qty"])
            elif reason is None and r["kind"] == "order_status":
                self.changed[key] = status, self.orders[target]["status"]


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def diary(location):
    return Diary(location)


@pytest.fixture(scope="module")
def tables(spark, location):
    return load_tables(spark, location)


@pytest.fixture(scope="module")
def fates(tables):
    return requeue.request_fates(tables)


def test_every_failure_has_its_reason(tables, fates, diary):
    got = {(r.source_log, r.request_id): r.reason for r in fates.requests.select("source_log", "request_id", "reason").collect()}
    decided = {}
    for outcome in (catalog.add_products(tables), catalog.catalogue_image_uploads(tables), staff.apply_account_commands(tables),
                    staff.signup_customers(tables)):
        decided |= {("request_log", r.request_id): r.reason for r in outcome.result.collect()}
    decided |= {("desk_requests", r.request_id): r.reason for r in catalog.book_deliveries(tables).result.collect()}
    logins = {("request_log", r.request_id): None if r.outcome == "ok" else r.outcome for r in sessions.process_logins(tables).result.collect()}
    settings = {c["config_key"] for c in diary.rows["system_config"]}
    kinds = {r["kind"] for log in ("request_log", "desk_requests") for r in diary.rows[log]}
    want = {}
    for r in diary.requests(kinds):
        key, kind = (r["log"], r["request_id"]), r["kind"]
        denied = None if kind in PUBLIC or kind.startswith("cart_") else diary.denial(r, diary.account(r))
        if kind == "logout" and r["realm"] == "customer":
            denied = None if r["token"] else "unauthenticated"
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            body = None
        if key in diary.reasons:
            want[key] = diary.reasons[key]
        elif key in decided:
            want[key] = decided[key]
        elif kind == "login":
            named = isinstance(body, dict) and isinstance(body.get("email" if r["realm"] == "customer" else "username"), str)
            want[key] = logins[key] if named else "bad_request"
        elif denied is None and kind == "set_product_image":
            want[key] = "bad_request" if not isinstance(body, dict) else None if r["target_id"] in diary.products else "unknown_product"
        elif denied is None and kind == "set_config":
            value = body.get("config_value") if isinstance(body, dict) else None
            want[key] = "bad_request" if not value else None if r["config_key"] in settings else "unknown_key"
        else:
            want[key] = denied
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {} and len(got) == len(want)


def test_orders_worth_sending_again(tables, fates, diary):
    stock = {p: v["stock_qty"] for p, v in diary.products.items()}
    for r in catalog.book_deliveries(tables).result.where("booked").collect():
        stock[r.product_id] += r.quantity
    want = []
    for key, (_, need, _) in diary.unmet.items():
        if all(diary.products[p]["is_active"] and stock[p] >= q for p, q in need.items()):
            want.append(key)
            for p, q in need.items():
                stock[p] -= q
    out = requeue.request_requeue(tables, fates)
    again = out.tables["requests_to_replay"].orderBy("place").collect()
    assert [(r.source_log, r.request_id) for r in again] == want and want
    rows = out.result.collect()
    assert sum(r.replayable for r in rows) == len(want) and {r.reason for r in rows if r.replayable} == {"insufficient_stock"}
    assert sum(r.requests for r in rows) == out.tables["failed_requests"].count()


def test_lost_sales(tables, fates, diary):
    want = defaultdict(lambda: [0, 0, [], []])
    for r, need, stock in diary.unmet.values():
        for p, q in need.items():
            if q > stock[p]:
                want[p][0] += 1
                want[p][1] += q
                want[p][2].append(r["received_at"].timestamp())
    got = {r.product_id: r for r in missed.lost_sales(tables, fates.shop).collect()}
    assert {p: (r.requests, r.units, r.value, r.first_at.timestamp(), r.last_at.timestamp()) for p, r in got.items()} == {
        p: (n, units, units * diary.products[p]["price"], min(at), max(at)) for p, (n, units, at, _) in want.items()}


def test_shop_funnel(tables, fates, diary):
    bought = defaultdict(list)
    for r in diary.requests({"checkout"}):
        key = r["log"], r["request_id"]
        if diary.reasons[key] is None:
            bought[diary.orders[key]["customer_id"]].append((r["ts"], diary.invoices[key]["status"] == "paid"))
    starts, sign_ins = {}, defaultdict(list)
    for r in diary.requests({"cart_add", "cart_buy_now", "cart_sign_in"}):
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        if r["cart_id"] is None or not isinstance(body, dict):
            continue
        if r["kind"] == "cart_sign_in":
            sign_ins[r["cart_id"]].append((r["ts"], r["request_id"], body.get("customer_id")))
        else:
            day = r["ts"].astimezone(dt.timezone.utc).date()
            starts[r["cart_id"], day] = min(r["ts"], starts.get((r["cart_id"], day), r["ts"]))
    want = defaultdict(lambda: [0, 0, 0])
    for (cart, day), start in starts.items():
        later = [s for s in sorted(sign_ins[cart]) if s[0] >= start]
        who = int(cart[1:]) if cart[0] == "c" and cart[1:].isdigit() else later[0][2] if later else None
        hits = [paid for ts, paid in bought.get(who, ()) if start <= ts < start + dt.timedelta(hours=24)]
        for i, yes in enumerate((True, bool(hits), any(hits))):
            want[day][i] += yes
    got = {r.day: [r.carts, r.ordered, r.paid] for r in missed.shop_funnel(tables, fates.shop).collect()}
    assert got == want and sum(ordered for _, ordered, _ in want.values()) > 0


def test_audit_trail(tables, fates, diary):
    out = snapshot.audit_data_changes(tables, fates)
    got = {(r.source_log, r.request_id): r for r in out.result.collect()}
    reasons = {(r.source_log, r.request_id): r.reason for r in fates.requests.select("source_log", "request_id", "reason").collect()}
    asked = [r for r in diary.requests(set(snapshot.CHANGES)) if r["realm"] == "staff" and reasons[r["log"], r["request_id"]] is None]
    assert len(got) == len(asked) == out.result.count()
    roles = {r["role_id"]: r["role_name"] for r in diary.rows["staff_roles"]}
    flag = lambda v: str(v).lower()
    held = {("set_config", c["config_key"]): c["config_value"] for c in diary.rows["system_config"]}
    for p in diary.rows["products"]:
        held |= {("set_product_active", p["product_id"]): flag(p["is_active"]), ("set_product_image", p["product_id"]): p["image_url"]}
    for a in diary.rows["accounts"]:
        held |= {("set_role", a["account_id"]): roles.get(a["role_id"]), ("set_user_active", a["account_id"]): flag(a["is_active"])}
    for r in asked:
        key, kind, body = (r["log"], r["request_id"]), r["kind"], json.loads(r["body"] or "{}")
        row = got[key]
        if kind == "add_user":
            held |= {("set_role", row.record_id): body["role_name"], ("set_user_active", row.record_id): "true"}
        if kind.startswith("set_"):
            name = {"set_config": "config_value", "set_role": "role_name", "set_product_image": "image_url"}.get(kind, "is_active")
            new = flag(body[name]) if name == "is_active" else body.get(name)
            new = (new or "").strip() or None if name == "image_url" else new
            place = kind, r["config_key"] if kind == "set_config" else r["target_id"]
            assert (row.old_value, row.new_value) == (held[place], new), row
            held[place] = new
        elif key in diary.changed:
            assert (row.old_value, row.new_value) == diary.changed[key], row
        assert row.user_id == diary.account(r)["account_id"] and (row.record_id is None) == (kind == "set_config"), row
    log = out.tables["audit_logs"].toPandas()
    assert log.log_id.is_unique and len(log) == tables.audit_logs.distinct().count() + len(asked)
    assert all(json.loads(v) is not None for v in log.new_value.dropna().tail(50))


def test_next_snapshot(tables, fates, diary):
    out = snapshot.next_snapshot(tables, fates=fates)
    counts = {r.table_name: r for r in out.result.collect()}
    accepted = Counter(r.kind for r in fates.requests.where("reason is null").collect())
    want = {"shop_orders": accepted["place_order"] + accepted["checkout"], "invoices": accepted["issue_invoice"] + accepted["checkout"],
            "products": accepted["add_product"], "accounts": accepted["add_user"] + accepted["signup"],
            "login_sessions": accepted["login"] + accepted["signup"], "categories": 0, "refunds": 0, "system_config": 0}
    assert {n: counts[n].inserted for n in want} == want and len(counts) == 14
    new = {n: out.tables[n].toPandas() for n in counts}
    for name, rows in new.items():
        assert rows.iloc[:, 0].is_unique and len(rows) == counts[name].rows_after, name
    within = lambda child, column, parent: set(new[child][column].dropna()) - set(tables.table(child).toPandas()[column].dropna()) <= set(new[parent].iloc[:, 0])
    assert within("order_items", "order_id", "shop_orders") and within("invoices", "order_id", "shop_orders")
    assert within("login_sessions", "account_id", "accounts") and within("accounts", "customer_id", "shop_customers")
    stock = {r.product_id: r.stock_qty for r in requeue.stock_left(tables, fates).collect()}
    assert stock.items() <= dict(zip(new["products"].product_id, new["products"].stock_qty)).items()
    live = new["login_sessions"][new["login_sessions"].is_active]
    off = set(new["accounts"][(new["accounts"].realm == "staff") & ~new["accounts"].is_active].account_id)
    assert not off & set(live.account_id) and (live.expires_at.dt.tz_localize("UTC") > sessions.AS_OF).all()
