"""Requests of both logs against going through them one by one, and small jobs on the order desk's requests."""

import datetime as dt
import json
import os
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tillroll import jobs
from tillroll.plans import all_requests, catalog, customers, settings
from tillroll.sources.tables import load_tables

from .conftest import data_dir
from .test_requests_bruteforce import _strict

MOVES = {"pending": ("confirmed", "cancelled"), "confirmed": ("shipped", "cancelled"), "shipped": ("completed",)}
KINDS = set(all_requests.KINDS)
NAMES = ("request_log", "desk_requests", "products", "shop_customers", "shop_orders", "order_items", "invoices",
         "login_sessions", "accounts", "staff_roles", "system_config", "product_images")


class Shop:
    """The tables of a folder as plain Python values, changed by one request after the other."""

    def __init__(self, location):
        self.rows = {n: pq.read_table(os.path.join(location, f"{n}.parquet")).to_pylist() for n in NAMES}
        self.products = {p["product_id"]: dict(p) for p in self.rows["products"]}
        self.customers = {c["customer_id"] for c in self.rows["shop_customers"]}
        self.orders = {o["order_id"]: dict(o) for o in self.rows["shop_orders"]}
        self.lines = defaultdict(list)
        for i in self.rows["order_items"]:
            self.lines[i["order_id"]].append((i["product_id"], i["quantity"]))
        self.invoices = {i["order_id"]: dict(i) for i in self.rows["invoices"]}
        self.by_invoice = {i["invoice_id"]: i["order_id"] for i in self.rows["invoices"]}
        self.accounts = {a["account_id"]: a for a in self.rows["accounts"]}
        self.roles = {r["role_id"]: r for r in self.rows["staff_roles"]}
        self.sessions = defaultdict(list)
        for s in self.rows["login_sessions"]:
            self.sessions[s["realm"], s["token_hash"]].append(s)
        self.refs = {}

    def requests(self, kinds):
        out = {}
        for log in ("request_log", "desk_requests"):
            for r in self.rows[log]:
                if r["kind"] in kinds:
                    out[log, r["request_id"]] = r | {"log": log, "order_ref": r.get("order_ref")}
        return sorted(out.values(), key=lambda r: (r["received_at"], r["log"], r["request_id"]))

    def account(self, r):
        found = [s for s in self.sessions[r["realm"], r["token"]] if s["created_at"] <= r["received_at"] < s["expires_at"]]
        return self.accounts.get(max(found, key=lambda s: (s["created_at"], s["session_id"]))["account_id"]) if found else None

    def denial(self, r, account):
        if account is None or r["kind"] in ("checkout", "pay_my_order") and r["realm"] != "customer":
            return "unauthenticated"
        if r["realm"] == "customer" or r["realm"] == "staff" and r["module"] is None:
            return None
        role = self.roles.get(account["role_id"], {})
        return None if r["realm"] == "staff" and role.get("can_" + r["module"].strip().lower()) else "forbidden"

    def apply(self, r):
        """(reason, order_status) of a request."""
        kind, account = r["kind"], self.account(r)
        try:
            body = _strict(r["body"])
        except (TypeError, ValueError):
            body = None
        body = body if isinstance(body, dict) else None
        whole = lambda v: isinstance(v, int) and not isinstance(v, bool)
        target = (body or {}).get("order_id") if kind == "issue_invoice" else r["target_id"]
        if kind == "pay_invoice":
            target = self.by_invoice.get(target)
        if r["order_ref"] is not None:
            target = self.refs.get(r["order_ref"])
        order, invoice = self.orders.get(target), self.invoices.get(target)
        reason = self.denial(r, account)
        if reason is None and kind not in ("pay_invoice", "pay_my_order"):
            items = (body or {}).get("items")
            ok = body is not None and {
                "place_order": lambda: isinstance(items, list) and items and all(
                    isinstance(i, dict) and whole(i.get("product_id")) and whole(i.get("quantity")) and i["quantity"] > 0 for i in items),
                "restock": lambda: whole(body.get("add_qty")) and body["add_qty"] > 0,
                "set_product_active": lambda: isinstance(body.get("is_active"), bool),
                "order_status": lambda: body.get("status") in ("confirmed", "shipped", "completed", "cancelled"),
                "issue_invoice": lambda: (r["order_ref"] is not None or whole(body.get("order_id"))) and (
                    "due_days" not in body or whole(body["due_days"]) and body["due_days"] > 0),
            }["place_order" if kind == "checkout" else kind]()
            reason = None if ok else "bad_request"
        if kind in ("place_order", "checkout"):
            return self.place(r, account, body, reason)
        if kind in ("restock", "set_product_active"):
            product = self.products.get(r["target_id"])
            reason = reason or ("unknown_product" if product is None else None)
            if reason is None and kind == "restock":
                product["stock_qty"] += body["add_qty"]
            elif reason is None:
                product["is_active"] = body["is_active"]
            return reason, None
        if reason is None:
            reason = getattr(self, kind)(r, account, body, target, order, invoice)
        return reason, order and order["status"]

    def place(self, r, account, body, reason):
        if reason:
            return reason, None
        customer = body.get("customer_id") if r["kind"] == "place_order" else account["customer_id"]
        if (customer is not None or r["kind"] == "checkout") and customer not in self.customers:
            return "unknown_customer", None
        need = defaultdict(int)
        for i in body["items"]:
            need[i["product_id"]] += i["quantity"]
        if any(p not in self.products or not self.products[p]["is_active"] for p in need):
            return "product_unavailable", None
        if any(q > self.products[p]["stock_qty"] for p, q in need.items()):
            return "insufficient_stock", None
        for p, q in need.items():
            self.products[p]["stock_qty"] -= q
        new = r["log"], r["request_id"]
        total = sum((self.products[i["product_id"]]["price"] * i["quantity"] for i in body["items"]), Decimal(0))
        self.orders[new] = {"status": "pending", "customer_id": customer, "total_amount": total}
        self.lines[new] = list(need.items())
        if r["kind"] == "checkout":
            self.invoices[new] = {"status": "unpaid", "paid_at": None}
        if r["order_ref"] is not None:
            self.refs[r["order_ref"]] = new
        return None, "pending"

    def order_status(self, r, account, body, target, order, invoice):
        if order is None:
            return "unknown_order"
        if body["status"] not in MOVES.get(order["status"], ()):
            return "invalid_transition"
        order["status"] = body["status"]
        if body["status"] == "cancelled":
            for p, q in self.lines[target]:
                if p in self.products:
                    self.products[p]["stock_qty"] += q

    def issue_invoice(self, r, account, body, target, order, invoice):
        if order is None:
            return "unknown_order"
        if order["status"] == "cancelled":
            return "order_cancelled"
        if invoice:
            return "already_invoiced"
        self.invoices[target] = {"status": "unpaid", "paid_at": None}

    def pay_invoice(self, r, account, body, target, order, invoice):
        if invoice is None:
            return "unknown_invoice"
        if invoice["status"] != "unpaid":
            return "not_unpaid"
        self.settle(r, order, invoice)

    def pay_my_order(self, r, account, body, target, order, invoice):
        if order is None or order["customer_id"] is None or order["customer_id"] != account["customer_id"]:
            return "not_found"
        if invoice and invoice["status"] == "paid":
            return "already_paid"
        self.settle(r, order, invoice)

    def settle(self, r, order, invoice):
        if invoice and invoice["status"] == "unpaid":
            invoice |= {"status": "paid", "paid_at": r["received_at"]}
        if order and order["status"] == "pending":
            order["status"] = "confirmed"


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


def test_all_requests_equal_one_after_the_other(spark, location):
    shop = Shop(location)
    want = {(r["log"], r["request_id"]): (r["kind"], *shop.apply(r)) for r in shop.requests(KINDS)}
    out = all_requests.apply_all_requests(load_tables(spark, location))
    got = {(r.source_log, r.request_id): (r.kind, r.reason, r.order_status) for r in out.result.collect()}
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {} and len(got) == len(want)
    assert {(k, r) for k, r, _ in want.values()} >= {("place_order", "insufficient_stock"), ("pay_invoice", None), ("issue_invoice", None)}

    products = {r.product_id: (r.stock_qty, r.is_active) for r in out.tables["products"].collect()}
    assert products == {k: (p["stock_qty"], p["is_active"]) for k, p in shop.products.items()}
    orders = {r.order_id: r for r in out.tables["shop_orders"].collect()}
    listed = lambda rows: sorted(map(str, rows))
    assert listed((r.status, r.customer_id, r.total_amount) for r in orders.values()) == listed(
        (o["status"], o["customer_id"], o["total_amount"].quantize(Decimal("0.01"))) for o in shop.orders.values())
    invoices = out.tables["invoices"].collect()
    assert listed((orders[i.order_id].status if i.order_id in orders else None, i.status) for i in invoices) == listed(
        (shop.orders.get(k, {}).get("status"), i["status"]) for k, i in shop.invoices.items())
    assert len({i.invoice_id for i in invoices}) == len(invoices)
    lines = out.tables["order_items"].toPandas()
    assert lines.item_id.is_unique and len(lines) > len(shop.rows["order_items"])


def test_only_products_of_changed_orders_are_tried_again(spark, monkeypatch):
    rng, stock, want, orders = random.Random(3), {p: 9 if p < 5 else 900 for p in range(40)}, set(), {}
    for seq in range(60):
        orders[seq] = {p: rng.randint(1, 4) for p in rng.sample(range(40), 3)}
    left = dict(stock)
    for seq, lines in orders.items():
        short = {(seq, p) for p, n in lines.items() if left[p] < n}
        want |= short
        for p, n in lines.items():
            left[p] -= 0 if short else n
    demand = spark.createDataFrame([(seq, p, Decimal(n), stock[p]) for seq, lines in orders.items() for p, n in lines.items()],
                                   "seq long, product_id long, need decimal(20,0), stock_qty long")
    tried, sums = [], all_requests.running_sums

    def counted(rows, *args):
        tried.append(rows.count())
        return sums(rows, *args)

    monkeypatch.setattr(all_requests, "running_sums", counted)
    none = demand.where("false")
    flows = none.select("seq", "product_id", none.need.alias("units"))
    found = all_requests._lacking(demand, flows, none.select("seq", "product_id"), None)
    assert {tuple(r) for r in found.collect()} == want and want
    assert tried[0] == 180 and len(tried) > 1 and tried[-1] < 180


def test_customer_payments_of_both_logs(spark, location):
    shop = Shop(location)
    asked = [r for r in shop.requests({"pay_my_order"}) if r["order_ref"] is None]
    want = {(r["log"], r["request_id"]): (r["target_id"], *shop.apply(r)) for r in asked}
    out = all_requests.settle_customer_payments(load_tables(spark, location))
    got = {(r.source_log, r.request_id): (r.order_id, r.reason, r.order_status) for r in out.result.collect()}
    assert got == want and {log for log, _ in want} == {"request_log", "desk_requests"}
    paid = {r.order_id: r.status for r in out.tables["invoices"].collect()}
    assert paid == {k: i["status"] for k, i in shop.invoices.items()}


def test_setting_requests(spark, location):
    shop = Shop(location)
    values = {c["config_key"]: c["config_value"] for c in shop.rows["system_config"]}
    want = {}
    for r in shop.requests({"set_config"}):
        reason, value = shop.denial(r, shop.account(r)), json.loads(r["body"]).get("config_value") if r["body"] else None
        reason = reason or (None if value else "empty_value") or (None if r["config_key"] in values else "unknown_key")
        want[r["request_id"]] = reason
        if reason is None:
            values[r["config_key"]] = value
    out = settings.apply_setting_requests(load_tables(spark, location))
    assert {r.request_id: r.reason for r in out.result.collect()} == want
    assert {r.config_key: r.config_value for r in out.tables["system_config"].collect()} == values
    assert {None, "forbidden"} <= set(want.values())


def test_deliveries(spark, location):
    shop, by_name = Shop(location), defaultdict(list)
    for p in shop.products.values():
        by_name[p["name"]].append(p)
    want = {}
    for r in shop.requests({"delivery"}):
        found, quantity = by_name.get(r["product_name"], []), r["quantity"]
        reason = ("bad_quantity" if quantity is None or quantity <= 0 else "unknown_name" if not found
                  else "ambiguous_name" if len(found) > 1 else None)
        want[r["request_id"]] = (None if reason else found[0]["product_id"], quantity, reason)
        if reason is None:
            found[0]["stock_qty"] += quantity
    out = catalog.book_deliveries(load_tables(spark, location))
    assert {r.request_id: (r.product_id, r.quantity, r.reason) for r in out.result.collect()} == want
    assert {r.product_id: r.stock_qty for r in out.tables["products"].collect()} == {k: p["stock_qty"] for k, p in shop.products.items()}


def test_image_library_grows_once(spark, location):
    t = load_tables(spark, location)
    before = {r.image_id: tuple(r) for r in t.product_images.collect()}
    out = catalog.extend_image_library(t)
    result = out.result.collect()
    known = {r[2] for r in before.values()}
    products = {}
    for p in sorted(t.products.collect(), key=lambda p: p.product_id):
        url = (p.image_url or "").strip()
        if url and url not in known:
            products.setdefault(url, (p.name, "Registered during product create"))
    added = {r.image_url: (r.label, r.source) for r in result if r.added}
    assert products.items() <= added.items() and not known & set(added) and len(added) == sum(r.added for r in result)
    library = out.tables["product_images"]
    after = {r.image_id: tuple(r) for r in library.collect()}
    assert before.items() <= after.items() and len(after) == len(result)
    again = catalog.extend_image_library(t.replace(product_images=library)).result
    assert again.where("added").count() == 0
    listed = catalog.image_library(t).collect()
    uploads = catalog.catalogue_image_uploads(t).result.where("accepted").count()
    assert uploads and len(listed) == len(after) + uploads == len({r.image_id for r in listed})
    assert [(r.label, r.image_id) for r in listed] == sorted((r.label, r.image_id) for r in listed)


def test_products_by_name(spark, location):
    products = pq.read_table(os.path.join(location, "products.parquet")).to_pylist()
    names = {products[0]["name"], products[7]["name"], "no such product"}
    got = [(r.product_id, r.name) for r in jobs.product_lookup(spark, location, sorted(names)).collect()]
    assert got == sorted((p["product_id"], p["name"]) for p in products if p["name"] in names) and len(got) >= 2


def test_merged_customers(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up customers.
    people = [(5, "Ann", None, " ANN@example.test", None, at), (7, "A.", "555", "ann@example.test ", None, at),
              (9, "Anna", "777", "Ann@Example.test", "Road 1", at), (1, "Bo", None, None, None, at), (2, "Bo", None, " ", None, at)]
    t = load_tables(spark, "unused").replace(
        shop_customers=spark.createDataFrame(people, "customer_id long, name string, phone string, email string, address string, created_at timestamp"),
        shop_orders=spark.createDataFrame([(1, 7), (2, 9), (3, None), (4, 44), (5, 1)], "order_id long, customer_id long"),
        accounts=spark.createDataFrame([(1, 9), (2, None)], "account_id long, customer_id long"))
    out = customers.merge_duplicate_customers(t)
    assert sorted((r.customer_id, r.name, r.phone, r.address, r.merged, r.orders) for r in out.result.collect()) == [
        (1, "Bo", None, None, 0, 1), (2, "Bo", None, None, 0, 0), (5, "Ann", "555", "Road 1", 2, 2)]
    assert sorted((r.order_id, r.customer_id) for r in out.tables["shop_orders"].collect()) == [(1, 5), (2, 5), (3, None), (4, 44), (5, 1)]
    assert sorted((r.account_id, r.customer_id) for r in out.tables["accounts"].collect()) == [(1, 5), (2, None)]
    again = customers.merge_duplicate_customers(t.replace(**{k: v for k, v in out.tables.items() if k != "customer_map"}))
    assert again.result.agg({"merged": "sum"}).first()[0] == 0
