"""Order requests and lookups by name on real tables, against plain Python."""

from collections import Counter, defaultdict

import pytest

from tillroll import jobs
from tillroll.plans import access, accounts, audit, catalog, orders, sales, stock
from tillroll.sources.tables import load_tables

from . import tinyshop
from .conftest import data_dir
from .test_all_requests import Shop
from .test_requests_bruteforce import _strict


@pytest.fixture(scope="module")
def shop():
    return Shop(data_dir("sf0.01"))


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("sf0.01"))


def bodies(shop, *kinds):
    """Distinct requests of the shop's own log in order, with their body as a dict or None."""
    seen = {r["request_id"]: r for r in shop.rows["request_log"] if r["kind"] in kinds}
    for _, r in sorted(seen.items()):
        try:
            body = _strict(r["body"])
        except (TypeError, ValueError):
            body = None
        yield r | {"log": "request_log", "order_ref": None}, body if isinstance(body, dict) else None


def whole(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def test_checkouts_in_request_order(tables):
    shop = Shop(data_dir("sf0.01"))
    want = {r["request_id"]: shop.apply(r)[0] for r, _ in bodies(shop, "checkout")}
    out = orders.process_checkouts(tables)
    rows = out.result.collect()
    assert {r.request_id: r.reason for r in rows} == want and None in want.values()
    total = {k[1]: o["total_amount"] for k, o in shop.orders.items() if isinstance(k, tuple)}
    assert {r.request_id: r.total_amount for r in rows if r.accepted} == total
    assert {r.product_id: r.stock_qty for r in out.tables["products"].collect()} == {k: p["stock_qty"] for k, p in shop.products.items()}


def test_lines_priced_and_checked_alone(shop, tables):
    lines, checks = {}, {}
    for r, body in bodies(shop, "place_order", "checkout"):
        items = (body or {}).get("items")
        if not isinstance(items, list):
            continue
        failing = None
        for i, item in enumerate(items):
            product, quantity = (whole(item.get(k)) for k in ("product_id", "quantity"))
            known = shop.products.get(product)
            lines[r["request_id"], i] = (product, quantity, known and known["price"])
            if failing is None and (not known or not known["is_active"]):
                failing = ("product_unavailable", product, quantity, known and known["stock_qty"])
            elif failing is None and quantity is not None and quantity > known["stock_qty"]:
                failing = ("insufficient_stock", product, quantity, known["stock_qty"])
        if items:
            checks[r["request_id"]] = failing or (None,) * 4
    priced = orders.price_order_lines(tables).collect()
    assert {(r.request_id, r.line_no): (r.product_id, r.quantity, r.unit_price) for r in priced} == lines
    assert all(r.subtotal == (None if None in (r.quantity, r.unit_price) else r.quantity * r.unit_price) for r in priced)
    got = {r.request_id: (r.reason, r.product_id, r.requested, r.available) for r in orders.check_order_stock(tables).collect()}
    assert got == checks


def test_stock_of_cancelled_orders_returns_once(tables):
    shop, units = Shop(data_dir("sf0.01")), Counter()
    for r, _ in bodies(shop, "order_status"):
        before = shop.orders.get(r["target_id"], {}).get("status")
        if shop.apply(r) == (None, "cancelled") and before != "cancelled":
            for product, quantity in shop.lines[r["target_id"]]:
                units[product] += quantity
    got = {r.product_id: (r.units_returned, r.new_stock_qty) for r in orders.restock_cancelled_orders(tables).result.collect()}
    assert got == {p: (n, shop.products[p]["stock_qty"]) for p, n in units.items() if p in shop.products}


def test_last_image_of_each_product(shop, tables):
    want = {}
    for r, body in bodies(shop, "set_product_image"):
        url = (body or {}).get("image_url")
        if shop.denial(r, shop.account(r)) is None and body is not None and r["target_id"] in shop.products and len(url or "") <= 500:
            want[r["target_id"]] = (url or "").strip() or None
    out = catalog.assign_product_images(tables)
    assert {r.product_id: r.image_url for r in out.result.collect()} == want
    after = {r.product_id: r.image_url for r in out.tables["products"].collect()}
    assert after == {k: want.get(k, p["image_url"]) for k, p in shop.products.items()}


def test_staff_named_in_logins(shop, tables):
    names = {(body or {}).get("username") for r, body in bodies(shop, "login") if r["realm"] == "staff"}
    want = {a["account_id"]: (a["login_name"], shop.roles[a["role_id"]]["role_name"], a["is_active"]) for a in shop.accounts.values()
            if a["realm"] == "staff" and a["login_name"] in names and a["role_id"] in shop.roles}
    got = accounts.user_lookup(tables).collect()
    assert {r.user_id: (r.username, r.role_name, r.is_active) for r in got} == want and len(got) == len(want)


def test_lookups_by_name(spark, shop, tables):
    once = lambda rows: {n for n, k in Counter(r["name"] for r in rows).items() if k == 1}
    supplier = next(s for s in tables.shop_suppliers.orderBy("supplier_id").collect()
                    if s.name in once([r.asDict() for r in tables.shop_suppliers.collect()]))
    assert {r.product_id for r in stock.supplier_products(tables, supplier.name).collect()} == {
        k for k, p in shop.products.items() if p["supplier_id"] == supplier.supplier_id}
    assert stock.supplier_products(tables, "nobody's name").count() == 0

    buyers = Counter(o["customer_id"] for o in shop.rows["shop_orders"])
    customer = max((c for c in shop.rows["shop_customers"] if c["name"] in once(shop.rows["shop_customers"])), key=lambda c: buyers[c["customer_id"]])
    invoice = {k: i["status"] for k, i in shop.invoices.items()}
    got = sales.customer_history(tables, customer["name"]).collect()
    assert {(r.order_id, r.status, r.invoice_status) for r in got} == {
        (o["order_id"], o["status"], invoice.get(o["order_id"])) for o in shop.rows["shop_orders"] if o["customer_id"] == customer["customer_id"]}
    assert got and [r.created_at for r in got] == sorted((r.created_at for r in got), reverse=True)

    logs = tables.audit_logs.collect()
    of = defaultdict(set)
    for r in logs:
        of[r.user_id].add(r.log_id)
    user = next(a for a in shop.accounts.values() if a["realm"] == "staff" and of[a["account_id"]])
    found = [r.log_id for r in audit.audit_by_user(tables, user["login_name"]).collect()]
    assert set(found) == of[user["account_id"]] and len(found) == len(set(found))


def test_stock_ledger_and_new_ids(spark, shop, tables):
    status = {o["order_id"]: o["status"] for o in shop.rows["shop_orders"]}
    sold, cancelled = Counter(), Counter()
    for i in shop.rows["order_items"]:
        (cancelled if status.get(i["order_id"]) == "cancelled" else sold)[i["product_id"]] += i["quantity"]
    got = {r.product_id: (r.stock_qty, r.units_sold, r.units_cancelled) for r in catalog.stock_movement_ledger(tables).collect()}
    assert got == {k: (p["stock_qty"], sold[k], cancelled[k]) for k, p in shop.products.items()}
    ids = sorted({r["request_id"] for r in shop.rows["request_log"] if r["kind"] == "add_product"})
    assert {r.request_id: r.new_id for r in catalog.assign_identities(tables).collect()} == {
        r: max(shop.products) + i for i, r in enumerate(ids, 1)}


def test_feed_ages_follow_the_feed(spark):
    location = data_dir("sf0.001")
    feed, ages = jobs.activity_feed(spark, location).collect(), jobs.feed_ages(spark, location).collect()
    assert len(feed) == len(ages) > 0


def test_signing_in_moves_requests_once(spark, tmp_path):
    """Several sessions can share a token; the one opened last of those valid then counts."""
    rows = tinyshop.base_tables()
    opened = lambda number, account, start, end: (number, "staff", account, "f" * 32, tinyshop.at(start), tinyshop.at(end), None, True)
    rows["login_sessions"] += [opened(5, 1, 0, 100), opened(6, 2, 10, 50), opened(7, 3, 10, 20)]
    rows["request_log"] = [tinyshop.request(n, minute, "restock", token="f" * 32) for n, minute in enumerate([-1, 5, 15, 20, 60, 100])]
    t = load_tables(spark, tinyshop.write(spark, str(tmp_path), rows))
    signed_in = access.authorize(t, t.request_log.select("request_id", "realm", "token", "kind", "module", "received_at"))
    assert {r.request_id: r.account_id for r in signed_in.collect()} == {0: None, 1: 1, 2: 3, 3: 2, 4: 1, 5: None}
    assert "Aggregate [request_id" not in signed_in._jdf.queryExecution().optimizedPlan().toString()
