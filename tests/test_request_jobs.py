"""Request-processing jobs against step-by-step Python versions on tiny shops."""

import random
import tempfile

from tillroll import jobs
from tillroll.plans import orders, sessions
from tillroll.sources.tables import load_tables
from tillroll.streaming import streams

from .conftest import data_dir
from .tinyshop import ADMIN_TOKEN, CASHIER_TOKEN, base_tables, request, write

CART_KINDS = ["cart_add", "cart_add", "cart_change", "cart_remove", "cart_buy_now", "cart_checkout"]


def random_cart_events(seed: int, n: int = 160):
    rnd = random.Random(seed)
    rows = []
    for rid in range(1, n + 1):
        kind = rnd.choice(CART_KINDS)
        pid = rnd.choice([1, 2, 3, 4, 7, 99])
        body = {} if kind == "cart_checkout" else {"product_id": pid}
        if kind == "cart_change":
            body["delta"] = rnd.choice([-2, -1, 1, 2, 5])
        if rnd.random() < 0.03:
            body = '{"product_id": '  # truncated body, made up
        minute = rid * 3 + rnd.choice([0, 0, 0, -7])  # some events arrive out of browser order
        rows.append(request(rid, minute, kind, body, token=None, realm="guest", cart=rnd.choice(["g1", "g2", "c100"])))
    rows.append(rows[5])  # a retried request delivered twice
    return rows


def replay_model(tables, reqs):
    import json
    prod = {p[0]: p for p in tables["products"]}
    seen, evs = set(), []
    for r in reqs:
        if r[0] in seen or r[9] is None:
            continue
        seen.add(r[0])
        try:
            body = json.loads(r[10])
        except (TypeError, ValueError):
            continue
        evs.append((r[9], r[2], r[0], r[6], body))
    out = {}
    for cart in {e[0] for e in evs}:
        mine = sorted([e for e in evs if e[0] == cart], key=lambda e: (e[1], e[2]))
        cos = [i for i, e in enumerate(mine) if e[3] == "cart_checkout"]
        if cos:
            mine = mine[cos[-1] + 1:]
        lines = {}
        for _, _, _, kind, body in mine:
            pid = body.get("product_id")
            p = prod.get(pid)
            stock = p[4] if p else 0
            on_sale = bool(p and p[7] and p[4] > 0)
            if kind == "cart_add":
                if pid in lines:
                    if lines[pid] < stock:
                        lines[pid] += 1
                elif on_sale:
                    lines[pid] = 1
            elif kind == "cart_buy_now":
                if pid not in lines and on_sale:
                    lines[pid] = 1
            elif kind == "cart_change" and pid in lines:
                new = lines[pid] + body.get("delta", 0)
                if new > (stock if on_sale else 0):
                    pass
                elif new <= 0:
                    del lines[pid]
                else:
                    lines[pid] = new
            elif kind == "cart_remove":
                lines.pop(pid, None)
        for pid, q in lines.items():
            out[(cart, pid)] = (q, prod[pid][3])
    return out


def status_model(tables, reqs):
    import json
    moves = {"pending": {"confirmed", "cancelled"}, "confirmed": {"shipped", "cancelled"}, "shipped": {"completed"}}
    state = {o[0]: o[4] for o in tables["shop_orders"]}
    out = {}
    for r in sorted({r[0]: r for r in reqs}.values()):
        rid, token, target, body = r[0], r[4], r[8], r[10]
        if token != ADMIN_TOKEN:
            out[rid] = (False, "forbidden" if token == CASHIER_TOKEN else "unauthenticated")
            continue
        try:
            to = json.loads(body)["status"]
        except (TypeError, ValueError, KeyError):
            out[rid] = (False, "bad_request")
            continue
        if to not in ("confirmed", "shipped", "completed", "cancelled"):
            out[rid] = (False, "bad_request")
        elif target not in state:
            out[rid] = (False, "unknown_order")
        elif to in moves.get(state[target], ()):
            state[target] = to
            out[rid] = (True, None)
        else:
            out[rid] = (False, "invalid_transition")
    return out


def test_order_status_changes_match_model(spark):
    rnd = random.Random(21)
    tables = base_tables(seed=3)
    reqs = []
    for rid in range(1, 90):
        tok = rnd.choice([ADMIN_TOKEN] * 6 + [CASHIER_TOKEN, "nope"])
        body = {"status": rnd.choice(["confirmed", "shipped", "completed", "cancelled", "Shipped", "pending"])}
        if rnd.random() < 0.05:
            body = "{'status': 'shipped'}"  # single-quoted JSON, made up
        reqs.append(request(rid, rid, "order_status", body, token=tok, module=rnd.choice(["sales", " SALES "]),
                            target=rnd.choice(list(range(1, 13)) + [77])))
    tables["request_log"] = reqs
    # Cashier may use sales; make its verdict forbidden by asking for a module it lacks.
    tables["request_log"] = [r if r[4] != CASHIER_TOKEN else r[:7] + ("stock",) + r[8:] for r in reqs]
    folder = write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables)
    got = {r.request_id: (r.accepted, r.reason)
           for r in orders.apply_order_status_changes(load_tables(spark, folder)).result.collect()}
    assert got == status_model(tables, tables["request_log"])


def test_logins_and_logouts(spark):
    tables = base_tables()
    tables["request_log"] = [
        request(1, 0, "login", {"username": "boss", "password_hash": "h1", "token": "t1"}, token=None),
        request(2, 10, "login", {"username": "boss", "password_hash": "h1", "token": "t2"}, token=None),
        request(3, 11, "login", {"username": "gone", "password_hash": "h3", "token": "t3"}, token=None),
        request(4, 12, "login", {"username": "boss", "password_hash": "zz", "token": "t4"}, token=None),
        request(5, 13, "login", '{"username": "boss"', token=None),  # truncated, made up
        request(6, 20, "logout", token=ADMIN_TOKEN),
        request(7, 21, "logout", token=ADMIN_TOKEN),
        request(8, 22, "logout", token="unknown"),
        request(9, 23, "logout", token="e" * 32),  # expired staff session
    ]
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables))
    got = {r.request_id: (r.account_id, r.outcome, r.superseded_at is not None)
           for r in sessions.process_logins(t).result.collect()}
    assert got == {1: (1, "ok", True), 2: (1, "ok", False), 3: (3, "disabled", False),
                   4: (None, "invalid_credentials", False)}
    outs = {r.request_id: r.closed for r in sessions.apply_logouts(t).result.collect()}
    assert outs == {6: 1, 7: 0, 8: 0, 9: 0}


def test_stream_order_status_matches_sequential(spark):
    import json
    rnd = random.Random(31)
    tables = base_tables(seed=5)
    reqs = []
    for rid in range(1, 120):
        if rnd.random() < 0.3:
            reqs.append(request(rid, rid, "pay_invoice", None, module="sales", target=rnd.choice([1, 2, 3, 9])))
        else:
            reqs.append(request(rid, rid, "order_status", {"status": rnd.choice(["confirmed", "shipped", "completed",
                                                                                  "cancelled"])},
                                module="sales", target=rnd.choice(list(range(1, 13)) + [77])))
    # Some arrive within the two hours but after later ones, some twice.
    arrived = reqs[:40] + reqs[60:90] + reqs[40:60] + reqs[85:]
    tables["request_log"] = arrived
    folder = write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables, split_requests=3)
    got = {r.request_id: (r.order_id, r.accepted, r.reason)
           for r in streams.stream_order_status(spark, folder, tempfile.mkdtemp(prefix="work-", dir="/tmp")).collect()}
    # Step-by-step: requests in time order, payments confirm pending orders.
    moves = {"pending": {"confirmed", "cancelled"}, "confirmed": {"shipped", "cancelled"}, "shipped": {"completed"}}
    status = {o[0]: o[4] for o in tables["shop_orders"]}
    inv_order = {i[0]: i[1] for i in tables["invoices"]}
    inv_status = {i[1]: i[5] for i in tables["invoices"]}
    want = {}
    for r in reqs:
        rid, kind, target = r[0], r[6], r[8]
        if kind == "pay_invoice":
            if target not in inv_order:
                want[rid] = (None, False, "unknown_invoice")
                continue
            o = inv_order[target]
            if inv_status.get(o) == "unpaid":
                inv_status[o] = "paid"
                if status[o] == "pending":
                    status[o] = "confirmed"
                want[rid] = (o, True, None)
            else:
                want[rid] = (o, False, "not_unpaid")
        else:
            to = json.loads(r[10])["status"]
            if target not in status:
                want[rid] = (None, False, "unknown_order")
            elif to in moves.get(status[target], ()):
                status[target] = to
                want[rid] = (target, True, None)
            else:
                want[rid] = (target, False, "invalid_transition")
    assert got == want


def test_staff_profiles_resolve_valid_sessions(spark):
    from tillroll.plans import access
    tables = base_tables()
    tables["request_log"] = [request(1, 0, "me"), request(2, 1, "me", token=CASHIER_TOKEN),
                             request(3, 2, "me", token="e" * 32), request(4, 3, "me", token=None)]
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables))
    got = {r.request_id: (r.username, r.role_name) for r in access.validate_staff_sessions(t).collect()}
    assert got == {1: ("boss", "Admin"), 2: ("till", "Cashier")}


def sessions_model(tables, rows):
    import datetime as dt
    import json
    accounts = {(a[1], a[2], a[3]): a for a in tables["accounts"]}
    seen_max, on_time, seen = None, [], set()
    for r in rows:
        late = seen_max is not None and r[2] < seen_max - dt.timedelta(hours=2)
        seen_max = r[2] if seen_max is None else max(seen_max, r[2])
        if not late and r[0] not in seen:
            seen.add(r[0])
            on_time.append(r)
    opened = []
    for r in on_time:
        if r[6] != "login":
            continue
        try:
            body = json.loads(r[10])
        except (TypeError, ValueError):
            continue
        a = accounts.get((r[3], body.get("email" if r[3] == "customer" else "username"), body.get("password_hash")))
        if a and a[6]:
            opened.append((body["token"], r[3], a[0], (r[2], r[0]), r[2] + dt.timedelta(hours=8 if r[3] == "staff" else 24)))
    stored = [(s[3], s[1], s[2], (s[4], -1), s[5]) for s in tables["login_sessions"] if s[5] > s[4]]
    out = {}
    for token, realm, acct, begin, expiry in stored + opened:
        ends = [(expiry, 2, "expired")]
        ends += [(o[3][0], 0, "superseded") for o in opened if o[2] == acct and o[3] > begin]
        ends += [(r[2], 1, "logout") for r in on_time if r[6] == "logout" and r[3] == realm and r[4] == token
                 and (r[2], r[0]) >= begin]
        end = min(ends)
        if end[0] <= seen_max - dt.timedelta(hours=2):
            out[(realm, token)] = (acct, end[0], end[2])
    return out


def test_stream_sessions_match_model_across_files(spark):
    tables = base_tables()

    def login(rid, m, tok, pw="h1", late_minutes=0.0):
        return request(rid, m, "login", {"username": "boss", "password_hash": pw, "token": tok}, token=None,
                       late_minutes=late_minutes)

    rows = [login(1, 0, "s1"), request(2, 30, "logout", token="s2"),      # logout delivered before its login
            login(3, 20, "s2"), login(4, 40, "s3", pw="wrong"),
            request(5, 60, "logout", token="s1", late_minutes=0), login(6, 70, "s4"),
            login(7, 200, "s5"), login(8, 400, "s6", late_minutes=300),   # arrives far too late: ignored
            request(9, 700, "logout", token="s5"), login(10, 2000, "s7")]
    tables["request_log"] = rows
    folder = write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables, split_requests=3)
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    ended = streams.stream_sessions(spark, folder, work).collect()
    got = {(r.realm, r.token): (r.account_id, r.ended_at.replace(tzinfo=None), r.end_reason) for r in ended}
    # Going on from the saved state repeats nothing.
    assert sorted(streams.stream_sessions(spark, folder, work).collect()) == sorted(ended) and len(got) == len(ended)
    want = {k: (v[0], v[1].astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None), v[2])
            for k, v in sessions_model(tables, rows).items()}
    assert got == want


def test_delete_rules(spark):
    import pytest
    from tillroll.plans import staff
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), base_tables()))
    customers = spark.createDataFrame([(100,)], "customer_id bigint")
    tables, deleted, updated = staff.delete_rows(t, "shop_customers", customers)
    assert {r.account_id for r in tables["accounts"].collect()} == {1, 2, 3}
    assert {r.session_id for r in tables["login_sessions"].collect()} == {1, 2, 4}
    orders_of_100 = {o.order_id for o in t.shop_orders.collect() if o.customer_id == 100}
    assert {r[0] for r in updated["shop_orders"].collect()} == orders_of_100
    assert all(o.customer_id != 100 for o in tables["shop_orders"].collect())
    # Staff who took orders cannot be deleted while their orders exist.
    takers = spark.createDataFrame([(1,)], "account_id bigint")
    if any(o.user_id == 1 for o in t.shop_orders.collect()):
        with pytest.raises(staff.DeleteRestricted):
            staff.delete_rows(t, "accounts", takers)


def test_invoice_jobs_match_model(spark):
    import json
    rnd = random.Random(41)
    tables = base_tables(seed=6)
    reqs = []
    for rid in range(1, 80):
        tok = rnd.choice([ADMIN_TOKEN] * 5 + ["nope"])
        if rnd.random() < 0.5:
            body = {"order_id": rnd.choice(list(range(1, 13)) + [99])}
            if rnd.random() < 0.5:
                body["due_days"] = rnd.choice([7, 30, 0, -2, "5"])
            reqs.append(request(rid, rid, "issue_invoice", body, token=tok, module="sales"))
        else:
            reqs.append(request(rid, rid, "pay_invoice", None, token=tok, module="sales",
                                target=rnd.choice([1, 2, 3, 42])))
    tables["request_log"] = reqs
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables))
    status = {o[0]: o[4] for o in tables["shop_orders"]}
    invoiced = {i[1] for i in tables["invoices"]}
    inv_status = {i[0]: i[5] for i in tables["invoices"]}
    inv_order = {i[0]: i[1] for i in tables["invoices"]}
    issue, pay = {}, {}
    for r in reqs:
        rid, tok = r[0], r[4]
        if r[6] == "issue_invoice":
            body = json.loads(r[10])
            due = body.get("due_days", 14)
            if tok != ADMIN_TOKEN:
                issue[rid] = "unauthenticated"
            elif not (isinstance(due, int) and due > 0):
                issue[rid] = "bad_request"
            elif body["order_id"] not in status:
                issue[rid] = "unknown_order"
            elif status[body["order_id"]] == "cancelled":
                issue[rid] = "order_cancelled"
            elif body["order_id"] in invoiced:
                issue[rid] = "already_invoiced"
            else:
                invoiced.add(body["order_id"])
                issue[rid] = None
        else:
            target = r[8]
            if tok != ADMIN_TOKEN:
                pay[rid] = ("unauthenticated", None)
            elif target not in inv_status:
                pay[rid] = ("unknown_invoice", None)
            elif inv_status[target] != "unpaid":
                pay[rid] = ("not_unpaid", None)
            else:
                inv_status[target] = "paid"
                o = status[inv_order[target]]
                pay[rid] = (None, "confirmed" if o == "pending" else o)
    got_issue = {r.request_id: r.reason for r in orders.issue_invoices(t).result.collect()}
    got_pay = {r.request_id: (r.reason, r.order_status_after) for r in orders.settle_invoice_payments(t).result.collect()}
    assert got_issue == issue
    assert got_pay == pay


def test_stock_requests_match_model(spark):
    import json

    from tillroll.plans import catalog
    rnd = random.Random(52)
    tables = base_tables(seed=7)
    reqs = []
    for rid in range(1, 70):
        tok = rnd.choice([ADMIN_TOKEN] * 5 + [CASHIER_TOKEN])
        target = rnd.choice([1, 2, 3, 7, 50])
        if rnd.random() < 0.5:
            reqs.append(request(rid, rid, "restock", {"add_qty": rnd.choice([1, 5, 0, -1, 2.5])}, token=tok,
                                module="stock", target=target))
        else:
            body = rnd.choice([{"is_active": True}, {"is_active": False}, {"is_active": "yes"}, {}])
            reqs.append(request(rid, rid, "set_product_active", body, token=tok, module="stock", target=target))
    tables["request_log"] = reqs
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables))
    stock = {p[0]: p[4] for p in tables["products"]}
    active = {p[0]: p[7] for p in tables["products"]}
    last_flag = {}
    for r in reqs:
        body = json.loads(r[10])
        ok_auth = r[4] == ADMIN_TOKEN
        if r[6] == "restock":
            q = body.get("add_qty")
            if ok_auth and isinstance(q, int) and q > 0 and r[8] in stock:
                stock[r[8]] += q
        elif ok_auth and isinstance(body.get("is_active"), bool) and r[8] in active:
            last_flag[r[8]] = body["is_active"]
    got_stock = {r.product_id: r.stock_qty for r in catalog.apply_restocks(t).tables["products"].collect()}
    assert got_stock == stock
    got_flags = {r.product_id: (r.is_active, r.changed) for r in catalog.set_product_active(t).result.collect()}
    assert got_flags == {p: (f, f != active[p]) for p, f in last_flag.items()}


def test_signups_match_model(spark):
    import json

    from tillroll.plans import staff
    tables = base_tables()
    long_mail = "x" * 150 + "@example.test"  # made-up address over 150 characters
    bodies = [
        {"email": "new@example.test", "password_hash": "p", "full_name": "New", "token": "k1"},
        {"email": "new@example.test", "password_hash": "p", "full_name": "Again", "token": "k2"},
        {"email": "ann@example.test", "password_hash": "p", "full_name": "Ann", "token": "k3"},
        {"email": long_mail, "password_hash": "p", "full_name": "Long", "token": "k4"},
        {"email": "ab", "password_hash": "p", "full_name": "Short", "token": "k5"},
        {"email": "bo@example.test", "password_hash": "p", "full_name": "", "token": "k6"},
        {"email": " ANN@example.test", "password_hash": "p", "full_name": "Case", "token": "k7"},
    ]
    tables["shop_customers"] = tables["shop_customers"] + [(102, "Ann Two", None, "ann2@example.test", None,
                                                            tables["shop_customers"][0][5])]
    tables["accounts"] = [a for a in tables["accounts"] if a[1] == "staff"]  # no shopper holds an email yet
    tables["request_log"] = [request(i + 1, i, "signup", b, token=None, realm="guest") for i, b in enumerate(bodies)]
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables))
    got = {r.request_id: (r.accepted, r.reason, r.linked_customer_id, r.new_customer)
           for r in staff.signup_customers(t).result.collect()}
    assert got == {1: (True, None, None, True), 2: (False, "email_taken", None, None),
                   3: (True, None, 100, False), 4: (False, "email_too_long", None, None),
                   5: (False, "bad_request", None, None), 6: (False, "bad_request", None, None),
                   7: (True, None, None, True)}
    out = staff.signup_customers(t)
    sessions = {r.token_hash for r in out.tables["login_sessions"].collect()}
    assert {"k1", "k3", "k7"} <= sessions and "k2" not in sessions
    assert json.dumps(sorted(r.login_name for r in out.tables["accounts"].filter("realm = 'customer'").collect())) \
        == json.dumps(sorted(["new@example.test", "ann@example.test", " ANN@example.test"]))


def test_account_commands_match_model(spark):
    from tillroll.plans import staff
    tables = base_tables()
    reqs = [
        request(1, 0, "add_user", {"username": "newbie", "password_hash": "p", "role_name": "Cashier"}, module="admin"),
        request(2, 1, "add_user", {"username": "newbie", "password_hash": "q", "role_name": "Admin"}, module="admin"),
        request(3, 2, "add_user", {"username": "boss", "password_hash": "q", "role_name": "Admin"}, module="admin"),
        request(4, 3, "add_user", {"username": "x", "password_hash": "q", "role_name": "cashier"}, module="admin"),
        request(5, 4, "set_role", {"role_name": "Admin"}, module="admin", target=2),
        request(6, 5, "set_role", {"role_name": "Admin"}, module="admin", target=11),  # the user added by request 1
        request(7, 6, "set_user_active", {"is_active": False}, module="admin", target=2),
        request(8, 7, "set_user_active", {"is_active": False}, module="admin", target=77),
        request(9, 8, "set_role", {"role_name": "Admin"}, token=CASHIER_TOKEN, module="admin", target=2),
        request(10, 9, "set_user_active", {"is_active": "no"}, module="admin", target=2),
    ]
    tables["request_log"] = reqs
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables))
    out = staff.apply_account_commands(t)
    got = {r.request_id: r.reason for r in out.result.collect()}
    assert got == {1: None, 2: "username_taken", 3: "username_taken", 4: "unknown_role", 5: None, 6: None,
                   7: None, 8: "unknown_user", 9: "forbidden", 10: "bad_request"}
    accounts = {r.account_id: (r.login_name, r.role_id, r.is_active) for r in out.tables["accounts"].collect()}
    assert accounts[2] == ("till", 1, False) and accounts[11] == ("newbie", 1, True)
    sessions = {r.session_id: r.is_active for r in out.tables["login_sessions"].collect()}
    assert sessions[2] is False and sessions[1] is True


def test_product_requests(spark):
    from decimal import Decimal

    from tillroll.plans import catalog
    tables = base_tables(seed=3)
    tables["request_log"] = [
        request(1, 0, "add_product", {"name": "Rye", "category": "Bakery", "price": 2.345, "supplier_id": 1,
                                      "image_url": "  /img/rye.png "}, module="stock"),
        request(2, 1, "add_product", {"name": "Odd", "category_id": 42, "price": 1}, module="stock"),
        request(3, 2, "add_product", {"name": "Mystery", "category": "Nope", "price": 0, "stock_qty": 3,
                                      "supplier": "Mill"}, module="stock"),
        request(4, 3, "add_product", {"name": "", "price": 1}, module="stock"),
        request(5, 4, "add_product", {"name": "Cheap", "price": 1}, token=CASHIER_TOKEN, module="stock"),
        request(6, 5, "upload_image", {"label": "Shelf Photo 1!", "content_type": "image/png", "size_bytes": 10,
                                       "source": None}, module="stock"),
        request(7, 6, "upload_image", {"label": "Big", "content_type": "image/png", "size_bytes": 5242881},
                module="stock"),
        request(8, 7, "upload_image", {"label": "Doc", "content_type": "text/plain", "size_bytes": 5},
                module="stock"),
        request(9, 8, "upload_image", {"label": "Edge", "content_type": "image/gif", "size_bytes": 5242880,
                                       "source": "  "}, module="stock"),
    ]
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables))
    added = {r.request_id: r for r in catalog.add_products(t).result.collect()}
    assert added[1].accepted and added[1].product_id == 9 and added[1].category_id == 1
    assert added[1].price == Decimal("2.35") and added[1].image_url == "/img/rye.png" and added[1].stock_qty == 0
    assert added[2].reason == "unknown_category"
    assert added[3].accepted and added[3].product_id == 11 and added[3].category_id is None
    assert added[3].supplier_id == 1  # two suppliers share the name; the lower id is used
    assert added[4].reason == "bad_request" and added[5].reason == "forbidden"
    ups = {r.request_id: (r.accepted, r.reason, r.file_suffix, r.source)
           for r in catalog.catalogue_image_uploads(t).result.collect()}
    assert ups == {6: (True, None, "shelf-photo-1.png", "Staff upload"), 7: (False, "too_large", None, None),
                   8: (False, "unsupported_type", None, None), 9: (True, None, "edge.gif", "Staff upload")}


def test_feed_age_labels(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tillroll.plans.dashboard import age_label
    as_of = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    ages = [0.4, 59.4, 59.6, 61, 3599, 3600, 86399, 86400, 86400 * 3 + 3723]
    rows = [(as_of - dt.timedelta(seconds=s),) for s in ages]
    got = [r[0] for r in spark.createDataFrame(rows, "created_at timestamp")
           .select(age_label(F.col("created_at"), as_of)).collect()]
    assert got == ["0s ago", "59s ago", "1m ago", "1m ago", "59m ago", "1h ago", "23h ago",
                   "Dec 31, 12:00 AM", "Dec 28, 10:57 PM"]


def test_browse_catalog_rules(spark):
    from tillroll.plans import stock
    tables = base_tables(seed=4)
    t = load_tables(spark, write(spark, tempfile.mkdtemp(prefix="shop-", dir="/tmp"), tables))
    upper = {r.product_id for r in stock.browse_catalog(t, search="ITEM 1").collect()}
    lower = {r.product_id for r in stock.browse_catalog(t, search="item 1").collect()}
    assert upper == lower
    rows = stock.browse_catalog(t).collect()
    on_sale = {p[0] for p in tables["products"] if p[7] and p[4] > 0}
    assert {r.product_id for r in rows} == on_sale
    for r in rows:
        assert r.image_url
        assert r.low_stock == (r.stock_qty <= 10)
        assert r.category is not None
    blank = [r for r in rows if r.image_url == "/img/placeholder.png"]
    assert all(p[6] is None or not p[6].strip() for p in tables["products"] if p[0] in {r.product_id for r in blank})
    assert stock.browse_catalog(t, search="%").count() == 0  # no wildcards


def test_order_lookup_gives_the_documents_of_the_asked_orders(spark):
    location = data_dir("sf0.001")
    documents = {r.order_id: r for r in jobs.export_order_documents(spark, location).collect()}
    t = load_tables(spark, location)
    every = [r.order_id for r in t.shop_orders.select("order_id").collect()]
    assert {r.order_id: r for r in jobs.order_lookup(spark, location, every).collect()} == documents
    some = every[:5] + every[:2] + [None, -1]
    assert sorted(jobs.order_lookup(spark, location, some).collect()) == sorted(documents[i] for i in every[:5] if i in documents)
    asked = {r.target_id for log in (t.request_log, t.desk_requests) for r in log.collect()
             if r.kind in ("order_status", "pay_my_order")}
    assert {r.order_id for r in jobs.order_lookup(spark, location).collect()} == asked & documents.keys()
