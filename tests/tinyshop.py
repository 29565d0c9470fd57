"""A tiny shop written to Parquet by the tests, with odd rows on purpose.

All names, hashes and tokens below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from tillroll.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 9, 0, tzinfo=dt.timezone.utc)
ADMIN_TOKEN = "a" * 32      # made-up staff token (Admin role)
CASHIER_TOKEN = "c" * 32    # made-up staff token (Cashier role: no stock or admin rights)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def base_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rnd = random.Random(seed)
    roles = [(1, "Admin", None, True, True, True, True, T0), (2, "Cashier", "till", False, True, False, True, T0),
             (3, "Auditor", None, False, False, False, True, T0)]
    cats = [(1, "Bakery", None, T0), (2, "Dairy", "milk", T0), (3, "Empty", None, T0)]
    accounts = [(1, "staff", "boss", "h1", 1, None, True, T0, None),
                (2, "staff", "till", "h2", 2, None, True, T0, None),
                (3, "staff", "gone", "h3", 2, None, False, T0, None),
                (10, "customer", "ann@example.test", "h10", None, 100, True, T0, None)]
    suppliers = [(1, "Mill", None, "555", None, None, T0), (2, "Mill", None, None, None, None, T0)]
    products = []
    for pid in range(1, 9):
        products.append((pid, f"Item {pid} ", rnd.choice([1, 2, None]), Decimal(f"{rnd.randint(0, 900) / 100:.2f}"),
                         rnd.choice([0, 1, 2, 3, 5, 8, -1]), rnd.choice([1, 2, None, 99]),
                         rnd.choice([None, " ", f" /img/{pid}.png "]), pid != 7, T0))
    customers = [(100, "Ann", None, "ann@example.test", None, T0), (101, "Bo", None, None, None, T0)]
    statuses = ["pending", "confirmed", "shipped", "completed", "cancelled", "Pending "]
    orders = [(o, rnd.choice([100, 101, None, 555]), rnd.choice([1, 2, None]), Decimal("10.00"),
               rnd.choice(statuses), at(-1000 + o), at(-1000 + o)) for o in range(1, 13)]
    items = [(i, rnd.randint(1, 12), rnd.randint(1, 9), rnd.choice([1, 2, 0, -1]), Decimal("1.50"))
             for i in range(1, 30)]
    invoices = [(1, 1, at(-900), (at(-900) + dt.timedelta(days=14)).date(), None, "unpaid", None),
                (2, 2, at(-900), None, at(-800), "paid", None),
                (3, 3, at(-900), (at(-900) + dt.timedelta(days=14)).date(), None, "unpaid", None)]
    sessions = [(1, "staff", 1, ADMIN_TOKEN, at(-60), at(24 * 60), "10.0.0.1", True),
                (2, "staff", 2, CASHIER_TOKEN, at(-60), at(24 * 60), "10.0.0.2", True),
                (3, "customer", 10, "d" * 64, at(-60), at(24 * 60), None, True),
                (4, "staff", 3, "e" * 32, at(-60), at(-30), None, True)]
    audit = [(1, 1, "LOGIN", "sessions", 1, None, '{"a": 1}', None, at(-5)),
             (1, 1, "LOGIN", "sessions", 1, None, '{"a": 1}', None, at(-5)),
             (2, None, "CLEANUP", "sessions", None, "{'bad': 1}", None, None, at(-4))]
    return {"staff_roles": roles, "categories": cats, "accounts": accounts, "shop_suppliers": suppliers,
            "products": products, "shop_customers": customers, "shop_orders": orders, "order_items": items,
            "invoices": invoices, "login_sessions": sessions, "audit_logs": audit, "request_log": []}


def request(rid, minute, kind, body=None, token=ADMIN_TOKEN, realm="staff", module=None, target=None, cart=None,
            late_minutes=0.0):
    ts = at(minute - late_minutes)
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, at(minute), ts, realm, token, "10.0.0.9", kind, module, target, cart, text)


def write(spark, folder: str, tables: dict[str, list[tuple]], split_requests: int = 1) -> str:
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        if name == "request_log" and split_requests > 1:
            n = len(rows)
            for i in range(split_requests):
                part = rows[i * n // split_requests:(i + 1) * n // split_requests]
                spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.mode("append") \
                    .parquet(f"{folder}/{name}.parquet")
            continue
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
