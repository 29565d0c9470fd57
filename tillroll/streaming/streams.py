"""The six live views as Structured Streaming jobs.

Every job takes the table ``location`` and a ``work_dir`` on shared storage
(checkpoints and outputs live there), runs over all input available now, and
returns its final result as a DataFrame.  Running a job again on the same
``work_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..plans.access import authorize
from ..plans.all_requests import order_step, status_code
from ..plans.carts import cart_step
from ..plans.commands import command_rule, order_items
from ..plans.dashboard import feed_items, feed_types, order_customer_names
from ..plans.sessions import SESSION_HOURS, classify_logins
from ..session import cut_lineage
from ..sources.requests import CART_KINDS, module_key, with_body
from ..sources.tables import load_tables
from .pipeline import (event_stream, in_time_order, latest, run_batches, state_groups, stream_table, write_events,
                       write_versions)


# ------------------------------------------------------------------ request health

def stream_request_health(spark: SparkSession, location: str, work_dir: str) -> DataFrame:
    """Five-minute request counts per module with unauthenticated and forbidden counts."""
    t, folder = load_tables(spark, location), f"{work_dir}/request_health"

    def checked(rows: DataFrame, _: int) -> DataFrame:
        return authorize(t, rows).select("request_id", "ts", F.coalesce(module_key(F.col("module")), F.lit("none")).alias("module"), "verdict")

    write_events(spark, location, folder, checked, columns=("request_id", "realm", "token", "kind", "module", "received_at", "ts"), once=True)
    windows = (event_stream(spark, folder, "request_id long, ts timestamp, module string, verdict string")
               .groupBy(F.window("ts", "5 minutes"), "module")
               .agg(F.count("*").alias("requests"), F.count_if(F.col("verdict") == "unauthenticated").alias("unauthenticated"),
                    F.count_if(F.col("verdict") == "forbidden").alias("forbidden"))
               .select(F.col("window.start").alias("window_start"), "module", "requests", "unauthenticated", "forbidden"))
    write_versions(windows, folder)
    return latest(spark, folder, ["window_start", "module"]).orderBy("window_start", "module")


# ------------------------------------------------------------------ hourly demand

def stream_hourly_demand(spark: SparkSession, location: str, work_dir: str) -> DataFrame:
    """Per hour and kind: order requests, units asked for and distinct products."""
    folder = f"{work_dir}/hourly_demand"

    def asked(rows: DataFrame, _: int) -> DataFrame:
        items = order_items(F.col("obj"))
        return with_body(rows).where(items.isNotNull()).select(
            "request_id", "ts", "kind", F.transform(items, lambda i: F.struct(
                J.json_int(i, "product_id").alias("product_id"), J.json_int(i, "quantity").alias("quantity"))).alias("items"))

    write_events(spark, location, folder, asked, ("place_order", "checkout"), ("request_id", "ts", "kind", "body"), once=True)
    schema = "request_id long, ts timestamp, kind string, items array<struct<product_id:long,quantity:long>>"
    lines = event_stream(spark, folder, schema).select("ts", "kind", F.posexplode_outer("items").alias("place", "item"))
    hours = (lines.groupBy(F.window("ts", "1 hour"), "kind")
             .agg(F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("requests"),
                  F.coalesce(F.sum(F.when(F.col("item.quantity") > 0, F.col("item.quantity"))), F.lit(0)).alias("units"),
                  F.size(F.collect_set("item.product_id")).cast("bigint").alias("products"))  # at most the catalogue
             .select(F.col("window.start").alias("hour_start"), "kind", "requests", "units", "products"))
    write_versions(hours, folder)
    return latest(spark, folder, ["hour_start", "kind"]).orderBy("hour_start", "kind")


# ------------------------------------------------------------------ sessions

SESSION_SCHEMA = ("token string, realm string, account_id bigint, opened_at timestamp, ended_at timestamp, "
                  "end_reason string")
SESSION_EVENTS = ("account_id long, ts timestamp, what string, realm string, token string, at timestamp, request_id long, "
                  "expires_at timestamp")
#: Event time of stored sessions: they come first and must not move the watermark.
LONG_AGO = dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)


def _settle(sessions: list[list], logouts: list[list], passed: int) -> tuple[list[tuple], list[tuple]]:
    """One account's sessions that ended by ``passed``, with end and reason, and the others with the end known so far."""
    sessions.sort(key=lambda s: s[:2])
    closed: dict[tuple, list[list]] = {}
    for logout in sorted(logouts, key=lambda o: o[:2]):
        closed.setdefault(tuple(logout[3:]), []).append(logout[:2])
    ended, waiting, following = [], [], None
    for session in reversed(sessions):
        at, request, expiry, realm, token = session
        ends = [(expiry, 2, "expired")]
        if following is not None:
            ends.append((following, 0, "superseded"))
        own = closed.get((realm, token), [])
        first = bisect_left(own, [at, request])
        if first < len(own):
            ends.append((own[first][0], 1, "logout"))
        end, _, reason = min(ends)
        if end <= passed:
            ended.append((session, end, reason))
        else:
            waiting.append((session, end))
        following = at if request >= 0 else following
    return ended, waiting


def _ended_sessions(_: tuple, parts: Iterator[pd.DataFrame], held) -> Iterator[pd.DataFrame]:
    """Sessions of a group of accounts that have ended by the watermark; the others wait for a timer.

    A session is [time and request id of its opening, expiry, realm, token]; stored ones have request id -1.
    """
    accounts = {int(a): v for a, v in json.loads(held.get[0]).items()} if held.exists else {}
    for part in parts:
        micros = lambda c: part[c].astype("datetime64[us]").astype("int64")
        for account, what, at, request, expiry, realm, token in zip(
                part.account_id, part.what, micros("at"), part.request_id, micros("expires_at"), part.realm, part.token):
            sessions, logouts = accounts.setdefault(int(account), ([], []))
            (sessions if what == "open" else logouts).append([int(at), int(request), int(expiry), realm, token])
    passed, rows, rest, ends = held.getCurrentWatermarkMs() * 1000, [], {}, []
    for account, (sessions, logouts) in accounts.items():
        ended, waiting = _settle(sessions, logouts, passed)
        rows += [(token, realm, account, pd.Timestamp(at, unit="us"), pd.Timestamp(end, unit="us"), reason)
                 for (at, _, _, realm, token), end, reason in ended]
        if waiting:
            oldest = min(session[0] for session, _ in waiting)
            rest[account] = [session for session, _ in waiting], [o for o in logouts if o[0] >= oldest]
            ends += [end for _, end in waiting]
    if rest:
        held.update((json.dumps(rest),))
        held.setTimeoutTimestamp(max(min(ends) // 1000, passed // 1000) + 1)
    elif held.exists:
        held.remove()
    if rows:
        yield pd.DataFrame(rows, columns=[part.split()[0] for part in SESSION_SCHEMA.split(", ")])


def stream_sessions(spark: SparkSession, location: str, work_dir: str) -> DataFrame:
    """Emit each session once it has ended: superseded, logged out or expired.

    Sessions are those stored and those that on-time logins open. A logout
    names a token only, so it is sent to the account that the token belongs to, whichever of
    login and logout arrives first.
    """
    t, folder = load_tables(spark, location), f"{work_dir}/sessions"
    stored = t.login_sessions.where("expires_at > created_at").select(
        "account_id", F.lit(LONG_AGO).cast("timestamp").alias("ts"), F.lit("open").alias("what"), "realm",
        F.col("token_hash").alias("token"), F.col("created_at").alias("at"), F.lit(-1).cast("long").alias("request_id"), "expires_at")

    def changes(rows: DataFrame, number: int) -> DataFrame:
        rows = rows.persist()
        hours = F.when(F.col("realm") == "staff", SESSION_HOURS["staff"]).otherwise(SESSION_HOURS["customer"])
        opened = classify_logins(t.accounts, rows.where("kind = 'login'"), at="ts").where("outcome = 'ok'").select(
            "account_id", F.col("at").alias("ts"), F.lit("open").alias("what"), "realm", "token", "at", "request_id",
            (F.col("at") + F.make_dt_interval(hours=hours)).alias("expires_at"))
        closed = rows.where("kind = 'logout' and token is not null").select("realm", "token", F.col("ts").alias("at"), "request_id")
        for name, part in (("opened", opened), ("closed", closed)):
            part.write.mode("overwrite").parquet(f"{folder}/{name}/{number}")
        so_far = lambda name, first: spark.read.parquet(*[f"{folder}/{name}/{i}" for i in range(first, number + 1)])
        opened, closed = so_far("opened", number), so_far("closed", number)
        owners = lambda df: df.select("realm", "token", "account_id").distinct()
        # New logouts of all sessions, and earlier logouts of sessions that are new.
        of = closed.join(owners(stored.select("realm", "token", "account_id").unionAll(
            so_far("opened", 0).select("realm", "token", "account_id"))), ["realm", "token"])
        if number:
            earlier = spark.read.parquet(*[f"{folder}/closed/{i}" for i in range(number)])
            of = of.unionAll(earlier.join(owners(opened), ["realm", "token"]))
        logouts = of.select("account_id", F.greatest("at", F.lit(LONG_AGO).cast("timestamp")).alias("ts"), F.lit("logout").alias("what"),
                            "realm", "token", "at", "request_id", F.col("at").alias("expires_at"))
        rows.unpersist()
        found = opened.unionByName(logouts)
        return found if number else found.unionByName(stored)

    write_events(spark, location, folder, changes, ("login", "logout"))
    events = spark.readStream.schema(SESSION_EVENTS).parquet(f"{folder}/events/*").withWatermark("ts", "2 hours")
    ended = state_groups(events, "account_id").applyInPandasWithState(
        _ended_sessions, SESSION_SCHEMA, "accounts string", "append", "EventTimeTimeout")
    write_versions(ended, folder, "append", timers=True)
    return spark.read.parquet(f"{folder}/output").drop("batch").orderBy("realm", "token")


# ------------------------------------------------------------------ order status

def _order_event(state: list | None, event: dict) -> tuple[list, dict]:
    code = event["start"] if state is None else state
    code, reason = order_step(int(code), event)
    return code, {"request_id": event["request_id"], "kind": event["kind"], "order_id": event["order_id"],
                  "accepted": reason is None, "reason": reason}


def stream_order_status(spark: SparkSession, location: str, work_dir: str) -> DataFrame:
    """Status changes and payments per order in event-time order; accepted moves and rejects."""
    t, folder = load_tables(spark, location), f"{work_dir}/order_status"
    invoices = t.invoices.select(F.col("invoice_id").alias("_invoice_id"), F.col("order_id").alias("_invoiced"))
    states = t.shop_orders.select(F.col("order_id").alias("_order"), F.col("status").alias("_status")).join(
        t.invoices.groupBy(F.col("order_id").alias("_order")).agg(F.min_by("status", "invoice_id").alias("_invoice")), "_order", "full")

    def named(rows: DataFrame, _: int) -> DataFrame:
        a = with_body(authorize(t, rows))
        paying = F.col("kind") == "pay_invoice"
        a = (a.withColumn("rule", command_rule(F.col("kind"), F.col("realm"), F.col("obj"), ("order_status",)))
             .join(invoices, paying & (F.col("target_id") == F.col("_invoice_id")), "left")
             .withColumn("_named", F.when(paying, F.col("_invoiced")).otherwise(F.col("target_id")))
             .join(states, F.col("_named") == F.col("_order"), "left"))
        known = paying | F.col("_status").isNotNull()
        reason = F.coalesce(
            F.when(F.col("verdict").isin("unauthenticated", "forbidden"), F.col("verdict")),
            F.when(~paying & F.col("rule").isNotNull(), F.lit("bad_request")),
            F.when(paying & F.col("_invoiced").isNull(), F.lit("unknown_invoice")), F.when(~known, F.lit("unknown_order")))
        order = F.when(known, F.col("_named"))
        # Requests that name nothing have a key of their own.
        return a.select("request_id", "ts", F.coalesce(order, -F.col("request_id") - 1).alias("key"), "kind", order.alias("order_id"),
                        J.json_string(F.col("obj"), "status").alias("to_status"), reason.alias("reason"),
                        status_code(F.col("_status"), F.col("_invoice")).alias("start"))

    write_events(spark, location, folder, named, ("order_status", "pay_invoice"),
                 ("request_id", "realm", "token", "kind", "module", "received_at", "ts", "target_id", "body"))
    events = event_stream(spark, folder, "request_id long, ts timestamp, key long, kind string, order_id long, to_status string, "
                                         "reason string, start long")
    write_versions(in_time_order(events, ["key"], _order_event, None,
                                 "request_id long, kind string, order_id long, accepted boolean, reason string"), folder)
    return latest(spark, folder, ["request_id"]).orderBy("request_id")


# ------------------------------------------------------------------ carts

def _cart_event(lines: dict | None, event: dict) -> tuple[dict, None]:
    """``lines`` has the units and price in cents of each product; a checkout empties it."""
    lines = {} if lines is None or event["kind"] == "cart_checkout" else dict(lines)
    product = event["product_id"]
    if event["kind"] != "cart_checkout" and product is not None:
        units, _ = lines.pop(str(int(product)), (0, 0))
        units, _ = cart_step(units, event)
        if units:
            lines[str(int(product))] = units, int(event["cents"])
    return lines, None


def _cart_total(lines: dict | None) -> dict:
    lines = (lines or {}).values()
    return {"units": sum(n for n, _ in lines), "cents": sum(n * cents for n, cents in lines)}


def stream_carts(spark: SparkSession, location: str, work_dir: str) -> DataFrame:
    """Current units and value of every cart that had an on-time cart event."""
    t, folder = load_tables(spark, location), f"{work_dir}/carts"
    products = t.products.select("product_id", (F.col("price") * 100).cast("long").alias("cents"), "stock_qty",
                                 (F.col("is_active") & (F.col("stock_qty") > 0)).alias("on_sale"))

    def filled(rows: DataFrame, _: int) -> DataFrame:
        r = with_body(rows).where("cart_id is not null and obj is not null").select(
            "request_id", "ts", "cart_id", "kind", J.json_int(F.col("obj"), "product_id").alias("product_id"),
            J.json_int(F.col("obj"), "delta").alias("delta"))
        return r.join(products, "product_id", "left").select(
            "request_id", "ts", "cart_id", "kind", "product_id", "delta", "cents", "stock_qty", F.coalesce("on_sale", F.lit(False)).alias("on_sale"))

    write_events(spark, location, folder, filled, CART_KINDS, ("request_id", "ts", "cart_id", "kind", "body"))
    events = event_stream(spark, folder, "request_id long, ts timestamp, cart_id string, kind string, product_id long, delta long, "
                                         "cents long, stock_qty long, on_sale boolean")
    write_versions(in_time_order(events, ["cart_id"], _cart_event, _cart_total, "cart_id string, units long, cents long"), folder)
    return latest(spark, folder, ["cart_id"]).select(
        "cart_id", "units", (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("value")).orderBy("cart_id")


# ------------------------------------------------------------------ activity feed

FEED_SCHEMA = "type string, record_id bigint, label string, created_at timestamp"


def stream_activity_feed(spark: SparkSession, location: str, work_dir: str, role: str = "Admin",
                         limit: int = 20, files_per_batch: int = 1) -> DataFrame:
    """Keep the dashboard's newest items current as customers, orders and invoices arrive."""
    t = load_tables(spark, location)
    folder = f"{work_dir}/activity_feed"
    # One stream of the three tables in a common shape: id, referenced id, name, time.
    shapes = {
        "shop_customers": ("customer_id", None, "name", "created_at"),
        "shop_orders": ("order_id", "customer_id", None, "created_at"),
        "invoices": ("invoice_id", "order_id", None, "issued_at"),
    }
    tagged = None
    for name, (key, ref, label, when) in shapes.items():
        s = stream_table(spark, location, name, files_per_batch).select(
            F.lit(name).alias("_src"), F.col(key).alias("_id"),
            (F.col(ref) if ref else F.lit(None).cast("bigint")).alias("_ref"),
            (F.col(label) if label else F.lit(None).cast("string")).alias("_name"), F.col(when).alias("_at"))
        tagged = s if tagged is None else tagged.unionByName(s)
    types = {"signup": "shop_customers", "order": "shop_orders", "invoice": "invoices"}
    shown = [types[name] for name in feed_types(role)]
    kind = F.element_at(F.create_map(*[F.lit(x) for name, table in types.items() for x in (table, name)]), F.col("_src"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The order needs no names, so only the newest ``limit`` rows are labelled, from the full tables.
        newest = cut_lineage(batch.where(F.col("_src").isin(*shown)).orderBy(F.desc("_at"), kind, "_id").limit(int(limit)))

        def rows(src, cols):
            return newest.filter(F.col("_src") == src).select(*[F.col(c).alias(a) for c, a in cols])
        customers = rows("shop_customers", [("_id", "customer_id"), ("_name", "name"), ("_at", "created_at")])
        placed = rows("shop_orders", [("_id", "order_id"), ("_ref", "customer_id"), ("_at", "created_at")])
        issued = rows("invoices", [("_id", "invoice_id"), ("_ref", "order_id"), ("_at", "issued_at")])
        billed = t.shop_orders.join(F.broadcast(issued.select("order_id").distinct()), "order_id", "left_semi")
        buyers = cut_lineage(t.shop_customers.join(F.broadcast(
            placed.select("customer_id").unionAll(billed.select("customer_id")).distinct()), "customer_id", "left_semi"))
        items = feed_items(customers, placed, issued, order_customer_names(buyers, billed), role, buyers)
        if batch_id:
            items = items.unionByName(spark.read.schema(FEED_SCHEMA).parquet(f"{folder}/output/batch={batch_id - 1}"))
        top = items.orderBy(F.desc("created_at"), "type", "record_id").limit(int(limit))
        top.write.mode("overwrite").parquet(f"{folder}/output/batch={batch_id}")

    run_batches(tagged, f"{folder}/checkpoint", handle)
    tops = spark.read.parquet(f"{folder}/output")
    return (tops.where(F.col("batch") == tops.agg(F.max("batch")).first()[0]).drop("batch")
            .orderBy(F.desc("created_at"), "type", "record_id"))
