"""Streamed request views against plain-Python versions over a whole request log."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from tillroll.plans import access
from tillroll.sources.tables import SCHEMAS, load_tables
from tillroll.streaming import pipeline, streams

from .conftest import data_dir


def _on_time(location):
    rl = pd.read_parquet(os.path.join(location, "request_log.parquet"))
    prev_max = rl["ts"].cummax().shift(1)
    late = rl["ts"] < prev_max - pd.Timedelta(hours=2)
    return rl[~late.fillna(False)].drop_duplicates("request_id")


def _utc(ts):
    return ts.to_pydatetime().astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_request_health_matches_python(spark):
    location = data_dir("sf0.01")
    rl = _on_time(location)
    verdicts = {r.request_id: r.verdict for r in access.authorize_requests(load_tables(spark, location)).collect()}
    want = {}
    for r in rl.itertuples():
        w = _utc(r.ts.floor("5min"))
        m = r.module.strip().lower() if r.module is not None else "none"
        c = want.setdefault((w, m), [0, 0, 0])
        c[0] += 1
        c[1] += verdicts[r.request_id] == "unauthenticated"
        c[2] += verdicts[r.request_id] == "forbidden"
    got = {(r.window_start, r.module): [r.requests, r.unauthenticated, r.forbidden]
           for r in streams.stream_request_health(spark, location, tempfile.mkdtemp(prefix="h-", dir="/tmp")).collect()}
    assert got == want


def test_hourly_demand_matches_python(spark):
    location = data_dir("sf0.01")
    rl = _on_time(location)
    want = {}
    for r in rl[rl.kind.isin(["place_order", "checkout"])].itertuples():
        try:
            body = json.loads(r.body) if r.body is not None else None
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("items"), list):
            continue
        key = (_utc(r.ts.floor("h")), r.kind)
        c = want.setdefault(key, [0, 0, set()])
        c[0] += 1
        for it in body["items"]:
            if not isinstance(it, dict):
                continue
            q, p = it.get("quantity"), it.get("product_id")
            if isinstance(q, int) and not isinstance(q, bool) and q > 0:
                c[1] += q
            if isinstance(p, int) and not isinstance(p, bool):
                c[2].add(p)
    want = {k: (v[0], v[1], len(v[2])) for k, v in want.items()}
    got = {(r.hour_start, r.kind): (r.requests, r.units, r.products)
           for r in streams.stream_hourly_demand(spark, location, tempfile.mkdtemp(prefix="d-", dir="/tmp")).collect()}
    assert got == want


def test_stream_carts_match_python_replay(spark):
    from decimal import Decimal

    from .test_request_jobs import replay_model
    location = data_dir("sf0.01")
    rl = _on_time(location)
    products = pd.read_parquet(os.path.join(location, "products.parquet"))
    tables = {"products": [(r.product_id, r.name, r.category_id, r.price, r.stock_qty, r.supplier_id, r.image_url,
                            r.is_active) for r in products.itertuples()]}
    kinds = {"cart_add", "cart_change", "cart_remove", "cart_buy_now", "cart_checkout"}
    rows = [(r.request_id, r.received_at, r.ts, r.realm, r.token, r.client_ip, r.kind, r.module, r.target_id,
             r.cart_id, r.body) for r in rl.itertuples() if r.kind in kinds]
    lines = replay_model(tables, rows)
    want = {}
    for r in rows:
        if r[9] is not None:
            try:
                json.loads(r[10])
            except (TypeError, ValueError):
                continue
            want.setdefault(r[9], (0, Decimal("0.00")))
    for (cart, _), (q, price) in lines.items():
        u, v = want[cart]
        want[cart] = (u + q, v + price * q)
    got = {r.cart_id: (r.units, r.value)
           for r in streams.stream_carts(spark, location, tempfile.mkdtemp(prefix="c-", dir="/tmp")).collect()}
    assert got == want


def test_stream_sessions_match_python(spark):
    from .test_request_jobs import sessions_model
    location = data_dir("sf0.01")
    rows = {n: [tuple(r.values()) for r in pq.read_table(os.path.join(location, f"{n}.parquet")).to_pylist()]
            for n in ("accounts", "login_sessions", "request_log")}
    want = sessions_model(rows, rows["request_log"])
    got = streams.stream_sessions(spark, location, tempfile.mkdtemp(prefix="s-", dir="/tmp")).collect()
    assert {(r.realm, r.token): (r.account_id, r.ended_at, r.end_reason) for r in got} == {
        k: (a, end.astimezone(dt.timezone.utc).replace(tzinfo=None), why) for k, (a, end, why) in want.items()}
    assert {r.end_reason for r in got} == {"superseded", "logout", "expired"}


class _Held:
    """State of one group of keys, as a stream hands it over."""

    def __init__(self, watermark_ms):
        self.exists, self.get, self.timer, self.watermark_ms = False, None, None, watermark_ms

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists = False

    def setTimeoutTimestamp(self, at):
        self.timer = at


def test_accounts_share_a_state_row():
    at = lambda seconds: pd.Timestamp(seconds, unit="s")
    rows = pd.DataFrame([(a, "open", "staff", f"t{a}", at(10 * a), a, at(10 * a + 50)) for a in range(1, 6)] + [
        (1, "logout", "staff", "t1", at(20), 9, at(20))],
        columns=["account_id", "what", "realm", "token", "at", "request_id", "expires_at"])
    held = _Held(80_000)
    ended = pd.concat(streams._ended_sessions((0,), iter([rows]), held))
    assert dict(zip(ended.account_id, ended.end_reason)) == {1: "logout", 2: "expired", 3: "expired"}
    assert held.timer == 90_001
    held.watermark_ms = 200_000
    assert sorted(pd.concat(streams._ended_sessions((0,), iter([]), held)).account_id) == [4, 5] and not held.exists


def test_late_rows_are_found_without_sorting_the_log(spark):
    minute = lambda m: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m)
    log = spark.createDataFrame([(i, minute(m)) for i, m in enumerate([0, 300, 100, 181, 400, 279, 280])], "id long, ts timestamp").coalesce(1)
    kept = pipeline.on_time(log, None)
    assert sorted(r.id for r in kept.collect()) == [0, 1, 3, 4, 6]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1


def test_only_streams_with_timers_go_through_their_state_again(spark):
    folder = tempfile.mkdtemp(prefix="b-", dir="/tmp")
    log = spark.createDataFrame([(i, dt.datetime(2026, 1, 1 + i, tzinfo=dt.timezone.utc)) for i in range(3)], "request_id long, ts timestamp")
    log.write.parquet(f"{folder}/events/0")
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before, batches = spark.conf.get(setting), {False: [], True: []}
    for timers, seen in batches.items():
        rows = pipeline.event_stream(spark, folder, "request_id long, ts timestamp").dropDuplicatesWithinWatermark(["request_id"])
        pipeline.run_batches(rows, f"{folder}/checkpoint-{timers}", lambda df, number, seen=seen: seen.append(df.count()), timers=timers)
    assert batches == {False: [3], True: [3, 0]}
    assert spark.conf.get(setting) == before


def test_requests_of_many_files_are_looked_up_once(spark, tmp_path):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(3):
        rows = [(n, at, at, "guest", None, None, "cart_add", None, None, "c1", None) for n in (i, i, 9)]
        spark.createDataFrame(rows, SCHEMAS["request_log"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/request_log.parquet")
    seen = []
    pipeline.write_events(spark, str(tmp_path), f"{tmp_path}/work", lambda rows, number: seen.append(number) or rows)
    assert seen == [0]
    assert sorted(r.request_id for r in spark.read.parquet(f"{tmp_path}/work/events/0").collect()) == [0, 1, 2, 9]


def test_a_request_sent_again_later_gives_no_second_event(spark, tmp_path):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for run, numbers in enumerate([(1, 2, 2), (2, 3)]):
        rows = [(n, at, at, "guest", None, None, "cart_add", None, None, "c1", None) for n in numbers]
        spark.createDataFrame(rows, SCHEMAS["request_log"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/request_log.parquet")
        pipeline.write_events(spark, str(tmp_path), f"{tmp_path}/work", lambda rows, _: rows, None, ("request_id", "ts"), once=True)
        events = spark.read.parquet(f"{tmp_path}/work/events/{run}")
        assert events.columns == ["request_id", "ts"]
        assert sorted(r.request_id for r in events.collect()) == [[1, 2], [3]][run]
