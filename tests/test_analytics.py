"""Approximate and learned analytics checked against exact answers and held-out data."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans import analytics
from tillroll.sources.tables import load_tables

from .conftest import data_dir


def test_approx_daily_buyers_within_five_percent(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    exact = {r[0]: r[1] for r in t.shop_orders.groupBy(F.to_date("created_at"))
             .agg(F.count_distinct("customer_id")).collect()}
    for r in analytics.approx_daily_buyers(t).collect():
        assert abs(r.buyers - exact[r.sale_date]) <= 0.05 * exact[r.sale_date] + 1e-9


def test_quantiles_are_order_totals_near_their_rank(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    months = {}
    for r in t.shop_orders.select(F.trunc(F.to_date("created_at"), "month").alias("m"), "total_amount").collect():
        months.setdefault(r.m, []).append(float(r.total_amount))
    for r in analytics.order_value_quantiles(t).collect():
        values = sorted(months[r.month])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_exact(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    n = t.order_items.count()
    exact = {r.product_id: r["count"] for r in t.order_items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines for r in analytics.product_heavy_hitters(t).collect()}
    assert got == {p: c for p, c in exact.items() if c >= 0.01 * n}


def test_late_payment_model_beats_chance_on_later_invoices(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    result = analytics.late_payment_backtest(t, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    assert result["auc"] > 0.55, result


def test_invoices_past_due_are_late_for_certain(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    due = {r.invoice_id: r.due_date for r in t.invoices.collect()}
    certain = []
    for as_of in (dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)):
        scores = {r.invoice_id: r.late_probability for r in analytics.late_payment_risk(t, as_of).collect()}
        past_due = {i for i in scores if due[i] is not None and due[i] < as_of.date()}
        assert {i for i, p in scores.items() if p == 1} == past_due
        assert all(0 < p < 1 for i, p in scores.items() if i not in past_due)
        certain.append(len(past_due))
    assert certain[0] < certain[1]


def test_forecast_beats_naive_forecasts_on_a_held_out_week(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    result = analytics.forecast_backtest(t, dt.date(2026, 11, 2))
    assert result["mse"] < result["last_week_mse"] < result["zero_mse"], result
    assert abs(result["forecast_total"] - result["actual_total"]) <= 0.15 * result["actual_total"], result


def test_reorder_plan_covers_two_weeks_of_forecast(spark):
    import math
    t = load_tables(spark, data_dir("sf0.01"))
    forecast = {r.product_id: (r.forecast_units, r.stock_qty) for r in analytics.restock_demand_forecast(t).collect()}
    active = {r.product_id for r in t.products.filter("is_active").collect()}
    plan = {r.product_id: r.units_to_order for r in analytics.supplier_reorder_plan(t).collect()}
    want = {p: math.ceil(2 * f - s) for p, (f, s) in forecast.items() if p in active and math.ceil(2 * f - s) > 0}
    assert plan == want and plan
