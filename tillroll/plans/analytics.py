"""Sales analytics: sketches for cheap dashboards, cohorts, baskets, risk and demand.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), which aggregate partially on every
partition and merge small summaries at the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import running_sums
from ..session import cut_lineage
from ..sources.tables import Tables

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def approx_daily_buyers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per day (HyperLogLog++, relative error ``rsd``) and exact orders."""
    return (t.shop_orders.groupBy(F.to_date("created_at").alias("sale_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"), F.count("*").alias("orders"))
            .orderBy("sale_date"))


def order_value_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of order totals per month; each is an actual order total."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (t.shop_orders.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
            .agg(F.count("*").alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy("month"))


def product_heavy_hitters(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all order lines.

    A grouped count with a map-side partial step already reduces each split to
    one row per product before the shuffle, so the counts here are exact.
    """
    per = t.order_items.groupBy("product_id").agg(F.count("*").alias("lines"))
    n = t.order_items.select(F.count("*")).scalar()
    return (per.filter(F.col("lines") >= F.lit(min_share) * n)
            .select("product_id", "lines", (F.col("lines") / n).alias("share"))
            .orderBy(F.desc("lines"), "product_id"))


def basket_pairs(t: Tables, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` non-cancelled orders, with lift.

    Apriori pruning: a pair can only reach ``min_orders`` if each product does,
    so infrequent products are removed before orders are self-joined.  One
    order yields at most one row per pair of its distinct frequent products,
    a number bounded by the catalogue, not by the size of the order table.
    """
    live = t.shop_orders.filter(F.col("status") != "cancelled").select("order_id")
    baskets = t.order_items.join(live, "order_id", "left_semi").select("order_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count("*").alias("support"))
    total_orders = baskets.select(F.count_distinct("order_id")).scalar()
    frequent = support.filter(F.col("support") >= min_orders).select("product_id")
    fb = baskets.join(frequent, "product_id", "left_semi")
    a = fb.select("order_id", F.col("product_id").alias("product_a"))
    b = fb.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
             .filter(F.col("orders_together") >= min_orders))
    sa = support.select(F.col("product_id").alias("product_a"), F.col("support").alias("support_a"))
    sb = support.select(F.col("product_id").alias("product_b"), F.col("support").alias("support_b"))
    return (pairs.join(sa, "product_a").join(sb, "product_b")
            .select("product_a", "product_b", "orders_together", "support_a", "support_b",
                    (F.col("orders_together") * total_orders
                     / (F.col("support_a") * F.col("support_b"))).cast("double").alias("lift"))
            .orderBy(F.desc("orders_together"), "product_a", "product_b"))


def cohort_retention(t: Tables) -> DataFrame:
    """Customers by month of first order, and how many ordered in each later month."""
    o = t.shop_orders.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("created_at"), "month").alias("m"))
    active = o.distinct()
    cohort = o.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = F.months_between("m", "cohort_month").cast("int")
    return (active.join(cohort, "customer_id")
            .groupBy("cohort_month", months.alias("months_since"))
            .agg(F.count("*").alias("customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "customers", "cohort_size")
            .orderBy("cohort_month", "months_since"))


# ---------------------------------------------------------------- late payment risk

#: Micro-seconds per range when payment histories are summed, doubled like the times: about a month.
HISTORY_RANGE = 2 * 30 * 86_400_000_000


def _invoice_features(t: Tables, as_of: dt.datetime) -> DataFrame:
    """One row per invoice: amount, payment term, walk-in flag, outcome and the customer's history.

    ``late`` is 1 once an invoice is past due and unpaid, whether or not the
    payment came later, and 0 when it was paid in time; it is null while open at
    ``as_of``. ``known_at`` is when that outcome showed. The history of an invoice
    counts only the customer's outcomes known before it was issued.
    """
    o = t.shop_orders.select("order_id", "customer_id", "total_amount")
    now = F.lit(as_of).cast("timestamp")
    overdue_from = F.date_add("due_date", 1).cast("timestamp")
    late = (F.when((F.col("status") == "paid") & (F.col("paid_at") <= now), (F.col("paid_at") >= overdue_from).cast("double"))
            .when(F.col("status").isin("paid", "unpaid", "overdue") & (overdue_from <= now), F.lit(1.0)))
    inv = (t.invoices.join(o, "order_id").withColumn("late", late)
           .withColumn("known_at", F.when(F.col("late").isNotNull(), F.least("paid_at", overdue_from))))
    of_customers = inv.filter(F.col("customer_id").isNotNull())
    outcomes = of_customers.filter(F.col("late").isNotNull())
    # At the same instant an issue (even) comes before an outcome (odd).
    events = (of_customers.select("customer_id", "invoice_id", (F.unix_micros("issued_at") * 2).alias("at"),
                                  F.lit(0).alias("known"), F.lit(0.0).alias("late"))
              .unionAll(outcomes.select("customer_id", F.lit(None).cast("long"), F.unix_micros("known_at") * 2 + 1,
                                        F.lit(1), "late")))
    hist = (running_sums(events, "customer_id", "at", {"prior_known": F.col("known"), "prior_late": F.col("late")},
                         HISTORY_RANGE)
            .filter(F.col("invoice_id").isNotNull()).select("invoice_id", "prior_known", "prior_late"))
    totals = outcomes.groupBy("customer_id").agg(F.count("*").alias("all_known"), F.sum("late").alias("all_late"))
    term = F.datediff("due_date", F.to_date("issued_at")).cast("double")
    return (inv.withColumn("term_days", F.coalesce(term, F.lit(14.0)))
            .withColumn("log_amount", F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))))
            .withColumn("walk_in", F.col("customer_id").isNull().cast("double"))
            .join(hist, "invoice_id", "left").join(totals, "customer_id", "left"))


PRIOR_WEIGHT = 2.0
RISK_FEATURES = ["term_days", "log_amount", "walk_in", "cust_late_share", "history"]


def _with_history(f: DataFrame, paid: str, late: str, global_rate: float) -> DataFrame:
    """Smoothed late share of the customer's history, and its size."""
    return (f.withColumn("cust_late_share", (F.coalesce(late, F.lit(0.0)) + PRIOR_WEIGHT * global_rate)
                         / (F.coalesce(paid, F.lit(0)) + PRIOR_WEIGHT))
            .withColumn("history", F.log1p(F.coalesce(paid, F.lit(0)).cast("double"))))


def fit_late_payment_model(train: DataFrame):
    """Logistic regression (Spark ML) of ``late`` on the risk features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="features"),
        LogisticRegression(labelCol="late", featuresCol="features", maxIter=50, regParam=0.01),
    ]).fit(train)


def late_payment_risk(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Chance that each unpaid invoice is paid after its due date.

    An invoice past due at ``as_of`` is late already and scores 1. The others are
    scored by a logistic regression on payment term, order amount, walk-in flag
    and the customer's smoothed past late share. It learns from all invoices
    whose outcome was known at ``as_of``, each with the history known when it was
    issued; for scoring, the history goes up to ``as_of``.
    """
    from pyspark.ml.functions import vector_to_array

    f = cut_lineage(_invoice_features(t, as_of))
    global_rate = f.filter(F.col("late").isNotNull()).agg(F.avg("late")).first()[0] or 0.0
    train = _with_history(f.filter(F.col("late").isNotNull()), "prior_known", "prior_late", global_rate)
    score = _with_history(f.filter(F.col("status").isin("unpaid", "overdue")), "all_known", "all_late", global_rate)
    scored = fit_late_payment_model(train).transform(score)
    chance = F.coalesce("late", vector_to_array("probability")[1])
    return (scored.select("invoice_id", "order_id", "customer_id", "total_amount", "due_date",
                          chance.alias("late_probability"))
            .orderBy(F.desc("late_probability"), "invoice_id"))


def late_payment_backtest(t: Tables, split: dt.datetime) -> dict[str, float]:
    """Held-out check of the risk model: train on what was known at ``split``, test on invoices issued after it.

    Returns the test AUC and the late rate of the test set.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    past = cut_lineage(_invoice_features(t, split).filter(F.col("late").isNotNull()))
    rate = past.agg(F.avg("late")).first()[0] or 0.0
    later = _invoice_features(t, AS_OF).filter(F.col("late").isNotNull() & (F.col("issued_at") >= F.lit(split)))
    train, test = (_with_history(f, "prior_known", "prior_late", rate) for f in (past, later))
    pred = fit_late_payment_model(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction").evaluate(pred)
    return {"auc": auc, "test_late_rate": test.agg(F.avg("late")).first()[0]}


# ---------------------------------------------------------------- demand forecast

def weekly_units(t: Tables) -> DataFrame:
    """Units sold per product and ISO week (Monday start) over non-cancelled orders."""
    o = t.shop_orders.filter(F.col("status") != "cancelled").select(
        "order_id", F.date_trunc("week", "created_at").cast("date").alias("week"))
    return (t.order_items.join(o, "order_id").groupBy("product_id", "week")
            .agg(F.sum("quantity").alias("units")))


FORECAST_ALPHA = 0.1


def forecast_from_history(weeks: DataFrame, products: DataFrame, target_week,
                          alpha: float = FORECAST_ALPHA) -> DataFrame:
    """Forecast units for ``target_week`` from all weeks before it.

    Exponentially weighted mean of the weekly units (missing weeks count as 0),
    weight ``alpha * (1 - alpha)^(age-1)`` for a week ``age`` weeks back,
    normalised over the weeks since the first sale.
    """
    tw = F.lit(target_week).cast("date")
    age = (F.datediff(tw, F.col("week")) / 7).cast("int")
    recent = weeks.withColumn("age", age).filter(F.col("age") >= 1)
    wsum = F.lit(1) - F.pow(F.lit(1 - alpha), recent.select(F.max("age")).scalar())
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("age") - 1) / wsum
    est = recent.groupBy("product_id").agg(F.sum(F.col("units") * weight).alias("f"))
    return (products.select("product_id").join(est, "product_id", "left")
            .select("product_id", tw.alias("week_start"),
                    F.round(F.coalesce("f", F.lit(0.0)), 2).alias("forecast_units")))


def next_week_start(as_of: dt.datetime) -> dt.date:
    """The Monday that starts the first whole week at or after ``as_of``."""
    target = as_of.date() - dt.timedelta(days=as_of.weekday())
    if as_of.weekday() != 0 or as_of.time() != dt.time(0):
        target = target + dt.timedelta(days=7)
    return target


def forecast_backtest(t: Tables, week: dt.date) -> dict[str, float]:
    """Held-out check of the forecast: predict ``week`` from the weeks before it.

    Returns mean squared errors of the forecast, of repeating the previous
    week and of a zero forecast, plus forecast and actual totals.
    """
    weeks = weekly_units(t)
    f = forecast_from_history(weeks, t.products, week)
    actual = weeks.filter(F.col("week") == F.lit(week)).select("product_id", F.col("units").alias("actual"))
    prev = weeks.filter(F.col("week") == F.lit(week - dt.timedelta(days=7))) \
        .select("product_id", F.col("units").alias("prev"))
    j = f.join(actual, "product_id", "left").join(prev, "product_id", "left").fillna(0, ["actual", "prev"])
    r = j.agg(F.avg((F.col("forecast_units") - F.col("actual")) ** 2), F.avg((F.col("prev") - F.col("actual")) ** 2),
              F.avg(F.col("actual") ** 2), F.sum("forecast_units"), F.sum("actual")).first()
    return {"mse": float(r[0]), "last_week_mse": float(r[1]), "zero_mse": float(r[2]),
            "forecast_total": float(r[3]), "actual_total": float(r[4])}


def restock_demand_forecast(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Next week's expected units per product, with current stock and the week's shortfall."""
    target = next_week_start(as_of)
    f = forecast_from_history(weekly_units(t), t.products, target)
    return _with_stock(t, f)


def _with_stock(t: Tables, f: DataFrame) -> DataFrame:
    return (f.join(t.products.select("product_id", "stock_qty"), "product_id")
            .select("product_id", "week_start", "forecast_units", "stock_qty",
                    F.greatest(F.ceil(F.col("forecast_units") - F.col("stock_qty")), F.lit(0)).cast("bigint")
                    .alias("shortfall"))
            .orderBy("product_id"))


# DuckDB statements of what the exact reports above return (tables as views by name).
COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m
           FROM shop_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM o GROUP BY 1),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.m) AS INTEGER) AS months_since,
       COUNT(*) AS customers, z.cohort_size
FROM o JOIN c USING (customer_id) JOIN z USING (cohort_month)
GROUP BY 1, 2, 4 ORDER BY 1, 2
"""

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN shop_orders o USING (order_id)
           WHERE o.status <> 'cancelled'),
s AS (SELECT product_id, COUNT(*) AS support FROM b GROUP BY 1),
t AS (SELECT COUNT(DISTINCT order_id) AS total_orders FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
      HAVING COUNT(*) >= 20)
SELECT p.product_a, p.product_b, p.orders_together, sa.support AS support_a, sb.support AS support_b,
       CAST(p.orders_together * t.total_orders AS DOUBLE) / (sa.support * sb.support) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b, t
ORDER BY orders_together DESC, product_a, product_b
"""


def supplier_reorder_plan(t: Tables, as_of: dt.datetime = AS_OF, weeks_cover: int = 2) -> DataFrame:
    """What to order from each supplier so active stock covers ``weeks_cover`` weeks of forecast demand.

    One row per active product whose stock falls short: ``units_to_order`` is
    the shortfall rounded up.  Products without a known supplier are listed
    under a null supplier.
    """
    f = forecast_from_history(weekly_units(t), t.products.filter(F.col("is_active")), next_week_start(as_of))
    need = F.ceil(F.col("forecast_units") * weeks_cover - F.col("stock_qty"))
    short = (f.join(t.products.select("product_id", "name", "supplier_id", "stock_qty"), "product_id")
             .withColumn("units_to_order", need.cast("bigint")).filter(F.col("units_to_order") > 0))
    sup = t.shop_suppliers.select("supplier_id", F.col("name").alias("supplier"), "phone", "email")
    return (short.join(sup, "supplier_id", "left")
            .select("supplier_id", "supplier", "phone", "email", "product_id", F.col("name").alias("product"),
                    "stock_qty", "forecast_units", "units_to_order")
            .orderBy(F.col("supplier_id").asc_nulls_last(), F.desc("units_to_order"), "product_id"))
