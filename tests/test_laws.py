"""Laws the write jobs must keep on a whole table set."""

import tempfile

from pyspark.sql import functions as F

from tillroll.plans import orders
from tillroll.plans.dashboard import activity_feed
from tillroll.sources.tables import load_tables
from tillroll.streaming import streams

from .conftest import data_dir


def test_staff_orders_conserve_stock_and_totals(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    out = orders.process_staff_orders(t)
    res = out.result.cache()
    requests = t.request_log.filter(F.col("kind") == "place_order").select("request_id").distinct()
    assert res.count() == requests.count() == res.select("request_id").distinct().count()
    assert res.filter(F.col("accepted") != F.col("reason").isNull()).count() == 0
    new_lines = out.tables["order_items"].join(t.order_items, "item_id", "left_anti")
    new_orders = out.tables["shop_orders"].join(t.shop_orders, "order_id", "left_anti")
    assert new_orders.count() == res.filter("accepted").count()
    # Totals equal the sum of the new lines.
    sums = new_lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("s"))
    assert new_orders.join(sums, "order_id").filter(F.col("total_amount") != F.col("s")).count() == 0
    # Stock moves by exactly the accepted units, and admission never takes a product below zero.
    used = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("u"))
    before = t.products.select("product_id", F.col("stock_qty").alias("b"))
    after = out.tables["products"].select("product_id", F.col("stock_qty").alias("a"))
    j = before.join(after, "product_id").join(used, "product_id", "left").fillna(0, ["u"])
    assert j.filter(F.col("a") != F.col("b") - F.col("u")).count() == 0
    assert j.filter((F.col("b") >= 0) & (F.col("a") < 0)).count() == 0


def test_admission_does_not_depend_on_partitioning(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(tuple(r) for r in orders.admit_all_orders(t).result
                              .select("request_id", "accepted", "reason").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_streamed_feed_equals_batch_feed(spark):
    location = data_dir("sf0.01")
    got = [tuple(r) for r in streams.stream_activity_feed(spark, location,
                                                         tempfile.mkdtemp(prefix="feed-", dir="/tmp")).collect()]
    want = [tuple(r) for r in activity_feed(load_tables(spark, location)).collect()]
    assert got == want


def test_admitted_orders_agree_with_the_new_tables(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    out = orders.process_checkouts(t)
    accepted = {r.order_id: r for r in out.result.where("accepted").collect()}
    stored = {r.order_id for r in t.shop_orders.collect()}
    placed = {r.order_id: r.total_amount for r in out.tables["shop_orders"].collect() if r.order_id not in stored}
    assert placed == {k: r.total_amount for k, r in accepted.items()} and placed
    lines = [r for r in out.tables["order_items"].collect() if r.order_id in placed]
    stock = lambda df: sum(r.stock_qty for r in df.collect())
    assert {r.order_id for r in lines} == set(placed)
    assert stock(t.products) - stock(out.tables["products"]) == sum(r.quantity for r in lines)
    assert out.tables["invoices"].count() == t.invoices.count() + len(placed)
