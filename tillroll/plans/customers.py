"""One record for each customer, where some were entered several times."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..operators.joins import attach_by_key
from ..session import cut_lineage
from ..sources.tables import Tables
from .catalog import Outcome


def merge_duplicate_customers(t: Tables) -> Outcome:
    """Merge customers with the same email into the record with the lowest id.

    Emails are compared in lower case and without surrounding white space; a
    customer without one is like nobody else. The record kept takes over a missing phone or
    address from the next record that has one. Orders and accounts follow, and
    ``customer_map`` says which id became which.
    """
    c = t.shop_customers
    email = F.lower(strip_ws(F.col("email")))
    own = F.concat(F.lit("no email "), F.col("customer_id").cast("string"))
    same = F.when(email != "", F.concat(F.lit("email "), email)).otherwise(own)
    first = lambda name: F.min_by(F.when(F.col(name).isNotNull(), F.col(name)),
                                  F.when(F.col(name).isNotNull(), F.col("customer_id"))).alias(name)
    keyed = c.withColumn("_same", same)
    groups = cut_lineage(keyed.groupBy("_same").agg(
        F.min("customer_id").alias("customer_id"), first("phone"), first("address"), (F.count("*") - 1).alias("merged")))
    mapping = cut_lineage(keyed.select(F.col("customer_id").alias("old_id"), "_same")
                          .join(groups.select("_same", F.col("customer_id").alias("kept_id")), "_same").select("old_id", "kept_id"))
    kept = groups.join(c.select("customer_id", "name", "email", "created_at"), "customer_id")

    def moved(table):
        joined = attach_by_key(table, "customer_id", mapping.withColumnRenamed("old_id", "customer_id"))
        return joined.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*table.columns)

    orders = moved(t.shop_orders)
    n_orders = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    result = (kept.join(n_orders, "customer_id", "left")
              .select("customer_id", "name", "email", "phone", "address", "merged",
                      F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")).orderBy("customer_id"))
    return Outcome(result, {"shop_customers": kept.select(*c.columns), "shop_orders": orders, "accounts": moved(t.accounts),
                            "customer_map": mapping})
