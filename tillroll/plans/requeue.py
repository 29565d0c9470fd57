"""What became of every request of both logs, what failed for good, and what is worth sending again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.admission import admit
from ..operators.latest import first_reason
from ..session import cut_lineage
from ..sources.requests import with_body
from ..sources.tables import Tables
from .access import denial
from .all_requests import KINDS, apply_all_requests, both_logs, signed_in
from .catalog import Outcome, add_products, book_deliveries, catalogue_image_uploads
from .commands import COMMAND_KINDS, command_rule
from .sessions import process_logins
from .staff import apply_account_commands, signup_customers

#: Kinds whose rules are checked here; the shared run of orders and stock checks its own.
RULED_KINDS = tuple(k for k in COMMAND_KINDS if k not in KINDS)


@dataclass
class Fates:
    """Every distinct request with the reason it failed for, and the jobs that decided."""

    requests: DataFrame
    shop: Outcome
    deliveries: Outcome
    products: Outcome
    users: Outcome
    signups: Outcome
    logins: Outcome


def request_fates(t: Tables) -> Fates:
    """Run all jobs on the requests of both logs and gather what each says about them.

    ``requests`` has seq (the place in arrival order), source_log, request_id, kind, realm, account_id,
    client_ip, received_at, target_id, config_key, obj (the parsed body) and reason, null for requests
    that took effect or only read.
    """
    shop, deliveries, products = apply_all_requests(t), book_deliveries(t), add_products(t)
    users, logins = apply_account_commands(t), process_logins(t)
    # Shoppers' new accounts get their ids after those of new staff.
    signups = signup_customers(t.replace(accounts=users.tables["accounts"], login_sessions=users.tables["login_sessions"]))
    said = lambda log, df: df.where("reason is not null").select(F.lit(log).alias("source_log"), "request_id", F.col("reason").alias("_said"))
    verdicts = shop.tables["rejected_requests"].select("source_log", "request_id", F.col("reason").alias("_said"))
    verdicts = verdicts.unionAll(said("desk_requests", deliveries.result))
    for outcome in (products, users, signups, catalogue_image_uploads(t)):
        verdicts = verdicts.unionAll(said("request_log", outcome.result))
    verdicts = verdicts.unionAll(said("request_log", logins.result.where("outcome <> 'ok'").withColumnRenamed("outcome", "reason")))

    logs = both_logs(t, desk_columns=("config_key",))
    found = (logs.select("seq", "source_log", "request_id", "target_id", "config_key")
             .join(verdicts, ["source_log", "request_id"], "left")
             .join(t.products.select(F.col("product_id").alias("target_id"), F.lit(True).alias("_product")), "target_id", "left")
             .join(t.system_config.select("config_key", F.lit(True).alias("_key")), "config_key", "left"))
    r = with_body(signed_in(t, logs).join(found.select("seq", "_said", "_product", "_key"), "seq"))
    kind, obj = F.col("kind"), F.col("obj")
    no_value = F.coalesce(J.json_string(obj, "config_value") == "", F.lit(True))
    general = F.coalesce(denial(), first_reason(
        ("bad_request", F.coalesce(kind.isin(*RULED_KINDS) & command_rule(kind, F.col("realm"), obj, RULED_KINDS).isNotNull(), F.lit(False))
         | ((kind == "set_config") & no_value))),
        F.col("_said"), first_reason(("unknown_product", (kind == "set_product_image") & F.col("_product").isNull()),
                                     ("unknown_key", (kind == "set_config") & F.col("_key").isNull())))
    reason = (F.when(kind.isin(*KINDS, "delivery"), F.col("_said"))
              .when((kind == "logout") & (F.col("realm") == "customer"), F.when(F.col("token").isNull(), F.lit("unauthenticated")))
              .otherwise(general))
    requests = cut_lineage(r.select("seq", "source_log", "request_id", "kind", "realm", "account_id", "client_ip", "received_at",
                                    "target_id", "config_key", "obj", reason.alias("reason")))
    return Fates(requests, shop, deliveries, products, users, signups, logins)


def stock_left(t: Tables, fates: Fates) -> DataFrame:
    """product_id, is_active and stock_qty after all requests and deliveries."""
    units = fates.deliveries.result.where("booked").groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    return (fates.shop.tables["products"].join(units, "product_id", "left")
            .select("product_id", "is_active", (F.col("stock_qty") + F.coalesce("_units", F.lit(0))).alias("stock_qty")))


def request_requeue(t: Tables, fates: Fates | None = None) -> Outcome:
    """Failed requests by kind and reason, with the number that would pass if sent again.

    Only orders that failed for want of stock can: they are admitted once more in their old order to what stock
    and deliveries leave, as long as all their products are still on sale. The tables are failed_requests and
    requests_to_replay, whole log rows with ``place``, by which to sort them for sending.
    """
    fates = fates or request_fates(t)
    failed = fates.requests.where("reason is not null").select("source_log", "request_id", "kind", "reason")
    unmet = cut_lineage(fates.shop.tables["unmet_demand"].join(stock_left(t, fates), "product_id"))
    on_sale = unmet.groupBy("seq").agg(F.bool_and("is_active").alias("ok")).where("ok")
    demand = unmet.join(on_sale, "seq", "left_semi").select("seq", "product_id", F.col("units").alias("qty"))
    passed = admit(demand, unmet.select("product_id", "stock_qty").distinct()).where("accepted")
    again = cut_lineage(unmet.select("seq", "source_log", "request_id").distinct().join(passed, "seq", "left_semi")
                        .withColumnRenamed("seq", "place"))
    result = (failed.join(again.withColumn("_again", F.lit(1)), ["source_log", "request_id"], "left").groupBy("kind", "reason")
              .agg(F.count("*").alias("requests"), F.count("_again").alias("replayable")).orderBy("kind", "reason"))
    logs = [t.table(log).distinct().withColumn("source_log", F.lit(log)) for log in ("request_log", "desk_requests")]
    rows = logs[0].unionByName(logs[1], allowMissingColumns=True).join(again, ["source_log", "request_id"])
    return Outcome(result, {"failed_requests": failed, "requests_to_replay": rows})
