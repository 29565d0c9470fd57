"""Field rules of every command kind, as one column expression per rule.

``command_rule`` names the first broken rule of a request (null when valid).
All rules are evaluated in one projection over the de-duplicated log, so
validation costs one scan and the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..sources.requests import distinct_requests, with_body
from ..sources.tables import Tables

COMMAND_KINDS = ("login", "signup", "place_order", "checkout", "order_status", "issue_invoice",
                 "restock", "add_product", "set_product_active", "set_product_image", "upload_image",
                 "add_user", "set_role", "set_user_active")
ORDER_STATUSES = ("pending", "confirmed", "shipped", "completed", "cancelled")
TARGET_STATUSES = ("confirmed", "shipped", "completed", "cancelled")
INVOICE_STATUSES = ("unpaid", "paid", "overdue", "cancelled")


def _len_between(c: Column, lo: int, hi: int) -> Column:
    n = F.char_length(c)
    return c.isNotNull() & (n >= lo) & (n <= hi)


def order_items(obj: Column) -> Column:
    """The body's ``items`` as an array of variants (null when absent or not an array)."""
    return J.json_array(obj, "items", "array<variant>")


def items_ok(obj: Column) -> Column:
    """Items present and non-empty; each has integer product_id and integer quantity > 0."""
    items = order_items(obj)

    def good(x):
        pid_t = F.schema_of_variant(F.try_variant_get(x, "$.product_id", "variant"))
        qty_t = F.schema_of_variant(F.try_variant_get(x, "$.quantity", "variant"))
        qty = F.try_variant_get(x, "$.quantity", "bigint")
        return F.coalesce((pid_t == "BIGINT") & (qty_t == "BIGINT") & (qty > 0), F.lit(False))

    return F.coalesce((F.size(items) > 0) & F.forall(items, good), F.lit(False))


def _positive_int(obj: Column, name: str) -> Column:
    v = J.json_int(obj, name)
    return F.coalesce(v > 0, F.lit(False))


def command_rule(kind: Column, realm: Column, obj: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """First broken rule for a command, or null.  ``obj`` is the parsed JSON object body.

    ``kinds`` (when known) limits the expression to the rules of those kinds,
    which keeps plans small for single-kind jobs.
    """
    o = obj

    def applies(*ks: str) -> bool:
        return kinds is None or any(k in kinds for k in ks)

    def is_kind(*ks: str) -> Column:
        if kinds is not None and all(k in ks for k in kinds):
            return F.lit(True)
        return kind.isin(*ks)

    checks = [("body_json", o.isNull())]
    if applies("place_order", "checkout"):
        checks.append(("items", is_kind("place_order", "checkout") & ~items_ok(o)))
    if applies("order_status"):
        status = J.json_string(o, "status")
        checks.append(("status", is_kind("order_status")
                       & ~F.coalesce(status.isin(*TARGET_STATUSES), F.lit(False))))
    if applies("issue_invoice"):
        due_given = J.has_field(o, "due_days")
        checks.append(("due_days", is_kind("issue_invoice")
                       & (J.json_int(o, "order_id").isNull() | (due_given & ~_positive_int(o, "due_days")))))
    if applies("restock"):
        checks.append(("add_qty", is_kind("restock") & ~_positive_int(o, "add_qty")))
    if applies("add_product"):
        name = J.json_string(o, "name")
        price = J.json_number(o, "price")
        stock_given = J.has_field(o, "stock_qty")
        stock = J.json_int(o, "stock_qty")
        checks.append(("name", is_kind("add_product")
                       & ~(_len_between(name, 1, 150) & F.coalesce(price >= 0, F.lit(False))
                           & (~stock_given | F.coalesce(stock >= 0, F.lit(False))))))
    if applies("add_product", "set_product_image"):
        url = J.json_string(o, "image_url")
        checks.append(("url", is_kind("add_product", "set_product_image")
                       & F.coalesce(F.char_length(url) > 500, F.lit(False))))
    if applies("upload_image"):
        checks.append(("label", is_kind("upload_image") & ~_len_between(J.json_string(o, "label"), 1, 150)))
    if applies("add_user"):
        checks.append(("username", is_kind("add_user")
                       & ~(_len_between(J.json_string(o, "username"), 1, 100) & J.has_field(o, "role_name"))))
    if applies("signup"):
        checks.append(("email", is_kind("signup")
                       & ~(_len_between(J.json_string(o, "email"), 3, 255)
                           & _len_between(J.json_string(o, "full_name"), 1, 150))))
    if applies("set_product_active", "set_user_active"):
        checks.append(("flag", is_kind("set_product_active", "set_user_active")
                       & J.json_bool(o, "is_active").isNull()))
    if applies("login"):
        checks.append(("credentials", is_kind("login")
                       & F.when(realm == "customer", J.json_string(o, "email").isNull())
                       .otherwise(J.json_string(o, "username").isNull())))
    rule = F.lit(None).cast("string")
    for label, broken in reversed(checks):
        rule = F.when(broken, F.lit(label)).otherwise(rule)
    return rule


def validated(t: Tables, kinds: tuple[str, ...] = COMMAND_KINDS) -> DataFrame:
    """Distinct command requests with ``obj`` (parsed body) and ``rule``."""
    r = with_body(distinct_requests(t, kinds))
    return r.withColumn("rule", command_rule(F.col("kind"), F.col("realm"), F.col("obj")))


def validate_commands(t: Tables) -> DataFrame:
    """Every command request with its first broken field rule (null when valid)."""
    return (validated(t).select("request_id", "kind", F.col("rule").isNull().alias("valid"), "rule")
            .orderBy("request_id"))


def write_validated(t: Tables, out_dir: str) -> None:
    """Write valid and rejected commands to separate outputs."""
    v = validated(t).drop("obj").cache()
    v.filter(F.col("rule").isNull()).drop("rule").write.mode("overwrite").parquet(f"{out_dir}/valid")
    v.filter(F.col("rule").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    v.unpersist()
