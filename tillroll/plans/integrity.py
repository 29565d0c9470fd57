"""Data health checks: row rules, key uniqueness, references, audit JSON, conforming.

Each check is one scan of its table (rules as an array of optional labels,
exploded), a grouped count (keys), or an anti join (references), so every
check is linear in its table and parallel by partition.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import is_valid_json
from ..functions.money import line_subtotal
from ..functions.text import clean_url, is_blank
from ..sources.tables import PRIMARY_KEYS, SCHEMAS, Tables
from .commands import INVOICE_STATUSES, ORDER_STATUSES

SHOP_TABLES = list(SCHEMAS)


def _rules(df: DataFrame, table: str, key: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    labels = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (df.select(F.col(key).alias("row_key"), F.explode(F.array_compact(labels)).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_key", "rule"))


def check_row_rules(t: Tables) -> DataFrame:
    n = F.char_length
    c = F.col
    parts = [
        _rules(t.products, "products", "product_id", [
            ("price_negative", c("price") < 0), ("stock_negative", c("stock_qty") < 0),
            ("name_too_long", n("name") > 150), ("image_url_too_long", n("image_url") > 500)]),
        _rules(t.order_items, "order_items", "item_id", [
            ("quantity_not_positive", c("quantity") <= 0), ("unit_price_negative", c("unit_price") < 0)]),
        _rules(t.shop_orders, "shop_orders", "order_id", [
            ("total_negative", c("total_amount") < 0), ("status_invalid", ~c("status").isin(*ORDER_STATUSES))]),
        _rules(t.invoices, "invoices", "invoice_id", [("status_invalid", ~c("status").isin(*INVOICE_STATUSES))]),
        _rules(t.login_sessions, "login_sessions", "session_id", [
            ("expiry_not_after_creation", c("expires_at") <= c("created_at"))]),
        _rules(t.shop_customers, "shop_customers", "customer_id", [
            ("name_too_long", n("name") > 150), ("email_too_long", n("email") > 150)]),
        _rules(t.accounts, "accounts", "account_id", [
            ("login_name_too_long", n("login_name") > F.when(c("realm") == "staff", 100).otherwise(255))]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("table_name", "row_key", "rule")


UNIQUE_KEYS: list[tuple[str, list[str]]] = (
    [(name, [PRIMARY_KEYS[name]]) for name in SHOP_TABLES]
    + [("staff_roles", ["role_name"]), ("categories", ["name"]), ("accounts", ["realm", "login_name"]),
       ("invoices", ["order_id"]), ("login_sessions", ["realm", "token_hash"])]
)


def key_entries(t: Tables) -> DataFrame:
    """An entry for every row and declared key whose columns are all set; each table is read once.

    Nearly every entry is a group of its own when they are counted, so they are kept small: ``place`` of the key in
    ``UNIQUE_KEYS``, and its value as a ``number`` where it is one, else as ``texts``.
    """
    by_table: dict[str, list[tuple[int, list[str]]]] = {}
    for place, (table, cols) in enumerate(UNIQUE_KEYS):
        by_table.setdefault(table, []).append((place, cols))
    parts = []
    for table, keys in by_table.items():
        rows = t.table(table)
        entries = []
        for place, key in keys:
            number = len(key) == 1 and isinstance(rows.schema[key[0]].dataType, T.LongType)
            entries.append(F.when(reduce(and_, [F.col(c).isNotNull() for c in key]), F.struct(
                F.lit(place).alias("place"),
                (F.col(key[0]) if number else F.lit(None).cast("long")).alias("number"),
                (F.lit(None).cast("array<string>") if number else F.array(*[F.col(c).cast("string") for c in key])).alias("texts"))))
        parts.append(rows.select(F.inline(F.array_compact(F.array(*entries)))))
    return reduce(DataFrame.unionAll, parts)


def check_unique_keys(t: Tables) -> DataFrame:
    """Key values held by more than one row, for every declared key; the entries of all tables are counted together."""
    names = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"))
                      for table, cols in UNIQUE_KEYS])
    return (key_entries(t).groupBy("place", "number", "texts")
            .agg(F.count("*").alias("occurrences")).filter("occurrences > 1")
            .withColumn("name", names[F.col("place")])
            .select("name.table_name", "name.key_columns",
                    F.coalesce(F.col("number").cast("string"), F.array_join("texts", "|")).alias("key_value"), "occurrences")
            .orderBy("table_name", "key_columns", "key_value"))


FOREIGN_KEYS = [
    ("accounts", "role_id", "staff_roles", "role_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "shop_suppliers", "supplier_id"),
    ("accounts", "customer_id", "shop_customers", "customer_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_orders", "user_id", "accounts", "account_id"),
    ("audit_logs", "user_id", "accounts", "account_id"),
    ("login_sessions", "account_id", "accounts", "account_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("invoices", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        key = PRIMARY_KEYS[child]
        c = t.table(child).filter(F.col(col).isNotNull()).select(F.col(key).alias("child_key"),
                                                                 F.col(col).alias("missing_value"))
        p = t.table(parent).select(F.col(pcol).alias("missing_value"))
        orphans = c.join(p, "missing_value", "left_anti").distinct()
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                    "child_key", "missing_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("child_table", "child_column", "child_key")


def check_audit_json(t: Tables) -> DataFrame:
    logs = t.audit_logs
    parts = [logs.filter(F.col(c).isNotNull() & ~is_valid_json(F.col(c)))
             .select("log_id", F.lit(c).alias("column_name")) for c in ("old_value", "new_value")]
    return parts[0].unionByName(parts[1]).distinct().orderBy("log_id", "column_name")


def integrity_report(t: Tables, details: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violation counts per table and check kind (from ``details`` when already computed)."""
    d = details or {}
    rr = d.get("row_rules", None)
    rr = (rr if rr is not None else check_row_rules(t)).groupBy("table_name").agg(F.count("*").alias("violations")) \
        .withColumn("check_kind", F.lit("row_rule"))
    uk = d.get("unique_keys", None)
    uk = (uk if uk is not None else check_unique_keys(t)).groupBy("table_name").agg(F.count("*").alias("violations")) \
        .withColumn("check_kind", F.lit("unique"))
    fk = d.get("foreign_keys", None)
    fk = (fk if fk is not None else check_foreign_keys(t)).groupBy(F.col("child_table").alias("table_name")) \
        .agg(F.count("*").alias("violations")).withColumn("check_kind", F.lit("foreign_key"))
    js = d.get("audit_json", None)
    js = (js if js is not None else check_audit_json(t)).agg(F.count("*").alias("violations")).filter(F.col("violations") > 0) \
        .withColumn("table_name", F.lit("audit_logs")).withColumn("check_kind", F.lit("json"))
    return (rr.unionByName(uk).unionByName(fk).unionByName(js)
            .select("table_name", "check_kind", "violations").orderBy("table_name", "check_kind"))


def conform_table(df: DataFrame, name: str) -> tuple[DataFrame, F.Column]:
    """The conformed table and an expression counting its blank string cells."""
    cols, blanks = [], []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            blank = F.coalesce(is_blank(c), F.lit(False))
            blanks.append(blank.cast("int"))
            c = clean_url(c) if f.name == "image_url" else F.when(~blank, c)
        cols.append(c.alias(f.name))
    if name == "order_items":
        cols.append(line_subtotal(F.col("quantity"), F.col("unit_price")).alias("subtotal"))
    count = F.lit(0)
    for b in blanks:
        count = count + b
    return df.select(*cols), count


def conform_tables(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Row and blank-cell counts per table; writes conformed copies when ``out_dir`` is given."""
    rows = None
    for name in SHOP_TABLES:
        df = t.table(name)
        conformed, blanks = conform_table(df, name)
        if out_dir:
            conformed.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
        part = df.select(blanks.alias("b")).agg(F.count("*").alias("rows"),
                                                F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("blanks_nulled"))
        part = part.select(F.lit(name).alias("table_name"), "rows", "blanks_nulled")
        rows = part if rows is None else rows.unionByName(part)
    return rows.orderBy("table_name")


# DuckDB statements of what the checks above return (tables as views by name).
CHECK_ROW_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, product_id AS row_key, 'price_negative' AS rule FROM products WHERE price < 0
  UNION ALL SELECT 'products', product_id, 'stock_negative' FROM products WHERE stock_qty < 0
  UNION ALL SELECT 'products', product_id, 'name_too_long' FROM products WHERE length(name) > 150
  UNION ALL SELECT 'products', product_id, 'image_url_too_long' FROM products WHERE length(image_url) > 500
  UNION ALL SELECT 'order_items', item_id, 'quantity_not_positive' FROM order_items WHERE quantity <= 0
  UNION ALL SELECT 'order_items', item_id, 'unit_price_negative' FROM order_items WHERE unit_price < 0
  UNION ALL SELECT 'shop_orders', order_id, 'total_negative' FROM shop_orders WHERE total_amount < 0
  UNION ALL SELECT 'shop_orders', order_id, 'status_invalid' FROM shop_orders
    WHERE status NOT IN ('pending', 'confirmed', 'shipped', 'completed', 'cancelled')
  UNION ALL SELECT 'invoices', invoice_id, 'status_invalid' FROM invoices
    WHERE status NOT IN ('unpaid', 'paid', 'overdue', 'cancelled')
  UNION ALL SELECT 'login_sessions', session_id, 'expiry_not_after_creation' FROM login_sessions
    WHERE expires_at <= created_at
  UNION ALL SELECT 'shop_customers', customer_id, 'name_too_long' FROM shop_customers WHERE length(name) > 150
  UNION ALL SELECT 'shop_customers', customer_id, 'email_too_long' FROM shop_customers WHERE length(email) > 150
  UNION ALL SELECT 'accounts', account_id, 'login_name_too_long' FROM accounts
    WHERE length(login_name) > CASE WHEN realm = 'staff' THEN 100 ELSE 255 END)
ORDER BY 1, 2, 3
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS child_table, 'role_id' AS child_column, account_id AS child_key, role_id AS missing_value
    FROM accounts WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM staff_roles)
  UNION ALL SELECT 'products', 'category_id', product_id, category_id FROM products
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
  UNION ALL SELECT 'products', 'supplier_id', product_id, supplier_id FROM products
    WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM shop_suppliers)
  UNION ALL SELECT 'accounts', 'customer_id', account_id, customer_id FROM accounts
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
  UNION ALL SELECT 'shop_orders', 'customer_id', order_id, customer_id FROM shop_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
  UNION ALL SELECT 'shop_orders', 'user_id', order_id, user_id FROM shop_orders
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'audit_logs', 'user_id', log_id, user_id FROM audit_logs
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'login_sessions', 'account_id', session_id, account_id FROM login_sessions
    WHERE account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'order_items', 'order_id', item_id, order_id FROM order_items
    WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT 'invoices', 'order_id', invoice_id, order_id FROM invoices
    WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT 'order_items', 'product_id', item_id, product_id FROM order_items
    WHERE product_id NOT IN (SELECT product_id FROM products))
ORDER BY 1, 2, 3
"""


def write_integrity(t: Tables, out_dir: str) -> None:
    """Write the detailed rows of every check and the summary under ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    written = {}
    for name, df in (("row_rules", check_row_rules(t)), ("unique_keys", check_unique_keys(t)),
                     ("foreign_keys", check_foreign_keys(t)), ("audit_json", check_audit_json(t))):
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written[name] = t.spark.read.parquet(f"{out_dir}/{name}")
    integrity_report(t, written).write.mode("overwrite").parquet(f"{out_dir}/summary")
