"""Stock reports: catalogue listings, low stock, category and supplier views.

Lookup tables (categories, suppliers) are joined by key; Spark broadcasts them
when their measured size is under the broadcast threshold and otherwise
shuffles, so no job assumes a small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import mean_cents_half_up
from ..functions.text import is_blank
from ..sources.tables import Tables

LISTING_COLUMNS = ["product_id", "name", "category", "price", "stock_qty", "supplier",
                   "image_url", "is_active"]
SEARCH_COLUMNS = ["product_id", "product_name", "category", "price", "stock_qty", "is_active"]


def _category_names(t: Tables) -> DataFrame:
    return t.categories.select("category_id", F.col("name").alias("category"))


def _with_names(t: Tables, products: DataFrame, supplier_phone: bool = False) -> DataFrame:
    sup_cols = [F.col("supplier_id"), F.col("name").alias("supplier")]
    if supplier_phone:
        sup_cols.append(F.col("phone").alias("supplier_phone"))
    return (products
            .join(_category_names(t), "category_id", "left")
            .join(t.shop_suppliers.select(*sup_cols), "supplier_id", "left"))


def product_listing(t: Tables, active_only: bool = True) -> DataFrame:
    """Every (active) product with category and supplier names."""
    p = t.products
    if active_only:
        p = p.filter(F.col("is_active"))
    return (_with_names(t, p).select(*LISTING_COLUMNS)
            .orderBy(F.col("category").asc_nulls_last(), "name", "product_id"))


def low_stock(t: Tables, threshold: int = 100) -> DataFrame:
    """Active products with stock below ``threshold``, lowest first, with supplier phone."""
    if int(threshold) < 1:
        raise ValueError("threshold must be at least 1")
    p = t.products.filter(F.col("is_active") & (F.col("stock_qty") < int(threshold)))
    return (_with_names(t, p, supplier_phone=True)
            .select("product_id", "name", "category", "price", "stock_qty", "supplier",
                    "supplier_phone", "image_url", "is_active")
            .orderBy("stock_qty", "product_id"))


def category_summary(t: Tables) -> DataFrame:
    """Per category: product counts, active stock units and average active price.

    Products are aggregated per category before the join, so the join sees one
    row per category whatever the size of the catalogue.
    """
    active = F.col("is_active")
    per_cat = (t.products.filter(F.col("category_id").isNotNull())
               .groupBy("category_id")
               .agg(F.count("*").alias("total_products"),
                    F.count_if(active).alias("active_products"),
                    F.sum(F.when(active, F.col("stock_qty"))).alias("units"),
                    F.sum(F.when(active, F.col("price"))).alias("price_sum")))
    return (t.categories.select("category_id", F.col("name").alias("category"))
            .join(per_cat, "category_id", "left")
            .select("category_id", "category",
                    F.coalesce("total_products", F.lit(0)).cast("bigint").alias("total_products"),
                    F.coalesce("active_products", F.lit(0)).cast("bigint").alias("active_products"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("total_stock_units"),
                    mean_cents_half_up(F.col("price_sum"),
                                       F.coalesce("active_products", F.lit(0)))
                    .alias("avg_price"))
            .orderBy("category", "category_id"))


def _search_rows(t: Tables, products: DataFrame) -> DataFrame:
    return (products.join(_category_names(t), "category_id", "left")
            .select("product_id", F.col("name").alias("product_name"), "category", "price",
                    "stock_qty", "is_active")
            .orderBy("product_name", "product_id"))


def product_search(t: Tables, pattern: str = "tea") -> DataFrame:
    """Case-insensitive LIKE search on names (``%`` and ``_`` stay wildcards)."""
    like = "%" + pattern.lower() + "%"
    return _search_rows(t, t.products.filter(F.lower("name").like(like)))


def supplier_products(t: Tables, supplier_name: str) -> DataFrame:
    """Products of the one supplier with this exact name; several matches fail the job."""
    supplier_id = (t.shop_suppliers.filter(F.col("name") == F.lit(supplier_name))
                   .select("supplier_id").scalar())
    return _search_rows(t, t.products.filter(F.col("supplier_id") == supplier_id))


def stock_value(t: Tables) -> DataFrame:
    """Value and units of active stock per category, highest value first."""
    per_cat = (t.products.filter(F.col("is_active") & F.col("category_id").isNotNull())
               .groupBy("category_id")
               .agg(F.sum(F.col("price") * F.col("stock_qty")).alias("stock_value"),
                    F.sum("stock_qty").alias("total_units")))
    return (per_cat.join(_category_names(t), "category_id")
            .select("category", F.col("stock_value").cast("decimal(22,2)").alias("stock_value"),
                    F.col("total_units").cast("bigint").alias("total_units"))
            .orderBy(F.desc("stock_value"), "category"))


def supplier_directory(t: Tables) -> DataFrame:
    return (t.shop_suppliers
            .select("supplier_id", "name", "contact_name", "phone", "email", "address")
            .orderBy("name", "supplier_id"))


def category_directory(t: Tables) -> DataFrame:
    return t.categories.select("category_id", "name", "description").orderBy("name", "category_id")


def product_lookup(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Catalogue rows of the products given by ``keys`` (a ``product_id`` or a ``name`` column).

    Names count letter by letter and may belong to several products.

    By default the keys are the targets of product requests in the request log.
    """
    if keys is None:
        keys = (t.request_log
                .filter(F.col("kind").isin("restock", "set_product_active", "set_product_image")
                        & F.col("target_id").isNotNull())
                .select(F.col("target_id").alias("product_id")))
    wanted = t.products.join(keys, keys.columns, "left_semi")
    return _with_names(t, wanted).select(*LISTING_COLUMNS).orderBy("product_id")


def discontinued_products(t: Tables) -> DataFrame:
    return (t.products.filter(~F.col("is_active"))
            .select("product_id", "name", "is_active").orderBy("product_id"))


def shop_catalog(t: Tables) -> DataFrame:
    """The public catalogue: active products with stock."""
    p = t.products.filter(F.col("is_active") & (F.col("stock_qty") > 0))
    return (p.join(_category_names(t), "category_id", "left")
            .select("product_id", "name", "category", "price", "stock_qty", "image_url")
            .orderBy(F.col("category").asc_nulls_last(), "name", "product_id"))


def browse_catalog(t: Tables, category: str | None = None, search: str = "") -> DataFrame:
    """The catalogue narrowed by category and a literal, case-insensitive substring."""
    c = shop_catalog(t)
    if category is not None:
        c = c.filter(F.col("category") == F.lit(category))
    if search:
        c = c.filter(F.contains(F.lower("name"), F.lit(search.lower())))
    image = F.when(F.col("image_url").isNull() | is_blank(F.col("image_url")),
                   F.lit("/img/placeholder.png")).otherwise(F.col("image_url"))
    return c.select("product_id", "name",
                    F.coalesce("category", F.lit("General")).alias("category"),
                    "price", "stock_qty", image.alias("image_url"),
                    (F.col("stock_qty") <= 10).alias("low_stock"))


def catalog_categories(t: Tables) -> DataFrame:
    """Category names with something on sale."""
    on_sale = t.products.filter(F.col("is_active") & (F.col("stock_qty") > 0)
                                & F.col("category_id").isNotNull())
    ids = on_sale.select("category_id").distinct()
    return (_category_names(t).join(ids, "category_id", "left_semi")
            .select("category").distinct().orderBy("category"))


# DuckDB statements of what the reports above return (tables as views by name).
PRODUCT_LISTING_SQL = """
SELECT p.product_id, p.name, c.name AS category, p.price, p.stock_qty, s.name AS supplier, p.image_url, p.is_active
FROM products p LEFT JOIN categories c USING (category_id) LEFT JOIN shop_suppliers s USING (supplier_id)
WHERE p.is_active
ORDER BY category ASC NULLS LAST, p.name, p.product_id
"""

LOW_STOCK_SQL = """
SELECT p.product_id, p.name, c.name AS category, p.price, p.stock_qty, s.name AS supplier, s.phone AS supplier_phone,
       p.image_url, p.is_active
FROM products p LEFT JOIN categories c USING (category_id) LEFT JOIN shop_suppliers s USING (supplier_id)
WHERE p.is_active AND p.stock_qty < 100
ORDER BY p.stock_qty, p.product_id
"""

CATEGORY_SUMMARY_SQL = """
WITH a AS (
  SELECT category_id, COUNT(*) AS total_products, COUNT(*) FILTER (WHERE is_active) AS active_products,
         SUM(stock_qty) FILTER (WHERE is_active) AS units,
         CAST(SUM(price) FILTER (WHERE is_active) * 100 AS HUGEINT) AS cents
  FROM products WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT c.category_id, c.name AS category, COALESCE(a.total_products, 0)::BIGINT AS total_products,
       COALESCE(a.active_products, 0)::BIGINT AS active_products, COALESCE(a.units, 0)::BIGINT AS total_stock_units,
       CASE WHEN COALESCE(a.active_products, 0) > 0 THEN
         CAST(SIGN(a.cents) * ((2 * ABS(a.cents) + a.active_products) // (2 * a.active_products)) AS DECIMAL(20, 0))
         / 100 END::DECIMAL(10, 2) AS avg_price
FROM categories c LEFT JOIN a USING (category_id)
ORDER BY category, c.category_id
"""

PRODUCT_SEARCH_SQL = """
SELECT p.product_id, p.name AS product_name, c.name AS category, p.price, p.stock_qty, p.is_active
FROM products p LEFT JOIN categories c USING (category_id)
WHERE lower(p.name) LIKE '%tea%'
ORDER BY product_name, p.product_id
"""

STOCK_VALUE_SQL = """
SELECT c.name AS category, CAST(SUM(p.price * p.stock_qty) AS DECIMAL(22, 2)) AS stock_value,
       SUM(p.stock_qty)::BIGINT AS total_units
FROM products p JOIN categories c USING (category_id)
WHERE p.is_active
GROUP BY c.category_id, c.name
ORDER BY stock_value DESC, category
"""

SUPPLIER_DIRECTORY_SQL = """
SELECT supplier_id, name, contact_name, phone, email, address FROM shop_suppliers ORDER BY name, supplier_id
"""

CATEGORY_DIRECTORY_SQL = """
SELECT category_id, name, description FROM categories ORDER BY name, category_id
"""

DISCONTINUED_PRODUCTS_SQL = """
SELECT product_id, name, is_active FROM products WHERE NOT is_active ORDER BY product_id
"""

SHOP_CATALOG_SQL = """
SELECT p.product_id, p.name, c.name AS category, p.price, p.stock_qty, p.image_url
FROM products p LEFT JOIN categories c USING (category_id)
WHERE p.is_active AND p.stock_qty > 0
ORDER BY category ASC NULLS LAST, p.name, p.product_id
"""

CATALOG_CATEGORIES_SQL = """
SELECT DISTINCT c.name AS category
FROM products p JOIN categories c USING (category_id)
WHERE p.is_active AND p.stock_qty > 0
ORDER BY category
"""

PRODUCT_LOOKUP_SQL = """
SELECT p.product_id, p.name, c.name AS category, p.price, p.stock_qty, s.name AS supplier, p.image_url, p.is_active
FROM products p LEFT JOIN categories c USING (category_id) LEFT JOIN shop_suppliers s USING (supplier_id)
WHERE p.product_id IN (SELECT target_id FROM request_log
                       WHERE kind IN ('restock', 'set_product_active', 'set_product_image'))
ORDER BY p.product_id
"""
