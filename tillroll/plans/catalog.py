"""Stock changes requested through the API: restocks, new products, flags, images.

Each job reads the de-duplicated requests of its kind, decides acceptance with
one projection of reject rules, and derives the new product table with an
aggregate per product joined back to the products — no per-request loops.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import clean_url, is_blank, slugify
from ..operators.identity import next_id, number_rows
from ..operators.latest import first_per_key, first_reason, last_per_key
from ..sources.requests import distinct_requests, with_body
from ..sources.tables import Tables
from .access import authorize, denial
from .commands import command_rule


class Outcome:
    """A job's per-request (or per-key) result plus the new table versions it implies.

    ``tables`` may be a function that makes them: work that only the tables need, such as
    fresh ids, is then done when they are first asked for.
    """

    def __init__(self, result: DataFrame, tables: dict[str, DataFrame] | Callable[[], dict[str, DataFrame]] | None = None):
        self.result = result
        self._made = tables or {}

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        return self._made() if callable(self._made) else self._made

    def write(self, out_dir: str, mode: str = "overwrite") -> None:
        out_dir = out_dir.rstrip("/")
        self.result.write.mode(mode).parquet(f"{out_dir}/result")
        for name, df in self.tables.items():
            df.write.mode(mode).parquet(f"{out_dir}/{name}")


def requests_of(t: Tables, kind: str | tuple[str, ...]) -> DataFrame:
    """Distinct requests of some kinds with verdict, parsed body and field rule."""
    kinds = (kind,) if isinstance(kind, str) else tuple(kind)
    cols = ["request_id", "realm", "token", "kind", "module", "received_at", "ts", "target_id",
            "client_ip", "cart_id", "body"]
    r = distinct_requests(t, kinds, cols)
    a = authorize(t, r)
    a = with_body(a)
    return a.withColumn("rule", command_rule(F.col("kind"), F.col("realm"), F.col("obj"), kinds))


def _product_ids(t: Tables) -> DataFrame:
    return t.products.select(F.col("product_id").alias("target_id"), F.lit(True).alias("known"))


# ---------------------------------------------------------------- restocks

def restock_decisions(t: Tables) -> DataFrame:
    r = requests_of(t, "restock").join(_product_ids(t), "target_id", "left")
    add_qty = J.json_int(F.col("obj"), "add_qty")
    reason = first_reason(("unauthenticated", F.col("verdict") == "unauthenticated"),
                          ("forbidden", F.col("verdict") == "forbidden"),
                          ("bad_request", F.col("rule").isNotNull()),
                          ("unknown_product", F.col("known").isNull()))
    return r.select("request_id", F.col("target_id").alias("product_id"), add_qty.alias("add_qty"),
                    reason.isNull().alias("accepted"), reason.alias("reason"))


def apply_restocks(t: Tables) -> Outcome:
    """Add restocked quantities to stock, inactive products included."""
    d = restock_decisions(t)
    added = (d.filter("accepted").groupBy("product_id").agg(F.sum("add_qty").alias("_add")))
    products = (t.products.join(added, "product_id", "left")
                .withColumn("stock_qty", F.col("stock_qty") + F.coalesce("_add", F.lit(0)))
                .drop("_add").select(*t.products.columns))
    return Outcome(d.orderBy("request_id"), {"products": products})


# ---------------------------------------------------------------- active flags

def set_product_active(t: Tables) -> Outcome:
    """Discontinue or reactivate; the accepted request with the highest id wins."""
    r = requests_of(t, "set_product_active").join(_product_ids(t), "target_id", "left")
    flag = J.json_bool(F.col("obj"), "is_active")
    ok = (denial().isNull() & flag.isNotNull() & F.col("known").isNotNull())
    acc = r.filter(ok).select(F.col("target_id").alias("product_id"), "request_id", flag.alias("flag"))
    last = last_per_key(acc, ["product_id"], "request_id", ["flag"])
    stored = t.products.select("product_id", F.col("is_active").alias("stored"))
    result = (last.join(stored, "product_id")
              .select("product_id", F.col("flag").alias("is_active"),
                      (F.col("flag") != F.col("stored")).alias("changed"))
              .orderBy("product_id"))
    products = (t.products.join(last, "product_id", "left")
                .withColumn("is_active", F.coalesce("flag", "is_active"))
                .select(*t.products.columns))
    return Outcome(result, {"products": products})


# ---------------------------------------------------------------- images

def register_images(t: Tables, products: DataFrame | None = None,
                    library: DataFrame | None = None) -> Outcome:
    """One library entry per distinct trimmed address, labelled with the lowest-id product's name."""
    p = products if products is not None else t.products
    addr = p.select("product_id", "name", clean_url(F.col("image_url")).alias("image_url")) \
        .filter(F.col("image_url").isNotNull())
    entries = (addr.groupBy("image_url")
               .agg(F.min_by("name", "product_id").alias("label"), F.count("*").alias("products"))
               .orderBy("image_url"))
    tables = {}
    if library is not None:
        new = entries.join(library.select("image_url"), "image_url", "left_anti")
        tables["product_images"] = new
    return Outcome(entries, tables)


def image_assignments(t: Tables) -> DataFrame:
    """Accepted image requests: ``product_id, request_id, image_url`` (null clears the image) and ``received_at``."""
    r = requests_of(t, "set_product_image").join(_product_ids(t), "target_id", "left")
    raw = J.json_string(F.col("obj"), "image_url")
    ok = (denial().isNull() & F.col("obj").isNotNull()
          & F.coalesce(F.char_length(raw) <= 500, F.lit(True)) & F.col("known").isNotNull())
    return r.filter(ok).select(F.col("target_id").alias("product_id"), "request_id",
                               clean_url(raw).alias("image_url"), "received_at")


def assign_product_images(t: Tables) -> Outcome:
    """Set or clear image addresses; the last accepted request per product wins."""
    acc = image_assignments(t)
    last = last_per_key(acc, ["product_id"], "request_id", ["image_url"])
    products = (t.products.join(last.withColumnRenamed("image_url", "_new")
                                .withColumn("_set", F.lit(True)), "product_id", "left")
                .withColumn("image_url", F.when(F.col("_set"), F.col("_new")).otherwise(F.col("image_url")))
                .select(*t.products.columns))
    named = (acc.filter(F.col("image_url").isNotNull())
             .join(t.products.select("product_id", "name"), "product_id"))
    images = first_per_key(named, ["image_url"], "request_id", ["name"]).withColumnRenamed("name", "label")
    return Outcome(last.orderBy("product_id"), {"products": products, "product_images": images})


CONTENT_TYPES = {"image/jpeg": ".jpg", "image/png": ".png", "image/webp": ".webp", "image/gif": ".gif"}
MAX_UPLOAD_BYTES = 5 * 1024 * 1024


def catalogue_image_uploads(t: Tables) -> Outcome:
    """Accept uploads by declared type and size and name each accepted file."""
    r = requests_of(t, "upload_image")
    obj = F.col("obj")
    size = J.json_int(obj, "size_bytes")
    ctype = J.json_string(obj, "content_type")
    label = J.json_string(obj, "label")
    ext = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])[ctype]
    reason = first_reason(("unauthenticated", F.col("verdict") == "unauthenticated"),
                          ("forbidden", F.col("verdict") == "forbidden"),
                          ("bad_request", F.col("rule").isNotNull()
                           | ~F.coalesce(size > 0, F.lit(False))),
                          ("unsupported_type", ext.isNull()),
                          ("too_large", size > MAX_UPLOAD_BYTES))
    src = J.json_string(obj, "source")
    source = F.when(src.isNull() | is_blank(src), F.lit("Staff upload")).otherwise(src)
    acc = reason.isNull()
    suffix = F.concat(slugify(label), ext)
    d = r.select("request_id", acc.alias("accepted"), reason.alias("reason"),
                 F.when(acc, suffix).alias("file_suffix"), F.when(acc, source).alias("source"),
                 label.alias("label"), "received_at")
    library = (d.filter("accepted")
               .select(F.concat(F.md5(F.concat(F.lit("upload:"), F.col("request_id").cast("string"))),
                                F.lit("-"), F.col("file_suffix")).alias("file_name"),
                       "label", "source", F.col("received_at").alias("created_at"), "request_id"))
    return Outcome(d.select("request_id", "accepted", "reason", "file_suffix", "source")
                   .orderBy("request_id"), {"product_images": library})


EXTENSION_TYPES = {".jpg": "image/jpeg", ".jpeg": "image/jpeg", ".png": "image/png", ".webp": "image/webp",
                   ".gif": "image/gif"}


def ingest_image_files(spark, path: str, source: str = "Staff upload") -> DataFrame:
    """Catalogue image files found under ``path`` (Spark's ``binaryFile`` source).

    The type is declared by the file extension; accepted files are the four
    image types up to 5 MiB inclusive and get a repeatable library name
    (``<32 hex>-<slug><ext>``, the hex part derived from the file path).  Bytes
    are not decoded; only their length is read.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    ext = F.lower(F.regexp_extract(name, r"(\.[A-Za-z0-9]+)$", 1))
    ctype = F.create_map(*[F.lit(x) for kv in EXTENSION_TYPES.items() for x in kv])[ext]
    label = F.regexp_replace(name, r"\.[A-Za-z0-9]+$", "")
    reason = first_reason(("unsupported_type", ctype.isNull()), ("too_large", F.col("length") > MAX_UPLOAD_BYTES))
    out_ext = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])[ctype]
    file_name = F.concat(F.md5(F.col("path")), F.lit("-"), slugify(label), out_ext)
    return files.select("path", label.alias("label"), ctype.alias("content_type"), F.col("length").alias("size_bytes"),
                        reason.isNull().alias("accepted"), reason.alias("reason"),
                        F.when(reason.isNull(), file_name).alias("file_name"),
                        F.when(reason.isNull(), F.lit(source)).alias("source"))


def image_library(t: Tables) -> DataFrame:
    """The stored image library with the addresses that products and requests add, and accepted uploads."""
    library, uploads = library_with_uploads(t)
    return (library.unionByName(uploads.drop("request_id")).select("image_id", "label", "image_url", "source", "created_at")
            .orderBy("label", "image_id"))


# ---------------------------------------------------------------- new products

def assign_identities(t: Tables) -> DataFrame:
    """new_id = max(product_id) + rank of the request id among add_product requests."""
    ids = distinct_requests(t, ("add_product",), ["request_id"])
    start = next_id(t.products, "product_id")
    return number_rows(ids, "request_id", "new_id", start).select("request_id", "new_id").orderBy("request_id")


def add_products(t: Tables) -> Outcome:
    """Insert accepted add-product requests as active products."""
    r = requests_of(t, "add_product")
    obj = F.col("obj")
    cat_id = J.json_int(obj, "category_id")
    cat_name = J.json_string(obj, "category")
    sup_id = J.json_int(obj, "supplier_id")
    sup_name = J.json_string(obj, "supplier")
    cats = t.categories.select(F.col("category_id").alias("_cid"), F.col("name").alias("_cname"))
    sups = t.shop_suppliers.select(F.col("supplier_id").alias("_sid"), F.col("name").alias("_sname"))
    r = (r.withColumn("cat_id", cat_id).withColumn("cat_name", cat_name)
         .withColumn("sup_id", sup_id).withColumn("sup_name", sup_name))
    # Ids given must exist; names resolve to an id when exactly matched, else null.
    r = r.join(cats.withColumnRenamed("_cid", "cat_id").withColumn("_cat_ok", F.lit(True)).drop("_cname"),
               "cat_id", "left")
    by_cat_name = cats.groupBy("_cname").agg(F.min("_cid").alias("_cat_by_name"))
    r = r.join(by_cat_name, r.cat_name == by_cat_name._cname, "left").drop("_cname")
    r = r.join(sups.withColumnRenamed("_sid", "sup_id").withColumn("_sup_ok", F.lit(True)).drop("_sname"),
               "sup_id", "left")
    by_sup_name = sups.groupBy("_sname").agg(F.min("_sid").alias("_sup_by_name"))
    r = r.join(by_sup_name, r.sup_name == by_sup_name._sname, "left").drop("_sname")
    reason = first_reason(("unauthenticated", F.col("verdict") == "unauthenticated"),
                          ("forbidden", F.col("verdict") == "forbidden"),
                          ("bad_request", F.col("rule").isNotNull()),
                          ("unknown_category", F.col("cat_id").isNotNull() & F.col("_cat_ok").isNull()),
                          ("unknown_supplier", F.col("sup_id").isNotNull() & F.col("_sup_ok").isNull()))
    ids = assign_identities(t)
    acc = reason.isNull()
    d = r.join(ids, "request_id", "left").select(
        "request_id", acc.alias("accepted"), reason.alias("reason"),
        F.when(acc, F.col("new_id")).alias("product_id"),
        F.when(acc, J.json_string(obj, "name")).alias("name"),
        F.when(acc, F.coalesce("cat_id", "_cat_by_name")).alias("category_id"),
        F.when(acc, F.coalesce("sup_id", "_sup_by_name")).alias("supplier_id"),
        F.when(acc, F.round(J.json_number(obj, "price"), 2).cast("decimal(10,2)")).alias("price"),
        F.when(acc, F.coalesce(J.json_int(obj, "stock_qty"), F.lit(0))).alias("stock_qty"),
        F.when(acc, clean_url(J.json_string(obj, "image_url"))).alias("image_url"),
        "received_at")
    new_products = (d.filter("accepted")
                    .select("product_id", "name", "category_id", "price", "stock_qty", "supplier_id",
                            "image_url", F.lit(True).alias("is_active"),
                            F.col("received_at").alias("created_at")))
    products = t.products.unionByName(new_products)
    images = register_images(t, new_products).result
    return Outcome(d.drop("received_at").orderBy("request_id"),
                   {"products": products, "product_images": images})


def extend_image_library(t: Tables) -> Outcome:
    """The stored image library with the addresses that products and accepted requests add.

    An address that the library already holds keeps its entry. Products come first,
    then requests in order, and the first to bring an address names it. Running
    again on the written library adds nothing.
    """
    created, assigned = F.lit("Registered during product create"), F.lit("Assigned from stock manager")
    new = add_products(t)
    made = new.result.where("accepted").join(distinct_requests(t, ("add_product",), ["request_id", "received_at"]), "request_id")
    named = image_assignments(t).join(t.products.select("product_id", "name"), "product_id")
    offer = lambda df, turn, key, source, at: df.select(
        F.struct(F.lit(turn).alias("turn"), F.col(key).alias("id")).alias("turn"), F.col("name").alias("label"),
        clean_url(F.col("image_url")).alias("image_url"), source.alias("source"), F.col(at).alias("created_at"))
    offers = (offer(t.products, 0, "product_id", created, "created_at")
              .unionAll(offer(made, 1, "request_id", created, "received_at"))
              .unionAll(offer(named, 1, "request_id", assigned, "received_at")).where("image_url is not null"))
    first = (offers.groupBy("image_url").agg(F.min_by(F.struct("turn", "label", "source", "created_at"), "turn").alias("first"))
             .join(t.product_images.select("image_url"), "image_url", "left_anti").select("image_url", "first.*"))
    added = number_rows(first, "turn", "image_id", next_id(t.product_images, "image_id")).select(*t.product_images.columns)
    result = (t.product_images.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))
              .select("image_url", "label", "source", "added"))
    return Outcome(result, {"product_images": t.product_images.unionByName(added)})


def library_with_uploads(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The extended library, and the accepted uploads as its next entries (with their request_id)."""
    library = extend_image_library(t).tables["product_images"]
    files = catalogue_image_uploads(t).tables["product_images"]
    uploads = number_rows(files, "request_id", "image_id", next_id(library, "image_id")).withColumn(
        "image_url", F.concat(F.lit("/uploads/"), F.col("file_name")))
    return library, uploads.select("request_id", *library.columns)


# ---------------------------------------------------------------- deliveries

def book_deliveries(t: Tables) -> Outcome:
    """Add delivered units to the stock of the products that delivery notes name.

    A name must be that of exactly one product, letter by letter; inactive products count too.
    """
    notes = (t.desk_requests.where("kind = 'delivery'")
             .select("request_id", "product_name", F.col("quantity").cast("bigint").alias("quantity")).distinct())
    by_name = t.products.groupBy(F.col("name").alias("product_name")).agg(F.count("*").alias("_n"), F.min("product_id").alias("_id"))
    reason = first_reason(("bad_quantity", ~F.coalesce(F.col("quantity") > 0, F.lit(False))),
                          ("unknown_name", F.col("_n").isNull()), ("ambiguous_name", F.col("_n") > 1))
    d = (notes.join(by_name, "product_name", "left").withColumn("reason", reason)
         .select("request_id", F.when(F.col("reason").isNull(), F.col("_id")).alias("product_id"), "quantity",
                 F.col("reason").isNull().alias("booked"), "reason", "product_name"))
    units = d.where("booked").groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    products = (t.products.join(units, "product_id", "left")
                .withColumn("stock_qty", F.col("stock_qty") + F.coalesce("_units", F.lit(0))).select(*t.products.columns))
    return Outcome(d.drop("product_name").orderBy("request_id"),
                   {"products": products, "lines_not_booked": d.where("not booked").drop("product_id", "booked")})


# ---------------------------------------------------------------- stock audit

def stock_movement_ledger(t: Tables) -> DataFrame:
    """Per product: stored stock against units sold, cancelled and restocked."""
    status = t.shop_orders.select("order_id", (F.col("status") == "cancelled").alias("cancelled"))
    lines = (t.order_items.select("order_id", "product_id", "quantity")
             .join(status, "order_id", "left")
             .groupBy("product_id")
             .agg(F.sum(F.when(~F.coalesce("cancelled", F.lit(False)), F.col("quantity"))).alias("sold"),
                  F.sum(F.when(F.col("cancelled"), F.col("quantity"))).alias("cancelled_units")))
    restocked = (restock_decisions(t).filter("accepted").groupBy("product_id")
                 .agg(F.sum("add_qty").alias("restocked")))
    return (t.products.select("product_id", "stock_qty")
            .join(lines, "product_id", "left").join(restocked, "product_id", "left")
            .select("product_id", "stock_qty",
                    F.coalesce("sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.coalesce("cancelled_units", F.lit(0)).cast("bigint").alias("units_cancelled"),
                    F.coalesce("restocked", F.lit(0)).cast("bigint").alias("units_restocked"))
            .orderBy("product_id"))


# DuckDB statement of what the image register returns (tables as views by name).
REGISTER_IMAGES_SQL = """
WITH a AS (SELECT product_id, name, trim(image_url, ' ' || chr(9) || chr(10) || chr(13)) AS image_url FROM products)
SELECT image_url, arg_min(name, product_id) AS label, COUNT(*) AS products
FROM a WHERE image_url IS NOT NULL AND image_url <> '' GROUP BY 1 ORDER BY 1
"""
