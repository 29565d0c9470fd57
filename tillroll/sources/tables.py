"""Declared schemas of the shop tables and a lazy, typed table bundle.

Every table is read with an explicit schema, never inferred, so a file with a
drifted type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, B, TS, D = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.DateType()
MONEY10, MONEY12 = T.DecimalType(10, 2), T.DecimalType(12, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "staff_roles": _schema(("role_id", L), ("role_name", S), ("description", S), ("can_admin", B),
                           ("can_sales", B), ("can_stock", B), ("can_view", B), ("created_at", TS)),
    "categories": _schema(("category_id", L), ("name", S), ("description", S), ("created_at", TS)),
    "accounts": _schema(("account_id", L), ("realm", S), ("login_name", S), ("password_hash", S),
                        ("role_id", L), ("customer_id", L), ("is_active", B), ("created_at", TS),
                        ("last_login", TS)),
    "shop_suppliers": _schema(("supplier_id", L), ("name", S), ("contact_name", S), ("phone", S),
                              ("email", S), ("address", S), ("created_at", TS)),
    "products": _schema(("product_id", L), ("name", S), ("category_id", L), ("price", MONEY10),
                        ("stock_qty", L), ("supplier_id", L), ("image_url", S), ("is_active", B),
                        ("created_at", TS)),
    "shop_customers": _schema(("customer_id", L), ("name", S), ("phone", S), ("email", S),
                              ("address", S), ("created_at", TS)),
    "shop_orders": _schema(("order_id", L), ("customer_id", L), ("user_id", L),
                           ("total_amount", MONEY12), ("status", S), ("created_at", TS),
                           ("updated_at", TS)),
    "order_items": _schema(("item_id", L), ("order_id", L), ("product_id", L), ("quantity", L),
                           ("unit_price", MONEY10)),
    "invoices": _schema(("invoice_id", L), ("order_id", L), ("issued_at", TS), ("due_date", D),
                        ("paid_at", TS), ("status", S), ("notes", S)),
    "login_sessions": _schema(("session_id", L), ("realm", S), ("account_id", L), ("token_hash", S),
                              ("created_at", TS), ("expires_at", TS), ("ip_address", S),
                              ("is_active", B)),
    "audit_logs": _schema(("log_id", L), ("user_id", L), ("action", S), ("table_affected", S),
                          ("record_id", L), ("old_value", S), ("new_value", S), ("ip_address", S),
                          ("timestamp", TS)),
    "request_log": _schema(("request_id", L), ("received_at", TS), ("ts", TS), ("realm", S),
                           ("token", S), ("client_ip", S), ("kind", S), ("module", S),
                           ("target_id", L), ("cart_id", S), ("body", S)),
}

# Tables that single jobs read; shops without them run all other jobs.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "desk_requests": _schema(("request_id", L), ("received_at", TS), ("ts", TS), ("realm", S), ("token", S),
                             ("client_ip", S), ("kind", S), ("module", S), ("target_id", L), ("body", S),
                             ("order_ref", S), ("config_key", S), ("product_name", S), ("quantity", L)),
    "system_config": _schema(("config_key", S), ("config_value", S), ("description", S), ("updated_at", TS),
                             ("updated_by", L)),
    "product_images": _schema(("image_id", L), ("label", S), ("image_url", S), ("source", S), ("created_at", TS)),
    "refunds": _schema(("refund_id", L), ("order_id", L), ("amount", MONEY12), ("cancelled_at", TS),
                       ("refunded_at", TS), ("method", S)),
}

# The first column of every table identifies a row (in the two logs a repeated
# id repeats the whole row).
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


# Text formats keep full microsecond precision of timestamps.
TEXT_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema from ``location/name.<fmt>``."""
    reader = spark.read.schema((SCHEMAS | SIDE_SCHEMAS)[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if fmt in ("csv", "json"):
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP)
    return reader.load(f"{location.rstrip('/')}/{name}.{fmt}")


class Tables:
    """Lazy bundle of the shop tables at one location.

    ``t.products`` reads the table on first use and returns the same DataFrame
    afterwards, so one job that touches a table twice builds one scan node that
    Catalyst can reuse.  Tables may also be supplied directly (``Tables.of``),
    which is how tests and the write jobs chain new table versions.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames=frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS | SIDE_SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.location is None:
                raise AttributeError(f"table {name} was not supplied")
            frames[name] = read_table(self.spark, self.location, name, self.fmt)
        return frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle sharing this one's tables except those given."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.location, self.fmt, merged)


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> Tables:
    """Typed bulk load of the shop tables (Parquet, CSV or JSON).

    All times in the tables are UTC and every day, hour and month boundary in
    the jobs is a UTC boundary, so the session time zone is pinned to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, location, fmt)
