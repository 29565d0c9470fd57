"""System settings: listing, single-value lookup and admin changes.

Settings are a small key-value table ``config_key, config_value, description,
updated_at, updated_by``; the editor is a staff account id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.latest import first_reason, last_per_key
from ..sources.requests import with_body
from ..sources.tables import Tables
from .access import authorize, denial
from .catalog import Outcome

SETTINGS_SCHEMA = ("config_id bigint, config_key string, config_value string, description string, "
                   "updated_at timestamp, updated_by bigint")
CHANGE_SCHEMA = "request_id bigint, config_key string, config_value string, user_id bigint, ts timestamp"


def config_listing(settings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every setting with its editor's username (``(deleted)`` when the account is gone), by key."""
    names = accounts.select(F.col("account_id").alias("updated_by"), F.col("login_name").alias("editor"))
    return (settings.join(names, "updated_by", "left")
            .select("config_key", "config_value", "description", "updated_at",
                    F.when(F.col("updated_by").isNull() | F.col("editor").isNull(), F.lit("(deleted)"))
                    .otherwise(F.col("editor")).alias("updated_by"))
            .orderBy("config_key"))


def config_value(settings: DataFrame, key: str) -> DataFrame:
    """The value of one setting, as zero or one row."""
    return settings.filter(F.col("config_key") == F.lit(key)).select("config_value")


def update_config(settings: DataFrame, changes: DataFrame) -> Outcome:
    """Apply changes (``request_id, config_key, config_value, user_id, ts``); the last per key wins.


    Unknown keys and empty values are rejected and never inserted.
    """
    known = settings.select("config_key", F.lit(True).alias("_known"))
    c = changes.join(known, "config_key", "left")
    reason = first_reason(("empty_value", F.coalesce(F.col("config_value") == "", F.lit(True))),
                          ("unknown_key", F.col("_known").isNull()))
    d = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    last = last_per_key(d.filter("accepted"), ["config_key"], "request_id", ["config_value", "user_id", "ts"])
    new = (settings.join(last.withColumnRenamed("config_value", "_v"), "config_key", "left")
           .withColumn("config_value", F.coalesce("_v", "config_value"))
           .withColumn("updated_at", F.coalesce("ts", "updated_at"))
           .withColumn("updated_by", F.when(F.col("_v").isNotNull(), F.col("user_id")).otherwise(F.col("updated_by")))
           .select(*settings.columns))
    return Outcome(d.select("request_id", "config_key", "accepted", "reason").orderBy("request_id"),
                   {"system_config": new})


def apply_setting_requests(t: Tables) -> Outcome:
    """Apply the setting changes asked for at the order desk, by staff with admin rights."""
    asked = t.desk_requests.where("kind = 'set_config'").select(
        "request_id", "realm", "token", "kind", "module", "received_at", "config_key", "body").distinct()
    r = with_body(authorize(t, asked)).withColumn("denied", denial())
    changes = r.where("denied is null").select(
        "request_id", "config_key", J.json_string(F.col("obj"), "config_value").alias("config_value"),
        F.col("account_id").alias("user_id"), F.col("received_at").alias("ts"))
    out = update_config(t.system_config, changes)
    refused = r.where("denied is not null").select("request_id", "config_key", F.lit(False).alias("accepted"),
                                                   F.col("denied").alias("reason"))
    return Outcome(out.result.unionByName(refused).orderBy("request_id"), out.tables)
