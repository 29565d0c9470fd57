"""Writing tables and reports, and appending rows with new ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.identity import next_id, number_rows
from .tables import TEXT_TIMESTAMP


def export_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 mode: str = "overwrite") -> None:
    """Persist a table or report; JSON keeps nested columns (e.g. order items) as nested documents."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", "true")
    if fmt in ("csv", "json"):
        w = w.option("timestampFormat", TEXT_TIMESTAMP)
    w.save(path)


def append_with_identity(base: DataFrame, new: DataFrame, key: str, order_by: str) -> tuple[DataFrame, DataFrame]:
    """Give rows of ``new`` whose ``key`` is null the next ids after ``base``'s maximum.

    Ids follow ``order_by`` (unique) and do not depend on partitioning; rows that
    already carry an id keep it.  Returns ``(base + inserted, inserted)``.
    """
    supplied = new.filter(F.col(key).isNotNull())
    missing = new.filter(F.col(key).isNull()).drop(key)
    start = max(next_id(base, key), next_id(supplied, key))
    numbered = number_rows(missing, order_by, key, start)
    inserted = supplied.unionByName(numbered.select(*new.columns))
    return base.unionByName(inserted.select(*base.columns)), inserted
