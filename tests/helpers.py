"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tillroll.sources.tables import SCHEMAS, SIDE_SCHEMAS


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(location: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS | SIDE_SCHEMAS:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(norm(x) for x in r) for r in rows]


def _row_key(r: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in r)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_row_key) == sorted(b, key=_row_key)
