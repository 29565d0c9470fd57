"""DuckDB SQL stating what the plain reports return, gathered from the plan modules.

Each statement runs over views named after the tables and is used by the
tests to check the Spark jobs on real tables.
"""

from __future__ import annotations

from .plans import (access, accounts, analytics, audit, catalog, dashboard, integrity, orders, sales, sessions,
                    staff, stock)


def _collect() -> dict[str, str]:
    out: dict[str, str] = {}
    for mod in (stock, sales, accounts, audit, catalog, orders, sessions, integrity, analytics, dashboard, access,
                staff):
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                out[name[:-4].lower()] = value
    return out


ORACLE_SQL: dict[str, str] = _collect()
