"""Every report that has a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from tillroll import jobs
from tillroll.oracle import ORACLE_SQL

from .conftest import data_dir
from .helpers import duck_rows, same_rows, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql(spark, name):
    location = data_dir("sf0.01")
    got = spark_rows(getattr(jobs, name)(spark, location))
    want = duck_rows(location, ORACLE_SQL[name])
    assert len(got) == len(want), (len(got), len(want))
    assert same_rows(got, want)
    assert got, "expected a non-empty result on the sf0.01 tables"


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql_on_odd_rows(spark, name):
    """The small table set with nulls, repeated rows and repeated keys."""
    location = data_dir("odd")
    if not os.path.isdir(location):
        pytest.skip("no odd-rows table set")
    got = spark_rows(getattr(jobs, name)(spark, location))
    assert same_rows(got, duck_rows(location, ORACLE_SQL[name]))


ORDERED = ["daily_revenue", "order_listing", "audit_log", "top_products", "low_stock", "invoice_listing",
           "overdue_invoices", "staff_activity"]


@pytest.mark.parametrize("name", ORDERED)
def test_report_order_matches_sql(spark, name):
    location = data_dir("sf0.01")
    got = spark_rows(getattr(jobs, name)(spark, location))
    want = duck_rows(location, ORACLE_SQL[name])
    assert got == want
