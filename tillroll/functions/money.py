"""Exact money arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price, wide enough for any quantity."""
    return quantity.cast("decimal(20,0)") * unit_price


def line_subtotal(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price as decimal(12,2), null when it doesn't fit."""
    return line_value(quantity, unit_price).try_cast("decimal(12,2)")


def mean_cents_half_up(sum_money: Column, n: Column) -> Column:
    """Mean of 2-place money values rounded once, half away from zero, to 2 places.

    Works in integer cents: ``sign(s) * ((2|s| + n) div 2n)``.  Spark's decimal
    average would first round to 6 places and can then round the wrong way.
    Null when ``n`` is 0.
    """
    cents = (sum_money * 100).cast("decimal(38,0)")
    a = F.abs(cents) * 2 + n.cast("decimal(38,0)")
    b = n.cast("decimal(38,0)") * 2
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    return F.when(n > 0, (whole * F.signum(cents).cast("decimal(1,0)") / 100).cast("decimal(10,2)"))
