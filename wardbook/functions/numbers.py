"""Exact decimal arithmetic for money, rates and means, with no floating-point conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def to_money(amount: Column | str, precision: int = 18) -> Column:
    """Cast a euro amount to a decimal with two places, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(f"decimal({precision},2)")


def ratio(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """Divide two integers, rounding half up; null if the denominator is zero."""
    quotient = try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, to two decimal places; null if `total` is zero."""
    return ratio(part * 100, total, 5, 2)
