"""Money expressions. Amounts stay decimal end to end; rounding is half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.schemas import MONEY_SUM, RATIO

TAX_RATE = "0.08"


def money_sum(col: Column) -> Column:
    """Sum of a money column as ``decimal(20,2)``."""
    return F.sum(col).cast(MONEY_SUM)


def round_money(col: Column) -> Column:
    """Round to cents, halves away from zero (Spark's decimal ``round``)."""
    return F.round(col, 2)


def tax_on(subtotal: Column, rate: str = TAX_RATE) -> Column:
    """Tax on a subtotal at a decimal rate, rounded to cents."""
    return round_money(subtotal * F.lit(rate).cast("decimal(6,4)")).cast(MONEY_SUM)


def percentage(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` to 4 places, NULL when the denominator is 0.

    Multiplies before dividing so that no digits are lost to decimal scaling.
    """
    return F.round(F.try_divide(numerator * F.lit(100), denominator), 4).cast(RATIO)


def average(total: Column, count: Column) -> Column:
    """Rounded mean of a decimal total over a count, 0 for an empty count."""
    return F.coalesce(F.round(F.try_divide(total, count), 2), F.lit(0)).cast(MONEY_SUM)


def format_money(col: Column) -> Column:
    """``Rs. 1,234.50``; the minus sign goes before the digits (``Rs. -1,234.50``)."""
    return F.concat(F.lit("Rs. "), F.format_number(round_money(col), 2))
