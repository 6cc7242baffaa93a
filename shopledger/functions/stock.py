"""Stock band expressions.

The shop uses three different scales, kept apart on purpose:
labels (``status``: low means 4 to 10), filters and counts (low means 1 to 3)
and the restock priority (negative stock ranks with the very low, not the sold out).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUT_OF_STOCK = "OUT OF STOCK"


def stock_or_zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def status_label(n: Column) -> Column:
    """Label of a stock count: out of stock, very low, low or in stock (NULL for NULL)."""
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n <= 0, F.lit(OUT_OF_STOCK))
        .when(n <= 3, F.lit("VERY LOW"))
        .when(n <= 10, F.lit("LOW"))
        .otherwise(F.lit("IN STOCK"))
    )


def stock_text(n: Column) -> Column:
    """Label followed by `` (n)`` unless the product is out of stock."""
    label = status_label(n)
    return F.when(n <= 0, label).otherwise(F.concat(label, F.lit(" ("), n.cast("string"), F.lit(")")))


def in_band(n: Column, band: str) -> Column:
    """Stock screen bands: all, out (n <= 0), low (1..3), in (n > 3)."""
    band = (band or "all").lower()
    if band == "all":
        return F.lit(True)
    if band == "out":
        return n <= 0
    if band == "low":
        return (n >= 1) & (n <= 3)
    if band == "in":
        return n > 3
    raise ValueError(f"unknown stock band {band!r}")


def restock_rank(n: Column) -> Column:
    """0 when sold out (exactly 0), 1 when at most 3 (negative included), else 2."""
    return F.when(n == 0, F.lit(0)).when(n <= 3, F.lit(1)).otherwise(F.lit(2))
