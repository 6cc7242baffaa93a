"""Figures and axis labels as the report screen shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_text(n: Column) -> Column:
    """``1,234``"""
    return F.format_number(n, 0)


def percent_text(x: Column) -> Column:
    """``12.3%``, halves rounded away from zero; a value that rounds to zero has no sign."""
    return F.concat(F.round(x, 1).cast("decimal(20,1)").cast("string"), F.lit("%"))


def sold_text(name: Column, units: Column) -> Column:
    """``Tea (1,234 sold)``"""
    return F.concat(name, F.lit(" ("), count_text(units), F.lit(" sold)"))


def margin_text(name: Column, margin: Column) -> Column:
    """``Tea (12.3% margin)``"""
    return F.concat(name, F.lit(" ("), percent_text(margin), F.lit(" margin)"))


def hour_text(hour: Column) -> Column:
    """``07:00``"""
    return F.format_string("%02d:00", hour)


def day_text(day: Column) -> Column:
    """``Mar 01``: without a year, so a label and never a key to group by."""
    return F.date_format(day, "MMM dd")
