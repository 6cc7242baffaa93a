"""Parsing numbers typed into the product form.

A number text, after outer white space is removed, is an optional sign, ASCII
digits with commas allowed between digits, then optionally a point and digits.
Commas are dropped before the cast, so ``1,250.00`` parses; exponents, Arabic
digits and stray characters do not. Whole numbers take no commas or point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.functions.text import strip_white_space

DECIMAL_TEXT = r"^[+-]?[0-9]+(,[0-9]+)*(\.[0-9]+)?$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def parse_decimal(text: Column, scale: int = 2) -> Column:
    """Decimal value of a number text rounded half away from zero, NULL if not a number."""
    cleaned = strip_white_space(text)
    digits = F.regexp_replace(cleaned, ",", "")
    value = digits.try_cast(f"decimal(10,{scale})")  # rounds once, from the full text
    return F.when(cleaned.rlike(DECIMAL_TEXT), value)


def parse_whole(text: Column) -> Column:
    """Integer value of a whole-number text, NULL if not one or out of range."""
    cleaned = strip_white_space(text)
    return F.when(cleaned.rlike(WHOLE_TEXT), cleaned.try_cast("int"))
