"""Text expressions: search predicates, grouping keys and white-space cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab to carriage return, space,
# next line, no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_OUTER_WHITE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
_ONLY_WHITE_SPACE = f"^{WHITE_SPACE_CLASS}*$"

# Python-side test for typed search text, matching the same characters.
_PY_WHITE_SPACE = frozenset(
    [chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680)]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + [chr(c) for c in (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
)


def is_blank_text(text: str | None) -> bool:
    """True for None, empty or white-space-only text (a search that keeps everything)."""
    return text is None or all(ch in _PY_WHITE_SPACE for ch in text)


def strip_white_space(col: Column) -> Column:
    """Remove outer Unicode white space; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(col, _OUTER_WHITE_SPACE, "")


def is_blank(col: Column) -> Column:
    """NULL, empty or only Unicode white space."""
    return col.isNull() | col.rlike(_ONLY_WHITE_SPACE)


def name_key(col: Column) -> Column:
    """Grouping key for names and labels: lower case, trailing spaces removed.

    Leading spaces are kept, so ``' Cash'`` stays apart from ``'Cash'``.
    """
    return F.lower(F.rtrim(col))


def contains_text(columns: list[Column], text: str | None) -> Column:
    """Literal, case-insensitive substring search over several columns.

    Blank text keeps every row. Other text is used as typed (not trimmed) and
    never treated as a pattern. A NULL column matches nothing.
    """
    if is_blank_text(text):
        return F.lit(True)
    needle = F.lower(F.lit(text))
    return reduce(lambda a, b: a | b, [F.coalesce(F.lower(c).contains(needle), F.lit(False)) for c in columns])
