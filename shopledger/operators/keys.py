"""Fresh, gap-free keys for appended rows.

Rows get ``start, start+1, ...`` in the order of some columns without a
single global window: see :func:`shopledger.operators.scans.append_index`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopledger.operators.scans import append_index


def append_sequence(df: DataFrame, order_cols: list[str], id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` = start + rank - 1 in ``order_cols`` order (order columns must be unique)."""
    return append_index(df, order_cols, id_col, start)
