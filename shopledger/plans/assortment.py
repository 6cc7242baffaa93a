"""Runnable jobs on margins and stock that does not sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.functions.period import Period
from shopledger.operators import assortment as A
from shopledger.sources.tables import TableStore


def run_category_margin_trend(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return A.category_margin_trend(t.table("pos_orders"), t.table("order_lines"), t.table("pos_products"), t.table("pos_categories"))


def run_abc_classes(spark: SparkSession, location: str, start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    t = TableStore(spark, location)
    return A.abc_classes(t.table("pos_orders"), t.table("order_lines"), t.table("pos_products"), Period.of(start, end))


def run_unsold_stock(spark: SparkSession, location: str, today: str = "2024-12-31") -> DataFrame:
    t = TableStore(spark, location)
    return A.unsold_stock(t.table("pos_products"), t.table("pos_orders"), t.table("order_lines"), today)


def run_bought_together(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return A.bought_together(t.table("order_lines"), t.table("pos_products"))
