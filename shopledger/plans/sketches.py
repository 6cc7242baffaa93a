"""Jobs for approximate aggregates and the demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import forecast as FC
from shopledger.operators import sketches as S
from shopledger.sources.tables import TableStore

DEFAULT_LAST_DAY = "2024-12-31"


def run_approx_top_products(spark: SparkSession, location: str, share: float = S.HEAVY_SHARE) -> DataFrame:
    t = TableStore(spark, location)
    return S.approx_top_products(t.table("order_lines"), t.table("pos_products"), share)


def run_approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return S.approx_order_value_quantiles(TableStore(spark, location).table("pos_orders"))


def run_approx_daily_distinct_products(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return S.approx_daily_distinct_products(t.table("pos_orders"), t.table("order_lines"))


def run_daily_demand_forecast(spark: SparkSession, location: str, last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    t = TableStore(spark, location)
    return FC.daily_demand_forecast(t.table("pos_orders"), t.table("order_lines"), t.table("pos_products"), last_day)


def run_restock_suggestions(spark: SparkSession, location: str, last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Units to order per active product to cover the next week's forecast demand."""
    t = TableStore(spark, location)
    products = t.table("pos_products")
    forecast = FC.daily_demand_forecast(t.table("pos_orders"), t.table("order_lines"), products, last_day)
    return FC.restock_suggestions(products, forecast)
