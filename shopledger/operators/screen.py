"""The report screen: headline figures and axis labels of the period reports, as texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.labels import count_text, day_text, hour_text, margin_text, percent_text, sold_text
from shopledger.functions.money import format_money
from shopledger.functions.text import name_key


def _figures(report: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """One row per text of a report that has a single row."""
    rows = [F.struct(F.lit(panel).alias("panel"), F.lit(1).alias("position"), text.alias("label")) for panel, text in texts.items()]
    return report.select(F.inline(F.array(*rows)))


def _axis(report: DataFrame, panel: str, label: Column, *order: Column) -> DataFrame:
    """Labels numbered in order. A report has one row per day, hour or rank, so one task numbers them."""
    place = F.row_number().over(Window.orderBy(*order))
    return report.select(F.lit(panel).alias("panel"), place.alias("position"), label.alias("label"))


def screen_texts(reports: dict[str, DataFrame]) -> DataFrame:
    """(panel, position, label) of the report screen, from the reports of :func:`shopledger.plans.reports.report_set`.

    Without sales the best seller reads 'No sales data' and the best margin 'No data'.
    """
    name = F.col("name")
    best_seller = reports["top_product"].agg(F.max(sold_text(name, F.col("total_sold"))).alias("text"))
    best_margin = reports["best_margin_product"].agg(F.max(margin_text(name, F.col("margin_pct"))).alias("text"))
    parts = [
        _figures(reports["sales_summary"], {
            "total_revenue": format_money(F.col("total_revenue")),
            "total_orders": count_text(F.col("total_orders")),
            "avg_order_value": format_money(F.col("avg_order_value")),
        }),
        _figures(reports["profit_summary"], {
            "gross_profit": format_money(F.col("profit")),
            "profit_margin": percent_text(F.col("margin_pct")),
            "cost_of_goods": format_money(F.col("cost")),
        }),
        _figures(best_seller, {"top_product": F.coalesce("text", F.lit("No sales data"))}),
        _figures(best_margin, {"best_margin_product": F.coalesce("text", F.lit("No data"))}),
        _axis(reports["daily_sales"], "daily_sales", day_text(F.col("sale_date")), F.asc("sale_date")),
        _axis(reports["profit_trend"], "profit_trend", day_text(F.col("sale_date")), F.asc("sale_date")),
        _axis(reports["hourly_sales"], "hourly_sales", hour_text(F.col("hour")), F.asc("hour")),
        _axis(reports["top_products"], "top_products", name, F.desc("total_sold"), name_key(name)),
        _axis(reports["product_profitability"], "product_profitability", name, F.desc_nulls_last("profit"), name_key(name)),
    ]
    return reduce(DataFrame.unionByName, parts)
