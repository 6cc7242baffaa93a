"""Report jobs over the shop tables.

The default period is the shop's two trading years, 2023-01-01 to 2024-12-31;
``today`` for the presets defaults to the last trading day, 2024-12-31.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.period import Period
from shopledger.operators import reports as R
from shopledger.operators.screen import screen_texts
from shopledger.session import scratch_location
from shopledger.sources import exports as X
from shopledger.sources.publish import publish
from shopledger.sources.tables import TableStore

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-31"
DEFAULT_TODAY = "2024-12-31"


def _period(start: str, end: str) -> Period:
    return Period.of(start, end)


def _facts(spark: SparkSession, location: str, start: str, end: str, by_date: bool = False) -> DataFrame:
    t = TableStore(spark, location)
    return R.product_facts(t.table("pos_orders"), t.table("order_lines"), t.table("pos_products"), _period(start, end), by_date)


def run_orders_in_period(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.orders_in_period(TableStore(spark, location).table("pos_orders"), _period(start, end))


def run_sales_lines(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    t = TableStore(spark, location)
    return R.sales_lines(t.table("pos_orders"), t.table("order_lines"), t.table("pos_products"), _period(start, end))


def run_sales_summary(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.sales_summary(TableStore(spark, location).table("pos_orders"), _period(start, end))


def run_daily_sales(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.daily_sales(TableStore(spark, location).table("pos_orders"), _period(start, end))


def run_hourly_sales(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.hourly_sales(TableStore(spark, location).table("pos_orders"), _period(start, end))


def run_payment_breakdown(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.payment_breakdown(TableStore(spark, location).table("pos_orders"), _period(start, end))


def run_payment_mix_by_day(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.payment_mix_by_day(TableStore(spark, location).table("pos_orders"), _period(start, end))


def run_sales_summary_by_preset(spark: SparkSession, location: str, today: str = DEFAULT_TODAY) -> DataFrame:
    return R.sales_summary_by_preset(TableStore(spark, location).table("pos_orders"), today)


def run_profit_summary(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.profit_summary(_facts(spark, location, start, end), "order_total_per_line")


def run_profit_summary_line_basis(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.profit_summary(_facts(spark, location, start, end), "line")


def run_profit_trend(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.profit_trend(_facts(spark, location, start, end, by_date=True), "order_total_per_line")


def run_profit_trend_line_basis(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.profit_trend(_facts(spark, location, start, end, by_date=True), "line")


def run_top_products(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = 10) -> DataFrame:
    return R.top_products(_facts(spark, location, start, end), k)


def run_top_product(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.top_product(_facts(spark, location, start, end))


def run_best_margin_product(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return R.best_margin_product(_facts(spark, location, start, end))


def run_product_profitability(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = 8) -> DataFrame:
    return R.product_profitability(_facts(spark, location, start, end), k)


def run_sales_by_category(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    t = TableStore(spark, location)
    return R.sales_by_category(_facts(spark, location, start, end), t.table("pos_categories"))


def run_order_amount_audit(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return R.order_amount_audit(t.table("pos_orders"), t.table("order_lines"))


def run_api_sales_by_user(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return R.api_sales_by_user(t.table("pos_orders"), t.table("pos_users"))


REFRESH_REPORTS = (
    "sales_summary", "daily_sales", "payment_breakdown", "hourly_sales", "top_products",
    "top_product", "profit_summary", "best_margin_product", "profit_trend", "product_profitability",
)


def report_set(orders: DataFrame, order_lines: DataFrame, products: DataFrame, period: Period) -> dict[str, DataFrame]:
    """The report screen's ten reports over one period, sharing one pass over the lines.

    The period's orders are filtered once; the lines are joined and aggregated
    once per (product, date), and the per-product facts are folded from that.
    """
    period_orders = R.orders_in_period(orders, period).select(
        "order_id", "created_date", "payment_method", "total_amount").cache()
    daily = R.product_facts(period_orders, order_lines, products, period, by_date=True).cache()
    facts = daily.groupBy("product_id", "name", "cost_price", "category_id").agg(
        F.sum("units").alias("units"), F.sum("line_revenue").alias("line_revenue"),
        F.sum("order_revenue").alias("order_revenue"), F.sum("line_count").alias("line_count"),
    ).cache()
    return {
        "sales_summary": R.sales_summary(period_orders, period),
        "daily_sales": R.daily_sales(period_orders, period),
        "payment_breakdown": R.payment_breakdown(period_orders, period),
        "hourly_sales": R.hourly_sales(period_orders, period),
        "top_products": R.top_products(facts, 10),
        "top_product": R.top_product(facts),
        "profit_summary": R.profit_summary(facts),
        "best_margin_product": R.best_margin_product(facts),
        "profit_trend": R.profit_trend(daily),
        "product_profitability": R.product_profitability(facts, 8),
    }


def sales_report_refresh_job(spark: SparkSession, location: str, output: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END, version: str | None = None) -> dict[str, str]:
    """Compute the ten period reports together and publish them as one set."""
    t = TableStore(spark, location)
    reports = report_set(t.table("pos_orders"), t.table("order_lines"), t.table("pos_products"), _period(start, end))
    return publish(spark, output, version or f"{start}_{end}", reports)


def run_sales_report_refresh(spark: SparkSession, location: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END) -> DataFrame:
    """Publish the report set, then list each published report with its row count."""
    output = scratch_location(spark, "report-refresh")
    paths = sales_report_refresh_job(spark, location, output, start, end)
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(paths[name]).alias("path"))
        for name in REFRESH_REPORTS
    ]
    return reduce(DataFrame.unionByName, counts)


def run_report_screen_texts(spark: SparkSession, location: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    t = TableStore(spark, location)
    return screen_texts(report_set(t.table("pos_orders"), t.table("order_lines"), t.table("pos_products"), _period(start, end)))


def sales_detail_export_job(spark: SparkSession, location: str, output: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> str:
    """Write the period's sales detail CSV (one row per sold line, newest order first) to ``output``."""
    lines = run_sales_lines(spark, location, start, end)
    X.write_csv(X.sales_detail_rows(lines), output)
    return output


def run_sales_detail_export(spark: SparkSession, location: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    output = sales_detail_export_job(spark, location, scratch_location(spark, "sales-detail"), start, end)
    return X.read_csv(spark, output, X.SALES_DETAIL_HEADER)
