"""The closing job against its four steps run one by one, and the reports that show what tills and cashiers did."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from shopledger.plans import reports as PR
from shopledger.session import scratch_location

CUT = "2024-01-01"


def _stored(spark, tables):
    folder = scratch_location(spark, "test-close-tables")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _percent(x):
    return f"{x.quantize(Decimal('0.1'), rounding=ROUND_HALF_UP)}%"


def test_screen_texts_show_the_reports(spark, sf_dir):
    labels = defaultdict(list)
    for r in PR.run_report_screen_texts(spark, sf_dir).orderBy("panel", "position").collect():
        labels[r.panel].append(r.label)
    summary, profit = PR.run_sales_summary(spark, sf_dir).first(), PR.run_profit_summary(spark, sf_dir).first()
    top, margin = PR.run_top_product(spark, sf_dir).first(), PR.run_best_margin_product(spark, sf_dir).first()
    assert labels == {
        "total_revenue": [f"Rs. {summary.total_revenue:,.2f}"], "total_orders": [f"{summary.total_orders:,}"],
        "avg_order_value": [f"Rs. {summary.avg_order_value:,.2f}"], "gross_profit": [f"Rs. {profit.profit:,.2f}"],
        "profit_margin": [_percent(profit.margin_pct)], "cost_of_goods": [f"Rs. {profit.cost:,.2f}"],
        "top_product": [f"{top.name} ({top.total_sold:,} sold)"],
        "best_margin_product": [f"{margin.name} ({_percent(margin.margin_pct)} margin)"],
        "daily_sales": [f"{r.sale_date:%b %d}" for r in PR.run_daily_sales(spark, sf_dir).collect()],
        "profit_trend": [f"{r.sale_date:%b %d}" for r in PR.run_profit_trend(spark, sf_dir).collect()],
        "hourly_sales": [f"{r.hour:02d}:00" for r in PR.run_hourly_sales(spark, sf_dir).collect()],
        "top_products": [r.name for r in PR.run_top_products(spark, sf_dir).collect()],
        "product_profitability": [r.name for r in PR.run_product_profitability(spark, sf_dir).collect()],
    }


def test_screen_texts_without_sales(spark, sf_dir):
    labels = {r.panel: r.label for r in PR.run_report_screen_texts(spark, sf_dir, "1999-01-01", "1999-01-02").collect()}
    assert labels == {
        "total_revenue": "Rs. 0.00", "total_orders": "0", "avg_order_value": "Rs. 0.00", "gross_profit": "Rs. 0.00",
        "profit_margin": "0.0%", "cost_of_goods": "Rs. 0.00", "top_product": "No sales data", "best_margin_product": "No data"}
