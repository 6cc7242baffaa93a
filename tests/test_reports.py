"""Report jobs compared with independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from shopledger.operators import reports as R
from shopledger.plans import reports as P
from tests.conftest import duck_rows, spark_rows

CASES = [
    (P.run_orders_in_period, R.ORDERS_IN_PERIOD_SQL),
    (P.run_sales_lines, R.SALES_LINES_SQL),
    (P.run_sales_summary, R.SALES_SUMMARY_SQL),
    (P.run_daily_sales, R.DAILY_SALES_SQL),
    (P.run_hourly_sales, R.HOURLY_SALES_SQL),
    (P.run_payment_breakdown, R.PAYMENT_BREAKDOWN_SQL),
    (P.run_payment_mix_by_day, R.PAYMENT_MIX_BY_DAY_SQL),
    (P.run_sales_summary_by_preset, R.SALES_SUMMARY_BY_PRESET_SQL),
    (P.run_profit_summary, R.PROFIT_SUMMARY_SQL),
    (P.run_profit_summary_line_basis, R.PROFIT_SUMMARY_LINE_BASIS_SQL),
    (P.run_profit_trend, R.PROFIT_TREND_SQL),
    (P.run_profit_trend_line_basis, R.PROFIT_TREND_LINE_BASIS_SQL),
    (P.run_top_products, R.TOP_PRODUCTS_SQL),
    (P.run_top_product, R.TOP_PRODUCT_SQL),
    (P.run_best_margin_product, R.BEST_MARGIN_PRODUCT_SQL),
    (P.run_product_profitability, R.PRODUCT_PROFITABILITY_SQL),
    (P.run_sales_by_category, R.SALES_BY_CATEGORY_SQL),
    (P.run_order_amount_audit, R.ORDER_AMOUNT_AUDIT_SQL),
    (P.run_api_sales_by_user, R.API_SALES_BY_USER_SQL),
    (P.run_sales_detail_export, R.SALES_DETAIL_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_report_matches_duckdb_statement(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert spark_rows(job(spark, location)) == duck_rows(location, sql)
