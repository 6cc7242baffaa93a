"""Catalog and inventory jobs compared with independent DuckDB statements."""

from __future__ import annotations

import pytest

from shopledger.operators import catalog as C
from shopledger.operators import inventory as I
from shopledger.plans import catalog as PC
from shopledger.plans import inventory as PI
from tests.conftest import duck_rows, spark_rows

CASES = [
    (PC.run_active_categories, C.ACTIVE_CATEGORIES_SQL),
    (PC.run_active_products, C.ACTIVE_PRODUCTS_SQL),
    (PC.run_search_products, C.SEARCH_PRODUCTS_SQL),
    (PC.run_product_catalog, C.PRODUCT_CATALOG_SQL),
    (PC.run_search_catalog, C.SEARCH_CATALOG_SQL),
    (PC.run_lookup_products, C.LOOKUP_PRODUCTS_SQL),
    (PC.run_product_order_counts, C.PRODUCT_ORDER_COUNTS_SQL),
    (PC.run_duplicate_product_names, C.DUPLICATE_PRODUCT_NAMES_SQL),
    (PC.run_validate_products, C.VALIDATE_PRODUCTS_SQL),
    (PC.run_insert_products, C.INSERT_PRODUCTS_SQL),
    (PC.run_update_products, C.UPDATE_PRODUCTS_SQL),
    (PC.run_soft_delete_products, C.SOFT_DELETE_PRODUCTS_SQL),
    (PC.run_apply_product_edits, C.APPLY_PRODUCT_EDITS_SQL),
    (PC.run_stock_report_export, C.STOCK_REPORT_EXPORT_SQL),
    (PI.run_stock_status, I.STOCK_STATUS_SQL),
    (PI.run_filter_stock, I.FILTER_STOCK_SQL),
    (PI.run_stock_statistics, I.STOCK_STATISTICS_SQL),
    (PI.run_low_stock_by_category, I.LOW_STOCK_BY_CATEGORY_SQL),
    (PI.run_restock_priority, I.RESTOCK_PRIORITY_SQL),
    (PI.run_restock_low_stock, I.RESTOCK_LOW_STOCK_SQL),
    (PI.run_deduct_stock, I.DEDUCT_STOCK_SQL),
    (PI.run_preview_stock_adjustments, I.PREVIEW_STOCK_ADJUSTMENTS_SQL),
    (PI.run_apply_stock_adjustments, I.APPLY_STOCK_ADJUSTMENTS_SQL),
    (PI.run_stock_adjustment_batch, I.STOCK_ADJUSTMENT_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_duckdb_statement(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert spark_rows(job(spark, location)) == duck_rows(location, sql)
