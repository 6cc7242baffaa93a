"""Margins per category, unsold stock, baskets and the sales table against their SQL statements."""

import pytest

from shopledger.operators import assortment as A
from shopledger.operators import sales_table as T
from shopledger.plans import assortment as P
from shopledger.plans import sales_table as PT
from shopledger.session import scratch_location
from shopledger.sources.tables import TableStore
from tests.conftest import duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("run, sql", [
    (P.run_category_margin_trend, A.CATEGORY_MARGIN_TREND_SQL), (P.run_unsold_stock, A.UNSOLD_STOCK_SQL),
    (P.run_bought_together, A.BOUGHT_TOGETHER_SQL), (P.run_abc_classes, A.ABC_CLASSES_SQL), (PT.run_load_product_day_sales, T.PRODUCT_DAY_SALES_SQL)])
def test_equals_sql(spark, request, folder, run, sql):
    location = request.getfixturevalue(folder)
    rows = spark_rows(run(spark, location))
    assert rows and rows == duck_rows(location, sql)


def test_a_late_lot_and_a_repeated_load_count_once(spark, odd_dir):
    t = TableStore(spark, odd_dir)
    output = scratch_location(spark, "test-sales-table")
    for lot in (0, 1, 2, 1):  # every third order: each day's orders are spread over all lots
        PT.load_lot_job(spark, t.table("pos_orders").where(f"order_id % 3 = {lot}"), t.table("order_lines"), t.table("pos_products"), output, str(lot))
    assert spark_rows(PT.sales_table(spark, output)) == duck_rows(odd_dir, T.PRODUCT_DAY_SALES_SQL)


def test_classes_do_not_depend_on_the_blocks_of_ranks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(A, "RANK_BLOCK", 3)
    assert spark_rows(P.run_abc_classes(spark, odd_dir)) == duck_rows(odd_dir, A.ABC_CLASSES_SQL)
