"""Product histories and the effect of price changes."""

import datetime as dt

import pytest

from shopledger.operators import history as H
from shopledger.plans import history as P
from shopledger.session import scratch_location
from shopledger.sources.tables import TableStore
from tests.conftest import duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("run, sql", [
    (P.run_load_product_history, H.PRODUCT_HISTORY_SQL), (P.run_price_change_effect, H.PRICE_CHANGE_EFFECT_SQL)])
def test_equals_sql(spark, request, folder, run, sql):
    location = request.getfixturevalue(folder)
    assert spark_rows(run(spark, location)) == duck_rows(location, sql)


def test_lots_cut_within_a_moment_give_the_whole_history(spark, odd_dir):
    """Made-up edits of one product: within one moment it changes and changes back, in different lots."""
    t = TableStore(spark, odd_dir)
    products = t.table("pos_products").limit(1).selectExpr(
        "1L AS product_id", "'Tea' AS name", "'' AS description", "CAST(2 AS DECIMAL(10,2)) AS price", "CAST(1 AS DECIMAL(10,2)) AS cost_price",
        "5 AS stock_quantity", "'' AS barcode", "1L AS category_id", "true AS is_active")
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    edits = [(1, day[0], "update", "3"), (2, day[1], "update", "4"), (3, day[1], "update", "3"), (4, day[1], "update", "5"),
             (5, day[1], "update", "3"), (6, day[2], "delete", None), (7, day[2], "update", "3"), (8, day[3], "insert", "9"), (9, day[3], "delete", None)]
    table = spark.createDataFrame(
        [(e, ts, action, 1 if action != "insert" else None, "Tea", "", price, "1", "5", "", 1, True) for e, ts, action, price in edits],
        "event_id long, ts timestamp_ntz, action string, product_id long, name string, description string, price string, cost_price string, "
        "stock_quantity string, barcode string, category_id long, is_active boolean")
    unsold = t.table("order_lines").where("false")

    def loaded(cuts):
        output = scratch_location(spark, "test-history")
        for lot, (low, high) in enumerate(zip([0, *cuts], [*cuts, 9])):
            for _ in range(2):  # the second load changes nothing
                P.load_edits_job(spark, products, unsold, table.where(f"event_id > {low} AND event_id <= {high}"), output, str(lot))
        return sorted((r.product_id, r.version, r.valid_from, r.valid_to, int(r.price), r.is_active) for r in P.product_history(spark, output).collect())

    whole = [(1, 1, None, day[0], 2, True), (1, 2, day[0], day[3], 3, True), (1, 3, day[3], None, 3, False), (2, 1, day[3], None, 9, True)]
    assert loaded([]) == whole
    assert loaded([2, 3, 4, 6, 8]) == whole
