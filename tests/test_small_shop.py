"""A hand-built small shop that pins edge cases: period ends, rounding, merged names, NULL costs.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopledger.functions.period import Period
from shopledger.operators import catalog as C
from shopledger.operators import inventory as I
from shopledger.operators import reports as R
from shopledger.schemas import CATALOG_EDITS, CATEGORIES, ORDER_LINES, ORDERS, PRODUCTS, STOCK_MOVES

PERIOD = Period.of("2024-03-01", "2024-03-02")


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    categories = spark.createDataFrame([
        (1, "Beverages", "Drinks", True), (2, "Food", "Staples", True),
        (3, "Snacks", "Small bites", True), (4, "Seasonal", None, False),
    ], CATEGORIES)
    products = spark.createDataFrame([
        (1, "Tea", "Black tea", D("100.00"), D("40.00"), 11, "1001", 1, True),
        (2, "Rice", "White rice", D("250.00"), D("200.00"), 10, "1002", 2, True),
        (3, "Chips", 'Salted, "thin" cut', D("80.50"), D("50.00"), 3, "1003", 3, True),
        (4, "tea", None, D("120.00"), D("60.00"), 4, None, None, True),
        (5, "Cake", "Fruit cake", D("1250.00"), None, 0, "1005", 4, False),
        (6, "Water", "Free cup", D("0.00"), D("5.00"), 1, "1006", 1, True),
        (7, "Nuts", "Never sold", D("300.00"), D("150.00"), 0, "1007", 3, True),
        (8, "Bread", "Negative stock", D("60.00"), D("30.00"), -1, "1008", 2, True),
    ], PRODUCTS)
    orders = spark.createDataFrame([
        (1, "ORD-20240301-000000", D("450.00"), D("36.00"), None, D("486.00"), "Cash", ts("2024-03-01T00:00:00"), None),
        (2, "ORD-20240301-123000", D("481.50"), D("38.52"), None, D("520.02"), "Card", ts("2024-03-01T12:30:00"), None),
        (3, "ORD-20240302-120500", D("1250.00"), D("100.00"), None, D("1350.00"), "Cash", ts("2024-03-02T12:05:00"), None),
        (4, "ORD-20240302-235959", D("100.00"), D("8.00"), None, D("108.00"), "Digital", ts("2024-03-02T23:59:59"), None),
        (5, "ORD-20240302-235959-00000005", D("500.00"), D("40.00"), None, D("540.00"), "Card",
         ts("2024-03-02T23:59:59.500"), None),
    ], ORDERS)
    lines = spark.createDataFrame([
        (1, 1, 1, 2, D("100.00"), D("200.00")), (2, 1, 2, 1, D("250.00"), D("250.00")),
        (3, 2, 3, 3, D("80.50"), D("241.50")), (4, 2, 4, 2, D("120.00"), D("240.00")),
        (5, 3, 5, 1, D("1250.00"), D("1250.00")), (6, 3, 6, 1, D("0.00"), D("0.00")),
        (7, 5, 2, 2, D("250.00"), D("500.00")),
    ], ORDER_LINES)
    return {"categories": categories, "products": products, "orders": orders, "lines": lines}


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def facts(shop, by_date=False):
    return R.product_facts(shop["orders"], shop["lines"], shop["products"], PERIOD, by_date)


def test_period_ends_inclusive_to_the_second(shop):
    got = sorted(r[0] for r in rows(R.orders_in_period(shop["orders"], PERIOD), "order_id"))
    assert got == [1, 2, 3, 4]


def test_sales_summary_rounds_half_up(shop):
    assert rows(R.sales_summary(shop["orders"], PERIOD), "total_revenue", "total_orders", "avg_order_value") == [
        (D("2464.02"), 4, D("616.01"))]


def test_empty_period_gives_zeros(shop):
    empty = Period.of("2030-01-01", "2030-01-02")
    assert rows(R.sales_summary(shop["orders"], empty), "total_revenue", "total_orders", "avg_order_value") == [
        (D("0.00"), 0, D("0.00"))]
    assert rows(R.profit_summary(R.product_facts(shop["orders"], shop["lines"], shop["products"], empty)),
                "revenue", "cost", "profit", "margin_pct") == [(D("0.00"), D("0.00"), D("0.00"), D("0.0000"))]
    assert R.top_product(R.product_facts(shop["orders"], shop["lines"], shop["products"], empty)).count() == 0


def test_daily_hourly_and_payments(shop):
    assert rows(R.daily_sales(shop["orders"], PERIOD), "sale_date", "daily_sales") == [
        (dt.date(2024, 3, 1), D("1006.02")), (dt.date(2024, 3, 2), D("1458.00"))]
    assert rows(R.hourly_sales(shop["orders"], PERIOD), "hour", "hourly_sales") == [
        (0, D("486.00")), (12, D("1870.02")), (23, D("108.00"))]
    got = sorted(rows(R.payment_breakdown(shop["orders"], PERIOD), "payment_method", "order_count", "amount"))
    assert got == [("Card", 1, D("520.02")), ("Cash", 2, D("1836.00")), ("Digital", 1, D("108.00"))]


def test_profit_on_both_bases(shop):
    cols = ("revenue", "cost", "profit", "margin_pct")
    assert rows(R.profit_summary(facts(shop)), *cols) == [(D("4712.04"), D("555.00"), D("2807.04"), D("59.5717"))]
    assert rows(R.profit_summary(facts(shop), "line"), *cols) == [(D("2181.50"), D("555.00"), D("376.50"), D("17.2588"))]
    assert rows(R.profit_trend(facts(shop, True)), "sale_date", "revenue", "cost", "profit") == [
        (dt.date(2024, 3, 1), D("2012.04"), D("550.00"), D("1462.04")),
        (dt.date(2024, 3, 2), D("2700.00"), D("5.00"), D("1345.00"))]


def test_rankings_merge_names_and_break_ties(shop):
    assert rows(R.top_products(facts(shop)), "name", "total_sold") == [
        ("Tea", 4), ("Chips", 3), ("Cake", 1), ("Rice", 1), ("Water", 1)]
    assert rows(R.best_margin_product(facts(shop)), "name", "total_profit", "margin_pct") == [
        ("Tea", D("240.00"), D("54.5455"))]
    assert rows(R.product_profitability(facts(shop)), "name", "revenue", "cost", "profit") == [
        ("Tea", D("440.00"), D("200.00"), D("240.00")), ("Chips", D("241.50"), D("150.00"), D("91.50")),
        ("Rice", D("250.00"), D("200.00"), D("50.00")), ("Water", D("0.00"), D("5.00"), D("-5.00")),
        ("Cake", D("1250.00"), None, None)]


def test_stock_reads(shop):
    assert rows(I.stock_statistics(shop["products"]), "total_products", "out_of_stock", "low_stock", "in_stock") == [
        (8, 3, 2, 3)]
    assert [r[0] for r in rows(I.restock_priority(shop["products"]), "product_id")] == [7, 8, 3, 6, 2, 1, 4]
    assert sorted(rows(I.restock_low_stock(shop["products"]), "product_id", "new_stock")) == [(3, 13), (6, 11)]
    counts = C.product_order_counts(shop["products"], shop["lines"]).filter("deletable")
    assert sorted(r[0] for r in rows(counts, "product_id")) == [7, 8]
    labels = dict(rows(I.stock_status(shop["products"]), "product_id", "stock_text"))
    assert labels == {1: "IN STOCK (11)", 2: "LOW (10)", 3: "VERY LOW (3)", 4: "LOW (4)", 5: "OUT OF STOCK",
                      6: "VERY LOW (1)", 7: "OUT OF STOCK", 8: "OUT OF STOCK"}


def test_stock_moves_refuse_instead_of_clamping(spark, shop):
    moves = [("remove", 5), ("add", 10), ("remove", 5), ("set", 2), ("remove", 3), ("add", -1), ("unknown", 9),
             ("remove", 2)]
    df = spark.createDataFrame([
        (i, ts(f"2024-03-03T10:00:{i:02d}"), ts(f"2024-03-03T10:00:{i:02d}"), 3, op, q)
        for i, (op, q) in enumerate(moves, start=1)
    ] + [(99, ts("2024-03-03T11:00:00"), ts("2024-03-03T11:00:00"), 424242, "add", 1)], STOCK_MOVES)
    outcomes = I.stock_move_outcomes(shop["products"], df)
    summary = I.apply_stock_adjustments(shop["products"], outcomes)
    assert rows(summary, "product_id", "stock_before", "stock_after", "applied", "refused") == [(3, 3, 0, 4, 3)]
    unknown = outcomes.filter("outcome = 'unknown product'")
    assert [r[0] for r in rows(unknown, "event_id")] == [99]


def test_form_number_text(spark):
    base = dict(event_id=0, ts=ts("2024-03-03T08:00:00"), action="insert", product_id=None, name="Tea",
                description=None, price="10", cost_price="5", stock_quantity="1", barcode=None, is_active=None,
                category_id=None)
    cases = [("price", "1,250.00", None), ("price", "0", None), ("price", "1e2", "bad price"),
             ("price", "-0.001", "bad price"), ("price", "-0.00000000001", "bad price"), ("cost_price", " -0.00000000001", "bad cost"),
             ("price", "-0.00", None), ("price", "abc", "bad price"), ("price", " ", "bad price"),
             ("stock_quantity", "1.5", "bad stock"), ("stock_quantity", " 12 ", None), ("stock_quantity", "+4", None),
             ("name", "　", "blank name"), ("cost_price", None, "bad cost")]
    data = []
    for i, (field, text, _) in enumerate(cases, start=1):
        row = dict(base, event_id=i)
        row[field] = text
        data.append(tuple(row[c] for c in CATALOG_EDITS.fieldNames()))
    got = dict(rows(C.validate_products(spark.createDataFrame(data, CATALOG_EDITS)), "event_id", "reason"))
    assert got == {i: reason for i, (_, _, reason) in enumerate(cases, start=1)}
    prices = dict(rows(C.validate_products(spark.createDataFrame(data[:1], CATALOG_EDITS)), "event_id", "price"))
    assert prices == {1: D("1250.00")}
