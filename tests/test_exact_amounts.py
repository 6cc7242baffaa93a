"""Amounts and request bodies at the edges of what is accepted; all inputs are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.functions.numbers import parse_decimal
from shopledger.operators.forecast import restock_suggestions
from shopledger.operators.orders import parse_order_requests


@pytest.mark.parametrize("body, reason, subtotal", [
    ('{"Subtotal":2.0149999999999997,"OrderItems":[]}', None, "2.01"),
    ('{"Subtotal":2.015,"OrderItems":[]}', None, "2.02"),
    (' \n{"OrderItems":[]} \n', None, "0.00"),
    ('{"Subtotal":null,"OrderItems":[]}', None, "0.00"),
    ('{"OrderItems":[]} trailing', "malformed", None),
    ('{"OrderItems":[]}{}', "malformed", None),
    ('{"OrderItems":[]', "malformed", None),
    ("[1]", "malformed", None),
    ("", "malformed", None),
    ('{"Subtotal":123456789.00,"OrderItems":[]}', "bad amount", None),
    ('{"OrderItems":[{"ProductId":1,"Quantity":1,"UnitPrice":123456789}]}', "bad amount", None),
])
def test_request_bodies(spark, body, reason, subtotal):
    row = parse_order_requests(spark.createDataFrame([(1, None, body)], "event_id long, ts timestamp_ntz, body string")).first()
    assert (row.ok, row.reason, row.subtotal) == (reason is None, reason, subtotal and Decimal(subtotal))


def test_form_prices_are_rounded_once(spark):
    typed = spark.createDataFrame([("1.0049999999999",), ("1.005",), ("-1.005",), ("1,250.00",), ("123456789",)], "t string")
    found = [r[0] for r in typed.select(parse_decimal(F.col("t"))).collect()]
    assert found == [Decimal("1.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("1250.00"), None]


def test_restocking_orders_whole_units_for_every_active_product(spark):
    products = spark.createDataFrame([(1, "a", 0, True), (2, "b", -5, True), (3, "c", 0, False)],
                                     "product_id long, name string, stock_quantity int, is_active boolean")
    forecast = spark.createDataFrame([(1, 2.1)] * 5 + [(1, 1.75)] * 2, "product_id long, forecast_units double")
    assert {r.product_id: r.order_units for r in restock_suggestions(products, forecast).collect()} == {1: 14, 2: 5}
