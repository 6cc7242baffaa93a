"""Stock moves are cut into segments only for products with very many of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopledger.operators import inventory as I
from tests.conftest import spark_rows


@pytest.fixture
def shop(spark):
    """Three products; the first has most of the moves, some of them twice, without a time or of an unknown product."""
    products = spark.createDataFrame([(1, 5), (2, None), (3, 7)], "product_id long, stock_quantity int")
    moves = spark.range(300).select(
        F.col("id").alias("event_id"),
        F.expr("if(id % 50 = 7, NULL, timestamp_ntz'2024-03-01 08:00:00' + make_interval(0, 0, 0, 0, 0, cast(id * 37 % 300 as int)))").alias("ts"),
        F.expr("CASE WHEN id % 10 = 1 THEN 2 WHEN id % 10 = 2 THEN 3 WHEN id % 70 = 3 THEN 99 ELSE 1 END").cast("bigint").alias("product_id"),
        F.expr("element_at(array('add', 'remove', 'set', 'remove', 'count'), cast(id % 5 + 1 as int))").alias("op"),
        F.expr("if(id % 40 = 9, NULL, cast(id * 13 % 23 - 1 as int))").alias("quantity"))
    return products, moves.union(moves.where("id % 9 = 0"))


def test_segments_leave_the_outcomes_as_they_are(shop, monkeypatch):
    whole = spark_rows(I.stock_move_outcomes(*shop))
    monkeypatch.setattr(I, "MOVES_PER_TASK", 40)
    assert I._busy_products(shop[1]) == [1]
    assert spark_rows(I.stock_move_outcomes(*shop)) == whole


def test_few_moves_are_folded_without_running_sums(shop):
    plan = I.stock_move_outcomes(*shop)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
