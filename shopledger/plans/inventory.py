"""Inventory jobs: stock screens, restocking and the stock maintenance job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import inventory as I
from shopledger.session import scratch_location
from shopledger.sources.publish import publish, read_published
from shopledger.sources.tables import TableStore


def run_stock_status(spark: SparkSession, location: str) -> DataFrame:
    return I.stock_status(TableStore(spark, location).table("pos_products"))


def run_filter_stock(spark: SparkSession, location: str, text: str = " ", band: str = "low") -> DataFrame:
    return I.filter_stock(TableStore(spark, location).table("pos_products"), text, band)


def run_stock_statistics(spark: SparkSession, location: str) -> DataFrame:
    return I.stock_statistics(TableStore(spark, location).table("pos_products"))


def run_low_stock_by_category(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return I.low_stock_by_category(t.table("pos_products"), t.table("pos_categories"))


def run_restock_priority(spark: SparkSession, location: str) -> DataFrame:
    return I.restock_priority(TableStore(spark, location).table("pos_products"))


def run_restock_low_stock(spark: SparkSession, location: str, amount: int = 10) -> DataFrame:
    return I.restock_low_stock(TableStore(spark, location).table("pos_products"), amount)


def run_deduct_stock(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return I.deduct_stock(t.table("pos_products"), t.table("order_lines"))


def run_preview_stock_adjustments(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return I.preview_stock_adjustments(t.table("pos_products"), t.table("stock_moves"))


def run_apply_stock_adjustments(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    products = t.table("pos_products")
    return I.apply_stock_adjustments(products, I.stock_move_outcomes(products, t.table("stock_moves")))


def stock_adjustment_outputs(products: DataFrame, stock_moves: DataFrame) -> dict[str, DataFrame]:
    """The next product table, refused moves with reason and moves for unknown products."""
    outcomes = I.stock_move_outcomes(products, stock_moves).cache()
    summary = I.apply_stock_adjustments(products, outcomes)
    move_cols = ["event_id", "ts", "product_id", "op", "quantity"]
    return {
        "products": I.next_product_table(products, summary),
        "refused_moves": outcomes.filter(F.col("outcome") == "refused").select(*move_cols, "reason"),
        "unknown_product_moves": outcomes.filter(F.col("outcome") == "unknown product").select(*move_cols),
    }


def stock_adjustment_batch_job(spark: SparkSession, location: str, output: str, version: str = "v1") -> dict[str, str]:
    """Apply a batch of stock moves and publish the next product table with the set-aside moves."""
    t = TableStore(spark, location)
    return publish(spark, output, version, stock_adjustment_outputs(t.table("pos_products"), t.table("stock_moves")))


def run_stock_adjustment_batch(spark: SparkSession, location: str) -> DataFrame:
    output = scratch_location(spark, "stock-batch")
    stock_adjustment_batch_job(spark, location, output)
    return read_published(spark, output, "products")
