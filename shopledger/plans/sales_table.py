"""Loading the table of sales per product and day, lot by lot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.sales_table import add_up, product_day_sales
from shopledger.operators.spread import tasks_for
from shopledger.session import scratch_location
from shopledger.sources.publish import attempt_location, committed, publish
from shopledger.sources.tables import TableStore


def load_lot_job(spark: SparkSession, orders: DataFrame, order_lines: DataFrame, products: DataFrame, output: str, lot: str) -> None:
    """Add the sales of one lot of orders to the table below ``output``.

    An order belongs to one lot. Lots may come in any order and may hold late
    orders of days that other lots have too. Loading a lot again replaces what
    that lot added before.
    """
    publish(spark, output, lot, {"product_day_sales": product_day_sales(orders, order_lines, products)})


def sales_table(spark: SparkSession, output: str) -> DataFrame:
    """The loaded table: the latest load of every lot, added up per product and day."""
    latest = dict(committed(spark, output))
    parts = spark.read.parquet(
        *[f"{attempt_location(output, lot, attempt)}/product_day_sales.parquet" for lot, attempt in latest.items()])
    return add_up(parts, tasks_for(parts))


def run_load_product_day_sales(spark: SparkSession, location: str, second_lot_from: str = "2024-01-01") -> DataFrame:
    """Load the orders before a day and those since then as two lots."""
    t = TableStore(spark, location)
    output = scratch_location(spark, "sales-table")
    since = F.col("created_date") >= F.lit(second_lot_from).cast("timestamp_ntz")
    for lot, chosen in (("earlier", ~since), ("later", since)):
        load_lot_job(spark, t.table("pos_orders").where(chosen), t.table("order_lines"), t.table("pos_products"), output, lot)
    return sales_table(spark, output)
