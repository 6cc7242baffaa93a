"""Units, revenue and orders per product and day: the table that reports and forecasts read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.spread import spread, tasks_for
from shopledger.schemas import MONEY_SUM


def product_day_sales(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of the given orders per product and calendar day; orders without a date and unknown products fall out.

    Lines are added up per order first, where the join has put them together, so
    orders are counted without a distinct count.
    """
    tasks = tasks_for(order_lines)
    dated = orders.where(F.col("created_date").isNotNull()).select("order_id", F.to_date("created_date").alias("sale_date"))
    lines = spread(order_lines, tasks, "order_id").join(dated, "order_id").dropDuplicates(["order_id", "order_item_id"])
    per_order = lines.groupBy("order_id", "product_id", "sale_date").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"))
    known = spread(products.select("product_id"), tasks, "product_id")
    return add_up(per_order.withColumn("order_count", F.lit(1)), tasks).join(known, "product_id", "left_semi")


def add_up(parts: DataFrame, tasks: int) -> DataFrame:
    """One row per product and day from the sales of separate sets of orders, added up by ``tasks`` tasks if the parts are large."""
    return spread(parts, tasks, "product_id", "sale_date").groupBy("product_id", "sale_date").agg(
        F.sum("units").alias("units"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("order_count").alias("order_count"))


PRODUCT_DAY_SALES_SQL = """
SELECT l.product_id, CAST(o.created_date AS DATE) AS sale_date, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue, count(DISTINCT l.order_id) AS order_count
FROM (SELECT DISTINCT * FROM order_lines) l JOIN pos_orders o USING (order_id) JOIN pos_products p USING (product_id)
WHERE o.created_date IS NOT NULL GROUP BY 1, 2"""
