"""Reports on what the shop keeps on its shelves: margins over time, stock that does not sell, products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.period import Period
from shopledger.operators.reports import distinct_lines, product_facts
from shopledger.operators.scans import append_index

MONEY = "decimal(20,2)"
RANK_BLOCK = 10_000  # products whose revenues one task adds up


def category_margin_trend(orders: DataFrame, order_lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Line revenue, cost and margin per category and month.

    Lines are added up per product and month first, so a product on many lines
    is one row when it meets the products and categories. Products without a
    known category count as category 0, 'Uncategorized'. Lines of products
    without a cost count in the revenue only.
    """
    dated = orders.where(F.col("created_date").isNotNull()).select("order_id", F.trunc("created_date", "month").alias("month"))
    sold = distinct_lines(order_lines).join(dated, "order_id").groupBy("product_id", "month").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"), F.sum("quantity").alias("units"))
    named = categories.select("category_id", F.col("name").alias("category_name"))
    placed = sold.join(products.select("product_id", "category_id", "cost_price"), "product_id").join(named, "category_id", "left")
    known = F.col("category_name").isNotNull()
    cost = (F.col("cost_price") * F.col("units")).cast(MONEY)
    totals = placed.groupBy(F.when(known, F.col("category_id")).otherwise(F.lit(0).cast("long")).alias("category_id"), "month").agg(
        F.coalesce(F.max("category_name"), F.lit("Uncategorized")).alias("category_name"),
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum(cost).cast(MONEY).alias("cost"),
        F.sum(F.when(cost.isNotNull(), F.col("revenue") - cost)).cast(MONEY).alias("profit"))
    margin = F.when(F.col("revenue") <= 0, F.lit(0)).otherwise(F.round(100 * F.col("profit") / F.col("revenue"), 4))
    return totals.select("category_id", F.col("month").cast("date").alias("month"), "category_name", "revenue", "cost",
                         margin.cast("decimal(20,4)").alias("margin_pct"))


def abc_classes(orders: DataFrame, order_lines: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """All products in classes by their share of the period's revenue: A up to 80 %, B up to 95 %, then C.

    A product is in class A if those ranked before it hold less than 80 % of all
    revenue, so the A products together hold at least that. Products without
    revenue are in class C. The revenue before a product is that of the blocks of
    ranks before its own, plus that of its block up to it. So no task has to see
    all products.
    """
    sold = product_facts(orders, order_lines, products, period).select("product_id", F.col("line_revenue").cast(MONEY).alias("revenue"))
    revenue = products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"))
    ranked = append_index(revenue.withColumn("owed", -F.col("revenue")), ["owed", "product_id"], "revenue_rank").withColumn(
        "block", F.floor(F.col("revenue_rank") / RANK_BLOCK)).checkpoint()
    earning = F.when(F.col("revenue") > 0, F.col("revenue"))
    total = ranked.agg(F.sum(earning)).first()[0] or 0
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ranked.groupBy("block").agg(F.sum(earning).alias("sum")).select("block", F.sum("sum").over(earlier).alias("blocks_before"))
    inside = Window.partitionBy("block").orderBy("revenue_rank").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("blocks_before", F.lit(0)) + F.coalesce(F.sum(earning).over(inside), F.lit(0))
    placed = ranked.join(blocks, "block").withColumn("before", before)

    def within(percent: int) -> Column:
        return (F.col("revenue") > 0) & (F.col("before") * 100 < F.lit(total) * percent)

    return placed.select("product_id", "revenue", "revenue_rank", F.when(within(80), "A").when(within(95), "B").otherwise("C").alias("class"))


def unsold_stock(products: DataFrame, orders: DataFrame, order_lines: DataFrame, today: str, days: int = 30) -> DataFrame:
    """Active products in stock without a sale since ``days`` before ``today``, and the money tied up in them."""
    start = dt.date.fromisoformat(today) - dt.timedelta(days=days)
    end = F.lit(f"{today} 23:59:59").cast("timestamp_ntz")
    dated = orders.where(F.col("created_date") <= end).select("order_id", F.to_date("created_date").alias("day"))
    last = order_lines.where("quantity > 0").select("order_id", "product_id").join(dated, "order_id").groupBy("product_id").agg(
        F.max("day").alias("last_sold"))
    kept = products.where("is_active AND stock_quantity > 0").join(last, "product_id", "left")
    return kept.where(F.col("last_sold").isNull() | (F.col("last_sold") < F.lit(start))).select(
        "product_id", "name", "stock_quantity", (F.col("stock_quantity") * F.col("cost_price")).cast(MONEY).alias("tied_up"), "last_sold")


def bought_together(order_lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per product, the ``k`` others that most orders contain together with it, and the lift.

    Each order gives every pair of its products once, with the smaller id first.
    The pairs are counted before they are turned both ways, and Spark keeps only
    the first ``k`` of a product in each task before it ranks them.
    """
    baskets = order_lines.where("quantity > 0").select("order_id", "product_id").distinct().join(
        products.select("product_id"), "product_id", "left_semi").repartition("order_id")
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    all_orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    pairs = baskets.alias("a").join(baskets.alias("b"), F.expr("a.order_id = b.order_id AND a.product_id < b.product_id")).groupBy(
        F.col("a.product_id").alias("a"), F.col("b.product_id").alias("b")).agg(F.count("*").alias("order_count"))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), "order_count"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"), "order_count"))))
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("order_count"), "other_product_id"))
    best = both.withColumn("rank", place).where(F.col("rank") <= k)
    other = orders.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders"))
    lift = (F.col("order_count") * F.lit(all_orders)).cast("double") / (F.col("orders") * F.col("other_orders"))
    return best.join(orders, "product_id").join(other, "other_product_id").select(
        "product_id", "rank", "other_product_id", "order_count", lift.alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_lines JOIN pos_products USING (product_id) WHERE quantity > 0
), orders AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS order_count
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, other_product_id) AS rank FROM pairs
)
SELECT r.product_id, rank, other_product_id, order_count,
       CAST(order_count * (SELECT count(DISTINCT order_id) FROM baskets) AS DOUBLE) / (a.n * b.n) AS lift
FROM ranked r JOIN orders a ON a.product_id = r.product_id JOIN orders b ON b.product_id = r.other_product_id
WHERE rank <= 5"""

CATEGORY_MARGIN_TREND_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (l.order_item_id) l.unit_price, l.quantity, o.created_date, p.cost_price, c.category_id, c.name
  FROM order_lines l JOIN pos_orders o USING (order_id) JOIN pos_products p ON p.product_id = l.product_id
  LEFT JOIN pos_categories c ON c.category_id = p.category_id
  WHERE o.created_date IS NOT NULL
), totals AS (
  SELECT coalesce(category_id, 0) AS category_id, CAST(date_trunc('month', created_date) AS DATE) AS month,
         coalesce(max(name), 'Uncategorized') AS category_name, CAST(sum(unit_price * quantity) AS DECIMAL(20,2)) AS revenue,
         CAST(sum(cost_price * quantity) AS DECIMAL(20,2)) AS cost, sum((unit_price - cost_price) * quantity) AS profit
  FROM lines GROUP BY 1, 2
)
SELECT category_id, month, category_name, revenue, cost,
       CAST(CASE WHEN revenue <= 0 THEN 0 ELSE round(100 * profit / revenue, 4) END AS DECIMAL(20,4)) AS margin_pct
FROM totals"""

UNSOLD_STOCK_SQL = """
WITH sales AS (
  SELECT l.product_id, o.created_date FROM order_lines l JOIN pos_orders o USING (order_id)
  WHERE l.quantity > 0 AND o.created_date <= TIMESTAMP '2024-12-31 23:59:59'
)
SELECT product_id, name, stock_quantity, CAST(stock_quantity * cost_price AS DECIMAL(20,2)) AS tied_up,
       (SELECT CAST(max(created_date) AS DATE) FROM sales s WHERE s.product_id = p.product_id) AS last_sold
FROM pos_products p
WHERE is_active AND stock_quantity > 0 AND product_id NOT IN (
  SELECT product_id FROM sales WHERE created_date >= TIMESTAMP '2024-12-01 00:00:00')"""

ABC_CLASSES_SQL = """
WITH sold AS (
  SELECT l.product_id, sum(l.unit_price * l.quantity) AS revenue
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN pos_orders o USING (order_id)
  WHERE o.created_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59' GROUP BY 1
), ranked AS (
  SELECT p.product_id, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue,
         row_number() OVER (ORDER BY coalesce(revenue, 0) DESC, p.product_id) AS revenue_rank
  FROM pos_products p LEFT JOIN sold USING (product_id)
), shares AS (
  SELECT *, coalesce(sum(revenue) OVER (ORDER BY revenue_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(revenue) FILTER (revenue > 0) OVER () AS total
  FROM ranked
)
SELECT product_id, revenue, revenue_rank, CASE WHEN revenue > 0 AND before * 100 < total * 80 THEN 'A'
       WHEN revenue > 0 AND before * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM shares"""
