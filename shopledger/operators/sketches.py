"""Aggregates for very large histories, with stated error bounds.

* Best sellers: units per product are summed with map-side partial
  aggregation (the per-product table is no larger than the catalog however
  many lines there are), merged by name key, and keys holding at least the
  threshold share of all units are kept. This is exact, so it meets any
  heavy-hitter error bound.
* Order value quantiles: Spark's Greenwald-Khanna based ``percentile_approx``
  with a relative rank error of 1/accuracy, returning stored values.
* Distinct products per day: a HyperLogLog++ sketch per day (relative standard
  deviation 1%), recounted exactly for the days whose sketch estimate is small,
  so small counts are exact and large ones within a few percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.text import name_key

HEAVY_SHARE = 0.01
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000  # rank error at most 1/10000 of the orders
DISTINCT_RSD = 0.01
EXACT_BELOW = 1000  # days whose sketch estimate is below this are recounted exactly


def approx_top_products(order_lines: DataFrame, products: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Names whose units (positive quantities, copies once) reach ``share`` of all units."""
    lines = order_lines.select("order_item_id", "product_id", "quantity").dropDuplicates(["order_item_id"])
    per_product = lines.filter(F.col("quantity") > 0).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    named = per_product.join(products.select("product_id", "name"), "product_id")
    per_key = named.groupBy(name_key(F.col("name")).alias("_k")).agg(
        F.min("name").alias("name"), F.sum("units").alias("units")
    )
    per_key = per_key.cache()
    total = per_key.agg(F.sum("units")).first()[0] or 0
    return per_key.filter(F.col("units") >= F.lit(share * float(total))).select(
        "name", F.col("units").cast("bigint").alias("approx_units")
    )


def approx_order_value_quantiles(orders: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of total_amount over all orders, one row per quantile."""
    qs = list(quantiles)
    values = orders.agg(F.percentile_approx("total_amount", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("_v").alias("total_amount"))
    return values.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("total_amount").cast("decimal(10,2)")
    )


def approx_daily_distinct_products(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct products sold per calendar date (lines of orders with a date)."""
    days = orders.filter(F.col("created_date").isNotNull()).select(
        "order_id", F.to_date("created_date").alias("sale_date"))
    lines = order_lines.select("order_id", "product_id").join(days, "order_id").cache()
    sketched = lines.groupBy("sale_date").agg(
        F.approx_count_distinct("product_id", DISTINCT_RSD).alias("_approx"))
    small_days = sketched.filter(F.col("_approx") < EXACT_BELOW).select("sale_date")
    exact = (
        lines.join(F.broadcast(small_days), "sale_date", "left_semi")
        .select("sale_date", "product_id").distinct()
        .groupBy("sale_date").agg(F.count(F.lit(1)).alias("_exact"))
    )
    return sketched.join(exact, "sale_date", "left").select(
        "sale_date", F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias("approx_products")
    )
