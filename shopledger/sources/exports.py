"""File exports: the products JSON feed and the CSV reports.

Exports are written in parallel by the executors, one file per partition, and
read back with the same options, so quotes, commas, tabs and newlines in
product texts round-trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.stock import stock_or_zero, stock_text

# Options of the CSV writer and reader: quote with '"', double inner quotes,
# keep outer spaces, always write a header; a missing value is an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Header of the stock report, in file order.
STOCK_REPORT_HEADER = [
    "ProductID", "Name", "Description", "Price", "CostPrice", "StockQuantity", "Status", "Barcode", "Category", "IsActive",
]

# Header of the sales detail export, in file order.
SALES_DETAIL_HEADER = [
    "OrderNumber", "Date", "TotalAmount(Rs)", "PaymentMethod", "Product", "Quantity", "UnitPrice(Rs)", "TotalPrice(Rs)",
]


def products_json(products: DataFrame) -> DataFrame:
    """Active products as JSON objects with the feed's nine fields.

    NULL cost, category and stock become 0; NULL description and barcode are
    written as JSON null, never omitted.
    """
    active = products.filter(F.col("is_active") == F.lit(True))
    doc = F.struct(
        F.col("product_id").alias("ProductId"),
        F.col("name").alias("Name"),
        F.col("description").alias("Description"),
        F.col("price").alias("Price"),
        F.coalesce(F.col("cost_price"), F.lit(0).cast("decimal(10,2)")).alias("CostPrice"),
        F.coalesce(F.col("category_id"), F.lit(0).cast("bigint")).alias("CategoryId"),
        F.coalesce(F.col("stock_quantity"), F.lit(0)).alias("StockQuantity"),
        F.col("barcode").alias("Barcode"),
        F.col("is_active").alias("IsActive"),
    )
    return active.select("product_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(feed: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON lines to a new folder ``path``."""
    feed.select(F.col("json").alias("value")).write.mode("errorifexists").text(path)


def read_json_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a written feed back as (product_id, json)."""
    lines = spark.read.text(path)
    pid = F.get_json_object(F.col("value"), "$.ProductId").cast("bigint")
    return lines.select(pid.alias("product_id"), F.col("value").alias("json"))


def stock_report_rows(catalog: DataFrame) -> DataFrame:
    """Stock report rows as text, from catalog rows (see ``product_catalog``)."""
    n = stock_or_zero(F.col("stock_quantity"))
    return catalog.select(
        F.col("product_id").cast("string").alias("ProductID"),
        F.col("name").alias("Name"),
        F.col("description").alias("Description"),
        F.col("price").cast("string").alias("Price"),
        F.when(F.col("cost_price").isNotNull(), F.col("cost_price").cast("string")).alias("CostPrice"),
        n.cast("string").alias("StockQuantity"),
        stock_text(n).alias("Status"),
        F.col("barcode").alias("Barcode"),
        F.col("category_name").alias("Category"),
        F.when(F.col("is_active"), F.lit("True")).otherwise(F.lit("False")).alias("IsActive"),
    )


def write_csv(rows: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write rows as one new CSV folder with a header, in the given order across part files."""
    if order_by:
        rows = rows.orderBy(*order_by)
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read a CSV export back with every column as text; an empty field reads as ''."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return rows.na.fill("")


def sales_detail_rows(lines: DataFrame) -> DataFrame:
    """Sales detail export rows from sales lines, newest order first."""
    return lines.orderBy(F.desc("created_date"), "order_id", "order_item_id").select(
        F.col("order_number").alias("OrderNumber"),
        F.date_format("created_date", "yyyy-MM-dd'T'HH:mm:ss").alias("Date"),
        F.col("total_amount").cast("string").alias("TotalAmount(Rs)"),
        F.col("payment_method").alias("PaymentMethod"),
        F.col("name").alias("Product"),
        F.col("quantity").cast("string").alias("Quantity"),
        F.col("unit_price").cast("string").alias("UnitPrice(Rs)"),
        F.col("total_price").cast("string").alias("TotalPrice(Rs)"),
    )
