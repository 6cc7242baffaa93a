"""Catalog jobs: listings, search, exports and the catalog maintenance job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import catalog as C
from shopledger.session import scratch_location
from shopledger.sources import exports as X
from shopledger.sources.publish import publish, read_published
from shopledger.sources.tables import TableStore


def run_active_categories(spark: SparkSession, location: str) -> DataFrame:
    return C.active_categories(TableStore(spark, location).table("pos_categories"))


def run_active_products(spark: SparkSession, location: str, category_id: int = 0) -> DataFrame:
    return C.active_products(TableStore(spark, location).table("pos_products"), category_id)


def run_search_products(spark: SparkSession, location: str, text: str = "Juice") -> DataFrame:
    return C.search_products(TableStore(spark, location).table("pos_products"), text)


def run_product_catalog(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return C.product_catalog(t.table("pos_products"), t.table("pos_categories"))


def run_search_catalog(spark: SparkSession, location: str, text: str = "bakery") -> DataFrame:
    return C.search_catalog(run_product_catalog(spark, location), text)


def run_lookup_products(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return C.lookup_products(t.table("pos_products"), t.table("catalog_edits"))


def run_product_order_counts(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return C.product_order_counts(t.table("pos_products"), t.table("order_lines"))


def run_duplicate_product_names(spark: SparkSession, location: str) -> DataFrame:
    return C.duplicate_product_names(TableStore(spark, location).table("pos_products"))


def run_validate_products(spark: SparkSession, location: str) -> DataFrame:
    validated = C.validate_products(TableStore(spark, location).table("catalog_edits"))
    return validated.select(*C.VALIDATION_COLUMNS)


def run_insert_products(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return C.insert_products(t.table("pos_products"), C.validate_products(t.table("catalog_edits")))


def run_update_products(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return C.update_products(t.table("pos_products"), C.validate_products(t.table("catalog_edits")))


def run_soft_delete_products(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return C.soft_delete_products(t.table("pos_products"), t.table("order_lines"), t.table("catalog_edits"))


def apply_product_edits_job(spark: SparkSession, location: str, output: str, version: str = "v1") -> dict[str, str]:
    """Merge the catalog form submissions and publish the next product table with the refusals."""
    t = TableStore(spark, location)
    result = C.apply_product_edits(t.table("pos_products"), t.table("order_lines"), t.table("catalog_edits"))
    return publish(spark, output, version, result)


def run_apply_product_edits(spark: SparkSession, location: str) -> DataFrame:
    output = scratch_location(spark, "product-edits")
    apply_product_edits_job(spark, location, output)
    return read_published(spark, output, "products")


def products_json_feed_job(spark: SparkSession, location: str, output: str) -> str:
    """Write the products feed as JSON lines to ``output``."""
    X.write_json_lines(X.products_json(TableStore(spark, location).table("pos_products")), output)
    return output


def run_products_json_feed(spark: SparkSession, location: str) -> DataFrame:
    output = products_json_feed_job(spark, location, scratch_location(spark, "products-feed"))
    return X.read_json_feed(spark, output)


def stock_report_export_job(spark: SparkSession, location: str, output: str) -> str:
    """Write the stock report CSV of the whole catalog to ``output``, ordered by name then id."""
    rows = X.stock_report_rows(run_product_catalog(spark, location))
    X.write_csv(rows, output, order_by=["Name", rows["ProductID"].cast("bigint")])
    return output


def run_stock_report_export(spark: SparkSession, location: str) -> DataFrame:
    output = stock_report_export_job(spark, location, scratch_location(spark, "stock-report"))
    return X.read_csv(spark, output, X.STOCK_REPORT_HEADER)
