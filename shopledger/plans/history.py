"""Loading the history of all products, lot by lot, and the jobs that look things up in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import history as H
from shopledger.session import scratch_location
from shopledger.sources.publish import committed, publish, published_parts, read_published
from shopledger.sources.tables import TableStore


def load_edits_job(spark: SparkSession, products: DataFrame, order_lines: DataFrame, edits: DataFrame, output: str, lot: str) -> None:
    """Add one lot of catalog edits to the history below ``output``.

    The first lot starts from ``products``; each further one goes on from the
    unsettled versions of the lot before and holds later edits. A lot that is
    already in the table is not loaded again.
    """
    lots = [name for name, _ in committed(spark, output)]
    if lot in lots:
        return
    unsettled = read_published(spark, output, "unsettled") if lots else H.first_versions(products)
    versions = H.next_versions(unsettled, order_lines, edits).checkpoint()
    parts = published_parts(spark, output)["settled"] if lots else []
    publish(spark, output, lot, {"settled": versions.where("settled"), "unsettled": versions.where("NOT settled")}, continues={"settled": parts})


def product_history(spark: SparkSession, output: str) -> DataFrame:
    """The loaded history: one row per product and version."""
    return read_published(spark, output, "settled").unionByName(read_published(spark, output, "unsettled")).select(*H.HISTORY_COLUMNS)


def run_load_product_history(spark: SparkSession, location: str, second_lot_from: str = "2024-07-01") -> DataFrame:
    """Load the edits before a day and those since then as two lots."""
    t = TableStore(spark, location)
    output = scratch_location(spark, "product-history")
    since = F.coalesce(F.col("ts") >= F.lit(second_lot_from).cast("timestamp_ntz"), F.lit(False))
    for lot, chosen in (("earlier", ~since), ("later", since)):
        load_edits_job(spark, t.table("pos_products"), t.table("order_lines"), t.table("catalog_edits").where(chosen), output, lot)
    return product_history(spark, output)


def run_price_change_effect(spark: SparkSession, location: str, covered_from: str = "2023-01-01", covered_until: str = "2025-01-01") -> DataFrame:
    t = TableStore(spark, location)
    return H.price_change_effect(
        run_load_product_history(spark, location), t.table("pos_orders"), t.table("order_lines"), covered_from, covered_until)
