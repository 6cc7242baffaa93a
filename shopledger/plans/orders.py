"""Order-service jobs: request parsing, intake decisions, the intake job and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import orders as O
from shopledger.session import scratch_location
from shopledger.sources.publish import publish, read_published
from shopledger.sources.tables import TableStore

INGEST_COLUMNS = ["event_id", "accepted", "reason", "line_count", "order_id"]
INTAKE_COLUMNS = [
    "event_id", "order_id", "order_number", "subtotal", "tax_amount", "discount_amount", "total_amount",
    "payment_method", "created_date", "user_id",
]


def run_parse_order_requests(spark: SparkSession, location: str) -> DataFrame:
    parsed = O.parse_order_requests(TableStore(spark, location).table("order_requests"))
    return parsed.select(*O.PARSED_COLUMNS)


def decided_requests(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    parsed = O.parse_order_requests(t.table("order_requests"))
    return O.ingest_orders(parsed, t.table("pos_products"), t.table("pos_orders"))


def run_ingest_orders(spark: SparkSession, location: str) -> DataFrame:
    return decided_requests(spark, location).select(*INGEST_COLUMNS)


def api_order_intake_job(spark: SparkSession, location: str, output: str, version: str = "v1") -> dict[str, str]:
    """Read the request feed, refuse bad requests, publish new orders, lines and refusals together."""
    t = TableStore(spark, location)
    decided = decided_requests(spark, location).cache()
    return publish(spark, output, version, O.intake_outputs(decided, t.table("order_lines")))


def run_api_order_intake(spark: SparkSession, location: str) -> DataFrame:
    output = scratch_location(spark, "order-intake")
    api_order_intake_job(spark, location, output)
    return read_published(spark, output, "orders").select(*INTAKE_COLUMNS)


def run_render_receipts(spark: SparkSession, location: str, title: str = "SHOP RECEIPT") -> DataFrame:
    t = TableStore(spark, location)
    return O.render_receipts(t.table("pos_orders"), t.table("order_lines"), t.table("pos_products"), title)
