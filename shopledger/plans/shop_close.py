"""The shop's closing job: a day's feeds are taken in on the tables that the close before it left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import carts as K
from shopledger.operators import catalog as C
from shopledger.operators import orders as O
from shopledger.plans.carts import checkout_outputs, product_stock
from shopledger.plans.inventory import stock_adjustment_outputs
from shopledger.schemas import ORDER_COLUMNS
from shopledger.session import scratch_location, shared_dir
from shopledger.sources.publish import publish, published_parts, read_published
from shopledger.sources.tables import PublishedTables, TableStore

FEEDS = ("catalog_edits", "stock_moves", "till_payments", "order_requests")

# Tables that a close only adds rows to. Once one is spread over this many folders, a close writes it whole again.
APPENDED, MAX_PARTS = ("pos_orders", "order_lines", "paid_carts"), 100


def _added(orders: DataFrame, source: str, key: str) -> DataFrame:
    total = F.col("total_amount").cast("decimal(20,2)").alias("total_amount")
    return orders.select(F.lit(source).alias("source"), F.col(key).alias("source_id"), "order_id", "order_number", total, "created_date")


def close_outputs(tables: TableStore | PublishedTables, feeds: dict[str, DataFrame], till_events: DataFrame, paid: DataFrame | None) -> dict[str, DataFrame]:
    """The products after a close, the rows it adds to orders, lines and paid carts, and what it refused.

    Form submissions come first, then stock moves, till payments and service
    requests, each on what the step before left. ``paid`` lists the carts that
    earlier closes accepted. Each step's result is checkpointed, so the next
    one doesn't repeat it.
    """
    shared_dir(tables.spark)
    orders, order_lines = tables.table("pos_orders"), tables.table("order_lines")
    edited = C.apply_product_edits(tables.table("pos_products"), order_lines, feeds["catalog_edits"])
    moved = stock_adjustment_outputs(edited["products"].checkpoint(), feeds["stock_moves"])
    products = moved["products"].checkpoint()

    carts = K.replay_carts(till_events, products).checkpoint()
    decided = K.checkout(carts, feeds["till_payments"], product_stock(products), paid).checkpoint()
    till = checkout_outputs(decided, carts, products, orders, order_lines)
    orders, order_lines = orders.unionByName(till["orders"]), order_lines.unionByName(till["order_lines"])

    requests = O.ingest_orders(O.parse_order_requests(feeds["order_requests"]), products, orders).checkpoint()
    service = O.intake_outputs(requests, order_lines)
    return {
        "pos_products": till["products"],
        "pos_orders": till["orders"].unionByName(service["orders"].select(ORDER_COLUMNS)),
        "order_lines": till["order_lines"].unionByName(service["order_lines"]),
        "paid_carts": decided.where("accepted").select("cart_id"),
        "added_orders": _added(till["new_orders"], "till", "payment_id").unionByName(_added(service["orders"], "service", "event_id")),
        "receipts": till["receipts"],
        "refused_edits": edited["refused"],
        "refused_moves": moved["refused_moves"],
        "unknown_product_moves": moved["unknown_product_moves"],
        "refused_payments": till["refused_payments"],
        "refused_requests": service["refused"],
    }


def close_job(spark: SparkSession, location: str, output: str, close: str, after: str | None = None,
              since: str | None = None, until: str | None = None) -> dict[str, str]:
    """Publish one close of the feeds' rows from ``since`` to just before ``until``, as a whole or not at all.

    It starts from the tables that the close named ``after`` published, or from
    those at ``location``. Running a close again starts from the same tables and
    publishes the same rows in place of its first result. The first close copies
    orders and lines; later ones write only what they add.
    """
    t = TableStore(spark, location)
    feeds = {name: t.table(name) for name in FEEDS}
    for name, rows in feeds.items():
        if since:
            rows = rows.where(F.col("ts") >= F.lit(since).cast("timestamp_ntz"))
        if until:
            rows = rows.where(F.col("ts") < F.lit(until).cast("timestamp_ntz"))
        feeds[name] = rows
    before = {} if after is None else published_parts(spark, output, after)
    start = PublishedTables(spark, before) if before else t
    paid = spark.read.parquet(*before["paid_carts"]) if before else None
    outputs = close_outputs(start, feeds, t.table("till_events"), paid)
    continues = {name: before[name] for name in APPENDED if 0 < len(before.get(name, [])) < MAX_PARTS}
    whole = {"pos_orders": start.table("pos_orders"), "order_lines": start.table("order_lines"), "paid_carts": paid}
    for name in APPENDED:
        if name not in continues and whole[name] is not None:
            outputs[name] = whole[name].unionByName(outputs[name])
    return publish(spark, output, close, outputs, continues=continues)


def run_shop_close(spark: SparkSession, location: str, second_from: str = "2024-01-01") -> DataFrame:
    """Close twice, the second time from what the first published; the orders that each close added."""
    output = scratch_location(spark, "shop-close")
    close_job(spark, location, output, "1", until=second_from)
    close_job(spark, location, output, "2", after="1", since=second_from)
    added = [read_published(spark, output, "added_orders", close).withColumn("close_no", F.lit(int(close))) for close in ("1", "2")]
    return added[0].unionByName(added[1]).select("source", "source_id", "close_no", "order_id", "order_number", "total_amount", "created_date")
