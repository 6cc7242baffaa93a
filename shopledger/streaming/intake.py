"""Order intake as requests arrive.

Each micro-batch of requests (in (ts, event_id) order) is parsed and decided
exactly as the batch intake does, against the fixed product table. Repeated
deliveries are dropped by Spark's streaming de-duplication, whose state holds the
ids of all requests read, so a request is taken once however late it comes. Accepted requests
get order ids continuing from the last id of the previous committed batch, so
the ids equal those of the batch job over the whole feed. A batch's orders,
lines and refusals are written into a new attempt folder of its batch and then
committed with the last ids; a batch that runs again writes and commits a new
attempt, and readers use only the committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.operators import orders as O
from shopledger.operators.keys import append_sequence
from shopledger.schemas import ORDER_LINES, ORDERS
from shopledger.session import scratch_location
from shopledger.sources.tables import TableStore
from shopledger.streaming.common import (
    commit_batch, keyed_state, last_value, new_attempt, new_rows, read_batches, read_feed, run_available, stored_table, write_batch,
)

INTAKE_COLUMNS = [
    "event_id", "order_id", "order_number", "subtotal", "tax_amount", "discount_amount", "total_amount",
    "payment_method", "created_date", "user_id",
]


def start_order_intake(spark: SparkSession, source: str, products: DataFrame, orders: DataFrame,
                       order_lines: DataFrame, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None):
    """Start the intake stream from a request feed folder into ``output``."""
    base_order = orders.agg(F.max("order_id")).first()[0] or 0
    base_item = order_lines.agg(F.max("order_item_id")).first()[0] or 0
    feed = read_feed(spark, source, "order_requests", max_files_per_trigger).dropDuplicates(["event_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = new_rows(batch)
        if batch is None:
            return
        session = batch.sparkSession
        attempt = new_attempt()
        last_order = last_value(session, output, "last_order_id", batch_id, base_order)
        last_item = last_value(session, output, "last_order_item_id", batch_id, base_item)
        parsed = O.parse_order_requests(batch)
        decided = O.decide_order_requests(parsed, products).cache()
        accepted = decided.filter(F.col("accepted"))
        numbered = append_sequence(accepted, ["ts", "event_id"], "order_id", start=last_order + 1).cache()
        new_orders = numbered.select(
            "event_id", "order_id", O.order_number(F.col("ts"), F.col("order_id")).alias("order_number"),
            "subtotal", "tax_amount", "discount_amount", "total_amount", "payment_method",
            F.col("ts").alias("created_date"), "user_id",
        )
        items = numbered.select("order_id", F.posexplode("items").alias("pos", "it")).select(
            "order_id", "pos", "it.product_id", "it.quantity", "it.unit_price", "it.total_price")
        new_lines = append_sequence(items, ["order_id", "pos"], "order_item_id", start=last_item + 1).select(
            *ORDER_LINES.fieldNames()).cache()
        write_batch(new_orders, output, "orders", batch_id, attempt)
        write_batch(new_lines, output, "order_lines", batch_id, attempt)
        write_batch(decided.filter(~F.col("accepted")).select("event_id", "ts", "reason"), output, "refused",
                    batch_id, attempt)
        top_order = numbered.agg(F.max("order_id")).first()[0]
        top_item = new_lines.agg(F.max("order_item_id")).first()[0]
        commit_batch(session, output, batch_id, attempt, {
            "last_order_id": top_order if top_order is not None else last_order,
            "last_order_item_id": top_item if top_item is not None else last_item,
        })
        for frame in (new_lines, numbered, decided, batch):
            frame.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True)
    with keyed_state(spark):
        return writer.start()


def appended_orders(spark: SparkSession, output: str) -> DataFrame:
    """Orders appended by all committed batches."""
    schema = T.StructType([T.StructField("event_id", T.LongType())] + [f for f in ORDERS.fields])
    return read_batches(spark, output, "orders", schema).select(*INTAKE_COLUMNS)


def run_stream_order_intake(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    work = scratch_location(spark, "stream-intake")
    query = start_order_intake(spark, stored_table(location, "order_requests"), t.table("pos_products"), t.table("pos_orders"), t.table("order_lines"),
                               f"{work}/out", f"{work}/checkpoint")
    run_available(query)
    return appended_orders(spark, f"{work}/out")
