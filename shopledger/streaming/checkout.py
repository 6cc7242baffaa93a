"""Till checkout as payments arrive.

The carts are replayed once from the complete click table. Each micro-batch of
payments is decided with the batch checkout rule against the stock left by all
earlier accepted payments (each batch adds the products that it sold to a keyed table)
and with the carts accepted in earlier batches counted as already paid. New
orders get ids continuing from the previous committed batch. Every output is
written into a new attempt folder of its batch, and readers use only the
committed attempt, so a batch that runs again is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.stock import stock_or_zero
from shopledger.operators import carts as K
from shopledger.operators.keys import append_sequence
from shopledger.operators.orders import order_number
from shopledger.schemas import MONEY_SUM
from shopledger.session import scratch_location
from shopledger.sources.tables import TableStore
from shopledger.streaming.common import (
    commit_batch, last_value, new_attempt, read_batches, read_feed, read_latest, run_available, stored_table, write_batch, write_changes,
)

STOCK_STATE = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("stock", T.IntegerType())])
DECISIONS = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("cart_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("subtotal", MONEY_SUM), T.StructField("tax_amount", MONEY_SUM), T.StructField("total_amount", MONEY_SUM),
])
DECISION_COLUMNS = DECISIONS.fieldNames()


def start_till_checkout(spark: SparkSession, source: str, till_events: DataFrame, products: DataFrame,
                        orders: DataFrame, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Start the checkout stream from a payment feed folder into ``output``."""
    lines_path = f"{output.rstrip('/')}/_cart_lines/attempt={new_attempt()}"
    K.replay_carts(till_events, products).write.mode("errorifexists").parquet(lines_path)
    base_order = orders.agg(F.max("order_id")).first()[0] or 0
    stored = products.select("product_id", stock_or_zero(F.col("stock_quantity")).alias("stock"))
    feed = read_feed(spark, source, "till_payments", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        session = batch.sparkSession
        attempt = new_attempt()
        named = batch.select("cart_id").distinct()
        lines = session.read.parquet(lines_path).join(named, "cart_id", "left_semi")
        state = read_latest(session, output, "stock", "product_id", STOCK_STATE, batch_id - 1)
        stock = stored.join(state.withColumnRenamed("stock", "_left"), "product_id", "left").select(
            "product_id", F.coalesce(F.col("_left"), F.col("stock")).alias("stock"))
        accepted_before = read_batches(session, output, "decisions", DECISIONS, upto=batch_id - 1).filter(
            F.col("accepted")).select("cart_id").join(named, "cart_id", "left_semi")
        decided = K.checkout(lines, batch, stock, accepted_before).cache()
        last_order = last_value(session, output, "last_order_id", batch_id, base_order)
        accepted = decided.filter(F.col("accepted"))
        numbered = append_sequence(accepted, ["ts", "payment_id"], "order_id", start=last_order + 1).cache()
        new_orders = numbered.select(
            "payment_id", "cart_id", "order_id", order_number(F.col("ts"), F.col("order_id")).alias("order_number"),
            "subtotal", "tax_amount", "total_amount", "payment_method", F.col("ts").alias("created_date"))
        used = lines.join(accepted.select("cart_id"), "cart_id").groupBy("product_id").agg(
            F.sum("quantity").alias("_used"))
        touched = stock.join(used, "product_id").select(
            "product_id", (F.col("stock") - F.col("_used")).cast("int").alias("stock"))
        write_batch(decided.select(*DECISION_COLUMNS), output, "decisions", batch_id, attempt)
        write_batch(new_orders, output, "orders", batch_id, attempt)
        kept = write_changes(touched, output, "stock", "product_id", STOCK_STATE, batch_id, attempt)
        top = numbered.agg(F.max("order_id")).first()[0]
        commit_batch(session, output, batch_id, attempt, {"last_order_id": top if top is not None else last_order, **kept})
        for frame in (numbered, decided, batch):
            frame.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True)
    return writer.start()


def decisions(spark: SparkSession, output: str) -> DataFrame:
    """Every payment decided by the committed batches."""
    return read_batches(spark, output, "decisions", DECISIONS).select(*DECISION_COLUMNS)


def run_stream_till_checkout(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    work = scratch_location(spark, "stream-checkout")
    query = start_till_checkout(spark, stored_table(location, "till_payments"), t.table("till_events"), t.table("pos_products"), t.table("pos_orders"),
                                f"{work}/out", f"{work}/checkpoint")
    run_available(query)
    return decisions(spark, f"{work}/out")
