"""Sales aggregates kept current as orders arrive.

Daily sales, hourly sales and the payment breakdown are stateful streaming
aggregations without a watermark: a late order still updates its own day, and
the state is bounded by the number of keys (dates, 24 hours, payment methods),
not by the number of orders. In update mode each micro-batch emits the keys it
changed; the sink writes them into a new attempt folder of the batch, and the
current table is the latest row per key among committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.money import money_sum
from shopledger.functions.text import name_key
from shopledger.schemas import MONEY_SUM
from shopledger.session import scratch_location
from shopledger.streaming.common import commit_batch, new_attempt, read_batches, read_feed, run_available, stored_table, write_batch


def daily_sales_updates(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(F.col("created_date").isNotNull())
        .groupBy(F.to_date("created_date").alias("sale_date"))
        .agg(money_sum(F.col("total_amount")).alias("daily_sales"), F.count(F.lit(1)).alias("order_count"))
    )


def hourly_sales_updates(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(F.col("created_date").isNotNull())
        .groupBy(F.hour("created_date").alias("hour"))
        .agg(money_sum(F.col("total_amount")).alias("hourly_sales"), F.count(F.lit(1)).alias("order_count"))
    )


def payment_breakdown_updates(orders: DataFrame) -> DataFrame:
    return orders.groupBy(name_key(F.col("payment_method")).alias("method_key")).agg(
        F.min("payment_method").alias("payment_method"),
        F.count(F.lit(1)).alias("order_count"),
        money_sum(F.col("total_amount")).alias("amount"),
    )


AGGREGATES = {
    "daily_sales": (daily_sales_updates, ["sale_date"], T.StructType([
        T.StructField("sale_date", T.DateType()), T.StructField("daily_sales", MONEY_SUM),
        T.StructField("order_count", T.LongType())])),
    "hourly_sales": (hourly_sales_updates, ["hour"], T.StructType([
        T.StructField("hour", T.IntegerType()), T.StructField("hourly_sales", MONEY_SUM),
        T.StructField("order_count", T.LongType())])),
    "payment_breakdown": (payment_breakdown_updates, ["method_key"], T.StructType([
        T.StructField("method_key", T.StringType()), T.StructField("payment_method", T.StringType()),
        T.StructField("order_count", T.LongType()), T.StructField("amount", MONEY_SUM)])),
}


def start_sales_stream(spark: SparkSession, source: str, output: str, checkpoint: str, report: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming aggregate ``report`` from an orders feed folder into ``output``."""
    build, _, _ = AGGREGATES[report]
    updates = build(read_feed(spark, source, "pos_orders", max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        write_batch(batch, output, report, batch_id, attempt)
        commit_batch(batch.sparkSession, output, batch_id, attempt, {})

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(f"{report}-{abs(hash(output)) % 10**8}").start()


def current_table(spark: SparkSession, output: str, report: str) -> DataFrame:
    """The latest value per key among committed micro-batches."""
    _, keys, schema = AGGREGATES[report]
    rows = read_batches(spark, output, report, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run(spark: SparkSession, location: str, report: str) -> DataFrame:
    work = scratch_location(spark, f"stream-{report}")
    query = start_sales_stream(spark, stored_table(location, "pos_orders"), f"{work}/out", f"{work}/checkpoint", report)
    run_available(query)
    return current_table(spark, f"{work}/out", report)


def run_stream_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, "daily_sales")


def run_stream_hourly_sales(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, "hourly_sales")


def run_stream_payment_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, "payment_breakdown").drop("method_key")


# DuckDB statements: the stream's final tables equal these aggregates over the whole orders table.

STREAM_DAILY_SALES_SQL = """
SELECT CAST(created_date AS DATE) AS sale_date, CAST(sum(total_amount) AS DECIMAL(20,2)) AS daily_sales,
       count(*) AS order_count
FROM pos_orders WHERE created_date IS NOT NULL GROUP BY 1"""

STREAM_HOURLY_SALES_SQL = """
SELECT CAST(hour(created_date) AS INTEGER) AS hour, CAST(sum(total_amount) AS DECIMAL(20,2)) AS hourly_sales,
       count(*) AS order_count
FROM pos_orders WHERE created_date IS NOT NULL GROUP BY 1"""

STREAM_PAYMENT_BREAKDOWN_SQL = """
SELECT min(payment_method) AS payment_method, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount
FROM pos_orders GROUP BY lower(rtrim(payment_method))"""
