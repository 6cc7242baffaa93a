"""Live stock per product from stock moves as they arrive.

A move is late when its time is more than an hour before the largest time
among moves received earlier; late moves are set aside and counted. The rest
are applied per product in (ts, event_id) order. Because an on-time move may
still arrive up to an hour "in the past", moves are held as pending until the
largest time seen passes them by the allowed lateness; only then is their
order final and they are folded into the stock. Stock never expires from state.

State lives in tables below the output folder, one committed attempt per
micro-batch (see :mod:`shopledger.streaming.common`). A batch adds its moves to
``moves`` and the products whose stock it has folded to ``stock``; what earlier
batches wrote stays as it is. The largest times seen are in the progress record
and tell which batches still hold moves that are not final. The current result
folds those over the stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.stock import status_label, stock_or_zero
from shopledger.operators import inventory as I
from shopledger.operators.scans import prefix_max_before
from shopledger.schemas import STOCK_MOVES
from shopledger.session import scratch_location
from shopledger.sources.tables import TableStore
from shopledger.streaming.common import (
    batches_with, commit_batch, keyed_state, last_value, new_attempt, new_rows, read_batches, read_feed, read_latest, run_available,
    stored_table, write_batch, write_changes,
)

LATENESS = dt.timedelta(hours=1)

STOCK_STATE = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("stock", T.IntegerType())])
LEVEL_COLUMNS = ["product_id", "stock", "status", "late_dropped"]


def _micros(ts):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _time(micros: int):
    return F.timestamp_add("MICROSECOND", F.lit(micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def mark_late(moves: DataFrame, earlier_max_micros: int | None = None, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Add ``late``: ts is more than ``lateness`` before the largest ts among moves received earlier."""
    with_prior = prefix_max_before(moves, "ingested_at", "ts", "_prior_ts")
    prior = _micros(F.col("_prior_ts"))
    if earlier_max_micros is not None:
        prior = F.greatest(prior, F.lit(earlier_max_micros))
    allowed = int(lateness.total_seconds() * 1_000_000)
    late = F.coalesce(_micros(F.col("ts")) < prior - F.lit(allowed), F.lit(False))
    return with_prior.withColumn("late", late).drop("_prior_ts")


def stock_levels(products: DataFrame, stock_moves: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Batch form of the live stock: the table a stream reaches once it has read every move."""
    moves = mark_late(stock_moves.dropDuplicates(["event_id"]), None, lateness).cache()
    on_time = moves.filter(~F.col("late")).drop("late")
    summary = I.apply_stock_adjustments(products, I.stock_move_outcomes(products, on_time))
    late = moves.filter(F.col("late")).groupBy("product_id").agg(F.count(F.lit(1)).alias("late_dropped"))
    return summary.join(late, "product_id", "left").select(
        "product_id", F.col("stock_after").alias("stock"), status_label(F.col("stock_after")).alias("status"),
        F.coalesce(F.col("late_dropped"), F.lit(0)).cast("bigint").alias("late_dropped"),
    )


def _pending(spark: SparkSession, root: str, cutoff: int | None, upto: int | None = None) -> DataFrame:
    """On-time moves of committed batches that are not folded yet: those whose time is ``cutoff`` or later."""
    moves = read_batches(spark, root, "moves", STOCK_MOVES, upto)
    if cutoff is None:
        return moves.drop("batch_id")
    # Only recent batches hold such moves; the others are not read.
    recent = batches_with(spark, root, "last_move_micros", cutoff)
    return moves.where(F.col("batch_id").isin(recent) & (F.col("ts") >= _time(cutoff))).drop("batch_id")


def _fold(products: DataFrame, state: DataFrame, moves: DataFrame) -> DataFrame:
    """Stock after folding ``moves`` over the state (or the stored stock), per touched product.

    The starting stock is needed at several steps, so it is stored once.
    """
    touched = moves.select("product_id").distinct()
    start = (
        products.select("product_id", "stock_quantity").join(touched, "product_id", "left_semi")
        .join(state, "product_id", "left")
        .select("product_id", F.coalesce(F.col("stock"), stock_or_zero(F.col("stock_quantity"))).alias("stock_quantity"))
        .checkpoint()
    )
    summary = I.apply_stock_adjustments(start, I.stock_move_outcomes(start, moves))
    return summary.select("product_id", F.col("stock_after").alias("stock"))


def start_stock_levels(spark: SparkSession, source: str, products: DataFrame, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, lateness: dt.timedelta = LATENESS, compact_every: int = 50):
    """Start the live stock stream from a stock-move feed folder into ``output``."""
    feed = read_feed(spark, source, "stock_moves", max_files_per_trigger).dropDuplicates(["event_id"])
    move_cols = STOCK_MOVES.fieldNames()
    allowed = int(lateness.total_seconds() * 1_000_000)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = new_rows(batch)
        if batch is None:
            return
        session = batch.sparkSession
        attempt = new_attempt()
        earlier_max = last_value(session, output, "max_ts_micros", batch_id, None)
        earlier_cutoff = None if earlier_max is None else earlier_max - allowed
        marked = mark_late(batch.select(*move_cols), earlier_max, lateness).join(
            products.select("product_id", F.lit(True).alias("known")), "product_id", "left").persist()
        on_time = marked.where("known AND NOT late").select(*move_cols)
        write_batch(marked.where("late").select(*move_cols), output, "late", batch_id, attempt)
        write_batch(marked.where("known IS NULL AND NOT late").select(*move_cols), output, "unknown_product", batch_id, attempt)
        write_batch(on_time, output, "moves", batch_id, attempt)
        latest, last_move = marked.agg(F.max(_micros(F.col("ts"))), F.max(F.when(F.expr("known AND NOT late"), _micros(F.col("ts"))))).first()
        new_max = max(latest, earlier_max or latest)
        ready = _pending(session, output, earlier_cutoff, batch_id - 1).unionByName(on_time).where(F.col("ts") < _time(new_max - allowed))
        folded = _fold(products, read_latest(session, output, "stock", "product_id", STOCK_STATE, batch_id - 1), ready).persist()
        kept = write_changes(folded, output, "stock", "product_id", STOCK_STATE, batch_id, attempt, compact_every)
        commit_batch(session, output, batch_id, attempt, {"max_ts_micros": new_max, "last_move_micros": last_move, **kept})
        for frame in (folded, marked, batch):
            frame.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True)
    with keyed_state(spark):
        return writer.start()


def current_levels(spark: SparkSession, output: str, products: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Stock per product with an on-time move: the folded state with pending moves applied."""
    last = last_value(spark, output, "max_ts_micros", 1 << 62, None)
    state = read_latest(spark, output, "stock", "product_id", STOCK_STATE)
    pending = _pending(spark, output, None if last is None else last - int(lateness.total_seconds() * 1_000_000))
    tentative = _fold(products, state, pending)
    levels = state.join(tentative.select("product_id"), "product_id", "left_anti").unionByName(tentative)
    late = (
        read_batches(spark, output, "late", STOCK_MOVES).join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("late_dropped"))
    )
    return levels.join(late, "product_id", "left").select(
        "product_id", "stock", status_label(F.col("stock")).alias("status"),
        F.coalesce(F.col("late_dropped"), F.lit(0)).cast("bigint").alias("late_dropped"),
    )


def run_stream_stock_levels(spark: SparkSession, location: str) -> DataFrame:
    products = TableStore(spark, location).table("pos_products")
    work = scratch_location(spark, "stream-stock")
    query = start_stock_levels(spark, stored_table(location, "stock_moves"), products, f"{work}/out", f"{work}/checkpoint")
    run_available(query)
    return current_levels(spark, f"{work}/out", products)
