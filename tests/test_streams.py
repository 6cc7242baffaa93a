"""Streams fed in several files and micro-batches, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shopledger.plans import orders as PO
from shopledger.schemas import STOCK_MOVES
from shopledger.session import scratch_location
from shopledger.sources.tables import TableStore
from shopledger.streaming import intake as SI
from shopledger.streaming import sales as SS
from shopledger.streaming import stock as ST
from shopledger.streaming.common import run_available
from tests.conftest import data_root, duck_rows, spark_rows


def _chunks(location: str, table: str, order: list[str], parts: int) -> list:
    t = pq.read_table(str(Path(location) / f"{table}.parquet")).sort_by([(c, "ascending") for c in order])
    size = -(-t.num_rows // parts)
    return [t.slice(i * size, size) for i in range(parts)]


def _feed_in_two_runs(location, table, order, start, parts=4):
    """Write the first half of the feed, run the stream, write the rest, restart the stream."""
    feed = tempfile.mkdtemp(prefix=f"feed-{table}-")
    chunks = _chunks(location, table, order, parts)
    half = parts // 2
    for i, c in enumerate(chunks[:half]):
        pq.write_table(c, os.path.join(feed, f"part-{i:04d}.parquet"))
    run_available(start(feed))
    for i, c in enumerate(chunks[half:], start=half):
        pq.write_table(c, os.path.join(feed, f"part-{i:04d}.parquet"))
    run_available(start(feed))


@pytest.fixture(scope="module")
def small_dir():
    return str(data_root() / "sf0.001")


@pytest.mark.parametrize("report,sql", [
    ("daily_sales", SS.STREAM_DAILY_SALES_SQL),
    ("hourly_sales", SS.STREAM_HOURLY_SALES_SQL),
    ("payment_breakdown", SS.STREAM_PAYMENT_BREAKDOWN_SQL),
])
def test_sales_stream_survives_restart(spark, small_dir, report, sql):
    work = scratch_location(spark, "test-sales")
    _feed_in_two_runs(small_dir, "pos_orders", ["order_id"], lambda feed: SS.start_sales_stream(
        spark, feed, f"{work}/out", f"{work}/ckpt", report, max_files_per_trigger=1))
    got = SS.current_table(spark, f"{work}/out", report)
    if report == "payment_breakdown":
        got = got.drop("method_key")
    assert spark_rows(got) == duck_rows(small_dir, sql)


def test_order_intake_stream_equals_batch(spark, small_dir):
    t = TableStore(spark, small_dir)
    work = scratch_location(spark, "test-intake")
    _feed_in_two_runs(small_dir, "order_requests", ["ts", "event_id"], lambda feed: SI.start_order_intake(
        spark, feed, t.table("pos_products"), t.table("pos_orders"), t.table("order_lines"),
        f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1))
    assert spark_rows(SI.appended_orders(spark, f"{work}/out")) == spark_rows(PO.run_api_order_intake(spark, small_dir))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stock_stream_equals_batch(spark, request, which):
    location = request.getfixturevalue(which)
    t = TableStore(spark, location)
    products = t.table("pos_products")
    work = scratch_location(spark, "test-stock")
    _feed_in_two_runs(location, "stock_moves", ["ingested_at", "event_id"], lambda feed: ST.start_stock_levels(
        spark, feed, products, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1))
    expected = ST.stock_levels(products, t.table("stock_moves"))
    assert spark_rows(ST.current_levels(spark, f"{work}/out", products)) == spark_rows(expected)


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    for table in ("pos_orders", "order_requests", "pos_products", "order_lines", "stock_moves"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for run in (SS.run_stream_daily_sales, SI.run_stream_order_intake, ST.run_stream_stock_levels):
        rows = spark_rows(run(spark, str(tmp_path)))
        assert rows and rows == spark_rows(run(spark, small_dir))


def test_a_late_request_is_accepted_once(spark, tmp_path):
    """Requests made up for the test; the second file holds one ten days older and a copy of the first."""
    body = '{"OrderItems":[{"ProductId":1,"Quantity":1}],"PaymentMethod":"Cash"}'
    ts = lambda day: dt.datetime(2024, 3, day, 12)
    schema = "event_id long, ts timestamp_ntz, body string"
    products = spark.createDataFrame([(1,)], "product_id long")
    none = spark.createDataFrame([], "order_id long, order_item_id long")
    for rows in ([(1, ts(11), body)], [(2, ts(1), body), (1, ts(11), body)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        SI.run_available(SI.start_order_intake(spark, str(tmp_path / "feed"), products, none, none, str(tmp_path / "out"), str(tmp_path / "progress")))
    found = SI.appended_orders(spark, str(tmp_path / "out")).collect()
    assert sorted((r.event_id, r.order_id) for r in found) == [(1, 1), (2, 2)]


def test_a_batch_writes_only_the_stock_that_it_changes(spark, tmp_path, monkeypatch):
    """Moves made up for the test, one file per batch. The third batch stops once it has written its compaction."""
    ts = lambda hour: dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)
    products = spark.createDataFrame([(p, 100) for p in range(200)], "product_id long, stock_quantity int")
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")

    def add(batch, moves):
        rows = [(1000 * batch + i, ts(3 * batch), ts(3 * batch), p, "remove", q) for i, (p, q) in enumerate(moves)]
        spark.createDataFrame(rows, STOCK_MOVES).coalesce(1).write.mode("append").parquet(feed)

    def run():
        run_available(ST.start_stock_levels(spark, feed, products, out, str(tmp_path / "progress"), compact_every=3))

    add(0, [(p, 1) for p in range(150)])
    run()
    add(1, [(p, 2) for p in range(10)])
    run()
    add(2, [(p, 4) for p in range(5, 10)])
    commit = ST.commit_batch
    monkeypatch.setattr(ST, "commit_batch", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run()
    assert (tmp_path / "out" / "stock_base").exists()
    monkeypatch.setattr(ST, "commit_batch", commit)
    run()
    add(3, [(199, 8)])
    run()
    attempts = spark.read.parquet(f"{out}/stock").groupBy("batch_id", "attempt").count().collect()
    assert sorted((a.batch_id, a["count"]) for a in attempts) == [(1, 150), (2, 10), (2, 10), (3, 5)]  # the stopped attempt's rows stay, unread
    found = {r.product_id: r.stock for r in ST.current_levels(spark, out, products).collect()}
    assert found == {p: 100 - 1 - 2 * (p < 10) - 4 * (5 <= p < 10) for p in range(150)} | {199: 92}
