"""Published jobs, exports and approximate jobs, checked by round trips, invariants and bounds."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from shopledger.operators import forecast as FC
from shopledger.plans import catalog as PC
from shopledger.plans import inventory as PI
from shopledger.plans import reports as PR
from shopledger.plans import sketches as PS
from shopledger.session import scratch_location
from shopledger.sources import exports as X
from shopledger.sources.publish import read_published
from shopledger.sources.tables import TableStore
from tests import models
from tests.conftest import spark_rows


def test_products_json_feed_round_trip(spark, odd_dir):
    feed = {r["product_id"]: json.loads(r["json"]) for r in PC.run_products_json_feed(spark, odd_dir).collect()}
    active = [p for p in models.load(odd_dir, "pos_products") if p["is_active"] is True]
    assert set(feed) == {p["product_id"] for p in active}
    for p in active:
        doc = feed[p["product_id"]]
        assert set(doc) == {"ProductId", "Name", "Description", "Price", "CostPrice", "CategoryId",
                            "StockQuantity", "Barcode", "IsActive"}
        assert doc["Name"] == p["name"] and doc["Description"] == p["description"]
        assert Decimal(str(doc["Price"])) == p["price"]
        assert Decimal(str(doc["CostPrice"])) == (p["cost_price"] or 0)
        assert doc["StockQuantity"] == (p["stock_quantity"] or 0) and doc["CategoryId"] == (p["category_id"] or 0)
        assert doc["Barcode"] == p["barcode"] and doc["IsActive"] is True


def test_stock_report_csv_round_trip(spark, odd_dir):
    out = scratch_location(spark, "test-stock-report")
    PC.stock_report_export_job(spark, odd_dir, out)
    back = spark_rows(X.read_csv(spark, out, X.STOCK_REPORT_HEADER).fillna(""))
    expected = spark_rows(X.stock_report_rows(PC.run_product_catalog(spark, odd_dir)).fillna(""))
    assert back == expected
    first_part = sorted(Path(out).glob("part-*.csv"))[0]
    assert first_part.read_text(encoding="utf-8").splitlines()[0] == ",".join(X.STOCK_REPORT_HEADER)


def test_sales_detail_export_has_every_line(spark, sf_dir):
    back = PR.run_sales_detail_export(spark, sf_dir)
    assert back.count() == PR.run_sales_lines(spark, sf_dir).count()


def test_stock_batch_publishes_final_stock_and_reruns_the_same(spark, odd_dir):
    t = TableStore(spark, odd_dir)
    out = scratch_location(spark, "test-stock-batch")
    PI.stock_adjustment_batch_job(spark, odd_dir, out)
    first = spark_rows(read_published(spark, out, "products"))
    PI.stock_adjustment_batch_job(spark, odd_dir, out)
    assert spark_rows(read_published(spark, out, "products")) == first
    final = dict((r["product_id"], r["stock_after"]) for r in PI.run_apply_stock_adjustments(spark, odd_dir).collect())
    stored = {r["product_id"]: r["stock_quantity"] for r in t.table("pos_products").collect()}
    published = {r["product_id"]: r["stock_quantity"] for r in read_published(spark, out, "products").collect()}
    assert published == {pid: final.get(pid, s) for pid, s in stored.items()}
    refused = read_published(spark, out, "refused_moves")
    assert {r[0] for r in refused.select("reason").distinct().collect()} <= {"invalid quantity", "negative result"}


def test_product_edits_keep_unedited_rows(spark, odd_dir):
    t = TableStore(spark, odd_dir)
    nxt = PC.run_apply_product_edits(spark, odd_dir)
    edits = t.table("catalog_edits")
    touched = {r[0] for r in edits.select("product_id").where("product_id IS NOT NULL").distinct().collect()}
    before = {r["product_id"]: tuple(r) for r in t.table("pos_products").collect()}
    after = {r["product_id"]: tuple(r) for r in nxt.collect()}
    inserted = PC.run_insert_products(spark, odd_dir).count()
    assert len(after) == len(before) + inserted
    for pid, row in before.items():
        if pid not in touched:
            assert after[pid] == row


def test_forecast_beats_baselines_on_held_out_week(spark, sf_dir):
    # Forecast the last week of 2024 from the history before it and compare weekly totals
    # per product with the actual units: beat last week's units (MAE) and zero (RMSE).
    t = TableStore(spark, sf_dir)
    orders, lines = t.table("pos_orders"), t.table("order_lines")
    fc = FC.daily_demand_forecast(orders, lines, t.table("pos_products"), "2024-12-24")
    weekly = fc.groupBy("product_id").agg(F.sum("forecast_units").alias("f"))
    actual = FC.daily_units(orders, lines, dt.date(2024, 12, 25), dt.date(2024, 12, 31)).groupBy(
        "product_id").agg(F.sum("units").alias("a"))
    last = FC.daily_units(orders, lines, dt.date(2024, 12, 18), dt.date(2024, 12, 24)).groupBy(
        "product_id").agg(F.sum("units").alias("p"))
    j = weekly.join(actual, "product_id", "left").join(last, "product_id", "left").fillna(0)
    err = j.agg(
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae"), F.avg(F.abs(F.col("p") - F.col("a"))).alias("naive"),
        F.sqrt(F.avg((F.col("f") - F.col("a")) ** 2)).alias("rmse"), F.sqrt(F.avg(F.col("a") ** 2)).alias("zero"),
    ).first()
    assert err["mae"] < err["naive"]
    assert err["rmse"] < err["zero"]


def _exact_units_by_key(location):
    products = {p["product_id"]: p["name"] for p in models.load(location, "pos_products")}
    units, spelling = Counter(), {}
    for line in models.dedupe(models.load(location, "order_lines"), "order_item_id"):
        name = products.get(line["product_id"])
        if name is None or line["quantity"] <= 0:
            continue
        key = name.rstrip(" ").lower()
        units[key] += line["quantity"]
        spelling[key] = min(spelling.get(key, name), name)
    return units, spelling


def test_approx_top_products_bounds(spark, sf_dir):
    units, spelling = _exact_units_by_key(sf_dir)
    total = sum(units.values())
    got = {r["name"]: r["approx_units"] for r in PS.run_approx_top_products(spark, sf_dir).collect()}
    by_name = {spelling[k]: v for k, v in units.items()}
    for key, v in units.items():
        if v >= 0.01 * total:
            assert spelling[key] in got
    for name, approx in got.items():
        assert by_name[name] >= 0.009 * total
        assert abs(approx - by_name[name]) <= 0.001 * total


def test_quantiles_rank_bounds(spark, sf_dir):
    values = sorted(o["total_amount"] for o in models.load(sf_dir, "pos_orders"))
    n = len(values)
    for r in PS.run_approx_order_value_quantiles(spark, sf_dir).collect():
        q, v = r["quantile"], r["total_amount"]
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= q * n + 0.001 * n and at_or_below >= q * n - 0.001 * n


def test_daily_distinct_products_bounds(spark, sf_dir):
    days = {o["order_id"]: o["created_date"].date() for o in models.load(sf_dir, "pos_orders") if o["created_date"]}
    exact = defaultdict(set)
    for line in models.load(sf_dir, "order_lines"):
        if line["order_id"] in days:
            exact[days[line["order_id"]]].add(line["product_id"])
    got = {r["sale_date"]: r["approx_products"] for r in PS.run_approx_daily_distinct_products(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for day, products in exact.items():
        n = len(products)
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_report_refresh_publishes_ten_reports(spark, sf_dir):
    listing = {r["report"]: r["rows"] for r in PR.run_sales_report_refresh(spark, sf_dir).collect()}
    assert set(listing) == set(PR.REFRESH_REPORTS)
    assert listing["top_products"] == 10 and listing["sales_summary"] == 1
    assert listing["daily_sales"] == PR.run_daily_sales(spark, sf_dir).count()


def test_restock_suggestions_cover_the_forecast(spark, sf_dir):
    rows = PS.run_restock_suggestions(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r["order_units"] >= 0
        assert r["stock_quantity"] + r["order_units"] >= float(r["forecast_units"]) - 0.01
        assert r["order_units"] == 0 or r["stock_quantity"] + r["order_units"] - 1 < float(r["forecast_units"]) + 0.01
