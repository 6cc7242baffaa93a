"""Jobs over large tables name their number of tasks, so that no task holds more rows as the tables grow."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from shopledger.operators import spread
from shopledger.plans import assortment as PA
from shopledger.plans import quality as PQ
from shopledger.plans import reports as PR
from shopledger.plans import sales_table as PT
from shopledger.schemas import TABLES
from tests.conftest import spark_rows

LINES = 400

JOBS = [
    PR.run_sales_report_refresh,
    PT.run_load_product_day_sales,
    PQ.run_constraint_violations,
    PR.run_profit_trend,
    PR.run_product_profitability,
    PA.run_abc_classes,
    PR.run_top_products,
    PR.run_profit_trend_line_basis,
    PR.run_best_margin_product,
    PR.run_profit_summary_line_basis,
    PR.run_sales_by_category,
    PR.run_profit_summary,
    PR.run_report_screen_texts,
    PR.run_top_product,
]


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    """A shop with two lines an order, sold over 50 days; every tenth line comes twice."""
    folder = str(tmp_path_factory.mktemp("shop"))
    day = F.expr("timestamp_ntz'2023-12-01 10:00:00' + make_interval(0, 0, 0, cast(id % 50 as int))")
    rows = {
        "pos_orders": spark.range(LINES // 2).select(
            F.col("id").alias("order_id"), F.concat(F.lit("ORD-"), "id").alias("order_number"), F.lit(10).alias("total_amount"),
            F.lit("Cash").alias("payment_method"), day.alias("created_date")),
        "order_lines": spark.range(LINES).union(spark.range(0, LINES, 10)).select(
            F.col("id").alias("order_item_id"), F.expr("id div 2").alias("order_id"), (F.col("id") % 30).alias("product_id"),
            (F.col("id") % 4).alias("quantity"), F.lit(5).alias("unit_price")),
        "pos_products": spark.range(25).select(
            F.col("id").alias("product_id"), F.concat(F.lit("Tea "), "id").alias("name"), (F.col("id") % 5).alias("cost_price"),
            (F.col("id") % 3).alias("category_id")),
        "pos_categories": spark.range(2).select(F.col("id").alias("category_id"), F.lit("Drinks").alias("name")),
        "pos_users": spark.range(2).select(F.col("id").alias("user_id"), F.lit("Ann").alias("username")),
    }
    for table, df in rows.items():
        df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES[table]]).coalesce(
            1).write.parquet(f"{folder}/{table}.parquet")
    return folder


def most_tasks(spark, job, location: str) -> tuple[int, list]:
    """The tasks of the job's widest stage, and its rows without the places of written files."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, job.__name__)
    rows = spark_rows(job(spark, location).drop("path"))
    spark.catalog.clearCache()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s), rows


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_more_rows_get_more_tasks(spark, shop_dir, monkeypatch, job):
    usual, expected = most_tasks(spark, job, shop_dir)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 5)
    tasks, rows = most_tasks(spark, job, shop_dir)
    assert usual < LINES // 5 <= tasks
    assert rows == expected


def test_tasks_are_named_in_a_session_with_more_partitions(spark):
    """Spark would merge the session's own number of partitions again to fewer and larger tasks."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        dealt = spread.spread(spark.range(1000), 150, "id").groupBy("id").count()
        assert dealt.rdd.getNumPartitions() == 150
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
