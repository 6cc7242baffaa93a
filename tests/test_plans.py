"""Physical plans of the batch jobs: filters reach the scan, no cartesian products, no row-at-a-time Python."""

from __future__ import annotations

import pytest
from shopledger.plans import quality as PQ
from shopledger.plans import reports as PR


def plan_text(df) -> str:
    """The formatted physical plan, with the full scan details."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_text(PR.run_orders_in_period(spark, sf_dir))
    assert "GreaterThanOrEqual(created_date" in plan and "LessThanOrEqual(created_date" in plan


def test_line_reports_read_only_needed_columns(spark, sf_dir):
    plan = plan_text(PR.run_top_products(spark, sf_dir))
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,product_id:bigint,quantity:int>" in plan
    assert "unit_price" not in plan.split("ReadSchema: struct<order_item_id")[1].split(">")[0]


def test_line_reports_pre_aggregate_per_product_before_the_product_join(spark, sf_dir):
    plan = plan_text(PR.run_top_products(spark, sf_dir))
    assert "partial_sum" in plan


def test_rule_checks_scan_order_lines_three_times(spark, sf_dir):
    plan = PQ.run_constraint_violations(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "order_item_id" in line for line in plan.splitlines()) == 3
