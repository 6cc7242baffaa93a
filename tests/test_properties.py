"""Property tests: the ordered jobs equal a serial model on random small inputs, and reports add up.

All rows here are generated for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shopledger.operators import inventory as I
from shopledger.plans import inventory as PI
from shopledger.plans import reports as PR
from shopledger.schemas import PRODUCTS, STOCK_MOVES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2024, 5, 1, 9, 0, 0)

stock_values = st.one_of(st.none(), st.integers(-2, 6))
move = st.tuples(st.integers(1, 3), st.sampled_from(["add", "set", "remove", "audit", None]),
                 st.one_of(st.none(), st.integers(-2, 7)), st.integers(0, 5))


def _products(spark, stocks):
    rows = [(pid, f"P{pid}", None, Decimal("2.50"), Decimal("1.00"), s, None, None, True)
            for pid, s in enumerate(stocks, start=1)]
    return spark.createDataFrame(rows, PRODUCTS)


def _serial_stock(stocks, moves):
    state = {pid: (s or 0) for pid, s in enumerate(stocks, start=1)}
    result = {}
    for eid, (pid, op, q, _) in sorted(enumerate(moves), key=lambda x: (x[1][3], x[0])):
        if pid not in state:
            continue
        s = state[pid]
        applied, refused = result.get(pid, (None, 0, 0))[1:]
        if op in ("add", "set", "remove"):
            r = None if q is None or q < 0 else (s + q if op == "add" else q if op == "set" else s - q)
            if r is None or r < 0:
                refused += 1
            else:
                s, applied = r, applied + 1
        state[pid] = s
        result[pid] = (s, applied, refused)
    return {pid: ((stocks[pid - 1] or 0), s, a, r) for pid, (s, a, r) in result.items()}


@SETTINGS
@given(stocks=st.lists(stock_values, min_size=3, max_size=3), moves=st.lists(move, min_size=1, max_size=25))
def test_stock_fold_equals_serial_model(spark, stocks, moves):
    products = _products(spark, stocks)
    rows = [(eid, T0 + dt.timedelta(minutes=m), T0, pid, op, q) for eid, (pid, op, q, m) in enumerate(moves)]
    df = spark.createDataFrame(rows, STOCK_MOVES)
    got = {r["product_id"]: (r["stock_before"], r["stock_after"], r["applied"], r["refused"])
           for r in I.apply_stock_adjustments(products, I.stock_move_outcomes(products, df)).collect()}
    assert got == _serial_stock(stocks, moves)


click = st.tuples(st.integers(1, 2), st.integers(1, 4),
                  st.sampled_from(["add", "add", "increase", "decrease", "remove", "clear", "noop"]), st.integers(0, 4))


def _serial_replay(stocks, clicks):
    carts: dict = {}
    for eid, (cart, pid, op, m) in sorted(enumerate(clicks), key=lambda x: (x[1][0], x[1][3], x[0])):
        lines = carts.setdefault(cart, {})
        stock = (stocks[pid - 1] or 0) if pid <= len(stocks) else 0
        known = pid <= len(stocks)
        if op == "clear":
            lines.clear()
        elif op == "remove":
            lines.pop(pid, None)
        elif op == "decrease" and pid in lines:
            lines[pid][0] -= 1
            if lines[pid][0] == 0:
                del lines[pid]
        elif op in ("add", "increase"):
            if pid in lines:
                if lines[pid][0] + 1 <= stock:
                    lines[pid][0] += 1
            elif op == "add" and known and stock > 0:
                lines[pid] = [1, (m, eid)]
    out = set()
    for cart, lines in carts.items():
        for no, (pid, (q, _)) in enumerate(sorted(lines.items(), key=lambda kv: kv[1][1]), start=1):
            out.add((cart, no, pid, q))
    return out


cart_line = st.tuples(st.integers(1, 5), st.integers(1, 3), st.integers(1, 3))
payment = st.tuples(st.integers(1, 6), st.integers(0, 9))


def test_reports_add_up(spark, sf_dir):
    summary = PR.run_sales_summary(spark, sf_dir).first()
    daily = PR.run_daily_sales(spark, sf_dir).agg(F.sum("daily_sales")).first()[0]
    hourly = PR.run_hourly_sales(spark, sf_dir).agg(F.sum("hourly_sales")).first()[0]
    methods = PR.run_payment_breakdown(spark, sf_dir).agg(F.sum("order_count"), F.sum("amount")).first()
    mix = PR.run_payment_mix_by_day(spark, sf_dir).agg(F.sum("amount")).first()[0]
    assert daily == hourly == methods[1] == mix == summary["total_revenue"]
    assert methods[0] == summary["total_orders"]
    avg = (summary["total_revenue"] / summary["total_orders"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert summary["avg_order_value"] == avg


def test_stock_bands_add_up(spark, sf_dir):
    stats = PI.run_stock_statistics(spark, sf_dir).first()
    assert stats["out_of_stock"] + stats["low_stock"] + stats["in_stock"] == stats["total_products"]
    per_cat = PI.run_low_stock_by_category(spark, sf_dir).agg(
        *[F.sum(c).alias(c) for c in ("total_products", "out_of_stock", "low_stock", "in_stock")]).first()
    assert tuple(per_cat) == (stats["total_products"], stats["out_of_stock"], stats["low_stock"], stats["in_stock"])
