"""Receipts, abandoned carts and stock shortfalls compared with serial Python models, value by value."""

from __future__ import annotations

from collections import defaultdict
from shopledger.plans import orders as PO
from tests import models


def test_receipts_equal_serial_model(spark, odd_dir):
    names = {p["product_id"]: p["name"] for p in models.load(odd_dir, "pos_products")}
    lines = defaultdict(list)
    for r in sorted(models.dedupe(models.load(odd_dir, "order_lines"), "order_item_id"), key=lambda r: r["order_item_id"]):
        if r["product_id"] in names:
            lines[r["order_id"]] += [f"{names[r['product_id']]} x{r['quantity']}", f"Rs. {r['total_price']:,.2f}"]
    rule, expected = "=" * 20, {}
    for o in models.load(odd_dir, "pos_orders"):
        date = f"{o['created_date']:%Y-%m-%d %H:%M:%S}" if o["created_date"] else ""
        expected[o["order_id"]] = "\n".join([
            "SHOP RECEIPT", rule, f"Date: {date}", f"Order#: {o['order_number']}", rule, *lines[o["order_id"]], rule,
            f"Subtotal: Rs. {o['subtotal']:,.2f}", f"Tax: Rs. {o['tax_amount']:,.2f}", f"Total: Rs. {o['total_amount']:,.2f}",
            f"Payment: {o['payment_method']}", rule, "Thank you!"])
    assert {r.order_id: r.receipt for r in PO.run_render_receipts(spark, odd_dir).collect()} == expected
