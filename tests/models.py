"""Plain-Python serial models of the ordered jobs, used as brute-force checks.

They read the same Parquet tables with pyarrow and follow the written rules
one event at a time, with no Spark involved.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq


def load(location: str, table: str) -> list[dict]:
    return pq.read_table(str(Path(location) / f"{table}.parquet")).to_pylist()


def dedupe(rows: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def replay_carts(location: str) -> list[tuple]:
    products = {p["product_id"]: p for p in load(location, "pos_products")}
    clicks = dedupe(load(location, "till_events"), "event_id")
    clicks.sort(key=lambda r: (r["cart_id"], r["ts"], r["event_id"]))
    carts: dict = {}
    for seq, c in enumerate(clicks):
        lines = carts.setdefault(c["cart_id"], {})
        pid, op = c["product_id"], c["op"]
        p = products.get(pid)
        stock = (p["stock_quantity"] or 0) if p else 0
        if op == "clear":
            lines.clear()
        elif op == "remove":
            lines.pop(pid, None)
        elif op == "decrease":
            if pid in lines:
                lines[pid][0] -= 1
                if lines[pid][0] == 0:
                    del lines[pid]
        elif op in ("add", "increase"):
            if pid in lines:
                if lines[pid][0] + 1 <= stock:
                    lines[pid][0] += 1
            elif op == "add" and p is not None and p["is_active"] is True and stock > 0:
                lines[pid] = [1, seq, p["price"], p["name"]]
    out = []
    for cart, lines in carts.items():
        for no, (pid, (q, _, price, name)) in enumerate(sorted(lines.items(), key=lambda kv: kv[1][1]), start=1):
            out.append((cart, no, pid, name, price, q, price * q))
    return out


def checkout(location: str, lines: list[tuple]) -> list[tuple]:
    products = {p["product_id"]: (p["stock_quantity"] or 0) for p in load(location, "pos_products")}
    by_cart: dict = {}
    for cart, _, pid, _, _, q, total in lines:
        by_cart.setdefault(cart, []).append((pid, q, total))
    payments = sorted(load(location, "till_payments"), key=lambda r: (r["ts"], r["payment_id"]))
    stock = dict(products)
    done = set()
    out = []
    for pay in payments:
        cart = pay["cart_id"]
        cl = by_cart.get(cart, [])
        if not cl or cart in done:
            out.append((pay["payment_id"], cart, False, "empty cart", None, None, None))
            continue
        if any(q > stock.get(pid, 0) for pid, q, _ in cl):
            out.append((pay["payment_id"], cart, False, "insufficient stock", None, None, None))
            continue
        for pid, q, _ in cl:
            stock[pid] = stock.get(pid, 0) - q
        done.add(cart)
        sub = sum(t for _, _, t in cl)
        tax = (sub * Decimal("0.08")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out.append((pay["payment_id"], cart, True, None, sub, tax, sub + tax))
    return out


def _field(obj: dict, name: str):
    hit = [v for k, v in obj.items() if k.lower() == name]
    return (True, hit[-1]) if hit else (False, None)


def _amount(v) -> Decimal:
    if v is None:
        return Decimal("0.00")
    return Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _is_int_token(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) or (isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v) is not None)


def parse_requests(location: str) -> list[tuple]:
    out = []
    for r in dedupe(load(location, "order_requests"), "event_id"):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            out.append((r["event_id"], False, "malformed") + (None,) * 7)
            continue
        _, items = _field(doc, "orderitems")
        if items is None:
            out.append((r["event_id"], False, "missing items") + (None,) * 7)
            continue
        parsed, bad = [], False
        for it in items:
            if not isinstance(it, dict):
                bad = True
                break
            has_p, pid = _field(it, "productid")
            has_q, qty = _field(it, "quantity")
            if (has_p and not _is_int_token(pid)) or (has_q and not _is_int_token(qty)):
                bad = True
                break
            parsed.append((
                int(pid) if has_p else 0, int(qty) if has_q else 0,
                _amount(_field(it, "unitprice")[1]), _amount(_field(it, "totalprice")[1]),
            ))
        if bad:
            out.append((r["event_id"], False, "bad item") + (None,) * 7)
            continue
        user = _field(doc, "userid")[1]
        out.append((
            r["event_id"], True, None, int(user) if user is not None else 0,
            _amount(_field(doc, "subtotal")[1]), _amount(_field(doc, "taxamount")[1]),
            _amount(_field(doc, "discountamount")[1]), _amount(_field(doc, "totalamount")[1]),
            _field(doc, "paymentmethod")[1], parsed,
        ))
    return out
