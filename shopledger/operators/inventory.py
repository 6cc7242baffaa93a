"""Stock bands, restocking and ordered stock adjustments.

The ordered adjustment job is a guarded fold: whether a move applies depends on
the stock left by the moves before it, so no window sum can express it. The
moves and the products' starting stock are unioned into one stream, shuffled
once on ``product_id`` and sorted within partitions; a vectorised scan then
walks each product's moves in order, holding only the running stock.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.stock import in_band, restock_rank, status_label, stock_or_zero, stock_text
from shopledger.functions.text import contains_text
from shopledger.operators.catalog import UNCATEGORIZED
from shopledger.operators.scans import prefix_sums_by_key
from shopledger.schemas import PRODUCT_COLUMNS

STOCK_OPS = ("add", "set", "remove")
MOVES_PER_TASK = 100_000  # a product with more moves is cut into segments


def _active(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_active") == F.lit(True))


def stock_status(products: DataFrame) -> DataFrame:
    """Status label, display text and in-stock flag for every product (NULL stock is 0)."""
    n = stock_or_zero(F.col("stock_quantity"))
    return products.select(
        "product_id",
        n.alias("stock_quantity"),
        status_label(n).alias("status"),
        stock_text(n).alias("stock_text"),
        (n > 0).alias("is_in_stock"),
    )


def filter_stock(products: DataFrame, text: str | None = " ", band: str = "all") -> DataFrame:
    """Stock screen: active products matching the search text and a stock band."""
    n = stock_or_zero(F.col("stock_quantity"))
    return (
        _active(products)
        .filter(contains_text([F.col("name"), F.col("description")], text))
        .filter(in_band(n, band))
        .select("product_id", "name", n.alias("stock_quantity"))
    )


def _band_counts(n):
    return [
        F.count(F.lit(1)).alias("total_products"),
        F.count(F.when(n <= 0, F.lit(1))).alias("out_of_stock"),
        F.count(F.when((n >= 1) & (n <= 3), F.lit(1))).alias("low_stock"),
        F.count(F.when(n > 3, F.lit(1))).alias("in_stock"),
    ]


def stock_statistics(products: DataFrame) -> DataFrame:
    """Catalog-wide band counts, inactive products included."""
    return products.agg(*_band_counts(stock_or_zero(F.col("stock_quantity"))))


def low_stock_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Band counts per stored category id (NULL as 0); unknown ids are named 'Uncategorized'."""
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    per_cat = products.groupBy(F.coalesce(F.col("category_id"), F.lit(0).cast("bigint")).alias("category_id")).agg(
        *_band_counts(stock_or_zero(F.col("stock_quantity")))
    )
    return per_cat.join(cats, "category_id", "left").select(
        "category_id",
        F.when(F.col("category_id") == 0, F.lit(UNCATEGORIZED))
        .otherwise(F.coalesce(F.col("category_name"), F.lit(UNCATEGORIZED))).alias("category_name"),
        "total_products", "out_of_stock", "low_stock", "in_stock",
    )


def restock_priority(products: DataFrame) -> DataFrame:
    """Active products by restock priority (0 sold out, 1 very low or negative, 2 rest), then name."""
    n = stock_or_zero(F.col("stock_quantity"))
    return (
        _active(products)
        .select(
            "product_id", "name",
            F.coalesce(F.col("description"), F.lit("")).alias("description"),
            n.alias("stock_quantity"),
            F.coalesce(F.col("barcode"), F.lit("")).alias("barcode"),
            restock_rank(n).alias("priority"),
        )
        .orderBy("priority", "name", "product_id")
    )


def restock_low_stock(products: DataFrame, amount: int = 10) -> DataFrame:
    """Active products holding 1 to 3 units get ``amount`` more; sold-out ones get nothing."""
    return _active(products).filter(F.col("stock_quantity").between(1, 3)).select(
        "product_id", (F.col("stock_quantity") + F.lit(amount)).cast("int").alias("new_stock")
    )


def deduct_stock(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Subtract units sold (copies once, all time) from stock, with no floor at zero."""
    sold = (
        order_lines.select("order_item_id", "product_id", "quantity")
        .dropDuplicates(["order_item_id"])
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    before = stock_or_zero(F.col("stock_quantity"))
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    return products.select("product_id", "stock_quantity").join(sold, "product_id", "left").select(
        "product_id", before.alias("stock_before"), units.alias("units_sold"),
        (before.cast("bigint") - units).alias("stock_after"),
    )


def _move_result(s, op, q):
    """Stock after one move taken alone from s (NULL for an invalid quantity)."""
    return (
        F.when(q.isNull() | (q < 0), F.lit(None))
        .when(op == "add", s + q)
        .when(op == "set", q)
        .when(op == "remove", s - q)
        .otherwise(s)
    )


def preview_stock_adjustments(products: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """Each move alone against the stored stock: the resulting stock and its label."""
    moves = stock_moves.dropDuplicates(["event_id"])
    joined = moves.join(products.select("product_id", "stock_quantity"), "product_id")
    s = stock_or_zero(F.col("stock_quantity"))
    q = F.col("quantity")
    new = _move_result(s, F.col("op"), q).cast("int")
    return joined.select(
        "event_id", "product_id", "op", "quantity",
        s.alias("current_stock"),
        (q.isNotNull() & (q >= 0)).alias("valid"),
        new.alias("new_stock"),
        status_label(new).alias("status"),
    )


# --------------------------------------------------------------------------- ordered fold

MOVE_OUTCOMES = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("stock_after", T.IntegerType()),
])

_KIND_START, _KIND_MOVE = 0, 1


def _is_reset(op, q):
    """A valid 'set': it always applies, so the stock after it does not depend on earlier moves."""
    return (op == "set") & q.isNotNull() & (q >= 0)


def move_stream(products: DataFrame, moves: DataFrame, busy: list[int]) -> DataFrame:
    """Moves of known products in the order they are folded, with each product's starting stock.

    A valid 'set' fixes the stock whatever came before, so the moves of ``busy``
    products are cut at their sets: segment 0 starts from the stored stock, each
    later segment starts at its set. The segments are folded in parallel, which
    spreads a product with very many moves over the tasks. Other products are
    one segment. Moves without a time have no place in the order and drop out.
    """
    timed = moves.where(F.col("ts").isNotNull())
    segmented = timed.where(~F.col("product_id").isin(busy)).withColumn("_seg", F.lit(0).cast("bigint"))
    if busy:
        sets = timed.where(F.col("product_id").isin(busy)).withColumn("_set", _is_reset(F.col("op"), F.col("quantity")).cast("int"))
        cut = prefix_sums_by_key(sets.fillna(0, ["_set"]), "product_id", ["ts", "event_id"], ["_set"], ["_seg"], inclusive=True)
        segmented = segmented.unionByName(cut.drop("_set"))
    starts = products.select(
        "product_id",
        F.lit(0).cast("bigint").alias("_seg"),
        F.lit(_KIND_START).alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.lit(None).cast("string").alias("op"),
        F.lit(None).cast("int").alias("quantity"),
        stock_or_zero(F.col("stock_quantity")).alias("stock"),
    )
    events = segmented.select(
        "product_id", "_seg", F.lit(_KIND_MOVE).alias("kind"), "ts", "event_id", "op", "quantity",
        F.lit(None).cast("int").alias("stock"),
    )
    return (
        starts.unionByName(events)
        .repartition("product_id", "_seg")
        .sortWithinPartitions("product_id", "_seg", "kind", "ts", "event_id")
    )


def _busy_products(moves: DataFrame) -> list[int]:
    """Products with more moves than one task should fold; few, as each holds that many rows."""
    counts = moves.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return [r.product_id for r in counts.where(F.col("n") > MOVES_PER_TASK).collect()]


def _fold_moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    s = 0
    for pdf in batches:
        n = len(pdf)
        pid = pdf["product_id"].tolist()
        seg = pdf["_seg"].tolist()
        kind = pdf["kind"].tolist()
        ops = pdf["op"].tolist()
        qty = pdf["quantity"].tolist()
        stock_col = pdf["stock"].tolist()
        outcome = [None] * n
        reason = [None] * n
        after = np.zeros(n, dtype=np.int64)
        for i in range(n):
            key = (pid[i], seg[i])
            if key != current:
                current, s = key, 0
            if kind[i] == _KIND_START:
                s = int(stock_col[i])
                continue
            op, q = ops[i], qty[i]
            if op in STOCK_OPS:
                if q is None or q != q or q < 0:
                    outcome[i], reason[i] = "refused", "invalid quantity"
                else:
                    q = int(q)
                    r = s + q if op == "add" else (q if op == "set" else s - q)
                    if r < 0:
                        outcome[i], reason[i] = "refused", "negative result"
                    else:
                        outcome[i], s = "applied", r
            else:
                outcome[i] = "ignored"
            after[i] = s
        keep = np.array(kind) == _KIND_MOVE
        out = pd.DataFrame({
            "product_id": pdf["product_id"], "event_id": pdf["event_id"], "ts": pdf["ts"], "op": pdf["op"],
            "quantity": pdf["quantity"], "outcome": outcome, "reason": reason, "stock_after": after,
        })[keep]
        yield out.astype({"stock_after": "Int32", "quantity": "Int32"})


def stock_move_outcomes(products: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """Every move (copies once) with its outcome in per-product (ts, event_id) order.

    outcome: 'applied', 'refused' (reason 'invalid quantity' or 'negative
    result'), 'ignored' (an op other than add, set, remove) or 'unknown product'.
    stock_after is the product's stock after the move; results are never clamped.
    """
    moves = stock_moves.dropDuplicates(["event_id"]).select("event_id", "ts", "product_id", "op", "quantity")
    ids = products.select("product_id")
    known = moves.join(ids, "product_id", "left_semi")
    unknown = moves.join(ids, "product_id", "left_anti").select(
        "product_id", "event_id", "ts", "op", "quantity",
        F.lit("unknown product").alias("outcome"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("int").alias("stock_after"),
    )
    folded = move_stream(products, known, _busy_products(stock_moves)).mapInPandas(_fold_moves, MOVE_OUTCOMES)
    return folded.unionByName(unknown)


def apply_stock_adjustments(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per product with moves: stock before and after, and the applied and refused counts."""
    per_product = (
        outcomes.filter(F.col("outcome") != "unknown product")
        .groupBy("product_id")
        .agg(
            F.max_by("stock_after", F.struct("ts", "event_id")).alias("stock_after"),
            F.count(F.when(F.col("outcome") == "applied", F.lit(1))).alias("applied"),
            F.count(F.when(F.col("outcome") == "refused", F.lit(1))).alias("refused"),
        )
    )
    return per_product.join(products.select("product_id", "stock_quantity"), "product_id").select(
        "product_id", stock_or_zero(F.col("stock_quantity")).alias("stock_before"),
        "stock_after", "applied", "refused",
    )


def next_product_table(products: DataFrame, summary: DataFrame) -> DataFrame:
    """Products with the final stock of those that had moves; the rest unchanged."""
    final = summary.select("product_id", F.col("stock_after").alias("_final"))
    return (
        products.join(final, "product_id", "left")
        .withColumn(
            "stock_quantity",
            F.when(F.col("_final").isNotNull(), F.col("_final")).otherwise(F.col("stock_quantity")),
        )
        .select(*PRODUCT_COLUMNS)
    )


# --------------------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the shop tables, written independently of the plans
# above, with the jobs' default parameters.

_LABEL_SQL = """CASE WHEN {n} <= 0 THEN 'OUT OF STOCK' WHEN {n} <= 3 THEN 'VERY LOW'
            WHEN {n} <= 10 THEN 'LOW' ELSE 'IN STOCK' END"""

STOCK_STATUS_SQL = """
SELECT product_id, coalesce(stock_quantity, 0) AS stock_quantity,
       """ + _LABEL_SQL.format(n="coalesce(stock_quantity, 0)") + """ AS status,
       CASE WHEN coalesce(stock_quantity, 0) <= 0 THEN 'OUT OF STOCK'
            ELSE """ + _LABEL_SQL.format(n="coalesce(stock_quantity, 0)") + """ || ' (' || stock_quantity || ')' END AS stock_text,
       coalesce(stock_quantity, 0) > 0 AS is_in_stock
FROM pos_products"""

FILTER_STOCK_SQL = """
SELECT product_id, name, coalesce(stock_quantity, 0) AS stock_quantity
FROM pos_products WHERE is_active AND coalesce(stock_quantity, 0) BETWEEN 1 AND 3"""

STOCK_STATISTICS_SQL = """
SELECT count(*) AS total_products,
       count(*) FILTER (WHERE coalesce(stock_quantity, 0) <= 0) AS out_of_stock,
       count(*) FILTER (WHERE coalesce(stock_quantity, 0) BETWEEN 1 AND 3) AS low_stock,
       count(*) FILTER (WHERE coalesce(stock_quantity, 0) > 3) AS in_stock
FROM pos_products"""

LOW_STOCK_BY_CATEGORY_SQL = """
SELECT coalesce(p.category_id, 0) AS category_id,
       CASE WHEN coalesce(p.category_id, 0) = 0 THEN 'Uncategorized' ELSE coalesce(min(c.name), 'Uncategorized') END AS category_name,
       count(*) AS total_products,
       count(*) FILTER (WHERE coalesce(stock_quantity, 0) <= 0) AS out_of_stock,
       count(*) FILTER (WHERE coalesce(stock_quantity, 0) BETWEEN 1 AND 3) AS low_stock,
       count(*) FILTER (WHERE coalesce(stock_quantity, 0) > 3) AS in_stock
FROM pos_products p LEFT JOIN pos_categories c ON c.category_id = p.category_id
GROUP BY 1"""

RESTOCK_PRIORITY_SQL = """
SELECT product_id, name, coalesce(description, '') AS description, coalesce(stock_quantity, 0) AS stock_quantity,
       coalesce(barcode, '') AS barcode,
       CASE WHEN coalesce(stock_quantity, 0) = 0 THEN 0 WHEN coalesce(stock_quantity, 0) <= 3 THEN 1 ELSE 2 END AS priority
FROM pos_products WHERE is_active"""

RESTOCK_LOW_STOCK_SQL = """
SELECT product_id, stock_quantity + 10 AS new_stock FROM pos_products
WHERE is_active AND stock_quantity BETWEEN 1 AND 3"""

DEDUCT_STOCK_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS u FROM (SELECT DISTINCT * FROM order_lines) GROUP BY product_id)
SELECT p.product_id, coalesce(p.stock_quantity, 0) AS stock_before, CAST(coalesce(s.u, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(p.stock_quantity, 0) - coalesce(s.u, 0) AS BIGINT) AS stock_after
FROM pos_products p LEFT JOIN s ON s.product_id = p.product_id"""

PREVIEW_STOCK_ADJUSTMENTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_moves), j AS (
  SELECT m.event_id, m.product_id, m.op, m.quantity, coalesce(p.stock_quantity, 0) AS s
  FROM m JOIN pos_products p ON p.product_id = m.product_id
), r AS (
  SELECT *, quantity IS NOT NULL AND quantity >= 0 AS valid,
         CASE WHEN quantity IS NULL OR quantity < 0 THEN NULL
              WHEN op = 'add' THEN s + quantity WHEN op = 'set' THEN quantity
              WHEN op = 'remove' THEN s - quantity ELSE s END AS new_stock
  FROM j
)
SELECT event_id, product_id, op, quantity, s AS current_stock, valid, CAST(new_stock AS INTEGER) AS new_stock,
       CASE WHEN new_stock IS NULL THEN NULL ELSE """ + _LABEL_SQL.format(n="new_stock") + """ END AS status
FROM r"""

APPLY_STOCK_ADJUSTMENTS_SQL = """
WITH RECURSIVE m AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.product_id ORDER BY m.ts, m.event_id) AS k
  FROM (SELECT DISTINCT * FROM stock_moves) m
  WHERE m.product_id IN (SELECT product_id FROM pos_products)
), walk(product_id, k, s, applied, refused) AS (
  SELECT product_id, CAST(0 AS BIGINT), CAST(coalesce(stock_quantity, 0) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
  FROM pos_products WHERE product_id IN (SELECT product_id FROM m)
  UNION ALL
  SELECT w.product_id, w.k + 1,
         CASE WHEN x.op IN ('add', 'set', 'remove') AND x.quantity IS NOT NULL AND x.quantity >= 0
                   AND (CASE x.op WHEN 'add' THEN w.s + x.quantity WHEN 'set' THEN x.quantity ELSE w.s - x.quantity END) >= 0
              THEN (CASE x.op WHEN 'add' THEN w.s + x.quantity WHEN 'set' THEN x.quantity ELSE w.s - x.quantity END)
              ELSE w.s END,
         w.applied + CASE WHEN x.op IN ('add', 'set', 'remove') AND x.quantity IS NOT NULL AND x.quantity >= 0
                   AND (CASE x.op WHEN 'add' THEN w.s + x.quantity WHEN 'set' THEN x.quantity ELSE w.s - x.quantity END) >= 0
              THEN 1 ELSE 0 END,
         w.refused + CASE WHEN x.op IN ('add', 'set', 'remove') AND NOT (x.quantity IS NOT NULL AND x.quantity >= 0
                   AND (CASE x.op WHEN 'add' THEN w.s + x.quantity WHEN 'set' THEN x.quantity ELSE w.s - x.quantity END) >= 0)
              THEN 1 ELSE 0 END
  FROM walk w JOIN m x ON x.product_id = w.product_id AND x.k = w.k + 1
), last AS (
  SELECT product_id, max(k) AS k FROM walk GROUP BY product_id
)
SELECT p.product_id, coalesce(p.stock_quantity, 0) AS stock_before, CAST(w.s AS INTEGER) AS stock_after,
       w.applied, w.refused
FROM last l JOIN walk w ON w.product_id = l.product_id AND w.k = l.k
JOIN pos_products p ON p.product_id = l.product_id"""

STOCK_ADJUSTMENT_BATCH_SQL = """
SELECT p.product_id, p.name, p.description, p.price, p.cost_price,
       CASE WHEN a.product_id IS NULL THEN p.stock_quantity ELSE a.stock_after END AS stock_quantity,
       p.barcode, p.category_id, p.is_active
FROM pos_products p LEFT JOIN (""" + APPLY_STOCK_ADJUSTMENTS_SQL + """) a ON a.product_id = p.product_id"""
