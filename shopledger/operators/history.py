"""What products were called and cost in the past, and what a new price did to their sales.

The history of a product is a row of versions. All but its last two are settled:
later edits can no longer change them. So a further lot of edits needs only the
last two versions of each product, never the edits that made them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.catalog import VALID_FORMS_SQL, ATTRIBUTES, insert_products, validate_products
from shopledger.operators.reports import distinct_lines
from shopledger.operators.scans import prefix_sums_by_key
from shopledger.schemas import MONEY_SUM

HISTORY_COLUMNS = ["product_id", "version", "valid_from", "valid_to", *ATTRIBUTES]


def first_versions(products: DataFrame) -> DataFrame:
    """The stored products as the first versions of their histories, valid since ever."""
    return products.select(
        "product_id", F.lit(1).alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), *ATTRIBUTES, F.lit(True).alias("editable"), F.lit(False).alias("settled"))


def next_versions(unsettled: DataFrame, order_lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Versions after one more lot of catalog edits: the given unsettled ones and those that the lot begins.

    Lots follow each other in (ts, event_id) order and may be cut anywhere, even
    between edits of one moment; edits without a time come first. Valid updates
    replace all attributes, deletes of products never ordered deactivate, valid
    inserts begin a product, and all other edits change nothing. Only stored
    products can be edited (``editable``), not those that an insert began.

    Of several edits in one moment the last one counts, and an edit that leaves
    all attributes as they are begins no version. A later lot may still replace the
    last version, if it goes on in the same moment, and may thereby give the one
    before a new end. All others are ``settled``.
    """
    forms = validate_products(edits)
    state = F.struct(*ATTRIBUTES)
    editable = unsettled.where("editable").select("product_id").distinct()
    updates = forms.where("action = 'update' AND valid").select("product_id", "ts", "event_id", state.alias("state"))
    deletes = edits.where("action = 'delete'").select("product_id", "ts", "event_id").join(
        order_lines.select("product_id"), "product_id", "left_anti")
    changes = updates.unionByName(deletes, allowMissingColumns=True).join(editable, "product_id", "left_semi")
    begun = insert_products(unsettled, forms).join(forms.select("event_id", "ts"), "event_id").select("product_id", "ts", state.alias("state"))
    known = unsettled.select("product_id", F.col("valid_from").alias("ts"), state.alias("state"), "version", "editable")

    in_order = Window.partitionBy("product_id").orderBy("ts", "event_id")  # known versions have no event_id and come first
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("state", ignorenulls=True).over(so_far)
    moment = F.struct("ts")
    rows = known.unionByName(begun, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True).select(
        "product_id", "ts", "event_id",
        F.when(F.col("state").isNull(), latest.withField("is_active", F.lit(False))).otherwise(F.col("state")).alias("state"),
        F.coalesce(F.first("version").over(so_far), F.lit(1)).alias("first"),
        F.coalesce(F.first("editable").over(so_far), F.lit(False)).alias("editable"),
        F.lead(moment).over(in_order).eqNullSafe(moment).alias("replaced"))
    lasting = rows.where("NOT replaced").withColumn("same", F.lag("state").over(in_order).eqNullSafe(F.col("state"))).where("NOT same")
    return lasting.select(
        "product_id", (F.col("first") + F.row_number().over(in_order) - 1).alias("version"), F.col("ts").alias("valid_from"),
        F.lead("ts").over(in_order).alias("valid_to"), "state.*", "editable", F.lead(F.lit(True), 2, False).over(in_order).alias("settled"))


def price_change_effect(history: DataFrame, orders: DataFrame, order_lines: DataFrame, covered_from: str, covered_until: str,
                        days: int = 28) -> DataFrame:
    """Units and revenue of a product in the days before and after each change of its price.

    What a product sold between two moments is the difference of two running
    sums. So each sale is added up once, however many windows it falls in, and
    the sales of one product are summed by several tasks. A window that reaches
    out of the time covered by the orders has NULL sums.
    """
    versions = Window.partitionBy("product_id").orderBy("version")
    changes = history.select(
        "product_id", "version", F.col("valid_from").alias("changed_at"), F.lag("price").over(versions).alias("old_price"),
        F.col("price").alias("new_price")).where("version > 1 AND NOT old_price <=> new_price").drop("version")
    width = F.expr(f"INTERVAL {int(days)} DAYS")
    dated = orders.where(F.col("created_date").isNotNull()).select("order_id", F.col("created_date").alias("ts"))
    # Lines of products that kept their price fall out before they are shuffled.
    lines = order_lines.join(changes.select("product_id").distinct(), "product_id", "left_semi")
    sales = distinct_lines(lines).join(dated, "order_id").select(
        "product_id", "ts", F.lit(1).alias("place"), F.col("quantity").cast("long").alias("units"),
        (F.col("unit_price") * 100 * F.col("quantity")).cast("long").alias("cents"))
    at = F.col("changed_at")
    edges = changes.select("product_id", "changed_at", F.explode(F.array(at - width, at, at + width)).alias("ts")).select(
        "*", F.lit(0).alias("place"), F.lit(0).cast("long").alias("units"), F.lit(0).cast("long").alias("cents"))
    summed = prefix_sums_by_key(sales.unionByName(edges, allowMissingColumns=True), "product_id", ["ts", "place"],
                                ["units", "cents"], ["units_so_far", "cents_so_far"]).where("place = 0")

    def up_to(column: str, moment: Column) -> Column:
        return F.max(F.when(F.col("ts") == moment, F.col(column)))

    sums = summed.groupBy("product_id", "changed_at").agg(*[
        up_to(f"{c}_so_far", moment).alias(f"{c}_{name}")
        for c in ("units", "cents") for name, moment in (("start", at - width), ("middle", at), ("end", at + width))])
    before = at - width >= F.lit(covered_from).cast("timestamp_ntz")
    after = at + width <= F.lit(covered_until).cast("timestamp_ntz")

    def between(column: str, first: str, last: str) -> Column:
        return F.col(f"{column}_{last}") - F.col(f"{column}_{first}")

    def money(cents: Column) -> Column:
        return (cents.cast("decimal(20,0)") / 100).cast(MONEY_SUM)

    return changes.join(sums, ["product_id", "changed_at"]).select(
        "product_id", "changed_at", "old_price", "new_price",
        F.when(before, between("units", "start", "middle")).alias("units_before"),
        F.when(after, between("units", "middle", "end")).alias("units_after"),
        F.when(before, money(between("cents", "start", "middle"))).alias("revenue_before"),
        F.when(after, money(between("cents", "middle", "end"))).alias("revenue_after"))


# DuckDB statements of the same results, with the jobs' default parameters.

_STATE_SQL = ", ".join(ATTRIBUTES)

PRODUCT_HISTORY_SQL = VALID_FORMS_SQL + f""", changes AS (
  SELECT product_id, CAST(NULL AS TIMESTAMP) AS ts, -1 AS event_id, false AS deletes, {_STATE_SQL} FROM pos_products
  UNION ALL
  SELECT product_id, ts, event_id, false, {_STATE_SQL} FROM forms
  WHERE action = 'update' AND valid AND product_id IN (SELECT product_id FROM pos_products)
  UNION ALL
  SELECT DISTINCT e.product_id, e.ts, e.event_id, true, p.* EXCLUDE (product_id)
  FROM catalog_edits e JOIN (SELECT product_id, {_STATE_SQL} FROM pos_products) p USING (product_id)
  WHERE action = 'delete' AND product_id NOT IN (SELECT product_id FROM order_lines)
  UNION ALL
  SELECT (SELECT max(product_id) FROM pos_products) + row_number() OVER (ORDER BY ts, event_id), ts, event_id, false, {_STATE_SQL}
  FROM forms WHERE action = 'insert' AND valid
), grouped AS (
  SELECT *, count(*) FILTER (NOT deletes) OVER (PARTITION BY product_id ORDER BY ts NULLS FIRST, event_id) AS base FROM changes
), states AS (
  SELECT product_id, ts, event_id, CASE WHEN deletes THEN false ELSE is_active END AS active,
         first_value({{'name': name, 'description': description, 'price': price, 'cost_price': cost_price, 'stock_quantity': stock_quantity,
                      'barcode': barcode, 'category_id': category_id}})
           OVER (PARTITION BY product_id, base ORDER BY ts NULLS FIRST, event_id) AS state
  FROM grouped
), moments AS (
  SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY product_id, ts ORDER BY event_id DESC) = 1
), compared AS (
  SELECT *, lag(product_id) OVER w IS NULL OR lag(active) OVER w IS DISTINCT FROM active OR lag(state) OVER w IS DISTINCT FROM state AS begins
  FROM moments WINDOW w AS (PARTITION BY product_id ORDER BY ts NULLS FIRST)
)
SELECT product_id, CAST(row_number() OVER v AS INTEGER) AS version, ts AS valid_from, lead(ts) OVER v AS valid_to,
       state.name, state.description, state.price, state.cost_price, state.stock_quantity, state.barcode, state.category_id, active AS is_active
FROM compared WHERE begins WINDOW v AS (PARTITION BY product_id ORDER BY ts NULLS FIRST)"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH history AS ({PRODUCT_HISTORY_SQL}), priced AS (
  SELECT product_id, version, valid_from AS changed_at, lag(price) OVER (PARTITION BY product_id ORDER BY version) AS old_price, price AS new_price
  FROM history
), sales AS (
  SELECT l.product_id, o.created_date AS ts, l.quantity, l.unit_price * l.quantity AS amount
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN pos_orders o USING (order_id)
), effect AS (
  SELECT c.*, changed_at - INTERVAL 28 DAY >= TIMESTAMP '2023-01-01' AS before, changed_at + INTERVAL 28 DAY <= TIMESTAMP '2025-01-01' AS after,
         s.quantity, s.amount, s.ts < changed_at AS earlier
  FROM priced c LEFT JOIN sales s ON s.product_id = c.product_id
    AND s.ts >= changed_at - INTERVAL 28 DAY AND s.ts < changed_at + INTERVAL 28 DAY
  WHERE version > 1 AND old_price IS DISTINCT FROM new_price
)
SELECT product_id, changed_at, old_price, new_price,
       CASE WHEN before THEN CAST(coalesce(sum(quantity) FILTER (earlier), 0) AS BIGINT) END AS units_before,
       CASE WHEN after THEN CAST(coalesce(sum(quantity) FILTER (NOT earlier), 0) AS BIGINT) END AS units_after,
       CASE WHEN before THEN CAST(coalesce(sum(amount) FILTER (earlier), 0) AS DECIMAL(20,2)) END AS revenue_before,
       CASE WHEN after THEN CAST(coalesce(sum(amount) FILTER (NOT earlier), 0) AS DECIMAL(20,2)) END AS revenue_after
FROM effect GROUP BY product_id, changed_at, old_price, new_price, before, after"""
