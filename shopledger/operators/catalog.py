"""Catalog listings, search, form validation and catalog changes.

Catalog changes are set-based: each job takes the current product table plus a
table of form submissions and returns new rows or the next product table.
Refused submissions come back as rows with a ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.numbers import parse_decimal, parse_whole
from shopledger.functions.text import contains_text, is_blank, name_key, strip_white_space
from shopledger.operators.keys import append_sequence
from shopledger.schemas import PRODUCT_COLUMNS

UNCATEGORIZED = "Uncategorized"


def _active(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_active") == F.lit(True))


def listing_values(products: DataFrame) -> DataFrame:
    """Display values of a product row: '' for NULL texts, 0 for NULL stock and category."""
    return products.select(
        "product_id", "name",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "price", "cost_price",
        F.coalesce(F.col("stock_quantity"), F.lit(0)).alias("stock_quantity"),
        F.coalesce(F.col("barcode"), F.lit("")).alias("barcode"),
        F.coalesce(F.col("category_id"), F.lit(0).cast("bigint")).alias("category_id"),
        "is_active",
    )


def active_categories(categories: DataFrame) -> DataFrame:
    """Active categories (NULL is not active) as stored, listed by name then id."""
    return (
        categories.filter(F.col("is_active") == F.lit(True))
        .select("category_id", "name", "description")
        .orderBy("name", "category_id")
    )


def active_products(products: DataFrame, category_id: int = 0) -> DataFrame:
    """Active products for the till; a positive ``category_id`` keeps one category."""
    active = _active(products)
    if category_id and category_id > 0:
        active = active.filter(F.col("category_id") == F.lit(category_id))
    return listing_values(active)


def search_products(products: DataFrame, text: str | None) -> DataFrame:
    """Active products whose name or description contains the text, ignoring case."""
    matching = _active(products).filter(contains_text([F.col("name"), F.col("description")], text))
    return listing_values(matching)


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with its category name, listed by name then id.

    NULL or unknown category ids show 'Uncategorized'.
    """
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    joined = products.join(cats, "category_id", "left")
    return joined.select(
        "product_id", "name",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "price", "cost_price",
        F.coalesce(F.col("stock_quantity"), F.lit(0)).alias("stock_quantity"),
        F.coalesce(F.col("barcode"), F.lit("")).alias("barcode"),
        F.coalesce(F.col("category_id"), F.lit(0).cast("bigint")).alias("category_id"),
        F.coalesce(F.col("category_name"), F.lit(UNCATEGORIZED)).alias("category_name"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
    ).orderBy("name", "product_id")


def search_catalog(catalog: DataFrame, text: str | None) -> DataFrame:
    """Catalog rows whose name, description, barcode or category name contains the text."""
    cols = [F.col(c) for c in ("name", "description", "barcode", "category_name")]
    return catalog.filter(contains_text(cols, text))


def lookup_products(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Current product rows for a table of product ids; each product at most once."""
    keys = ids.select("product_id").filter(F.col("product_id").isNotNull())
    return products.join(keys, "product_id", "left_semi").select(*PRODUCT_COLUMNS)


def product_order_counts(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order lines ever recorded per product (copies once) and whether it could be deleted."""
    counts = (
        order_lines.select("order_item_id", "product_id")
        .dropDuplicates(["order_item_id"])
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    return products.select("product_id").join(counts, "product_id", "left").select(
        "product_id", line_count.alias("line_count"), (line_count == 0).alias("deletable")
    )


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names shared by two or more products once case and trailing spaces are ignored."""
    return (
        products.groupBy(name_key(F.col("name")).alias("key"))
        .agg(
            F.min("name").alias("name"),
            F.count(F.lit(1)).alias("product_count"),
            F.countDistinct("name").alias("spelling_count"),
            F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        )
        .filter(F.col("product_count") >= 2)
        .select("name", "product_count", "spelling_count", "product_ids")
    )


# --------------------------------------------------------------------------- form validation


FORM_ACTIONS = ("insert", "update")


def _below_zero(text: Column) -> Column:
    """Whether a number text stands for less than zero, however little; ``-0.00`` does not."""
    return strip_white_space(text).rlike("^-.*[1-9]")


def validate_products(edits: DataFrame) -> DataFrame:
    """Check product form submissions and turn their typed text into values.

    First failure wins: 'blank name', 'bad price', 'bad cost', 'bad stock'.
    A number is bad when NULL, not a number text or below zero (checked before
    rounding, so ``-0.001`` is refused). Valid rows carry cleaned values.
    """
    forms = edits.filter(F.col("action").isin(*FORM_ACTIONS)).dropDuplicates(["event_id"])
    price = parse_decimal(F.col("price"))
    cost = parse_decimal(F.col("cost_price"))
    stock = parse_whole(F.col("stock_quantity"))
    bad_price = price.isNull() | _below_zero(F.col("price"))
    bad_cost = cost.isNull() | _below_zero(F.col("cost_price"))
    bad_stock = stock.isNull() | (stock < 0)
    reason = (
        F.when(is_blank(F.col("name")), F.lit("blank name"))
        .when(bad_price, F.lit("bad price"))
        .when(bad_cost, F.lit("bad cost"))
        .when(bad_stock, F.lit("bad stock"))
    )
    checked = forms.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def clean_text(c: str):
        return F.when(ok, F.coalesce(strip_white_space(F.col(c)), F.lit("")))

    return checked.select(
        "event_id", "ts", "action", "product_id",
        ok.alias("valid"),
        "reason",
        clean_text("name").alias("name"),
        clean_text("description").alias("description"),
        F.when(ok, price).alias("price"),
        F.when(ok, cost).alias("cost_price"),
        F.when(ok, stock).alias("stock_quantity"),
        clean_text("barcode").alias("barcode"),
        F.when(ok, F.coalesce(F.col("is_active"), F.lit(True))).alias("is_active"),
        F.when(ok, F.col("category_id")).alias("category_id"),
    )


VALIDATION_COLUMNS = [
    "event_id", "valid", "reason", "name", "description", "price", "cost_price",
    "stock_quantity", "barcode", "is_active", "category_id",
]

ATTRIBUTES = ["name", "description", "price", "cost_price", "stock_quantity", "barcode", "category_id", "is_active"]


def insert_products(products: DataFrame, validated: DataFrame) -> DataFrame:
    """Valid insert submissions as new products with fresh ids in (ts, event_id) order."""
    inserts = validated.filter((F.col("action") == "insert") & F.col("valid"))
    base = products.agg(F.max("product_id")).first()[0] or 0
    numbered = append_sequence(inserts, ["ts", "event_id"], "product_id", start=base + 1)
    return numbered.select("event_id", "product_id", *ATTRIBUTES)


def _last_valid_updates(products: DataFrame, validated: DataFrame) -> DataFrame:
    updates = validated.filter((F.col("action") == "update") & F.col("valid") & F.col("product_id").isNotNull())
    updates = updates.join(products.select("product_id"), "product_id", "left_semi")
    order = F.struct("ts", "event_id")
    return updates.groupBy("product_id").agg(
        F.max(order).alias("update_order"),
        F.max_by(F.struct(*ATTRIBUTES), order).alias("edit"),
    )


def update_products(products: DataFrame, validated: DataFrame) -> DataFrame:
    """Products changed by their latest valid edit, all eight attributes replaced."""
    last = _last_valid_updates(products, validated)
    return products.select("product_id").join(last, "product_id").select(
        "product_id", *[F.col(f"edit.{a}").alias(a) for a in ATTRIBUTES]
    ).select(*PRODUCT_COLUMNS)


def soft_delete_products(products: DataFrame, order_lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Decide delete requests: unknown products and products ever ordered are refused."""
    requested = (
        edits.filter((F.col("action") == "delete") & F.col("product_id").isNotNull())
        .select("product_id").distinct()
    )
    known = products.select("product_id", F.lit(True).alias("known"))
    ordered = order_lines.select("product_id").distinct().withColumn("has_orders", F.lit(True))
    decided = requested.join(known, "product_id", "left").join(ordered, "product_id", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown product"))
        .when(F.col("has_orders"), F.lit("has orders"))
    )
    return decided.select("product_id", reason.isNull().alias("deleted"), reason.alias("reason"))


def apply_product_edits(products: DataFrame, order_lines: DataFrame, edits: DataFrame) -> dict[str, DataFrame]:
    """Merge all form submissions into the next product table.

    Per existing product, valid updates and deletes apply in (ts, event_id)
    order. An update replaces all eight attributes; an accepted delete sets
    is_active false. So the result is the latest update (or the stored row),
    deactivated when an accepted delete comes after that update. A delete of a
    product named by any order line is refused. Valid inserts are appended.

    Returns ``products`` (the next table) and ``refused`` (submissions not
    applied, with reason).
    """
    edits = edits.dropDuplicates(["event_id"]).cache()
    validated = validate_products(edits).cache()
    last = _last_valid_updates(products, validated)
    deletes = edits.filter((F.col("action") == "delete") & F.col("product_id").isNotNull())
    ordered = order_lines.select("product_id").distinct().withColumn("has_orders", F.lit(True))
    existing = products.select("product_id")
    deletes_checked = (
        deletes.join(existing.withColumn("known", F.lit(True)), "product_id", "left")
        .join(ordered, "product_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("known").isNull(), F.lit("unknown product")).when(F.col("has_orders"), F.lit("has orders")),
        )
    )
    deletes_checked = deletes_checked.cache()
    last_delete = (
        deletes_checked.filter(F.col("reason").isNull())
        .groupBy("product_id")
        .agg(F.max(F.struct("ts", "event_id")).alias("delete_order"))
    )
    merged = products.join(last, "product_id", "left").join(last_delete, "product_id", "left")
    updated = F.col("edit").isNotNull()
    deactivate = F.col("delete_order").isNotNull() & (
        F.col("update_order").isNull() | (F.col("delete_order") > F.col("update_order"))
    )
    cols = []
    for a in ATTRIBUTES:
        value = F.when(updated, F.col(f"edit.{a}")).otherwise(F.col(a))
        if a == "is_active":
            value = F.when(deactivate, F.lit(False)).otherwise(value)
        cols.append(value.alias(a))
    next_existing = merged.select("product_id", *cols).select(*PRODUCT_COLUMNS)
    inserted = insert_products(products, validated).select(*PRODUCT_COLUMNS)

    unknown_updates = (
        validated.filter((F.col("action") == "update") & F.col("valid"))
        .join(existing, "product_id", "left_anti")
        .select("event_id", F.lit("unknown product").alias("reason"))
    )
    refused = (
        validated.filter(~F.col("valid")).select("event_id", "reason")
        .unionByName(unknown_updates)
        .unionByName(deletes_checked.filter(F.col("reason").isNotNull()).select("event_id", "reason"))
        .unionByName(
            edits.filter(~F.col("action").isin("insert", "update", "delete") | F.col("action").isNull()
                         | ((F.col("action") == "delete") & F.col("product_id").isNull()))
            .select("event_id", F.lit("unknown action").alias("reason"))
        )
    )
    return {"products": next_existing.unionByName(inserted), "refused": refused}


# --------------------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the shop tables, written independently of the plans
# above, with the jobs' default parameters.

_LISTING_SQL = """product_id, name, coalesce(description, '') AS description, price, cost_price,
       coalesce(stock_quantity, 0) AS stock_quantity, coalesce(barcode, '') AS barcode,
       coalesce(category_id, 0) AS category_id, is_active"""

ACTIVE_CATEGORIES_SQL = """
SELECT category_id, name, description FROM pos_categories WHERE is_active"""

ACTIVE_PRODUCTS_SQL = f"""
SELECT {_LISTING_SQL} FROM pos_products WHERE is_active"""

SEARCH_PRODUCTS_SQL = f"""
SELECT {_LISTING_SQL} FROM pos_products
WHERE is_active AND (contains(lower(name), lower('Juice')) OR coalesce(contains(lower(description), lower('Juice')), false))"""

PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.name, coalesce(p.description, '') AS description, p.price, p.cost_price,
       coalesce(p.stock_quantity, 0) AS stock_quantity, coalesce(p.barcode, '') AS barcode,
       coalesce(p.category_id, 0) AS category_id, coalesce(c.name, 'Uncategorized') AS category_name,
       coalesce(p.is_active, false) AS is_active
FROM pos_products p LEFT JOIN pos_categories c ON c.category_id = p.category_id"""

SEARCH_CATALOG_SQL = "SELECT * FROM (" + PRODUCT_CATALOG_SQL + """) t
WHERE contains(lower(name), 'bakery') OR contains(lower(description), 'bakery')
   OR contains(lower(barcode), 'bakery') OR contains(lower(category_name), 'bakery')"""

LOOKUP_PRODUCTS_SQL = """
SELECT * FROM pos_products
WHERE product_id IN (SELECT product_id FROM catalog_edits WHERE product_id IS NOT NULL)"""

PRODUCT_ORDER_COUNTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY product_id)
SELECT p.product_id, coalesce(c.n, 0) AS line_count, coalesce(c.n, 0) = 0 AS deletable
FROM pos_products p LEFT JOIN c ON c.product_id = p.product_id"""

DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT min(name) AS name, count(*) AS product_count, count(DISTINCT name) AS spelling_count,
       list(product_id ORDER BY product_id) AS product_ids
FROM pos_products GROUP BY lower(rtrim(name)) HAVING count(*) >= 2"""

_WS = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

VALIDATE_PRODUCTS_SQL = f"""
WITH f AS (
  SELECT DISTINCT * FROM catalog_edits WHERE action IN ('insert', 'update')
), t AS (
  SELECT *,
    regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') AS c_name,
    regexp_replace(price, '^{_WS}+|{_WS}+$', '', 'g') AS t_price,
    regexp_replace(cost_price, '^{_WS}+|{_WS}+$', '', 'g') AS t_cost,
    regexp_replace(stock_quantity, '^{_WS}+|{_WS}+$', '', 'g') AS t_stock
  FROM f
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_price, '[+-]?[0-9]+(,[0-9]+)*(\\.[0-9]+)?')
         THEN TRY_CAST(replace(t_price, ',', '') AS DECIMAL(38,10)) END AS r_price,
    CASE WHEN regexp_full_match(t_cost, '[+-]?[0-9]+(,[0-9]+)*(\\.[0-9]+)?')
         THEN TRY_CAST(replace(t_cost, ',', '') AS DECIMAL(38,10)) END AS r_cost,
    CASE WHEN regexp_full_match(t_stock, '[+-]?[0-9]+') THEN TRY_CAST(t_stock AS INTEGER) END AS r_stock
  FROM t
), r AS (
  SELECT *,
    CASE WHEN name IS NULL OR c_name = '' THEN 'blank name'
         WHEN r_price IS NULL OR regexp_matches(t_price, '^-.*[1-9]') OR TRY_CAST(round(r_price, 2) AS DECIMAL(10,2)) IS NULL THEN 'bad price'
         WHEN r_cost IS NULL OR regexp_matches(t_cost, '^-.*[1-9]') OR TRY_CAST(round(r_cost, 2) AS DECIMAL(10,2)) IS NULL THEN 'bad cost'
         WHEN r_stock IS NULL OR r_stock < 0 THEN 'bad stock' END AS reason
  FROM v
)
SELECT event_id, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL THEN c_name END AS name,
  CASE WHEN reason IS NULL THEN coalesce(regexp_replace(description, '^{_WS}+|{_WS}+$', '', 'g'), '') END AS description,
  CASE WHEN reason IS NULL THEN CAST(round(r_price, 2) AS DECIMAL(10,2)) END AS price,
  CASE WHEN reason IS NULL THEN CAST(round(r_cost, 2) AS DECIMAL(10,2)) END AS cost_price,
  CASE WHEN reason IS NULL THEN r_stock END AS stock_quantity,
  CASE WHEN reason IS NULL THEN coalesce(regexp_replace(barcode, '^{_WS}+|{_WS}+$', '', 'g'), '') END AS barcode,
  CASE WHEN reason IS NULL THEN coalesce(is_active, true) END AS is_active,
  CASE WHEN reason IS NULL THEN category_id END AS category_id
FROM r"""

VALID_FORMS_SQL = "WITH vf AS (" + VALIDATE_PRODUCTS_SQL + """
), forms AS (
  SELECT vf.*, e.ts, e.action, e.product_id
  FROM vf JOIN (SELECT DISTINCT event_id, ts, action, product_id FROM catalog_edits) e USING (event_id)
)"""

INSERT_PRODUCTS_SQL = VALID_FORMS_SQL + """
SELECT event_id,
       (SELECT max(product_id) FROM pos_products) + row_number() OVER (ORDER BY ts, event_id) AS product_id,
       name, description, price, cost_price, stock_quantity, barcode, category_id, is_active
FROM forms WHERE action = 'insert' AND valid"""

UPDATE_PRODUCTS_SQL = VALID_FORMS_SQL + """, last AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM forms WHERE action = 'update' AND valid AND product_id IN (SELECT product_id FROM pos_products)
)
SELECT product_id, name, description, price, cost_price, stock_quantity, barcode, category_id, is_active
FROM last WHERE rn = 1"""

SOFT_DELETE_PRODUCTS_SQL = """
WITH req AS (SELECT DISTINCT product_id FROM catalog_edits WHERE action = 'delete' AND product_id IS NOT NULL)
SELECT r.product_id,
       r.product_id IN (SELECT product_id FROM pos_products)
         AND r.product_id NOT IN (SELECT product_id FROM order_lines) AS deleted,
       CASE WHEN r.product_id NOT IN (SELECT product_id FROM pos_products) THEN 'unknown product'
            WHEN r.product_id IN (SELECT product_id FROM order_lines) THEN 'has orders' END AS reason
FROM req r"""

APPLY_PRODUCT_EDITS_SQL = VALID_FORMS_SQL + """, last_upd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, event_id DESC) AS rn
    FROM forms WHERE action = 'update' AND valid AND product_id IN (SELECT product_id FROM pos_products)
  ) WHERE rn = 1
), last_del AS (
  SELECT * FROM (
    SELECT product_id, ts, event_id,
           row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT event_id, ts, product_id FROM catalog_edits WHERE action = 'delete') d
    WHERE product_id IN (SELECT product_id FROM pos_products)
      AND product_id NOT IN (SELECT product_id FROM order_lines)
  ) WHERE rn = 1
), inserted AS (
  SELECT (SELECT max(product_id) FROM pos_products) + row_number() OVER (ORDER BY ts, event_id) AS product_id,
         name, description, price, cost_price, stock_quantity, barcode, category_id, is_active
  FROM forms WHERE action = 'insert' AND valid
)
SELECT p.product_id,
       CASE WHEN u.product_id IS NULL THEN p.name ELSE u.name END AS name,
       CASE WHEN u.product_id IS NULL THEN p.description ELSE u.description END AS description,
       CASE WHEN u.product_id IS NULL THEN p.price ELSE u.price END AS price,
       CASE WHEN u.product_id IS NULL THEN p.cost_price ELSE u.cost_price END AS cost_price,
       CASE WHEN u.product_id IS NULL THEN p.stock_quantity ELSE u.stock_quantity END AS stock_quantity,
       CASE WHEN u.product_id IS NULL THEN p.barcode ELSE u.barcode END AS barcode,
       CASE WHEN u.product_id IS NULL THEN p.category_id ELSE u.category_id END AS category_id,
       CASE WHEN d.product_id IS NOT NULL
                 AND (u.product_id IS NULL OR d.ts > u.ts OR (d.ts = u.ts AND d.event_id > u.event_id)) THEN false
            WHEN u.product_id IS NULL THEN p.is_active ELSE u.is_active END AS is_active
FROM pos_products p
LEFT JOIN last_upd u ON u.product_id = p.product_id
LEFT JOIN last_del d ON d.product_id = p.product_id
UNION ALL
SELECT * FROM inserted"""

STOCK_REPORT_EXPORT_SQL = """
WITH c AS (""" + PRODUCT_CATALOG_SQL + """)
SELECT CAST(product_id AS VARCHAR) AS ProductID, name AS Name, description AS Description,
       CAST(price AS VARCHAR) AS Price, coalesce(CAST(cost_price AS VARCHAR), '') AS CostPrice,
       CAST(stock_quantity AS VARCHAR) AS StockQuantity,
       CASE WHEN stock_quantity <= 0 THEN 'OUT OF STOCK'
            WHEN stock_quantity <= 3 THEN 'VERY LOW (' || stock_quantity || ')'
            WHEN stock_quantity <= 10 THEN 'LOW (' || stock_quantity || ')'
            ELSE 'IN STOCK (' || stock_quantity || ')' END AS Status,
       barcode AS Barcode, category_name AS Category, CASE WHEN is_active THEN 'True' ELSE 'False' END AS IsActive
FROM c"""
