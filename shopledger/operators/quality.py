"""Table rule checks, reference seeding and the cleaning of raw order lines.

The shop database declares keys, unique and not-null columns, text lengths, a
role check and foreign keys. Parquet enforces none of them, so
:func:`constraint_violations` finds the rows that break them, as one
distributed job over all tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.text import name_key
from shopledger.operators.spread import spread, tasks_for

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]

# First (key) column of each table.
KEYS = {
    "pos_categories": "category_id",
    "pos_products": "product_id",
    "pos_orders": "order_id",
    "order_lines": "order_item_id",
    "pos_users": "user_id",
}

# Columns that may not be NULL, per table.
NOT_NULL = {
    "pos_categories": ["name"],
    "pos_products": ["name", "price"],
    "pos_orders": ["order_number", "subtotal", "tax_amount", "total_amount", "payment_method"],
    "order_lines": ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price"],
    "pos_users": ["username", "role"],
}

# Longest allowed text, in characters, per table and column.
MAX_LENGTH = {
    "pos_categories": {"name": 100, "description": 255},
    "pos_products": {"name": 100, "description": 255, "barcode": 50},
    "pos_orders": {"order_number": 50, "payment_method": 20},
    "pos_users": {"username": 50},
}

# Columns whose values must be unique once case and trailing spaces are ignored.
UNIQUE = {"pos_orders": "order_number", "pos_users": "username"}

# Columns that name a row of another table.
PARENTS = {
    "pos_products": {"category_id": "pos_categories"},
    "order_lines": {"order_id": "pos_orders", "product_id": "pos_products"},
}

ROLES = ("Cashier", "Manager", "Admin")


def _broken(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """One row per row of ``df`` and rule whose condition, that of a broken rule, holds for it."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), F.explode(names).alias("rule"), F.col(KEYS[table]).cast("string").alias("row_key"))


def _row_rules(table: str) -> dict[str, Column]:
    """Conditions that a single row breaks by itself."""
    rules = {f"not_null:{c}": F.col(c).isNull() for c in NOT_NULL.get(table, [])}
    rules |= {f"length:{c}": F.length(c) > limit for c, limit in MAX_LENGTH.get(table, {}).items()}
    if table == "pos_users":
        rules["check:role"] = ~name_key(F.col("role")).isin(*[r.lower() for r in ROLES])
    return rules


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule, row_key) breaking a rule of the shop schema.

    A table is read once for the rules on single rows, once for its keys, and
    once each for unique columns and for its parents. Keys are compared by as
    many tasks as the table needs.
    """
    parts = []
    tasks = {table: tasks_for(tables[table]) for table in KEYS}
    for table, key in KEYS.items():
        df = tables[table]
        parts.append(_broken(df, table, _row_rules(table)))
        repeated = spread(df.select(key), tasks[table], key).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
        parts.append(_broken(repeated, table, {"primary_key": F.lit(True)}))
        if table in UNIQUE:
            col = UNIQUE[table]
            names = df.filter(F.col(col).isNotNull()).select(name_key(F.col(col)).alias("_k"))
            shared = (
                spread(names, tasks[table], "_k").groupBy("_k")
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("_k")
            )
            involved = df.join(shared, name_key(F.col(col)) == F.col("_k"), "left_semi")
            parts.append(_broken(involved, table, {f"unique:{col}": F.lit(True)}))
    for table, parents in PARENTS.items():
        df = tables[table]
        for col, parent in parents.items():
            known = spread(tables[parent].select(col), tasks[table], col).distinct().withColumn(f"_has_{col}", F.lit(True))
            df = df.join(known, col, "left")
        parts.append(_broken(df, table, {
            f"foreign_key:{col}": F.col(col).isNotNull() & F.col(f"_has_{col}").isNull() for col in parents}))
    return reduce(DataFrame.unionByName, parts).distinct()


# --------------------------------------------------------------------------- seeding

# Default rows the shop creates on first start: users (username, role) and
# categories (name, description), in this order.
SEED_USERS = [("admin", "Admin"), ("cashier", "Cashier")]
SEED_CATEGORIES = [
    ("Beverages", "Soft drinks, coffee, tea, beer, milk"),
    ("Food", "Bread, cereals, rice, pasta, noodles"),
    ("Snacks", "Chips, cookies, crackers, nuts"),
]
SENTINEL_CATEGORY = "Beverages"


def _numbered(spark: SparkSession, rows: list[tuple], cols: str) -> DataFrame:
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"seq int, {cols}")


def seed_missing(users: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    """Default users and categories that are missing, with fresh ids.

    Each user is added when no username equals it ignoring case and trailing
    spaces; the categories are added together only when no category is named
    like the sentinel 'Beverages'. New ids continue from the table's largest id
    in the listed order. Returns the rows to add per table.
    """
    spark = users.sparkSession
    seeds = _numbered(spark, SEED_USERS, "username string, role string")
    missing = seeds.join(users.select(name_key(F.col("username")).alias("_k")),
                         name_key(F.col("username")) == F.col("_k"), "left_anti")
    user_base = users.agg(F.max("user_id")).first()[0] or 0
    new_users = missing.select(
        (F.lit(user_base) + F.row_number().over(Window.orderBy("seq"))).cast("bigint").alias("user_id"),
        "username", "role", F.lit(True).alias("is_active"), F.lit(None).cast("timestamp_ntz").alias("created_date"),
    )
    has_sentinel = categories.filter(name_key(F.col("name")) == SENTINEL_CATEGORY.lower()).limit(1).count() > 0
    cat_seeds = _numbered(spark, [] if has_sentinel else SEED_CATEGORIES, "name string, description string")
    cat_base = categories.agg(F.max("category_id")).first()[0] or 0
    new_categories = cat_seeds.select(
        (F.lit(cat_base) + F.row_number().over(Window.orderBy("seq"))).cast("bigint").alias("category_id"),
        "name", "description", F.lit(True).alias("is_active"),
    )
    return {"pos_users": new_users, "pos_categories": new_categories}


def seeded_rows(added: dict[str, DataFrame]) -> DataFrame:
    """The added rows in one listing: table_name, id, name, role_or_description."""
    users = added["pos_users"].select(
        F.lit("pos_users").alias("table_name"), F.col("user_id").alias("id"),
        F.col("username").alias("name"), F.col("role").alias("role_or_description"))
    cats = added["pos_categories"].select(
        F.lit("pos_categories").alias("table_name"), F.col("category_id").alias("id"),
        "name", F.col("description").alias("role_or_description"))
    return users.unionByName(cats)


# --------------------------------------------------------------------------- line cleaning


def clean_order_lines(order_lines: DataFrame, orders: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Split raw lines (copies once) into clean lines with their order month and a quarantine.

    A line is kept when its order and its product exist; otherwise it is
    quarantined with reason 'unknown order' (checked first) or 'unknown product'.
    """
    lines = order_lines.dropDuplicates(["order_item_id"])
    o = orders.select("order_id", F.lit(True).alias("_order"),
                      F.trunc(F.col("created_date").cast("date"), "month").alias("order_month"))
    p = products.select("product_id", F.lit(True).alias("_product"))
    checked = lines.join(o, "order_id", "left").join(p, "product_id", "left")
    reason = F.when(F.col("_order").isNull(), F.lit("unknown order")).when(F.col("_product").isNull(), F.lit("unknown product"))
    checked = checked.withColumn("reason", reason)
    cols = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price"]
    return {
        "order_lines": checked.filter(F.col("reason").isNull()).select(*cols, "order_month"),
        "quarantine": checked.filter(F.col("reason").isNotNull()).select(*cols, "reason"),
    }


# --------------------------------------------------------------------------- DuckDB statements

CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'pos_categories' AS table_name, 'primary_key' AS rule, CAST(category_id AS VARCHAR) AS row_key
    FROM pos_categories GROUP BY category_id HAVING count(*) > 1
  UNION ALL SELECT 'pos_products', 'primary_key', CAST(product_id AS VARCHAR) FROM pos_products GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'pos_orders', 'primary_key', CAST(order_id AS VARCHAR) FROM pos_orders GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'order_lines', 'primary_key', CAST(order_item_id AS VARCHAR) FROM order_lines GROUP BY order_item_id HAVING count(*) > 1
  UNION ALL SELECT 'pos_users', 'primary_key', CAST(user_id AS VARCHAR) FROM pos_users GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT 'pos_categories', 'not_null:name', CAST(category_id AS VARCHAR) FROM pos_categories WHERE name IS NULL
  UNION ALL SELECT 'pos_products', 'not_null:name', CAST(product_id AS VARCHAR) FROM pos_products WHERE name IS NULL
  UNION ALL SELECT 'pos_products', 'not_null:price', CAST(product_id AS VARCHAR) FROM pos_products WHERE price IS NULL
  UNION ALL SELECT 'pos_orders', 'not_null:order_number', CAST(order_id AS VARCHAR) FROM pos_orders WHERE order_number IS NULL
  UNION ALL SELECT 'pos_orders', 'not_null:subtotal', CAST(order_id AS VARCHAR) FROM pos_orders WHERE subtotal IS NULL
  UNION ALL SELECT 'pos_orders', 'not_null:tax_amount', CAST(order_id AS VARCHAR) FROM pos_orders WHERE tax_amount IS NULL
  UNION ALL SELECT 'pos_orders', 'not_null:total_amount', CAST(order_id AS VARCHAR) FROM pos_orders WHERE total_amount IS NULL
  UNION ALL SELECT 'pos_orders', 'not_null:payment_method', CAST(order_id AS VARCHAR) FROM pos_orders WHERE payment_method IS NULL
  UNION ALL SELECT 'order_lines', 'not_null:' || c, CAST(order_item_id AS VARCHAR) FROM (
      SELECT order_item_id, unnest(['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'total_price']) AS c,
             unnest([order_item_id IS NULL, order_id IS NULL, product_id IS NULL, quantity IS NULL, unit_price IS NULL, total_price IS NULL]) AS is_null
      FROM order_lines) WHERE is_null
  UNION ALL SELECT 'pos_users', 'not_null:username', CAST(user_id AS VARCHAR) FROM pos_users WHERE username IS NULL
  UNION ALL SELECT 'pos_users', 'not_null:role', CAST(user_id AS VARCHAR) FROM pos_users WHERE role IS NULL
  UNION ALL SELECT 'pos_categories', 'length:name', CAST(category_id AS VARCHAR) FROM pos_categories WHERE length(name) > 100
  UNION ALL SELECT 'pos_categories', 'length:description', CAST(category_id AS VARCHAR) FROM pos_categories WHERE length(description) > 255
  UNION ALL SELECT 'pos_products', 'length:name', CAST(product_id AS VARCHAR) FROM pos_products WHERE length(name) > 100
  UNION ALL SELECT 'pos_products', 'length:description', CAST(product_id AS VARCHAR) FROM pos_products WHERE length(description) > 255
  UNION ALL SELECT 'pos_products', 'length:barcode', CAST(product_id AS VARCHAR) FROM pos_products WHERE length(barcode) > 50
  UNION ALL SELECT 'pos_orders', 'length:order_number', CAST(order_id AS VARCHAR) FROM pos_orders WHERE length(order_number) > 50
  UNION ALL SELECT 'pos_orders', 'length:payment_method', CAST(order_id AS VARCHAR) FROM pos_orders WHERE length(payment_method) > 20
  UNION ALL SELECT 'pos_users', 'length:username', CAST(user_id AS VARCHAR) FROM pos_users WHERE length(username) > 50
  UNION ALL SELECT 'pos_orders', 'unique:order_number', CAST(order_id AS VARCHAR) FROM pos_orders
      WHERE lower(rtrim(order_number)) IN (SELECT lower(rtrim(order_number)) FROM pos_orders GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'pos_users', 'unique:username', CAST(user_id AS VARCHAR) FROM pos_users
      WHERE lower(rtrim(username)) IN (SELECT lower(rtrim(username)) FROM pos_users GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'pos_users', 'check:role', CAST(user_id AS VARCHAR) FROM pos_users
      WHERE role IS NOT NULL AND lower(rtrim(role)) NOT IN ('cashier', 'manager', 'admin')
  UNION ALL SELECT 'pos_products', 'foreign_key:category_id', CAST(product_id AS VARCHAR) FROM pos_products
      WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM pos_categories)
  UNION ALL SELECT 'order_lines', 'foreign_key:order_id', CAST(order_item_id AS VARCHAR) FROM order_lines
      WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM pos_orders)
  UNION ALL SELECT 'order_lines', 'foreign_key:product_id', CAST(order_item_id AS VARCHAR) FROM order_lines
      WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM pos_products)
)"""

LOAD_CLEAN_ORDER_LINES_SQL = """
SELECT l.*, CAST(date_trunc('month', o.created_date) AS DATE) AS order_month
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN pos_orders o ON o.order_id = l.order_id
WHERE l.product_id IN (SELECT product_id FROM pos_products)"""

SEED_REFERENCE_ROWS_SQL = """
WITH seeds(seq, name, role) AS (VALUES (1, 'admin', 'Admin'), (2, 'cashier', 'Cashier')),
missing AS (SELECT * FROM seeds WHERE name NOT IN (SELECT lower(rtrim(username)) FROM pos_users)),
cats(seq, name, description) AS (VALUES
  (1, 'Beverages', 'Soft drinks, coffee, tea, beer, milk'),
  (2, 'Food', 'Bread, cereals, rice, pasta, noodles'),
  (3, 'Snacks', 'Chips, cookies, crackers, nuts'))
SELECT 'pos_users' AS table_name,
       (SELECT max(user_id) FROM pos_users) + row_number() OVER (ORDER BY seq) AS id, name, role AS role_or_description
FROM missing
UNION ALL
SELECT 'pos_categories', (SELECT max(category_id) FROM pos_categories) + seq, name, description
FROM cats WHERE NOT EXISTS (SELECT 1 FROM pos_categories WHERE lower(rtrim(name)) = 'beverages')"""
