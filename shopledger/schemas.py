"""Fixed schemas of the shop tables and feeds.

Tables are always read with these schemas, never inferred, so that a file
with a drifted type fails loudly instead of changing a report silently.
Money is ``decimal(10,2)``; clock values have no time zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
RATIO = T.DecimalType(20, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORIES = _struct(
    ("category_id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("is_active", T.BooleanType()),
)

USERS = _struct(
    ("user_id", T.LongType()),
    ("username", T.StringType()),
    ("role", T.StringType()),
    ("is_active", T.BooleanType()),
    ("created_date", T.TimestampNTZType()),
)

PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("price", MONEY),
    ("cost_price", MONEY),
    ("stock_quantity", T.IntegerType()),
    ("barcode", T.StringType()),
    ("category_id", T.LongType()),
    ("is_active", T.BooleanType()),
)

ORDERS = _struct(
    ("order_id", T.LongType()),
    ("order_number", T.StringType()),
    ("subtotal", MONEY),
    ("tax_amount", MONEY),
    ("discount_amount", MONEY),
    ("total_amount", MONEY),
    ("payment_method", T.StringType()),
    ("created_date", T.TimestampNTZType()),
    ("user_id", T.LongType()),
)

ORDER_LINES = _struct(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("total_price", MONEY),
)

ORDER_REQUESTS = _struct(
    ("event_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("body", T.StringType()),
)

CATALOG_EDITS = _struct(
    ("event_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("action", T.StringType()),
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("price", T.StringType()),
    ("cost_price", T.StringType()),
    ("stock_quantity", T.StringType()),
    ("barcode", T.StringType()),
    ("is_active", T.BooleanType()),
    ("category_id", T.LongType()),
)

STOCK_MOVES = _struct(
    ("event_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
    ("product_id", T.LongType()),
    ("op", T.StringType()),
    ("quantity", T.IntegerType()),
)

TILL_EVENTS = _struct(
    ("event_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("cart_id", T.LongType()),
    ("product_id", T.LongType()),
    ("op", T.StringType()),
)

TILL_PAYMENTS = _struct(
    ("payment_id", T.LongType()),
    ("cart_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("payment_method", T.StringType()),
)

TILL_PAYMENT_USERS = _struct(
    ("payment_id", T.LongType()),
    ("user_id", T.LongType()),
)

CART_LINES = _struct(
    ("cart_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("unit_price", MONEY),
    ("quantity", T.IntegerType()),
    ("total_price", MONEY),
)

TABLES: dict[str, T.StructType] = {
    "pos_categories": CATEGORIES,
    "pos_users": USERS,
    "pos_products": PRODUCTS,
    "pos_orders": ORDERS,
    "order_lines": ORDER_LINES,
    "order_requests": ORDER_REQUESTS,
    "catalog_edits": CATALOG_EDITS,
    "stock_moves": STOCK_MOVES,
    "till_events": TILL_EVENTS,
    "till_payments": TILL_PAYMENTS,
    "till_payment_users": TILL_PAYMENT_USERS,
}

# Feeds whose rows may be delivered more than once; a repeated key is an exact copy.
DELIVERY_KEYS: dict[str, str] = {
    "order_lines": "order_item_id",
    "order_requests": "event_id",
    "catalog_edits": "event_id",
    "stock_moves": "event_id",
    "till_events": "event_id",
}

PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]
ORDER_COLUMNS = [f.name for f in ORDERS.fields]
