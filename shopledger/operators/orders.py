"""Order-service intake and receipts.

The order service receives JSON requests: a header with amounts, a payment
method, a user and a list of items. The binder matches field names regardless
of case, reads absent or null amounts and user as 0, and refuses a request whose
body is not a JSON object, whose item list is absent or null, or whose item has a
ProductId or Quantity that is not an integer. Intake then refuses requests naming
unknown products or an invalid payment method, and appends the rest with the
caller's amounts (stock is neither checked nor changed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.money import format_money
from shopledger.operators.keys import append_sequence
from shopledger.operators.reports import distinct_lines

MAX_PAYMENT_METHOD = 20

ITEM_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("total_price", T.DecimalType(10, 2)),
    ])
)

_INTEGER_TEXT = r"^-?[0-9]+$"


def _pick_fields(obj: Column, names: list[str]) -> Column:
    """One pass over a JSON object's entries: each wanted field matched ignoring case.

    Returns a struct with the text value of each field (the last match wins) and
    ``has_<name>`` telling whether the field is present at all.
    """
    init = F.struct(
        *[F.lit(None).cast("string").alias(n) for n in names],
        *[F.lit(False).alias(f"has_{n}") for n in names],
    )

    def step(acc: Column, entry: Column) -> Column:
        key = F.lower(entry["key"])
        return F.struct(
            *[F.when(key == F.lit(n), entry["value"]).otherwise(acc[n]).alias(n) for n in names],
            *[(acc[f"has_{n}"] | (key == F.lit(n))).alias(f"has_{n}") for n in names],
        )

    return F.aggregate(F.map_entries(obj), init, step)


def _amount(text: Column) -> Column:
    """An amount: absent or null as 0, rounded once to cents half away from zero; NULL if the column cannot hold it."""
    return F.when(text.isNull(), F.lit(0).cast("decimal(10,2)")).otherwise(text.try_cast("decimal(10,2)"))


def _json_object(body: Column) -> Column:
    """The fields of a JSON object, NULL if the text is anything else or goes on behind the object.

    The text is read as one field of a larger object, whose last field is found only if the text ends where its object
    does, and as the one element of a list, since further fields behind the object would fit into the larger one.
    """
    whole = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "body map<string,string>, end int")
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    return F.when((whole["end"] == 1) & alone, whole["body"])


def _integer(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


HEADER_FIELDS = ["userid", "subtotal", "taxamount", "discountamount", "totalamount", "paymentmethod", "orderitems"]
ITEM_FIELDS = ["productid", "quantity", "unitprice", "totalprice"]


def parse_order_requests(requests: DataFrame) -> DataFrame:
    """Parse request bodies into a header and an item list, marking binder refusals.

    Columns: event_id, ts, ok, reason, user_id, subtotal, tax_amount,
    discount_amount, total_amount, payment_method, items (in list order).
    Refused rows carry NULL values.
    """
    reqs = requests.dropDuplicates(["event_id"])
    doc = _json_object(F.col("body"))
    header = reqs.select("event_id", "ts", doc.alias("_doc")).select(
        "event_id", "ts", F.col("_doc").isNull().alias("_malformed"), _pick_fields(F.col("_doc"), HEADER_FIELDS).alias("h"))
    raw_items = F.from_json(F.col("h.orderitems"), "array<map<string,string>>")
    fields = header.select(
        "event_id", "ts", "_malformed",
        F.coalesce(F.col("h.userid").try_cast("bigint"), F.lit(0).cast("bigint")).alias("user_id"),
        _amount(F.col("h.subtotal")).alias("subtotal"),
        _amount(F.col("h.taxamount")).alias("tax_amount"),
        _amount(F.col("h.discountamount")).alias("discount_amount"),
        _amount(F.col("h.totalamount")).alias("total_amount"),
        F.col("h.paymentmethod").alias("payment_method"),
        F.col("h.orderitems").alias("_items_text"),
        F.transform(raw_items, lambda it: F.when(it.isNotNull(), _pick_fields(it, ITEM_FIELDS))).alias("_picked"),
    )

    def item_struct(p: Column) -> Column:
        pid = F.when(p["has_productid"], _integer(p["productid"], "bigint")).otherwise(F.lit(0).cast("bigint"))
        qty = F.when(p["has_quantity"], _integer(p["quantity"], "int")).otherwise(F.lit(0))
        return F.struct(
            pid.alias("product_id"), qty.alias("quantity"),
            _amount(p["unitprice"]).alias("unit_price"), _amount(p["totalprice"]).alias("total_price"),
        )

    with_items = fields.withColumn("_items", F.transform(F.col("_picked"), item_struct))
    bad_item = (
        (F.col("_items_text").isNotNull() & F.col("_picked").isNull())
        | F.exists(F.col("_picked"), lambda p: p.isNull())
        | F.exists(F.col("_items"), lambda it: it["product_id"].isNull() | it["quantity"].isNull())
    )
    amounts = [F.col(c) for c in ("subtotal", "tax_amount", "discount_amount", "total_amount")]
    bad_amount = F.exists(F.array(*amounts), lambda a: a.isNull()) | F.exists(
        F.col("_items"), lambda it: it["unit_price"].isNull() | it["total_price"].isNull())
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(F.col("_items_text").isNull(), F.lit("missing items"))
        .when(bad_item, F.lit("bad item"))
        .when(bad_amount, F.lit("bad amount"))
    )
    decided = with_items.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return decided.select(
        "event_id", "ts", ok.alias("ok"), "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in
          ("user_id", "subtotal", "tax_amount", "discount_amount", "total_amount", "payment_method")],
        F.when(ok, F.col("_items")).cast(ITEM_TYPE).alias("items"),
    )


PARSED_COLUMNS = [
    "event_id", "ok", "reason", "user_id", "subtotal", "tax_amount", "discount_amount",
    "total_amount", "payment_method", "items",
]


def order_number(ts: Column, order_id: Column) -> Column:
    """``ORD-yyyyMMdd-HHmmss-<order id in lower-case hex, at least 8 digits>``."""
    h = F.lower(F.hex(order_id))
    padded = F.when(F.length(h) >= 8, h).otherwise(F.lpad(h, 8, "0"))
    return F.concat(F.lit("ORD-"), F.date_format(ts, "yyyyMMdd-HHmmss"), F.lit("-"), padded)


def decide_order_requests(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Add intake refusals ('unknown product', 'bad payment method') to parsed requests.

    Items are exploded and anti-joined with the products, so the check is a
    distributed join however long the item lists are. The parsed requests are
    checkpointed first: parsing is the expensive step and every later step
    (the item check, the join back, the id assignment) reads the stored result
    instead of parsing again.
    """
    parsed = parsed.checkpoint(eager=True)
    items = parsed.select("event_id", F.explode("items").alias("it")).select(
        "event_id", F.col("it.product_id").alias("product_id")
    )
    unknown = (
        items.join(products.select("product_id"), "product_id", "left_anti")
        .select("event_id").distinct().withColumn("_unknown", F.lit(True))
    )
    joined = parsed.join(unknown, "event_id", "left")
    reason = (
        F.when(~F.col("ok"), F.col("reason"))
        .when(F.col("_unknown"), F.lit("unknown product"))
        .when(F.col("payment_method").isNull() | (F.length("payment_method") > MAX_PAYMENT_METHOD),
              F.lit("bad payment method"))
    )
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_unknown", "ok")


def ingest_orders(parsed: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Decide every request and give accepted ones fresh order ids in (ts, event_id) order.

    Columns: the parsed columns plus accepted, reason, line_count and order_id
    (both NULL if refused) and order_number.
    """
    decided = decide_order_requests(parsed, products)
    accepted = decided.filter(F.col("accepted"))
    base = orders.agg(F.max("order_id")).first()[0] or 0
    numbered = append_sequence(accepted.select("event_id", "ts"), ["ts", "event_id"], "order_id", start=base + 1)
    result = decided.join(numbered.select("event_id", "order_id"), "event_id", "left")
    return result.select(
        "*",
        F.when(F.col("accepted"), F.size("items")).alias("line_count"),
        F.when(F.col("accepted"), order_number(F.col("ts"), F.col("order_id"))).alias("order_number"),
    )


def intake_outputs(decided: DataFrame, order_lines: DataFrame) -> dict[str, DataFrame]:
    """Orders and order lines to append, and refused requests, from decided requests."""
    accepted = decided.filter(F.col("accepted"))
    new_orders = accepted.select(
        "event_id", "order_id", "order_number", "subtotal", "tax_amount", "discount_amount", "total_amount",
        "payment_method", F.col("ts").alias("created_date"), "user_id",
    )
    items = accepted.select("order_id", F.posexplode("items").alias("pos", "it")).select(
        "order_id", "pos", "it.product_id", "it.quantity", "it.unit_price", "it.total_price"
    )
    base = order_lines.agg(F.max("order_item_id")).first()[0] or 0
    new_lines = append_sequence(items, ["order_id", "pos"], "order_item_id", start=base + 1).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price"
    ).cache()
    refused = decided.filter(~F.col("accepted")).select("event_id", "ts", "reason")
    return {"orders": new_orders, "order_lines": new_lines, "refused": refused}


# --------------------------------------------------------------------------- receipts

RULE = "=" * 20


def render_receipts(orders: DataFrame, order_lines: DataFrame, products: DataFrame, title: str = "SHOP RECEIPT") -> DataFrame:
    """Receipt text per order: header, two text lines per item, amounts, payment, thanks."""
    lines = distinct_lines(order_lines).join(products.select("product_id", "name"), "product_id")
    item_text = F.concat(
        F.col("name"), F.lit(" x"), F.col("quantity").cast("string"), F.lit("\n"), format_money(F.col("total_price"))
    )
    per_order = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("order_item_id", item_text.alias("text")))).alias("_items")
    )
    body = F.array_join(F.transform(F.col("_items"), lambda x: x["text"]), "\n")
    header = F.concat_ws(
        "\n",
        F.lit(title), F.lit(RULE),
        F.concat(F.lit("Date: "), F.coalesce(F.date_format("created_date", "yyyy-MM-dd HH:mm:ss"), F.lit(""))),
        F.concat(F.lit("Order#: "), F.col("order_number")),
        F.lit(RULE),
    )
    footer = F.concat_ws(
        "\n",
        F.lit(RULE),
        F.concat(F.lit("Subtotal: "), format_money(F.col("subtotal"))),
        F.concat(F.lit("Tax: "), format_money(F.col("tax_amount"))),
        F.concat(F.lit("Total: "), format_money(F.col("total_amount"))),
        F.concat(F.lit("Payment: "), F.col("payment_method")),
        F.lit(RULE),
        F.lit("Thank you!"),
    )
    receipt = F.when(F.size(F.col("_items")) > 0, F.concat_ws("\n", header, body, footer)).otherwise(
        F.concat_ws("\n", header, footer)
    )
    return orders.join(per_order, "order_id", "left").select(
        "order_id", receipt.alias("receipt")
    )
