"""Sales and profit reports over a period.

Every report starts from the orders whose ``created_date`` falls in the period
(see :class:`shopledger.functions.period.Period`). Line-based reports join the
period's orders to their lines and the lines' current products.

Plan shape: the fact table (order lines) is joined with the period's orders
first and shuffled once, on ``order_id``, to drop repeated deliveries. Line
reports then aggregate per product with map-side partial aggregation (so a hot
product costs nothing extra) and only the per-product result meets the
product table. Products that share a name are merged on
:func:`shopledger.functions.text.name_key` after that, on a table no larger than
the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import average, money_sum, percentage
from shopledger.functions.period import PRESET_DAYS, Period
from shopledger.functions.text import name_key
from shopledger.operators.spread import spread, tasks_for
from shopledger.schemas import MONEY_SUM, RATIO

LINE_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price"]


# --------------------------------------------------------------------------- filters and joins


def orders_in_period(orders: DataFrame, period: Period) -> DataFrame:
    """Orders created in the period, all columns unchanged; NULL dates fall out."""
    return orders.filter(period.contains(F.col("created_date")))


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with repeated deliveries (same ``order_item_id``) kept once.

    Copies share their ``order_id``. The de-duplication is an aggregation with
    a map-side partial step, so even a group of copies holding a large share
    of the table collapses to one row per input partition before the shuffle.
    """
    return order_lines.dropDuplicates(["order_id", "order_item_id"])


def _period_lines(orders: DataFrame, order_lines: DataFrame, period: Period, order_cols: list[str],
                  tasks: int) -> DataFrame:
    """Lines of the period's orders, copies once.

    The join comes first; copies share their order_id, so the de-duplication
    after a sort-merge join on order_id reuses its partitioning, and after a
    broadcast join it shuffles only the period's lines. Large tables are dealt
    to ``tasks`` tasks, as each keeps its lines in a hash table.
    """
    o = orders_in_period(orders, period).select("order_id", *order_cols)
    return spread(order_lines, tasks, "order_id").join(o, "order_id").dropDuplicates(["order_id", "order_item_id"])


def sales_lines(orders: DataFrame, order_lines: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Sold lines of the period with their order header and current product.

    Inner joins: lines of unknown orders or products drop out, inactive
    products stay, orders without lines do not appear.
    """
    lines = _period_lines(orders, order_lines, period, ["order_number", "created_date", "payment_method", "total_amount"],
                          tasks_for(order_lines))
    return lines.join(products.select("product_id", "name", "cost_price"), "product_id").select(
        "order_item_id", "order_id", "order_number", "created_date", "payment_method", "total_amount",
        "product_id", "name", "quantity", "unit_price", "total_price", "cost_price",
    )


def product_facts(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, period: Period, by_date: bool = False
) -> DataFrame:
    """Per product (and per sale date) sums over the period's lines, with product attributes.

    Columns: product_id, [sale_date], units, line_revenue (unit_price x quantity),
    order_revenue (the order total repeated on each line), line_count, name,
    cost_price, category_id. Lines of unknown products drop out.

    Per product and date there may be nearly as many sums as lines, so these are
    spread over as many tasks as the lines.
    """
    tasks = tasks_for(order_lines)
    lines = _period_lines(orders, order_lines, period, ["created_date", "total_amount"], tasks)
    known = products.select("product_id", "name", "cost_price", "category_id")
    keys = ["product_id"]
    if by_date:
        keys.append("sale_date")
        lines = spread(lines.withColumn("sale_date", F.to_date("created_date")), tasks, *keys)
        known = spread(known, tasks, "product_id")
    facts = lines.groupBy(*keys).agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("line_revenue"),
        F.sum("total_amount").alias("order_revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return facts.join(known, "product_id")


# --------------------------------------------------------------------------- order-total reports


def sales_summary(orders: DataFrame, period: Period) -> DataFrame:
    """Revenue, order count and rounded average order value; an empty period gives zeros."""
    return (
        orders_in_period(orders, period)
        .agg(F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("total_orders"))
        .select(
            F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
            F.col("total_orders"),
            average(F.col("s"), F.col("total_orders")).alias("avg_order_value"),
        )
    )


def daily_sales(orders: DataFrame, period: Period) -> DataFrame:
    """Order totals per calendar date, ascending; days without orders are absent."""
    return (
        orders_in_period(orders, period)
        .groupBy(F.to_date("created_date").alias("sale_date"))
        .agg(money_sum(F.col("total_amount")).alias("daily_sales"))
        .orderBy("sale_date")
    )


def hourly_sales(orders: DataFrame, period: Period) -> DataFrame:
    """Order totals per hour of day pooled over all dates, ascending."""
    return (
        orders_in_period(orders, period)
        .groupBy(F.hour("created_date").alias("hour"))
        .agg(money_sum(F.col("total_amount")).alias("hourly_sales"))
        .orderBy("hour")
    )


def payment_breakdown(orders: DataFrame, period: Period) -> DataFrame:
    """Count and amount per payment method, merging case and trailing-space variants."""
    return (
        orders_in_period(orders, period)
        .groupBy(name_key(F.col("payment_method")).alias("key"))
        .agg(
            F.min("payment_method").alias("payment_method"),
            F.count(F.lit(1)).alias("order_count"),
            money_sum(F.col("total_amount")).alias("amount"),
        )
        .drop("key")
    )


def payment_mix_by_day(orders: DataFrame, period: Period) -> DataFrame:
    """Count and amount per calendar date and payment method.

    The shown spelling of a method is its smallest one over the whole period,
    found on the small per-day result rather than with a window over orders.
    """
    per_day = (
        orders_in_period(orders, period)
        .groupBy(F.to_date("created_date").alias("sale_date"), name_key(F.col("payment_method")).alias("key"))
        .agg(
            F.min("payment_method").alias("day_spelling"),
            F.count(F.lit(1)).alias("order_count"),
            money_sum(F.col("total_amount")).alias("amount"),
        )
    )
    spelling = per_day.groupBy("key").agg(F.min("day_spelling").alias("payment_method"))
    return per_day.join(spelling, "key").select("sale_date", "payment_method", "order_count", "amount")


def sales_summary_by_preset(orders: DataFrame, today: str) -> DataFrame:
    """Sales summary for the daily, weekly, monthly and yearly presets ending ``today``.

    One scan: each order adds to the presets it falls in, then the four
    conditional sums are unpivoted into rows.
    """
    presets = [(name, Period.preset(name, today)) for name in PRESET_DAYS]
    widest = max((p for _, p in presets), key=lambda p: p.end.toordinal() - p.start.toordinal())
    scoped = orders_in_period(orders, widest)
    aggs = []
    for name, p in presets:
        inside = p.contains(F.col("created_date"))
        aggs.append(F.sum(F.when(inside, F.col("total_amount"))).alias(f"{name}_s"))
        aggs.append(F.count(F.when(inside, F.lit(1))).alias(f"{name}_n"))
    wide = scoped.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("preset"),
            F.lit(p.start.isoformat()).cast("date").alias("start_date"),
            F.lit(p.end.isoformat()).cast("date").alias("end_date"),
            F.col(f"{name}_s").alias("s"),
            F.col(f"{name}_n").alias("n"),
        )
        for name, p in presets
    ])
    return wide.select(F.inline(rows)).select(
        "preset", "start_date", "end_date",
        F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.col("n").alias("total_orders"),
        average(F.col("s"), F.col("n")).alias("avg_order_value"),
    )


# --------------------------------------------------------------------------- line reports


REVENUE_BASES = ("order_total_per_line", "line")


def _revenue_col(basis: str) -> str:
    if basis not in REVENUE_BASES:
        raise ValueError(f"revenue_basis must be one of {REVENUE_BASES}")
    return "order_revenue" if basis == "order_total_per_line" else "line_revenue"


def profit_summary(facts: DataFrame, revenue_basis: str = "order_total_per_line") -> DataFrame:
    """Revenue, cost, profit and margin over the period's lines.

    ``revenue_basis="order_total_per_line"`` sums each order's tax-inclusive
    total once per line, as the shop's report screen does; it overstates revenue
    for multi-line orders. ``"line"`` sums unit_price x quantity. Lines whose
    product has no cost leave cost and profit but stay in revenue.
    """
    rev = F.col(_revenue_col(revenue_basis))
    cost = F.col("cost_price") * F.col("units")
    agg = facts.agg(
        F.sum(rev).alias("revenue"),
        F.sum(cost).alias("cost"),
        F.sum(F.when(F.col("cost_price").isNotNull(), rev - cost)).alias("profit"),
    )
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM)
    profit = F.coalesce(F.col("profit"), F.lit(0)).cast(MONEY_SUM)
    return agg.select(
        revenue.alias("revenue"),
        F.coalesce(F.col("cost"), F.lit(0)).cast(MONEY_SUM).alias("cost"),
        profit.alias("profit"),
        F.when(revenue > 0, percentage(profit, revenue)).otherwise(F.lit(0)).cast(RATIO).alias("margin_pct"),
    )


def profit_trend(daily_facts: DataFrame, revenue_basis: str = "order_total_per_line") -> DataFrame:
    """The sums of :func:`profit_summary` per sale date, ascending.

    A date whose lines all lack cost has NULL cost and profit.
    """
    rev = F.col(_revenue_col(revenue_basis))
    cost = F.col("cost_price") * F.col("units")
    return (
        daily_facts.groupBy("sale_date")
        .agg(
            money_sum(rev).alias("revenue"),
            money_sum(cost).alias("cost"),
            money_sum(F.when(F.col("cost_price").isNotNull(), rev - cost)).alias("profit"),
        )
        .orderBy("sale_date")
    )


def _by_name(facts: DataFrame, *aggs: Column) -> DataFrame:
    return facts.groupBy(name_key(F.col("name")).alias("name_key")).agg(F.min("name").alias("name"), *aggs)


def top_products(facts: DataFrame, k: int = 10) -> DataFrame:
    """Best sellers by units, products sharing a name merged; ties by name key."""
    ranked = _by_name(facts, F.sum("units").alias("total_sold"))
    return ranked.orderBy(F.desc("total_sold"), F.asc("name_key")).limit(k).select("name", "total_sold")


def top_product(facts: DataFrame) -> DataFrame:
    """The single best seller; no row when nothing sold."""
    return top_products(facts, 1)


def best_margin_product(facts: DataFrame) -> DataFrame:
    """The name with the highest margin (not profit) on pre-tax line revenue.

    margin = 100 x (rev - cost) / rev; zero revenue or no known cost gives a
    NULL margin, ranked last and only then shown as 0.
    """
    per_name = _by_name(
        facts,
        F.sum("line_revenue").cast(MONEY_SUM).alias("rev"),
        F.sum(F.col("cost_price") * F.col("units")).cast(MONEY_SUM).alias("cost"),
    )
    scored = per_name.select(
        "name", "name_key",
        (F.col("rev") - F.col("cost")).cast(MONEY_SUM).alias("total_profit"),
        percentage(F.col("rev") - F.col("cost"), F.col("rev")).alias("margin"),
    )
    return (
        scored.orderBy(F.desc_nulls_last("margin"), F.asc("name_key"))
        .limit(1)
        .select("name", "total_profit", F.coalesce(F.col("margin"), F.lit(0)).cast(RATIO).alias("margin_pct"))
    )


def product_profitability(facts: DataFrame, k: int = 8) -> DataFrame:
    """The k names with the highest line profit; NULL-cost names rank last."""
    cost = F.col("cost_price") * F.col("units")
    per_name = _by_name(
        facts,
        money_sum(F.col("line_revenue")).alias("revenue"),
        money_sum(cost).alias("cost"),
        money_sum(F.when(F.col("cost_price").isNotNull(), F.col("line_revenue") - cost)).alias("profit"),
    )
    return (
        per_name.orderBy(F.desc_nulls_last("profit"), F.asc("name_key"))
        .limit(k)
        .select("name", "revenue", "cost", "profit")
    )


def sales_by_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, line revenue and profit per product category.

    Unknown or missing category ids become 0, 'Uncategorized'.
    """
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    cost = F.col("cost_price") * F.col("units")
    joined = facts.join(cats, "category_id", "left").select(
        F.when(F.col("category_name").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("category_id")).alias("category_id"),
        F.coalesce(F.col("category_name"), F.lit("Uncategorized")).alias("category_name"),
        "units", "line_revenue", "cost_price", cost.alias("cost"),
    )
    return joined.groupBy("category_id").agg(
        F.first("category_name").alias("category_name"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum(F.col("line_revenue")).alias("revenue"),
        money_sum(F.when(F.col("cost_price").isNotNull(), F.col("line_revenue") - F.col("cost"))).alias("profit"),
    )


# --------------------------------------------------------------------------- audits


def order_amount_audit(orders: DataFrame, order_lines: DataFrame, tax_rate: str = "0.08") -> DataFrame:
    """Orders whose stored amounts disagree with their lines or with the tax rule.

    issue is the first failing check: 'subtotal' (differs from the sum of line
    totals), 'tax' (not round(subtotal x rate, 2)), 'total' (not subtotal + tax -
    discount).
    """
    per_order = distinct_lines(order_lines).groupBy("order_id").agg(
        F.sum("total_price").alias("line_subtotal"), F.count(F.lit(1)).alias("line_count")
    )
    joined = orders.join(per_order, "order_id", "left").select(
        "order_id", "subtotal", "tax_amount", "total_amount", "discount_amount",
        F.coalesce(F.col("line_subtotal"), F.lit(0)).cast(MONEY_SUM).alias("line_subtotal"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    expected_tax = F.round(F.col("subtotal") * F.lit(tax_rate).cast("decimal(6,4)"), 2)
    expected_total = F.col("subtotal") + F.col("tax_amount") - F.coalesce(F.col("discount_amount"), F.lit(0))
    issue = (
        F.when(F.col("subtotal") != F.col("line_subtotal"), F.lit("subtotal"))
        .when(F.col("tax_amount") != expected_tax, F.lit("tax"))
        .when(F.col("total_amount") != expected_total, F.lit("total"))
    )
    return (
        joined.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select("order_id", "subtotal", "tax_amount", "total_amount", "line_subtotal", "line_count", "issue")
    )


def api_sales_by_user(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders taken through the order service (non-NULL user) per staff user."""
    per_user = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money_sum(F.col("total_amount")).alias("amount"),
            F.coalesce(money_sum(F.col("discount_amount")), F.lit(0).cast(MONEY_SUM)).alias("discount"),
        )
    )
    return per_user.join(users.select("user_id", "username", "role"), "user_id", "left").select(
        "user_id", "username", "role", "order_count", "amount", "discount"
    )


# --------------------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the shop tables, stated independently of the Spark
# plans above, for the default period 2023-01-01 .. 2024-12-31. Ratios are
# computed in integer cents so halves round the same way in both engines.

PERIOD_ORDERS_SQL = """
period_orders AS (
  SELECT * FROM pos_orders
  WHERE created_date >= TIMESTAMP '2023-01-01 00:00:00'
    AND created_date <= TIMESTAMP '2024-12-31 23:59:59'
)"""

PERIOD_LINES_SQL = PERIOD_ORDERS_SQL + """,
period_lines AS (
  SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.total_price,
         o.order_number, o.created_date, o.payment_method, o.total_amount,
         p.name, p.cost_price, p.category_id
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN period_orders o ON o.order_id = l.order_id
  JOIN pos_products p ON p.product_id = l.product_id
)"""

ORDERS_IN_PERIOD_SQL = "WITH" + PERIOD_ORDERS_SQL + "\nSELECT * FROM period_orders"

SALES_LINES_SQL = "WITH" + PERIOD_LINES_SQL + """
SELECT order_item_id, order_id, order_number, created_date, payment_method, total_amount,
       product_id, name, quantity, unit_price, total_price, cost_price
FROM period_lines"""

SALES_SUMMARY_SQL = "WITH" + PERIOD_ORDERS_SQL + """,
t AS (SELECT CAST(coalesce(sum(total_amount), 0) * 100 AS HUGEINT) AS c, count(*) AS n FROM period_orders)
SELECT CAST(c AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) :: DECIMAL(20,2) AS total_revenue,
       n AS total_orders,
       CAST(CAST(CASE WHEN n = 0 THEN 0 ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) END AS DECIMAL(38,0))
            * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS avg_order_value
FROM t"""

DAILY_SALES_SQL = "WITH" + PERIOD_ORDERS_SQL + """
SELECT CAST(created_date AS DATE) AS sale_date, CAST(sum(total_amount) AS DECIMAL(20,2)) AS daily_sales
FROM period_orders GROUP BY 1"""

HOURLY_SALES_SQL = "WITH" + PERIOD_ORDERS_SQL + """
SELECT CAST(hour(created_date) AS INTEGER) AS hour, CAST(sum(total_amount) AS DECIMAL(20,2)) AS hourly_sales
FROM period_orders GROUP BY 1"""

PAYMENT_BREAKDOWN_SQL = "WITH" + PERIOD_ORDERS_SQL + """
SELECT min(payment_method) AS payment_method, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount
FROM period_orders GROUP BY lower(rtrim(payment_method))"""

PAYMENT_MIX_BY_DAY_SQL = "WITH" + PERIOD_ORDERS_SQL + """,
spelling AS (SELECT lower(rtrim(payment_method)) AS k, min(payment_method) AS payment_method
             FROM period_orders GROUP BY 1)
SELECT CAST(o.created_date AS DATE) AS sale_date, s.payment_method, count(*) AS order_count,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS amount
FROM period_orders o JOIN spelling s ON s.k = lower(rtrim(o.payment_method))
GROUP BY 1, 2"""

SALES_SUMMARY_BY_PRESET_SQL = """
WITH presets(preset, start_date, end_date) AS (
  VALUES ('daily', DATE '2024-12-31', DATE '2024-12-31'),
         ('weekly', DATE '2024-12-24', DATE '2024-12-31'),
         ('monthly', DATE '2024-12-01', DATE '2024-12-31'),
         ('yearly', DATE '2024-01-01', DATE '2024-12-31')
), t AS (
  SELECT p.preset, p.start_date, p.end_date,
         CAST(coalesce(sum(o.total_amount), 0) * 100 AS HUGEINT) AS c, count(o.order_id) AS n
  FROM presets p LEFT JOIN pos_orders o
    ON o.created_date >= CAST(p.start_date AS TIMESTAMP)
   AND o.created_date <= CAST(p.end_date AS TIMESTAMP) + INTERVAL 86399 SECOND
  GROUP BY 1, 2, 3
)
SELECT preset, start_date, end_date,
       CAST(CAST(c AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS total_revenue,
       n AS total_orders,
       CAST(CAST(CASE WHEN n = 0 THEN 0 ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) END AS DECIMAL(38,0))
            * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS avg_order_value
FROM t"""

# margin in units of 0.0001 from profit and revenue in cents, rounded half away from zero
_MARGIN_SQL = """CASE WHEN {r} = 0 OR {p} IS NULL THEN NULL
     ELSE sign({p}) * sign({r}) * ((2 * abs({p}) * 1000000 + abs({r})) // (2 * abs({r}))) END"""

_PROFIT_SUMMARY_TEMPLATE = "WITH" + PERIOD_LINES_SQL + """,
t AS (
  SELECT CAST(coalesce(sum({rev}), 0) * 100 AS HUGEINT) AS r,
         CAST(coalesce(sum(quantity * cost_price), 0) * 100 AS HUGEINT) AS c,
         CAST(coalesce(sum({rev} - quantity * cost_price), 0) * 100 AS HUGEINT) AS p
  FROM period_lines
)
SELECT CAST(CAST(r AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS revenue,
       CAST(CAST(c AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS cost,
       CAST(CAST(p AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS profit,
       CAST(CASE WHEN r <= 0 THEN 0 ELSE CAST(""" + _MARGIN_SQL.format(r="r", p="p") + """ AS DECIMAL(38,0))
            * 0.0001::DECIMAL(5,4) END AS DECIMAL(20,4)) AS margin_pct
FROM t"""

_PROFIT_TREND_TEMPLATE = "WITH" + PERIOD_LINES_SQL + """
SELECT CAST(created_date AS DATE) AS sale_date,
       CAST(sum({rev}) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(quantity * cost_price) AS DECIMAL(20,2)) AS cost,
       CAST(sum({rev} - quantity * cost_price) AS DECIMAL(20,2)) AS profit
FROM period_lines GROUP BY 1"""

PROFIT_SUMMARY_SQL = _PROFIT_SUMMARY_TEMPLATE.replace("{rev}", "total_amount")
PROFIT_SUMMARY_LINE_BASIS_SQL = _PROFIT_SUMMARY_TEMPLATE.replace("{rev}", "unit_price * quantity")
PROFIT_TREND_SQL = _PROFIT_TREND_TEMPLATE.replace("{rev}", "total_amount")
PROFIT_TREND_LINE_BASIS_SQL = _PROFIT_TREND_TEMPLATE.replace("{rev}", "unit_price * quantity")

TOP_PRODUCTS_SQL = "WITH" + PERIOD_LINES_SQL + """
SELECT min(name) AS name, CAST(sum(quantity) AS BIGINT) AS total_sold
FROM period_lines GROUP BY lower(rtrim(name))
ORDER BY total_sold DESC, lower(rtrim(name)) LIMIT 10"""

TOP_PRODUCT_SQL = TOP_PRODUCTS_SQL.replace("LIMIT 10", "LIMIT 1")

BEST_MARGIN_PRODUCT_SQL = "WITH" + PERIOD_LINES_SQL + """,
per_name AS (
  SELECT lower(rtrim(name)) AS k, min(name) AS name,
         CAST(sum(unit_price * quantity) * 100 AS HUGEINT) AS r,
         CAST(sum(cost_price * quantity) * 100 AS HUGEINT) AS c
  FROM period_lines GROUP BY 1
), scored AS (
  SELECT k, name, r - c AS p, r FROM per_name
)
SELECT name, CAST(CAST(p AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS total_profit,
       CAST(coalesce(CAST(""" + _MARGIN_SQL.format(r="r", p="p") + """ AS DECIMAL(38,0)) * 0.0001::DECIMAL(5,4), 0)
            AS DECIMAL(20,4)) AS margin_pct
FROM scored
ORDER BY """ + _MARGIN_SQL.format(r="r", p="p") + """ DESC NULLS LAST, k LIMIT 1"""

PRODUCT_PROFITABILITY_SQL = "WITH" + PERIOD_LINES_SQL + """
SELECT min(name) AS name,
       CAST(sum(unit_price * quantity) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(cost_price * quantity) AS DECIMAL(20,2)) AS cost,
       CAST(sum(unit_price * quantity - cost_price * quantity) AS DECIMAL(20,2)) AS profit
FROM period_lines GROUP BY lower(rtrim(name))
ORDER BY profit DESC NULLS LAST, lower(rtrim(name)) LIMIT 8"""

SALES_BY_CATEGORY_SQL = "WITH" + PERIOD_LINES_SQL + """
SELECT CASE WHEN c.category_id IS NULL THEN 0 ELSE c.category_id END AS category_id,
       coalesce(min(c.name), 'Uncategorized') AS category_name,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(l.unit_price * l.quantity - l.quantity * l.cost_price) AS DECIMAL(20,2)) AS profit
FROM period_lines l LEFT JOIN pos_categories c ON c.category_id = l.category_id
GROUP BY 1"""

ORDER_AMOUNT_AUDIT_SQL = """
WITH per_order AS (
  SELECT order_id, sum(total_price) AS s, count(*) AS n
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
), j AS (
  SELECT o.*, CAST(coalesce(p.s, 0) AS DECIMAL(20,2)) AS line_subtotal, coalesce(p.n, 0) AS line_count,
         round(o.subtotal * 0.08, 2) AS expected_tax
  FROM pos_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
)
SELECT order_id, subtotal, tax_amount, total_amount, line_subtotal, CAST(line_count AS BIGINT) AS line_count,
       CASE WHEN subtotal <> line_subtotal THEN 'subtotal'
            WHEN tax_amount <> expected_tax THEN 'tax'
            ELSE 'total' END AS issue
FROM j
WHERE subtotal <> line_subtotal OR tax_amount <> expected_tax
   OR total_amount <> subtotal + tax_amount - coalesce(discount_amount, 0)"""

API_SALES_BY_USER_SQL = """
SELECT o.user_id, u.username, u.role, count(*) AS order_count,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS amount,
       CAST(coalesce(sum(o.discount_amount), 0) AS DECIMAL(20,2)) AS discount
FROM pos_orders o LEFT JOIN pos_users u ON u.user_id = o.user_id
WHERE o.user_id IS NOT NULL
GROUP BY o.user_id, u.username, u.role"""

SALES_DETAIL_EXPORT_SQL = "WITH" + PERIOD_LINES_SQL + """
SELECT order_number AS OrderNumber, strftime(created_date, '%Y-%m-%dT%H:%M:%S') AS Date,
       CAST(total_amount AS VARCHAR) AS "TotalAmount(Rs)", payment_method AS PaymentMethod, name AS Product,
       CAST(quantity AS VARCHAR) AS Quantity, CAST(unit_price AS VARCHAR) AS "UnitPrice(Rs)",
       CAST(total_price AS VARCHAR) AS "TotalPrice(Rs)"
FROM period_lines"""
