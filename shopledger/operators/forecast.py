"""Demand forecast per product and day, for restock planning.

Method: a seasonal average. For each product, the forecast for a future date is
the mean of the units sold on the same weekday over the last ``weeks`` weeks
before the forecast start (days without sales count as zero), blended with the
product's mean daily units over the same window so that sparse weekdays are not
forecast as zero. Everything is a grouped aggregation over (product, weekday);
the history never leaves the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.reports import distinct_lines

HORIZON_DAYS = 7
HISTORY_WEEKS = 8
WEEKDAY_WEIGHT = 0.7


def daily_units(orders: DataFrame, order_lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Units sold per (product_id, sale_date) for orders created from ``start`` to ``end`` inclusive."""
    o = orders.filter(
        (F.col("created_date") >= F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"))
        & (F.col("created_date") < F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz"))
    ).select("order_id", F.to_date("created_date").alias("sale_date"))
    lines = distinct_lines(order_lines).select("order_id", "product_id", "quantity").join(o, "order_id")
    return lines.groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("units"))


def daily_demand_forecast(orders: DataFrame, order_lines: DataFrame, products: DataFrame, last_day: str,
                          horizon: int = HORIZON_DAYS, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Forecast units per product for the ``horizon`` days after ``last_day``.

    Columns: product_id, name, forecast_date, weekday_mean, overall_mean,
    forecast_units (rounded to 2 places), history_days.
    """
    end = dt.date.fromisoformat(str(last_day))
    start = end - dt.timedelta(days=7 * weeks - 1)
    history = daily_units(orders, order_lines, start, end).withColumn("dow", F.dayofweek("sale_date"))
    per_dow = history.groupBy("product_id", "dow").agg(
        (F.sum("units") / F.lit(weeks)).alias("weekday_mean"))
    overall = history.groupBy("product_id").agg(
        (F.sum("units") / F.lit(7 * weeks)).alias("overall_mean"),
        F.countDistinct("sale_date").alias("history_days"))
    dates = [end + dt.timedelta(days=i) for i in range(1, horizon + 1)]
    sold = overall.join(products.select("product_id", "name"), "product_id")
    # Every product with history gets each of the ``horizon`` future dates.
    with_dates = sold.withColumn("forecast_date", F.explode(F.array(*[F.lit(d) for d in dates]))).withColumn(
        "dow", F.dayofweek("forecast_date"))
    joined = with_dates.join(per_dow, ["product_id", "dow"], "left")
    wk = F.coalesce(F.col("weekday_mean"), F.lit(0.0))
    forecast = F.lit(WEEKDAY_WEIGHT) * wk + F.lit(1 - WEEKDAY_WEIGHT) * F.col("overall_mean")
    return joined.select(
        "product_id", "name", "forecast_date",
        F.round(wk, 4).alias("weekday_mean"), F.round("overall_mean", 4).alias("overall_mean"),
        F.round(forecast, 2).alias("forecast_units"), "history_days",
    )


def restock_suggestions(products: DataFrame, forecast: DataFrame) -> DataFrame:
    """Units to order per active product so that stock covers the forecast horizon.

    Columns: product_id, name, stock_quantity (NULL as 0), forecast_units (sum over
    the horizon, rounded to 2 places) and order_units = the whole units by which
    the forecast exceeds the stock (0 when stock suffices). Products without
    sales history have a forecast of 0.
    """
    demand = forecast.groupBy("product_id").agg(F.sum(F.col("forecast_units").cast("decimal(18,2)")).alias("_demand"))
    active = products.filter(F.col("is_active") == F.lit(True)).select(
        "product_id", "name", F.coalesce(F.col("stock_quantity"), F.lit(0)).alias("stock_quantity"))
    joined = active.join(demand, "product_id", "left").withColumn("_demand", F.coalesce("_demand", F.lit(0).cast("decimal(28,2)")))
    short = F.ceil(F.col("_demand") - F.col("stock_quantity"))
    return joined.select(
        "product_id", "name", "stock_quantity",
        F.col("_demand").cast("double").alias("forecast_units"),
        F.greatest(short, F.lit(0)).cast("bigint").alias("order_units"),
    )
