"""Restocking forecast: next week's units per product from recent daily sales.

Daily units per product come from clean, distinct order rows by business date.
The forecast is the mean daily units over the trailing history window, with the
product's single busiest day left out so that a one-day sale does not inflate
next week's demand, times the horizon. Stock on hand comes from the product's
current stock row; days of cover is stock divided by the daily rate.

Everything is one aggregation per (product, date) and one per product; the only
values taken to the driver are two dates: the latest load and the latest
business date not after it, which anchors the history window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import load_date, parse_business_date, to_date_value
from orderlake.operators.dedup import distinct_rows
from orderlake.operators.latest import latest_by_load

HISTORY_DAYS = 28
HORIZON_DAYS = 7


def daily_units(orders: DataFrame) -> DataFrame:
    """Units per product and business date over distinct clean order rows."""
    return (distinct_rows(orders)
            .where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
            .withColumn("business_date", parse_business_date("created_at"))
            .where(F.col("business_date").isNotNull())
            .groupBy("product_id", "business_date").agg(F.sum("quantity").alias("units")))


def demand_forecast(orders: DataFrame, product: DataFrame, inventory: DataFrame,
                    as_of: str | _dt.date | None = None, history_days: int = HISTORY_DAYS,
                    horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per product: recent units, daily rate, forecast for the next ``horizon_days``, stock and cover."""
    daily = daily_units(orders)
    if as_of is not None:
        last = to_date_value(as_of)
    else:
        # The latest business date that is not after the latest load: dates beyond the data's
        # present (misread or mistyped) would otherwise leave the history window empty.
        latest_load = orders.agg(F.max(load_date())).first()[0]
        last = daily.where(F.col("business_date") <= F.lit(latest_load)).agg(F.max("business_date")).first()[0]
    if last is None:
        raise ValueError("no dated orders to forecast from")
    first = last - _dt.timedelta(days=history_days - 1)
    recent = daily.where(F.col("business_date").between(F.lit(first), F.lit(last)))
    per_product = recent.groupBy("product_id").agg(
        F.sum("units").alias("history_units"), F.max("units").alias("peak_day_units"),
        F.count(F.lit(1)).alias("selling_days"))
    rate = ((F.col("history_units") - F.col("peak_day_units")) / F.lit(history_days - 1)).cast("double")
    labels = latest_by_load(product.select("id", "Make", "Model", "Category", "inventory_id",
                                           "year", "month", "day"), "id", ["inventory_id"])
    stock = latest_by_load(inventory.select("id", "quantity", "year", "month", "day"), "id", ["quantity"]) \
        .select(F.col("id").alias("inv_id"), F.col("quantity").alias("stock"))
    dims = labels.join(stock, labels["inventory_id"] == stock["inv_id"], "left")
    joined = per_product.join(dims, per_product["product_id"] == dims["id"], "left")
    return joined.select(
        "product_id", "Make", "Model", "Category",
        F.lit(first).alias("history_from"), F.lit(last).alias("history_to"),
        F.col("history_units").cast("bigint").alias("history_units"),
        F.col("selling_days").cast("bigint").alias("selling_days"),
        rate.alias("daily_rate"),
        F.ceil(rate * F.lit(horizon_days)).cast("bigint").alias("forecast_units"),
        F.lit(last + _dt.timedelta(days=1)).alias("forecast_from"),
        F.lit(last + _dt.timedelta(days=horizon_days)).alias("forecast_to"),
        "stock",
        F.when(rate > 0, F.col("stock") / rate).cast("double").alias("days_of_cover"))


def reorder_alerts(forecast: DataFrame) -> DataFrame:
    """Products whose forecast demand exceeds their stock (or that have no stock row), with the gap."""
    return (forecast.where((F.col("forecast_units") > F.coalesce(F.col("stock"), F.lit(0))))
            .select("product_id", "Make", "Model", "Category", "forecast_units", "stock",
                    (F.col("forecast_units") - F.coalesce(F.col("stock"), F.lit(0))).cast("bigint").alias("shortfall"),
                    "forecast_from", "forecast_to"))
