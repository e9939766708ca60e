"""Cleaned orders with their dollar amounts, stored by business date.

A daily report needs one date's orders and their payment lines, but lines carry
no business date, so finding them reads all history. This table does that once
per load: each load's orders and lines touch some business dates, whose
partitions are computed again. A report then reads its own date's partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.currency import cents_to_usd, usd_cents
from orderlake.functions.dates import to_date_value
from orderlake.functions.stamps import stamp_run_date
from orderlake.operators.cleaning import clean_details, clean_orders
from orderlake.plans import reports as R
from orderlake.plans.incremental_report import affected_dates, loaded, on_dates
from orderlake.sources.catalog import replace_dates


def order_amounts(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Every readable order row with the number of its valid payment lines and their sum (NULL without any)."""
    sums = (clean_details(details).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(usd_cents()).alias("cents")))
    kept = clean_orders(orders.select("id", "product_id", "quantity", "created_at"))
    return kept.join(sums, kept["id"] == sums["order_id"], "left").select(
        F.col("id").alias("order_id"), "product_id", "quantity", "business_date",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        cents_to_usd(F.col("cents"), "decimal(32,2)").alias("amount"))


def build_amounts(spark: SparkSession, lake_root: str, table: str, until: str | _dt.date,
                  location: str | None = None) -> None:
    """Start the table with all loads up to and including a load date."""
    orders, details, _, _ = loaded(spark, lake_root, "<=", until)
    replace_dates(spark, order_amounts(orders, details), table, location=location)


def take_in_load(spark: SparkSession, lake_root: str, table: str, load_date: str | _dt.date) -> list[_dt.date]:
    """Bring the table up to date with one more load date; returns the business dates it rewrote.

    Dates are computed from the lake, so taking in a load again changes nothing.
    """
    new_orders, new_lines, _, _ = loaded(spark, lake_root, "=", load_date)
    orders, details, _, _ = loaded(spark, lake_root, "<=", load_date)
    dates = affected_dates(orders, new_orders, new_lines)
    replace_dates(spark, order_amounts(*on_dates(orders, details, dates)), table)
    return dates


def report_from_amounts(amounts: DataFrame, product: DataFrame, inventory: DataFrame,
                        run_date: str | _dt.date) -> DataFrame:
    """The corrected daily report of a date, read from that date's partition alone."""
    paid = (amounts.where((F.col("business_date") == F.lit(to_date_value(run_date))) & (F.col("lines") > 0))
            .withColumn("amount", (F.col("amount") * 100).cast("bigint")))
    groups = R.paid_order_groups(paid, product, inventory)
    return stamp_run_date(groups.select("product_id", "Make", "Model", "Category", "Sales", "Revenue", "LeftOver"),
                          run_date)
