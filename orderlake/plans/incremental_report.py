"""Keeping the per-date corrected report current, one load at a time.

A full backfill recomputes every business date from all history. A load can
change only some: the dates of its orders, of known orders that its payment
lines belong to, and of orders of products whose product or stock row it adds.
Those dates are found from the load's own partition and computed twice, without
and with the load (orders read through the pushed spelling filter of those dates
only; payment lines semi-joined to those orders before they are shuffled). The
dates whose rows then differ replace their partitions of the published table.
After every load the table equals the full backfill.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import date_spellings, parse_business_date, to_date_value
from orderlake.plans import reports as R
from orderlake.plans.broadcast import broadcast_if_bounded
from orderlake.schemas import LOAD_DATE_COLUMNS, REPORT_TABLES
from orderlake.session import stored
from orderlake.sources.catalog import replace_dates
from orderlake.sources.lake import read_lake


def loaded(spark: SparkSession, lake_root: str, comparison: str, load_date: str | _dt.date) -> list[DataFrame]:
    """The report's four tables, with the rows loaded before (``<``), until (``<=``) or on (``=``) a date."""
    day = to_date_value(load_date).strftime("%Y%m%d")
    # A condition on partition columns only, so other partitions are not read.
    return [read_lake(spark, lake_root, table).where(f"concat({', '.join(LOAD_DATE_COLUMNS)}) {comparison} '{day}'")
            for table in REPORT_TABLES]


def affected_dates(orders: DataFrame, new_orders: DataFrame, new_lines: DataFrame,
                   changed_products: DataFrame | None = None) -> list[_dt.date]:
    """Business dates a load can change (at most one value per calendar day).

    ``changed_products`` holds the ids of products whose product or stock row the
    load added: every date with an order of such a product changes too.
    """
    line_orders = broadcast_if_bounded(new_lines.select(F.col("order_id").alias("_oid")).distinct(), persist=True)
    touched = new_orders.select("created_at").unionByName(
        orders.join(line_orders, orders["id"] == line_orders["_oid"], "left_semi").select("created_at"))
    if changed_products is not None:
        products = broadcast_if_bounded(changed_products.select(F.col("id").alias("_pid")).distinct(), persist=True)
        touched = touched.unionByName(
            orders.join(products, orders["product_id"] == products["_pid"], "left_semi").select("created_at"))
    dates = touched.select(parse_business_date("created_at").alias("d")).where(F.col("d").isNotNull()).distinct()
    return sorted(r.d for r in dates.collect())


def on_dates(orders: DataFrame, details: DataFrame, dates: list[_dt.date]) -> tuple[DataFrame, DataFrame]:
    """The orders of some business dates, and the payment lines of these orders."""
    dated = orders.where(F.col("created_at").isin(sorted({s for d in dates for s in date_spellings(d)})))
    ids = dated.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()).select(
        F.col("id").alias("_day_id"))
    return dated, details.join(ids, details["order_id"] == ids["_day_id"], "left_semi")


def report_for_dates(orders: DataFrame, details: DataFrame, product: DataFrame, inventory: DataFrame,
                     dates: list[_dt.date]) -> DataFrame:
    """The corrected report for the given business dates only."""
    return R.revenue_by_business_date(*on_dates(orders, details, dates), product, inventory)


def changed_report(spark: SparkSession, lake_root: str, load_date: str | _dt.date) -> DataFrame:
    """The report of exactly those business dates that one load changes; later loads play no part."""
    new_orders, new_lines, new_products, new_stock = loaded(spark, lake_root, "=", load_date)
    after = loaded(spark, lake_root, "<=", load_date)
    orders, _, product, _ = after
    stock_ids = new_stock.select(F.col("id").alias("_stock_id"))
    restocked = product.join(stock_ids, product["inventory_id"] == stock_ids["_stock_id"], "left_semi")
    dates = affected_dates(orders, new_orders, new_lines, new_products.select("id").unionByName(restocked.select("id")))
    report = stored(report_for_dates(*after, dates), "report-after-load")
    before = report_for_dates(*loaded(spark, lake_root, "<", load_date), dates)
    # Rows that occur equally often in both reports cancel out.
    differing = (report.withColumn("times", F.lit(1)).unionByName(before.withColumn("times", F.lit(-1)))
                 .groupBy(*report.columns).agg(F.sum("times").alias("times")).where(F.col("times") != 0))
    changed = differing.select("business_date").distinct()  # at most one row per calendar day
    return report.join(F.broadcast(changed), "business_date", "left_semi")


def refresh_report(spark: SparkSession, lake_root: str, table: str, load_date: str | _dt.date) -> DataFrame:
    """Replace the dates that one load changes in the published table; returns their new rows."""
    rows = stored(changed_report(spark, lake_root, load_date), "changed-report")
    replace_dates(spark, rows, table)
    return rows


def backfill_report(spark: SparkSession, lake_root: str, table: str, until: str | _dt.date = _dt.date.max,
                    location: str | None = None) -> None:
    """Publish every business date, one partition each, from all loads or those ``until`` a load date."""
    report = R.revenue_by_business_date(*loaded(spark, lake_root, "<=", until))
    replace_dates(spark, report, table, location=location)
