"""Daily report results over a lake folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import joins
from orderlake.operators.cleaning import (detail_rejects, drop_incomplete, filter_incomplete,
                                          on_business_date, order_rejects)
from orderlake.plans import reports as R
from orderlake.plans.daily_job import compat_order_errors
from orderlake.sources.lake import Lake

SALE_DAY = R.SALE_DAY


def _inputs(spark: SparkSession, lake_root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    lake = Lake(spark, lake_root)
    return lake.shop_orders, lake.order_detail, lake.product, lake.inventory


def daily_gross_revenue(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """The historical daily report: twenty products, VND x 40, payment lines keyed by product."""
    return R.daily_gross_revenue_compat(*_inputs(spark, lake_root), run_date)


def daily_gross_revenue_corrected(spark: SparkSession, lake_root: str,
                                  run_date: str = SALE_DAY) -> DataFrame:
    """The corrected daily report: every product, dollar revenue, lines summed per order."""
    return R.daily_gross_revenue_corrected(*_inputs(spark, lake_root), run_date)


def revenue_by_business_date(spark: SparkSession, lake_root: str) -> DataFrame:
    """The corrected report for every business date in one job."""
    return R.revenue_by_business_date(*_inputs(spark, lake_root))


def sales_by_product(spark: SparkSession, lake_root: str) -> DataFrame:
    """Units and stored amounts per product and stock level over all complete orders."""
    return R.sales_by_product(*_inputs(spark, lake_root))


def _corrected_groups(spark: SparkSession, lake_root: str, run_date: str) -> DataFrame:
    return R.corrected_groups(*_inputs(spark, lake_root), run_date).drop("business_date")


def report_limit(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """The twenty corrected-report rows with the highest revenue, ranked."""
    top = R.top_report_rows(_corrected_groups(spark, lake_root, run_date))
    return top.select("rank", "product_id", "Make", "Model", "Category", "Sales", "Revenue", "LeftOver")


def leftover_stock(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """Stock, units sold and remaining stock per corrected-report row."""
    return R.leftover_stock(_corrected_groups(spark, lake_root, run_date))


def oversold_products(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """Products whose day's sales exceed their stock, with the shortfall."""
    return R.oversold_products(_corrected_groups(spark, lake_root, run_date))


def revenue_rollup_make_category(spark: SparkSession, lake_root: str,
                                 run_date: str = SALE_DAY) -> DataFrame:
    """Corrected-report sales and revenue per make and category, per make, and in total."""
    return R.revenue_rollup(_corrected_groups(spark, lake_root, run_date))


def profile_diff(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """Compatible and corrected report groups side by side for one date."""
    return R.profile_diff(*_inputs(spark, lake_root), run_date)


def report_validation(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """Grain, stamp and total checks of the corrected report for one date."""
    orders, details, product, inventory = _inputs(spark, lake_root)
    report = R.daily_gross_revenue_corrected(orders, details, product, inventory, run_date)
    return R.validate_report(report, orders, details, product, inventory, run_date)


def order_quarantine(spark: SparkSession, lake_root: str) -> DataFrame:
    """The historical error dataset: incomplete orders with the payment lines keyed by their product id."""
    lake = Lake(spark, lake_root)
    return compat_order_errors(lake.shop_orders, lake.order_detail)


def order_quarantine_corrected(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every order row the corrected cleaning removes, with the first failing rule."""
    return order_rejects(Lake(spark, lake_root).shop_orders)


def detail_quarantine_corrected(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every payment line the corrected cleaning removes, with the reason."""
    return detail_rejects(Lake(spark, lake_root).order_detail)


def filter_incomplete_orders(spark: SparkSession, lake_root: str) -> DataFrame:
    """Orders missing a quantity or a creation date."""
    return filter_incomplete(Lake(spark, lake_root).shop_orders)


def drop_incomplete_details(spark: SparkSession, lake_root: str,
                            required: list[str] | None = None) -> DataFrame:
    """Payment lines with no NULL in the required columns (all columns by default)."""
    return drop_incomplete(Lake(spark, lake_root).order_detail, required)


def orders_on_business_date(spark: SparkSession, lake_root: str,
                            run_date: str | _dt.date = SALE_DAY) -> DataFrame:
    """Orders whose creation date reads as the run date."""
    return on_business_date(Lake(spark, lake_root).shop_orders, run_date)


def join_rejects_details(spark: SparkSession, lake_root: str) -> DataFrame:
    """Incomplete orders with the payment lines matching their product id, unmatched kept."""
    lake = Lake(spark, lake_root)
    return joins.join_rejects_details(lake.shop_orders, lake.order_detail)


def join_orders_details(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY,
                        key: str = "product_id") -> DataFrame:
    """One day's complete orders paired with their payment lines by the chosen key."""
    lake = Lake(spark, lake_root)
    return joins.join_orders_details(lake.shop_orders, lake.order_detail, run_date, key)


def join_product(spark: SparkSession, lake_root: str) -> DataFrame:
    """Orders with the labels and stock row of their product."""
    lake = Lake(spark, lake_root)
    return joins.join_product(lake.shop_orders, lake.product)


def join_inventory(spark: SparkSession, lake_root: str) -> DataFrame:
    """Products with the stock level of their stock row."""
    lake = Lake(spark, lake_root)
    return joins.join_inventory(lake.product, lake.inventory)
