"""Sales and customer analytics over a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import dedup, sales
from orderlake.session import new_work_dir, stored
from orderlake.sources.lake import Lake, read_lake, write_new_lake_table

SALE_DAY = "2023-04-10"


def buyer_revenue(spark: SparkSession, lake_root: str) -> DataFrame:
    """Dollar revenue, orders and lines per buyer."""
    lake = Lake(spark, lake_root)
    return sales.buyer_revenue(lake.order_detail, lake.user_account)


def currency_mix_by_day(spark: SparkSession, lake_root: str) -> DataFrame:
    """Payment lines and amounts per business date and currency unit."""
    lake = Lake(spark, lake_root)
    return sales.currency_mix_by_day(lake.shop_orders, lake.order_detail)


def payment_mix_by_day(spark: SparkSession, lake_root: str) -> DataFrame:
    """Payment lines and dollar amounts per load date and payment method."""
    return sales.payment_mix_by_day(Lake(spark, lake_root).order_detail)


def daily_units_by_category(spark: SparkSession, lake_root: str) -> DataFrame:
    """Units per business date and vehicle category."""
    lake = Lake(spark, lake_root)
    return sales.daily_units_by_category(lake.shop_orders, lake.product)


def top_products_by_units(spark: SparkSession, lake_root: str, n: int = 10) -> DataFrame:
    """The best-selling products by units over all business dates."""
    lake = Lake(spark, lake_root)
    return sales.top_products_by_units(lake.shop_orders, lake.product, n)


def cumulative_stock_position(spark: SparkSession, lake_root: str, as_of: str = SALE_DAY) -> DataFrame:
    """Stock left per stock row after all sales up to a date."""
    lake = Lake(spark, lake_root)
    return sales.cumulative_stock_position(lake.shop_orders, lake.product, lake.inventory, as_of)


def duplicate_emails(spark: SparkSession, lake_root: str) -> DataFrame:
    """Accounts sharing an email address once case and spaces are ignored."""
    return sales.duplicate_emails(Lake(spark, lake_root).user_account)


def user_latest_address(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each account's current address."""
    lake = Lake(spark, lake_root)
    return sales.user_latest_address(lake.user_account, lake.user_details)


def lake_dedup(spark: SparkSession, lake_root: str, table: str = "shop_orders") -> DataFrame:
    """A lake table rewritten with one row per id, the earliest load winning; the new table."""
    target = new_work_dir(spark, "deduplicated")
    write_new_lake_table(dedup.lake_dedup(Lake(spark, lake_root).table(table)), target, table)
    return read_lake(spark, target, table)


def lake_as_of(spark: SparkSession, lake_root: str, as_of: str = SALE_DAY,
               table: str = "order_detail") -> DataFrame:
    """A lake table as it stood after the load of a given date."""
    return dedup.lake_as_of(Lake(spark, lake_root).table(table), as_of)


def user_dimension_upsert(spark: SparkSession, lake_root: str, cut: str = SALE_DAY) -> DataFrame:
    """The user dimension up to a cut date merged with the accounts loaded after it, as a new table."""
    return stored(dedup.user_dimension_upsert(Lake(spark, lake_root).user_account, cut), "user-dimension")


def revenue_by_country(spark: SparkSession, lake_root: str) -> DataFrame:
    """Dollar revenue per buyer country, spelling variants merged."""
    lake = Lake(spark, lake_root)
    return sales.revenue_by_country(lake.order_detail, lake.user_details)


def daily_demand_forecast(spark: SparkSession, lake_root: str) -> DataFrame:
    """Next week's units per product from the last four weeks of sales, with stock cover."""
    from orderlake.operators.forecast import demand_forecast

    lake = Lake(spark, lake_root)
    return demand_forecast(lake.shop_orders, lake.product, lake.inventory)


def user_identity_resolution(spark: SparkSession, lake_root: str) -> DataFrame:
    """Accounts grouped by shared email or address, transitively."""
    from orderlake.operators.identity import connected_accounts

    lake = Lake(spark, lake_root)
    return connected_accounts(lake.user_account, lake.user_details)


def stock_reorder_alerts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Products whose forecast demand for the coming week exceeds their stock, with the shortfall."""
    from orderlake.operators.forecast import demand_forecast, reorder_alerts

    lake = Lake(spark, lake_root)
    return reorder_alerts(demand_forecast(lake.shop_orders, lake.product, lake.inventory))


def buyer_retention_by_month(spark: SparkSession, lake_root: str) -> DataFrame:
    """How many of each month's new buyers buy again in later months."""
    lake = Lake(spark, lake_root)
    return sales.buyer_retention(lake.shop_orders, lake.order_detail)
