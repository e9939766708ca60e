"""Data-quality, profiling and column-function results over a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.currency import compat_amount, usd_amount
from orderlake.functions.dates import parse_business_date
from orderlake.functions.stamps import stamp_run_date as _stamp
from orderlake.functions.text import empty_to_null as _empty_to_null
from orderlake.operators import approx, arrivals, audits
from orderlake.schemas import LAKE_TABLES, LOAD_DATE_COLUMNS, REPORT_TABLES
from orderlake.sources.lake import Lake
from orderlake.sources.metadata import describe_schema, preview

SALE_DAY = "2023-04-10"


def _tables(spark: SparkSession, lake_root: str, names=LAKE_TABLES) -> dict[str, DataFrame]:
    lake = Lake(spark, lake_root)
    return {name: lake.table(name) for name in names}


def normalize_dates(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each order's creation date read as a real date (NULL when it is not one)."""
    orders = Lake(spark, lake_root).shop_orders
    return orders.select("id", "created_at", parse_business_date("created_at").alias("created_date"))


def normalize_currency(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each payment line's amount under both conversions."""
    details = Lake(spark, lake_root).order_detail
    return details.select("id", "total", "unit", compat_amount().alias("compat_amount"),
                          usd_amount().alias("usd_amount"))


def empty_to_null(spark: SparkSession, lake_root: str,
                  columns: tuple[str, ...] = ("payment", "unit")) -> DataFrame:
    """Payment lines with empty payment and unit text turned into NULL."""
    return _empty_to_null(Lake(spark, lake_root).order_detail, columns)


def stamp_run_date(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """Stock rows re-stamped with a run date as their load-date columns."""
    inventory = Lake(spark, lake_root).inventory.drop(*LOAD_DATE_COLUMNS)
    return _stamp(inventory, run_date)


def table_schema(spark: SparkSession, lake_root: str, table: str = "product") -> DataFrame:
    """Column position, name, type and nullability of a lake table."""
    return describe_schema(spark, Lake(spark, lake_root).table(table))


def table_preview(spark: SparkSession, lake_root: str, table: str = "inventory", n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table by id."""
    return preview(Lake(spark, lake_root).table(table), n)


def null_audit(spark: SparkSession, lake_root: str) -> DataFrame:
    """NULLs per column of the order and payment tables."""
    return audits.null_audit(_tables(spark, lake_root, ("shop_orders", "order_detail")))


def constraint_violations(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows breaking the source DDL's constraints, per table and rule."""
    return audits.constraint_violations(_tables(spark, lake_root))


def duplicate_load_audit(spark: SparkSession, lake_root: str) -> DataFrame:
    """Ids stored more than once per table, with how their copies differ."""
    return audits.duplicate_load_audit(_tables(spark, lake_root))


def orphan_reference_audit(spark: SparkSession, lake_root: str) -> DataFrame:
    """References between the six tables that point at nothing."""
    return audits.orphan_reference_audit(_tables(spark, lake_root))


def lake_partition_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows and id range per load partition of each table."""
    return audits.lake_partition_summary(_tables(spark, lake_root))


def late_arrival_audit(spark: SparkSession, lake_root: str) -> DataFrame:
    """How many days orders take to reach the lake, per business date."""
    return audits.late_arrival_audit(Lake(spark, lake_root).shop_orders)


def date_format_profile(spark: SparkSession, lake_root: str) -> DataFrame:
    """Order-date spellings by shape per load date."""
    return audits.date_format_profile(Lake(spark, lake_root).shop_orders)


def unparseable_dates(spark: SparkSession, lake_root: str) -> DataFrame:
    """Creation-date values of orders and products that do not read as dates."""
    return audits.unparseable_dates(_tables(spark, lake_root, ("shop_orders", "product")))


def hot_key_profile(spark: SparkSession, lake_root: str) -> DataFrame:
    """The heaviest values of the report's join keys."""
    lake = Lake(spark, lake_root)
    orders, details = lake.shop_orders, lake.order_detail
    return audits.hot_key_profile({
        "shop_orders.product_id": (orders, "product_id"),
        "order_detail.order_id": (details, "order_id"),
        "order_detail.user_id": (details, "user_id"),
    })


def order_fanout(spark: SparkSession, lake_root: str) -> DataFrame:
    """Distribution of payment lines per order."""
    lake = Lake(spark, lake_root)
    return audits.order_fanout(lake.shop_orders, lake.order_detail)


def amount_overflow_audit(spark: SparkSession, lake_root: str) -> DataFrame:
    """Payment lines whose x40 conversion would overflow 32 bits."""
    return audits.amount_overflow_audit(Lake(spark, lake_root).order_detail)


def reject_rate_by_load_date(spark: SparkSession, lake_root: str) -> DataFrame:
    """Order rows per load date by first failing corrected rule."""
    return audits.reject_rate_by_load_date(Lake(spark, lake_root).shop_orders)


def product_label_collisions(spark: SparkSession, lake_root: str) -> DataFrame:
    """Label triples shared by several products."""
    return audits.product_label_collisions(Lake(spark, lake_root).product)


def approx_distinct_buyers_per_product(spark: SparkSession, lake_root: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    lake = Lake(spark, lake_root)
    return approx.approx_distinct_buyers_per_product(lake.shop_orders, lake.order_detail)


def approx_amount_quantiles(spark: SparkSession, lake_root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per unit."""
    return approx.approx_amount_quantiles(Lake(spark, lake_root).order_detail)


def approx_top_products(spark: SparkSession, lake_root: str) -> DataFrame:
    """Products holding at least one percent of all order rows."""
    return approx.heavy_hitters(Lake(spark, lake_root).shop_orders, "product_id", 0.01)


def approx_column_profile(spark: SparkSession, lake_root: str) -> DataFrame:
    """NULLs, distinct estimate and range of every column of the order and payment tables."""
    return approx.approx_column_profile(_tables(spark, lake_root, ("shop_orders", "order_detail")))


def late_order_report_impact(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per business date, the units and revenue that missed that date's published report."""
    return arrivals.late_report_impact(*_tables(spark, lake_root, REPORT_TABLES).values())


def report_dropouts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per business date, the orders that are reported and those that a missing row loses."""
    return arrivals.report_dropouts(*_tables(spark, lake_root, REPORT_TABLES).values())


def ingest_blind_spots(spark: SparkSession, lake_root: str) -> DataFrame:
    """Ids of every table that the daily copy by largest id misses or leaves outdated."""
    return arrivals.ingest_blind_spots(_tables(spark, lake_root))
