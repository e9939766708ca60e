"""Dirty test input derived from the lake's orders and payment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import is_iso_date
from orderlake.operators import injection as J
from orderlake.session import new_work_dir
from orderlake.sources.lake import Lake


def inject_currency_mix(spark: SparkSession, lake_root: str, seed: int = J.DEFAULT_SEED) -> DataFrame:
    """Payment lines with unit and total redrawn: half dollars, half VND."""
    details = Lake(spark, lake_root).order_detail
    return J.mix_currencies(details, seed).select("id", "order_id", "user_id", "total", "payment", "unit")


def inject_hot_date(spark: SparkSession, lake_root: str, seed: int = J.DEFAULT_SEED) -> DataFrame:
    """Orders with about half moved onto the sale day."""
    orders = Lake(spark, lake_root).shop_orders
    return J.skew_dates(orders, "2023-04-10", 0.5, seed).select("id", "product_id", "quantity", "created_at")


def inject_date_formats(spark: SparkSession, lake_root: str, seed: int = J.DEFAULT_SEED) -> DataFrame:
    """Orders with ``yyyy-MM-dd`` dates rendered in one of four spellings."""
    orders = Lake(spark, lake_root).shop_orders.where(is_iso_date("created_at"))
    mixed = J.mix_date_formats(orders.withColumn("original", F.col("created_at")), seed)
    return mixed.select("id", "original", "created_at")


def inject_nulls(spark: SparkSession, lake_root: str, seed: int = J.DEFAULT_SEED) -> DataFrame:
    """The rows and columns blanked: 20 orders and 30 payment lines."""
    lake = Lake(spark, lake_root)
    _, order_changes = J.inject_nulls(lake.shop_orders, "shop_orders", ("quantity", "created_at"), 20, seed)
    _, detail_changes = J.inject_nulls(lake.order_detail, "order_detail", ("user_id", "total"), 30, seed)
    return order_changes.unionByName(detail_changes)


def dirty_data_injection(spark: SparkSession, lake_root: str, seed: int = J.DEFAULT_SEED) -> DataFrame:
    """Dirtied orders and payment lines, also written as CSV below a fresh folder."""
    lake = Lake(spark, lake_root)
    orders, details = J.dirty_orders_and_details(lake.shop_orders, lake.order_detail, seed)
    J.write_dirty_csv(orders, details, new_work_dir(spark, "dirty"))
    return J.tagged_union(orders, details)
