"""Declared schemas of the shop tables, in the lake and in the source database.

Lake tables carry the load date as zero-padded text columns ``year``, ``month``,
``day``. They are declared as strings so that a partition folder ``month=04``
is never read back as the integer 4.
"""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

LOAD_DATE_COLUMNS = ("year", "month", "day")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_LOAD = (("year", StringType()), ("month", StringType()), ("day", StringType()))

# Source columns of each table (database DDL order; product.Year is kept as
# model_year so that it cannot clash with the load-date column year).
SOURCE_COLUMNS: dict[str, tuple[tuple[str, object], ...]] = {
    "inventory": (("id", LongType()), ("quantity", IntegerType())),
    "product": (("id", LongType()), ("model_year", StringType()), ("Make", StringType()),
                ("Model", StringType()), ("Category", StringType()),
                ("inventory_id", IntegerType()), ("created_at", StringType())),
    "shop_orders": (("id", LongType()), ("product_id", IntegerType()),
                    ("quantity", IntegerType()), ("created_at", StringType())),
    "order_detail": (("id", LongType()), ("order_id", IntegerType()), ("user_id", IntegerType()),
                     ("total", LongType()), ("payment", StringType()), ("unit", StringType())),
    "user_account": (("id", LongType()), ("username", StringType()), ("firstname", StringType()),
                     ("lastname", StringType()), ("email", StringType())),
    "user_details": (("id", LongType()), ("user_id", IntegerType()), ("address", StringType()),
                     ("city", StringType()), ("postcode", IntegerType()), ("country", StringType())),
}

LAKE_TABLES = tuple(SOURCE_COLUMNS)

# The four tables the daily report reads.
REPORT_TABLES = ("shop_orders", "order_detail", "product", "inventory")

# Name of each lake table in the shop database, whose DDL names them differently.
DATABASE_NAMES = {
    "inventory": "inventory",
    "product": "product",
    "shop_orders": "orders",
    "order_detail": "order_detail",
    "user_account": "user",
    "user_details": "user_details",
}

# Columns that the shop database and its exports name differently.
SOURCE_NAMES = {("product", "model_year"): "Year"}

# Declared maximum text lengths (characters) of the source DDL, per lake table.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "inventory": {},
    "product": {"model_year": 4, "Make": 40, "Model": 40, "Category": 40, "created_at": 20},
    "shop_orders": {"created_at": 20},
    "order_detail": {"payment": 20, "unit": 10},
    "user_account": {"username": 40, "firstname": 20, "lastname": 20, "email": 40},
    "user_details": {"address": 200, "city": 100, "country": 100},
}


def source_schema(table: str) -> StructType:
    """Schema of a table as the source database holds it (no load date)."""
    return _schema(*SOURCE_COLUMNS[table])


def lake_schema(table: str) -> StructType:
    """Schema of a lake table: source columns plus the load-date text columns."""
    return _schema(*SOURCE_COLUMNS[table], *_LOAD)


def source_column_names(table: str) -> list[str]:
    return [name for name, _ in SOURCE_COLUMNS[table]]


# Reject snapshots written by the corrected cleaning.
ORDER_REJECT_SCHEMA = _schema(*SOURCE_COLUMNS["shop_orders"], *_LOAD, ("reason", StringType()))
DETAIL_REJECT_SCHEMA = _schema(*SOURCE_COLUMNS["order_detail"], *_LOAD, ("reason", StringType()))

# The reference-compatible error dataset: incomplete orders with attached details.
ORDER_ERROR_SCHEMA = _schema(
    ("product_id", IntegerType()), ("quantity", IntegerType()), ("created_at", StringType()),
    ("order_id", IntegerType()), ("user_id", IntegerType()), ("total", LongType()),
    ("payment", StringType()), ("unit", StringType()))
