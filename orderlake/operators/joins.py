"""The report's joins, each on one key; NULL keys never match.

Facts (orders, payment lines) are large and their keys are skewed: one product
holds about a tenth of all orders. Dimension sides (product, stock rows) are
broadcast only after :func:`broadcast_if_bounded` has proven them small, so a
hot key never lands in a single shuffle partition; beyond the bound the planner
falls back to a sort-merge join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import drop_incomplete, filter_incomplete, on_business_date
from orderlake.plans.broadcast import broadcast_if_bounded
from orderlake.schemas import source_column_names

DETAIL_COLUMNS = tuple(source_column_names("order_detail"))


def prefixed_details(details: DataFrame, prefix: str = "d_",
                     columns: tuple[str, ...] = DETAIL_COLUMNS) -> DataFrame:
    return details.select([F.col(c).alias(prefix + c) for c in columns])


def restrict_to_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str,
                     checked_small: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs among ``keys`` (a map-side filter when keys are small).

    ``checked_small`` says the caller has already proven ``keys`` small and distinct.
    """
    distinct_keys = keys.select(F.col(key_column).alias("_key")).where(F.col("_key").isNotNull())
    if checked_small:
        distinct_keys = F.broadcast(distinct_keys)
    else:
        distinct_keys = broadcast_if_bounded(distinct_keys.distinct(), persist=True)
    return df.join(distinct_keys, df[column] == distinct_keys["_key"], "left_semi")


def attach_details(left: DataFrame, details: DataFrame, left_key: str, how: str = "left",
                   prefix: str = "d_", columns: tuple[str, ...] = DETAIL_COLUMNS) -> DataFrame:
    """Join payment lines (columns prefixed) to ``left`` on ``order_id = left_key``.

    Payment lines are first reduced to those whose order_id occurs as a key on
    the left, so only matching lines are shuffled.
    """
    d = prefixed_details(details, prefix, columns)
    d = restrict_to_keys(d, prefix + "order_id", left, left_key)
    return left.join(d, left[left_key] == d[prefix + "order_id"], how)


def join_rejects_details(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Incomplete orders with the payment lines matching their product_id (the historical key).

    Orders without a match keep one row with NULL detail columns.
    """
    rejects = filter_incomplete(orders.select("id", "product_id", "quantity", "created_at"))
    return attach_details(rejects, details, "product_id", "left")


def join_orders_details(orders: DataFrame, details: DataFrame, run_date: str | _dt.date,
                        key: str = "product_id") -> DataFrame:
    """One day's complete orders paired with every payment line whose order_id equals ``key``.

    ``key`` is ``'product_id'`` (historical) or ``'id'`` (the order's own id).
    """
    if key not in ("product_id", "id"):
        raise ValueError("key must be 'product_id' or 'id'")
    day = on_business_date(drop_incomplete(orders.select("id", "product_id", "quantity", "created_at")),
                           run_date)
    joined = attach_details(day, details, key, "inner",
                            columns=("id", "order_id", "total", "unit"))
    return joined.select("id", "product_id", "quantity", "d_id", "d_order_id", "d_total", "d_unit")


def join_product(orders: DataFrame, product: DataFrame) -> DataFrame:
    """Orders with make, model, category and stock row of their product; unknown products drop."""
    p = product.select(F.col("id").alias("p_id"), "Make", "Model", "Category", "inventory_id")
    p = broadcast_if_bounded(p)
    return (orders.join(p, orders["product_id"] == p["p_id"], "inner")
            .select("id", "product_id", "quantity", "Make", "Model", "Category", "inventory_id"))


def join_inventory(product: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products with the stock level of their stock row as ``inv_quantity``; no row, no output."""
    inv = inventory.select(F.col("id").alias("inv_id"), F.col("quantity").alias("inv_quantity"))
    inv = broadcast_if_bounded(inv)
    return (product.join(inv, product["inventory_id"] == inv["inv_id"], "inner")
            .select("id", "Make", "Model", "Category", "inventory_id", "inv_quantity"))
