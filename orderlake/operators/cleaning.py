"""Cleaning rules for orders and payment lines, and the rows they set aside.

Two rule sets exist. The compatible one keeps the historical behaviour: it
drops orders with a NULL in any column but sets aside only orders missing a
quantity or a creation date. The corrected one gives every removed row a reason
(the first rule it fails), so that kept rows plus rejects equal the input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import date_spellings, parse_business_date

ORDER_REASONS = ("missing_product_id", "missing_quantity", "missing_created_at", "bad_created_at")
DETAIL_REASONS = ("missing_user_id", "missing_total")


def filter_incomplete(orders: DataFrame) -> DataFrame:
    """Orders whose quantity or created_at is NULL (an unparseable date does not qualify)."""
    return orders.where(F.col("quantity").isNull() | F.col("created_at").isNull())


def drop_incomplete(df: DataFrame, required: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Rows with no NULL in any required column (all columns when none are given)."""
    return df.dropna(how="any", subset=list(required) if required else None)


def on_business_date(orders: DataFrame, run_date: str | _dt.date,
                     column: str = "created_at") -> DataFrame:
    """Orders whose text date reads as the run date; the load date plays no part.

    Written as membership in the date's accepted spellings, which is the same
    test as parsing and is pushed down to the Parquet scan.
    """
    return orders.where(F.col(column).isin(date_spellings(run_date)))


def order_reject_reason() -> Column:
    """First failing corrected rule of an order row, NULL when it passes all."""
    return (F.when(F.col("product_id").isNull(), F.lit("missing_product_id"))
            .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
            .when(F.col("created_at").isNull(), F.lit("missing_created_at"))
            .when(parse_business_date("created_at").isNull(), F.lit("bad_created_at")))


def detail_reject_reason() -> Column:
    """First failing corrected rule of a payment line, NULL when it passes."""
    return (F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
            .when(F.col("total").isNull(), F.lit("missing_total")))


def order_rejects(orders: DataFrame) -> DataFrame:
    """Every order row the corrected cleaning removes, all columns plus ``reason``."""
    return orders.withColumn("reason", order_reject_reason()).where(F.col("reason").isNotNull())


def detail_rejects(details: DataFrame) -> DataFrame:
    """Every payment line the corrected cleaning removes, all columns plus ``reason``."""
    return details.withColumn("reason", detail_reject_reason()).where(F.col("reason").isNotNull())


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders passing every corrected rule, with their parsed ``business_date``."""
    return (orders.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
            .withColumn("business_date", parse_business_date("created_at"))
            .where(F.col("business_date").isNotNull()))


def clean_details(details: DataFrame) -> DataFrame:
    """Payment lines passing the corrected rules (user and total present)."""
    return details.where(F.col("user_id").isNotNull() & F.col("total").isNotNull())
