"""The daily gross revenue report: units, revenue and remaining stock per product.

Two profiles:

``compat``
    The historical report's key and arithmetic: payment lines join on
    ``order_id = orders.product_id``, VND amounts are multiplied by 40 (64-bit,
    never wrapped), payment lines are not cleaned, and twenty groups are kept.
``corrected``
    Payment lines join on the order's own id after being summed per order, VND
    converts to dollars at 0.00004, lines without user or total are rejected,
    and every group is reported.

Plan shape (both profiles). The facts are aggregated per join key *before*
they meet: the day's orders per product (or per order), payment lines per
order_id. Each key then occurs once on each side, so the best-selling product,
which holds about a tenth of all orders, is one row in the join instead of a
skewed shuffle partition, and a many-to-many join never materialises its
fan-out. Sums over the fan-out are recovered exactly by multiplying the
per-key sums with the per-key row counts of the other side. Only the small
per-product result meets the product and stock dimensions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.currency import cents_to_usd, compat_amount, usd_cents
from orderlake.functions.dates import to_date_value
from orderlake.functions.stamps import stamp_run_date
from orderlake.operators.cleaning import (clean_details, clean_orders, drop_incomplete,
                                          on_business_date)
from orderlake.operators.joins import restrict_to_keys
from orderlake.plans.broadcast import broadcast_if_bounded, fits

COMPAT = "compat"
CORRECTED = "corrected"
PROFILES = (COMPAT, CORRECTED)

# The shop's sale day, on which about half of all orders fall; the default run date.
SALE_DAY = "2023-04-10"
REPORT_LIMIT = 20
GROUP_KEYS = ("product_id", "Make", "Model", "Category", "inv_quantity")
REVENUE_TYPE = "decimal(28,2)"


def product_stock(product: DataFrame, inventory: DataFrame) -> DataFrame:
    """Product rows with the stock level of their stock row (both dimensions, inner)."""
    p = product.select(F.col("id").alias("p_id"), "Make", "Model", "Category", "inventory_id")
    inv = inventory.select(F.col("id").alias("inv_id"), F.col("quantity").alias("inv_quantity"))
    return (p.join(inv, p["inventory_id"] == inv["inv_id"], "inner")
            .select("p_id", "Make", "Model", "Category", "inv_quantity"))


def _with_dimensions(facts: DataFrame, product: DataFrame, inventory: DataFrame,
                     extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Attach labels and stock to per-product facts and sum them per report group.

    Repeated product or stock rows multiply the facts, as a row-level join would.
    """
    dims = broadcast_if_bounded(product_stock(product, inventory), persist=True)
    joined = facts.join(dims, facts["product_id"] == dims["p_id"], "inner")
    return (joined.groupBy(*extra_keys, *GROUP_KEYS)
            .agg(F.sum("sales").alias("Sales"), F.sum("revenue").alias("Revenue")))


def compat_groups(orders: DataFrame, details: DataFrame, product: DataFrame,
                  inventory: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """All groups of the historical report for one business date, keeping product_id.

    Columns: product_id, Make, Model, Category, inv_quantity, Sales, Revenue, LeftOver.
    """
    day = on_business_date(drop_incomplete(orders.select("id", "product_id", "quantity", "created_at")),
                           run_date)
    per_product = (day.groupBy("product_id")
                   .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("order_rows")))
    per_product = per_product.persist()
    small = fits(per_product)
    if small:
        per_product = F.broadcast(per_product)
    # Payment lines are keyed by product id under this profile: keep only the
    # lines whose order_id is one of the day's products, then sum per key.
    lines = (restrict_to_keys(details.select("order_id", "total", "unit"), "order_id",
                              per_product, "product_id", checked_small=small)
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(compat_amount()).alias("amount")))
    facts = (per_product.join(lines, per_product["product_id"] == lines["order_id"], "inner")
             .select("product_id",
                     (F.col("units") * F.col("lines")).alias("sales"),
                     (F.col("order_rows") * F.col("amount")).alias("revenue")))
    groups = _with_dimensions(facts, product, inventory)
    return groups.withColumn("LeftOver", (F.col("inv_quantity") - F.col("Sales")).cast("bigint"))


def daily_gross_revenue_compat(orders: DataFrame, details: DataFrame, product: DataFrame,
                               inventory: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """The historical report: twenty groups by revenue (NULLs last, then product_id), stamped.

    Columns: Make, Model, Category, Sales, Revenue, LeftOver, year, month, day.
    """
    to_date_value(run_date)
    top = (compat_groups(orders, details, product, inventory, run_date)
           .orderBy(F.desc_nulls_last("Revenue"), *[F.asc(c) for c in GROUP_KEYS])
           .limit(REPORT_LIMIT))
    return stamp_run_date(top.select("Make", "Model", "Category", "Sales", "Revenue", "LeftOver"),
                          run_date)


def paid_lines(details: DataFrame) -> DataFrame:
    """``order_id`` and dollar ``amount`` (in whole cents) of the payment lines the corrected cleaning keeps."""
    # As the orders' own type, so that lines shuffled once by order are summed and joined where they lie.
    return (clean_details(details.select("order_id", "user_id", "total", "unit"))
            .select(F.col("order_id").cast("bigint").alias("order_id"), usd_cents().alias("amount")))


def corrected_groups(orders: DataFrame, details: DataFrame, product: DataFrame,
                     inventory: DataFrame, run_date: str | _dt.date | None = None) -> DataFrame:
    """Corrected report groups, per business date (all dates when ``run_date`` is None).

    Columns: business_date, product_id, Make, Model, Category, inv_quantity,
    Sales, Revenue DECIMAL(28,2), LeftOver.
    """
    orders = orders.select("id", "product_id", "quantity", "created_at")
    if run_date is not None:
        # Membership in the date's spellings already proves the date: no parsing needed.
        kept = (on_business_date(orders, run_date)
                .where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
                .withColumn("business_date", F.lit(to_date_value(run_date))))
    else:
        kept = clean_orders(orders)
    lines = paid_lines(details)
    if run_date is not None:
        # Only the payment lines of the day's orders matter: a semi-join before the
        # aggregation keeps the rest of the history out of the shuffle (and lets Spark
        # prune the scan with a runtime filter built from the day's order ids).
        day_ids = kept.select(F.col("id").alias("_day_id"))
        lines = lines.join(day_ids, lines["order_id"] == day_ids["_day_id"], "left_semi")
    amounts = lines.groupBy("order_id").agg(F.sum("amount").alias("amount"))
    return paid_order_groups(kept.join(amounts, kept["id"] == amounts["order_id"], "inner"), product, inventory)


def paid_order_groups(paid: DataFrame, product: DataFrame, inventory: DataFrame) -> DataFrame:
    """The groups of :func:`corrected_groups` from orders with their ``business_date`` and ``amount`` in cents."""
    facts = (paid.groupBy("business_date", "product_id")
             .agg(F.sum("quantity").alias("sales"), F.sum("amount").alias("revenue")))
    groups = _with_dimensions(facts, product, inventory, extra_keys=("business_date",))
    return groups.select(
        "business_date", *GROUP_KEYS, "Sales",
        cents_to_usd(F.col("Revenue"), REVENUE_TYPE).alias("Revenue"),
        (F.col("inv_quantity") - F.col("Sales")).cast("bigint").alias("LeftOver"))


def daily_gross_revenue_corrected(orders: DataFrame, details: DataFrame, product: DataFrame,
                                  inventory: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """The corrected report for one date: every group, stamped with the run date.

    Columns: product_id, Make, Model, Category, Sales, Revenue, LeftOver, year, month, day.
    """
    to_date_value(run_date)
    groups = corrected_groups(orders, details, product, inventory, run_date)
    return stamp_run_date(
        groups.select("product_id", "Make", "Model", "Category", "Sales", "Revenue", "LeftOver"),
        run_date)


def revenue_by_business_date(orders: DataFrame, details: DataFrame, product: DataFrame,
                             inventory: DataFrame) -> DataFrame:
    """The corrected report for every business date at once (a backfill in one job)."""
    return corrected_groups(orders, details, product, inventory).select(
        "business_date", "product_id", "Make", "Model", "Category", "Sales", "Revenue", "LeftOver")


def daily_report(orders: DataFrame, details: DataFrame, product: DataFrame, inventory: DataFrame,
                 run_date: str | _dt.date, profile: str = CORRECTED) -> DataFrame:
    """The daily report of the chosen profile."""
    if profile == COMPAT:
        return daily_gross_revenue_compat(orders, details, product, inventory, run_date)
    if profile == CORRECTED:
        return daily_gross_revenue_corrected(orders, details, product, inventory, run_date)
    raise ValueError(f"profile must be one of {PROFILES}")


def sales_by_product(orders: DataFrame, details: DataFrame, product: DataFrame,
                     inventory: DataFrame) -> DataFrame:
    """Units and stored amounts per product and stock level over all complete orders.

    Orders (no NULL column, any date) pair with every payment line of their id;
    ``Sales`` sums quantity over those pairs and ``Revenue`` sums ``total`` as
    stored, neither converted nor multiplied by quantity.
    """
    complete = drop_incomplete(orders.select("id", "product_id", "quantity", "created_at"))
    lines = (details.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("amount")))
    facts = (complete.join(lines, complete["id"] == lines["order_id"], "inner")
             .groupBy("product_id")
             .agg(F.sum(F.col("quantity") * F.col("lines")).alias("sales"),
                  F.sum("amount").alias("revenue")))
    return (_with_dimensions(facts, product, inventory)
            .select("product_id", "Make", "Model", "Category", "inv_quantity",
                    F.col("Sales").cast("bigint").alias("Sales"),
                    F.col("Revenue").cast("bigint").alias("Revenue")))


def top_report_rows(report: DataFrame, n: int = REPORT_LIMIT) -> DataFrame:
    """The ``n`` rows with the highest revenue (NULLs last), ties by product and labels, ranked."""
    order = [F.desc_nulls_last("Revenue"), F.asc("product_id"), F.asc("Make"), F.asc("Model"),
             F.asc("Category")]
    top = report.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *[c for c in top.columns])


def leftover_stock(report: DataFrame) -> DataFrame:
    """Stock level, units sold and unclamped remaining stock per report row."""
    return report.select("product_id", F.col("inv_quantity").alias("stock"), "Sales", "LeftOver")


def oversold_products(report: DataFrame) -> DataFrame:
    """Report rows whose day's sales exceed their stock, with the shortfall."""
    return (report.where(F.col("LeftOver") < 0)
            .select("product_id", "Make", "Model", "Category", "Sales", "LeftOver",
                    (-F.col("LeftOver")).alias("shortfall")))


def revenue_rollup(report: DataFrame) -> DataFrame:
    """Report sales and revenue per (make, category), per make, and in total.

    Labels are trimmed and lower-cased; a NULL label is its own value, told apart
    from a subtotal row by ``level``.
    """
    keyed = report.select(F.lower(F.trim("Make")).alias("make"),
                          F.lower(F.trim("Category")).alias("category"), "Sales", "Revenue")
    rolled = (keyed.rollup("make", "category")
              .agg(F.sum("Sales").alias("Sales"), F.sum("Revenue").alias("Revenue"),
                   F.grouping_id().alias("_level")))
    level = (F.when(F.col("_level") == 0, F.lit("category"))
             .when(F.col("_level") == 1, F.lit("make")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "make", "category",
                         F.col("Sales").cast("bigint").alias("Sales"),
                         F.col("Revenue").cast("decimal(38,2)").alias("Revenue"))


def profile_diff(orders: DataFrame, details: DataFrame, product: DataFrame, inventory: DataFrame,
                 run_date: str | _dt.date) -> DataFrame:
    """Both profiles' groups for one date side by side (full outer match, NULL keys match)."""
    compat = compat_groups(orders, details, product, inventory, run_date).select(
        *[F.col(k).alias("c_" + k) for k in GROUP_KEYS],
        F.col("Sales").alias("compat_sales"), F.col("Revenue").alias("compat_revenue"))
    corrected = corrected_groups(orders, details, product, inventory, run_date).select(
        *[F.col(k).alias("k_" + k) for k in GROUP_KEYS],
        F.col("Sales").alias("corrected_sales"), F.col("Revenue").alias("corrected_revenue"))
    cond = [compat["c_" + k].eqNullSafe(corrected["k_" + k]) for k in GROUP_KEYS]
    both = compat.join(corrected, cond, "full_outer")
    keys = [F.coalesce(F.col("c_" + k), F.col("k_" + k)).alias(k) for k in GROUP_KEYS[:4]]
    stock = F.coalesce(F.col("c_inv_quantity"), F.col("k_inv_quantity")).alias("stock")
    return both.select(*keys, stock,
                       F.col("compat_sales").cast("bigint").alias("compat_sales"),
                       F.col("corrected_sales").cast("bigint").alias("corrected_sales"),
                       F.col("compat_revenue").cast("bigint").alias("compat_revenue"),
                       F.col("corrected_revenue").cast(REVENUE_TYPE).alias("corrected_revenue"))


def validate_report(report: DataFrame, orders: DataFrame, details: DataFrame, product: DataFrame,
                    inventory: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """Checks of a corrected daily report before readers see it: grain, stamps, totals.

    Columns: check_name, passed, failures.
    """
    from orderlake.functions.stamps import date_parts

    year, month, day = date_parts(run_date)
    # The published report has no stock column; stock = LeftOver + Sales.
    stock = (F.col("LeftOver") + F.col("Sales")).alias("stock")
    grain = (report.groupBy("product_id", "Make", "Model", "Category", stock)
             .agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("failures"))
             .select(F.lit("grain").alias("check_name"), "failures"))
    stamp_ok = ((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
    stamp = report.agg(F.count_if(~F.coalesce(stamp_ok, F.lit(False))).alias("failures")) \
        .select(F.lit("stamp").alias("check_name"), "failures")
    no_null = report.agg(F.count_if(F.col("Sales").isNull()).alias("failures")) \
        .select(F.lit("no_null_sales").alias("check_name"), "failures")
    # Expected units: the day's qualifying orders that have a kept payment line and a
    # product row with a stock row, each order row counted once.
    kept = clean_orders(orders.select("id", "product_id", "quantity", "created_at")) \
        .where(F.col("business_date") == F.lit(to_date_value(run_date)))
    paid = clean_details(details.select("order_id", "user_id", "total")).select("order_id")
    kept = kept.join(paid, kept["id"] == paid["order_id"], "left_semi")
    stocked = product_stock(product, inventory).select("p_id")
    kept = kept.join(stocked, kept["product_id"] == stocked["p_id"], "left_semi")
    # Expected units count positive, reported units negative: the sum is 0 when they agree.
    signed = (kept.select(F.col("quantity").cast("bigint").alias("v"))
              .unionByName(report.select((-F.col("Sales")).cast("bigint").alias("v"))))
    total = signed.agg(F.coalesce(F.sum("v"), F.lit(0)).alias("diff")).select(
        F.lit("sales_total").alias("check_name"),
        F.when(F.col("diff") == 0, F.lit(0)).otherwise(F.lit(1)).alias("failures"))
    checks = grain.unionByName(stamp).unionByName(no_null).unionByName(total)
    return checks.select("check_name", (F.col("failures") == 0).alias("passed"),
                         F.col("failures").cast("bigint").alias("failures"))
