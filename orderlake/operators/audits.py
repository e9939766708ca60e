"""Data-quality audits over lake tables.

Each audit is one or two aggregations per table. Hot values (a best-selling
product, the guest account) are first reduced map-side to one row per value,
so no audit gathers a large group into a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlake.functions.currency import compat_amount, fits_int32, wrap_int32
from orderlake.functions.dates import date_shape, load_date, parse_business_date, parses_as_date
from orderlake.operators.cleaning import order_reject_reason
from orderlake.operators.dedup import distinct_rows
from orderlake.schemas import LOAD_DATE_COLUMNS, TEXT_LIMITS


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of each table (empty strings are not NULL), with the row count."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long_form = counts.unpivot("_rows", df.columns, "column_name", "nulls")
        parts.append(long_form.select(F.lit(name).alias("table_name"), "column_name",
                                      F.col("nulls").cast("bigint").alias("nulls"),
                                      F.col("_rows").cast("bigint").alias("rows")))
    return union_all(parts)


def constraint_violations(tables: dict[str, DataFrame],
                          limits: dict[str, dict[str, int]] = TEXT_LIMITS) -> DataFrame:
    """Rows breaking the source DDL per table and rule (key, not-null, unsigned, text length)."""
    parts = []
    for name, df in tables.items():
        rules: dict[str, Column] = {
            "duplicate_id": F.count(F.lit(1)) - F.count_distinct("id"),
            "null_id": F.count_if(F.col("id").isNull()),
            "non_positive_id": F.count_if(F.col("id") < 1),
        }
        for column, limit in limits.get(name, {}).items():
            rules[f"too_long:{column}"] = F.count_if(F.char_length(column) > limit)
        counts = df.agg(*[expr.cast("bigint").alias(rule) for rule, expr in rules.items()])
        long_form = counts.unpivot([], list(rules), "rule", "violations")
        parts.append(long_form.select(F.lit(name).alias("table_name"), "rule", "violations"))
    return union_all(parts)


def duplicate_load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids stored in more than one row: copies, distinct load dates, distinct contents."""
    parts = []
    for name, df in tables.items():
        content = [c for c in df.columns if c not in LOAD_DATE_COLUMNS]
        # Most ids are stored once; whole rows are only compared for the others.
        repeated = df.groupBy(F.col("id").alias("repeated_id")).count().where(F.col("count") > 1)
        per_id = (df.join(repeated, F.col("id").eqNullSafe(F.col("repeated_id")), "left_semi").groupBy("id")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.count_distinct(F.struct(*LOAD_DATE_COLUMNS)).alias("load_dates"),
                       F.count_distinct(F.struct(*content)).alias("variants")))
        parts.append(per_id.select(F.lit(name).alias("table_name"), "id",
                                   *[F.col(c).cast("bigint").alias(c)
                                     for c in ("copies", "load_dates", "variants")]))
    return union_all(parts)


# The references between the shop tables: (name, referring table, column, target table).
REFERENCES = (
    ("product.inventory_id->inventory.id", "product", "inventory_id", "inventory"),
    ("shop_orders.product_id->product.id", "shop_orders", "product_id", "product"),
    ("order_detail.order_id->shop_orders.id", "order_detail", "order_id", "shop_orders"),
    ("order_detail.user_id->user_account.id", "order_detail", "user_id", "user_account"),
    ("user_details.user_id->user_account.id", "user_details", "user_id", "user_account"),
)


def orphan_reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows, NULLs, rows pointing at no target id, and distinct such values."""
    parts = []
    for name, source, column, target in REFERENCES:
        ref = tables[source]
        totals = ref.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(column).isNull()).alias("nulls"))
        # One row per referenced value before the anti-join, so hot values cost one row.
        per_value = ref.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        ids = tables[target].select(F.col("id").alias("_target")).distinct()
        orphans = (per_value.join(ids, per_value[column] == ids["_target"], "left_anti")
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphans"),
                        F.count(F.lit(1)).alias("orphan_values")))
        parts.append(totals.unionByName(orphans, allowMissingColumns=True)
                     .agg(F.lit(name).alias("reference"),
                          F.max("rows").cast("bigint").alias("rows"),
                          F.max("nulls").cast("bigint").alias("nulls"),
                          F.max("orphans").cast("bigint").alias("orphans"),
                          F.max("orphan_values").cast("bigint").alias("orphan_values")))
    return union_all(parts)


def lake_partition_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and load date: rows, distinct ids, id range, and rows at or below the earlier mark."""
    from pyspark.sql import Window

    parts = []
    for name, df in tables.items():
        dated = df.select("id", load_date().alias("load_date"))
        per_date = dated.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"),
            F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        # The window runs over one row per load date of one table.
        earlier = Window.partitionBy(F.lit(name)).orderBy("load_date").rowsBetween(
            Window.unboundedPreceding, -1)
        marks = per_date.withColumn("prior_mark", F.max("max_id").over(earlier))
        # One row per load date: bounded by the calendar, not by the data.
        below = (dated.join(F.broadcast(marks.select("load_date", "prior_mark")), "load_date")
                 .groupBy("load_date")
                 .agg(F.count_if(F.col("id") <= F.col("prior_mark")).alias("below_mark")))
        parts.append(marks.join(below, "load_date").select(
            F.lit(name).alias("table_name"), "load_date",
            *[F.col(c).cast("bigint").alias(c) for c in ("rows", "ids", "min_id", "max_id", "below_mark")]))
    return union_all(parts)


def late_arrival_audit(orders: DataFrame) -> DataFrame:
    """Distinct orders with a readable date, counted by business date and days until loaded."""
    dated = (distinct_rows(orders)
             .select(parse_business_date("created_at").alias("business_date"),
                     load_date().alias("load_date"))
             .where(F.col("business_date").isNotNull()))
    return (dated.groupBy("business_date",
                          F.datediff("load_date", "business_date").cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("orders")))


def date_format_profile(orders: DataFrame) -> DataFrame:
    """Per load date: order-date spellings by shape, whether they parse, and how often."""
    return (orders.groupBy(load_date().alias("load_date"), date_shape("created_at").alias("shape"),
                           parses_as_date("created_at").alias("parses"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unparseable_dates(tables: dict[str, DataFrame], column: str = "created_at") -> DataFrame:
    """Distinct non-NULL date values that do not read as a date, per table, with counts."""
    parts = []
    for name, df in tables.items():
        bad = df.where(F.col(column).isNotNull() & ~parses_as_date(column))
        parts.append(bad.groupBy(F.col(column).alias("created_at"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "created_at", "rows"))
    return union_all(parts)


def hot_key_profile(columns: dict[str, tuple[DataFrame, str]], top: int = 5) -> DataFrame:
    """The ``top`` heaviest values of each key column (NULL counted, ties by smaller value)."""
    from pyspark.sql import Window

    parts = []
    for name, (df, column) in columns.items():
        counts = df.groupBy(F.col(column).cast(LongType()).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"))
        heaviest = (counts.orderBy(F.desc("rows"), F.asc_nulls_last("value")).limit(top)
                    .withColumn("is_total", F.lit(False)))
        total = counts.agg(F.sum("rows").alias("rows")).select(
            F.lit(None).cast(LongType()).alias("value"), "rows", F.lit(True).alias("is_total"))
        parts.append(heaviest.unionByName(total).withColumn("column_name", F.lit(name)))
    # Every window below spans at most ``top`` + 1 rows of one column.
    per_column = Window.partitionBy("column_name")
    ranked = union_all(parts).withColumn(
        "all_rows", F.max(F.when(F.col("is_total"), F.col("rows"))).over(per_column)
    ).where(~F.col("is_total"))
    order = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    return ranked.select("column_name", F.row_number().over(order).cast("int").alias("rank"),
                         "value", F.col("rows").cast("bigint").alias("rows"),
                         (F.col("rows") / F.col("all_rows")).cast("double").alias("share"))


def order_fanout(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distribution of payment lines per order, plus one row (lines NULL) for unmatched lines."""
    order_ids = orders.select("id").distinct().withColumn("known", F.lit(True))
    per_order = distinct_rows(details).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    # One join serves both: orders without lines and lines without order are its outer rows.
    counts = (order_ids.join(per_order, order_ids["id"] == per_order["order_id"], "full")
              .groupBy(F.when(F.col("known"), F.coalesce("n", F.lit(0))).cast("bigint").alias("lines"))
              .agg(F.sum(F.when(F.col("known"), 1).otherwise(F.col("n"))).alias("orders")))
    always = orders.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("orders"))
    return counts.unionByName(always).groupBy("lines").agg(F.sum("orders").cast("bigint").alias("orders"))


def amount_overflow_audit(details: DataFrame) -> DataFrame:
    """VND lines whose x40 conversion leaves the 32-bit range, with the value it would wrap to."""
    converted = compat_amount()
    return (details.where((F.col("unit") == F.lit("VND")) & ~fits_int32(converted))
            .select("id", "total", converted.alias("converted"), wrap_int32(converted).alias("wrapped")))


def reject_rate_by_load_date(orders: DataFrame) -> DataFrame:
    """Per load date: order rows by first failing corrected rule ('ok' when none), with shares."""
    from pyspark.sql import Window

    counts = (orders.groupBy(load_date().alias("load_date"),
                             F.coalesce(order_reject_reason(), F.lit("ok")).alias("reason"))
              .agg(F.count(F.lit(1)).alias("rows")))
    # The window spans the handful of reasons of one load date.
    per_date = Window.partitionBy("load_date")
    return counts.select("load_date", "reason", F.col("rows").cast("bigint").alias("rows"),
                         (F.col("rows") / F.sum("rows").over(per_date)).cast("double").alias("share"))


def product_label_collisions(product: DataFrame) -> DataFrame:
    """Label triples (exact, non-NULL) shared by two or more distinct product ids."""
    labelled = (product.select("id", "Make", "Model", "Category").distinct()
                .where(F.col("Make").isNotNull() & F.col("Model").isNotNull()
                       & F.col("Category").isNotNull()))
    return (labelled.groupBy("Make", "Model", "Category")
            .agg(F.count_distinct("id").alias("products"), F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.col("products") >= 2)
            .select("Make", "Model", "Category", F.col("products").cast("bigint").alias("products"), "ids"))
