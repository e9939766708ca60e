"""Streaming corrected revenue: keep the per-date report current while orders and lines arrive.

Orders and payment lines arrive as two file streams, unioned into one tagged
stream so they share one checkpoint. Each micro-batch appends its rows to
accumulated copies partitioned by load date and tagged with the batch (rows as
they stand, so repeated rows count as in the batch report; a replayed batch
leaves out what its earlier attempt committed), finds the business dates it can change (dates of its
orders, and of the already-known orders its payment lines belong to),
recomputes the report only for those dates from the accumulated rows, and
appends them to the report log tagged with the batch id. Readers take, per
business date, the rows of the newest batch. A payment line arriving after its
order therefore still counts, the final report equals the batch backfill over
the same rows, and no file is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from orderlake.plans.incremental_report import affected_dates, report_for_dates
from orderlake.schemas import lake_schema
from orderlake.sources.lake import read_lake
from orderlake.streaming.common import append_once, read_lake_stream, start_batches

ORDER_COLUMNS = lake_schema("shop_orders").fieldNames()
DETAIL_COLUMNS = lake_schema("order_detail").fieldNames()


def tagged_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders and payment lines as one stream: ``kind`` plus the columns of both tables."""
    orders = read_lake_stream(spark, landing_root, "shop_orders", max_files_per_trigger)
    details = read_lake_stream(spark, landing_root, "order_detail", max_files_per_trigger)
    o = orders.select(F.lit("order").alias("kind"), F.struct(*ORDER_COLUMNS).alias("o"),
                      F.lit(None).cast(lake_schema("order_detail")).alias("d"))
    d = details.select(F.lit("detail").alias("kind"), F.lit(None).cast(lake_schema("shop_orders")).alias("o"),
                       F.struct(*DETAIL_COLUMNS).alias("d"))
    return o.unionByName(d)


def _append_batch_rows(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Add this batch's orders and lines to the accumulated copies (replay-safe, append-only)."""
    for kind, table, field in (("order", "shop_orders", "o"), ("detail", "order_detail", "d")):
        rows = batch.where(F.col("kind") == kind).select(f"{field}.*")
        append_once(spark, rows, batch_id, state_root, table)


def update_report(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str, report_path: str,
                  product: DataFrame, inventory: DataFrame) -> None:
    _append_batch_rows(spark, batch, batch_id, state_root)
    orders, details = (_accumulated(spark, state_root, table) for table in ("shop_orders", "order_detail"))
    # The batch's rows are read back by its tag, a column or two of them instead of whole rows.
    new_orders, new_lines = (rows.where(F.col("batch") == batch_id) for rows in (orders, details))
    dates = affected_dates(orders, new_orders, new_lines)
    if dates:
        (report_for_dates(orders, details, product, inventory, dates)
         .withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("business_date").parquet(report_path))


def _accumulated(spark: SparkSession, state_root: str, table: str) -> DataFrame:
    """Every row that has arrived, tagged with its ``batch``."""
    return read_lake(spark, state_root, table, StructType([*lake_schema(table), StructField("batch", LongType())]))


def start_revenue(spark: SparkSession, landing_root: str, product: DataFrame, inventory: DataFrame,
                  state_root: str, report_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = tagged_stream(spark, landing_root, max_files_per_trigger)
    return start_batches(
        stream, lambda df, bid: update_report(spark, df, bid, state_root, report_path, product, inventory),
        checkpoint, available_now)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The streamed report in the backfill's columns: per business date, the newest batch's rows."""
    log = spark.read.parquet(report_path)
    # One row per business date.
    newest = log.groupBy("business_date").agg(F.max("batch").alias("newest"))
    current = log.join(F.broadcast(newest), "business_date").where(F.col("batch") == F.col("newest"))
    # A replayed batch may have appended its rows twice; report rows are unique per group.
    return current.select("business_date", "product_id", "Make", "Model", "Category", "Sales", "Revenue",
                          "LeftOver").distinct()
