"""Streaming quarantine: divert failing orders to the reject dataset as they arrive.

Rejects are appended to a reject table partitioned by load date, tagged with
their batch; a batch replayed after a crash leaves out what its earlier attempt
already committed, so every failing row is kept, repeated ones as often as they
arrive, and nothing is deleted. Clean rows go on to the lake through
the exactly-once ingest. The reject table read whole equals the batch
quarantine over every row that arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.cleaning import order_reject_reason
from orderlake.schemas import ORDER_REJECT_SCHEMA
from orderlake.sources.lake import read_lake
from orderlake.streaming.common import append_once, read_lake_stream, start_batches
from orderlake.streaming.ingest import append_batch

REJECT_TABLE = "order_rejects"


def divert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, rejects_root: str,
                 clean_root: str | None) -> None:
    tagged = batch.withColumn("reason", order_reject_reason())
    rejects = tagged.where(F.col("reason").isNotNull()).select(*ORDER_REJECT_SCHEMA.fieldNames())
    append_once(spark, rejects, batch_id, rejects_root, REJECT_TABLE)
    if clean_root:
        append_batch(spark, tagged.where(F.col("reason").isNull()).drop("reason"), clean_root, "shop_orders")


def start_quarantine(spark: SparkSession, landing_root: str, rejects_root: str, checkpoint: str,
                     clean_root: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    stream = read_lake_stream(spark, landing_root, "shop_orders", max_files_per_trigger)
    return start_batches(stream, lambda df, bid: divert_batch(spark, df, bid, rejects_root, clean_root),
                         checkpoint, available_now)


def read_rejects(spark: SparkSession, rejects_root: str) -> DataFrame:
    """Every diverted row, in the batch quarantine's columns."""
    return read_lake(spark, rejects_root, REJECT_TABLE, ORDER_REJECT_SCHEMA).select(
        *ORDER_REJECT_SCHEMA.fieldNames())
