"""Flagging late orders: orders whose business date lies more than a week behind what was seen.

The watermark of a load is the latest business date among all earlier loads,
minus seven days. A business date after its own row's load date was misread or
lies ahead, and does not move the watermark. The job keeps one small state row per load date (its latest
business date), bounded by the calendar rather than the data. For each batch
it merges the batch's per-load-date maxima into the state, derives each load
date's watermark from the loads before it, and emits the batch's rows whose
business date lies before their load's watermark. Computing per load date
makes the result independent of how many loads one micro-batch carries. State
and flags are appended tagged with the batch id; a replayed batch reads the
state of the batch before it and subtracts the flags its earlier attempt
committed, so nothing is counted twice and no file is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import load_date, parse_business_date
from orderlake.sources.lake import is_missing_path
from orderlake.streaming.common import read_lake_stream, start_batches

WATERMARK_DELAY_DAYS = 7


STATE_SCHEMA = "batch bigint, load_date date, latest date"
FLAG_SCHEMA = "batch bigint, id bigint, business_date date, load_date date, watermark date"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if is_missing_path(exc):
            return None
        raise


def latest_dates(dated: DataFrame) -> DataFrame:
    """Per load date, the latest business date that had been reached by then (NULL if none)."""
    reached = F.when(F.col("business_date") <= F.col("load_date"), F.col("business_date"))
    return dated.groupBy("load_date").agg(F.max(reached).alias("latest"))


def flag_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str, output: str) -> None:
    dated = (batch.select("id", parse_business_date("created_at").alias("business_date"),
                          load_date().alias("load_date"))
             .where(F.col("business_date").isNotNull()))
    batch_max = latest_dates(dated)
    saved = _read(spark, state_root, STATE_SCHEMA)
    state = batch_max
    if saved is not None:
        state = saved.where(F.col("batch") == batch_id - 1).select("load_date", "latest").unionByName(batch_max)
    state = state.groupBy("load_date").agg(F.max("latest").alias("latest"))
    state.select(F.lit(batch_id).cast("bigint").alias("batch"), "load_date", "latest").coalesce(1) \
        .write.mode("append").parquet(state_root)
    current = _read(spark, state_root, STATE_SCHEMA).where(F.col("batch") == batch_id) \
        .groupBy("load_date").agg(F.max("latest").alias("latest"))
    # One row per load date: the window spans the calendar, not the data.
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = current.select("load_date", F.date_sub(F.max("latest").over(earlier),
                                                    WATERMARK_DELAY_DAYS).alias("watermark"))
    late = (dated.join(F.broadcast(marks), "load_date")
            .where(F.col("business_date") < F.col("watermark"))
            .select(F.lit(batch_id).cast("bigint").alias("batch"), "id", "business_date", "load_date", "watermark"))
    written = _read(spark, output, FLAG_SCHEMA)
    if written is not None:
        late = late.exceptAll(written.where(F.col("batch") == batch_id))
    late.write.mode("append").parquet(output)


def start_late_orders(spark: SparkSession, landing_root: str, state_root: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = read_lake_stream(spark, landing_root, "shop_orders", max_files_per_trigger)
    return start_batches(stream, lambda df, bid: flag_batch(spark, df, bid, state_root, output),
                         checkpoint, available_now)


def read_flags(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(FLAG_SCHEMA).parquet(output).select("id", "business_date", "load_date", "watermark")
