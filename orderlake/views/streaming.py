"""Streaming results over a lake folder.

Each function lays the given table out as a landing folder partitioned by load
date (the shape in which loads arrive), runs the streaming job over it until it
has caught up, and returns what the job wrote. All output, state and
checkpoints live below a fresh folder of the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import new_work_dir
from orderlake.sources.lake import Lake, append_lake, read_lake
from orderlake.streaming import ingest as SI
from orderlake.streaming import late_orders as SL
from orderlake.streaming import quarantine as SQ
from orderlake.streaming import revenue as SR


def landing_folder(spark: SparkSession, lake_root: str, tables: tuple[str, ...], work: str) -> str:
    """The tables written as a load-date partitioned folder, as loads land."""
    landing = f"{work}/landing"
    lake = Lake(spark, lake_root)
    for table in tables:
        append_lake(lake.table(table), landing, table)
    return landing


def streaming_ingest(spark: SparkSession, lake_root: str, table: str = "shop_orders") -> DataFrame:
    """Orders streamed into a fresh lake, each distinct row appended once; the lake afterwards."""
    work = new_work_dir(spark, "stream-ingest")
    landing = landing_folder(spark, lake_root, (table,), work)
    SI.start_ingest(spark, landing, f"{work}/lake", table, f"{work}/checkpoint").awaitTermination()
    return read_lake(spark, f"{work}/lake", table)


def streaming_quarantine(spark: SparkSession, lake_root: str) -> DataFrame:
    """Failing orders diverted as they stream in; the reject dataset afterwards."""
    work = new_work_dir(spark, "stream-quarantine")
    landing = landing_folder(spark, lake_root, ("shop_orders",), work)
    SQ.start_quarantine(spark, landing, f"{work}/rejects", f"{work}/checkpoint",
                        clean_root=f"{work}/lake").awaitTermination()
    return SQ.read_rejects(spark, f"{work}/rejects")


def streaming_daily_revenue(spark: SparkSession, lake_root: str) -> DataFrame:
    """The corrected per-date report kept current while orders and lines stream in."""
    work = new_work_dir(spark, "stream-revenue")
    landing = landing_folder(spark, lake_root, ("shop_orders", "order_detail"), work)
    lake = Lake(spark, lake_root)
    SR.start_revenue(spark, landing, lake.product, lake.inventory, f"{work}/state", f"{work}/report",
                     f"{work}/checkpoint").awaitTermination()
    return SR.read_report(spark, f"{work}/report")


def streaming_late_orders(spark: SparkSession, lake_root: str) -> DataFrame:
    """Orders arriving more than a week behind the business dates already seen."""
    work = new_work_dir(spark, "stream-late")
    landing = landing_folder(spark, lake_root, ("shop_orders",), work)
    SL.start_late_orders(spark, landing, f"{work}/state", f"{work}/late",
                         f"{work}/checkpoint").awaitTermination()
    return SL.read_flags(spark, f"{work}/late")
