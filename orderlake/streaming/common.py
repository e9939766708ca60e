"""Shared pieces of the streaming jobs.

Streams read a lake folder partitioned by load date (``year=/month=/day=``) as
a file source: every load that lands in the folder becomes new input. Work is
done per micro-batch in ``foreachBatch`` with ordinary DataFrame operations,
and every write is idempotent for its batch id, so a batch replayed after a
failure (Spark replays the last uncommitted batch from the checkpoint) leaves
the same result as one clean run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.schemas import LOAD_DATE_COLUMNS, lake_schema
from orderlake.sources.lake import append_lake, lake_exists, read_lake, table_path


def read_lake_stream(spark: SparkSession, root: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A lake table as a stream of its arriving files, with the declared schema."""
    reader = spark.readStream.schema(lake_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(root, table))


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a stream whose micro-batches go to ``handler(batch, batch_id)``.

    With ``available_now`` the query processes what has arrived and stops, as a
    scheduled run does; otherwise it keeps running.
    """
    # A handler that looks at a batch twice reads its files twice: they are far smaller than its rows in memory.
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_load_dates(batch: DataFrame) -> list[tuple[str, str, str]]:
    """The distinct load dates in a batch (a handful of values per micro-batch)."""
    return [tuple(r) for r in batch.select(*LOAD_DATE_COLUMNS).distinct().collect()]


def load_date_filter(dates: list[tuple[str, str, str]]):
    """A predicate selecting exactly these load-date partitions (prunes the others)."""
    cond = F.lit(False)
    for year, month, day in dates:
        cond = cond | ((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
    return cond


def append_once(spark: SparkSession, rows: DataFrame, batch_id: int, root: str, table: str) -> None:
    """Append a batch's rows to a lake table, each as often as the batch holds it, tagged with the batch.

    A batch replayed after a crash leaves out what its earlier attempt already
    committed. Equal rows of other batches have other tags and all stay.
    """
    tagged = rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
    if lake_exists(spark, root, table, tagged.schema):
        dates = batch_load_dates(rows)
        if not dates:
            return
        written = read_lake(spark, root, table, tagged.schema).where(load_date_filter(dates) & (F.col("batch") == batch_id))
        if not written.isEmpty():
            tagged = tagged.exceptAll(written.select(*tagged.columns))
    append_lake(tagged, root, table)
