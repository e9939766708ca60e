"""Continuous ingest: append each arriving row to the lake exactly once.

Each micro-batch is reduced to distinct rows, and rows already present in the
target (only the partitions of the batch's own load dates are read, so the
check does not grow with the lake) are dropped. Replaying a batch after a crash
therefore appends only what the interrupted attempt had not committed, which
makes every batch's write all or nothing once it completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.schemas import LOAD_DATE_COLUMNS
from orderlake.sources.lake import append_lake, lake_exists, read_lake
from orderlake.streaming.common import load_date_filter, read_lake_stream, start_batches

PART_ROWS = 250_000  # about as many rows are compared together, whatever the size of a batch


def new_rows(spark: SparkSession, batch: DataFrame, target_root: str, table: str) -> DataFrame:
    """Distinct batch rows not yet in the target's partitions of the same load dates.

    Both are shuffled once, by load date and a part of it chosen by id, so that
    the result can be written as it lies.
    """
    def sizes(rows: DataFrame) -> dict[tuple, int]:
        """Rows of each load date (a handful per micro-batch)."""
        return {tuple(r)[:-1]: r[-1] for r in rows.groupBy(*LOAD_DATE_COLUMNS).count().collect()}

    columns, held = batch.columns, sizes(batch)
    both = batch.withColumn("held", F.lit(False))
    if held and lake_exists(spark, target_root, table):
        present = read_lake(spark, target_root, table).where(load_date_filter(list(held)))
        for date, rows in sizes(present).items():
            held[date] += rows
        both = both.unionByName(present.select(*columns).withColumn("held", F.lit(True)))
    parts = F.lit(1)
    for rows in sorted({n // PART_ROWS for n in held.values()} - {0}):
        parts = F.when(load_date_filter([d for d, n in held.items() if n // PART_ROWS == rows]), rows + 1).otherwise(parts)
    # More partitions than parts, so that few parts share one.
    return (both.withColumn("part", F.pmod(F.xxhash64("id"), parts))
            .repartition(2 * sum(held.values()) // PART_ROWS + 1, *LOAD_DATE_COLUMNS, "part")
            .groupBy(*columns, "part").agg(F.bool_or("held").alias("held")).where(~F.col("held")).select(*columns))


def append_batch(spark: SparkSession, batch: DataFrame, target_root: str, table: str) -> None:
    append_lake(new_rows(spark, batch, target_root, table), target_root, table, gather=False)


def start_ingest(spark: SparkSession, landing_root: str, target_root: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream ``table`` from the landing folder into the target lake, each row once."""
    stream = read_lake_stream(spark, landing_root, table, max_files_per_trigger)
    return start_batches(stream, lambda df, _id: append_batch(spark, df, target_root, table),
                         checkpoint, available_now)
