"""The date-partitioned Parquet lake.

Layout: each table lives at ``<root>/<table>.parquet``. That path is either a
folder partitioned as ``year=YYYY/month=MM/day=DD`` (what :func:`append_lake`
writes) or a single Parquet file whose rows carry those columns. Both read the
same way with a declared schema, so the load-date columns stay zero-padded
text and an empty folder reads as an empty table rather than failing schema
inference.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.stamps import clashing_columns, date_parts
from orderlake.schemas import LOAD_DATE_COLUMNS, lake_schema


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_lake(spark: SparkSession, root: str, table: str,
              schema: StructType | None = None) -> DataFrame:
    """Every row of a lake table, all load dates, with the declared schema."""
    return spark.read.schema(schema or lake_schema(table)).parquet(table_path(root, table))


def read_lake_partition(spark: SparkSession, root: str, table: str,
                        load_date: str | _dt.date, schema: StructType | None = None) -> DataFrame:
    """Rows of one load date; on a partitioned folder only that partition is listed and read."""
    year, month, day = date_parts(load_date)
    return (read_lake(spark, root, table, schema)
            .where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)))


def lake_files(spark: SparkSession, root: str, table: str, load_date: str | _dt.date) -> DataFrame:
    """The data files of one load date, by name, with their number of rows."""
    return (read_lake_partition(spark, root, table, load_date).groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("file"))


def read_lake_file(spark: SparkSession, root: str, table: str, file: str) -> DataFrame:
    """The rows of one named data file below a lake table's folder, reading no other file.

    The file itself holds no load date; its folders name it, so ``year``,
    ``month`` and ``day`` are taken from the path.
    """
    return spark.read.schema(lake_schema(table)).option("basePath", table_path(root, table)).parquet(file)


def is_missing_path(exc: AnalysisException) -> bool:
    condition = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def lake_exists(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> bool:
    """Whether the lake table's path exists (it may still hold no rows)."""
    try:
        read_lake(spark, root, table, schema)
        return True
    except AnalysisException as exc:
        if is_missing_path(exc):
            return False
        raise


def high_water_mark(spark: SparkSession, root: str, table: str, key: str = "id") -> int | None:
    """Largest ``key`` in the lake table, or None when it is missing or holds no rows.

    Only a missing path or an empty table mean "no mark"; any other read error
    propagates, since treating it as empty would trigger a full reload.
    """
    try:
        df = read_lake(spark, root, table)
    except AnalysisException as exc:
        if is_missing_path(exc):
            return None
        raise
    return df.agg(F.max(key)).first()[0]


def lake_marks(spark: SparkSession, root: str, tables: list[str] | tuple[str, ...],
               key: str = "id") -> DataFrame:
    """One row per table with its mark (largest id), NULL when missing or empty."""
    parts = []
    for table in tables:
        if lake_exists(spark, root, table):
            part = read_lake(spark, root, table).agg(F.max(key).cast("bigint").alias("mark"))
        else:
            part = spark.range(1).select(F.lit(None).cast("bigint").alias("mark"))
        parts.append(part.select(F.lit(table).alias("table_name"), "mark"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_lake_columns(df: DataFrame) -> None:
    """The load-date columns must be present, lower-case, and unique ignoring case."""
    missing = [c for c in LOAD_DATE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"lake rows need the load-date columns {missing}")
    clash = [c for c in clashing_columns(df) if c not in LOAD_DATE_COLUMNS]
    if clash:
        raise ValueError(f"columns {clash} differ from a load-date column only in case")


def append_lake(df: DataFrame, root: str, table: str, gather: bool = True) -> None:
    """Append rows as Parquet partitioned by year, month, day; existing data stays.

    Rows are gathered by load date, so that a date gets one file instead of one
    from every task; adaptive execution splits a large date over several tasks.
    Without ``gather`` they are written as they lie.
    """
    check_lake_columns(df)
    rows = df.hint("rebalance", *LOAD_DATE_COLUMNS) if gather else df
    rows.write.mode("append").partitionBy(*LOAD_DATE_COLUMNS).parquet(table_path(root, table))


def write_new_lake_table(df: DataFrame, root: str, table: str) -> None:
    """Write rows as a new lake table partitioned by year, month, day; an existing one is refused.

    Used to publish a rewritten table (for example deduplicated) under a new root
    that readers then switch to, instead of deleting the old files in place.
    """
    check_lake_columns(df)
    df.hint("rebalance", *LOAD_DATE_COLUMNS).write.mode("errorifexists").partitionBy(*LOAD_DATE_COLUMNS).parquet(table_path(root, table))


class Lake:
    """Named access to the lake tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_lake(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
