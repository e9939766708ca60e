"""Reading and writing the shop database over JDBC.

Reads are split over many connections on the ``id`` range. The source's
largest id is read first and the read is limited to ``id <= maximum``, so rows
inserted while the parallel reads run are left for the next load instead of
being seen by some connections and not others. The incremental filter
``id > mark`` is a DataFrame filter, which Spark applies inside the database
query. Credentials come from the caller, never from code.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.catalog import check_name


@dataclass
class JdbcSource:
    url: str
    properties: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_args(cls, url: str, user: str | None, password_env: str | None) -> "JdbcSource":
        props = {}
        if user:
            props["user"] = user
        if password_env:
            props["password"] = os.environ[password_env]
        return cls(url, props)


def quoted_table(url: str, table: str) -> str:
    """The table's name for the database at ``url``; ``user``, a reserved word in several, is quoted its way."""
    if check_name(table).lower() != "user":
        return table
    quote = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    return f"{quote}{table}{quote}"


def source_max_id(spark: SparkSession, conn: JdbcSource, table: str, key: str = "id") -> int | None:
    """The source table's largest key, read with a one-row query."""
    query = f"(SELECT MAX({check_name(key)}) AS mx FROM {quoted_table(conn.url, table)}) t"
    row = spark.read.jdbc(conn.url, query, properties=conn.properties).first()
    return None if row is None or row[0] is None else int(row[0])


def read_jdbc(spark: SparkSession, conn: JdbcSource, table: str, key: str = "id",
              after: int | None = None, num_partitions: int = 64, fetch_size: int = 10_000) -> DataFrame:
    """All rows (or those with ``key > after``) of a database table, read in parallel.

    The key range ``(after, maximum]`` is split into ``num_partitions`` strides,
    one connection each; ``fetchsize`` keeps round trips few.
    """
    upper = source_max_id(spark, conn, table, key)
    props = {**conn.properties, "fetchsize": str(fetch_size)}
    if upper is None or (after is not None and upper <= after):
        empty = spark.read.jdbc(conn.url, quoted_table(conn.url, table), properties=props)
        return empty.where(F.lit(False))
    lower = 0 if after is None else after
    df = spark.read.jdbc(conn.url, quoted_table(conn.url, table), column=key, lowerBound=lower + 1,
                         upperBound=upper + 1, numPartitions=max(1, num_partitions), properties=props)
    df = df.where(F.col(key) <= F.lit(upper))
    if after is not None:
        df = df.where(F.col(key) > F.lit(after))
    return df


def write_jdbc(df: DataFrame, conn: JdbcSource, table: str, batch_size: int = 10_000,
               rename: dict[str, str] | None = None) -> None:
    """Append every row to an existing database table, binding columns by name.

    ``rename`` maps DataFrame column names to database column names (for
    example ``model_year`` -> ``Year``). Rows are inserted in batches.
    """
    out = df
    for src, dst in (rename or {}).items():
        out = out.withColumnRenamed(src, dst)
    props = {**conn.properties, "batchsize": str(batch_size)}
    out.write.jdbc(conn.url, quoted_table(conn.url, table), mode="append", properties=props)
