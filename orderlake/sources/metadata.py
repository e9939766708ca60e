"""Table metadata and previews: schemas as rows, first rows by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

SCHEMA_ROWS = StructType([
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
    StructField("nullable", BooleanType(), False),
])


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column in table order: 1-based position, name, SQL type name, nullability.

    Built from the analysed schema only; no data is read.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (default: id, then the other columns, NULLs first).

    Planned as a top-n per partition plus a merge, never a full sort.
    """
    order = order_by or ["id", *[c for c in df.columns if c != "id"]]
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)
