"""CSV files on storage: the seed export dialect, read and written with Spark's CSV source.

Dialect: comma separated, ``"`` quoted with ``""`` inside, one header line.
Spark's defaults would alter data, so every option that matters is set
explicitly: spaces are kept (no trimming), NULL is an empty unquoted cell and
'' a quoted empty cell, and quoted line breaks are read back (``multiLine``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, the CSV parser reports an unquoted empty cell as the null marker and a quoted
# empty cell as the empty value. With nullValue '' both would compare equal to it and
# become NULL, so the marker is a character that never occurs in the data.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true",
                "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV dataset at ``path``: header, no index column, NULL as an empty cell.

    An existing dataset at ``path`` is never deleted; the write fails instead, so
    a new version goes to a new path and readers move to it.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV dataset of this dialect; with ``schema`` columns are typed as declared.

    Without a schema every column is read as text (no inference), and malformed
    lines fail the read instead of being dropped.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
