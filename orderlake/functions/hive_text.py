"""Rows as lines of Hive's default text format, for readers that know no other.

Fields are separated by U+0001, without quotes or a header; NULL is ``\\N`` and
empty text is empty. The format can't escape line ends or its own separator, so
each of these inside a text becomes one space and a row stays one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEPARATOR, NULL = "\x01", "\\N"


def hive_text_line(columns: list[str]) -> Column:
    """The named columns of a row as one line."""
    fields = [F.coalesce(F.translate(F.col(c).cast("string"), "\n\r\x01", "   "), F.lit(NULL)) for c in columns]
    return F.concat_ws(SEPARATOR, *fields)


def hive_text_lines(rows: DataFrame, partition_columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``rows`` as ``line`` beside their partition columns, which the format keeps in folder names."""
    return rows.select(hive_text_line([c for c in rows.columns if c not in partition_columns]).alias("line"),
                       *partition_columns)


def read_hive_text(lines: DataFrame, schema: StructType) -> DataFrame:
    """The typed rows that ``lines`` hold, with the frame's other columns after them."""
    fields = F.split("line", SEPARATOR)
    return lines.select(*[F.when(fields[i] != NULL, fields[i]).cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)], *[c for c in lines.columns if c != "line"])
