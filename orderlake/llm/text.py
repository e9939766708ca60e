"""Column helpers that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character kept."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_text(rows: DataFrame, columns: list[str], text_col: str, text: Column) -> DataFrame:
    """The columns of the struct ``doc`` again, with ``text`` in place of its text column."""
    return rows.select(*[(text if c == text_col else F.col("doc").getField(c)).alias(c) for c in columns])
