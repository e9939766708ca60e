"""Stamping rows with a run date as constant ``year``, ``month``, ``day`` text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import to_date_value
from orderlake.schemas import LOAD_DATE_COLUMNS


def date_parts(run_date: str | _dt.date) -> tuple[str, str, str]:
    """Four-digit year and zero-padded month and day of a validated run date."""
    d = to_date_value(run_date)
    return f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"


def clashing_columns(df: DataFrame) -> list[str]:
    """Columns whose name equals year, month or day ignoring case."""
    return [c for c in df.columns if c.lower() in LOAD_DATE_COLUMNS]


def stamp_run_date(df: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """Add the run date as constant zero-padded text columns ``year, month, day``.

    Refuses an input that already has a column named year, month or day in any
    case: column names are case-insensitive, so the stamp would overwrite it.
    """
    year, month, day = date_parts(run_date)
    clash = clashing_columns(df)
    if clash:
        raise ValueError(f"columns {clash} clash with the load-date columns year, month, day")
    return df.withColumns({"year": F.lit(year), "month": F.lit(month), "day": F.lit(day)})
