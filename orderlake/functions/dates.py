"""Reading the shop's text dates as real dates.

Order and product dates are stored as text in four spellings: ``yyyy-M-d``,
``yyyy/M/d`` (four-digit year first) and ``d-M-yyyy``, ``d/M/yyyy`` (year
last). Day and month may have one or two digits and both separators must be
the same. A first part that is not four digits is always the day, never the
month, so ``04/10/2023`` is 4 October. Anything else (spaces, a time, two-digit
years, mixed separators, impossible dates such as ``31/02/2023``) reads as NULL.

Everything is a native Column expression, so it stays inside whole-stage code
generation instead of calling into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole value of an accepted shape: year first (groups 1-4) or year last
# (groups 5-8), one separator used twice (\z: end of input, so a trailing
# newline never matches).
DATE_PATTERN = (r"^(?:([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
                r"|([0-9]{1,2})([-/])([0-9]{1,2})\6([0-9]{4}))\z")
# Rewrites either shape as year-month-day; groups of the other branch are empty.
CANONICAL_REPLACEMENT = "$1$8-$3$7-$4$5"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_date_text(c: Column | str) -> Column:
    """The value rewritten as ``yyyy-M-d`` when it has an accepted shape, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.regexp_replace(c, DATE_PATTERN, CANONICAL_REPLACEMENT))


def parse_business_date(c: Column | str) -> Column:
    """DATE denoted by a text date in one of the four accepted spellings, else NULL.

    One pattern test and one rewrite per value; only well-shaped values reach
    the date parser, which returns NULL for impossible dates such as 31/02/2023.
    """
    return F.try_to_date(canonical_date_text(c), "yyyy-M-d")


def date_spellings(run_date: str | _dt.date) -> list[str]:
    """Every accepted spelling of one date (at most 16).

    Testing ``created_at IN (...)`` against this list is exactly "parses to
    this date", and, unlike parsing, it reaches the Parquet reader as a pushed
    filter that can skip row groups.
    """
    d = to_date_value(run_date)
    year = f"{d.year:04d}"
    months = sorted({str(d.month), f"{d.month:02d}"})
    days = sorted({str(d.day), f"{d.day:02d}"})
    out = []
    for sep in ("-", "/"):
        for m in months:
            for dd in days:
                out.append(f"{year}{sep}{m}{sep}{dd}")
                out.append(f"{dd}{sep}{m}{sep}{year}")
    return sorted(out)


def parses_as_date(c: Column | str) -> Column:
    """True when the value reads as a date under :func:`parse_business_date`; NULL stays false."""
    return F.coalesce(parse_business_date(c).isNotNull(), F.lit(False))


def is_iso_date(c: Column | str) -> Column:
    """True when the value is exactly a valid zero-padded ``yyyy-MM-dd`` date."""
    c = _col(c)
    return F.coalesce(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
                      & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))


def date_shape(c: Column | str) -> Column:
    """The spelling of a value with every digit replaced by ``d`` ('2023-04-10' -> 'dddd-dd-dd')."""
    return F.regexp_replace(_col(c), "[0-9]", "d")


def load_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The load date of a lake row, from its zero-padded year, month and day text."""
    return F.try_to_date(F.concat_ws("-", F.col(year), F.col(month), F.col(day)), "yyyy-MM-dd")


def to_date_value(run_date: str | _dt.date) -> _dt.date:
    """A strictly validated run date: a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(run_date, _dt.datetime):
        return run_date.date()
    if isinstance(run_date, _dt.date):
        return run_date
    if not isinstance(run_date, str) or len(run_date) != 10 or run_date[4] != "-" or run_date[7] != "-":
        raise ValueError(f"run date must be yyyy-MM-dd, got {run_date!r}")
    try:
        return _dt.date.fromisoformat(run_date)
    except ValueError as exc:
        raise ValueError(f"run date must be a valid yyyy-MM-dd date, got {run_date!r}") from exc
