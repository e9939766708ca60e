"""Text clean-up helpers shared by cleaning and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(df: DataFrame, columns: list[str] | tuple[str, ...] = ("payment", "unit")) -> DataFrame:
    """Set chosen text columns to NULL where the value is exactly ''; spaces stay."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def label_key(c: Column | str) -> Column:
    """A label compared after trimming spaces, case-insensitively (shown lower-case)."""
    return F.lower(F.trim(_col(c)))


def payment_method(c: Column | str = "payment") -> Column:
    """Normalised payment method: trimmed, lower-case, 'unknown' when empty or NULL."""
    key = F.lower(F.trim(_col(c)))
    return F.when(key.isNull() | (key == F.lit("")), F.lit("unknown")).otherwise(key)


def email_key(c: Column | str = "email") -> Column:
    """Email compared after trimming spaces and lower-casing; empty becomes NULL."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def address_key(c: Column | str = "address") -> Column:
    """Street address compared after trimming, lower-casing and collapsing spaces."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), " +", " ")


def char_length(c: Column | str) -> Column:
    """Length in characters (code points), not bytes."""
    return F.char_length(_col(c))
