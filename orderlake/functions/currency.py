"""Payment amounts in mixed currencies.

Payment lines state ``total`` in whole units of ``unit``: dollars, or VND.
Two conversions exist. The compatible one multiplies VND amounts by 40 (the
historical report's arithmetic, kept 64-bit here so it never wraps). The
corrected one converts VND to dollars at 0.00004 dollars per dong, exactly, as
``DECIMAL(22,2)``. Only a unit of exactly ``'VND'`` converts; ``'vnd'``,
``' VND'``, NULL and unknown units pass through unchanged.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

VND = "VND"
COMPAT_VND_RATE = 40
USD_PER_VND = Decimal("0.00004")
USD_TYPE = "decimal(22,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compat_amount(total: Column | str = "total", unit: Column | str = "unit") -> Column:
    """``total * 40`` for VND lines, else ``total``; BIGINT, NULL in gives NULL out."""
    total, unit = _col(total), _col(unit)
    return F.when(unit == F.lit(VND), total * F.lit(COMPAT_VND_RATE)).otherwise(total).cast("bigint")


def usd_amount(total: Column | str = "total", unit: Column | str = "unit") -> Column:
    """Dollar value of a payment line as ``DECIMAL(22,2)``; NULL in gives NULL out."""
    total, unit = _col(total), _col(unit)
    vnd = total.cast("decimal(20,0)") * F.lit(USD_PER_VND)
    return F.when(unit == F.lit(VND), vnd).otherwise(total.cast("decimal(20,0)")).cast(USD_TYPE)


def usd_cents(total: Column | str = "total", unit: Column | str = "unit") -> Column:
    """The dollar value of :func:`usd_amount` in whole cents, as BIGINT.

    VND lines are rounded half away from zero to the cent, exactly as the
    ``DECIMAL(22,2)`` value is; sums of cents are then plain 64-bit additions,
    exact, and much cheaper per row than wide decimals.
    """
    total, unit = _col(total), _col(unit)
    # Integral division: exact for any BIGINT amount, unlike floating-point division.
    magnitude = F.call_function("div", F.abs(total) * F.lit(4) + F.lit(500), F.lit(1000))
    vnd = F.when(total < 0, -magnitude).otherwise(magnitude)
    return F.when(unit == F.lit(VND), vnd).otherwise(total * F.lit(100)).cast("bigint")


def cents_to_usd(cents: Column, type_name: str = USD_TYPE) -> Column:
    """Whole cents back to a dollar DECIMAL with two decimals (exact)."""
    return (cents.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(type_name)


def wrap_int32(value: Column) -> Column:
    """The value a 32-bit two's-complement integer would hold after overflow."""
    return (F.pmod(value + F.lit(2 ** 31), F.lit(2 ** 32)) - F.lit(2 ** 31)).cast("int")


def fits_int32(value: Column) -> Column:
    return value.between(-(2 ** 31), 2 ** 31 - 1)
