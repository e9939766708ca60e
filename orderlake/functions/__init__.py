"""Column builders: native Spark expressions, no Python per row."""

from orderlake.functions.currency import compat_amount, usd_amount, wrap_int32
from orderlake.functions.dates import (date_shape, is_iso_date, load_date, parse_business_date,
                                       parses_as_date)
from orderlake.functions.stamps import date_parts, stamp_run_date
from orderlake.functions.text import empty_to_null

__all__ = [
    "compat_amount", "usd_amount", "wrap_int32", "date_shape", "is_iso_date", "load_date",
    "parse_business_date", "parses_as_date", "date_parts", "stamp_run_date", "empty_to_null",
]
