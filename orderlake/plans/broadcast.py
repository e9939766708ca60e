"""Broadcasting only what has a proven size bound.

A broadcast copies a table to every executor, so it is only safe for a side
whose size is known to be small. :func:`broadcast_if_bounded` adds up the side's
bytes, partly within each task, and beyond the bound leaves the join to the
planner (sort-merge, or a runtime broadcast chosen by adaptive execution from
measured sizes).
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 100_000_000
VALUE_BYTES = 16  # what a value takes in a row besides its text


def fits(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether the values of ``df`` take at most ``max_bytes``, with those of any type measured by their text."""
    row_bytes = reduce(Column.__add__, [F.coalesce(F.octet_length(df[c].cast("string")), F.lit(0)) + VALUE_BYTES
                                        for c in df.columns])
    return (df.agg(F.sum(row_bytes.cast("bigint"))).first()[0] or 0) <= max_bytes


def broadcast_if_bounded(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, persist: bool = False) -> DataFrame:
    """``broadcast(df)`` when it takes at most ``max_bytes``, else ``df`` unchanged.

    With ``persist`` the result is kept so the check and the join read the same
    computed rows instead of computing them twice.
    """
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(df) if fits(df, max_bytes) else df
