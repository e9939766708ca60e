"""Approximate statistics: distinct counts, quantiles, heavy hitters, column profiles.

Sketches (HyperLogLog, quantile summaries) are merged map-side, so a hot key
costs one small sketch per task rather than a shuffle of its rows. Where small
counts must be exact, a second pass counts exactly, but only for the keys whose
estimate is small: that pass is bounded by the threshold, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.broadcast import broadcast_if_bounded
from orderlake.session import stored

# Estimates at or below this are replaced by exact counts.
EXACT_BELOW = 1000
HLL_LG_CONFIG_K = 14  # 16,384 registers: about 0.8% standard error
QUANTILE_ACCURACY = 10_000  # rank error about n / 10,000
# Relative standard error of column-profile distinct estimates: 2% keeps them well
# inside a 5% tolerance at a quarter of the sketch size (and cost) of 1%.
PROFILE_RSD = 0.02


def approx_distinct_per_key(pairs: DataFrame, key: str, value: str,
                            exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct ``value`` per ``key``: HLL estimate, exact where the estimate is small."""
    estimates = pairs.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_CONFIG_K)).alias("estimate"))
    small_keys = broadcast_if_bounded(
        estimates.where(F.col("estimate") <= exact_below).select(F.col(key).alias("_small")),
        persist=True)
    exact = (pairs.join(small_keys, pairs[key] == small_keys["_small"], "left_semi")
             .select(key, value).distinct()
             .groupBy(key).agg(F.count(F.lit(1)).alias("exact")))
    return (estimates.join(exact, key, "left")
            .select(key, F.coalesce("exact", "estimate").cast("bigint").alias("estimate")))


def approx_distinct_buyers_per_product(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Estimated distinct buyers per product over all dates (guest counts as one buyer)."""
    o = orders.select(F.col("id").alias("o_id"), "product_id").where(F.col("product_id").isNotNull())
    d = details.select("order_id", "user_id").where(F.col("user_id").isNotNull())
    # Stored, so that the estimates and the exact recount share one join.
    pairs = stored(o.join(d, o["o_id"] == d["order_id"], "inner").select("product_id", "user_id").distinct(), "buyers")
    return approx_distinct_per_key(pairs, "product_id", "user_id").withColumnRenamed(
        "estimate", "buyers_estimate")


def approx_amount_quantiles(details: DataFrame,
                            quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of ``total`` per unit as stored (NULL unit is a group)."""
    per_unit = (details.where(F.col("total").isNotNull())
                .groupBy("unit")
                .agg(F.percentile_approx("total", list(quantiles), QUANTILE_ACCURACY).alias("values"),
                     F.count(F.lit(1)).alias("rows")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (per_unit.select("unit", "rows", F.explode(F.arrays_zip(qs.alias("q"), F.col("values"))).alias("z"))
            .select("unit", F.col("z.q").cast("double").alias("q"),
                    F.col("z.values").cast("bigint").alias("value"),
                    F.col("rows").cast("bigint").alias("rows")))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a non-NULL key, with their counts.

    Counts per key are combined map-side, so a hot key is one partial count per
    task; the total is a single scalar taken from the same per-key counts.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.persist()
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.where(F.col("rows") >= F.lit(share * total)).select(
        key, F.col("rows").cast("bigint").alias("rows_estimate"))


def approx_column_profile(tables: dict[str, DataFrame], exact_below: int = 100) -> DataFrame:
    """Per table and column: rows, NULLs, distinct estimate, smallest and largest value as text.

    Distinct counts come from HyperLogLog and are recounted exactly for columns
    whose estimate is at most a few times ``exact_below`` (a pass bounded by that).
    """
    from orderlake.operators.audits import union_all

    parts = []
    for name, df in tables.items():
        columns = df.columns
        stats = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.struct(F.count_if(F.col(c).isNull()).alias("nulls"),
                       F.approx_count_distinct(c, PROFILE_RSD).alias("est"),
                       F.min(c).cast("string").alias("lo"),
                       F.max(c).cast("string").alias("hi")).alias(c) for c in columns])
        long_form = stats.unpivot("_rows", columns, "column_name", "s").select(
            F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
            F.col("s.nulls").alias("nulls"), F.col("s.est").alias("est"),
            F.col("s.lo").alias("min_value"), F.col("s.hi").alias("max_value"))
        parts.append(long_form)
    profile = union_all(parts).persist()
    # Exact distinct counts for low-cardinality columns: (column, value) pairs of
    # those columns only, so the pass is bounded by the threshold.
    low = {(r["table_name"], r["column_name"])
           for r in profile.where(F.col("est") <= 3 * exact_below).select("table_name", "column_name").collect()}
    exact_parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if (name, c) in low]
        if not cols:
            continue
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("p")).where(F.col("p.value").isNotNull()).select("p.*").distinct()
        exact_parts.append(pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("exact"))
                           .withColumn("table_name", F.lit(name)))
    if exact_parts:
        exact = union_all(exact_parts)
        profile = profile.join(exact, ["table_name", "column_name"], "left")
        estimate = F.coalesce(F.col("exact"), F.col("est"))
    else:
        estimate = F.col("est")
    return profile.select("table_name", "column_name", F.col("rows").cast("bigint").alias("rows"),
                          F.col("nulls").cast("bigint").alias("nulls"),
                          estimate.cast("bigint").alias("distinct_estimate"), "min_value", "max_value")
