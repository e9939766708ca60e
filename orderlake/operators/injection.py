"""Turning clean order and payment data into dirty test input for the cleaning jobs.

Every random choice is a draw ``pmod(xxhash64(keys, seed, purpose), n)``: a
pure function of the row's id (or content), the seed and what it is for. Unlike
``rand()`` it does not depend on partitioning, task retries or row order, so
the same seed always yields the same rows and another seed other rows.

Distributions follow the shop's data preparation: units half dollars, half
VND; dollar totals 4,500-44,000; VND totals 100-1,000 million in whole
millions; about half of the orders moved to the sale day; dates rendered in
four spellings; a few NULLs in two columns of each table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import is_iso_date

DEFAULT_SEED = 20230410
DOLLAR_RANGE = (4_500, 44_000)
VND_MILLIONS_RANGE = (100, 1_000)
DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy", "yyyy/MM/dd")


def draw(n: int, seed: int, purpose: str, *keys: Column | str) -> Column:
    """A deterministic draw in ``0 .. n-1`` from the keys, the seed and the purpose."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(*cols, F.lit(seed), F.lit(purpose)), F.lit(n))


def mix_currencies(details: DataFrame, seed: int = DEFAULT_SEED, key: str = "id") -> DataFrame:
    """Redraw ``unit`` (Dollar or VND, evenly) and ``total`` in that unit's range."""
    dollar = draw(2, seed, "unit", key) == 0
    lo, hi = DOLLAR_RANGE
    vlo, vhi = VND_MILLIONS_RANGE
    dollars = F.lit(lo) + draw(hi - lo + 1, seed, "dollar_total", key)
    vnd = (F.lit(vlo) + draw(vhi - vlo + 1, seed, "vnd_total", key)) * F.lit(1_000_000)
    return details.withColumns({
        "unit": F.when(dollar, F.lit("Dollar")).otherwise(F.lit("VND")),
        "total": F.when(dollar, dollars).otherwise(vnd).cast("bigint"),
    })


def skew_dates(orders: DataFrame, date: str = "2023-04-10", share: float = 0.5, seed: int = DEFAULT_SEED,
               column: str = "created_at", key: str = "id") -> DataFrame:
    """Move about ``share`` of the rows onto ``date``; the others keep their value (NULL included)."""
    scale = 1_000_000
    hot = draw(scale, seed, "hot_date", key) < F.lit(int(round(share * scale)))
    return orders.withColumn(column, F.when(hot, F.lit(date)).otherwise(F.col(column)))


def mix_date_formats(orders: DataFrame, seed: int = DEFAULT_SEED, column: str = "created_at",
                     key: str = "id") -> DataFrame:
    """Render ``yyyy-MM-dd`` dates in one of four spellings chosen evenly; the date is kept.

    Values that are not exactly ``yyyy-MM-dd`` dates are left as they are.
    """
    as_date = F.to_date(F.col(column), "yyyy-MM-dd")
    spellings = F.array(*[F.date_format(as_date, f) for f in DATE_FORMATS])
    chosen = F.get(spellings, draw(len(DATE_FORMATS), seed, "date_format", key).cast("int"))
    return orders.withColumn(column, F.when(is_iso_date(column), chosen).otherwise(F.col(column)))


def row_hash(df: DataFrame, seed: int, purpose: str) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed), F.lit(purpose))


def choose_null_rows(df: DataFrame, table_name: str, columns: tuple[str, str], n: int,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``n`` rows chosen by hash (spread over the whole table) and the column to blank.

    Columns: table_name, id, column_name, _row (the chosen row's hash). A
    top-``n`` by hash is planned as a bounded per-task heap, never a full sort.
    """
    hashed = df.withColumn("_row", row_hash(df, seed, f"nulls:{table_name}"))
    # Equal rows share a hash and are blanked together, so those that would exceed n are left out together.
    up_to_here = F.count(F.lit(1)).over(Window.orderBy("_row"))
    chosen = hashed.orderBy("_row").limit(n + 1).withColumn("_place", up_to_here).where(F.col("_place") <= n)
    which = F.when(draw(2, seed, "null_column", "_row") == 0, F.lit(columns[0])).otherwise(F.lit(columns[1]))
    return chosen.select(F.lit(table_name).alias("table_name"), "id", which.alias("column_name"), "_row")


def inject_nulls(df: DataFrame, table_name: str, columns: tuple[str, str], n: int,
                 seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(dirtied table, changes): one of two columns set to NULL in at most ``n`` rows."""
    changes = choose_null_rows(df, table_name, columns, n, seed)
    # At most n rows: a bounded broadcast. Identical rows share a hash (and so a column);
    # one mark per hash keeps the join from duplicating them.
    marks = F.broadcast(changes.select("_row", F.col("column_name").alias("_blank")).dropDuplicates(["_row"]))
    hashed = df.withColumn("_row", row_hash(df, seed, f"nulls:{table_name}"))
    joined = hashed.join(marks, "_row", "left")
    dirty = joined.select(*[
        F.when(F.col("_blank") == F.lit(c), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c) for c in df.columns])
    return dirty, changes.drop("_row")


def dirty_orders_and_details(orders: DataFrame, details: DataFrame, seed: int = DEFAULT_SEED,
                             hot_date: str = "2023-04-10") -> tuple[DataFrame, DataFrame]:
    """The shop's preparation steps in order: currencies; hot date, date spellings, then NULLs."""
    clean_orders = orders.where(is_iso_date("created_at"))
    o = mix_date_formats(skew_dates(clean_orders, hot_date, 0.5, seed), seed)
    o, _ = inject_nulls(o, "shop_orders", ("quantity", "created_at"), 20, seed)
    d, _ = inject_nulls(mix_currencies(details, seed), "order_detail", ("user_id", "total"), 30, seed)
    return o, d


OUTPUT_COLUMNS = ("id", "product_id", "quantity", "created_at", "order_id", "user_id", "total", "payment", "unit")


def tagged_union(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders and payment lines in one table, tagged ``source`` 'orders' or 'detail'."""
    def shape(df: DataFrame, source: str) -> DataFrame:
        cols = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in OUTPUT_COLUMNS]
        return df.select(F.lit(source).alias("source"), *cols)
    o = shape(orders, "orders")
    d = shape(details, "detail")
    types = {"id": "bigint", "product_id": "int", "quantity": "int", "created_at": "string", "order_id": "int",
             "user_id": "int", "total": "bigint", "payment": "string", "unit": "string"}
    cast = [F.col("source")] + [F.col(c).cast(types[c]).alias(c) for c in OUTPUT_COLUMNS]
    return o.select(*cast).unionByName(d.select(*cast))


def write_dirty_csv(orders: DataFrame, details: DataFrame, target: str) -> None:
    """Write the dirtied tables as CSV (header, NULL as an empty cell) below ``target``."""
    from orderlake.sources.csv_files import write_csv

    write_csv(orders, f"{target}/order")
    write_csv(details, f"{target}/order_detail")
