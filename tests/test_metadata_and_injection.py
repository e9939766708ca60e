"""Table metadata, catalog declarations and the dirtied test data."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.functions.dates import is_iso_date, parse_business_date
from orderlake.views import injection, loading, quality


def test_table_schema_of_product(spark, small):
    got = [tuple(r) for r in quality.table_schema(spark, small).collect()]
    assert got[:3] == [(1, "id", "bigint", True), (2, "model_year", "string", True), (3, "Make", "string", True)]
    assert [r[1] for r in got] == ["id", "model_year", "Make", "Model", "Category", "inventory_id", "created_at",
                                   "year", "month", "day"]


def test_catalog_declarations(spark, small):
    cols = loading.create_tables(spark, small).collect()
    by_table = {}
    for r in cols:
        by_table.setdefault(r.table_name, []).append((r.position, r.column_name, r.data_type, r.max_length))
    assert set(by_table) == {"inventory", "product", "orders", "order_detail", "user", "user_details"}
    assert by_table["order_detail"] == [(1, "id", "bigint", None), (2, "order_id", "int", None),
                                        (3, "user_id", "int", None), (4, "total", "bigint", None),
                                        (5, "payment", "string", 20), (6, "unit", "string", 10)]
    setup = loading.catalog_setup(spark, small)
    assert setup.count() == len(cols) and "max_length" not in setup.columns


def test_dirty_data_injection_invariants(spark, medium):
    out = injection.dirty_data_injection(spark, medium)
    orders = spark.read.parquet(f"{medium}/shop_orders.parquet")
    details = spark.read.parquet(f"{medium}/order_detail.parquet")
    o = out.where(F.col("source") == "orders")
    d = out.where(F.col("source") == "detail")
    assert o.count() == orders.where(is_iso_date("created_at")).count() and d.count() == details.count()
    sale_day = F.lit("2023-04-10").cast("date")
    iso = orders.where(is_iso_date("created_at"))
    before = iso.where(parse_business_date("created_at") == sale_day).count() / iso.count()
    hot = o.where(parse_business_date("created_at") == sale_day).count() / o.count()
    # Half of the rows move to the sale day; rows already on it stay there.
    assert abs(hot - (before + (1 - before) * 0.5)) < 0.02
    missing = F.col("quantity").isNull() | F.col("created_at").isNull()
    assert o.where(missing).count() - iso.where(missing).count() <= 20
    extra_null = d.where(F.col("user_id").isNull() | F.col("total").isNull()).count() - details.where(
        F.col("user_id").isNull() | F.col("total").isNull()).count()
    assert extra_null <= 30
    units = dict(d.groupBy("unit").count().collect())
    assert set(units) == {"Dollar", "VND"} and abs(units["Dollar"] / d.count() - 0.5) < 0.02
