"""Approximate results within their stated error against exact answers; CSV fields against Python's csv."""

from __future__ import annotations

import csv

import duckdb
from pyspark.sql import functions as F

from orderlake.views import loading, quality


def test_distinct_buyers_within_bounds(spark, medium):
    got = {r.product_id: r.buyers_estimate for r in quality.approx_distinct_buyers_per_product(spark, medium).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        SELECT o.product_id, count(DISTINCT d.user_id)
        FROM read_parquet('{medium}/shop_orders.parquet') o
        JOIN read_parquet('{medium}/order_detail.parquet') d ON d.order_id = o.id
        WHERE o.product_id IS NOT NULL AND d.user_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    within5 = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.15 * v for k, v in exact.items())
    assert all(got[k] == v for k, v in exact.items() if v <= 100)


def test_amount_quantiles_within_rank_error(spark, medium):
    df = spark.read.parquet(f"{medium}/order_detail.parquet").where(F.col("total").isNotNull())
    groups = {r.unit: sorted(r.totals) for r in df.groupBy("unit").agg(F.collect_list("total").alias("totals")).collect()}
    for r in quality.approx_amount_quantiles(spark, medium).collect():
        values = groups[r.unit]
        n = len(values)
        assert r.rows == n
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_products_are_heavy_hitters(spark, medium):
    counts = dict(spark.read.parquet(f"{medium}/shop_orders.parquet").where(F.col("product_id").isNotNull())
                  .groupBy("product_id").count().collect())
    n = sum(counts.values())
    got = {r.product_id: r.rows_estimate for r in quality.approx_top_products(spark, medium).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.005 * n for k, v in got.items())


def test_column_profile_within_bounds(spark, medium):
    prof = {(r.table_name, r.column_name): r for r in quality.approx_column_profile(spark, medium).collect()}
    for table in ("shop_orders", "order_detail"):
        df = spark.read.parquet(f"{medium}/{table}.parquet")
        for c in df.columns:
            r = prof[(table, c)]
            exact = df.select(c).where(F.col(c).isNotNull()).distinct().count()
            assert r.nulls == df.where(F.col(c).isNull()).count() and r.rows == df.count()
            assert (r.distinct_estimate == exact) if exact <= 100 else abs(r.distinct_estimate - exact) <= 0.05 * exact


def test_csv_fields_match_python_csv(spark, small):
    lines = spark.read.parquet(f"{small}/csv_lines.parquet")
    got = {}
    for r in loading.csv_scan(spark, small).collect():
        got.setdefault((r.file, r.line_no), {})[r.position] = "" if r.value is None else r.value
    compared = 0
    for r in lines.where(F.col("line_no") > 1).collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "" or text.count('"') % 2:
            continue
        expected = next(csv.reader([text]))
        fields = got[(r.file, r.line_no)]
        assert [fields[i + 1] for i in range(len(fields))] == expected, text
        compared += 1
    assert compared > 100
