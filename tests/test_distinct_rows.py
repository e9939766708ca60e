"""Distinct rows are compared after one shuffle, and large tables are read once."""

from __future__ import annotations

from orderlake.operators import audits

DETAIL = "id long, order_id int, user_id int, total long, payment string, unit string, year string, month string, day string"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fanout_reads_each_table_once(spark, tmp_path):
    line = lambda i, order: (i, order, 1, 5, "card", "VND", "2023", "01", "01")
    spark.createDataFrame([(1,), (1,), (2,), (3,)], "id long").write.parquet(f"{tmp_path}/orders")
    spark.createDataFrame([line(1, 1), line(1, 1), line(2, 1), line(3, 2), line(4, 9), line(5, None)],
                          DETAIL).write.parquet(f"{tmp_path}/details")
    orders, details = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("orders", "details"))
    found = audits.order_fanout(orders, details)
    assert plan_of(found).count("FileScan parquet") == 2
    assert {tuple(r) for r in found.collect()} == {(2, 1), (1, 1), (0, 1), (None, 2)}
    assert {tuple(r) for r in audits.order_fanout(orders, details.limit(0)).collect()} == {(0, 3), (None, 0)}
