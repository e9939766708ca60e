"""Seed CSV lines, typed loading, surrogate ids, the lake, ingest and the catalog."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from orderlake.schemas import lake_schema
from orderlake.session import new_work_dir
from orderlake.sources import catalog as C
from orderlake.sources.csv_files import read_csv, write_csv
from orderlake.sources.lake import append_lake, high_water_mark, read_lake, read_lake_partition

from .conftest import rows


def lines_frame(spark, file, texts):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)],
                                 "file string, line_no bigint, line string")


def test_csv_round_trip(spark, small):
    users = spark.read.parquet(f"{small}/user_account.parquet")
    # Made-up awkward values: commas, quotes, spaces, empty text and NULL.
    extra = spark.createDataFrame([(900001, 'a,"b"', " lead", "trail ", "", "2023", "01", "01"),
                                   (900002, None, "x\ny", "", None, "2023", "01", "01")], users.schema)
    data = users.unionByName(extra)
    path = tempfile.mkdtemp(prefix="orderlake-csv-") + "/users"
    write_csv(data, path)
    back = read_csv(spark, path, data.schema)
    assert back.exceptAll(data).count() == 0 and data.exceptAll(back).count() == 0


def test_lake_round_trip_and_partition_scan(spark, small):
    lake = new_work_dir(spark, "test-lake")
    details = spark.read.parquet(f"{small}/order_detail.parquet")
    append_lake(details, lake, "order_detail")
    back = read_lake(spark, lake, "order_detail")
    assert dict(back.dtypes)["month"] == "string"
    assert back.exceptAll(details).count() == 0 and details.exceptAll(back).count() == 0
    part = read_lake_partition(spark, lake, "order_detail", "2023-04-10")
    expected = details.where((F.col("month") == "04") & (F.col("day") == "10"))
    assert rows(part) == rows(expected)
    with pytest.raises(ValueError):
        append_lake(details.withColumn("Day", F.lit(1)), lake, "order_detail")


def test_high_water_mark_missing_and_empty(spark):
    lake = new_work_dir(spark, "test-mark")
    assert high_water_mark(spark, lake, "shop_orders") is None
    empty = spark.createDataFrame([], lake_schema("shop_orders"))
    empty.write.mode("overwrite").parquet(f"{lake}/shop_orders.parquet")
    assert high_water_mark(spark, lake, "shop_orders") is None


def test_publish_append_and_replace(spark):
    work = new_work_dir(spark, "test-publish")
    C.ensure_database(spark, "orderlake_test_publish", f"{work}/db")
    table = "orderlake_test_publish.report"
    rows_a = spark.createDataFrame([(1, 5)], "product_id int, Sales bigint")
    C.publish_partition(spark, rows_a, table, "2023-04-10", "append", f"{work}/t")
    C.publish_partition(spark, rows_a, table, "2023-04-11", "append", f"{work}/t")
    C.publish_partition(spark, rows_a.select("Sales", "product_id"), table, "2023-04-10", "append", f"{work}/t")
    assert spark.table(table).count() == 3
    C.publish_partition(spark, rows_a.where(F.lit(False)), table, "2023-04-10", "replace", f"{work}/t")
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 5, "2023", "04", "11")]
    assert C.drop_tables(spark, [table, "orderlake_test_publish.missing"]) == [
        (table, True), ("orderlake_test_publish.missing", False)]
    with pytest.raises(ValueError):
        C.ensure_database(spark, "bad-name")
