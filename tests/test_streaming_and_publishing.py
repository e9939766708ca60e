"""Streaming results equal their batch equivalents; reruns and sinks keep each run once."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators.cleaning import order_rejects
from orderlake.plans import reports as R
from orderlake.schemas import LOAD_DATE_COLUMNS, REPORT_TABLES, lake_schema
from orderlake.session import new_work_dir
from orderlake.sources.lake import Lake, append_lake, lake_files, read_lake
from orderlake.streaming import ingest
from orderlake.streaming.common import read_lake_stream, start_batches
from orderlake.streaming.quarantine import divert_batch, read_rejects, start_quarantine
from orderlake.streaming.revenue import read_report, start_revenue
from orderlake.views import loading, streaming


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_ingest_appends_each_distinct_row_once(spark, small):
    assert same(streaming.streaming_ingest(spark, small), Lake(spark, small).shop_orders.distinct())


def test_equal_rows_in_different_batches_all_survive(spark):
    work = new_work_dir(spark, "test-batches")
    orders = [(1, 7, 2, "2023-04-01", "2023", "04", "01"), (2, None, 1, "2023-04-01", "2023", "04", "01")]
    lines = [(1, 1, 5, 100, "card", "Dollar", "2023", "04", "01")]
    for _ in range(2):  # the same load twice, in files of their own
        append_lake(spark.createDataFrame(orders, lake_schema("shop_orders")), f"{work}/landing", "shop_orders")
        append_lake(spark.createDataFrame(lines, lake_schema("order_detail")), f"{work}/landing", "order_detail")
    start_quarantine(spark, f"{work}/landing", f"{work}/rejects", f"{work}/c1", max_files_per_trigger=1).awaitTermination()
    assert [r.id for r in read_rejects(spark, f"{work}/rejects").collect()] == [2, 2]

    product = spark.createDataFrame([(7, "A", "B", "C", 3)], "id long, Make string, Model string, Category string, inventory_id int")
    inventory = spark.createDataFrame([(3, 10)], "id long, quantity int")
    start_revenue(spark, f"{work}/landing", product, inventory, f"{work}/state", f"{work}/report", f"{work}/c2",
                  max_files_per_trigger=1).awaitTermination()
    assert [(r.Sales, int(r.Revenue)) for r in read_report(spark, f"{work}/report").collect()] == [(4, 400)]


def test_a_replayed_batch_adds_nothing(spark):
    work = new_work_dir(spark, "test-replay")
    batch = spark.createDataFrame([(2, None, 1, "2023-04-01", "2023", "04", "01")] * 2, lake_schema("shop_orders"))
    for batch_id in (0, 0, 1):
        divert_batch(spark, batch, batch_id, work, None)
    assert read_rejects(spark, work).count() == 4


def test_batches_are_not_kept_in_memory(spark, small):
    work, kept = new_work_dir(spark, "test-kept"), []
    stream = read_lake_stream(spark, streaming.landing_folder(spark, small, ("shop_orders",), work), "shop_orders")
    start_batches(stream, lambda batch, _: kept.append(batch.storageLevel.useMemory), f"{work}/c").awaitTermination()
    assert kept == [False]


def test_batches_are_compared_in_small_parts_that_lie_by_load_date(spark, monkeypatch):
    monkeypatch.setattr(ingest, "PART_ROWS", 101, raising=False)
    work = new_work_dir(spark, "test-parts")
    day = F.when(F.col("id") < 900, "01").otherwise(F.lpad((F.col("id") % 8 + 2).cast("string"), 2, "0"))
    batch = spark.range(1300).select("id", F.lit(1).alias("product_id"), F.lit(1).alias("quantity"), F.lit("2023-04-01").alias("created_at"),
                                     F.lit("2023").alias("year"), F.lit("04").alias("month"), day.alias("day"))
    lying = (ingest.new_rows(spark, batch.union(batch), work, "shop_orders").withColumn("place", F.spark_partition_id())
             .groupBy("day").agg(F.count_distinct("place").alias("places"), F.count("*").alias("n")))
    places = {r.day: (r.places, r.n) for r in lying.collect()}
    assert places.pop("01")[0] > 5 and len(places) == 8 and all(r == (1, 50) for r in places.values())
    ingest.append_batch(spark, batch.where("id % 3 = 0"), work, "shop_orders")
    ingest.append_batch(spark, batch, work, "shop_orders")
    assert same(read_lake(spark, work, "shop_orders"), batch)
    assert lake_files(spark, work, "shop_orders", "2023-04-01").count() > 5  # written as they lie, not gathered again


def test_rerun_replaces_the_day(spark, small):
    table = loading.daily_report_rerun(spark, small)
    lake = Lake(spark, small)
    inputs = [lake.table(t) for t in REPORT_TABLES]
    expected = (R.daily_gross_revenue_corrected(*inputs, "2023-04-10")
                .unionByName(R.daily_gross_revenue_corrected(*inputs, "2023-04-11")))
    assert same(table.select(*expected.columns), expected)


def test_error_sink_keeps_one_snapshot_per_run(spark, small):
    sink = loading.error_sink(spark, small)
    rejects = order_rejects(Lake(spark, small).shop_orders)
    per_run = dict(sink.groupBy("run_date").count().collect())
    assert sorted(str(d) for d in per_run) == ["2023-04-10", "2023-04-11"]
    assert set(per_run.values()) == {rejects.count()}


def test_ingest_all_tables_appends_every_distinct_row(spark, small):
    result = {r.table_name: r for r in loading.ingest_all_tables(spark, small).collect()}
    lake = Lake(spark, small)
    for table, r in result.items():
        source = lake.table(table).drop(*LOAD_DATE_COLUMNS).distinct()
        assert r.rows_appended == source.count()
        assert r.new_mark == source.agg(F.max("id")).first()[0]
