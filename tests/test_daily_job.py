"""The daily job end to end: publish, rejects, rerun, and the date checked before any write."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.plans import daily_job
from orderlake.plans import reports as R
from orderlake.schemas import DETAIL_REJECT_SCHEMA, ORDER_REJECT_SCHEMA, REPORT_TABLES
from orderlake.session import new_work_dir
from orderlake.sources.lake import Lake
from orderlake.sources.rejects import read_snapshots
from orderlake.views import reports


def test_corrected_job_publishes_and_sets_rejects_aside(spark, small):
    work = new_work_dir(spark, "test-daily-job")
    table = "orderlake_test_daily.report"
    from orderlake.sources.catalog import ensure_database
    ensure_database(spark, "orderlake_test_daily", f"{work}/db")
    for _ in range(2):
        published = daily_job.run_daily_report(spark, small, "2023-04-10", f"{work}/errors", "corrected",
                                               table, f"{work}/report")
    expected = reports.daily_gross_revenue_corrected(spark, small)
    assert published.exceptAll(expected.select(*published.columns)).count() == 0
    assert spark.table(table).count() == expected.count()
    orders = read_snapshots(spark, f"{work}/errors/order_rejects", ORDER_REJECT_SCHEMA)
    details = read_snapshots(spark, f"{work}/errors/detail_rejects", DETAIL_REJECT_SCHEMA)
    assert orders.count() == reports.order_quarantine_corrected(spark, small).count()
    assert details.count() == reports.detail_quarantine_corrected(spark, small).count()
    assert set(daily_job.last_null_counts) == {"orders_null_product_id", "orders_null_quantity",
                                               "orders_null_created_at"}
    with pytest.raises(ValueError):
        daily_job.run_daily_report(spark, small, "2023-02-30", f"{work}/errors", "corrected", table)


def test_compat_job_appends(spark, small):
    work = new_work_dir(spark, "test-daily-compat")
    from orderlake.sources.catalog import ensure_database
    ensure_database(spark, "orderlake_test_compat", f"{work}/db")
    table = "orderlake_test_compat.report"
    daily_job.run_daily_report(spark, small, "2023-04-10", f"{work}/errors", "compat", table, f"{work}/report")
    daily_job.run_daily_report(spark, small, "2023-04-10", f"{work}/errors", "compat", table, f"{work}/report")
    assert spark.table(table).count() == 2 * reports.daily_gross_revenue(spark, small).count()
    errors = spark.read.parquet(f"{work}/errors/order_error")
    assert errors.count() == 2 * reports.order_quarantine(spark, small).count()
    assert "id" not in errors.columns and errors.where(F.col("quantity").isNotNull()
                                                       & F.col("created_at").isNotNull()).count() == 0


def test_checks_are_kept_and_a_strict_run_refuses(spark, small):
    lake = Lake(spark, small)
    inputs = [lake.shop_orders, lake.order_detail, lake.product.dropDuplicates(["id"]), lake.inventory.dropDuplicates(["id"])]
    day, errors = dt.date(2023, 4, 10), new_work_dir(spark, "test-checks")
    report = R.daily_gross_revenue_corrected(*inputs, day)
    daily_job.check_report(report, inputs, day, errors, strict=True)
    wrong = report.withColumn("Sales", F.col("Sales") + 1)
    with pytest.raises(ValueError, match="sales_total"):
        daily_job.check_report(wrong, inputs, day, errors, strict=True)
    daily_job.check_report(wrong, inputs, day, errors)
    kept = read_snapshots(spark, f"{errors}/report_checks", R.validate_report(report, *inputs, day).schema)
    assert {r.check_name for r in kept.collect() if not r.passed} == {"sales_total"} and kept.count() == 4
