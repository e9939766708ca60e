"""Plan shape: native expressions only, filters at the scan, no Cartesian products."""

from __future__ import annotations

from orderlake.views import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_or_cartesian_products(spark, small):
    for view in (reports.daily_gross_revenue, reports.daily_gross_revenue_corrected,
                 reports.revenue_by_business_date, reports.order_quarantine):
        text = plan_text(view(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_day_filter_and_pruning_reach_the_scan(spark, small):
    text = plan_text(reports.orders_on_business_date(spark, small))
    assert "PushedFilters: [In(created_at" in text
    assert "ReadSchema" in text
    corrected = plan_text(reports.daily_gross_revenue_corrected(spark, small))
    assert "ReadSchema: struct<id:bigint,product_id:int,quantity:int,created_at:string>" in corrected


def test_payment_lines_of_a_day_are_shuffled_once(spark, small):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        text = plan_text(reports.daily_gross_revenue_corrected(spark, small))
    finally:
        spark.conf.set(setting, before)
    assert len([line for line in text.splitlines() if "Exchange hashpartitioning(" in line and "order_id" in line]) == 1
