"""The per-date report kept current load by load equals a full backfill over the same lake."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.functions.dates import load_date
from orderlake.plans import incremental_report as IR
from orderlake.plans import order_amounts as OA
from orderlake.plans import reports as R
from orderlake.schemas import LAKE_TABLES, lake_schema
from orderlake.session import new_work_dir
from orderlake.sources.lake import Lake, append_lake

IR_COLUMNS = ("business_date", "product_id", "Make", "Model", "Category", "Sales", "Revenue", "LeftOver")


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_per_load_equals_backfill(spark, small):
    source = Lake(spark, small)
    work = new_work_dir(spark, "test-incremental")
    lake, table, amounts = f"{work}/lake", "refreshed_report", "refreshed_amounts"
    loads = ["2023-04-08", "2023-04-09", "2023-04-10", "2023-04-11"]
    first = F.lit(loads[0]).cast("date")
    for name in LAKE_TABLES:
        append_lake(source.table(name).where(load_date() <= first), lake, name)
    IR.backfill_report(spark, lake, table, location=f"{work}/report")
    OA.build_amounts(spark, lake, amounts, loads[0], f"{work}/amounts")
    for day in loads[1:]:
        for name in LAKE_TABLES:
            rows = source.table(name).where(load_date() == F.lit(day).cast("date"))
            if rows.limit(1).count():
                append_lake(rows, lake, name)
        IR.refresh_report(spark, lake, table, day)
        OA.take_in_load(spark, lake, amounts, day)
    built = Lake(spark, lake)
    inputs = (built.shop_orders, built.order_detail, built.product, built.inventory)
    assert same(spark.table(table).select(*IR_COLUMNS), R.revenue_by_business_date(*inputs))
    assert IR.refresh_report(spark, lake, table, loads[-1]).count() > 0  # a load again gives the same rows
    assert same(spark.table(table).select(*IR_COLUMNS), R.revenue_by_business_date(*inputs))
    assert same(spark.table(amounts).select("order_id", "lines", "amount"),
                OA.order_amounts(*inputs[:2]).select("order_id", "lines", "amount"))
    daily = OA.report_from_amounts(spark.table(amounts), built.product, built.inventory, loads[2])
    assert same(daily, R.daily_gross_revenue_corrected(*inputs, loads[2]))
    assert "PartitionFilters: [isnotnull(business_date" in daily._jdf.queryExecution().toString()


def test_a_load_that_only_repeats_rows_of_unreported_orders_changes_nothing(spark):
    work = new_work_dir(spark, "test-unchanged")
    rows = {"shop_orders": [(1, 7, 2, "2023-04-01", "2023", "04", "01"), (2, 99, 1, "2023-04-02", "2023", "04", "02")],
            "order_detail": [(1, 1, 5, 100, "card", "Dollar", "2023", "04", "01"), (2, 2, 5, 9, "card", "Dollar", "2023", "04", "02")],
            "product": [(7, "2020", "A", "B", "C", 3, None, "2023", "04", "01")], "inventory": [(3, 10, "2023", "04", "01")]}
    for name, values in rows.items():
        append_lake(spark.createDataFrame(values, lake_schema(name)), work, name)
    # The second load's order has no product, so its date has no report before or after.
    assert IR.changed_report(spark, work, "2023-04-02").count() == 0
    assert [r.Sales for r in IR.changed_report(spark, work, "2023-04-01").collect()] == [2]
