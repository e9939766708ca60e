"""The daily report job: read the lake, publish the report, set the rejects aside.

Steps, in order: validate the run date (before anything is written), read the
four lake tables with declared schemas, compute the report of the chosen
profile, check it (``corrected``: the results are kept beside the rejects, and
with ``--strict`` a failed check stops the run before readers see anything), create the report database if missing, publish the run date's
partition (``compat`` appends, ``corrected`` replaces), then write that run's
rejects (``compat``: incomplete orders with attached payment lines appended
to one dataset; ``corrected``: order and payment-line snapshots for the run).

Run as ``python -m orderlake.plans.daily_job --exe_date 2023-04-10 --lake ROOT
--errors PATH [--profile corrected] [--table reports.daily_gross_revenue]``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import to_date_value
from orderlake.operators.cleaning import detail_rejects, filter_incomplete, order_rejects
from orderlake.operators.joins import attach_details
from orderlake.plans import reports as R
from orderlake.session import stored
from orderlake.sources.catalog import check_name, ensure_database, publish_partition
from orderlake.sources.lake import Lake
from orderlake.sources.rejects import append_rejects, replace_run_snapshot

# The profiles' reports differ in columns and types, so each has a table of its own.
REPORT_TABLES = {R.COMPAT: "reports.daily_gross_revenue", R.CORRECTED: "reports.daily_gross_revenue_corrected"}
# NULL counts of the report inputs observed during the last run in this process.
last_null_counts: dict[str, int] = {}


def compat_order_errors(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Incomplete orders with the payment lines keyed by their product id, without ids."""
    rejects = filter_incomplete(orders.select("product_id", "quantity", "created_at"))
    detail_columns = ("order_id", "user_id", "total", "payment", "unit")
    joined = attach_details(rejects, details, "product_id", "left", columns=detail_columns)
    return joined.select("product_id", "quantity", "created_at",
                         *[F.col("d_" + c).alias(c) for c in detail_columns])


def check_report(report: DataFrame, inputs: list[DataFrame], day: _dt.date, errors: str, strict: bool = False) -> None:
    """Keep the results of the corrected report's checks as the run's ``report_checks``.

    Repeated product or stock rows fail the total of sales; only a ``strict`` run
    raises for that or any other failure.
    """
    checks = stored(R.validate_report(report, *inputs, day), "report-checks")
    replace_run_snapshot(checks, f"{errors}/report_checks", day)
    failed = checks.where(~F.col("passed")).collect()  # at most one row per check
    if failed and strict:
        raise ValueError(f"report of {day} fails: " + ", ".join(f"{r.check_name} ({r.failures})" for r in failed))


def run_daily_report(spark: SparkSession, lake_root: str, run_date: str | _dt.date, errors_root: str,
                     profile: str = R.CORRECTED, table: str | None = None,
                     table_location: str | None = None, strict: bool = False) -> DataFrame:
    """Publish one day's report and its rejects; returns the published partition."""
    day = to_date_value(run_date)
    if profile not in R.PROFILES:
        raise ValueError(f"profile must be one of {R.PROFILES}")
    table = table or REPORT_TABLES[profile]
    database, _, name = table.rpartition(".")
    check_name(name)
    lake = Lake(spark, lake_root)
    orders, details, product, inventory = lake.shop_orders, lake.order_detail, lake.product, lake.inventory
    report = R.daily_report(orders, details, product, inventory, day, profile)
    if profile == R.CORRECTED:
        report = stored(report, "daily-report")
        check_report(report, [orders, details, product, inventory], day, errors_root.rstrip("/"), strict)
    # NULLs in the order inputs are counted while the rejects are written, a pass that reads
    # every order row anyway; observing the report's input instead would stop its day filter
    # from reaching the Parquet scan.
    observation = Observation("report_inputs")
    observed = orders.observe(observation, *[F.count_if(F.col(c).isNull()).alias(f"orders_null_{c}")
                                             for c in ("product_id", "quantity", "created_at")])
    if database:
        ensure_database(spark, database)
    mode = "append" if profile == R.COMPAT else "replace"
    publish_partition(spark, report, table, day, mode, table_location)
    errors = errors_root.rstrip("/")
    if profile == R.COMPAT:
        append_rejects(compat_order_errors(observed, details), f"{errors}/order_error")
    else:
        replace_run_snapshot(order_rejects(observed), f"{errors}/order_rejects", day)
        replace_run_snapshot(detail_rejects(details), f"{errors}/detail_rejects", day)
    y, m, d = f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"
    last_null_counts.clear()
    last_null_counts.update(observation.get)
    return spark.table(table).where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))


def main(argv: list[str] | None = None) -> None:
    import argparse

    from orderlake.session import build_session

    parser = argparse.ArgumentParser(description="Publish the daily gross revenue report.")
    parser.add_argument("--exe_date", required=True, help="run date, yyyy-MM-dd")
    parser.add_argument("--lake", required=True, help="lake root folder")
    parser.add_argument("--errors", required=True, help="root folder of the error datasets")
    parser.add_argument("--profile", default=R.CORRECTED, choices=R.PROFILES)
    parser.add_argument("--table", help="catalog table; by default one for each profile")
    parser.add_argument("--strict", action="store_true", help="publish nothing if a check of the report fails")
    args = parser.parse_args(argv)
    to_date_value(args.exe_date)  # a missing or invalid date fails before the session starts
    spark = build_session("orderlake-daily-report")
    rows = run_daily_report(spark, args.lake, args.exe_date, args.errors, args.profile, args.table,
                            strict=args.strict)
    print(f"published {rows.count()} rows for {args.exe_date}; input NULLs: {last_null_counts}")


if __name__ == "__main__":
    main()
