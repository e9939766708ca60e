"""Loading, lake and catalog results over a lake folder.

The functions that write do so below a fresh folder of the session's work root
(``spark.checkpoint.dir``), and read back what they wrote, so each call starts
from an empty lake, table or dataset and never touches data it did not make.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import load_date as load_date_of
from orderlake.functions.hive_text import hive_text_lines
from orderlake.operators.audits import union_all
from orderlake.operators.cleaning import order_rejects
from orderlake.plans import incremental_report as IR
from orderlake.plans import ingest as I
from orderlake.plans import order_amounts as OA
from orderlake.plans import reports as R
from orderlake.plans import seed as S
from orderlake.schemas import (LAKE_TABLES, LOAD_DATE_COLUMNS, ORDER_REJECT_SCHEMA, REPORT_TABLES,
                               source_schema)
from orderlake.session import new_work_dir
from orderlake.sources import catalog as C
from orderlake.sources.csv_lines import csv_fields, surrogate_ids
from orderlake.sources.csv_files import read_csv, write_csv
from orderlake.sources.lake import (Lake, append_lake, lake_files, lake_marks, read_lake, read_lake_file,
                                    read_lake_partition)
from orderlake.sources.rejects import read_snapshots, write_rejects

SALE_DAY = "2023-04-10"
NEXT_DAY = "2023-04-11"


def _lines(spark: SparkSession, lake_root: str) -> DataFrame:
    return spark.read.parquet(f"{lake_root.rstrip('/')}/csv_lines.parquet")


def csv_scan(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every field of every data line of the seed CSV files, with its header name."""
    return csv_fields(_lines(spark, lake_root))


def coerce_types(spark: SparkSession, lake_root: str) -> DataFrame:
    """Order CSV lines typed into the orders table's columns, with ``ok`` per line."""
    return S.coerce_types(_lines(spark, lake_root), "shop_orders")


def assign_surrogate_ids(spark: SparkSession, lake_root: str) -> DataFrame:
    """New ids for seed lines without one, per file in line order."""
    return surrogate_ids(_lines(spark, lake_root))


def seed_load(spark: SparkSession, lake_root: str) -> DataFrame:
    """Load every seed file into its typed table (written below a fresh folder); per-file counts."""
    return S.load_seed(_lines(spark, lake_root), new_work_dir(spark, "seed"))


def seed_load_to_report(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """CSV files -> typed tables -> fresh lake stamped with the run date -> corrected report."""
    lines = _lines(spark, lake_root)
    work = new_work_dir(spark, "seed-to-report")
    lake = f"{work}/lake"
    S.load_seed(lines, f"{work}/seed")
    for table in REPORT_TABLES:
        I.ingest(spark, spark.read.schema(source_schema(table)).parquet(f"{work}/seed/{table}.parquet"), lake, table,
                 run_date)
    report = R.daily_gross_revenue_corrected(*[read_lake(spark, lake, t) for t in REPORT_TABLES], run_date)
    database = f"orderlake_{uuid.uuid4().hex[:12]}"
    C.ensure_database(spark, database, f"{work}/catalog")
    table = f"{database}.daily_gross_revenue"
    C.publish_partition(spark, report, table, run_date, "replace", f"{work}/report")
    return spark.table(table)


def csv_sink(spark: SparkSession, lake_root: str) -> DataFrame:
    """Accounts written as CSV to a fresh folder and read back with the same rules."""
    users = Lake(spark, lake_root).user_account
    path = new_work_dir(spark, "csv") + "/user_account"
    write_csv(users, path)
    return read_csv(spark, path, users.schema)


def lake_append(spark: SparkSession, lake_root: str) -> DataFrame:
    """Address rows appended twice to an empty lake folder, read back."""
    rows = Lake(spark, lake_root).user_details
    lake = new_work_dir(spark, "lake")
    append_lake(rows, lake, "user_details")
    append_lake(rows, lake, "user_details")
    return read_lake(spark, lake, "user_details")


def lake_scan(spark: SparkSession, lake_root: str) -> DataFrame:
    """Orders written as a partitioned lake folder and read back with the declared schema."""
    lake = new_work_dir(spark, "lake")
    append_lake(Lake(spark, lake_root).shop_orders, lake, "shop_orders")
    return read_lake(spark, lake, "shop_orders")


def lake_partition_scan(spark: SparkSession, lake_root: str, load_date: str = SALE_DAY) -> DataFrame:
    """One load-date partition of a lake folder written from the payment lines."""
    lake = new_work_dir(spark, "lake")
    append_lake(Lake(spark, lake_root).order_detail, lake, "order_detail")
    return read_lake_partition(spark, lake, "order_detail", load_date)


def lake_file_scan(spark: SparkSession, lake_root: str, load_date: str = SALE_DAY) -> DataFrame:
    """The first data file of one load date of the payment lines, with the load date that its folders name."""
    lake = new_work_dir(spark, "lake")
    append_lake(Lake(spark, lake_root).order_detail, lake, "order_detail")
    first = lake_files(spark, lake, "order_detail", load_date).first()
    if first is None:
        return read_lake_partition(spark, lake, "order_detail", load_date)
    return read_lake_file(spark, lake, "order_detail", first.file)


def high_water_mark(spark: SparkSession, lake_root: str) -> DataFrame:
    """The largest id of each lake table (NULL when missing or empty)."""
    return lake_marks(spark, lake_root, LAKE_TABLES)


def _source(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    return Lake(spark, lake_root).table(table).drop(*LOAD_DATE_COLUMNS)


def incremental_ingest(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY,
                       table: str = "shop_orders") -> DataFrame:
    """One ingest run of a table into a fresh lake (no mark yet: a full load), read back."""
    lake = new_work_dir(spark, "ingest")
    I.ingest(spark, _source(spark, lake_root, table), lake, table, run_date)
    return read_lake(spark, lake, table)


def ingest_all_tables(spark: SparkSession, lake_root: str, run_date: str = SALE_DAY) -> DataFrame:
    """The daily ingest of all six tables into a fresh lake, one result row per table."""
    lake = new_work_dir(spark, "ingest")
    results = I.ingest_all(spark, {t: _source(spark, lake_root, t) for t in LAKE_TABLES}, lake, run_date)
    return I.results_frame(spark, results)


def _publish_demo_table(spark: SparkSession, purpose: str) -> tuple[str, str]:
    work = new_work_dir(spark, purpose)
    database = f"orderlake_{uuid.uuid4().hex[:12]}"
    C.ensure_database(spark, database, f"{work}/catalog")
    return f"{database}.daily_gross_revenue", f"{work}/report"


def daily_report_rerun(spark: SparkSession, lake_root: str) -> DataFrame:
    """The corrected report published for the sale day twice and the next day once; the table."""
    inputs = [Lake(spark, lake_root).table(t) for t in REPORT_TABLES]
    table, location = _publish_demo_table(spark, "rerun")
    for day in (SALE_DAY, SALE_DAY, NEXT_DAY):
        C.publish_partition(spark, R.daily_gross_revenue_corrected(*inputs, day), table, day,
                            "replace", location)
    return spark.table(table)


def report_publish(spark: SparkSession, lake_root: str) -> DataFrame:
    """Append the sale day and the next day, then replace the sale day with no rows; the table."""
    inputs = [Lake(spark, lake_root).table(t) for t in REPORT_TABLES]
    table, location = _publish_demo_table(spark, "publish")
    first = R.daily_gross_revenue_corrected(*inputs, SALE_DAY)
    C.publish_partition(spark, first, table, SALE_DAY, "append", location)
    C.publish_partition(spark, R.daily_gross_revenue_corrected(*inputs, NEXT_DAY), table, NEXT_DAY,
                        "append", location)
    C.publish_partition(spark, first.where(F.lit(False)), table, SALE_DAY, "replace", location)
    return spark.table(table)


def report_hive_text(spark: SparkSession, lake_root: str) -> DataFrame:
    """The corrected reports of the sale day and the next day as a table of Hive text lines."""
    inputs = [Lake(spark, lake_root).table(t) for t in REPORT_TABLES]
    table, location = _publish_demo_table(spark, "hive-text")
    for day in (SALE_DAY, NEXT_DAY):
        lines = hive_text_lines(R.daily_gross_revenue_corrected(*inputs, day), LOAD_DATE_COLUMNS)
        C.publish_partition(spark, lines, table, day, "replace", location, file_format="text")
    return spark.table(table)


def report_refresh_after_load(spark: SparkSession, lake_root: str, load_date: str = NEXT_DAY) -> DataFrame:
    """The per-date report published as before a load, then refreshed; the rows of the dates that changed."""
    table, location = _publish_demo_table(spark, "refresh")
    before = _dt.date.fromisoformat(load_date) - _dt.timedelta(days=1)
    IR.backfill_report(spark, lake_root, table, before, location)
    return IR.refresh_report(spark, lake_root, table, load_date)


def order_amounts_by_date(spark: SparkSession, lake_root: str, single_loads: int = 3) -> DataFrame:
    """Orders with their amounts by business date, built from early loads and brought up to date by the last ones."""
    table, location = _publish_demo_table(spark, "order-amounts")
    loads = [Lake(spark, lake_root).table(t).select(load_date_of().alias("d")) for t in ("shop_orders", "order_detail")]
    dates = sorted(r.d for r in union_all(loads).distinct().collect())  # one row per load date
    first = max(0, len(dates) - single_loads - 1)
    OA.build_amounts(spark, lake_root, table, dates[first] if dates else SALE_DAY, location)
    for day in dates[first + 1:]:
        OA.take_in_load(spark, lake_root, table, day)
    return spark.table(table).select("order_id", "product_id", "quantity", "business_date", "lines", "amount")


def error_sink(spark: SparkSession, lake_root: str) -> DataFrame:
    """Order rejects written for the sale day, the next day and the sale day again; the dataset."""
    rejects = order_rejects(Lake(spark, lake_root).shop_orders)
    path = new_work_dir(spark, "errors") + "/order_rejects"
    for day in (SALE_DAY, NEXT_DAY, SALE_DAY):
        write_rejects(rejects, path, day, "replace")
    return read_snapshots(spark, path, ORDER_REJECT_SCHEMA)


def catalog_setup(spark: SparkSession, lake_root: str) -> DataFrame:
    """Create a report database and the six source tables (filled from the lake), describe, drop."""
    work = new_work_dir(spark, "catalog")
    database = f"orderlake_{uuid.uuid4().hex[:12]}"
    C.ensure_database(spark, database, f"{work}/db")
    C.ensure_database(spark, database)
    lake = Lake(spark, lake_root)
    fill = {t: lake.table(t) for t in LAKE_TABLES}
    C.create_source_tables(spark, database, f"{work}/tables", fill)
    C.create_source_tables(spark, database, f"{work}/tables", fill)
    described = C.table_columns(spark, database, with_lengths=False).drop("max_length")
    # Column metadata of six tables: a few dozen rows, kept before the tables are dropped.
    rows = described.collect()
    names = [f"{database}.{t}" for t in C.SOURCE_DDL]
    C.drop_tables(spark, names)
    C.drop_tables(spark, [*names, f"{database}.never_created"])
    return spark.createDataFrame(rows, described.schema)


def create_tables(spark: SparkSession, lake_root: str) -> DataFrame:
    """Declare the six source tables in a fresh database, filled from the lake; their columns."""
    work = new_work_dir(spark, "catalog")
    database = f"orderlake_{uuid.uuid4().hex[:12]}"
    C.ensure_database(spark, database, f"{work}/db")
    lake = Lake(spark, lake_root)
    C.create_source_tables(spark, database, f"{work}/tables", {t: lake.table(t) for t in LAKE_TABLES})
    return C.table_columns(spark, database)


def lake_inspection(spark: SparkSession, lake_root: str, load_date: str | _dt.date = "2023-04-06",
                    n: int = 5) -> DataFrame:
    """Schema and the first rows by id of the four report tables in one load-date partition."""
    parts = []
    for table in ("shop_orders", "order_detail", "product", "inventory"):
        df = read_lake_partition(spark, lake_root, table, load_date).drop(*LOAD_DATE_COLUMNS)
        columns = [(table, "column", i + 1, f"{f.name} {f.dataType.simpleString()}")
                   for i, f in enumerate(df.schema.fields)]
        parts.append(spark.createDataFrame(columns, "table_name string, kind string, position int, text string"))
        order = [F.asc_nulls_first(c) for c in df.columns]
        first = df.orderBy(*order).limit(n)
        text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
        # The window runs over at most n rows, after the limit.
        parts.append(first.select(F.lit(table).alias("table_name"), F.lit("row").alias("kind"),
                                  F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                                  text.alias("text")))
    return union_all(parts)

