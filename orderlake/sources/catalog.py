"""Catalog management: the report database, the source tables, published reports.

Names are validated before they reach SQL, so a table or database name can
never carry SQL of its own. Published reports are partitioned by the run date
(``year``, ``month``, ``day``); a run either appends to its partition or
replaces it with a static ``INSERT OVERWRITE ... PARTITION``, which empties the
partition even when the new rows are none and leaves every other date alone.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField, StructType)

from orderlake.functions.stamps import date_parts
from orderlake.schemas import DATABASE_NAMES, LOAD_DATE_COLUMNS, SOURCE_COLUMNS, TEXT_LIMITS

_NAME = re.compile(r"^[A-Za-z0-9_]+\Z")


def check_name(name: str) -> str:
    """A database or table name of letters, digits and underscores; anything else raises."""
    if not isinstance(name, str) or not _NAME.match(name):
        raise ValueError(f"invalid name {name!r}: letters, digits and underscore only")
    return name


def qualified(name: str) -> str:
    """Back-quoted ``db.table`` (or ``table``) after validating each part."""
    return ".".join(f"`{check_name(part)}`" for part in name.split("."))


def _string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str = "reports", location: str | None = None) -> bool:
    """Create the database if missing; returns whether it existed before."""
    check_name(name)
    existed = spark.catalog.databaseExists(name)
    if not existed:
        clause = f" LOCATION {_string_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified(name)}{clause}")
    return existed


def drop_tables(spark: SparkSession, names: list[str]) -> list[tuple[str, bool]]:
    """Drop each existing table; missing names are skipped. Returns (name, dropped) pairs."""
    out = []
    for name in names:
        exists = spark.catalog.tableExists(name.replace("`", "")) if _valid(name) else False
        if exists:
            spark.sql(f"DROP TABLE IF EXISTS {qualified(name)}")
        out.append((name, exists))
    return out


def _valid(name: str) -> bool:
    try:
        qualified(name)
        return True
    except ValueError:
        return False


# Source DDL: database table name -> (lake table, columns in declared order).
SOURCE_DDL = {DATABASE_NAMES[t]: t for t in SOURCE_COLUMNS}

TABLE_COLUMNS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
    StructField("max_length", IntegerType(), True),
])


def create_source_tables(spark: SparkSession, database: str, location: str | None = None,
                         fill_from: dict[str, DataFrame] | None = None) -> list[str]:
    """Declare the six source tables (if missing); returns the names created now.

    ``fill_from`` maps a lake table name to rows used to fill a table that was
    just created (its distinct source columns); tables that existed keep their data.
    """
    check_name(database)
    created = []
    for db_table, lake_table in SOURCE_DDL.items():
        full = f"{database}.{db_table}"
        if spark.catalog.tableExists(full):
            continue
        cols = ", ".join(f"`{c}` {t.simpleString()}" for c, t in SOURCE_COLUMNS[lake_table])
        clause = f" LOCATION {_string_literal(location + '/' + db_table)}" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(full)} ({cols}) USING parquet{clause}")
        created.append(db_table)
        if fill_from and lake_table in fill_from:
            names = [c for c, _ in SOURCE_COLUMNS[lake_table]]
            fill_from[lake_table].select(*names).distinct().write.insertInto(full)
    return created


def table_columns(spark: SparkSession, database: str, with_lengths: bool = True) -> DataFrame:
    """One row per source table and column in declared order, with the declared text length."""
    rows = []
    for db_table, lake_table in SOURCE_DDL.items():
        schema = spark.table(f"{check_name(database)}.{db_table}").schema
        limits = TEXT_LIMITS[lake_table]
        for i, field in enumerate(schema.fields):
            rows.append((db_table, i + 1, field.name, field.dataType.simpleString(),
                         limits.get(field.name) if with_lengths else None))
    return spark.createDataFrame(rows, TABLE_COLUMNS_SCHEMA)


DATABASE_RESULT = StructType([StructField("database_name", StringType(), False),
                              StructField("existed", BooleanType(), False)])
DROP_RESULT = StructType([StructField("table_name", StringType(), False),
                          StructField("dropped", BooleanType(), False)])


def publish_partition(spark: SparkSession, rows: DataFrame, table: str, run_date: str | _dt.date,
                      mode: str = "replace", location: str | None = None, file_format: str = "parquet") -> None:
    """Publish report rows as the run date's partition of a catalog table.

    ``mode='append'`` adds to the partition; ``mode='replace'`` replaces it,
    even with no rows. Columns bind by name; the table is created on first
    publish, partitioned by year, month, day (optionally at ``location``) and
    stored in ``file_format``; ``text`` takes the lines of :func:`hive_text_lines`.
    Rows whose columns or types differ from the table's are refused, so that
    nothing is dropped or rounded on the way.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    year, month, day = date_parts(run_date)
    target = qualified(table)
    data_columns = [c for c in rows.columns if c not in LOAD_DATE_COLUMNS]
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields
                         if f.name in data_columns)
        parts = ", ".join(f"`{c}` string" for c in LOAD_DATE_COLUMNS)
        clause = f" LOCATION {_string_literal(location)}" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({cols}, {parts}) USING {check_name(file_format)} "
                  f"PARTITIONED BY ({', '.join(LOAD_DATE_COLUMNS)}){clause}")
    held, given = ({f.name: f.dataType.simpleString() for f in schema.fields if f.name not in LOAD_DATE_COLUMNS}
                   for schema in (spark.table(table).schema, rows.schema))
    if held != given:
        differing = sorted(set(held.items()) ^ set(given.items()))
        raise ValueError(f"rows do not fit table {table}; differing columns: {differing}")
    table_data_columns = list(held)
    view = f"_publish_{uuid.uuid4().hex}"
    rows.select(*table_data_columns).createOrReplaceTempView(view)
    verb = "INSERT OVERWRITE TABLE" if mode == "replace" else "INSERT INTO"
    spec = f"year='{year}', month='{month}', day='{day}'"
    select = ", ".join(f"`{c}`" for c in table_data_columns)
    try:
        spark.sql(f"{verb} {target} PARTITION ({spec}) SELECT {select} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def replace_dates(spark: SparkSession, rows: DataFrame, table: str, date_column: str = "business_date",
                  location: str | None = None) -> None:
    """Replace a table's partitions of exactly the dates that ``rows`` holds; all others stay.

    The table is created on first use, partitioned by ``date_column``.
    """
    columns = [c for c in rows.columns if c != date_column]
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
        clause = f" LOCATION {_string_literal(location)}" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(table)} ({cols}, `{check_name(date_column)}` date) "
                  f"USING parquet PARTITIONED BY (`{date_column}`){clause}")
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        # Rebalanced, so that a date is one file, or several if it is large.
        rows.select(*columns, date_column).hint("rebalance", date_column).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)
