"""The error datasets: rows the cleaning sets aside.

Two layouts. The historical one appends every run's rejects to one
unpartitioned Parquet dataset (so a rerun, or the next day, repeats them). The
corrected one keeps one snapshot per run date. A run writes its snapshot as a
new version folder and then records that version in an append-only manifest
(``_manifest``, which dataset readers skip); readers take, per run date, the
newest recorded version. Rerunning a date therefore replaces what readers see,
atomically, a run that fails before recording leaves the previous snapshot in
force, and no file is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from orderlake.functions.dates import to_date_value
from orderlake.sources.lake import is_missing_path

MANIFEST_SCHEMA = StructType([StructField("run_date", DateType(), False),
                              StructField("version", StringType(), False)])


def append_rejects(rows: DataFrame, path: str) -> None:
    """Append rows to the unpartitioned error dataset."""
    rows.write.mode("append").parquet(path)


def _manifest(path: str) -> str:
    return f"{path.rstrip('/')}/_manifest"


def replace_run_snapshot(rows: DataFrame, path: str, run_date: str | _dt.date) -> str:
    """Make ``rows`` this run date's snapshot (even with no rows); other runs stay. Returns the version."""
    day = to_date_value(run_date)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/run_date={day.isoformat()}/version={version}")
    spark = rows.sparkSession
    spark.createDataFrame([(day, version)], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        _manifest(path))
    return version


def write_rejects(rows: DataFrame, path: str, run_date: str | _dt.date, mode: str = "replace") -> None:
    """``mode='append'`` (historical layout) or ``mode='replace'`` (one snapshot per run)."""
    if mode == "append":
        append_rejects(rows, path)
    elif mode == "replace":
        replace_run_snapshot(rows, path, run_date)
    else:
        raise ValueError("mode must be 'append' or 'replace'")


def read_snapshots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every run's current snapshot, with ``run_date`` (DATE) first."""
    columns = [f.name for f in schema.fields]
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest(path))
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], StructType([MANIFEST_SCHEMA["run_date"], *schema.fields]))
        raise
    # One row per run; as a broadcast it also keeps older versions' folders from being read.
    current = F.broadcast(manifest.groupBy("run_date").agg(F.max("version").alias("version")))
    snapshots = spark.read.schema(StructType([*schema.fields, *MANIFEST_SCHEMA.fields])).parquet(path)
    return snapshots.join(current, ["run_date", "version"]).select("run_date", *columns)
