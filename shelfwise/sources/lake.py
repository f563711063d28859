"""The listing lake: landing and reading it by date, exports and atomically replaced tables.

Plain Parquet has no transactions, so tables that must be replaced whole are written as
versioned folders `<table>/v=<version>/`; a version becomes visible only after its data
is fully written and a `_COMMITTED` marker is placed beside it. Readers take the newest
committed version, so they never see a half-written table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import RAW_LISTINGS

COMMIT_MARKER = "_COMMITTED"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # the folder of rows without a date


# --- file-system helpers (Hadoop FileSystem through the session) ---------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def find_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern with * wildcards."""
    fs, p = _fs(spark, pattern)
    return [str(s.getPath()) for s in fs.globStatus(p) or []]


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


# --- versioned tables -------------------------------------------------------------------------

def _new_version() -> str:
    """Names sort by the time of writing, to the nanosecond."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    out = []
    for name in list_dirs(spark, table_path):
        if name.startswith("v=") and path_exists(
                spark, f"{table_path}/{name}/{COMMIT_MARKER}"):
            out.append(name)
    return out


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return f"{table_path}/{versions[-1]}" if versions else None


def write_version(df: DataFrame, table_path: str, partition_by=None) -> str:
    """Write `df` as a new version that readers don't see yet; returns its path."""
    path = f"{table_path}/v={_new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit_version(spark: SparkSession, path: str) -> None:
    """Make a written version the current one."""
    _touch(spark, f"{path}/{COMMIT_MARKER}")


def replace_table(df: DataFrame, table_path: str, keep_previous_if_empty: bool = False,
                  partition_by=None) -> tuple[str | None, int]:
    """Write `df` as a new version of the table and commit it.

    Returns (version path, row count). With `keep_previous_if_empty`, an empty result
    is written but never committed, so readers keep seeing the previous version.
    """
    spark = df.sparkSession
    path = write_version(df, table_path, partition_by)
    rows = spark.read.parquet(path).count()
    if rows == 0 and keep_previous_if_empty:
        return current_version_path(spark, table_path), 0
    commit_version(spark, path)
    return path, rows


def read_current(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """The newest committed version of a table, or None if it has none."""
    path = current_version_path(spark, table_path)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# --- landing and reading by date ----------------------------------------------------------------------

def land_partition(rows: DataFrame, lake_path: str, date_col: str = "ingest_date") -> DataFrame:
    """Append rows as Parquet partitioned by local date, only for dates that have no
    landed files yet, so a rerun adds nothing. Returns the rows that were landed."""
    folders = list_dirs(rows.sparkSession, lake_path)
    landed = [name.split("=", 1)[1] for name in folders if name.startswith(f"{date_col}=")]
    # Dates as literals: so many days are few, and rows without a date compare as well.
    day = F.coalesce(F.col(date_col).cast("string"), F.lit(NO_DATE))
    new = rows.where(~day.isin(landed)) if landed else rows
    new.write.mode("append").partitionBy(date_col).parquet(lake_path)
    return new


def read_partitions(spark: SparkSession, lake_path: str, date=None, schema=RAW_LISTINGS,
                    date_col: str = "ingest_date") -> DataFrame:
    """Read the lake with its declared schema; `date` selects one partition ('latest'
    for the greatest date). The filter on the partition column prunes files."""
    df = spark.read.schema(schema).parquet(lake_path)
    if date is None:
        return df
    if date == "latest":
        return df.where(F.col(date_col) == df.select(F.max(date_col)).scalar())
    return df.where(F.col(date_col) == F.lit(date).cast("date"))


# --- exports ----------------------------------------------------------------------------------

def _nan_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        if f.dataType.typeName() in ("double", "float") else F.col(f.name)
        for f in df.schema.fields])


def export_table(df: DataFrame, path: str, fmt: str = "json") -> str:
    """Write a result as JSON records (NULL kept as an explicit null) or as CSV with a
    header (NULL written as 'null'). NaN doubles are written as null."""
    out = _nan_to_null(df)
    if fmt == "json":
        out.write.option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        out.write.option("header", "true").option("nullValue", "null").csv(path)
    else:
        raise ValueError("fmt must be 'json' or 'csv'")
    return path
