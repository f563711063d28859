"""Loading lake dates into the warehouse, repairing earlier loads and expiring old rows.

The warehouse keeps raw listings by lake date (see `dated`). A load writes the rows of a date
once, as that date's whole content, so a load that stopped before its log entry is simply
repeated.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import LOAD_LOG, RAW_COLUMNS, RAW_LISTINGS
from shelfwise.session import new_work_folder
from shelfwise.sources.dated import DatedTable, gather_dates, in_dates

LOCAL_TZ = "Pacific/Auckland"


def warehouse(spark: SparkSession, path: str) -> DatedTable:
    """The raw listings of the warehouse, by lake date."""
    return DatedTable(spark, path, RAW_LISTINGS)


def loaded_dates(load_log: DataFrame) -> set[dt.date]:
    """Dates whose load succeeded (failed attempts do not count)."""
    dates = load_log.where(F.col("status") == "ok").select("ingest_date").distinct()
    return {row["ingest_date"] for row in dates.collect()}


def load_increment(lake: DataFrame, warehouse_path: str, load_log_path: str, date: dt.date,
                   loaded_at: dt.datetime, trigger: str = "scheduled") -> DataFrame:
    """Loads one lake date unless the log shows it as loaded, and logs the load.

    Returns the rows loaded: each record once, however often it landed.
    """
    spark = lake.sparkSession
    table = warehouse(spark, warehouse_path)
    return table.read(_load(lake, table, load_log_path, {date}, loaded_at, trigger))


def backfill(lake: DataFrame, warehouse_path: str, load_log_path: str, loaded_at: dt.datetime,
             trigger: str = "manual") -> DataFrame:
    """Loads all lake dates that the log does not show as loaded, in one pass, and logs them.

    Returns (ingest_date, rows_loaded) for each.
    """
    table = warehouse(lake.sparkSession, warehouse_path)
    dates = {row["ingest_date"] for row in lake.select("ingest_date").distinct().collect()}
    loaded = table.read(_load(lake, table, load_log_path, dates, loaded_at, trigger))
    return loaded.groupBy("ingest_date").agg(F.count("*").alias("rows_loaded"))


def _load(lake: DataFrame, table: DatedTable, load_log_path: str, dates: set[dt.date],
          loaded_at: dt.datetime, trigger: str) -> list[dt.date | None]:
    spark = lake.sparkSession
    due = dates - loaded_dates(spark.read.schema(LOAD_LOG).parquet(load_log_path))
    if not due:
        return []
    rows = lake.where(in_dates("ingest_date", due)).dropDuplicates(["record_id"])
    loaded = table.replace(rows.select(*RAW_COLUMNS))
    log = spark.createDataFrame([(date,) for date in loaded], "ingest_date date").select(
        F.abs(F.xxhash64("ingest_date", F.lit(str(loaded_at)))).alias("load_id"), "ingest_date",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"), F.lit("ok").alias("status"),
        F.lit(trigger).alias("trigger"))
    log.coalesce(1).write.mode("append").parquet(load_log_path)
    return loaded


def repair_loads(lake: DataFrame, load_log: DataFrame, warehouse_path: str) -> DataFrame:
    """Compares the warehouse with the lake and mends the dates on which they differ.

    Rows that landed after their date was loaded are missing, and rows of a date loaded twice
    may be repeated. Each such date is written anew, with every record once; all others and the
    lake stay untouched, so a second run finds nothing to do. Rows of the warehouse are read only
    for dates on which it holds records that the lake lacks. Returns what was found per date:
    ingest_date, rows_in_lake, ok_loads (from the log), rows_missing and rows_repeated.
    """
    table = warehouse(lake.sparkSession, warehouse_path)
    stored = table.read()
    record = ["ingest_date", "record_id"]
    copies = (lake.select(*record, F.lit(1).alias("in_lake"), F.lit(0).alias("copy"))
              .unionByName(stored.select(*record, F.lit(0).alias("in_lake"), F.lit(1).alias("copy")))
              .groupBy(*record).agg(F.max("in_lake").alias("in_lake"), F.sum("copy").alias("copies")))
    in_lake = F.col("in_lake") == 1
    found = copies.groupBy("ingest_date").agg(
        F.count_if(in_lake).alias("rows_in_lake"),
        F.count_if(in_lake & (F.col("copies") == 0)).alias("rows_missing"),
        F.count_if(F.col("copies") > 1).alias("rows_repeated"),
        F.count_if(~in_lake).alias("rows_not_in_lake"))
    loads = load_log.groupBy("ingest_date").agg(F.count_if(F.col("status") == "ok").alias("ok_loads"))
    counts = ["rows_in_lake", "ok_loads", "rows_missing", "rows_repeated", "rows_not_in_lake"]
    report = found.join(loads, "ingest_date", "full").select(
        "ingest_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    path = new_work_folder(lake.sparkSession, "load-repair")
    report.write.parquet(path)
    report = lake.sparkSession.read.schema(report.schema).parquet(path)

    faulty = report.where("rows_missing > 0 or rows_repeated > 0").collect()
    if faulty:
        rows = lake.where(in_dates("ingest_date", [r["ingest_date"] for r in faulty])).select(*RAW_COLUMNS)
        only_stored = [r["ingest_date"] for r in faulty if r["rows_not_in_lake"]]
        if only_stored:
            rows = rows.unionByName(table.read(only_stored))
        largest = max(r["rows_in_lake"] + r["rows_not_in_lake"] for r in faulty)
        table.replace(gather_dates(rows, ["record_id"], largest, "title"), gathered=True)
    return report.drop("rows_not_in_lake")


def _is_expired(as_of: dt.datetime, days: int) -> Column:
    limit = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return F.coalesce(F.col("ingested_at") < limit, F.lit(False))


def apply_retention(raw: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Rows ingested at or after as_of minus `days` x 24 hours, plus rows without a
    time. A row exactly `days` old stays."""
    return raw.where(~_is_expired(as_of, days))


def expire_listings(table: DatedTable, as_of: dt.datetime, days: int = 90) -> list[dt.date]:
    """Removes rows older than `days` from the warehouse and returns the dates that changed.

    A lake date is the local date of its search runs, so only dates up to the one of the time
    limit are read. Dates that keep no row are dropped, and those that keep some written anew.
    """
    limit = as_of.replace(tzinfo=as_of.tzinfo or dt.UTC) - dt.timedelta(days=days)
    last = limit.astimezone(ZoneInfo(LOCAL_TZ)).date()
    old = [date for date in table.batches() if date is None or date <= last]
    expired = table.read(old).where(_is_expired(as_of, days)).select("ingest_date").distinct()
    changed = [row["ingest_date"] for row in expired.collect()]
    if changed:
        table.replace(apply_retention(table.read(changed), as_of, days), changed)
    return changed
