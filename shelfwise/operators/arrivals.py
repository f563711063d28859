"""What arrived in the lake for each day, how late, and what did not arrive at all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import local_date
from shelfwise.operators.cleaning import LOCAL_TZ
from shelfwise.operators.tables import date_spine

COMPLETE_SHARE = 0.99


def arrival_calendar(landed: DataFrame, basket: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per calendar day between the first and the last lake date.

    Rows and listings landed for it, how many came on a later day, after how many days at least
    99% had come, and the active basket products that no listing was searched for.
    """
    first, last = landed.agg(F.min("ingest_date"), F.max("ingest_date")).first()
    if first is None:
        first, last = dt.date(1970, 1, 1), dt.date(1969, 12, 31)
    days = date_spine(landed.sparkSession, "day", first, last + dt.timedelta(days=1)).select(
        F.col("date_day").alias("ingest_date"))
    delay = F.date_diff(local_date(F.col("landed_at"), tz), F.col("ingest_date"))
    records = landed.groupBy("ingest_date", "record_id").agg(
        F.count("*").alias("rows"), F.min(delay).alias("delay"))
    delays = records.groupBy("ingest_date", "delay").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("listings"))
    day = Window.partitionBy("ingest_date")
    so_far = F.sum("listings").over(day.orderBy("delay")) / F.sum("listings").over(day)
    arrived = delays.withColumn("share", so_far).groupBy("ingest_date").agg(
        F.sum("rows").alias("rows_landed"), F.sum("listings").alias("listings"),
        F.sum(F.when(F.col("delay") > 0, F.col("listings"))).alias("late_listings"),
        F.greatest(F.min(F.when(F.col("share") >= COMPLETE_SHARE, F.col("delay"))), F.lit(0))
        .alias("complete_after_days"))

    def product(column: str):
        return F.lower(F.trim(column)).alias("product")

    start = F.greatest("added_on", F.lit(first))
    expected = (basket.where("active").where(start <= F.lit(last))
                .select("name", product("name"), F.explode(F.sequence(start, F.lit(last)))
                        .alias("ingest_date")))
    searched = landed.select("ingest_date", product("product_name")).distinct()
    missing = (expected.join(searched, ["ingest_date", "product"], "left_anti")
               .groupBy("ingest_date").agg(F.sort_array(F.collect_set("name")).alias("missing_products")))
    counts = ["rows_landed", "listings", "late_listings"]
    return days.join(arrived, "ingest_date", "left").join(missing, "ingest_date", "left").select(
        "ingest_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("complete_after_days").cast("int").alias("complete_after_days"),
        F.coalesce("missing_products", F.array().cast("array<string>")).alias("missing_products"))
