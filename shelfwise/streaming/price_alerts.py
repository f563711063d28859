"""Watches landed listings for offers that cost clearly less than they did lately.

The lowest price of each offer and day is kept in a table by date. A micro-batch lowers the
prices of its dates and then forms the alerts of those dates, and of the later dates whose
history they belong to, anew. Both steps give the same tables when a batch is replayed, so a
restart neither loses nor repeats an alert, and late rows add, change or withdraw alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import money, ratio_pct
from shelfwise.operators import cleaning
from shelfwise.schemas import MONEY, RAW_LISTINGS
from shelfwise.sources.dated import DatedTable

OFFER = ["seller", "product_id", "product_name"]
HISTORY_DAYS = 30
MIN_DROP_PCT = 10

_KEY = [T.StructField(name, T.StringType()) for name in OFFER] + [
    T.StructField("ingest_date", T.DateType())]
LOWEST_PRICES = T.StructType([*_KEY, T.StructField("price", MONEY)])
ALERTS = T.StructType([*_KEY, *[T.StructField(name, MONEY)
                                for name in ("price", "previous_low", "drop_pct")]])


def lowest_prices(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """The lowest price of each offer (seller, product_id, product) on each lake date. Unknown
    and used titles and prices below the category's floor are left out."""
    whole = raw.dropna(subset=["seller", "product_id", "price", "ingest_date"]).where(
        F.col("price") >= cleaning.price_floor(cleaning.normalized_category("category")))
    known = cleaning.classify(whole.select("seller", "product_id", "title", "ingest_date", "price"),
                              rules).where("matched_product is not null and not is_used_title")
    return (known.groupBy("seller", "product_id", F.col("matched_product").alias("product_name"),
                          "ingest_date").agg(money(F.min("price")).alias("price")))


def find_alerts(prices: DataFrame, days: int = HISTORY_DAYS, percent: int = MIN_DROP_PCT) -> DataFrame:
    """The rows of `lowest_prices` that cost at least `percent` % less than the offer's lowest
    price of the `days` days before."""
    before = Window.partitionBy(*OFFER).orderBy(F.unix_date("ingest_date")).rangeBetween(-days, -1)
    return (prices.withColumn("previous_low", F.min("price").over(before))
            .where(F.col("price") * 100 <= F.col("previous_low") * (100 - percent))
            .withColumn("drop_pct", ratio_pct(F.col("previous_low") - F.col("price"), "previous_low"))
            .select(*ALERTS.names))


class AlertTables:
    """The lowest prices and the alerts under one folder, both kept by lake date."""

    def __init__(self, spark: SparkSession, path: str):
        self.prices = DatedTable(spark, f"{path}/lowest-prices", LOWEST_PRICES)
        self.alerts = DatedTable(spark, f"{path}/alerts", ALERTS)

    def add(self, batch: DataFrame, rules: DataFrame) -> None:
        """Takes in listings of any dates; those that were taken in before change nothing."""
        dates = [r[0] for r in batch.select("ingest_date").distinct().collect() if r[0]]
        if not dates:
            return
        merged = self.prices.read(dates).unionByName(lowest_prices(batch, rules))
        self.prices.replace(merged.groupBy(*OFFER, "ingest_date").agg(F.min("price").alias("price")))
        stored, history = set(self.prices.batches()), dt.timedelta(HISTORY_DAYS)
        changed = {d for d in stored if any(dt.timedelta(0) <= d - new <= history for new in dates)}
        needed = {d for d in stored if any(dt.timedelta(0) <= c - d <= history for c in changed)}
        found = find_alerts(self.prices.read(needed)).where(F.col("ingest_date").isin(sorted(changed)))
        self.alerts.replace(found, changed)


def watch_prices(spark: SparkSession, lake_path: str, rules: DataFrame, path: str,
                 checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Takes in everything that has landed in the lake since the last call, then stops and
    returns all alerts. Progress is kept in `checkpoint_path`, outside the tables."""
    tables = AlertTables(spark, path)
    reader = spark.readStream.schema(RAW_LISTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(lake_path).writeStream
             .foreachBatch(lambda batch, _: tables.add(batch, rules))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.alerts.read()
