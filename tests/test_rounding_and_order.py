"""Values that once came out slightly wrong: half cents, odd numbers, clocks and versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import profiling
from shelfwise.plans import jobs
from shelfwise.sources import lake, search


def test_half_cent_median_rounds_up(spark):
    prices = spark.createDataFrame([("Cam", 10.00), ("Cam", 10.01)], "product_name string, price double")
    priced = prices.withColumn("price", F.col("price").cast("decimal(18,2)"))
    assert str(profiling.grouped_price_stats(priced).first()["median_price"]) == "10.01"


def test_only_plain_numbers_are_parsed(spark):
    texts = spark.createDataFrame([("12d",), ("NaN",), (" 12.5 ",), ("1e3",), ("-3",), ("",)], "t string")
    assert [r[0] for r in texts.select(search._number(F.col("t"))).collect()] == [
        None, None, 12.5, 1000.0, -3.0, None]


def test_retention_cut_off_is_an_instant():
    assert jobs.AS_OF_INSTANT.isoformat() == "2026-06-29T00:00:00+00:00"


def test_later_versions_sort_last():
    names = [lake._new_version() for _ in range(200)]
    assert names == sorted(names)


def test_future_frame_columns(spark, small_root):
    assert jobs.future_frame(spark, small_root).columns == [
        "product_id", "store_id", "product_name", "seller", "ds", "is_on_sale"]


def test_daily_seller_estimates_are_close(spark, small_root):
    exact = (jobs.price_fact(spark, small_root).groupBy("snapshot_date", "category")
             .agg(F.countDistinct("seller").alias("sellers")))
    rows = jobs.approx_daily_sellers(spark, small_root).join(exact, ["snapshot_date", "category"]).collect()
    assert rows
    for row in rows:
        off = abs(row["sellers_estimate"] - row["sellers"])
        assert off <= (1 if row["sellers"] < 20 else 0.05 * row["sellers"])
