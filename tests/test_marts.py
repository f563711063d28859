"""Marts and series features on hand-built fact rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.columns import rating_status
from shelfwise.operators import analytics, insights, marts
from shelfwise.schemas import MONEY, RATING

D0 = dt.date(2026, 4, 1)


def fact_df(spark, rows):
    """rows: (record_id, product, category, seller, day offset, price, rating, reviews)."""
    data = [(r, p, c, s, D0 + dt.timedelta(days=d), Decimal(str(pr)),
             None if rt is None else Decimal(str(rt)), rv)
            for r, p, c, s, d, pr, rt, rv in rows]
    df = spark.createDataFrame(
        data, "record_id string, product_name string, category string, seller string, "
              "snapshot_date date, price decimal(18,2), rating decimal(3,1), reviews int")
    return (df.withColumn("product_id", F.md5("product_name"))
              .withColumn("store_id", F.md5("seller"))
              .withColumn("old_price", F.lit(None).cast(MONEY))
              .withColumn("discount_pct", F.lit(None).cast(MONEY))
              .withColumn("has_rating", F.col("rating").isNotNull())
              .withColumn("rating_status", F.lit("unrated"))
              .withColumn("rating", F.col("rating").cast(RATING)))


def test_rating_status(spark):
    df = spark.createDataFrame([(4.5, 10), (4.5, 9), (None, 50)], "rating double, reviews int")
    got = [r[0] for r in df.select(rating_status()).collect()]
    assert got == ["verified", "limited", "unrated"]


def test_daily_changes_example(spark):
    rows = [(f"r{i}", "Zephyr One", "phone", "Shop A", i, p, None, 0)
            for i, p in enumerate([100, 110, 110, 99])]
    out = marts.daily_price_changes(fact_df(spark, rows)).orderBy("snapshot_date").collect()
    assert [r["price_change_pct"] for r in out] == [None, Decimal("10.00"), Decimal("0.00"),
                                                    Decimal("-10.00")]
    assert [r["price_trend"] for r in out] == ["no_comparision", "increased", "stable",
                                               "decreased"]


def test_single_listing_has_null_deviation(spark):
    out = marts.product_summary(fact_df(spark, [("r1", "Zephyr One", "phone", "Shop A", 0,
                                                  500, None, 0)])).first()
    assert out["price_stddev"] is None and out["cheapest_seller"] == "Shop A"


def test_typical_bucket_and_daily_collapse(spark):
    rows = [("a", "Zephyr One", "phone", "Shop A", 0, 1150, None, 0),
            ("b", "Zephyr One", "phone", "Shop A", 0, 1649, None, 0),
            ("c", "Zephyr One", "phone", "Shop A", 1, 1650, None, 0),
            ("d", "Zephyr One", "phone", "Shop A", 2, 1653, None, 0)]
    fact = fact_df(spark, rows)
    typical = marts.typical_series_price(fact).first()
    assert typical["typical_price_bucket"] == Decimal("1650.00")
    daily = marts.daily_series_price(fact, marts.typical_series_price(fact))
    day1 = daily.where(F.col("snapshot_date") == D0).first()
    assert day1["record_id"] == "b" and day1["variant_count"] == 2
    assert daily.agg(F.sum("variant_count")).first()[0] == 4


def test_typical_ties_go_to_lower_bucket(spark):
    rows = [("a", "Zephyr One", "phone", "Shop A", 0, 1645, None, 0),
            ("b", "Zephyr One", "phone", "Shop A", 1, 1150, None, 0)]
    typical = marts.typical_series_price(fact_df(spark, rows)).first()
    assert typical["typical_price_bucket"] == Decimal("1150.00")


def test_features_count_rows_not_days(spark):
    rows = [("a", "Zephyr One", "phone", "Shop A", 0, 10, None, 0),
            ("b", "Zephyr One", "phone", "Shop A", 5, 20, None, 0)]
    fact = fact_df(spark, rows)
    feats = marts.series_features(marts.daily_series_price(
        fact, marts.typical_series_price(fact))).orderBy("ds").collect()
    second = feats[1]
    assert second["price_lag_1d"] == Decimal("10.00")
    assert second["price_delta_1d"] == Decimal("10.00")
    assert second["price_ma_7d"] == Decimal("15.000000")
    assert second["price_ma_14d"] == Decimal("15.000000")
    assert feats[0]["day_of_week"] == 3  # 2026-04-01 is a Wednesday; Sunday is 0


def test_change_vs_baseline_uses_oldest_date(spark):
    rows = [("a", "Zephyr One", "phone", "Shop A", 0, 100, None, 0),
            ("b", "Zephyr One", "phone", "Shop A", 22, 150, None, 0),
            ("c", "Zephyr One", "phone", "Shop A", 29, 120, None, 0)]
    changes = marts.daily_price_changes(fact_df(spark, rows))
    out = analytics.change_vs_baseline(changes).first()
    assert out["pct_change_week"] == Decimal("20.00")


def test_seller_scorecard_trust(spark):
    rated = spark.createDataFrame(
        [("Shop A", Decimal("4.50"), 500, 10, 1), ("Shop B", Decimal("4.00"), 1000, 20, 2)],
        "seller string, avg_rating decimal(18,2), total_reviews bigint, "
        "total_listings bigint, rank int")
    out = {r["seller"]: r for r in insights.seller_scorecard(rated).collect()}
    assert out["Shop A"]["trust_score"] == 74
    assert out["Shop A"]["rating_label"] == "EXCELLENT"
    assert out["Shop B"]["rating_label"] == "GOOD"
