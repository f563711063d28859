"""The star schema and the time-series marts built from cleaned listings.

Series-level work (typical price, daily collapse, features) is keyed by
(product_id, store_id). The daily collapse and the typical price are aggregates, not
windows, so map-side partial aggregation shrinks a hot series before any shuffle; only
the feature window sorts rows, and a series has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (exact_mean, money_stddev, pct_of, rating_status,
                                         rounded, surrogate_key)
from shelfwise.schemas import MONEY


def product_dimension(clean: DataFrame) -> DataFrame:
    """Distinct (product_name, category); product_id is the MD5 of the name alone, so a
    product seen under two categories has two rows sharing one key."""
    return (clean.select("product_name", "category").distinct()
            .select(F.md5("product_name").alias("product_id"), "product_name", "category"))


def store_dimension(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL sellers (case-sensitive) keyed by the MD5 of the name."""
    return (clean.where(F.col("seller").isNotNull()).select("seller").distinct()
            .select(F.md5("seller").alias("store_id"), F.col("seller").alias("store_name")))


FACT_COLUMNS = [
    "record_id", "product_id", "store_id", "snapshot_date", "ingested_at", "product_name",
    "category", "title", "position", "price", "old_price", "discount_pct", "seller",
    "rating", "reviews", "has_rating", "rating_status",
]


def price_fact(clean: DataFrame) -> DataFrame:
    """One row per cleaned listing with product and store keys and a rating status.

    The keys are the dimensions' hashes computed in place, so no join is needed and a
    product under two categories never doubles its listings.
    """
    return clean.select(
        "record_id",
        F.md5("product_name").alias("product_id"),
        F.md5("seller").alias("store_id"),
        "snapshot_date", "ingested_at", "product_name", "category", "title", "position",
        "price", "old_price", "discount_pct", "seller", "rating", "reviews", "has_rating",
        rating_status("rating", "reviews").alias("rating_status"),
    )


def daily_price_changes(fact: DataFrame) -> DataFrame:
    """Daily mean price per (date, product, category) and the change against the
    product's previous observed row (a row, not a calendar day)."""
    daily = (fact.groupBy("snapshot_date", "product_name", "category")
             .agg(exact_mean("price").alias("avg_price")))
    w = Window.partitionBy("product_name").orderBy(
        F.col("snapshot_date").asc_nulls_last(), F.col("category").asc_nulls_first())
    prev = F.lag("avg_price").over(w)
    with_prev = daily.withColumn("prev_day_price", prev)
    change = (F.col("avg_price") - F.col("prev_day_price")).cast(MONEY)
    return with_prev.select(
        "snapshot_date", "product_name", "category", "avg_price", "prev_day_price",
        change.alias("price_change"),
        pct_of("avg_price", "prev_day_price").alias("price_change_pct"),
        F.when(change > 0, "increased").when(change < 0, "decreased")
         .when(change == 0, "stable").otherwise("no_comparision").alias("price_trend"),
    )


def category_summary(fact: DataFrame) -> DataFrame:
    """Per category over all history: distinct products and sellers, listings, and the
    minimum, maximum and exact mean price."""
    return fact.groupBy("category").agg(
        F.count_distinct("product_name").alias("product_count"),
        F.count_distinct("seller").alias("seller_count"),
        F.count(F.lit(1)).alias("total_listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean("price").alias("avg_price"),
    )


def cheapest_listing_per_product(fact: DataFrame) -> DataFrame:
    """Each product's cheapest listing of all time (ties: smaller seller, then record_id).

    An aggregate of min(struct), so it combines map-side and stays skew-safe.
    """
    best = F.min(F.struct("price", "seller", "record_id"))
    return (fact.groupBy("product_name").agg(best.alias("_b"))
            .select("product_name", F.col("_b")["seller"].alias("cheapest_seller"),
                    F.col("_b")["price"].alias("cheapest_price")))


def product_summary(fact: DataFrame) -> DataFrame:
    """Per (product, category): sellers, price range, exact mean, sample deviation and
    the product's cheapest listing over all history and categories."""
    stats = fact.groupBy("product_name", "category").agg(
        F.count_distinct("seller").alias("seller_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean("price").alias("avg_price"),
        money_stddev("price").alias("price_stddev"),
    )
    # One row per product name; the product set is bounded by the title rule table.
    cheapest = cheapest_listing_per_product(fact)
    return stats.join(cheapest, "product_name", "left").select(
        "product_name", "category", "seller_count", "min_price", "max_price", "avg_price",
        "price_stddev", "cheapest_seller", "cheapest_price")


def price_bucket(price, width: int = 10):
    """The price rounded half away from zero to the nearest multiple of `width`."""
    p = F.col(price) if isinstance(price, str) else price
    return (F.round(p / F.lit(width), 0) * F.lit(width)).cast(MONEY)


def typical_series_price(fact: DataFrame, width: int = 10) -> DataFrame:
    """Per series, the most frequent price bucket, counting listings; ties go to the
    lower bucket. Two aggregates: (series, bucket) counts, then the best per series."""
    series = ["product_id", "store_id"]
    counts = (fact.withColumn("bucket", price_bucket("price", width))
              .groupBy(*series, "bucket")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min("product_name").alias("pn"), F.min("seller").alias("sl")))
    best = F.max(F.struct(F.col("n"), (-F.col("bucket")).alias("neg")))
    return (counts.groupBy(*series)
            .agg(best.alias("_b"), F.min("pn").alias("product_name"),
                 F.min("sl").alias("seller"))
            .select(*series, "product_name", "seller",
                    (-F.col("_b")["neg"]).cast(MONEY).alias("typical_price_bucket"),
                    F.col("_b")["n"].alias("bucket_listings")))


DAILY_COLUMNS = [
    "product_id", "store_id", "snapshot_date", "record_id", "product_name", "category",
    "seller", "price", "old_price", "discount_pct", "rating", "reviews", "rating_status",
    "variant_count",
]


def daily_series_price(fact: DataFrame, typical: DataFrame) -> DataFrame:
    """One listing per series and day: the one nearest the typical price, then the
    cheapest, then the smallest record_id. variant_count counts the day's listings."""
    series = ["product_id", "store_id"]
    # Listings of one price are equally near, so each price keeps its smallest record_id
    # before anything is shuffled. A series with very many listings then stays small.
    first = F.min(F.struct("record_id", "product_name", "category", "seller", "old_price",
                           "discount_pct", "rating", "reviews", "rating_status"))
    prices = (fact.groupBy(*series, "snapshot_date", "price")
              .agg(first.alias("_f"), F.count(F.lit(1)).alias("_n")))
    joined = prices.join(typical.select(*series, "typical_price_bucket"), series, "left")
    keep = F.min(F.struct(
        F.abs(F.col("price") - F.col("typical_price_bucket")).alias("dist"), "price", "_f.*"))
    agg = (joined.groupBy(*series, "snapshot_date")
           .agg(keep.alias("_k"), F.sum("_n").alias("variant_count")))
    return agg.select(
        *series, "snapshot_date",
        *[F.col("_k")[c].alias(c) for c in
          ["record_id", "product_name", "category", "seller", "price", "old_price",
           "discount_pct", "rating", "reviews", "rating_status"]],
        "variant_count")


def series_price_periods(daily: DataFrame) -> DataFrame:
    """Periods of unchanged price per series, from one listing per series and day.

    A period lasts until the series' next price starts, so days without a listing belong
    to the price before them; the last period has no end.
    """
    series = ["product_id", "store_id"]
    days = Window.partitionBy(*series).orderBy("snapshot_date")
    changed = ~F.col("price").eqNullSafe(F.lag("price").over(days))
    numbered = (daily.where(F.col("snapshot_date").isNotNull())
                .select(*series, "product_name", "seller", "price", "snapshot_date",
                        changed.cast("int").alias("starts"))
                .withColumn("period", F.sum("starts").over(days)))
    periods = numbered.groupBy(*series, "period").agg(
        F.min("product_name").alias("product_name"), F.min("seller").alias("seller"),
        F.min("price").alias("price"), F.min("snapshot_date").alias("valid_from"),
        F.count(F.lit(1)).alias("days_observed"))
    following = F.lead("valid_from").over(Window.partitionBy(*series).orderBy("valid_from"))
    return periods.select(
        surrogate_key(*series, "valid_from").alias("period_id"), *series, "product_name",
        "seller", "price", "valid_from", F.date_sub(following, 1).alias("valid_to"),
        "days_observed")


FEATURE_COLUMNS = [
    "product_id", "store_id", "product_name", "category", "seller", "ds", "y",
    "price_lag_1d", "price_lag_7d", "price_ma_7d", "price_ma_14d", "price_delta_1d",
    "discount_pct", "old_price", "is_on_sale", "rating", "reviews", "rating_status",
    "variant_count", "day_of_week", "day_of_month", "week_of_year",
]


def series_features(daily: DataFrame) -> DataFrame:
    """Model features per series and day. Lags and moving means count rows, not days;
    partial frames are allowed. Weekday 0 is Sunday; the week number is ISO."""
    w = (Window.partitionBy("product_id", "store_id")
         .orderBy(F.col("ds").asc_nulls_last()))
    base = daily.withColumnRenamed("snapshot_date", "ds").withColumnRenamed("price", "y")
    lag1 = F.lag("y", 1).over(w)
    return base.select(
        "product_id", "store_id", "product_name", "category", "seller", "ds", "y",
        lag1.alias("price_lag_1d"),
        F.lag("y", 7).over(w).alias("price_lag_7d"),
        rounded(F.avg("y").over(w.rowsBetween(-6, 0)), 6, 22).alias("price_ma_7d"),
        rounded(F.avg("y").over(w.rowsBetween(-13, 0)), 6, 22).alias("price_ma_14d"),
        (F.col("y") - lag1).cast(MONEY).alias("price_delta_1d"),
        "discount_pct", "old_price",
        F.when(F.col("discount_pct") > 0, 1).otherwise(0).cast("int").alias("is_on_sale"),
        "rating", "reviews", "rating_status", "variant_count",
        (F.dayofweek("ds") - 1).cast("int").alias("day_of_week"),
        F.dayofmonth("ds").cast("int").alias("day_of_month"),
        F.weekofyear("ds").cast("int").alias("week_of_year"),
    )

