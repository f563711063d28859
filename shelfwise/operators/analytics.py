"""Analytical queries over the marts: counts, discounts, price changes, cheapest offers
and seller rankings.

"Latest" always means the greatest snapshot_date in the data, found with a scalar
subquery, never the clock. Every ordering breaks ties explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import exact_mean, pct_of, ratio_pct, rounded

DEC = "decimal(20,0)"


def latest_date(df: DataFrame, col: str = "snapshot_date"):
    """Scalar subquery: the greatest value of `col`."""
    return df.select(F.max(col)).scalar()


def in_scope(fact: DataFrame, scope: str = "latest") -> DataFrame:
    """Rows of the latest snapshot date ('latest') or every row ('all')."""
    if scope == "all":
        return fact
    if scope != "latest":
        raise ValueError(f"scope must be 'latest' or 'all', not {scope!r}")
    return fact.where(F.col("snapshot_date") == latest_date(fact))


def overview_kpis(fact: DataFrame, scope: str = "latest") -> DataFrame:
    """Headline figures in one pass: listings, products (all history), sellers, last
    update and discount counts for the scope."""
    if scope not in ("latest", "all"):
        raise ValueError(f"scope must be 'latest' or 'all', not {scope!r}")
    last = latest_date(fact)
    keep = F.lit(True) if scope == "all" else (F.col("snapshot_date") == last)
    disc = F.when(keep, F.col("discount_pct"))
    return fact.agg(
        F.count_if(keep).alias("total_listings"),
        F.count_distinct("product_name").alias("total_products"),
        F.count_distinct(F.when(keep, F.col("seller"))).alias("total_sellers"),
        F.max("snapshot_date").alias("last_updated"),
        F.count(disc).alias("discounted_count"),
        rounded(F.try_divide(F.sum(disc), F.count(disc)), 1).alias("average_discount"),
        F.max(disc).alias("max_discount"),
    )


def _ranked(df: DataFrame, order, k: int | None) -> DataFrame:
    """Top k rows by `order` with a 1-based rank. The limit runs first, so the ranking
    window only ever sees k rows."""
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_sellers_by_listings(fact: DataFrame, k: int = 15) -> DataFrame:
    """The k sellers with the most listings over all history (ties: seller ascending)."""
    counts = fact.groupBy("seller").agg(F.count(F.lit(1)).alias("listings"))
    return _ranked(counts, [F.col("listings").desc(), F.col("seller").asc()], k)


def listings_by_category(fact: DataFrame) -> DataFrame:
    """Listing count per category, largest first."""
    return (fact.groupBy("category").agg(F.count(F.lit(1)).alias("listings"))
            .orderBy(F.col("listings").desc(), F.col("category").asc()))


def discounted_listings(fact: DataFrame, scope: str = "latest") -> DataFrame:
    """Listings with a discount (zero and negative included), deepest first."""
    return (in_scope(fact, scope).where(F.col("discount_pct").isNotNull())
            .select("record_id", "product_name", "seller", "price", "old_price", "discount_pct")
            .orderBy(F.col("discount_pct").desc(), F.col("record_id").asc()))


def price_history(changes: DataFrame) -> DataFrame:
    """Date, product, category and daily mean price, by date and product."""
    return (changes.select("snapshot_date", "product_name", "category", "avg_price")
            .orderBy("snapshot_date", "product_name", "category"))


def price_points(fact: DataFrame) -> DataFrame:
    """Every listing's product, category and price (the input of box plots)."""
    return (fact.select("product_name", "category", "price")
            .orderBy("product_name", "category", "price"))


def product_rating_totals(fact: DataFrame) -> DataFrame:
    """Per product name: mean rating (2 places) and the sum of reviews."""
    return fact.groupBy("product_name").agg(
        exact_mean("rating", 2).alias("avg_rating"),
        F.sum("reviews").cast("bigint").alias("avg_reviews"))


def product_price_stats(summary: DataFrame, fact: DataFrame) -> DataFrame:
    """Product summary without deviation, plus the saving of the cheapest listing, the
    mean rating and the review total (named avg_reviews, though it is a sum).

    The fact is aggregated per product before the join, and the per-product side is
    bounded by the product set."""
    ratings = product_rating_totals(fact)
    base = summary.select(
        "product_name", "category", "seller_count", "min_price", "max_price", "avg_price",
        "cheapest_seller", "cheapest_price")
    saved = base.withColumn(
        "savings_pct", ratio_pct(F.col("avg_price") - F.col("cheapest_price"), "avg_price"))
    return saved.join(ratings, "product_name", "left").select(
        "product_name", "category", "seller_count", "min_price", "max_price", "avg_price",
        "cheapest_seller", "cheapest_price", "savings_pct", "avg_rating", "avg_reviews")


def change_vs_previous(changes: DataFrame) -> DataFrame:
    """Each product's last observation that has a previous one, against it; largest
    absolute move first. Products seen once drop out."""
    w = Window.partitionBy("product_name").orderBy(
        F.col("snapshot_date").asc_nulls_last(), F.col("category").asc_nulls_first())
    with_prev = changes.withColumn("prev_price", F.lag("avg_price").over(w))
    last = Window.partitionBy("product_name").orderBy(
        F.col("snapshot_date").desc_nulls_first(), F.col("category").desc_nulls_last())
    picked = (with_prev.where(F.col("prev_price").isNotNull())
              .withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1))
    return (picked.select(
                "product_name", "category", "avg_price", "prev_price",
                pct_of("avg_price", "prev_price").alias("pct_change"), "snapshot_date")
            .orderBy(F.abs("pct_change").desc_nulls_last(), F.col("product_name").asc()))


def change_vs_baseline(changes: DataFrame) -> DataFrame:
    """Each product's mean on the newest date against the oldest date in the table."""
    dated = changes.where(F.col("snapshot_date").isNotNull())
    newest = dated.select(F.max("snapshot_date")).scalar()
    oldest = dated.select(F.min("snapshot_date")).scalar()
    today = dated.where(F.col("snapshot_date") == newest).select(
        "product_name", "category", F.col("avg_price").alias("today_price"))
    base = dated.where(F.col("snapshot_date") == oldest).select(
        "product_name", F.col("avg_price").alias("week_price"))
    return today.join(base, "product_name", "inner").select(
        "product_name", "category", "today_price", "week_price",
        pct_of("today_price", "week_price").alias("pct_change_week"))


def recent_price_stats(changes: DataFrame, days: int = 7) -> DataFrame:
    """Range and mean of daily means per (product, category) over the last `days`
    calendar days ending on the latest date."""
    last = latest_date(changes)
    recent = changes.where(F.col("snapshot_date") >= F.date_sub(last, days - 1))
    return recent.groupBy("product_name", "category").agg(
        F.max("avg_price").alias("max_price_7d"),
        F.min("avg_price").alias("min_price_7d"),
        exact_mean("avg_price", 6, 22).alias("avg_price_7d"),
        F.max("snapshot_date").alias("latest_date"))


def sellers_per_product(summary: DataFrame) -> DataFrame:
    """Seller count per product, largest first."""
    return (summary.select("product_name", "category", "seller_count")
            .orderBy(F.col("seller_count").desc(), "product_name", "category"))


def cheapest_per_product(summary: DataFrame) -> DataFrame:
    """Cheapest seller and price of all time with the saving against the rounded mean."""
    return summary.select(
        "product_name", "category", "seller_count", "cheapest_seller", "cheapest_price",
        "avg_price",
        ratio_pct(F.col("avg_price") - F.col("cheapest_price"), "avg_price")
        .alias("savings_pct"))


def cheapest_per_category_today(clean: DataFrame) -> DataFrame:
    """On the latest date, each category's cheapest listing (ties: seller, product,
    record_id), the category mean and the saving against the unrounded mean.

    One aggregate: the arg-min is a min(struct) and the mean is sum / count, so a hot
    category is combined map-side."""
    day = clean.where(F.col("snapshot_date") == latest_date(clean))
    agg = day.groupBy("category").agg(
        F.min(F.struct("price", "seller", "product_name", "record_id")).alias("_c"),
        F.sum("price").alias("_s"), F.count("price").alias("_n"))
    min_price = F.col("_c")["price"]
    # (mean - min) / mean = (sum - min x n) / sum, exact in decimals.
    saving = F.try_divide((F.col("_s") - min_price * F.col("_n").cast(DEC)) * F.lit(100),
                          F.col("_s"))
    return agg.select(
        "category",
        F.col("_c")["product_name"].alias("product_name"),
        F.col("_c")["seller"].alias("seller"),
        min_price.alias("min_price"),
        rounded(F.try_divide(F.col("_s"), F.col("_n")), 2).alias("avg_price"),
        rounded(saving, 1).alias("savings_pct"))


def top_rated_sellers(fact: DataFrame, min_listings: int = 2, k: int = 15) -> DataFrame:
    """Sellers with the best mean rating over rated listings, among those with at least
    `min_listings`; ranked by the rounded mean, ties by seller."""
    rated = fact.where(F.col("has_rating"))
    agg = (rated.groupBy("seller").agg(
                exact_mean("rating", 2).alias("avg_rating"),
                F.sum("reviews").cast("bigint").alias("total_reviews"),
                F.count(F.lit(1)).alias("total_listings"))
           .where(F.col("total_listings") >= min_listings))
    return _ranked(agg, [F.col("avg_rating").desc(), F.col("seller").asc()], k).select(
        "seller", "avg_rating", "total_reviews", "total_listings", "rank")


def listing_share(fact: DataFrame, by: str = "rating_status") -> DataFrame:
    """Listings and their percent of all listings per value of `by`, largest first."""
    if by not in ("rating_status", "category"):
        raise ValueError("by must be 'rating_status' or 'category'")
    counts = fact.groupBy(F.col(by).alias("value")).agg(F.count(F.lit(1)).alias("listings"))
    # The window runs over the grouped rows only (one per distinct value).
    total = F.sum("listings").over(Window.partitionBy())
    return (counts.select(
                F.lit(by).alias("dimension"), "value", "listings",
                ratio_pct(F.col("listings").cast(DEC), total.cast(DEC), 1).alias("share_pct"))
            .orderBy(F.col("listings").desc(), F.col("value").asc()))


def rating_status_counts(fact: DataFrame) -> DataFrame:
    """Listings per rating status, largest first."""
    return (fact.groupBy("rating_status").agg(F.count(F.lit(1)).alias("listings"))
            .orderBy(F.col("listings").desc(), "rating_status"))


def seller_spellings(listings: DataFrame) -> DataFrame:
    """The shop name of every spelling of a seller.

    Spellings that differ only in case and spaces are one shop, named by the spelling with
    the most listings (ties: the smaller text).
    """
    counts = listings.groupBy("seller").agg(F.count(F.lit(1)).alias("listings"))
    shop = Window.partitionBy(F.regexp_replace(F.trim(F.lower("seller")), " +", " "))
    commonest = F.min(F.struct((-F.col("listings")).alias("order"), "seller")).over(shop)
    return counts.select("seller", commonest["seller"].alias("shop_name"), "listings",
                         F.sum("listings").over(shop).alias("shop_listings"))


def cheapest_seller_days(daily: DataFrame) -> DataFrame:
    """Per product and seller: days offered, days as the cheapest, the longest lead and the mean
    gap to the lowest price in percent.

    Sellers at the same lowest price are all cheapest. A lead lasts over calendar days on which
    nobody offers the product, but not over a day on which only others do.
    """
    low = F.min("price").over(Window.partitionBy("product_name", "snapshot_date"))
    rows = (daily.where(F.col("snapshot_date").isNotNull())
            .select("product_name", "seller", "snapshot_date", "price", low.alias("low")))
    # One row per product and day: the days of a product are numbered without its listings.
    order = Window.partitionBy("product_name").orderBy("snapshot_date")
    days = (rows.select("product_name", "snapshot_date").distinct()
            .withColumn("day", F.row_number().over(order)))
    leads = Window.partitionBy("product_name", "seller").orderBy("snapshot_date")
    runs = (rows.where(F.col("price") == F.col("low")).join(days, ["product_name", "snapshot_date"])
            .withColumn("run", F.col("day") - F.row_number().over(leads))
            .groupBy("product_name", "seller", "run").agg(F.count("*").alias("length"))
            .groupBy("product_name", "seller").agg(F.sum("length").alias("days_cheapest"),
                                                   F.max("length").alias("longest_lead")))
    price, lowest = F.col("price").cast("double"), F.col("low").cast("double")
    offers = rows.groupBy("product_name", "seller").agg(
        F.count("*").alias("days_offered"),
        F.avg((price - lowest) / lowest * 100).alias("mean_gap_pct"))
    return offers.join(runs, ["product_name", "seller"], "left").select(
        "product_name", "seller", "days_offered",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("days_cheapest", "longest_lead")],
        "mean_gap_pct")
