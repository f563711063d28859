"""Market insights: deals, period changes, category trends, box statistics, highlights,
competition, seller scorecards, entry prices and data freshness.

All inputs are small per-product or per-category tables except `price_box_stats`,
which reads the listing fact; every step is a Spark aggregate, never a driver loop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import exact_mean, pct_of, ratio_pct
from shelfwise.functions.quantiles import exact_percentiles

DEC = "decimal(20,0)"
DEFAULT_AS_OF = dt.date(2026, 6, 29)


def best_deals(stats: DataFrame, category: str | None = None, k: int = 3) -> DataFrame:
    """The product with the greatest saving per category, or the top k of one category
    (ties: smaller product name)."""
    rows = stats.where(F.col("savings_pct").isNotNull())
    limit = 1
    if category is not None:
        rows = rows.where(F.col("category") == F.lit(category))
        limit = k
    w = Window.partitionBy("category").orderBy(F.col("savings_pct").desc(),
                                               F.col("product_name").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= limit)
    return ranked.select(
        "category", "product_name", "cheapest_seller", "cheapest_price", "avg_price",
        "savings_pct", (F.col("avg_price") - F.col("cheapest_price")).cast("decimal(18,2)")
        .alias("saving_amount"), "rank")


def slice_period(changes: DataFrame, start=None, end=None, category: str | None = None,
                 last_dates: int = 7) -> DataFrame:
    """Rows of an inclusive date range and optional category. Without a range: the
    `last_dates` greatest distinct observed dates."""
    rows = changes.where(F.col("snapshot_date").isNotNull())
    if category is not None:
        rows = rows.where(F.col("category") == F.lit(category))
    if start is None and end is None:
        dates = (changes.where(F.col("snapshot_date").isNotNull())
                 .select("snapshot_date").distinct()
                 .orderBy(F.col("snapshot_date").desc()).limit(last_dates))
        return rows.join(F.broadcast(dates), "snapshot_date", "left_semi")
    if start is not None:
        rows = rows.where(F.col("snapshot_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("snapshot_date") <= F.lit(end).cast("date"))
    return rows


def period_change(sliced: DataFrame) -> DataFrame:
    """Per product: percent change from the first to the last point of the period."""
    agg = sliced.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("points"),
        F.min(F.struct("snapshot_date", "category", "avg_price")).alias("_f"),
        F.max(F.struct("snapshot_date", "category", "avg_price")).alias("_l"))
    pct = pct_of(F.col("_l")["avg_price"], F.col("_f")["avg_price"], 1)
    return (agg.where(F.col("points") >= 2).select(
        "product_name",
        F.col("_f")["snapshot_date"].alias("first_date"),
        F.col("_l")["snapshot_date"].alias("last_date"),
        F.col("_f")["avg_price"].alias("first_price"),
        F.col("_l")["avg_price"].alias("last_price"),
        "points", pct.alias("pct_change"),
        F.when(pct > 0, "up").otherwise("down").alias("direction")))


def category_trend(changes: DataFrame, grain: str = "auto", weekly_from: int = 14) -> DataFrame:
    """Unweighted mean of product daily means per category and day or Monday-based week.
    'auto' picks days when fewer than `weekly_from` distinct dates exist."""
    rows = changes.where(F.col("snapshot_date").isNotNull())
    if grain == "auto":
        n_dates = rows.select(F.count_distinct("snapshot_date")).scalar()
        weekly = n_dates >= F.lit(weekly_from)
    elif grain in ("day", "week"):
        weekly = F.lit(grain == "week")
    else:
        raise ValueError("grain must be 'auto', 'day' or 'week'")
    period = F.when(weekly, F.trunc("snapshot_date", "week")).otherwise(F.col("snapshot_date"))
    label = F.when(weekly, F.lit("week")).otherwise(F.lit("day"))
    return (rows.withColumn("period_start", period).withColumn("grain", label)
            .groupBy("category", "period_start", "grain")
            .agg(exact_mean("avg_price").alias("avg_price"), F.count(F.lit(1)).alias("rows"))
            .select("category", "period_start", "grain", "avg_price", "rows"))


def price_box_stats(fact: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per product: interpolated quartiles, whiskers at the last price within
    `whisker` x IQR, and the count of prices beyond them."""
    price = F.col("price").cast("double")
    q = (exact_percentiles(fact, "product_name", "price", [0.25, 0.5, 0.75],
                           ["q1", "median", "q3"], count_name="listings")
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("_lo", F.col("q1") - F.lit(whisker) * F.col("iqr"))
         .withColumn("_hi", F.col("q3") + F.lit(whisker) * F.col("iqr")))
    # One row per product: bounded by the product set.
    joined = fact.select("product_name", price.alias("p")).join(q, "product_name")
    return joined.groupBy("product_name", "listings", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("p") >= F.col("_lo"), F.col("p"))).alias("lower_whisker"),
        F.max(F.when(F.col("p") <= F.col("_hi"), F.col("p"))).alias("upper_whisker"),
        F.count_if((F.col("p") < F.col("_lo")) | (F.col("p") > F.col("_hi"))).alias("outliers"))


def _extreme(df: DataFrame, metric: str, value, largest: bool) -> DataFrame:
    v = value.cast("double")
    key = -v if largest else v
    best = F.min(F.struct(key.alias("k"), F.col("product_name").alias("p"), v.alias("v")))
    return (df.where(v.isNotNull()).agg(best.alias("_b"))
            .where(F.col("_b").isNotNull())
            .select(F.lit(metric).alias("metric"), F.col("_b")["p"].alias("product_name"),
                    F.col("_b")["v"].alias("value")))


def market_highlights(recent: DataFrame, summary: DataFrame, previous: DataFrame,
                      baseline: DataFrame, stats: DataFrame,
                      category: str | None = None) -> DataFrame:
    """Eleven winners, one product each (ties: smaller product name). Signs are not
    checked, so a 'drop' may be positive."""
    def cat(df):
        return df if category is None else df.where(F.col("category") == F.lit(category))
    recent, summary, previous, baseline, stats = map(cat, (recent, summary, previous,
                                                          baseline, stats))
    parts = [
        _extreme(recent, "highest_7d_max", F.col("max_price_7d"), True),
        _extreme(recent, "lowest_7d_mean", F.col("avg_price_7d"), False),
        _extreme(summary, "most_sellers", F.col("seller_count"), True),
        _extreme(summary, "lowest_price", F.col("min_price"), False),
        _extreme(summary, "widest_range", F.col("max_price") - F.col("min_price"), True),
        _extreme(previous, "top_rise_vs_previous", F.col("pct_change"), True),
        _extreme(previous, "top_drop_vs_previous", F.col("pct_change"), False),
        _extreme(baseline, "top_rise_vs_baseline", F.col("pct_change_week"), True),
        _extreme(baseline, "top_drop_vs_baseline", F.col("pct_change_week"), False),
        _extreme(stats, "best_rated", F.col("avg_rating"), True),
        _extreme(stats, "most_reviewed", F.col("avg_reviews"), True),
    ]
    return reduce(DataFrame.unionByName, parts)


def price_spread(summary: DataFrame) -> DataFrame:
    """Minimum, maximum and mean price per product and the spread of the extremes."""
    return summary.select("product_name", "category", "min_price", "max_price", "avg_price",
                          (F.col("max_price") - F.col("min_price")).cast("decimal(18,2)")
                          .alias("spread"))


def competition_levels(summary: DataFrame, high: float = 0.7, med: float = 0.4) -> DataFrame:
    """Seller count relative to the most contested product: HIGH, MED or LOW."""
    top = summary.select(F.max("seller_count")).scalar()
    ratio = F.try_divide(F.col("seller_count").cast("double"), top.cast("double"))
    return summary.select(
        "product_name", "category", "seller_count", ratio.alias("ratio"),
        F.when(ratio >= high, "HIGH").when(ratio >= med, "MED").otherwise("LOW").alias("level"),
        "avg_price")


def seller_scorecard(rated: DataFrame, k: int = 3) -> DataFrame:
    """Scorecard of the k best-ranked sellers; shares are relative to the maxima within
    those k rows."""
    top = rated.where(F.col("rank") <= k)
    whole = Window.partitionBy()  # at most k rows
    mr = F.max("total_reviews").over(whole).cast(DEC)
    ml = F.max("total_listings").over(whole).cast(DEC)
    rating = F.col("avg_rating")
    reviews = F.col("total_reviews").cast(DEC)
    listings = F.col("total_listings").cast(DEC)
    trust = F.round(rating / 5 * 60 + F.try_divide(reviews, F.greatest(mr, F.lit(1))) * 40, 0)
    per_listing = F.round(F.try_divide(reviews, listings), 0).cast("bigint")
    return top.select(
        "seller", "rank", "avg_rating",
        F.least(F.lit(100), trust).cast("int").alias("trust_score"),
        F.coalesce(F.round(F.try_divide(reviews * 100, mr), 0), F.lit(0)).cast("int")
        .alias("review_pct"),
        F.coalesce(F.round(F.try_divide(listings * 100, ml), 0), F.lit(0)).cast("int")
        .alias("listing_pct"),
        F.round(rating / 5 * 100, 0).cast("int").alias("rating_pct"),
        F.floor(rating).cast("int").alias("stars"),
        F.when(rating >= 4.5, "EXCELLENT").when(rating >= 4.0, "GOOD").otherwise("FAIR")
        .alias("rating_label"),
        per_listing.alias("reviews_per_listing"),
        F.when(per_listing > 5000, "highly engaged").when(per_listing > 500, "active")
        .otherwise("growing").alias("engagement"))


def entry_price_index(cheapest: DataFrame) -> DataFrame:
    """Each category's cheapest price as a percent of the highest such price."""
    top = cheapest.select(F.max("min_price")).scalar()
    return cheapest.select("category", "min_price",
                           ratio_pct("min_price", top, 1).alias("index_pct"))


def data_freshness(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days since the newest snapshot, labelled Today, Yesterday or 'Nd ago'."""
    last = fact.agg(F.max("snapshot_date").alias("last_updated"))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_updated")).cast("int")
    return last.select(
        "last_updated", days.alias("days_old"),
        F.when(days == 0, "Today").when(days == 1, "Yesterday")
        .otherwise(F.concat(days.cast("string"), F.lit("d ago"))).alias("label"))


def category_price_index(daily: DataFrame) -> DataFrame:
    """Daily price index per category, 100 on its first day, from daily mean prices.

    Each day multiplies the index by the geometric mean of the price changes of all
    products priced before that day; one without a listing keeps its last price. Such a
    product adds a logarithm of zero, so only observed days are ever compared.
    """
    daily = daily.where(F.col("snapshot_date").isNotNull())
    item = Window.partitionBy("category", "product_name").orderBy("snapshot_date")
    before = F.lag("avg_price").over(item)
    observed = daily.select(
        "category", F.col("snapshot_date").alias("day"), F.lit(1).alias("seen"),
        F.when(F.row_number().over(item) == 1, 1).otherwise(0).alias("new"),
        F.coalesce(F.ln(F.try_divide(F.col("avg_price").cast("double"), before.cast("double"))),
                   F.lit(0.0)).alias("growth"))
    last = daily.agg(F.max("snapshot_date").alias("last")).scalar()
    calendar = (daily.groupBy("category").agg(F.min("snapshot_date").alias("first"))
                .withColumn("last", last)
                .select("category", F.explode(F.sequence("first", "last")).alias("day"),
                        F.lit(0).alias("seen"), F.lit(0).alias("new"), F.lit(0.0).alias("growth")))
    days = observed.unionByName(calendar).groupBy("category", "day").agg(
        F.sum("seen").alias("items_observed"), F.sum("new").alias("new"),
        F.sum("growth").alias("growth"))
    so_far = Window.partitionBy("category").orderBy("day")
    step = F.coalesce(F.try_divide(F.col("growth"), F.col("items") - F.col("new")), F.lit(0.0))
    return (days.withColumn("items", F.sum("new").over(so_far)).withColumn("step", step)
            .select("category", "day", (100 * F.exp(F.sum("step").over(so_far))).alias("price_index"),
                    "items", "items_observed"))
