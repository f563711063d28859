"""Profiling and feature analysis over whole tables.

Column profiles are computed in one aggregate over the table (numbers) or one
(column, value) count (text); nothing is sampled and no group is collected whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import exact_mean, money, money_stddev, ratio_pct, rounded
from shelfwise.functions.quantiles import exact_percentiles

DEC = "decimal(20,0)"

NUMERIC_PROFILE_COLUMNS = ("price", "old_price", "rating", "reviews", "position")
TEXT_PROFILE_COLUMNS = ("product_name", "category", "title", "seller", "second_hand_condition")


def _count_pct(n: Column, total: Column, scale: int = 2) -> Column:
    return ratio_pct(n.cast(DEC), total.cast(DEC), scale)


def describe_columns(df: DataFrame, numeric=NUMERIC_PROFILE_COLUMNS,
                     text=TEXT_PROFILE_COLUMNS) -> DataFrame:
    """One row per listed column: count, mean, sample deviation, range and interpolated
    quartiles for numbers; count, distinct values and the most frequent value (ties to
    the smallest) for text."""
    parts = []
    if numeric:
        aggs = []
        for c in numeric:
            v = F.col(c).cast("double")
            aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                     F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                     F.max(v).alias(f"{c}__max")]
        one = df.agg(*aggs)
        rows = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in numeric])
        values = df.select(F.inline(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric])))
        quartiles = exact_percentiles(values, "column_name", "value", [0.25, 0.5, 0.75],
                                      ["q1", "median", "q3"], spread=True)
        parts.append(one.select(F.inline(rows)).join(quartiles, "column_name", "left").select(
            "column_name", F.lit("number").alias("kind"), "count", "mean", "stddev", "min",
            "q1", "median", "q3", "max", F.lit(None).cast("bigint").alias("distinct"),
            F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("top_freq")))
    if text:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in text]))).where(F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per_col = counts.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("count"),
            F.count(F.lit(1)).alias("distinct"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("_t"))
        present = per_col.select(
            "column_name", F.lit("text").alias("kind"), "count",
            *[F.lit(None).cast("double").alias(x) for x in
              ["mean", "stddev", "min", "q1", "median", "q3", "max"]],
            "distinct", F.col("_t")["v"].alias("top"), (-F.col("_t")["neg"]).alias("top_freq"))
        # Columns with no non-NULL value still get a row.
        names = df.sparkSession.createDataFrame([(c,) for c in text], "column_name string")
        empty = names.join(present.select("column_name"), "column_name", "left_anti").select(
            "column_name", F.lit("text").alias("kind"), F.lit(0).cast("bigint").alias("count"),
            *[F.lit(None).cast("double").alias(x) for x in
              ["mean", "stddev", "min", "q1", "median", "q3", "max"]],
            F.lit(0).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("top_freq"))
        parts += [present, empty]
    return reduce(DataFrame.unionByName, parts)


def missing_values(df: DataFrame) -> DataFrame:
    """NULL count and percent per column, in one aggregate."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                     for i, c in enumerate(cols)])
    return one.select(F.col("__rows"), F.inline(rows)).select(
        "column_name", "null_count",
        _count_pct(F.col("null_count"), F.col("__rows")).alias("null_pct"))


def value_counts(df: DataFrame, column: str = "seller", where=None,
                 limit: int | None = None) -> DataFrame:
    """Non-NULL values of a column by descending frequency (ties: value ascending)."""
    rows = df if where is None else df.where(where)
    out = (rows.where(F.col(column).isNotNull())
           .groupBy(F.col(column).cast("string").alias("value"))
           .agg(F.count(F.lit(1)).alias("rows"))
           .orderBy(F.col("rows").desc(), F.col("value").asc()))
    return out.limit(limit) if limit is not None else out


def discount_audit(features: DataFrame) -> DataFrame:
    """Sale rate, discount depth quartiles on sale, and negative and zero discounts."""
    d = F.col("discount_pct")
    on_sale = F.col("is_on_sale") == 1
    depth = F.when(on_sale, d.cast("double"))
    # One group of all rows: its quartiles are joined to the single row of counts.
    depths = exact_percentiles(features.select(F.lit(1).alias("all_rows"), depth.alias("depth")),
                               "all_rows", "depth", [0.25, 0.5, 0.75],
                               ["depth_p25", "depth_median", "depth_p75"], spread=True)
    return features.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(on_sale).alias("on_sale_rows"),
        F.count(d).alias("with_discount"), F.count_if(d < 0).alias("negative_discount"),
        F.count_if(d == 0).alias("zero_discount"),
        F.max(depth).alias("depth_max"), F.lit(1).alias("all_rows"),
    ).join(depths, "all_rows", "left").select(
        "rows", "on_sale_rows",
        _count_pct(F.col("on_sale_rows"), F.col("rows")).alias("sale_rate_pct"),
        "with_discount", "negative_discount", "zero_discount",
        "depth_p25", "depth_median", "depth_p75", "depth_max")


def price_histogram(df: DataFrame, by: str = "category", bins: int = 30) -> DataFrame:
    """Equal-width bins between each group's least and greatest price; the greatest
    price lands in the last bin, and a constant group has one bin."""
    p = F.col("price").cast("double")
    ranges = df.groupBy(by).agg(F.min(p).alias("lo"), F.max(p).alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # One row per group value (category): bounded by the category set.
    joined = df.select(by, p.alias("p")).join(ranges, by)
    raw_bucket = F.floor(F.try_divide(F.col("p") - F.col("lo"), F.col("w"))) + 1
    bucket = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(raw_bucket, F.lit(bins))).cast("int")
    return (joined.withColumn("bucket", bucket)
            .groupBy(by, "bucket", "lo", "w").agg(F.count(F.lit(1)).alias("listings"))
            .select(by, "bucket",
                    (F.col("lo") + (F.col("bucket") - 1) * F.col("w")).alias("lower_edge"),
                    (F.col("lo") + F.col("bucket") * F.col("w")).alias("upper_edge"),
                    "listings"))


def grouped_price_stats(df: DataFrame, by: str = "product_name") -> DataFrame:
    """Listings and min, mean, median, max and sample deviation of price per value."""
    p = F.col("price")
    keyed = df.withColumn("group_value", F.col(by))
    stats = keyed.groupBy("group_value").agg(
        F.count(F.lit(1)).alias("listings"),
        money(F.min(p)).alias("min_price"),
        exact_mean(p).alias("mean_price"),
        money(F.max(p)).alias("max_price"),
        money_stddev(p).alias("std_price"))
    median = exact_percentiles(keyed, "group_value", "price", [0.5], ["_median"])
    return stats.join(median, "group_value", "left").select(
        "group_value", "listings", "min_price", "mean_price",
        money(F.col("_median").cast("decimal(18,6)")).alias("median_price"), "max_price", "std_price")


def highest_prices(df: DataFrame, k: int = 5) -> DataFrame:
    """The k dearest listings per product (ties: record_id). The rank filter lets Spark
    keep only k rows per product in each partition before the shuffle."""
    w = Window.partitionBy("product_name").orderBy(F.col("price").desc(),
                                                   F.col("record_id").asc())
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("product_name", "rank", "record_id", "seller", "price", "snapshot_date"))


def seller_exclusion_impact(features: DataFrame, pattern: str = "import") -> DataFrame:
    """Sellers matching a case-insensitive substring, with their rows, share of all rows
    and number of products."""
    total = features.select(F.count(F.lit(1))).scalar()
    hit = F.lower(F.col("seller")).contains(pattern.lower())
    return (features.where(hit).groupBy("seller")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("product_name").alias("series"))
            .select("seller", "rows", _count_pct(F.col("rows"), total).alias("share_pct"),
                    "series"))


HISTORY_BANDS = (("1", 1, 1), ("2-6", 2, 6), ("7-13", 7, 13), ("14-30", 14, 30),
                 ("31+", 31, None))


def _band(n: Column) -> Column:
    expr = None
    for label, lo, hi in HISTORY_BANDS:
        cond = (n >= lo) if hi is None else n.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def history_tiers(features: DataFrame) -> DataFrame:
    """Series per length band and product, and what can be modelled now or later."""
    per_series = features.groupBy("product_id", "store_id").agg(
        F.min("product_name").alias("product_name"), F.count(F.lit(1)).alias("n"))
    return (per_series.withColumn("band", _band(F.col("n")))
            .groupBy("product_name", "band")
            .agg(F.count(F.lit(1)).alias("series"), F.sum("n").cast("bigint").alias("rows"))
            .withColumn("plan", F.when(F.col("band") == "31+", "modelled")
                        .when(F.col("band") == "14-30", "later").otherwise("too_short")))


def blocked_sellers(series_rules: DataFrame) -> DataFrame:
    return (series_rules.where(F.col("action") == "block_seller")
            .select("seller").distinct())


def best_covered_seller(features: DataFrame, series_rules: DataFrame) -> DataFrame:
    """Per product, the non-blocked seller with the most rows (ties: smaller seller)."""
    kept = features.join(blocked_sellers(series_rules), "seller", "left_anti")
    counts = kept.groupBy("product_name", "seller").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.groupBy("product_name")
            .agg(F.min(F.struct((-F.col("rows")).alias("neg"), "seller")).alias("_b"))
            .select("product_name", F.col("_b")["seller"].alias("seller"),
                    (-F.col("_b")["neg"]).alias("rows")))


def cleaning_funnel(raw: DataFrame, stages: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows left after each cleaning stage and the cumulative loss against the raw
    distinct listings. `stages` is the classified complete listings, `daily` the
    one-listing-per-series-and-day table."""
    inside = ~F.col("is_price_too_high") & ~F.col("is_price_too_low")
    matched = inside & F.col("matched_product").isNotNull()
    new = matched & ~F.col("is_used_title")
    counts = stages.agg(F.count(F.lit(1)).alias("c2"), F.count_if(inside).alias("c3"),
                        F.count_if(matched).alias("c4"), F.count_if(new).alias("c5"))
    names = ["complete", "within_fences", "matched_title", "new_by_title"]
    mid = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 2).alias("stage_order"), F.lit(n).alias("stage"),
                 F.col(f"c{i + 2}").alias("rows_left")) for i, n in enumerate(names)])))
    first = raw.agg(F.count_distinct("record_id").alias("rows_left")).select(
        F.lit(1).alias("stage_order"), F.lit("raw").alias("stage"), "rows_left")
    last = daily.agg(F.count(F.lit(1)).alias("rows_left")).select(
        F.lit(6).alias("stage_order"), F.lit("one_per_day").alias("stage"), "rows_left")
    six = first.unionByName(mid).unionByName(last)
    w = Window.orderBy("stage_order")  # six rows
    raw_rows = F.first("rows_left").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return six.select(
        F.col("stage_order").cast("int"), "stage", "rows_left",
        F.coalesce(F.lag("rows_left").over(w) - F.col("rows_left"), F.lit(0))
        .cast("bigint").alias("rows_removed"),
        _count_pct(raw_rows - F.col("rows_left"), raw_rows).alias("cumulative_loss_pct"))


SERIES = ["product_id", "store_id"]


def feature_coverage(features: DataFrame) -> DataFrame:
    """Per series: rows and how many carry the lag-1, lag-7 and 14-row mean features."""
    return features.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"), F.count("price_lag_1d").alias("lag1_rows"),
        F.count("price_lag_7d").alias("lag7_rows"), F.count("price_ma_14d").alias("ma14_rows"),
    ).withColumn("lag7_pct", _count_pct(F.col("lag7_rows"), F.col("rows"), 1))


def series_summary(features: DataFrame) -> DataFrame:
    """Per series: length, first and last date, mean and deviation of the daily price."""
    return features.groupBy(*SERIES).agg(
        F.min("product_name").alias("product_name"), F.min("seller").alias("seller"),
        F.count(F.lit(1)).alias("rows"), F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"), exact_mean("y").alias("mean_y"),
        money_stddev("y").alias("std_y"))


def weekday_profile(features: DataFrame) -> DataFrame:
    """Mean daily price per product and weekday (0 = Sunday)."""
    return (features.where(F.col("ds").isNotNull())
            .groupBy("product_name", "day_of_week")
            .agg(F.count(F.lit(1)).alias("rows"), exact_mean("y").alias("mean_y")))


def _pearson(x: Column, y: Column) -> Column:
    # covar / (sd x sd) with NULL on zero variance (corr would raise under ANSI mode).
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def price_correlations(features: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per product over rated rows: Pearson correlation of price with rating and with
    reviews; products with fewer than `min_rows` rows are skipped."""
    y = F.col("y").cast("double")
    rated = features.where(F.col("rating").isNotNull())
    return (rated.groupBy("product_name").agg(
                F.count(F.lit(1)).alias("rows"),
                _pearson(y, F.col("rating").cast("double")).alias("corr_rating"),
                _pearson(y, F.col("reviews").cast("double")).alias("corr_reviews"))
            .where(F.col("rows") >= min_rows))


def sale_effect(features: DataFrame) -> DataFrame:
    """Per product with rows on and off sale: both means and the percent difference of
    the unrounded means, in exact decimals."""
    on = F.col("is_on_sale") == 1
    off = F.col("is_on_sale") == 0
    agg = features.groupBy("product_name").agg(
        F.count_if(on).alias("on_rows"), F.count_if(off).alias("off_rows"),
        F.sum(F.when(on, F.col("y"))).alias("_son"), F.sum(F.when(off, F.col("y"))).alias("_soff"))
    n_on, n_off = F.col("on_rows").cast(DEC), F.col("off_rows").cast(DEC)
    diff = F.try_divide((F.col("_son") * n_off - F.col("_soff") * n_on) * 100,
                        n_on * F.col("_soff"))
    return (agg.where((F.col("on_rows") > 0) & (F.col("off_rows") > 0)).select(
        "product_name", "on_rows", "off_rows",
        rounded(F.try_divide(F.col("_son"), n_on), 2).alias("on_sale_mean"),
        rounded(F.try_divide(F.col("_soff"), n_off), 2).alias("off_sale_mean"),
        rounded(diff, 2).alias("diff_pct")))
