"""Product and category figures that grow by a day without reading earlier listings again.

The listings of a lake date are reduced to counts per category, product, seller and price. These
totals are small, and they hold what the figures need: price fences follow from all prices of a
category, so a new day may shut out older listings or bring them back, and both show without
their listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import money, rounded
from shelfwise.operators.cleaning import classify, complete_listings, flag_outliers, price_fences

DAY_TOTALS = T.StructType([
    T.StructField("ingest_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("listings", T.LongType()),
])

FIGURES = ["listings", "sellers", "avg_price", "cheapest_seller", "cheapest_price"]


def day_totals(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Listings per lake date, category, product, seller and price.

    Complete listings of no tracked product, and used goods, count towards the price fences only:
    they have neither product nor seller here.
    """
    classified = classify(complete_listings(raw), rules)
    tracked = F.col("matched_product").isNotNull() & ~F.col("is_used_title")
    return (classified.groupBy(
                "ingest_date", "category", F.when(tracked, F.col("matched_product")).alias("product_name"),
                F.when(tracked, F.trim("seller")).alias("seller"), "price")
            .agg(F.count("*").alias("listings")))


def product_figures(totals: DataFrame) -> DataFrame:
    """Per product and category: listings, sellers, mean price and the product's cheapest offer,
    from the totals of all dates that count."""
    prices = totals.groupBy("category", "price").agg(F.sum("listings").alias("listings"))
    fences = price_fences(prices, weight="listings")
    kept = (flag_outliers(totals.where(F.col("product_name").isNotNull()), fences)
            .where(~F.col("is_price_too_high") & ~F.col("is_price_too_low"))
            .withColumn("price", money("price")))
    spent = F.sum(F.col("price") * F.col("listings"))
    figures = kept.groupBy("product_name", "category").agg(
        F.sum("listings").alias("listings"), F.count_distinct("seller").alias("sellers"),
        rounded(spent / F.sum("listings"), 2).alias("avg_price"))
    cheapest = kept.groupBy("product_name").agg(F.min(F.struct("price", "seller")).alias("offer"))
    return figures.join(cheapest, "product_name").select(
        "product_name", "category", "listings", "sellers", "avg_price",
        F.col("offer")["seller"].alias("cheapest_seller"),
        F.col("offer")["price"].alias("cheapest_price"))


def figure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The figures of every product and category found before or after, side by side."""
    def named(df: DataFrame, ending: str) -> DataFrame:
        return df.withColumnsRenamed({name: f"{name}_{ending}" for name in FIGURES})

    joined = named(before, "before").join(named(after, "after"), ["product_name", "category"], "full")
    counts = {f"{name}_{ending}": F.coalesce(f"{name}_{ending}", F.lit(0)).cast("bigint")
              for name in FIGURES[:2] for ending in ("before", "after")}
    return joined.withColumns(counts).select(
        "product_name", "category", *[f"{name}_{ending}" for name in FIGURES
                                      for ending in ("before", "after")])
