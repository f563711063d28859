"""Market figures over any period, from one small summary per day and category.

A summary holds a count and two mergeable sketches: HyperLogLog for the sellers, so that one seen
on several days counts once, and KLL for the prices. Their sizes do not depend on the number of
listings. With the settings below the number of sellers is off by about 0.8% and the rank of a
quartile by about 0.15% of the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import money

SELLER_SKETCH_BITS = 14
PRICE_SKETCH_SIZE = 2000
QUARTILES = {"price_p25": 0.25, "price_median": 0.5, "price_p75": 0.75}

DAY_SUMMARY = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("listings", T.LongType()),
    T.StructField("sellers", T.BinaryType()),
    T.StructField("prices", T.BinaryType()),
])


def summarize_days(fact: DataFrame) -> DataFrame:
    """One summary per day and category of the price fact."""
    return fact.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date", "category").agg(
        F.count("*").alias("listings"),
        F.hll_sketch_agg("seller", SELLER_SKETCH_BITS).alias("sellers"),
        F.kll_sketch_agg_double(F.col("price").cast("double"), PRICE_SKETCH_SIZE).alias("prices"))


def period_stats(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per category and period of `days` calendar days: listings, about how many sellers, and
    price quartiles, which are prices that occur. A period is named by its last day; periods end
    on every day between the first and the last summary."""
    last = summaries.select(F.max("snapshot_date")).scalar()
    ends = F.sequence("snapshot_date", F.least(F.date_add("snapshot_date", days - 1), last))
    merged = (summaries.withColumn("period_end", F.explode(ends)).groupBy("category", "period_end")
              .agg(F.sum("listings").alias("listings"), F.hll_union_agg("sellers").alias("sellers"),
                   F.kll_merge_agg_double("prices").alias("prices")))
    return merged.select(
        "category", "period_end", "listings",
        F.hll_sketch_estimate("sellers").alias("sellers_estimate"),
        *[money(F.kll_sketch_get_quantile_double("prices", F.lit(p))).alias(name)
          for name, p in QUARTILES.items()])
