"""Compares what an offer says about its price with what it cost before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio_pct

OFFER = ["product_name", "seller", "product_id"]
HISTORY_DAYS = 30


def verify_discounts(clean: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Every discounted listing with the offer's own prices of the `days` days before, and a
    verdict: 'no_history', 'never_charged' (it never cost the struck-through price),
    'no_saving' (it was as cheap before) or 'real'.

    Listings are reduced to one row per offer and day before anything is compared, so the
    window of an offer holds as many rows as it has days. Listings without a product_id
    belong to no offer and have no history.
    """
    dated = clean.where(F.col("snapshot_date").isNotNull())
    before = (Window.partitionBy(*OFFER).orderBy(F.unix_date("snapshot_date"))
              .rangeBetween(-days, -1))
    history = (dated.dropna(subset=["product_id"]).groupBy(*OFFER, "snapshot_date")
               .agg(F.min("price").alias("low"), F.max("price").alias("high"))
               .select(*OFFER, "snapshot_date", F.count("low").over(before).alias("earlier_days"),
                       F.min("low").over(before).alias("earlier_low"),
                       F.max("high").over(before).alias("earlier_high")))
    verdict = (F.when(F.col("earlier_low").isNull(), "no_history")
               .when(F.col("earlier_high") < F.col("old_price"), "never_charged")
               .when(F.col("price") >= F.col("earlier_low"), "no_saving").otherwise("real"))
    return (dated.where(F.col("discount_pct") > 0).join(history, [*OFFER, "snapshot_date"], "left")
            .select("record_id", "product_name", "seller", "snapshot_date", "price", "old_price",
                    "discount_pct", F.coalesce("earlier_days", F.lit(0)).alias("earlier_days"),
                    "earlier_low", "earlier_high",
                    ratio_pct(F.col("earlier_low") - F.col("price"), "earlier_low")
                    .alias("real_discount_pct"), verdict.alias("verdict")))
