"""Which listings each title rule matches, wins and loses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import TITLE_KEY, distinct_records, matched_rules


def audit_title_rules(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per rule: the listings it matches, and how many of them it wins or loses.

    A listing goes to the first rule that matches it. The rule that takes most of the lost ones
    is the main rival. Listings won that a search for another product found are counted apart:
    many of them point to a rule that is too wide.

    Listings are counted per title and searched product before any rule is tried, and a title is
    tried once however many listings carry it.
    """
    searched = F.lower(F.trim("product_name"))
    listings = (distinct_records(raw.select("record_id", "title", "product_name"))
                .groupBy(F.lower("title").alias(TITLE_KEY), searched.alias("searched"))
                .agg(F.count("*").alias("n")))
    matches = (listings.join(matched_rules(raw, rules), TITLE_KEY)
               .select("searched", "n", F.get("rule_ids", F.lit(0)).alias("winner"),
                       F.explode("rule_ids").alias("rule_id"))
               .join(rules.select("rule_id", searched.alias("own")), "rule_id"))
    wins = F.col("winner") == F.col("rule_id")
    pairs = matches.groupBy("rule_id", "winner").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("searched").eqNullSafe(F.col("own")), 0).otherwise(F.col("n")))
        .alias("other"))
    rival = F.max(F.when(~wins, F.struct("n", (-F.col("winner")).alias("rule"))))
    counts = pairs.groupBy("rule_id").agg(
        F.sum("n").alias("listings_matched"),
        F.sum(F.when(wins, F.col("n"))).alias("listings_won"),
        F.sum(F.when(~wins, F.col("n"))).alias("listings_lost"),
        (-rival["rule"]).alias("main_rival"),
        F.sum(F.when(wins, F.col("other"))).alias("from_other_searches"))

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return rules.select("rule_id", "product_name", "priority").join(counts, "rule_id", "left").select(
        "rule_id", "product_name", "priority", count("listings_matched"), count("listings_won"),
        count("listings_lost"), "main_rival", count("from_other_searches"))
