"""Guesses which product a title means, from the titles that rules recognise.

A naive Bayes model over the words of a title. Besides the words a title has, it weighs those
that it lacks though most titles of a product have them; that tells a base model from its
longer-named siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import cleaning

# How much of a word's probability does not depend on the product, and that share's value.
SHARED, SHARED_VALUE = 0.05, 0.4


def title_words(title: Column) -> Column:
    """The distinct runs of letters and of digits, and each two neighbours written as one, so
    that 'tab s4', 'tabs4' and 'TAB-S4' have words in common."""
    runs = F.regexp_extract_all(title, F.lit(r"([\p{L}\p{M}]+|\p{N}+)"), F.lit(1))
    pairs = F.zip_with(runs, F.slice(runs, 2, F.size(runs)), lambda a, b: F.concat(a, b))
    return F.array_distinct(F.array_compact(F.concat(runs, pairs)))


def known_titles(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """(title, listings, rule_product) for every distinct lower-cased title."""
    classes = cleaning.title_classes(raw, rules)
    counts = (raw.select(F.lower("title").alias(cleaning.TITLE_KEY), "record_id")
              .dropna(subset=[cleaning.TITLE_KEY]).groupBy(cleaning.TITLE_KEY)
              .agg(F.count_distinct("record_id").alias("listings")))
    return counts.join(classes, cleaning.TITLE_KEY).select(
        F.col(cleaning.TITLE_KEY).alias("title"), "listings",
        F.col("matched_product").alias("rule_product"))


def _chance(having: Column, titles: Column) -> Column:
    """Probability of a word in a product's title, if `having` of its `titles` have it."""
    share = F.least(F.lit(1.0), F.coalesce(F.try_divide(having, titles), F.lit(0.0)))
    return (1 - SHARED) * share + SHARED * SHARED_VALUE


def suggest_products(titles: DataFrame) -> DataFrame:
    """Adds suggested_product and confidence (0 to 1) to (title, listings, rule_product).

    Titles are distinct, and are read several times. A title with a rule_product is left out
    of what its own suggestion is learnt from. Titles that share no word with any other get
    the product with the most titles; without any rule_product there is no suggestion.
    """
    words = titles.select("title", "rule_product", F.explode(title_words(F.col("title"))).alias("word"))
    products = (titles.where("rule_product is not null").groupBy(F.col("rule_product").alias("product"))
                .agg(F.count("*").alias("titles")))
    having = (words.where("rule_product is not null").groupBy("word", F.col("rule_product").alias("product"))
              .agg(F.count("*").alias("having")).join(products, "product"))

    def lacking(titles_left: Column) -> Column:
        return F.sum(F.log(1 - _chance(F.col("having"), titles_left)))

    # What a title without any word of the product would score, with all titles and with one less.
    empty = having.groupBy("product").agg(lacking(F.col("titles")).alias("empty"),
                                          lacking(F.col("titles") - 1).alias("empty_without_one"))
    own = F.coalesce(F.col("rule_product") == F.col("product"), F.lit(False))
    one = own.cast("int")
    left = F.col("titles") - one
    gain = (F.log(_chance(F.col("having") - one, left)) - F.log(F.lit(SHARED * SHARED_VALUE))
            - F.log(1 - _chance(F.col("having"), left)))
    scores = (words.join(having.join(empty, "product"), "word").where(left > 0)
              .groupBy("title", "product")
              .agg((F.sum(gain) + F.first(F.log(left) + F.when(own, F.col("empty_without_one"))
                                          .otherwise(F.col("empty")))).alias("score")))
    # At most one entry for each product.
    ranked = scores.groupBy("title").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("cost"), "product"))).alias("ranked"))
    best = F.col("ranked")[0]
    weights = F.aggregate("ranked", F.lit(0.0), lambda total, x: total + F.exp(best["cost"] - x["cost"]))

    sizes = products.agg(F.collect_list(F.struct("titles", "product"))).scalar()
    others = F.transform("sizes", lambda x: F.struct(
        (x["titles"] - F.coalesce(x["product"] == F.col("rule_product"), F.lit(False)).cast("int"))
        .alias("titles"), x["product"].alias("product")))
    usual = F.array_max(F.filter(others, lambda x: x["titles"] > 0))
    return (titles.join(ranked, "title", "left").withColumn("sizes", sizes)
            .select("title", "listings", "rule_product",
                    F.coalesce(best["product"], usual["product"]).alias("suggested_product"),
                    F.coalesce(1 / weights, F.lit(0.0)).alias("confidence")))
