"""Publishes the listings that pass, and sets all others aside with the reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.plans.inputs import MartInputs, write_once
from shelfwise.session import new_work_folder
from shelfwise.sources.lake import commit_version, write_version

# What a published listing must have, as the data checks demand it.
NEVER_NULL = ["record_id", "product_name", "title", "category", "price", "seller", "snapshot_date"]


def listing_reasons(raw: DataFrame, rules: DataFrame, basket: DataFrame) -> DataFrame:
    """Every distinct listing as it landed, with `reasons` (empty if it passes) and the columns
    that normalized listings are made of."""
    complete = F.lit(True)
    for column in cleaning.REQUIRED_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    listings = cleaning.distinct_records(raw).withColumns({
        "landed_category": F.col("category"), "category": cleaning.normalized_category("category")})
    fences = cleaning.price_fences(cleaning.fence_input(raw))
    flagged = cleaning.classify(cleaning.flag_outliers(listings, fences), rules, titles=raw)
    known = basket.select(F.col("category"), F.lit(True).alias("known_category")).distinct()
    flagged = flagged.join(known, "category", "left")

    def reason(name: str, applies: Column) -> Column:
        return F.when(applies, F.lit(name))

    return flagged.withColumn("reasons", F.array_compact(F.array(
        reason("no_price", F.col("price").isNull()),
        reason("no_product_name", F.col("product_name").isNull()),
        reason("no_seller", F.col("seller").isNull()),
        reason("price_too_high", complete & F.col("is_price_too_high")),
        reason("price_too_low", complete & F.col("is_price_too_low")),
        reason("unmatched_title", F.col("matched_product").isNull()),
        reason("used_title", F.col("is_used_title")),
        reason("no_date", F.col("ingested_at").isNull()),
        reason("unknown_category", F.col("known_category").isNull()))))


def publish(judged: DataFrame, rules: DataFrame, basket: DataFrame, table_path: str) -> DataFrame:
    """Publishes the passing listings of `judged` under `<table_path>/listings` and returns the
    others, which are written to `<table_path>/quarantine`.

    The new rows are checked before readers see them: NULLs and values outside the accepted lists
    are counted while the rows are written, repeated records afterwards. If any check fails, the
    published table stays as it was and an error names the check.
    """
    spark = judged.sparkSession
    passing = cleaning.normalize_fields(judged.where(F.size("reasons") == 0))
    lists = {"product_name": rules.select("product_name"), "category": basket.select("category")}
    for column, accepted in lists.items():
        accepted = accepted.distinct().withColumn(f"{column}_accepted", F.lit(True))
        passing = passing.join(accepted, column, "left")
    checks = Observation("published listings")
    observed = passing.observe(
        checks, *[F.count_if(F.col(c).isNull()).alias(f"{c} is missing") for c in NEVER_NULL],
        *[F.count_if(F.col(f"{c}_accepted").isNull()).alias(f"{c} is not accepted") for c in lists])
    version = write_version(observed.select(*cleaning.CLEAN_COLUMNS), f"{table_path}/listings")
    repeated = (spark.read.parquet(version).groupBy("record_id").count().where("count > 1").count())
    failed = [name for name, n in {**checks.get, "record_id is repeated": repeated}.items() if n]
    aside = write_once(judged.where(F.size("reasons") > 0).select(
        "record_id", "ingest_date", "product_name", F.col("landed_category").alias("category"),
        "title", "price", "seller", "reasons"), f"{table_path}/quarantine/{version.rsplit('/', 1)[1]}")
    if failed:
        raise RuntimeError(f"listings not published: {', '.join(failed)}")
    commit_version(spark, version)
    return aside


def publish_checked_listings(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """The listings that were not published, with the reasons. Give `table_path` to publish to a
    lasting table."""
    m = MartInputs(spark, root)
    folder = table_path or new_work_folder(spark, "publication")
    judged = write_once(listing_reasons(m.raw, m.rules, m.basket), new_work_folder(spark, "judged"))
    return publish(judged, m.rules, m.basket, folder)
