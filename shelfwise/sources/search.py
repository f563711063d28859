"""Parsing cached search responses into raw listing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import local_date
from shelfwise.operators.cleaning import classify
from shelfwise.schemas import SEARCH_RESULT

RESULTS_PER_SEARCH = 40
LOCAL_TZ = "Pacific/Auckland"
RESULT_TEXTS = "shopping_results array<string>"
NUMERIC_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _number(c: Column) -> Column:
    """A JSON number or quoted numeric text as a double; anything else is NULL."""
    return F.when(c.rlike(NUMERIC_TEXT), c.try_cast("double"))


def _positive_or_null(c: Column) -> Column:
    """Zero means absent in the provider's fields."""
    v = _number(c)
    return F.when(v != 0, v)


def read_search_results(responses: DataFrame, basket: DataFrame,
                        limit: int = RESULTS_PER_SEARCH) -> DataFrame:
    """One row per kept search result: the first `limit` array elements of each response
    whose payload parses with a shopping_results array, tagged with the basket product.

    Results are first read as texts and then parsed one by one, so that one that is no object
    gives a row without values and leaves the others alone. In the declared schema of a result
    every leaf is text, so a quoted number survives; numbers are converted with try_cast.
    """
    parsed = responses.select(
        "response_id", "basket_id", "fetched_at",
        F.from_json("payload", RESULT_TEXTS)["shopping_results"].alias("results"))
    kept = parsed.where(F.col("results").isNotNull()).select(
        "response_id", "basket_id", "fetched_at",
        F.posexplode(F.slice("results", 1, limit)).alias("result_index", "result")).select(
        "response_id", "basket_id", "fetched_at", "result_index",
        F.from_json("result", SEARCH_RESULT).alias("r"))
    names = basket.select("basket_id", F.col("name").alias("product_name"), "category")
    return kept.join(names, "basket_id", "left")


def parse_listings(results: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Map each search result to the raw listing fields. A zero price stays; zero or
    missing old price, rating, reviews and position become NULL."""
    r = F.col("r")
    multiple = r["multiple_sources"].try_cast("boolean")
    return results.select(
        "response_id", F.col("result_index").cast("int").alias("result_index"),
        "product_name", "category",
        r["title"].alias("title"),
        _number(r["extracted_price"]).alias("price"),
        _positive_or_null(r["extracted_old_price"]).alias("old_price"),
        r["source"].alias("seller"),
        _positive_or_null(r["rating"]).alias("rating"),
        _positive_or_null(r["reviews"]).try_cast("bigint").alias("reviews"),
        _positive_or_null(r["position"]).try_cast("bigint").alias("position"),
        F.col("fetched_at").alias("ingested_at"),
        r["product_id"].alias("product_id"),
        F.coalesce(multiple, F.lit(False)).alias("multiple_sources"),
        r["second_hand_condition"].alias("second_hand_condition"),
        local_date(F.col("fetched_at"), tz).alias("ingest_date"))


def ingest_search_responses(responses: DataFrame, basket: DataFrame,
                            limit: int = RESULTS_PER_SEARCH, tz: str = LOCAL_TZ) -> DataFrame:
    """Cached responses to raw listing rows (see read_search_results, parse_listings)."""
    return parse_listings(read_search_results(responses, basket, limit), tz)


def search_result_quality(responses: DataFrame, basket: DataFrame, rules: DataFrame,
                          limit: int = RESULTS_PER_SEARCH, tz: str = LOCAL_TZ) -> DataFrame:
    """Per basket product and local day: responses, those that failed or were empty, and
    the results kept of all others with how many no title rule matches.

    Results are read as text whatever they hold, so an odd one counts as kept.
    """
    results = F.from_json("payload", RESULT_TEXTS)["shopping_results"]
    titles = F.transform(F.slice("results", 1, limit), lambda r: F.get_json_object(r, "$.title"))
    # A response without results keeps one row, whose place is NULL.
    rows = (responses.select("basket_id", local_date(F.col("fetched_at"), tz).alias("fetch_date"),
                             results.alias("results"))
            .select("basket_id", "fetch_date", F.col("results").isNull().alias("failed"),
                    F.posexplode_outer(titles).alias("place", "title")))
    is_result = F.col("place").isNotNull()
    counts = classify(rows, rules).groupBy("basket_id", "fetch_date").agg(
        F.count_if(~is_result | (F.col("place") == 0)).alias("responses"),
        F.count_if("failed").alias("error_responses"),
        F.count_if(~is_result & ~F.col("failed")).alias("empty_responses"),
        F.count_if(is_result).alias("results_kept"),
        F.count_if(is_result & F.col("matched_rule_id").isNull()).alias("results_unmatched"))
    names = basket.groupBy("basket_id").agg(F.min("name").alias("product_name"))
    return counts.join(names, "basket_id", "left").select(
        "basket_id", "fetch_date", "product_name", "responses", "error_responses",
        "empty_responses", "results_kept", "results_unmatched")
