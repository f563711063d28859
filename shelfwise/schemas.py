"""Declared schemas at every storage boundary.

Reading with a declared schema keeps older files readable (missing columns read as
NULL) and stops type drift between lake partitions.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATING = T.DecimalType(3, 1)
MEAN6 = T.DecimalType(22, 6)

RAW_LISTINGS = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("old_price", T.DoubleType()),
    T.StructField("seller", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("multiple_sources", T.BooleanType()),
    T.StructField("second_hand_condition", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
])

RAW_COLUMNS = [f.name for f in RAW_LISTINGS.fields]

LEGACY_LISTINGS = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("old_price", T.DoubleType()),
    T.StructField("seller", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("reviews", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BASKET = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_on", T.DateType()),
])

TITLE_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("any_of", T.ArrayType(T.StringType())),
    T.StructField("all_of", T.ArrayType(T.StringType())),
    T.StructField("none_of", T.ArrayType(T.StringType())),
])

SERIES_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("changepoint_scale", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

LOAD_LOG = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("trigger", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("basket_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

# One search result as it appears in a cached response. Numbers are read as text so
# that quoted numbers survive; they are converted with try_cast afterwards.
SEARCH_RESULT = T.StructType([
    T.StructField("position", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("extracted_price", T.StringType()),
    T.StructField("extracted_old_price", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("reviews", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("multiple_sources", T.StringType()),
    T.StructField("second_hand_condition", T.StringType()),
    T.StructField("delivery", T.StringType()),
])

TABLE_SCHEMAS = {
    "raw_listings": RAW_LISTINGS,
    "legacy_listings": LEGACY_LISTINGS,
    "basket": BASKET,
    "title_rules": TITLE_RULES,
    "series_rules": SERIES_RULES,
    "load_log": LOAD_LOG,
    "search_responses": SEARCH_RESPONSES,
    "pages": PAGES,
}
