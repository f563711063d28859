"""Cleaning raw listings: completeness, price fences, title rules and normalization.

Order matters: fences are computed on every complete listing *before* title rules run,
so used and unrelated listings shape the quartiles, exactly as the cleaned table is
defined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import local_date, money, ratio_pct, rounded
from shelfwise.functions.quantiles import exact_percentiles
from shelfwise.schemas import MONEY, RATING

# Snapshot dates are calendar dates in the shop's home time zone.
LOCAL_TZ = "Pacific/Auckland"

# Columns a listing must carry to be kept at all (empty strings pass).
REQUIRED_COLUMNS = ("price", "product_name", "seller")

# Fence width in interquartile ranges, and the lowest plausible price per category
# (any other category uses DEFAULT_FLOOR).
FENCE_MULTIPLIER = 3.0
CATEGORY_FLOORS = {"laptop": 500.0, "phone": 200.0, "camera": 300.0}
DEFAULT_FLOOR = 10.0

# Title substrings that mark a used or refurbished listing (plain substrings of the
# lower-cased title, so 'unused' counts as 'used').
USED_TITLE_KEYWORDS = (
    "refurbished", "a grade", "b grade", "like new", "excellent grade",
    "good grade", "open box", "renewed", "pre-owned", "preowned", "used",
)

TITLE_KEY = "_title_key"
ONE_TITLE = "_one_title"
RULES_COLUMN = "_title_rules"


def normalized_category(c: str | Column = "category") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record_id.

    Rows that share a record_id are identical copies (replays), so any of
    them will do. Only the columns that a job uses are read and shuffled."""
    return raw.dropDuplicates(["record_id"])


def complete_listings(raw: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Distinct listings that carry every required column, with the category normalized.

    The NULL filter runs before the de-duplication shuffle so dropped rows never move.
    """
    kept = raw.dropna(subset=list(required))
    return distinct_records(kept).withColumn("category", normalized_category("category"))


def fence_input(raw: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """(record_id, category, price) of the complete distinct listings: all the fences
    need, so their de-duplication shuffles three columns."""
    kept = raw.dropna(subset=list(required)).select("record_id", "category", "price")
    return distinct_records(kept).withColumn("category", normalized_category("category"))


def price_floor(category: Column, floors: dict | None = None,
                default_floor: float = DEFAULT_FLOOR) -> Column:
    """The lowest plausible price in a normalized category."""
    floors = CATEGORY_FLOORS if floors is None else floors
    expr = F.lit(float(default_floor))
    for name, value in sorted(floors.items(), reverse=True):
        expr = F.when(category == F.lit(name), F.lit(float(value))).otherwise(expr)
    return expr


def _fence_columns(df: DataFrame, k: float, floors: dict, default_floor: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return df.select(
        "category", "listings", "q1", "q3",
        F.greatest(F.col("q1") - F.lit(k) * iqr,
                   price_floor(F.col("category"), floors, default_floor)).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def price_fences(complete: DataFrame, k: float = FENCE_MULTIPLIER,
                 floors: dict | None = None, default_floor: float = DEFAULT_FLOOR,
                 weight: str | None = None) -> DataFrame:
    """Per normalized category: exact interpolated Q1 and Q3 of price and the fences. With
    `weight`, a row stands for as many listings as that column says.

    Quartiles come from (category, price) counts, so a category holding a third of all
    rows costs one row per distinct price after the map-side combine, not one per
    listing (see functions.quantiles).
    """
    floors = CATEGORY_FLOORS if floors is None else floors
    agg = exact_percentiles(complete, "category", "price", [0.25, 0.75], ["q1", "q3"],
                            count_name="listings", weight=weight)
    return _fence_columns(agg, k, floors, default_floor)


def approx_price_fences(complete: DataFrame, k: float = FENCE_MULTIPLIER,
                        floors: dict | None = None, default_floor: float = DEFAULT_FLOOR,
                        accuracy: int = 10_000) -> DataFrame:
    """Fences from approximate quartiles (Greenwald-Khanna sketches with fixed memory).

    With accuracy 10,000 the rank error is at most listings / 10,000, and each quartile
    is a price that occurs in the group.
    """
    floors = CATEGORY_FLOORS if floors is None else floors
    quartiles = F.percentile_approx(F.col("price"), [0.25, 0.75], accuracy)
    agg = (complete.groupBy("category")
           .agg(F.count(F.lit(1)).alias("listings"), quartiles.alias("_q"))
           .select("category", "listings",
                   F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    return _fence_columns(agg, k, floors, default_floor)


def flag_outliers(complete: DataFrame, fences: DataFrame) -> DataFrame:
    """Add strict too-high / too-low flags and the cent-rounded fences to each listing.

    The fence table has one row per category, so it is sent to the listings. They have few
    categories: dealt out by category, they would go to as few tasks, however many there are.
    """
    small = F.broadcast(fences.select("category", "lower_fence", "upper_fence"))
    joined = complete.join(small, on="category", how="left")
    return (joined
            .withColumn("is_price_too_high",
                        F.coalesce(F.col("price") > F.col("upper_fence"), F.lit(False)))
            .withColumn("is_price_too_low",
                        F.coalesce(F.col("price") < F.col("lower_fence"), F.lit(False)))
            .withColumn("price_lower_bound", money("lower_fence"))
            .withColumn("price_upper_bound", money("upper_fence"))
            .drop("lower_fence", "upper_fence"))


# --- title rules -------------------------------------------------------------------------

def _any_contains(t: Column, terms) -> Column:
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [t.contains(F.lit(x)) for x in terms])


def rule_array(rules: DataFrame) -> Column:
    """Scalar subquery: every rule as a struct, sorted by priority then rule_id."""
    cols = ["priority", "rule_id", "product_name", "any_of", "all_of", "none_of"]
    return rules.agg(F.sort_array(F.collect_list(F.struct(*cols))).alias("r")).scalar()


def matching_rules(t: Column, rules: Column) -> Column:
    """All rules that match the lower-cased title `t`, first the one that wins it.

    A rule matches when its any_of list is empty or one of its terms occurs, all of its
    all_of terms occur, and none of its none_of terms occurs."""
    def matches(r):
        has_any = (F.size(r["any_of"]) == 0) | F.exists(r["any_of"], lambda x: t.contains(x))
        has_all = F.forall(r["all_of"], lambda x: t.contains(x))
        has_none = ~F.exists(r["none_of"], lambda x: t.contains(x))
        return has_any & has_all & has_none
    return F.filter(rules, matches)


def used_title_flag(t: Column, keywords=USED_TITLE_KEYWORDS) -> Column:
    """True when the lower-cased title contains any keyword; false for a NULL title."""
    return F.coalesce(_any_contains(t, list(keywords)), F.lit(False))


def distinct_titles(titles: DataFrame, col: str = "title") -> DataFrame:
    """The distinct lower-cased titles, each also as an aggregated value, ONE_TITLE.

    Titles repeat day after day, so rules are tried on distinct titles. They must read
    ONE_TITLE: a filter on what they find would otherwise be moved below the grouping and
    into the listings that the titles are joined to, where it tries all rules on every row.
    """
    return (titles.select(F.lower(F.col(col)).alias(TITLE_KEY)).where(F.col(TITLE_KEY).isNotNull())
            .groupBy(TITLE_KEY).agg(F.first(TITLE_KEY).alias(ONE_TITLE)))


def _rules_of_titles(titles: DataFrame, rules: DataFrame, col: str = "title") -> DataFrame:
    # The rule array is a scalar subquery; it is projected into a column first because
    # subqueries cannot appear inside higher-order functions.
    return distinct_titles(titles, col).withColumn(RULES_COLUMN, rule_array(rules)).withColumn(
        RULES_COLUMN, matching_rules(F.col(ONE_TITLE), F.col(RULES_COLUMN)))


def matched_rules(titles: DataFrame, rules: DataFrame) -> DataFrame:
    """(TITLE_KEY, rule_ids): all rules that match each distinct title, the winner first."""
    return _rules_of_titles(titles, rules).select(
        TITLE_KEY, F.col(RULES_COLUMN)["rule_id"].alias("rule_ids"))


def title_classes(titles: DataFrame, rules: DataFrame, keywords=USED_TITLE_KEYWORDS,
                  col: str = "title") -> DataFrame:
    """One row per distinct lower-cased title: its rule match and used-title flag."""
    hit = F.get(RULES_COLUMN, F.lit(0))
    return _rules_of_titles(titles, rules, col).select(
        TITLE_KEY, hit["product_name"].alias("matched_product"),
        hit["rule_id"].alias("matched_rule_id"),
        used_title_flag(F.col(ONE_TITLE), keywords).alias("is_used_title"))


def classify(df: DataFrame, rules: DataFrame, keywords=USED_TITLE_KEYWORDS,
             titles: DataFrame | None = None) -> DataFrame:
    """Add matched_product, matched_rule_id and is_used_title from the listing title.

    The title classes are built from `titles` (default: `df` itself) and joined back on
    the lower-cased title.
    """
    classes = title_classes(df if titles is None else titles, rules, keywords)
    keyed = df.withColumn(TITLE_KEY, F.lower(F.col("title")))
    return (keyed.join(classes, TITLE_KEY, "left")
            .withColumn("is_used_title", F.coalesce(F.col("is_used_title"), F.lit(False)))
            .drop(TITLE_KEY))


def classify_titles(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct record_id: its canonical product, rule and used-title flag."""
    return (classify(distinct_records(raw).select("record_id", "title"), rules, titles=raw)
            .select("record_id", "matched_product", "matched_rule_id", "is_used_title"))


# --- the cleaned table -------------------------------------------------------------------

CLEAN_COLUMNS = [
    "record_id", "product_id", "product_name", "category", "title", "price", "old_price",
    "discount_pct", "seller", "rating", "reviews", "position", "has_rating",
    "multiple_sources", "condition", "is_new_condition", "is_used_or_refurb_title",
    "price_lower_bound", "price_upper_bound", "is_price_too_high", "is_price_too_low",
    "ingested_at", "snapshot_date",
]


def discount_pct(price: Column, old_price: Column) -> Column:
    """(old - price) / old x 100 in exact decimals, rounded to 2; NULL unless old > 0."""
    p, o = price.cast(MONEY), old_price.cast(MONEY)
    return F.when(old_price > 0, ratio_pct(o - p, o))


def normalize_fields(df: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Trim, lower-case, round and default the listing fields; derive snapshot_date."""
    return df.select(
        "record_id",
        "product_id",
        F.col("matched_product").alias("product_name"),
        "category",
        F.trim("title").alias("title"),
        money("price").alias("price"),
        money("old_price").alias("old_price"),
        discount_pct(F.col("price"), F.col("old_price")).alias("discount_pct"),
        F.trim("seller").alias("seller"),
        F.round("rating", 1).cast(RATING).alias("rating"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("int").alias("reviews"),
        F.col("position").cast("int").alias("position"),
        F.col("rating").isNotNull().alias("has_rating"),
        F.coalesce(F.col("multiple_sources"), F.lit(False)).alias("multiple_sources"),
        F.lower(F.trim("second_hand_condition")).alias("condition"),
        F.col("second_hand_condition").isNull().alias("is_new_condition"),
        F.col("is_used_title").alias("is_used_or_refurb_title"),
        "price_lower_bound", "price_upper_bound", "is_price_too_high", "is_price_too_low",
        F.date_trunc("second", F.col("ingested_at")).alias("ingested_at"),
        local_date(F.col("ingested_at"), tz).alias("snapshot_date"),
    )


def clean_listings(raw: DataFrame, rules: DataFrame, k: float = FENCE_MULTIPLIER,
                   floors: dict | None = None, default_floor: float = DEFAULT_FLOOR,
                   keywords=USED_TITLE_KEYWORDS, tz: str = LOCAL_TZ) -> DataFrame:
    """Complete listings inside their category fences whose title matches a tracked
    product and is not a used title, with normalized fields (23 columns)."""
    complete = complete_listings(raw)
    fences = price_fences(fence_input(raw), k, floors, default_floor)
    flagged = flag_outliers(complete, fences)
    kept = flagged.where(~F.col("is_price_too_high") & ~F.col("is_price_too_low"))
    classified = classify(kept, rules, keywords, titles=raw)
    accepted = classified.where(F.col("matched_product").isNotNull() & ~F.col("is_used_title"))
    return normalize_fields(accepted, tz)


def cleaning_stages(raw: DataFrame, rules: DataFrame, k: float = FENCE_MULTIPLIER,
                    floors: dict | None = None, default_floor: float = DEFAULT_FLOOR,
                    keywords=USED_TITLE_KEYWORDS) -> DataFrame:
    """Complete listings with their fence flags and title classification, unfiltered, for
    funnels and audits that count what each cleaning rule removes."""
    complete = complete_listings(raw)
    fences = price_fences(fence_input(raw), k, floors, default_floor)
    return classify(flag_outliers(complete, fences), rules, keywords, titles=raw)
