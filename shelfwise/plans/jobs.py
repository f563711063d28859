"""End-to-end jobs. Each takes a SparkSession and the folder holding the tables
(raw_listings, title_rules, series_rules, basket, load_log, search_responses,
legacy_listings, pages) and returns one result DataFrame.

Jobs that write (loads, retention, mart builds, forecast publication) write into a
fresh folder under the session's shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (analytics, arrivals, checks, cleaning, forecast, insights,
                                 marts, price_claims, profiling, rule_audit, tables,
                                 title_guesses)
from shelfwise.plans.inputs import MartInputs, write_once
from shelfwise.schemas import RAW_COLUMNS
from shelfwise.session import new_work_folder
from shelfwise.sources import lake, loads, search
from shelfwise.sources.tables import read_table

AS_OF_DATE = dt.date(2026, 6, 29)
AS_OF_INSTANT = dt.datetime(2026, 6, 29, tzinfo=dt.UTC)


def _m(spark: SparkSession, root: str) -> MartInputs:
    return MartInputs(spark, root)


# --- cleaning ------------------------------------------------------------------------------

def category_price_fences(spark, root):
    """Per-category exact interpolated quartiles and price fences."""
    return _m(spark, root).fences


def approx_price_fences(spark, root):
    """Per-category fences from approximate quartiles."""
    return cleaning.approx_price_fences(_m(spark, root).complete)


def flag_price_outliers(spark, root):
    """Every complete listing with its fence flags and rounded fences."""
    m = _m(spark, root)
    return cleaning.flag_outliers(m.complete, m.fences).select(
        "record_id", "category", "price", "price_lower_bound", "price_upper_bound",
        "is_price_too_high", "is_price_too_low")


def classify_titles(spark, root):
    """Canonical product and used-title flag of every distinct raw listing."""
    m = _m(spark, root)
    return cleaning.classify_titles(m.raw, m.rules)


def audit_title_rules(spark, root):
    """Which listings each title rule matches, wins and loses to other rules."""
    m = _m(spark, root)
    return rule_audit.audit_title_rules(m.raw, m.rules)


def suggest_products_for_titles(spark, root):
    """The product that each title most likely means, also where no title rule matches."""
    m = _m(spark, root)
    titles = write_once(title_guesses.known_titles(m.raw, m.rules), new_work_folder(spark, "titles"))
    return title_guesses.suggest_products(titles)


def clean_listings(spark, root):
    """The cleaned listings."""
    return _m(spark, root).clean


# --- marts ---------------------------------------------------------------------------------

def product_dimension(spark, root):
    return _m(spark, root).products


def store_dimension(spark, root):
    return _m(spark, root).stores


def price_fact(spark, root):
    return _m(spark, root).fact


def daily_price_changes(spark, root):
    return _m(spark, root).changes


def category_summary(spark, root):
    return _m(spark, root).category_summary


def product_summary(spark, root):
    return _m(spark, root).summary


def typical_series_price(spark, root):
    return _m(spark, root).share_clean().typical


def daily_series_price(spark, root):
    return _m(spark, root).share_clean().daily


def seller_price_periods(spark, root):
    """Periods of unchanged price per product and seller, to look up the price of any day."""
    return marts.series_price_periods(_m(spark, root).share_clean().daily)


def series_features(spark, root):
    return _m(spark, root).share_clean().features


# --- analytical queries --------------------------------------------------------------------

def overview_kpis(spark, root, scope: str = "latest"):
    return analytics.overview_kpis(_m(spark, root).fact, scope)


def top_sellers_by_listings(spark, root, k: int = 15):
    return analytics.top_sellers_by_listings(_m(spark, root).fact, k)


def listings_by_category(spark, root):
    return analytics.listings_by_category(_m(spark, root).fact)


def discounted_listings(spark, root, scope: str = "latest"):
    return analytics.discounted_listings(_m(spark, root).fact, scope)


def product_price_stats(spark, root):
    return _m(spark, root).share_clean().price_stats


def change_vs_previous(spark, root):
    return analytics.change_vs_previous(_m(spark, root).changes)


def change_vs_baseline(spark, root):
    return analytics.change_vs_baseline(_m(spark, root).changes)


def recent_price_stats(spark, root, days: int = 7):
    return analytics.recent_price_stats(_m(spark, root).changes, days)


def cheapest_per_product(spark, root):
    return analytics.cheapest_per_product(_m(spark, root).summary)


def cheapest_per_category_today(spark, root):
    """Who is cheapest in each category on the latest day, and by how much."""
    return _m(spark, root).cheapest_today


def top_rated_sellers(spark, root, min_listings: int = 2, k: int = 15):
    return analytics.top_rated_sellers(_m(spark, root).fact, min_listings, k)


def listing_share(spark, root, by: str = "rating_status"):
    return analytics.listing_share(_m(spark, root).fact, by)


def price_history(spark, root):
    return analytics.price_history(_m(spark, root).changes)


def sellers_per_product(spark, root):
    return analytics.sellers_per_product(_m(spark, root).summary)


def merge_seller_spellings(spark, root):
    """One shop name for all spellings of a seller."""
    return analytics.seller_spellings(_m(spark, root).clean)


def cheapest_seller_days(spark, root):
    """On how many days each seller was a product's cheapest, and for how long in a row."""
    return analytics.cheapest_seller_days(_m(spark, root).share_clean().daily)


def price_points(spark, root):
    return analytics.price_points(_m(spark, root).fact)


def rating_status_counts(spark, root):
    return analytics.rating_status_counts(_m(spark, root).fact)


# --- insights ------------------------------------------------------------------------------

def best_deals(spark, root, category: str | None = None):
    return insights.best_deals(_m(spark, root).share_clean().price_stats, category)


def period_change(spark, root, start=None, end=None, category: str | None = None):
    sliced = insights.slice_period(_m(spark, root).changes, start, end, category)
    return insights.period_change(sliced)


def category_trend(spark, root, grain: str = "auto"):
    return insights.category_trend(_m(spark, root).changes, grain)


def price_box_stats(spark, root):
    return insights.price_box_stats(_m(spark, root).share_clean().fact)


def market_highlights(spark, root, category: str | None = None):
    m = _m(spark, root).share_clean()
    return insights.market_highlights(
        analytics.recent_price_stats(m.changes), m.summary,
        analytics.change_vs_previous(m.changes), analytics.change_vs_baseline(m.changes),
        m.price_stats, category)


def price_spread(spark, root):
    return insights.price_spread(_m(spark, root).summary)


def competition_levels(spark, root):
    return insights.competition_levels(_m(spark, root).summary)


def seller_scorecard(spark, root):
    return insights.seller_scorecard(analytics.top_rated_sellers(_m(spark, root).fact))


def entry_price_index(spark, root):
    return insights.entry_price_index(_m(spark, root).cheapest_today)


def category_price_index(spark, root):
    """Daily price index per category that new and missing products do not move."""
    daily = write_once(_m(spark, root).changes, new_work_folder(spark, "daily-prices"))
    return insights.category_price_index(daily)


def data_freshness(spark, root, as_of=AS_OF_DATE):
    return insights.data_freshness(_m(spark, root).fact, as_of)


# --- profiling -----------------------------------------------------------------------------

def describe_columns(spark, root):
    return profiling.describe_columns(_m(spark, root).raw)


def missing_values(spark, root):
    return profiling.missing_values(_m(spark, root).raw)


def value_counts(spark, root, column: str = "seller", where=None, limit=None):
    return profiling.value_counts(_m(spark, root).raw, column, where, limit)


def verify_claimed_discounts(spark, root):
    """Advertised discounts against the offer's own prices of the 30 days before."""
    return price_claims.verify_discounts(_m(spark, root).clean)


def discount_audit(spark, root):
    return profiling.discount_audit(_m(spark, root).share_clean().features)


def price_histogram(spark, root, bins: int = 30):
    return profiling.price_histogram(_m(spark, root).fact, "category", bins)


def grouped_price_stats(spark, root, by: str = "product_name"):
    return profiling.grouped_price_stats(_m(spark, root).fact, by)


def highest_prices(spark, root, k: int = 5):
    return profiling.highest_prices(_m(spark, root).fact, k)


def seller_exclusion_impact(spark, root, pattern: str = "import"):
    return profiling.seller_exclusion_impact(_m(spark, root).share_clean().features, pattern)


def history_tiers(spark, root):
    return profiling.history_tiers(_m(spark, root).share_clean().features)


def best_covered_seller(spark, root):
    m = _m(spark, root).share_clean()
    return profiling.best_covered_seller(m.features, m.series_rules)


def cleaning_funnel(spark, root):
    m = _m(spark, root).share_clean()
    return profiling.cleaning_funnel(m.raw, cleaning.cleaning_stages(m.raw, m.rules), m.daily)


def feature_coverage(spark, root):
    return profiling.feature_coverage(_m(spark, root).share_clean().features)


def series_summary(spark, root):
    return profiling.series_summary(_m(spark, root).share_clean().features)


def weekday_profile(spark, root):
    return profiling.weekday_profile(_m(spark, root).share_clean().features)


def price_correlations(spark, root, min_rows: int = 10):
    return profiling.price_correlations(_m(spark, root).share_clean().features, min_rows)


def sale_effect(spark, root):
    return profiling.sale_effect(_m(spark, root).share_clean().features)


# --- checks --------------------------------------------------------------------------------

def check_value_ranges(spark, root):
    return checks.check_value_ranges(_m(spark, root).raw)


def check_rating_presence(spark, root):
    return checks.check_rating_presence(_m(spark, root).clean)


def check_same_frequencies(spark, root):
    m = _m(spark, root).share_clean()
    return checks.check_same_frequencies(m.clean, "seller", m.fact, "seller").select(
        "side", F.col("value").alias("seller"), "listings")


def check_equal_rowcount(spark, root):
    m = _m(spark, root).share_clean()
    return checks.check_equal_rowcount(m.clean, m.fact, ["snapshot_date"])


def check_fewer_rows(spark, root):
    m = _m(spark, root).share_clean()
    return checks.check_fewer_rows(m.daily, m.fact, ["product_id"])


def check_catalog_matches_basket(spark, root):
    m = _m(spark, root)
    a = m.products.select("product_name", "category")
    b = m.basket.select(F.col("name").alias("product_name"), "category")
    return checks.check_tables_equal(a, b)


def check_within_fences(spark, root):
    return checks.check_within_fences(_m(spark, root).clean)


def check_disjoint_ranges(spark, root, gaps: str = "allowed"):
    """Per searched product, each lake date's span of search runs must end before the
    next date's runs begin."""
    return checks.check_run_windows(_m(spark, root).raw, gaps)


def check_blocked_sellers(spark, root):
    m = _m(spark, root)
    return checks.check_blocked_sellers(m.clean, m.series_rules)


def check_used_conditions(spark, root):
    """Goods marked as used or refurbished that are still among the cleaned listings."""
    return checks.check_used_conditions(_m(spark, root).clean)


def check_flat_series(spark, root):
    return checks.check_flat_series(_m(spark, root).share_clean().features)


def check_sparse_ratings(spark, root, at_least: float = 0.5, at_most: float = 1.0):
    return checks.check_sparse_ratings(_m(spark, root).clean, at_least, at_most)


def check_recency(spark, root, as_of=AS_OF_DATE, days: int = 2):
    return checks.check_product_recency(_m(spark, root).fact, as_of, days)


def check_blank_text(spark, root):
    return checks.check_blank_text(_m(spark, root).raw)


def check_basket_references(spark, root):
    m = _m(spark, root)
    return checks.check_basket_references(m.tables.search_responses, m.basket)


def check_series_gaps(spark, root):
    return checks.check_series_gaps(_m(spark, root).share_clean().features)


def check_repeated_record_ids(spark, root):
    return checks.check_repeated_record_ids(_m(spark, root).raw)


def accepted_lists(m: MartInputs) -> dict:
    return {"products": m.rules.select("product_name"),
            "categories": m.basket.select("category")}


def run_quality_suite(spark, root):
    """The 32 checks over the built marts, one row per check, written as a report."""
    m = _m(spark, root).share_clean()
    built = {"clean_listings": m.clean, "product_dimension": m.products,
             "store_dimension": m.stores, "price_fact": m.fact,
             "daily_price_changes": m.changes, "series_features": m.features}
    return write_once(checks.quality_report(built, accepted_lists(m)),
                      new_work_folder(spark, "quality-report"))


# --- table operators -----------------------------------------------------------------------

def deduplicate_raw_listings(spark, root):
    """Latest observation of each provider listing per seller and lake date."""
    raw = _m(spark, root).raw
    order = [F.col("ingested_at").desc_nulls_last(), F.col("landed_at").desc_nulls_last(),
             F.col("record_id").asc_nulls_last()]
    return tables.deduplicate(raw, ["product_id", "seller", "ingest_date"], order).select(
        *RAW_COLUMNS)


def seller_category_pivot(spark, root):
    """Listings per seller with one count column per basket category."""
    m = _m(spark, root).share_clean()
    # The basket is a configuration table of tracked products; its categories name the
    # output columns, in the order of their first basket_id.
    cats = [r["category"] for r in (
        m.basket.groupBy("category").agg(F.min("basket_id").alias("_p")).orderBy("_p").collect())]
    pivot = tables.pivot_table(m.fact, ["seller"], "category", cats, agg="sum")
    total = m.fact.groupBy("seller").agg(F.count(F.lit(1)).alias("total"))
    return pivot.join(total, "seller").select(
        "seller", *[F.col(tables.slug(c)).cast("bigint").alias(tables.slug(c)) for c in cats],
        "total")


def approx_daily_sellers(spark, root):
    """Listings and about how many sellers offered them, per day and category. The sketch
    errs by about 1%, far less than the day-to-day changes it is watched for."""
    return (_m(spark, root).fact.where(F.col("snapshot_date").isNotNull())
            .groupBy("snapshot_date", "category")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.approx_count_distinct("seller", 0.01).alias("sellers_estimate")))


def unpivot_listing_metrics(spark, root):
    return tables.unpivot_table(
        _m(spark, root).fact, ["record_id"], cast_to="decimal(18,2)",
        columns=["price", "old_price", "discount_pct", "rating", "reviews"])


def union_listing_history(spark, root):
    m = _m(spark, root)
    return tables.union_tables({"raw_listings": m.raw,
                                "legacy_listings": m.tables.legacy_listings})


def blanks_to_null(spark, root):
    return tables.blanks_to_null(_m(spark, root).raw)


def url_breakdown(spark, root, param: str = "utm_source"):
    return tables.url_breakdown(read_table(spark, root, "pages"), "url", param)


def series_missing_days(spark, root):
    """Calendar days inside each series' span without a daily price."""
    daily = _m(spark, root).share_clean().daily.where(F.col("snapshot_date").isNotNull())
    spans = daily.groupBy("product_id", "store_id").agg(
        F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    # One row per calendar day of each series' own span: bounded by the span length.
    days = spans.select("product_id", "store_id",
                        F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    seen = daily.select("product_id", "store_id", F.col("snapshot_date").alias("missing_date"))
    return days.join(seen, ["product_id", "store_id", "missing_date"], "left_anti")


# --- forecasting ---------------------------------------------------------------------------

class ForecastInputs:
    """The forecasting chain of one folder, built lazily and at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.m = _m(spark, root).share_clean()
        self.spark = spark
        self._cache = {}

    @property
    def features(self):
        """The feature table, written once so the fits and their joins read it directly
        instead of re-running the cleaning for every branch of the plan."""
        return self._get("features", lambda: _materialize(
            self.m.features, new_work_folder(self.spark, "features")))

    def _get(self, name, fn):
        if name not in self._cache:
            self._cache[name] = fn()
        return self._cache[name]

    @property
    def eligible(self):
        return self._get("eligible", lambda: forecast.eligible_series(
            self.features, self.m.series_rules))

    @property
    def split(self):
        return self._get("split", lambda: forecast.holdout_split(self.features, self.eligible))

    @property
    def scores(self):
        return self._get("scores", lambda: forecast.backtest(
            self.split, self.eligible, self.m.series_rules))

    @property
    def models(self):
        return self._get("models", lambda: forecast.train_series_models(
            self.features, self.m.series_rules))

    @property
    def frame(self):
        return self._get("frame", lambda: forecast.future_frame(self.features, self.eligible))

    @property
    def run_date(self):
        return self._get("run_date", lambda: F.date_add(
            self.features.select(F.max("ds")).scalar(), 1))

    @property
    def fits(self):
        """Both models of each series, fitted once and stored."""
        return self._get("fits", lambda: _materialize(
            forecast.fit_with_holdout(self.features, self.eligible, self.m.series_rules),
            new_work_folder(self.spark, "models")))

    @property
    def forecasts(self):
        """(forecast rows, models) of this run, not yet published."""
        def build():
            models = self.fits.where("not holdout").drop("holdout")
            scores = forecast.holdout_scores(self.fits, self.split)
            return forecast.forecast_rows(models, self.frame, scores, self.run_date), models
        return self._get("forecasts", build)

    def published(self, table_path: str | None = None):
        """Forecast rows, published to `table_path` (default: a fresh table) and read back."""
        def build():
            rows, models = self.forecasts
            path, _ = replace_forecasts(rows, models,
                                        table_path or new_work_folder(self.spark, "forecasts"))
            if path is None:
                return self.spark.createDataFrame([], rows.schema)
            return self.spark.read.parquet(path)
        return self._get("published", build)


def replace_forecasts(rows: DataFrame, models: DataFrame, table_path: str) -> tuple[str | None, int]:
    """Publish forecast rows in place of the earlier ones; returns (path, row count).

    An empty run keeps the earlier forecasts, and so does one in which a fifth or more of
    the series failed: that one raises an error.
    """
    failed = models.agg(F.avg((F.col("status") != "ok").cast("int"))).first()[0] or 0.0
    if failed >= forecast.MAX_FAILED_SHARE:
        raise RuntimeError(f"forecasts not published: {failed:.0%} of the series failed")
    return lake.replace_table(rows, table_path, keep_previous_if_empty=True)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an expensive intermediate (fits, scores) once and read it back, cutting the
    lineage so later steps never refit."""
    return write_once(df, path)


def forecast_eligible_series(spark, root):
    return ForecastInputs(spark, root).eligible


def holdout_split(spark, root):
    return ForecastInputs(spark, root).split


def future_frame(spark, root):
    return ForecastInputs(spark, root).frame


def train_series_models(spark, root):
    """Fit and store one model per eligible series; returns the per-series status."""
    f = ForecastInputs(spark, root)
    stored = _materialize(f.models, new_work_folder(spark, "models"))
    return stored.select("product_id", "store_id", "product_name", "seller", "status",
                         "n_rows", "changepoint_scale", "error")


def backtest_series(spark, root):
    return ForecastInputs(spark, root).scores


def tune_changepoint_scale(spark, root):
    f = ForecastInputs(spark, root)
    scores = _materialize(f.scores, new_work_folder(spark, "scores"))
    return forecast.tune_changepoint_scale(f.split, scores)


def publish_forecasts(spark, root, table_path: str | None = None):
    """Forecast every eligible series and replace the published table. Give `table_path` to
    publish to a lasting table; without it each run has a fresh one."""
    return ForecastInputs(spark, root).published(table_path)


def forecast_summary(spark, root):
    return forecast.forecast_summary(ForecastInputs(spark, root).published())


def forecast_products_overview(spark, root):
    return forecast.forecast_overview(
        forecast.forecast_summary(ForecastInputs(spark, root).published()))


def most_reliable_forecast(spark, root, product: str | None = None):
    return forecast.most_reliable_forecast(ForecastInputs(spark, root).published(), product)


def product_forecast(spark, root, product: str | None = None):
    """Served forecast rows of one product (default: the first product, by name, that
    has a served forecast)."""
    pub = ForecastInputs(spark, root).published()
    if product is None:
        first = forecast.forecast_products(pub).agg(F.min("product_name")).scalar()
        rows = forecast.served(pub).where(F.col("product_name") == first)
        return (rows.select("seller", "forecast_date", F.col("yhat").alias("predicted_price"),
                            F.col("yhat_lower").alias("price_lower"),
                            F.col("yhat_upper").alias("price_upper"), "mape",
                            "confidence_tier").orderBy("seller", "forecast_date"))
    return forecast.product_forecast(pub, product)


def accuracy_report(spark, root, by: str = "all"):
    return forecast.accuracy_report(ForecastInputs(spark, root).scores, by)


def series_diagnostics(spark, root):
    f = ForecastInputs(spark, root)
    scores = _materialize(f.scores, new_work_folder(spark, "scores"))
    return forecast.series_diagnostics(f.split, scores)


def forecast_run_report(spark, root):
    """Which series failed in training and prediction, and whether each run passes. The report
    comes from the run itself, so it is there even if the run is not published."""
    f = ForecastInputs(spark, root)
    rows, models = f.forecasts
    train_status = models.select("product_name", "seller",
                                 (F.col("status") != "ok").alias("failed"))
    counts = rows.groupBy("product_name", "seller").agg(F.count(F.lit(1)).alias("n"))
    predict_status = (f.eligible.select("product_name", "seller")
                      .join(counts, ["product_name", "seller"], "left")
                      .select("product_name", "seller",
                              (F.coalesce(F.col("n"), F.lit(0)) == 0).alias("failed")))
    return forecast.run_report(train_status, predict_status)


# --- sources, loads and runs ---------------------------------------------------------------

def ingest_search_responses(spark, root):
    """Parse cached responses, land them by local date into a fresh lake folder, and
    return the parsed rows. A second landing of the same rows adds nothing."""
    t = _m(spark, root).tables
    rows = search.ingest_search_responses(t.search_responses, t.basket)
    lake_path = new_work_folder(spark, "search-lake")
    lake.land_partition(rows, lake_path)
    return rows


def search_result_quality(spark, root):
    """How many search results each basket product got per day, and how many are of no use."""
    m = _m(spark, root)
    return search.search_result_quality(m.tables.search_responses, m.basket, m.rules)


def lake_arrival_calendar(spark, root):
    """What landed for each day, how late it came, and which basket products are missing."""
    m = _m(spark, root)
    return arrivals.arrival_calendar(m.raw, m.basket)


def _work_log(spark, root) -> str:
    path = new_work_folder(spark, "load-log")
    read_table(spark, root, "load_log").write.parquet(path)
    return path


def load_lake_increment(spark, root, load_date=None):
    """Load one lake date (default: the latest) into a fresh warehouse raw table."""
    raw = read_table(spark, root, "raw_listings")
    date = load_date or raw.agg(F.max("ingest_date")).first()[0]
    loaded_at = raw.where(F.col("ingest_date") == F.lit(date)).agg(F.max("landed_at")).first()[0]
    warehouse = new_work_folder(spark, "warehouse-raw")
    return loads.load_increment(raw, warehouse, _work_log(spark, root), date,
                               loaded_at or AS_OF_INSTANT)


def backfill_missing_dates(spark, root):
    """Load every lake date the load log does not show as loaded."""
    raw = read_table(spark, root, "raw_listings")
    loaded_at = raw.agg(F.max("landed_at")).first()[0] or AS_OF_INSTANT
    warehouse = new_work_folder(spark, "warehouse-raw")
    return loads.backfill(raw, warehouse, _work_log(spark, root), loaded_at)


def expire_old_listings(spark, root, as_of=AS_OF_INSTANT, days: int = 90):
    """The raw listings in the warehouse after its retention: only old dates are touched."""
    table = loads.warehouse(spark, new_work_folder(spark, "warehouse-raw"))
    table.replace(read_table(spark, root, "raw_listings"))
    loads.expire_listings(table, as_of, days)
    return table.read()


MART_ORDER = ["clean_listings", "product_dimension", "store_dimension", "price_fact",
              "daily_price_changes", "category_summary", "product_summary", "series_features"]


def build_marts_from(raw: DataFrame, rules: DataFrame, root_out: str) -> DataFrame:
    """Write the cleaned listings once, derive the seven marts from the written copy,
    replace each table as a new committed version, and report row counts."""
    spark = raw.sparkSession
    clean_path, n_clean = lake.replace_table(cleaning.clean_listings(raw, rules),
                                             f"{root_out}/clean_listings")
    clean = spark.read.parquet(clean_path)
    fact_path, n_fact = lake.replace_table(marts.price_fact(clean), f"{root_out}/price_fact")
    fact = spark.read.parquet(fact_path)
    typical = marts.typical_series_price(fact)
    built = {
        "product_dimension": marts.product_dimension(clean),
        "store_dimension": marts.store_dimension(clean),
        "daily_price_changes": marts.daily_price_changes(fact),
        "category_summary": marts.category_summary(fact),
        "product_summary": marts.product_summary(fact),
        "series_features": marts.series_features(marts.daily_series_price(fact, typical)),
    }
    counts = {"clean_listings": n_clean, "price_fact": n_fact}
    for name, df in built.items():
        _, counts[name] = lake.replace_table(df, f"{root_out}/{name}")
    return spark.createDataFrame([(n, int(counts[n])) for n in MART_ORDER],
                                 "table_name string, row_count bigint")


def build_marts(spark, root, path: str | None = None):
    """Builds all marts and reports their rows. Give `path` to replace lasting tables."""
    m = _m(spark, root)
    return build_marts_from(m.raw, m.rules, path or new_work_folder(spark, "marts"))


def export_table(spark, root, fmt: str = "json"):
    """Write the category summary as JSON records (or CSV) and read the records back."""
    summary = _m(spark, root).category_summary
    path = lake.export_table(summary, new_work_folder(spark, "export"), fmt)
    if fmt == "json":
        return spark.read.schema(summary.schema).json(path)
    return spark.read.schema(summary.schema).option("header", "true").option(
        "nullValue", "null").csv(path)
