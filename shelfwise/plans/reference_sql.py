"""DuckDB statements that state what each query returns, over the same tables registered
as views under their names (raw_listings, title_rules, basket, search_responses, pages,
...). The tests run them next to the Spark jobs as an independent check.

Money is handled in integer cents so that every rounding is exact and half away from
zero, as in the Spark jobs.
"""

from __future__ import annotations


def _rdiv(n: str, d: str) -> str:
    """round(n / d) half away from zero, for integer expressions n and d > 0."""
    return (f"(CASE WHEN ({n}) >= 0 THEN (2 * ({n}) + ({d})) // (2 * ({d})) "
            f"ELSE -((2 * (-({n})) + ({d})) // (2 * ({d}))) END)")


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


def _dec(units: str, scale: int, precision: int = 18) -> str:
    """Integer count of 10^-scale units as decimal(precision, scale)."""
    return f"CAST(CAST({units} AS DECIMAL(38,0)) / {10 ** scale} AS DECIMAL({precision},{scale}))"


def _mean(x: str, scale: int = 2, precision: int = 18) -> str:
    """Aggregate: exact mean of a cents-valued column rounded to `scale` places."""
    unit = 10 ** (scale - 2) if scale >= 2 else 1
    num = f"sum({_cents(x)}) * {unit}" if scale >= 2 else f"sum({_cents(x)})"
    den = f"count({x})" if scale >= 2 else f"count({x}) * {10 ** (2 - scale)}"
    return f"CASE WHEN count({x}) > 0 THEN {_dec(_rdiv(num, den), scale, precision)} END"


def _pct(num_cents: str, den_cents: str, scale: int = 2) -> str:
    """round(num / den x 100, scale) from cent values; NULL when den is 0 or NULL."""
    n = f"({num_cents}) * {100 * 10 ** scale}"
    d = f"({den_cents})"
    return (f"CASE WHEN ({den_cents}) IS NULL OR ({den_cents}) = 0 THEN NULL "
            f"WHEN ({den_cents}) > 0 THEN {_dec(_rdiv(n, d), scale)} "
            f"ELSE {_dec('-' + _rdiv(n, '-' + d), scale)} END")


def _stddev(x: str) -> str:
    """Aggregate: sample deviation of a cents-valued column from exact integer sums,
    rounded to cents; NULL for fewer than two values."""
    c = _cents(x)
    n = f"count({x})"
    var = (f"CAST({n} * sum({c} * {c}) - sum({c}) * sum({c}) AS DOUBLE) / "
           f"CAST({n} * ({n} - 1) AS DOUBLE)")
    return f"CASE WHEN {n} >= 2 THEN {_round_double(f'sqrt({var}) / 100', 2)} END"


def _round_double(x: str, scale: int) -> str:
    """Round a double half away from zero to `scale` places as a decimal."""
    return f"CAST(round({x}, {scale}) AS DECIMAL(18,{scale}))"


USED_TITLE_SQL = " OR ".join(f"contains(t.t, '{k}')" for k in (
    "refurbished", "a grade", "b grade", "like new", "excellent grade",
    "good grade", "open box", "renewed", "pre-owned", "preowned", "used"))


def _quartile(p: float, name: str) -> str:
    pos = f"({p}::DOUBLE * (n - 1))"
    return f"""
  q_{name} AS (
    SELECT category, n, {pos} AS pos,
           max(price) FILTER (WHERE cum - c <= floor({pos}) AND floor({pos}) < cum) AS lo_v,
           max(price) FILTER (WHERE cum - c <= ceil({pos}) AND ceil({pos}) < cum) AS hi_v
    FROM cum GROUP BY category, n),"""


CLEAN_CTES = f"""
WITH
  complete AS (
    SELECT DISTINCT record_id, product_id, product_name, lower(trim(category)) AS category,
           title, price, old_price, seller, rating, reviews, position, ingested_at,
           multiple_sources, second_hand_condition
    FROM raw_listings
    WHERE price IS NOT NULL AND product_name IS NOT NULL AND seller IS NOT NULL),
  cnt AS (SELECT category, price, count(*) AS c FROM complete GROUP BY category, price),
  cum AS (
    SELECT category, price, c,
           sum(c) OVER (PARTITION BY category ORDER BY price
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(c) OVER (PARTITION BY category) AS n
    FROM cnt),{_quartile(0.25, "1")}{_quartile(0.75, "3")}
  quartiles AS (
    SELECT a.category, a.n AS listings,
           CASE WHEN ceil(a.pos) = floor(a.pos) OR a.lo_v = a.hi_v THEN a.lo_v
                ELSE (ceil(a.pos) - a.pos) * a.lo_v + (a.pos - floor(a.pos)) * a.hi_v END AS q1,
           CASE WHEN ceil(b.pos) = floor(b.pos) OR b.lo_v = b.hi_v THEN b.lo_v
                ELSE (ceil(b.pos) - b.pos) * b.lo_v + (b.pos - floor(b.pos)) * b.hi_v END AS q3
    FROM q_1 a JOIN q_3 b ON a.category IS NOT DISTINCT FROM b.category),
  fences AS (
    SELECT category, listings, q1, q3,
           greatest(q1 - 3.0::DOUBLE * (q3 - q1),
                    CASE category WHEN 'laptop' THEN 500.0 WHEN 'phone' THEN 200.0
                                  WHEN 'camera' THEN 300.0 ELSE 10.0 END::DOUBLE) AS lower_fence,
           q3 + 3.0::DOUBLE * (q3 - q1) AS upper_fence
    FROM quartiles),
  flagged AS (
    SELECT c.*, coalesce(c.price > f.upper_fence, false) AS is_price_too_high,
           coalesce(c.price < f.lower_fence, false) AS is_price_too_low,
           {_round_double("f.lower_fence", 2)} AS price_lower_bound,
           {_round_double("f.upper_fence", 2)} AS price_upper_bound
    FROM complete c LEFT JOIN fences f ON c.category = f.category),
  titles AS (SELECT DISTINCT lower(title) AS t FROM raw_listings WHERE title IS NOT NULL),
  title_match AS (
    SELECT t.t, arg_min(r.product_name, r.priority) AS matched_product,
           arg_min(r.rule_id, r.priority) AS matched_rule_id
    FROM titles t, title_rules r
    WHERE (len(r.any_of) = 0 OR list_bool_or(list_transform(r.any_of, lambda x: contains(t.t, x))))
      AND coalesce(list_bool_and(list_transform(r.all_of, lambda x: contains(t.t, x))), true)
      AND NOT coalesce(list_bool_or(list_transform(r.none_of, lambda x: contains(t.t, x))), false)
    GROUP BY t.t),
  title_class AS (
    SELECT t.t, m.matched_product, m.matched_rule_id, ({USED_TITLE_SQL}) AS is_used_title
    FROM titles t LEFT JOIN title_match m ON t.t = m.t),
  clean AS (
    SELECT f.record_id, f.product_id, k.matched_product AS product_name, f.category,
           trim(f.title) AS title, CAST(f.price AS DECIMAL(18,2)) AS price,
           CAST(f.old_price AS DECIMAL(18,2)) AS old_price,
           CASE WHEN f.old_price > 0 THEN
             {_pct(_cents("f.old_price") + " - " + _cents("f.price"), _cents("f.old_price"))} END
             AS discount_pct,
           trim(f.seller) AS seller, CAST(f.rating AS DECIMAL(3,1)) AS rating,
           CAST(coalesce(f.reviews, 0) AS INTEGER) AS reviews,
           CAST(f.position AS INTEGER) AS position, f.rating IS NOT NULL AS has_rating,
           coalesce(f.multiple_sources, false) AS multiple_sources,
           lower(trim(f.second_hand_condition)) AS condition,
           f.second_hand_condition IS NULL AS is_new_condition,
           false AS is_used_or_refurb_title, f.price_lower_bound, f.price_upper_bound,
           f.is_price_too_high, f.is_price_too_low,
           date_trunc('second', f.ingested_at) AS ingested_at,
           CAST(timezone('Pacific/Auckland', f.ingested_at) AS DATE) AS snapshot_date
    FROM flagged f JOIN title_class k ON lower(f.title) = k.t
    WHERE NOT f.is_price_too_high AND NOT f.is_price_too_low
      AND k.matched_product IS NOT NULL AND NOT k.is_used_title),
  fact AS (
    SELECT record_id, md5(product_name) AS product_id, md5(seller) AS store_id,
           snapshot_date, ingested_at, product_name, category, title, position, price,
           old_price, discount_pct, seller, rating, reviews, has_rating,
           CASE WHEN rating IS NOT NULL AND reviews >= 10 THEN 'verified'
                WHEN rating IS NOT NULL THEN 'limited' ELSE 'unrated' END AS rating_status
    FROM clean),
  daily AS (
    SELECT snapshot_date, product_name, category, {_mean("price")} AS avg_price
    FROM fact GROUP BY snapshot_date, product_name, category),
  changes AS (
    SELECT snapshot_date, product_name, category, avg_price,
           lag(avg_price) OVER w AS prev_day_price
    FROM daily
    WINDOW w AS (PARTITION BY product_name ORDER BY snapshot_date ASC NULLS LAST,
                 category ASC NULLS FIRST)),
  cheapest AS (
    SELECT product_name, arg_min(seller, (price, seller, record_id)) AS cheapest_seller,
           min(price) AS cheapest_price
    FROM fact GROUP BY product_name),
  summary AS (
    SELECT s.*, c.cheapest_seller, c.cheapest_price FROM (
      SELECT product_name, category, count(DISTINCT seller) AS seller_count,
             min(price) AS min_price, max(price) AS max_price, {_mean("price")} AS avg_price,
             {_stddev("price")} AS price_stddev
      FROM fact GROUP BY product_name, category) s
    LEFT JOIN cheapest c USING (product_name)),
  typical_counts AS (
    SELECT product_id, store_id,
           CAST({_rdiv(_cents("price"), "1000")} * 10 AS DECIMAL(18,2)) AS bucket,
           count(*) AS n, min(product_name) AS pn, min(seller) AS sl
    FROM fact GROUP BY ALL),
  typical AS (
    SELECT product_id, store_id, min(pn) AS product_name, min(sl) AS seller,
           arg_min(bucket, (-n, bucket)) AS typical_price_bucket, max(n) AS bucket_listings
    FROM typical_counts GROUP BY product_id, store_id),
  daily_series AS (
    SELECT f.product_id, f.store_id, f.snapshot_date,
           arg_min(f.record_id, (abs(f.price - t.typical_price_bucket), f.price, f.record_id))
             AS record_id,
           count(*) AS variant_count
    FROM fact f LEFT JOIN typical t USING (product_id, store_id)
    GROUP BY f.product_id, f.store_id, f.snapshot_date),
  daily_rows AS (
    SELECT d.product_id, d.store_id, d.snapshot_date, d.record_id, f.product_name,
           f.category, f.seller, f.price, f.old_price, f.discount_pct, f.rating, f.reviews,
           f.rating_status, d.variant_count
    FROM daily_series d JOIN fact f USING (record_id))
"""

CHANGES_SELECT = f"""
SELECT snapshot_date, product_name, category, avg_price, prev_day_price,
       CAST(avg_price - prev_day_price AS DECIMAL(18,2)) AS price_change,
       {_pct(_cents("avg_price") + " - " + _cents("prev_day_price"), _cents("prev_day_price"))}
         AS price_change_pct,
       CASE WHEN avg_price > prev_day_price THEN 'increased'
            WHEN avg_price < prev_day_price THEN 'decreased'
            WHEN avg_price = prev_day_price THEN 'stable' ELSE 'no_comparision' END AS price_trend
FROM changes"""

FEATURES_SELECT = f"""
SELECT product_id, store_id, product_name, category, seller, snapshot_date AS ds, price AS y,
       lag(price, 1) OVER w AS price_lag_1d, lag(price, 7) OVER w AS price_lag_7d,
       {_dec(_rdiv(f"sum({_cents('price')}) OVER w7 * 10000", "count(price) OVER w7"), 6, 22)}
         AS price_ma_7d,
       {_dec(_rdiv(f"sum({_cents('price')}) OVER w14 * 10000", "count(price) OVER w14"), 6, 22)}
         AS price_ma_14d,
       CAST(price - lag(price, 1) OVER w AS DECIMAL(18,2)) AS price_delta_1d,
       discount_pct, old_price,
       CAST(CASE WHEN discount_pct > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_on_sale,
       rating, reviews, rating_status, variant_count,
       CAST(dayofweek(snapshot_date) AS INTEGER) AS day_of_week,
       CAST(dayofmonth(snapshot_date) AS INTEGER) AS day_of_month,
       CAST(weekofyear(snapshot_date) AS INTEGER) AS week_of_year
FROM daily_rows
WINDOW w AS (PARTITION BY product_id, store_id ORDER BY snapshot_date ASC NULLS LAST),
       w7 AS (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

RAW_COLS = ("record_id, product_name, category, title, price, old_price, seller, rating, "
            "reviews, position, ingested_at, product_id, multiple_sources, "
            "second_hand_condition, ingest_date, landed_at")

CATEGORY_PRICE_FENCES = CLEAN_CTES + """
SELECT category, listings, q1, q3, lower_fence, upper_fence FROM fences"""

FLAG_PRICE_OUTLIERS = CLEAN_CTES + """
SELECT record_id, category, price, price_lower_bound, price_upper_bound,
       is_price_too_high, is_price_too_low FROM flagged"""

CLASSIFY_TITLES = CLEAN_CTES + """
SELECT r.record_id, k.matched_product, k.matched_rule_id,
       coalesce(k.is_used_title, false) AS is_used_title
FROM (SELECT DISTINCT record_id, title FROM raw_listings) r
LEFT JOIN title_class k ON lower(r.title) = k.t"""

CLEAN_LISTINGS = CLEAN_CTES + "SELECT * FROM clean"

PRODUCT_DIMENSION = CLEAN_CTES + """
SELECT DISTINCT md5(product_name) AS product_id, product_name, category FROM clean"""

STORE_DIMENSION = CLEAN_CTES + """
SELECT DISTINCT md5(seller) AS store_id, seller AS store_name FROM clean
WHERE seller IS NOT NULL"""

PRICE_FACT = CLEAN_CTES + "SELECT * FROM fact"

DAILY_PRICE_CHANGES = CLEAN_CTES + CHANGES_SELECT

CATEGORY_SUMMARY = CLEAN_CTES + f"""
SELECT category, count(DISTINCT product_name) AS product_count,
       count(DISTINCT seller) AS seller_count, count(*) AS total_listings,
       min(price) AS min_price, max(price) AS max_price, {_mean("price")} AS avg_price
FROM fact GROUP BY category"""

PRODUCT_SUMMARY = CLEAN_CTES + "SELECT * FROM summary"

TYPICAL_SERIES_PRICE = CLEAN_CTES + "SELECT * FROM typical"

DAILY_SERIES_PRICE = CLEAN_CTES + "SELECT * FROM daily_rows"

SERIES_FEATURES = CLEAN_CTES + FEATURES_SELECT

CHEAPEST_PER_CATEGORY_TODAY = CLEAN_CTES + f"""
, today AS (SELECT * FROM clean WHERE snapshot_date = (SELECT max(snapshot_date) FROM clean))
SELECT category,
       arg_min(product_name, (price, seller, product_name, record_id)) AS product_name,
       arg_min(seller, (price, seller, product_name, record_id)) AS seller,
       min(price) AS min_price, {_mean("price")} AS avg_price,
       {_pct(f"sum({_cents('price')}) - min({_cents('price')}) * count(price)",
             f"sum({_cents('price')})", 1)} AS savings_pct
FROM today GROUP BY category"""

OVERVIEW_KPIS = CLEAN_CTES + f"""
, latest AS (SELECT * FROM fact WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact))
SELECT (SELECT count(*) FROM latest) AS total_listings,
       (SELECT count(DISTINCT product_name) FROM fact) AS total_products,
       (SELECT count(DISTINCT seller) FROM latest) AS total_sellers,
       (SELECT max(snapshot_date) FROM fact) AS last_updated,
       (SELECT count(discount_pct) FROM latest) AS discounted_count,
       (SELECT {_mean("discount_pct", 1)} FROM latest) AS average_discount,
       (SELECT max(discount_pct) FROM latest) AS max_discount"""

TOP_SELLERS_BY_LISTINGS = CLEAN_CTES + """
SELECT seller, listings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT seller, count(*) AS listings,
         row_number() OVER (ORDER BY count(*) DESC, seller ASC) AS rank
  FROM fact GROUP BY seller) WHERE rank <= 15"""

LISTINGS_BY_CATEGORY = CLEAN_CTES + """
SELECT category, count(*) AS listings FROM fact GROUP BY category"""

CHECK_EQUAL_ROWCOUNT = CLEAN_CTES + """
SELECT a.snapshot_date, a.n AS count_a, b.n AS count_b, abs(a.n - b.n) AS difference
FROM (SELECT snapshot_date, count(*) AS n FROM clean GROUP BY 1) a
JOIN (SELECT snapshot_date, count(*) AS n FROM fact GROUP BY 1) b
  ON a.snapshot_date = b.snapshot_date
WHERE a.n <> b.n"""

CHECK_WITHIN_FENCES = CLEAN_CTES + """
SELECT record_id, price, price_lower_bound, price_upper_bound FROM clean
WHERE NOT coalesce(price_lower_bound <= price AND price <= price_upper_bound, true)"""

CHECK_VALUE_RANGES = """
SELECT record_id, 'rating' AS column_name, rating AS value FROM raw_listings
WHERE rating < 0 OR rating > 5
UNION ALL
SELECT record_id, 'price', price FROM raw_listings WHERE price < 0
UNION ALL
SELECT record_id, 'position', CAST(position AS DOUBLE) FROM raw_listings
WHERE position < 1 OR position > 40"""

CHECK_BLANK_TEXT = """
SELECT record_id, 'product_name' AS column_name FROM raw_listings
WHERE trim(product_name, ' ') = ''
UNION ALL SELECT record_id, 'title' FROM raw_listings WHERE trim(title, ' ') = ''
UNION ALL SELECT record_id, 'seller' FROM raw_listings WHERE trim(seller, ' ') = ''"""

CHECK_REPEATED_RECORD_IDS = """
SELECT record_id, count(*) AS occurrences FROM raw_listings GROUP BY record_id
HAVING count(*) > 1"""

CHECK_BASKET_REFERENCES = """
SELECT s.response_id, s.basket_id FROM search_responses s
WHERE s.basket_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM basket b WHERE b.basket_id = s.basket_id AND b.active)"""

MISSING_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"{_pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS null_pct "
    f"FROM raw_listings"
    for c in [x.strip() for x in RAW_COLS.split(",")])

VALUE_COUNTS = """
SELECT CAST(seller AS VARCHAR) AS value, count(*) AS rows FROM raw_listings
WHERE seller IS NOT NULL GROUP BY seller"""

BLANKS_TO_NULL = """
SELECT record_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category,
       nullif(title, '') AS title, price, old_price, nullif(seller, '') AS seller, rating,
       reviews, position, ingested_at, nullif(product_id, '') AS product_id,
       multiple_sources, nullif(second_hand_condition, '') AS second_hand_condition,
       ingest_date, landed_at
FROM raw_listings"""

UNION_LISTING_HISTORY = f"""
SELECT {RAW_COLS}, 'raw_listings' AS source_table FROM raw_listings
UNION ALL
SELECT record_id, product_name, category, title, price, old_price, seller, rating,
       CAST(reviews AS BIGINT), CAST(position AS BIGINT), ingested_at, NULL, NULL, NULL,
       NULL, NULL, 'legacy_listings' FROM legacy_listings"""

DEDUPLICATE_RAW_LISTINGS = f"""
SELECT {RAW_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id, seller, ingest_date
    ORDER BY ingested_at DESC NULLS LAST, landed_at DESC NULLS LAST, record_id ASC) AS rn
  FROM raw_listings) WHERE rn = 1"""

EXPIRE_OLD_LISTINGS = f"""
SELECT {RAW_COLS} FROM raw_listings
WHERE ingested_at IS NULL OR ingested_at >= TIMESTAMPTZ '2026-06-29 00:00:00+00' - INTERVAL 2160 HOUR"""

URL_BREAKDOWN = """
WITH parts AS (
  SELECT split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''),
                                       'https://', ''), '/', 1), '?', 1) AS host,
         CASE WHEN strpos(replace(replace(url, 'http://', ''), 'https://', ''), '/') > 0 THEN
           split_part(substr(replace(replace(url, 'http://', ''), 'https://', ''),
                             strpos(replace(replace(url, 'http://', ''), 'https://', ''), '/') + 1),
                      '?', 1) END AS path,
         nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS param_value
  FROM pages)
SELECT host, path, param_value, count(*) AS pages FROM parts GROUP BY ALL"""

QUERIES: dict[str, str] = {
    "category_price_fences": CATEGORY_PRICE_FENCES,
    "flag_price_outliers": FLAG_PRICE_OUTLIERS,
    "classify_titles": CLASSIFY_TITLES,
    "clean_listings": CLEAN_LISTINGS,
    "product_dimension": PRODUCT_DIMENSION,
    "store_dimension": STORE_DIMENSION,
    "price_fact": PRICE_FACT,
    "daily_price_changes": DAILY_PRICE_CHANGES,
    "category_summary": CATEGORY_SUMMARY,
    "product_summary": PRODUCT_SUMMARY,
    "typical_series_price": TYPICAL_SERIES_PRICE,
    "daily_series_price": DAILY_SERIES_PRICE,
    "series_features": SERIES_FEATURES,
    "cheapest_per_category_today": CHEAPEST_PER_CATEGORY_TODAY,
    "overview_kpis": OVERVIEW_KPIS,
    "top_sellers_by_listings": TOP_SELLERS_BY_LISTINGS,
    "listings_by_category": LISTINGS_BY_CATEGORY,
    "check_equal_rowcount": CHECK_EQUAL_ROWCOUNT,
    "check_within_fences": CHECK_WITHIN_FENCES,
    "check_value_ranges": CHECK_VALUE_RANGES,
    "check_blank_text": CHECK_BLANK_TEXT,
    "check_repeated_record_ids": CHECK_REPEATED_RECORD_IDS,
    "check_basket_references": CHECK_BASKET_REFERENCES,
    "missing_values": MISSING_VALUES,
    "value_counts": VALUE_COUNTS,
    "blanks_to_null": BLANKS_TO_NULL,
    "union_listing_history": UNION_LISTING_HISTORY,
    "deduplicate_raw_listings": DEDUPLICATE_RAW_LISTINGS,
    "expire_old_listings": EXPIRE_OLD_LISTINGS,
    "url_breakdown": URL_BREAKDOWN,
}

FEATURE_CTES = CLEAN_CTES + ", features AS (" + FEATURES_SELECT + ")\n"

CHEAPEST_PER_PRODUCT = CLEAN_CTES + f"""
SELECT product_name, category, seller_count, cheapest_seller, cheapest_price, avg_price,
       {_pct(_cents("avg_price") + " - " + _cents("cheapest_price"), _cents("avg_price"))}
         AS savings_pct
FROM summary"""

PRICE_SPREAD = CLEAN_CTES + """
SELECT product_name, category, min_price, max_price, avg_price,
       CAST(max_price - min_price AS DECIMAL(18,2)) AS spread FROM summary"""

COMPETITION_LEVELS = CLEAN_CTES + """
SELECT product_name, category, seller_count,
       seller_count::DOUBLE / (SELECT max(seller_count) FROM summary)::DOUBLE AS ratio,
       CASE WHEN seller_count::DOUBLE / (SELECT max(seller_count) FROM summary) >= 0.7 THEN 'HIGH'
            WHEN seller_count::DOUBLE / (SELECT max(seller_count) FROM summary) >= 0.4 THEN 'MED'
            ELSE 'LOW' END AS level,
       avg_price
FROM summary"""

PRODUCT_PRICE_STATS = CLEAN_CTES + f"""
, ratings AS (
  SELECT product_name, {_mean("rating")} AS avg_rating,
         CAST(sum(reviews) AS BIGINT) AS avg_reviews
  FROM fact GROUP BY product_name)
SELECT s.product_name, s.category, s.seller_count, s.min_price, s.max_price, s.avg_price,
       s.cheapest_seller, s.cheapest_price,
       {_pct(_cents("s.avg_price") + " - " + _cents("s.cheapest_price"), _cents("s.avg_price"))}
         AS savings_pct,
       r.avg_rating, r.avg_reviews
FROM summary s LEFT JOIN ratings r USING (product_name)"""

DISCOUNTED_LISTINGS = CLEAN_CTES + """
SELECT record_id, product_name, seller, price, old_price, discount_pct FROM fact
WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact) AND discount_pct IS NOT NULL"""

TOP_RATED_SELLERS = CLEAN_CTES + f"""
, rated AS (
  SELECT seller, {_mean("rating")} AS avg_rating, CAST(sum(reviews) AS BIGINT) AS total_reviews,
         count(*) AS total_listings
  FROM fact WHERE has_rating GROUP BY seller HAVING count(*) >= 2)
SELECT seller, avg_rating, total_reviews, total_listings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY avg_rating DESC, seller ASC) AS rank FROM rated)
WHERE rank <= 15"""

LISTING_SHARE = CLEAN_CTES + f"""
SELECT 'rating_status' AS dimension, rating_status AS value, count(*) AS listings,
       {_pct("count(*)", "(SELECT count(*) FROM fact)", 1)} AS share_pct
FROM fact GROUP BY rating_status"""

RECENT_PRICE_STATS = CLEAN_CTES + f"""
SELECT product_name, category, max(avg_price) AS max_price_7d, min(avg_price) AS min_price_7d,
       {_mean("avg_price", 6, 22)} AS avg_price_7d, max(snapshot_date) AS latest_date
FROM changes
WHERE snapshot_date >= (SELECT max(snapshot_date) FROM changes) - INTERVAL 6 DAY
GROUP BY product_name, category"""

CHANGE_VS_BASELINE = CLEAN_CTES + f"""
, dated AS (SELECT * FROM changes WHERE snapshot_date IS NOT NULL)
SELECT l.product_name, l.category, l.avg_price AS today_price, o.avg_price AS week_price,
       {_pct(_cents("l.avg_price") + " - " + _cents("o.avg_price"), _cents("o.avg_price"))}
         AS pct_change_week
FROM (SELECT * FROM dated WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated)) l
JOIN (SELECT * FROM dated WHERE snapshot_date = (SELECT min(snapshot_date) FROM dated)) o
  ON l.product_name = o.product_name"""

CHECK_RATING_PRESENCE = CLEAN_CTES + """
SELECT product_name, count(*) AS listings FROM clean GROUP BY product_name
HAVING count(rating) = 0"""

CHECK_BLOCKED_SELLERS = CLEAN_CTES + """
SELECT seller, count(*) AS listings FROM clean
WHERE seller IN (SELECT seller FROM series_rules WHERE action = 'block_seller')
GROUP BY seller"""

CHECK_SPARSE_RATINGS = CLEAN_CTES + """
SELECT category, count(rating)::DOUBLE / count(*)::DOUBLE AS fill_rate, count(*) AS rows
FROM clean GROUP BY category
HAVING count(rating)::DOUBLE / count(*)::DOUBLE < 0.5
    OR count(rating)::DOUBLE / count(*)::DOUBLE > 1"""

CHECK_RECENCY = CLEAN_CTES + """
SELECT product_name, max(snapshot_date) AS newest_date FROM fact GROUP BY product_name
HAVING max(snapshot_date) < DATE '2026-06-29' - INTERVAL 2 DAY"""

CHECK_FLAT_SERIES = FEATURE_CTES + """
SELECT product_id, store_id, min(y) AS y, count(*) AS rows FROM features
GROUP BY product_id, store_id HAVING count(DISTINCT y) = 1"""

CHECK_SERIES_GAPS = FEATURE_CTES + """
SELECT product_id, store_id, ds, prev_ds FROM (
  SELECT product_id, store_id, ds,
         lag(ds) OVER (PARTITION BY product_id, store_id ORDER BY ds) AS prev_ds
  FROM features WHERE ds IS NOT NULL)
WHERE prev_ds IS NOT NULL AND ds <> prev_ds + INTERVAL 1 DAY"""

SERIES_SUMMARY = FEATURE_CTES + f"""
SELECT product_id, store_id, min(product_name) AS product_name, min(seller) AS seller,
       count(*) AS rows, min(ds) AS first_ds, max(ds) AS last_ds, {_mean("y")} AS mean_y,
       {_stddev("y")} AS std_y
FROM features GROUP BY product_id, store_id"""

FEATURE_COVERAGE = FEATURE_CTES + f"""
SELECT product_id, store_id, count(*) AS rows, count(price_lag_1d) AS lag1_rows,
       count(price_lag_7d) AS lag7_rows, count(price_ma_14d) AS ma14_rows,
       CAST({_pct("count(price_lag_7d)", "count(*)", 1)} AS DECIMAL(18,1)) AS lag7_pct
FROM features GROUP BY product_id, store_id"""

WEEKDAY_PROFILE = FEATURE_CTES + f"""
SELECT product_name, day_of_week, count(*) AS rows, {_mean("y")} AS mean_y
FROM features WHERE ds IS NOT NULL GROUP BY product_name, day_of_week"""

HISTORY_TIERS = FEATURE_CTES + """
, per_series AS (SELECT product_id, store_id, min(product_name) AS product_name,
                        count(*) AS n FROM features GROUP BY product_id, store_id),
  banded AS (SELECT *, CASE WHEN n = 1 THEN '1' WHEN n <= 6 THEN '2-6'
                            WHEN n <= 13 THEN '7-13' WHEN n <= 30 THEN '14-30'
                            ELSE '31+' END AS band FROM per_series)
SELECT product_name, band, count(*) AS series, CAST(sum(n) AS BIGINT) AS rows,
       CASE band WHEN '31+' THEN 'modelled' WHEN '14-30' THEN 'later' ELSE 'too_short' END AS plan
FROM banded GROUP BY product_name, band"""

HIGHEST_PRICES = CLEAN_CTES + """
SELECT product_name, CAST(rank AS INTEGER) AS rank, record_id, seller, price, snapshot_date
FROM (SELECT *, row_number() OVER (PARTITION BY product_name
                                   ORDER BY price DESC, record_id ASC) AS rank FROM fact)
WHERE rank <= 5"""

DATA_FRESHNESS = CLEAN_CTES + """
SELECT max(snapshot_date) AS last_updated,
       CAST(DATE '2026-06-29' - max(snapshot_date) AS INTEGER) AS days_old,
       CASE WHEN DATE '2026-06-29' - max(snapshot_date) = 0 THEN 'Today'
            WHEN DATE '2026-06-29' - max(snapshot_date) = 1 THEN 'Yesterday'
            ELSE CAST(DATE '2026-06-29' - max(snapshot_date) AS VARCHAR) || 'd ago' END AS label
FROM fact"""

BACKFILL_MISSING_DATES = """
SELECT ingest_date, count(DISTINCT record_id) AS rows_loaded FROM raw_listings
WHERE ingest_date NOT IN (SELECT ingest_date FROM load_log WHERE status = 'ok')
GROUP BY ingest_date"""

QUERIES.update({
    "cheapest_per_product": CHEAPEST_PER_PRODUCT,
    "price_spread": PRICE_SPREAD,
    "competition_levels": COMPETITION_LEVELS,
    "product_price_stats": PRODUCT_PRICE_STATS,
    "discounted_listings": DISCOUNTED_LISTINGS,
    "top_rated_sellers": TOP_RATED_SELLERS,
    "listing_share": LISTING_SHARE,
    "recent_price_stats": RECENT_PRICE_STATS,
    "change_vs_baseline": CHANGE_VS_BASELINE,
    "check_rating_presence": CHECK_RATING_PRESENCE,
    "check_blocked_sellers": CHECK_BLOCKED_SELLERS,
    "check_sparse_ratings": CHECK_SPARSE_RATINGS,
    "check_recency": CHECK_RECENCY,
    "check_flat_series": CHECK_FLAT_SERIES,
    "check_series_gaps": CHECK_SERIES_GAPS,
    "series_summary": SERIES_SUMMARY,
    "feature_coverage": FEATURE_COVERAGE,
    "weekday_profile": WEEKDAY_PROFILE,
    "history_tiers": HISTORY_TIERS,
    "highest_prices": HIGHEST_PRICES,
    "data_freshness": DATA_FRESHNESS,
    "backfill_missing_dates": BACKFILL_MISSING_DATES,
})
