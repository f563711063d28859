"""DuckDB statements for the market questions and the profiles of the price series."""

from __future__ import annotations

from shelfwise.plans.reference_sql import (
    CHANGE_VS_BASELINE,
    CHEAPEST_PER_CATEGORY_TODAY,
    CLEAN_CTES,
    FEATURE_CTES,
    PRODUCT_PRICE_STATS,
    RECENT_PRICE_STATS,
    _cents,
    _mean,
    _pct,
)

CHANGE_VS_PREVIOUS = CLEAN_CTES + f"""
, ordered AS (
  SELECT *, lag(avg_price) OVER w AS prev_price,
         lead(product_name) OVER w IS NULL AS is_last
  FROM changes
  WINDOW w AS (PARTITION BY product_name ORDER BY snapshot_date ASC NULLS LAST,
               category ASC NULLS FIRST))
SELECT product_name, category, avg_price, prev_price,
       {_pct(_cents("avg_price") + " - " + _cents("prev_price"), _cents("prev_price"))} AS pct_change,
       snapshot_date
FROM ordered WHERE is_last AND prev_price IS NOT NULL"""

BEST_DEALS = f"""
WITH stats AS ({PRODUCT_PRICE_STATS})
SELECT category, product_name, cheapest_seller, cheapest_price, avg_price, savings_pct,
       avg_price - cheapest_price AS saving_amount, 1 AS rank
FROM stats WHERE savings_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category ORDER BY savings_pct DESC, product_name) = 1"""

PERIOD_CHANGE = CLEAN_CTES + f"""
, dates AS (SELECT DISTINCT snapshot_date FROM changes WHERE snapshot_date IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 7),
  ends AS (
    SELECT product_name, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           arg_min(avg_price, (snapshot_date, category)) AS first_price,
           arg_max(avg_price, (snapshot_date, category)) AS last_price, count(*) AS points
    FROM changes JOIN dates USING (snapshot_date) GROUP BY product_name HAVING count(*) > 1),
  moves AS (
    SELECT *, {_pct(_cents("last_price") + " - " + _cents("first_price"), _cents("first_price"), 1)}
                AS pct_change FROM ends)
SELECT *, CASE WHEN pct_change > 0 THEN 'up' ELSE 'down' END AS direction FROM moves"""

CATEGORY_TREND = CLEAN_CTES + f"""
, grains AS (SELECT CASE WHEN count(DISTINCT snapshot_date) < 14 THEN 'day' ELSE 'week' END AS grain
             FROM changes),
  periods AS (
    SELECT category, grain, avg_price,
           CAST(CASE grain WHEN 'week' THEN date_trunc('week', snapshot_date) ELSE snapshot_date END
                AS DATE) AS period_start
    FROM changes, grains WHERE snapshot_date IS NOT NULL)
SELECT category, period_start, grain, {_mean("avg_price")} AS avg_price, count(*) AS rows
FROM periods GROUP BY category, period_start, grain"""

PRICE_BOX_STATS = CLEAN_CTES + """
, quartiles_of AS (
    SELECT product_name, count(*) AS listings, quantile_cont(price::DOUBLE, 0.25) AS q1,
           quantile_cont(price::DOUBLE, 0.5) AS median, quantile_cont(price::DOUBLE, 0.75) AS q3
    FROM fact GROUP BY product_name)
SELECT product_name, listings, q1, median, q3, q3 - q1 AS iqr,
       min(price::DOUBLE) FILTER (WHERE price::DOUBLE >= q1 - 1.5::DOUBLE * (q3 - q1)) AS lower_whisker,
       max(price::DOUBLE) FILTER (WHERE price::DOUBLE <= q3 + 1.5::DOUBLE * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE price::DOUBLE < q1 - 1.5::DOUBLE * (q3 - q1)
                           OR price::DOUBLE > q3 + 1.5::DOUBLE * (q3 - q1)) AS outliers
FROM fact JOIN quartiles_of USING (product_name)
GROUP BY product_name, listings, q1, median, q3"""

MARKET_HIGHLIGHTS = f"""
WITH recent AS ({RECENT_PRICE_STATS}), previous AS ({CHANGE_VS_PREVIOUS}),
  baseline AS ({CHANGE_VS_BASELINE}), stats AS ({PRODUCT_PRICE_STATS}),
  metrics AS (
    SELECT 'highest_7d_max' AS metric, product_name, max_price_7d::DOUBLE AS value, -1 AS sign FROM recent
    UNION ALL SELECT 'lowest_7d_mean', product_name, avg_price_7d::DOUBLE, 1 FROM recent
    UNION ALL SELECT 'most_sellers', product_name, seller_count, -1 FROM stats
    UNION ALL SELECT 'lowest_price', product_name, min_price::DOUBLE, 1 FROM stats
    UNION ALL SELECT 'widest_range', product_name, (max_price - min_price)::DOUBLE, -1 FROM stats
    UNION ALL SELECT 'top_rise_vs_previous', product_name, pct_change::DOUBLE, -1 FROM previous
    UNION ALL SELECT 'top_drop_vs_previous', product_name, pct_change::DOUBLE, 1 FROM previous
    UNION ALL SELECT 'top_rise_vs_baseline', product_name, pct_change_week::DOUBLE, -1 FROM baseline
    UNION ALL SELECT 'top_drop_vs_baseline', product_name, pct_change_week::DOUBLE, 1 FROM baseline
    UNION ALL SELECT 'best_rated', product_name, avg_rating::DOUBLE, -1 FROM stats
    UNION ALL SELECT 'most_reviewed', product_name, avg_reviews, -1 FROM stats)
SELECT metric, arg_min(product_name, (sign * value, product_name)) AS product_name,
       arg_min(value, (sign * value, product_name)) AS value
FROM metrics WHERE value IS NOT NULL GROUP BY metric"""

ENTRY_PRICE_INDEX = f"""
WITH today AS ({CHEAPEST_PER_CATEGORY_TODAY}), top AS (SELECT max(min_price) AS top_price FROM today)
SELECT category, min_price, {_pct(_cents("min_price"), _cents("top_price"), 1)} AS index_pct
FROM today, top"""

PRICE_HISTOGRAM = CLEAN_CTES + """
, ranges AS (SELECT category, min(price)::DOUBLE AS lo, max(price)::DOUBLE AS hi,
                    (max(price)::DOUBLE - min(price)::DOUBLE) / 30 AS w FROM fact GROUP BY category),
  placed AS (
    SELECT f.category, lo, w,
           CASE WHEN hi = lo THEN 1
                ELSE least(floor((price::DOUBLE - lo) / w) + 1, 30) END::INTEGER AS bucket
    FROM fact f JOIN ranges r ON f.category IS NOT DISTINCT FROM r.category)
SELECT category, bucket, lo + (bucket - 1) * w AS lower_edge, lo + bucket * w AS upper_edge,
       count(*) AS listings
FROM placed GROUP BY category, bucket, lo, w"""

SELLER_EXCLUSION_IMPACT = FEATURE_CTES + f"""
SELECT seller, count(*) AS rows, {_pct("count(*)", "(SELECT count(*) FROM features)")} AS share_pct,
       count(DISTINCT product_name) AS series
FROM features WHERE contains(lower(seller), 'import') GROUP BY seller"""

BEST_COVERED_SELLER = FEATURE_CTES + """
, counts AS (
    SELECT product_name, seller, count(*) AS rows FROM features
    WHERE seller NOT IN (SELECT seller FROM series_rules WHERE action = 'block_seller')
    GROUP BY product_name, seller)
SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY rows DESC, seller) = 1"""

SALE_EFFECT = FEATURE_CTES + f"""
, sides AS (
    SELECT product_name, count(*) FILTER (WHERE is_on_sale = 1) AS on_rows,
           count(*) FILTER (WHERE is_on_sale = 0) AS off_rows,
           {_mean("CASE WHEN is_on_sale = 1 THEN y END")} AS on_sale_mean,
           {_mean("CASE WHEN is_on_sale = 0 THEN y END")} AS off_sale_mean,
           sum({_cents("y")}) FILTER (WHERE is_on_sale = 1) AS on_sum,
           sum({_cents("y")}) FILTER (WHERE is_on_sale = 0) AS off_sum
    FROM features GROUP BY product_name)
SELECT product_name, on_rows, off_rows, on_sale_mean, off_sale_mean,
       {_pct("on_sum * off_rows - off_sum * on_rows", "off_sum * on_rows")} AS diff_pct
FROM sides WHERE on_rows > 0 AND off_rows > 0"""

PRICE_CORRELATIONS = FEATURE_CTES + """
SELECT product_name, count(*) AS rows,
       CASE WHEN min(y) < max(y) AND min(rating) < max(rating)
            THEN corr(y::DOUBLE, rating::DOUBLE) END AS corr_rating,
       CASE WHEN min(y) < max(y) AND min(reviews) < max(reviews)
            THEN corr(y::DOUBLE, reviews::DOUBLE) END AS corr_reviews
FROM features WHERE rating IS NOT NULL GROUP BY product_name HAVING count(*) >= 10"""

CLEANING_FUNNEL = CLEAN_CTES + f"""
, fenced AS (SELECT f.*, k.matched_product, k.is_used_title FROM flagged f
             LEFT JOIN title_class k ON lower(f.title) = k.t
             WHERE NOT is_price_too_high AND NOT is_price_too_low),
  stages AS (
    SELECT 1 AS stage_order, 'raw' AS stage, count(DISTINCT record_id) AS rows_left FROM raw_listings
    UNION ALL SELECT 2, 'complete', count(*) FROM complete
    UNION ALL SELECT 3, 'within_fences', count(*) FROM fenced
    UNION ALL SELECT 4, 'matched_title', count(matched_product) FROM fenced
    UNION ALL SELECT 5, 'new_by_title', count(*) FROM clean
    UNION ALL SELECT 6, 'one_per_day', count(*) FROM daily_rows),
  losses AS (
    SELECT *, first_value(rows_left) OVER (ORDER BY stage_order) AS raw_rows,
           lag(rows_left, 1, rows_left) OVER (ORDER BY stage_order) - rows_left AS rows_removed
    FROM stages)
SELECT stage_order, stage, rows_left, rows_removed, {_pct("raw_rows - rows_left", "raw_rows")}
FROM losses"""

VERIFY_CLAIMED_DISCOUNTS = CLEAN_CTES + f"""
, earlier AS (
  SELECT c.record_id, count(DISTINCT e.snapshot_date) AS earlier_days,
         min(e.price) AS earlier_low, max(e.price) AS earlier_high
  FROM clean c LEFT JOIN clean e
    ON c.product_name = e.product_name AND c.seller = e.seller AND c.product_id = e.product_id
   AND e.snapshot_date BETWEEN c.snapshot_date - 30 AND c.snapshot_date - 1
  GROUP BY c.record_id)
SELECT c.record_id, product_name, seller, snapshot_date, price, old_price, discount_pct,
       earlier_days, earlier_low, earlier_high,
       {_pct(_cents("earlier_low") + " - " + _cents("price"), _cents("earlier_low"))},
       CASE WHEN earlier_days = 0 THEN 'no_history' WHEN earlier_high < old_price THEN 'never_charged'
            WHEN price >= earlier_low THEN 'no_saving' ELSE 'real' END
FROM clean c JOIN earlier USING (record_id)
WHERE discount_pct > 0 AND snapshot_date IS NOT NULL"""

QUERIES = {
    "verify_claimed_discounts": VERIFY_CLAIMED_DISCOUNTS,
    "change_vs_previous": CHANGE_VS_PREVIOUS,
    "best_deals": BEST_DEALS,
    "period_change": PERIOD_CHANGE,
    "category_trend": CATEGORY_TREND,
    "price_box_stats": PRICE_BOX_STATS,
    "market_highlights": MARKET_HIGHLIGHTS,
    "entry_price_index": ENTRY_PRICE_INDEX,
    "price_histogram": PRICE_HISTOGRAM,
    "seller_exclusion_impact": SELLER_EXCLUSION_IMPACT,
    "best_covered_seller": BEST_COVERED_SELLER,
    "sale_effect": SALE_EFFECT,
    "price_correlations": PRICE_CORRELATIONS,
    "cleaning_funnel": CLEANING_FUNNEL,
}
