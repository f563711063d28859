"""DuckDB statements for the questions about rules, loads, arrivals and sellers."""

from __future__ import annotations

from shelfwise.plans.reference_sql import CLEAN_CTES

AUDIT_TITLE_RULES = """
WITH listings AS (SELECT DISTINCT record_id, lower(title) AS t, product_name FROM raw_listings),
  titles AS (SELECT DISTINCT t FROM listings WHERE t IS NOT NULL),
  matches AS (
    SELECT t.t, r.rule_id, r.product_name,
           first_value(r.rule_id) OVER (PARTITION BY t.t ORDER BY r.priority, r.rule_id) AS winner
    FROM titles t, title_rules r
    WHERE (len(r.any_of) = 0 OR list_bool_or(list_transform(r.any_of, lambda x: contains(t.t, x))))
      AND coalesce(list_bool_and(list_transform(r.all_of, lambda x: contains(t.t, x))), true)
      AND NOT coalesce(list_bool_or(list_transform(r.none_of, lambda x: contains(t.t, x))), false)),
  pairs AS (
    SELECT m.rule_id, m.winner, count(*) AS n,
           count(*) FILTER (WHERE lower(trim(l.product_name))
                            IS DISTINCT FROM lower(trim(m.product_name))) AS other
    FROM listings l JOIN matches m USING (t) GROUP BY m.rule_id, m.winner)
SELECT r.rule_id, r.product_name, r.priority, coalesce(sum(n), 0) AS listings_matched,
       coalesce(sum(n) FILTER (WHERE winner = p.rule_id), 0) AS listings_won,
       coalesce(sum(n) FILTER (WHERE winner <> p.rule_id), 0) AS listings_lost,
       arg_min(winner, (-n, winner)) FILTER (WHERE winner <> p.rule_id) AS main_rival,
       coalesce(sum(other) FILTER (WHERE winner = p.rule_id), 0) AS from_other_searches
FROM title_rules r LEFT JOIN pairs p USING (rule_id) GROUP BY r.rule_id, r.product_name, r.priority"""

LAKE_ARRIVAL_CALENDAR = """
WITH listings AS (
    SELECT ingest_date, record_id, count(*) AS copies,
           min(CAST(timezone('Pacific/Auckland', landed_at) AS DATE) - ingest_date) AS delay
    FROM raw_listings GROUP BY ingest_date, record_id),
  days AS (SELECT CAST(unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))
                       AS DATE) AS ingest_date FROM raw_listings),
  arrived AS (
    SELECT ingest_date, sum(copies) AS rows_landed, count(*) AS listings,
           count(*) FILTER (WHERE delay > 0) AS late_listings,
           greatest(0, quantile_disc(delay, 0.99)) AS complete_after_days
    FROM listings GROUP BY ingest_date)
SELECT d.ingest_date, coalesce(rows_landed, 0), coalesce(listings, 0), coalesce(late_listings, 0),
       complete_after_days,
       coalesce((SELECT list(DISTINCT b.name ORDER BY b.name) FROM basket b
                 WHERE b.active AND b.added_on <= d.ingest_date AND NOT EXISTS (
                   SELECT 1 FROM raw_listings r WHERE r.ingest_date = d.ingest_date
                     AND lower(trim(r.product_name)) = lower(trim(b.name)))), []) AS missing_products
FROM days d LEFT JOIN arrived USING (ingest_date)"""

CHEAPEST_SELLER_DAYS = CLEAN_CTES + """,
  offers AS (
    SELECT product_name, seller, snapshot_date, price,
           min(price) OVER (PARTITION BY product_name, snapshot_date) AS low,
           dense_rank() OVER (PARTITION BY product_name ORDER BY snapshot_date) AS day
    FROM daily_rows WHERE snapshot_date IS NOT NULL),
  leads AS (
    SELECT product_name, seller, day - row_number() OVER (
             PARTITION BY product_name, seller ORDER BY day) AS run
    FROM offers WHERE price = low),
  lengths AS (SELECT product_name, seller, count(*) AS n FROM leads GROUP BY product_name, seller, run)
SELECT product_name, seller, count(*) AS days_offered,
       count(*) FILTER (WHERE price = low) AS days_cheapest,
       coalesce((SELECT max(n) FROM lengths l
                 WHERE l.product_name = o.product_name AND l.seller = o.seller), 0) AS longest_lead,
       avg((price::DOUBLE - low::DOUBLE) / low::DOUBLE * 100) AS mean_gap_pct
FROM offers o GROUP BY product_name, seller"""

PUBLISH_CHECKED_LISTINGS = CLEAN_CTES + """,
  judged AS (
    SELECT r.record_id, r.ingest_date, r.product_name, r.category, r.title, r.price, r.seller,
           list_filter([
             CASE WHEN r.price IS NULL THEN 'no_price' END,
             CASE WHEN r.product_name IS NULL THEN 'no_product_name' END,
             CASE WHEN r.seller IS NULL THEN 'no_seller' END,
             CASE WHEN f.is_price_too_high THEN 'price_too_high' END,
             CASE WHEN f.is_price_too_low THEN 'price_too_low' END,
             CASE WHEN k.matched_product IS NULL THEN 'unmatched_title' END,
             CASE WHEN k.is_used_title THEN 'used_title' END,
             CASE WHEN r.ingested_at IS NULL THEN 'no_date' END,
             CASE WHEN lower(trim(r.category)) NOT IN (SELECT category FROM basket)
                  THEN 'unknown_category' END], lambda x: x IS NOT NULL) AS reasons
    FROM (SELECT DISTINCT * FROM raw_listings) r
    LEFT JOIN flagged f USING (record_id) LEFT JOIN title_class k ON lower(r.title) = k.t)
SELECT * FROM judged WHERE len(reasons) > 0"""

DESCRIBE_COLUMNS = " UNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, 'number' AS kind, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q1,
       quantile_cont({c}::DOUBLE, 0.5) AS median, quantile_cont({c}::DOUBLE, 0.75) AS q3,
       max({c})::DOUBLE AS max, NULL::BIGINT AS distinct_values, NULL AS top, NULL::BIGINT AS top_freq
       FROM raw_listings""" for c in ("price", "old_price", "rating", "reviews", "position")]
    + [f"""SELECT '{c}', 'text', coalesce(sum(n), 0), NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*),
       arg_min(v, (-n, v)), max(n)
       FROM (SELECT {c} AS v, count(*) AS n FROM raw_listings WHERE {c} IS NOT NULL GROUP BY {c})"""
       for c in ("product_name", "category", "title", "seller", "second_hand_condition")])

PRICE_HISTORY = CLEAN_CTES + """
SELECT snapshot_date, product_name, category, avg_price FROM changes"""

PRICE_POINTS = CLEAN_CTES + "SELECT product_name, category, price FROM fact"

RATING_STATUS_COUNTS = CLEAN_CTES + """
SELECT rating_status, count(*) AS listings FROM fact GROUP BY rating_status"""

SELLERS_PER_PRODUCT = CLEAN_CTES + "SELECT product_name, category, seller_count FROM summary"

SERIES_MISSING_DAYS = CLEAN_CTES + """,
  spans AS (SELECT product_id, store_id, min(snapshot_date) AS lo, max(snapshot_date) AS hi
            FROM daily_rows WHERE snapshot_date IS NOT NULL GROUP BY product_id, store_id),
  days AS (SELECT product_id, store_id,
                  CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans)
SELECT d.* FROM days d ANTI JOIN daily_rows r
  ON r.product_id = d.product_id AND r.store_id = d.store_id AND r.snapshot_date = d.missing_date"""

DISCOUNT_AUDIT = CLEAN_CTES + """
SELECT count(*) AS rows, count(*) FILTER (WHERE discount_pct > 0) AS on_sale_rows,
       CAST(round(count(*) FILTER (WHERE discount_pct > 0) * 100 / count(*), 2) AS DECIMAL(18,2)),
       count(discount_pct) AS with_discount, count(*) FILTER (WHERE discount_pct < 0),
       count(*) FILTER (WHERE discount_pct = 0),
       quantile_cont(discount_pct::DOUBLE, 0.25) FILTER (WHERE discount_pct > 0),
       quantile_cont(discount_pct::DOUBLE, 0.5) FILTER (WHERE discount_pct > 0),
       quantile_cont(discount_pct::DOUBLE, 0.75) FILTER (WHERE discount_pct > 0),
       max(discount_pct::DOUBLE) FILTER (WHERE discount_pct > 0)
FROM daily_rows"""

QUERIES = {
    "describe_columns": DESCRIBE_COLUMNS,
    "price_history": PRICE_HISTORY,
    "price_points": PRICE_POINTS,
    "rating_status_counts": RATING_STATUS_COUNTS,
    "sellers_per_product": SELLERS_PER_PRODUCT,
    "series_missing_days": SERIES_MISSING_DAYS,
    "discount_audit": DISCOUNT_AUDIT,
    "audit_title_rules": AUDIT_TITLE_RULES,
    "lake_arrival_calendar": LAKE_ARRIVAL_CALENDAR,
    "cheapest_seller_days": CHEAPEST_SELLER_DAYS,
    "publish_checked_listings": PUBLISH_CHECKED_LISTINGS,
}
