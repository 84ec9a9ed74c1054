"""DuckDB statements of what the market queries return.

Written from the rules, independently of the Spark code, over the tables
registered under their own names; tests compare both.
"""

_ESTIMATE = (
    "CASE WHEN t = 'em' THEN 0.0 ELSE coalesce(TRY_CAST(nullif(regexp_extract(t, '[0-9]+'), '') AS DOUBLE), 0.0)"
    " * CASE WHEN contains(t, 'mil') OR contains(t, 'k') THEN 1000.0 ELSE 1.0 END END"
)

_LEVEL = (
    "CASE WHEN sales_estimate < 100 THEN '0-100' WHEN sales_estimate < 500 THEN '100-500'"
    " WHEN sales_estimate < 1000 THEN '500-1k' WHEN sales_estimate < 5000 THEN '1k-5k'"
    " WHEN sales_estimate < 10000 THEN '5k-10k' ELSE '10k+' END"
)

_LEVEL_ORDER = (
    "CASE demand_level WHEN '0-100' THEN 1 WHEN '100-500' THEN 2 WHEN '500-1k' THEN 3"
    " WHEN '1k-5k' THEN 4 WHEN '5k-10k' THEN 5 ELSE 6 END"
)

PREPARE_MARKET_SQL = f"""
WITH m AS (
  SELECT name, coalesce(brand, 'Unknown') AS brand, seller, reviews_rating_number, sales_bucket,
    old_money, new_money, _source, source_file, _datetime,
    new_money AS price, old_money AS old_price,
    CASE WHEN reviews_rating_number < 0 THEN 0.0 WHEN reviews_rating_number > 5 THEN 5.0
         ELSE reviews_rating_number END AS rating,
    CASE WHEN new_money < 2000 THEN 'Budget' WHEN new_money < 5000 THEN 'Mid-range' ELSE 'Premium' END AS price_bucket,
    lower(coalesce(sales_bucket, '')) AS t
  FROM curated_listings
), e AS (SELECT *, {_ESTIMATE} AS sales_estimate FROM m),
d AS (
  SELECT *, {_LEVEL} AS demand_level,
    CASE WHEN old_price - price < 0 THEN 0.0 ELSE old_price - price END AS discount_amount
  FROM e
)
SELECT name, brand, seller, reviews_rating_number, sales_bucket, old_money, new_money, _source,
  source_file, _datetime, price, old_price, rating, price_bucket, sales_estimate, demand_level,
  discount_amount,
  least(greatest(CASE WHEN old_price IS NULL OR old_price = 0 OR discount_amount IS NULL THEN 0.0
                      ELSE discount_amount / old_price * 100 END, 0.0), 100.0) AS discount_pct
FROM d
"""

_FRAME = f"frame AS (SELECT * FROM ({PREPARE_MARKET_SQL}) WHERE price IS NOT NULL AND rating IS NOT NULL)"

STANDARDIZE_COLUMNS_SQL = """
SELECT name, coalesce(brand, 'Unknown') AS brand, seller, reviews_rating_number, sales_bucket,
  old_money, new_money, _source, source_file, _datetime, new_money AS price, old_money AS old_price
FROM curated_listings
"""

CLIP_RATING_SQL = """
SELECT reviews_rating_number,
  CASE WHEN reviews_rating_number < 0 THEN 0.0 WHEN reviews_rating_number > 5 THEN 5.0
       ELSE reviews_rating_number END AS rating
FROM curated_listings
"""

PRICE_SEGMENT_SQL = """
SELECT new_money,
  CASE WHEN new_money < 2000 THEN 'Budget' WHEN new_money < 5000 THEN 'Mid-range' ELSE 'Premium' END AS price_bucket
FROM curated_listings
"""

PRICE_BAND_SQL = """
SELECT new_money,
  CASE WHEN new_money < 2000 THEN 'Até R$2k' WHEN new_money < 4000 THEN 'R$2k–4k'
       WHEN new_money < 6000 THEN 'R$4k–6k' WHEN new_money < 8000 THEN 'R$6k–8k'
       ELSE 'Acima R$8k' END AS price_band
FROM curated_listings
"""

SALES_ESTIMATE_SQL = f"""
SELECT sales_bucket, {_ESTIMATE} AS sales_estimate
FROM (SELECT sales_bucket, lower(coalesce(sales_bucket, '')) AS t FROM curated_listings)
"""

DEMAND_LEVEL_SQL = f"""
WITH e AS ({SALES_ESTIMATE_SQL}), l AS (SELECT sales_bucket, {_LEVEL} AS demand_level FROM e)
SELECT sales_bucket, demand_level, {_LEVEL_ORDER} AS level_order FROM l
"""

DEMAND_SIZE_SQL = f"""
SELECT sales_bucket, demand_level,
  CASE demand_level WHEN '0-100' THEN 10 WHEN '100-500' THEN 20 WHEN '500-1k' THEN 40
    WHEN '1k-5k' THEN 70 WHEN '5k-10k' THEN 110 ELSE 160 END AS demand_size
FROM ({DEMAND_LEVEL_SQL})
"""

IS_HIGH_TRACTION_SQL = f"""
SELECT sales_bucket, sales_estimate >= 500 AS is_high_traction FROM ({SALES_ESTIMATE_SQL})
"""

DISCOUNT_AMOUNT_SQL = """
SELECT old_money, new_money,
  CASE WHEN old_money - new_money < 0 THEN 0.0 ELSE old_money - new_money END AS discount_amount
FROM curated_listings
"""

DISCOUNT_PCT_SQL = """
SELECT old_money, new_money,
  least(greatest(CASE WHEN old_money IS NULL OR old_money = 0 OR new_money IS NULL THEN 0.0
    ELSE greatest(old_money - new_money, 0.0) / old_money * 100 END, 0.0), 100.0) AS discount_pct
FROM curated_listings
"""

FILTER_DOMAINS_SQL = f"""
SELECT list_sort(list_distinct(list(brand))) AS brands, min(price) AS price_min, max(price) AS price_max,
  ['0-100', '100-500', '500-1k', '1k-5k', '5k-10k', '10k+'] AS demand_levels
FROM ({PREPARE_MARKET_SQL})
"""

FILTER_MARKET_SQL = f"""
SELECT * FROM ({PREPARE_MARKET_SQL})
WHERE brand IN ('Lenovo', 'Dell', 'Acer', 'Unknown') AND price BETWEEN 2000 AND 6000
  AND demand_level IN ('100-500', '500-1k') AND rating >= 4.5
"""

LISTING_EXPLORER_SQL = f"""
WITH {_FRAME}
SELECT name, brand, seller, sales_bucket, _source, source_file, _datetime, price, old_price, rating,
  price_bucket, sales_estimate, demand_level, discount_amount, discount_pct
FROM frame
"""

PRICE_DEMAND_POINTS_SQL = f"WITH {_FRAME} SELECT price, demand_level, brand FROM frame"

MARKET_LANDSCAPE_SQL = f"""
WITH {_FRAME}
SELECT brand, price, rating, demand_level,
  CASE demand_level WHEN '0-100' THEN 10 WHEN '100-500' THEN 20 WHEN '500-1k' THEN 40
    WHEN '1k-5k' THEN 70 WHEN '5k-10k' THEN 110 ELSE 160 END AS demand_size
FROM frame
"""

_KPI_MEASURES = """
  count(*) AS total_listings,
  coalesce(avg(price) FILTER (WHERE price > 0), 0.0) AS avg_price,
  coalesce(avg(rating) FILTER (WHERE rating > 0), 0.0) AS avg_rating,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE 100.0 * count(*) FILTER (WHERE discount_pct > 0) / count(*) END AS pct_discounted,
  count(*) FILTER (WHERE sales_estimate >= 500) AS high_traction_count
"""

MARKET_KPIS_SQL = f"WITH {_FRAME} SELECT {_KPI_MEASURES} FROM frame"

KPIS_BY_LOAD_SQL = f"""
SELECT _datetime, count(DISTINCT source_file) AS n_files, {_KPI_MEASURES}
FROM ({PREPARE_MARKET_SQL}) GROUP BY _datetime
"""

BRAND_SUMMARY_SQL = f"""
WITH {_FRAME}
SELECT brand, count(*) AS total_listings, avg(price) AS avg_price, avg(rating) AS avg_rating,
  avg(discount_pct) AS avg_discount,
  100.0 * avg(CASE WHEN sales_estimate >= 500 THEN 1.0 ELSE 0.0 END) AS high_traction_share
FROM frame GROUP BY brand
"""

DEMAND_DISTRIBUTION_SQL = f"""
WITH {_FRAME},
levels(demand_level, level_order) AS (VALUES ('0-100', 1), ('100-500', 2), ('500-1k', 3),
  ('1k-5k', 4), ('5k-10k', 5), ('10k+', 6))
SELECT l.demand_level, l.level_order,
  (SELECT count(*) FROM frame f WHERE f.demand_level = l.demand_level) AS count
FROM levels l
"""

PRICE_SEGMENT_COUNTS_SQL = f"""
WITH {_FRAME},
segs(price_bucket) AS (VALUES ('Budget'), ('Mid-range'), ('Premium'))
SELECT s.price_bucket, (SELECT count(*) FROM frame f WHERE f.price_bucket = s.price_bucket) AS count
FROM segs s
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {_FRAME},
r AS (SELECT min(price) AS lo0, max(price) AS hi0, (max(price) - min(price)) / 30.0 AS w FROM frame),
b AS (
  SELECT CASE WHEN r.w > 0 THEN least(CAST(floor((f.price - r.lo0) / r.w) AS INTEGER) + 1, 30) ELSE 1 END AS bin
  FROM frame f, r
)
SELECT g.bin, r.lo0 + (g.bin - 1) * r.w AS lo,
  CASE WHEN g.bin = 30 THEN r.hi0 ELSE r.lo0 + g.bin * r.w END AS hi,
  (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM range(1, 31) g(bin), r
"""

AVG_PRICE_BY_BRAND_SQL = f"""
WITH {_FRAME}, a AS (SELECT brand, avg(price) AS price FROM frame GROUP BY brand)
SELECT CAST(row_number() OVER (ORDER BY price DESC, brand) AS INTEGER) AS brand_rank, brand, price
FROM a ORDER BY price DESC, brand LIMIT 15
"""

BRAND_MARKET_SHARE_SQL = f"""
WITH {_FRAME}, a AS (SELECT brand, count(*) AS count FROM frame GROUP BY brand)
SELECT CAST(row_number() OVER (ORDER BY count DESC, brand) AS INTEGER) AS brand_rank, brand, count
FROM a ORDER BY count DESC, brand LIMIT 15
"""

_TOP10 = "top AS (SELECT brand FROM frame GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 10)"

TOP_BRAND_LISTINGS_SQL = f"WITH {_FRAME}, {_TOP10} SELECT * FROM frame WHERE brand IN (SELECT brand FROM top)"

BRAND_DEMAND_MIX_SQL = f"""
WITH {_FRAME}, {_TOP10}
SELECT brand, demand_level, count(*) AS count FROM frame
WHERE brand IN (SELECT brand FROM top) GROUP BY brand, demand_level
"""

DISCOUNT_BY_DEMAND_SQL = f"""
WITH {_FRAME}
SELECT demand_level, {_LEVEL_ORDER} AS level_order, avg(discount_pct) AS avg_discount_pct
FROM frame GROUP BY demand_level
"""

RATING_BY_DEMAND_SQL = f"""
WITH {_FRAME},
q AS (
  SELECT demand_level, count(*) AS n, quantile_cont(rating, 0.25) AS q1,
    quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3
  FROM frame GROUP BY demand_level
)
SELECT q.demand_level, {_LEVEL_ORDER.replace('demand_level', 'q.demand_level')} AS level_order,
  q.n, q.q1, q.median, q.q3,
  min(f.rating) FILTER (WHERE f.rating >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(f.rating) FILTER (WHERE f.rating <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE f.rating < q.q1 - 1.5 * (q.q3 - q.q1) OR f.rating > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN frame f USING (demand_level)
GROUP BY q.demand_level, q.n, q.q1, q.median, q.q3
"""

MARKET_INSIGHTS_SQL = f"""
WITH {_FRAME},
b AS (SELECT brand AS value, count(*) AS n FROM frame GROUP BY brand ORDER BY n DESC, brand LIMIT 1),
s AS (SELECT price_bucket AS value, count(*) AS n FROM frame GROUP BY price_bucket
      ORDER BY n DESC, CASE price_bucket WHEN 'Budget' THEN 1 WHEN 'Mid-range' THEN 2 ELSE 3 END LIMIT 1),
d AS (SELECT demand_level AS value, count(*) AS n FROM frame GROUP BY demand_level
      ORDER BY n DESC, {_LEVEL_ORDER} LIMIT 1)
SELECT 'brand' AS kind, value, n, '**' || value || '** dominates the current selection with ' || n || ' listings.' AS message FROM b
UNION ALL
SELECT 'segment', value, n, 'The **' || value || '** segment is the most populated, suggesting it''s the market''s sweet spot.' FROM s
UNION ALL
SELECT 'demand', value, n, '**' || value || '** is the most frequent demand level observed.' FROM d
UNION ALL
SELECT 'none', NULL, 0, 'No data available for insights.' WHERE (SELECT count(*) FROM frame) = 0
"""

HIGH_RATING_CLUSTER_SQL = f"""
WITH {_FRAME}
SELECT count(*) FILTER (WHERE rating >= 4.5 AND sales_estimate >= 500) AS cluster_count,
  CASE WHEN count(*) FILTER (WHERE rating >= 4.5 AND sales_estimate >= 500) > 0
    THEN 'There is a notable cluster of **highly-rated products (4.5+)** in the **High demand** segment.'
  END AS message
FROM frame
"""

FORMAT_KPIS_SQL = f"""
WITH k AS ({MARKET_KPIS_SQL})
SELECT format('{{:,}}', total_listings) AS total_listings_text,
  'R$ ' || format('{{:,.0f}}', avg_price) AS avg_price_text,
  format('{{:.2f}}', avg_rating) AS avg_rating_text,
  format('{{:.1f}}', pct_discounted) || '%' AS pct_discounted_text,
  format('{{:,}}', high_traction_count) AS high_traction_text
FROM k
"""

FORMAT_BRAND_SUMMARY_SQL = f"""
WITH s AS ({BRAND_SUMMARY_SQL})
SELECT brand, total_listings, 'R$ ' || format('{{:,.2f}}', avg_price) AS avg_price,
  format('{{:.2f}}', avg_rating) AS avg_rating,
  format('{{:.1f}}', avg_discount) || '%' AS avg_discount,
  format('{{:.1f}}', high_traction_share) || '%' AS high_traction_share
FROM s
"""

OFFER_PRICE_HISTORY_SQL = """
WITH per_load AS (
  SELECT brand, name, seller, _datetime, count(*) AS listings, min(new_money) AS min_price,
    max(new_money) AS max_price
  FROM curated_listings GROUP BY brand, name, seller, _datetime
)
SELECT brand, name, seller, _datetime, listings, min_price, max_price,
  lag(_datetime) OVER w AS prev_datetime, lag(min_price) OVER w AS prev_min_price,
  min_price - lag(min_price) OVER w AS price_change
FROM per_load
WINDOW w AS (PARTITION BY brand, name, seller ORDER BY _datetime)
"""

SELLER_CONCENTRATION_SQL = """
WITH per_seller AS (
  SELECT brand, seller, count(*) AS n FROM curated_listings
  WHERE brand IS NOT NULL AND seller IS NOT NULL GROUP BY brand, seller
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY n DESC, seller) AS rk FROM per_seller
)
SELECT brand, sum(n) AS listings, count(*) AS sellers,
  min(seller) FILTER (WHERE rk = 1) AS top_seller,
  100.0 * sum(n) FILTER (WHERE rk = 1) / sum(n) AS top_seller_share,
  100.0 * sum(n) FILTER (WHERE rk <= 5) / sum(n) AS top5_share,
  sum(n * n) * 10000.0 / (sum(n) * sum(n)) AS hhi
FROM ranked GROUP BY brand
"""

OFFER_CHURN_BETWEEN_LOADS_SQL = """
WITH loads AS (
  SELECT _datetime, row_number() OVER (ORDER BY _datetime) AS k
  FROM (SELECT DISTINCT _datetime FROM curated_listings)
),
seen AS (
  SELECT DISTINCT c.brand, c.name, c.seller, l.k
  FROM curated_listings c JOIN loads l ON c._datetime = l._datetime
),
pairs AS (
  SELECT a._datetime AS from_load, b._datetime AS to_load, a.k
  FROM loads a JOIN loads b ON b.k = a.k + 1
)
SELECT p.from_load, p.to_load,
  (SELECT count(*) FROM seen s WHERE s.k = p.k + 1 AND NOT EXISTS (
     SELECT 1 FROM seen t WHERE t.k = p.k AND t.brand IS NOT DISTINCT FROM s.brand
       AND t.name IS NOT DISTINCT FROM s.name AND t.seller IS NOT DISTINCT FROM s.seller)) AS appeared,
  (SELECT count(*) FROM seen s WHERE s.k = p.k AND NOT EXISTS (
     SELECT 1 FROM seen t WHERE t.k = p.k + 1 AND t.brand IS NOT DISTINCT FROM s.brand
       AND t.name IS NOT DISTINCT FROM s.name AND t.seller IS NOT DISTINCT FROM s.seller)) AS disappeared,
  (SELECT count(*) FROM seen s WHERE s.k = p.k AND EXISTS (
     SELECT 1 FROM seen t WHERE t.k = p.k + 1 AND t.brand IS NOT DISTINCT FROM s.brand
       AND t.name IS NOT DISTINCT FROM s.name AND t.seller IS NOT DISTINCT FROM s.seller)) AS stayed
FROM pairs p
"""
