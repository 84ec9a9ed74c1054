"""DuckDB statements of what the summary views return (tests compare them
with the Spark views). Rounding ties may differ within 1e-9 of a midpoint."""

_BRAND_MEASURES = """
  count(*) AS total_listings,
  round(avg(new_money), 2) AS avg_price,
  round(avg(old_money), 2) AS avg_old_price,
  round(avg(reviews_rating_number), 2) AS avg_rating,
  round(avg(CASE WHEN old_money IS NOT NULL AND new_money IS NOT NULL AND old_money <> 0
                 THEN (old_money - new_money) * 100.0 / old_money END), 2) AS avg_discount_pct
"""

VW_BRAND_SUMMARY_SQL = f"""
SELECT brand, {_BRAND_MEASURES} FROM curated_listings WHERE brand IS NOT NULL GROUP BY brand
"""

BRAND_SUMMARY_BY_FILE_SQL = f"""
SELECT source_file, brand, {_BRAND_MEASURES}
FROM curated_listings WHERE brand IS NOT NULL GROUP BY source_file, brand
"""

VW_PRICE_BUCKETS_SQL = """
SELECT CASE WHEN new_money < 2000 THEN 'Até R$2k' WHEN new_money < 4000 THEN 'R$2k–4k'
            WHEN new_money < 6000 THEN 'R$4k–6k' WHEN new_money < 8000 THEN 'R$6k–8k'
            ELSE 'Acima R$8k' END AS price_bucket,
  count(*) AS total_listings
FROM curated_listings WHERE new_money IS NOT NULL GROUP BY 1
"""

VW_TOP_SELLERS_SQL = """
SELECT seller, count(*) AS total_listings, round(avg(new_money), 2) AS avg_price
FROM curated_listings WHERE seller IS NOT NULL GROUP BY seller
"""

REGISTER_VIEWS_SQL = """
SELECT 'vw_brand_summary' AS view_name, count(DISTINCT brand) AS n_rows FROM curated_listings
UNION ALL
SELECT 'vw_price_buckets', count(DISTINCT CASE WHEN new_money < 2000 THEN 1 WHEN new_money < 4000 THEN 2
  WHEN new_money < 6000 THEN 3 WHEN new_money < 8000 THEN 4 ELSE 5 END)
FROM curated_listings WHERE new_money IS NOT NULL
UNION ALL
SELECT 'vw_top_sellers', count(DISTINCT seller) FROM curated_listings
"""

SORT_LISTINGS_SQL = """
SELECT row_number() OVER (ORDER BY name COLLATE "binary" NULLS FIRST, brand NULLS FIRST, seller NULLS FIRST,
  reviews_rating_number NULLS FIRST, sales_bucket NULLS FIRST, old_money NULLS FIRST, new_money NULLS FIRST,
  _source NULLS FIRST, source_file NULLS FIRST, _datetime NULLS FIRST) AS pos, *
FROM curated_listings
"""
