"""DuckDB statements of what the cleaning queries return.

Written from the rules, independently of the Spark code, over the tables
registered under their own names; tests compare both. The whole-word test
runs its regex only where the lower-cased title contains the term, which
every case-insensitive match implies; this keeps DuckDB from compiling a
pattern for every title and term.
"""

# Shape of a plain number after the money or rating rewrite.
_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?'"

# Raw files, and the raw files not yet loaded.
_ALL_FILES = "SELECT source_file FROM crawl_files WHERE ends_with(source_file, '.jsonl')"
_NEW_FILES = _ALL_FILES + " AND source_file NOT IN (SELECT source_file FROM processed_manifest)"


def _parsed(files_sql: str) -> str:
    """CTEs from raw lines of the given files to flagged, deduplicated rows."""
    return _PARSED_TEMPLATE.replace("<FILES>", files_sql)


# Raw lines of raw files with parsed money and rating texts.
_PARSED_TEMPLATE = rf"""
lines AS (
  SELECT l.* FROM raw_listings l
  WHERE l.source_file IN (<FILES>)
),
txt AS (
  SELECT *,
    regexp_replace(replace(replace(old_money, '.', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS o_txt,
    regexp_replace(replace(replace(new_money, '.', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS n_txt,
    regexp_replace(replace(replace(reviews_rating_number, ',', '.'), 'ou', ''), '^\s+|\s+$', '', 'g') AS r_txt
  FROM lines
),
num AS (
  SELECT txt.*,
    CASE WHEN regexp_full_match(o_txt, {_NUM}) THEN CAST(o_txt AS DOUBLE) END AS o_p,
    CASE WHEN regexp_full_match(n_txt, {_NUM}) THEN CAST(n_txt AS DOUBLE) END AS n_p,
    CASE WHEN regexp_full_match(r_txt, {_NUM}) THEN CAST(r_txt AS DOUBLE) END AS r_p,
    (SELECT arg_min(r.brand, r.priority) FROM brand_rules r
      WHERE contains(lower(coalesce(txt.brand, txt.name)), r.keyword)) AS b
  FROM txt
),
healed AS (
  SELECT source_file, line_no, name, seller, sales_bucket, url, b AS brand,
    coalesce(n_p, o_p) AS new_money,
    CASE WHEN o_p IS NULL OR o_p < 500 OR o_p < coalesce(n_p, o_p) THEN coalesce(n_p, o_p) ELSE o_p END AS old_money,
    coalesce(r_p, 0.0) AS reviews_rating_number
  FROM num
),
dedup AS (
  SELECT * FROM healed
  QUALIFY row_number() OVER (
    PARTITION BY brand, name, old_money, new_money, seller, sales_bucket
    ORDER BY source_file DESC, line_no DESC) = 1
),
flagged AS (
  SELECT dedup.*,
    name IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM noise_terms t WHERE CASE WHEN contains(lower(dedup.name), rtrim(t.term)) THEN regexp_matches(dedup.name,
        (CASE WHEN regexp_matches(t.term, '^[\pL\pN_]') THEN '(^|[^\pL\pN_])' ELSE '[\pL\pN_]' END)
        || t.term ||
        (CASE WHEN regexp_matches(t.term, '[\pL\pN_]$') THEN '($|[^\pL\pN_])' ELSE '[\pL\pN_]' END), 'i')
        ELSE false END
    ) AS ok_noise,
    coalesce(new_money BETWEEN 1000 AND 10000, false) AS ok_price,
    brand IS NOT NULL AS ok_brand
  FROM dedup
)
"""

_PARSED = _parsed(_ALL_FILES)

CLEAN_LISTINGS_SQL = f"""
WITH {_PARSED}
SELECT name, brand, seller, reviews_rating_number, sales_bucket, old_money, new_money,
  url AS _source, source_file, TIMESTAMP '2026-01-01 00:00:00' AS _datetime
FROM flagged WHERE ok_noise AND ok_price AND ok_brand
"""

DEDUP_OFFERS_SQL = f"""
WITH {_PARSED}
SELECT source_file, line_no, brand, name, old_money, new_money, seller, sales_bucket,
  reviews_rating_number, url
FROM dedup
"""

CLEANING_FUNNEL_SQL = f"""
WITH {_PARSED}
SELECT 'read' AS stage, f.source_file,
  (SELECT count(*) FROM raw_listings l WHERE l.source_file = f.source_file) AS rows
FROM crawl_files f WHERE ends_with(f.source_file, '.jsonl')
UNION ALL SELECT 'dedup', NULL, count(*) FROM flagged
UNION ALL SELECT 'noise', NULL, count(*) FROM flagged WHERE ok_noise
UNION ALL SELECT 'price', NULL, count(*) FROM flagged WHERE ok_noise AND ok_price
UNION ALL SELECT 'brand', NULL, count(*) FROM flagged WHERE ok_noise AND ok_price AND ok_brand
"""

_ALL_LINES = r"""
txt AS (
  SELECT *,
    regexp_replace(replace(replace(old_money, '.', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS o_txt,
    regexp_replace(replace(replace(new_money, '.', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS n_txt,
    regexp_replace(replace(replace(reviews_rating_number, ',', '.'), 'ou', ''), '^\s+|\s+$', '', 'g') AS r_txt
  FROM raw_listings
)"""

PARSE_BRL_PRICE_SQL = f"""
WITH {_ALL_LINES}
SELECT source_file, line_no,
  CASE WHEN regexp_full_match(o_txt, {_NUM}) THEN CAST(o_txt AS DOUBLE) END AS old_money,
  CASE WHEN regexp_full_match(n_txt, {_NUM}) THEN CAST(n_txt AS DOUBLE) END AS new_money
FROM txt
"""

PARSE_RATING_SQL = f"""
WITH {_ALL_LINES}
SELECT source_file, line_no,
  CASE WHEN regexp_full_match(r_txt, {_NUM}) THEN CAST(r_txt AS DOUBLE) END AS rating
FROM txt
"""

FILL_RATING_SQL = f"""
WITH {_ALL_LINES}
SELECT source_file, line_no,
  coalesce(CASE WHEN regexp_full_match(r_txt, {_NUM}) THEN CAST(r_txt AS DOUBLE) END, 0.0) AS reviews_rating_number
FROM txt
"""

FILL_CURRENT_PRICE_SQL = f"""
WITH {_ALL_LINES},
p AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(o_txt, {_NUM}) THEN CAST(o_txt AS DOUBLE) END AS o_p,
    CASE WHEN regexp_full_match(n_txt, {_NUM}) THEN CAST(n_txt AS DOUBLE) END AS n_p
  FROM txt
)
SELECT source_file, line_no, o_p AS old_money, coalesce(n_p, o_p) AS new_money FROM p
"""

HEAL_OLD_PRICE_SQL = f"""
WITH {_ALL_LINES},
p AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(o_txt, {_NUM}) THEN CAST(o_txt AS DOUBLE) END AS o_p,
    coalesce(CASE WHEN regexp_full_match(n_txt, {_NUM}) THEN CAST(n_txt AS DOUBLE) END,
             CASE WHEN regexp_full_match(o_txt, {_NUM}) THEN CAST(o_txt AS DOUBLE) END) AS new_money
  FROM txt
)
SELECT source_file, line_no,
  CASE WHEN o_p IS NULL OR o_p < 500 OR o_p < new_money THEN new_money ELSE o_p END AS old_money,
  new_money
FROM p
"""

FILTER_PRICE_RANGE_SQL = f"""
SELECT source_file, line_no, new_money FROM ({FILL_CURRENT_PRICE_SQL})
WHERE new_money BETWEEN 1000 AND 10000
"""

INFER_BRAND_SQL = """
SELECT l.source_file, l.line_no,
  (SELECT arg_min(r.brand, r.priority) FROM brand_rules r WHERE contains(lower(l.name), r.keyword)) AS inferred_brand
FROM raw_listings l
"""

RESOLVE_BRAND_SQL = """
SELECT l.source_file, l.line_no,
  (SELECT arg_min(r.brand, r.priority) FROM brand_rules r
    WHERE contains(lower(coalesce(l.brand, l.name)), r.keyword)) AS brand
FROM raw_listings l
"""

KEEP_KNOWN_BRANDS_SQL = f"SELECT * FROM ({RESOLVE_BRAND_SQL}) WHERE brand IS NOT NULL"

DROP_ACCESSORIES_SQL = r"""
SELECT l.source_file, l.line_no, l.name FROM raw_listings l
WHERE l.name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM noise_terms t WHERE CASE WHEN contains(lower(l.name), rtrim(t.term)) THEN regexp_matches(l.name,
    (CASE WHEN regexp_matches(t.term, '^[\pL\pN_]') THEN '(^|[^\pL\pN_])' ELSE '[\pL\pN_]' END)
    || t.term ||
    (CASE WHEN regexp_matches(t.term, '[\pL\pN_]$') THEN '($|[^\pL\pN_])' ELSE '[\pL\pN_]' END), 'i')
    ELSE false END)
"""

ADD_METADATA_SQL = """
SELECT source_file, line_no, name, brand, seller, reviews_rating_number, sales_bucket,
  old_money, new_money, url AS _source, TIMESTAMP '2026-01-01 00:00:00' AS _datetime
FROM raw_listings
"""

PARSE_QUALITY_BY_FILE_SQL = f"""
WITH {_ALL_LINES},
p AS (
  SELECT source_file, name, new_money, old_money, reviews_rating_number,
    CASE WHEN regexp_full_match(o_txt, {_NUM}) THEN CAST(o_txt AS DOUBLE) END AS o_p,
    CASE WHEN regexp_full_match(n_txt, {_NUM}) THEN CAST(n_txt AS DOUBLE) END AS n_p,
    CASE WHEN regexp_full_match(r_txt, {_NUM}) THEN CAST(r_txt AS DOUBLE) END AS r_p
  FROM txt
)
SELECT f.source_file,
  count(p.source_file) AS lines,
  count(*) FILTER (WHERE p.source_file IS NOT NULL AND (p.name IS NULL OR p.name = '')) AS null_name,
  count(*) FILTER (WHERE p.new_money IS NOT NULL AND p.n_p IS NULL) AS bad_new_money,
  count(*) FILTER (WHERE p.old_money IS NOT NULL AND p.o_p IS NULL) AS bad_old_money,
  count(*) FILTER (WHERE p.reviews_rating_number IS NOT NULL AND p.r_p IS NULL) AS bad_rating,
  count(*) FILTER (WHERE p.source_file IS NOT NULL AND p.n_p IS NULL AND p.o_p IS NULL) AS no_price
FROM crawl_files f LEFT JOIN p ON p.source_file = f.source_file
WHERE ends_with(f.source_file, '.jsonl')
GROUP BY f.source_file
"""

_NEW_BATCH = f"""
WITH {_parsed(_NEW_FILES)},
batch AS (
  SELECT name, brand, seller, reviews_rating_number, sales_bucket, old_money, new_money,
    url AS _source, source_file, TIMESTAMP '2026-01-01 00:00:00' AS _datetime
  FROM flagged WHERE ok_noise AND ok_price AND ok_brand
)"""

RUN_ETL_SQL = f"""
{_NEW_BATCH}
SELECT * FROM batch
UNION ALL
SELECT * FROM curated_listings WHERE NOT EXISTS (SELECT 1 FROM batch)
"""

RUN_ETL_ACCUMULATE_SQL = f"""
{_NEW_BATCH}
SELECT c.* FROM curated_listings c WHERE NOT EXISTS (
  SELECT 1 FROM batch b
  WHERE b.brand IS NOT DISTINCT FROM c.brand AND b.name IS NOT DISTINCT FROM c.name
    AND b.old_money IS NOT DISTINCT FROM c.old_money AND b.new_money IS NOT DISTINCT FROM c.new_money
    AND b.seller IS NOT DISTINCT FROM c.seller AND b.sales_bucket IS NOT DISTINCT FROM c.sales_bucket)
UNION ALL
SELECT * FROM batch
"""
