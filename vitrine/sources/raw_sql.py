"""DuckDB statements of what the raw-file queries return (for tests)."""

_RAW_FIELDS = "source_file, line_no, name, brand, seller, reviews_rating_number, sales_bucket, old_money, new_money, url"

READ_RAW_LISTINGS_SQL = f"""
SELECT {_RAW_FIELDS} FROM raw_listings
WHERE source_file IN (SELECT source_file FROM crawl_files WHERE ends_with(source_file, '.jsonl'))
"""

UNION_SNAPSHOTS_SQL = READ_RAW_LISTINGS_SQL

TAG_LINEAGE_SQL = f"""
SELECT source_file, line_no, row_number() OVER (ORDER BY source_file COLLATE "binary", line_no) AS row_order
FROM ({READ_RAW_LISTINGS_SQL})
"""

SELECT_NEW_FILES_SQL = """
SELECT source_file FROM crawl_files
WHERE ends_with(source_file, '.jsonl')
  AND source_file NOT IN (SELECT source_file FROM processed_manifest)
"""

REGISTER_PROCESSED_FILES_SQL = f"""
SELECT source_file FROM processed_manifest
UNION ALL
{SELECT_NEW_FILES_SQL}
"""

_CURATED = """
SELECT name, brand, seller, reviews_rating_number, sales_bucket, old_money, new_money, _source,
  source_file, _datetime
FROM curated_listings
"""

# Sinks and readers return the stored rows unchanged.
WRITE_LISTINGS_TABLE_SQL = _CURATED
WRITE_PROCESSED_JSONL_SQL = _CURATED
READ_LISTINGS_TABLE_SQL = _CURATED
REQUIRE_COLUMNS_SQL = _CURATED
