"""Schemas of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

from vitrine.config import RAW_FIELDS

# One raw crawl line, every field as scraped text (no type inference).
RAW_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])

# A raw line together with its lineage: file base name and 1-based line number.
RAW_LINE = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(RAW_RECORD.fields)
)

# The curated listings table.
CURATED = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("reviews_rating_number", T.DoubleType()),
    T.StructField("sales_bucket", T.StringType()),
    T.StructField("old_money", T.DoubleType()),
    T.StructField("new_money", T.DoubleType()),
    T.StructField("_source", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("_datetime", T.TimestampNTZType()),
])

CURATED_COLUMNS = tuple(CURATED.fieldNames())

# The processed-file manifest.
MANIFEST = T.StructType([T.StructField("source_file", T.StringType())])

# One product card extracted from a stored search page.
CARD = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("card_pos", T.IntegerType())]
    + list(RAW_RECORD.fields)
)

# Analysis columns that prepare_market adds to the curated columns.
ANALYSIS_EXTRA = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("old_price", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("price_bucket", T.StringType()),
    T.StructField("sales_estimate", T.DoubleType()),
    T.StructField("demand_level", T.StringType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("discount_pct", T.DoubleType()),
])

ANALYSIS_COLUMNS = CURATED_COLUMNS + tuple(ANALYSIS_EXTRA.fieldNames())
