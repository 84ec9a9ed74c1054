"""Card extraction from search pages as they are stored.

Pages land as Parquet files in a folder; the file stream source takes each
file once, the cards of its pages are extracted with the same parser as the
batch job, and Spark's file sink appends them exactly once (its commit log
in the output folder and the checkpoint survive restarts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.schema import CARD
from vitrine.sources.pages import extract_listing_cards

PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])


def run_page_stream(spark: SparkSession, pages_folder: str, checkpoint: str, output: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Extract the cards of every page file not processed yet, then stop."""
    reader = spark.readStream.schema(PAGE).option("maxFileAge", "3650d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    cards = extract_listing_cards(reader.parquet(pages_folder))
    query = (
        cards.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def page_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """Cards written by the stream so far (only committed files)."""
    return spark.read.schema(CARD).parquet(output)
