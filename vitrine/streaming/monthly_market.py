"""Monthly market figures per brand, published once while raw files still land late.

The stream reads arrival notices (see :mod:`vitrine.streaming.landing`). Crawl
time is its event time: a month closes when the first file arrives that was
crawled ``grace_days`` into the following month. Its figures are then published
and never change. Files of a closed month are too late; their listings go to a
table of their own. Lateness is judged file by file in landing order, so it does
not matter how arrivals are grouped into micro-batches. Everything a batch
writes lies under its id, so a repeated batch overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import OFFER_KEY, CleaningConfig
from vitrine.functions.rules import BrandRules, NoiseTerms, noise_from, rules_from
from vitrine.operators.cleaning import clean_listings
from vitrine.sources import fs
from vitrine.sources.raw import raw_files, spread_lines
from vitrine.streaming.landing import ARRIVAL

PROGRESS = "crawled_at timestamp_ntz"
PARTS = "month date, brand string, listings long, price_sum double"
PUBLISHED = "month date, brand string, listings long, avg_price double"
LATE = "month date, brand string, source_file string, name string, seller string, new_money double"


def _closes_at(grace_days: int) -> Column:
    """The crawl time from which on a file closes the month."""
    return F.date_add(F.add_months("month", 1), grace_days).cast("timestamp_ntz")


def _averages(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy("month", "brand").agg(F.sum("listings").alias("listings"), F.sum("price_sum").alias("price_sum"))
    return sums.select("month", "brand", "listings", (F.col("price_sum") / F.col("listings")).alias("avg_price"))


def _stored(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """What all batches so far wrote to a table."""
    if not fs.exists(spark, f"{root}/{table}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}/batch=*")


def publish_monthly_market(
    spark: SparkSession,
    arrivals: str,
    root: str,
    lines_of: Callable[[DataFrame], DataFrame],
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
    grace_days: int = 15,
    max_arrival_files_per_batch: int = 1000,
) -> None:
    """Process all files that have arrived since the last run, then stop.

    Every file is cleaned by itself. Output and progress are kept below ``root``.
    """
    rules, noise = rules_from(rules), noise_from(noise)

    def process(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, table: str) -> None:
            rows.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")

        before = spark.read.schema(PROGRESS).parquet(f"{root}/progress/batch={batch_id - 1}").first()[0] if batch_id else None
        before = F.lit(before).cast("timestamp_ntz")
        # One row per file of the batch, so this order is small.
        earlier = Window.orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        files = raw_files(batch).dropDuplicates(["source_file"]).withColumn("month", F.trunc("crawled_at", "month").cast("date"))
        newest = F.greatest(F.max("crawled_at").over(earlier), before)
        write(files.select("source_file", "crawled_at", "month", F.coalesce(newest >= _closes_at(grace_days), F.lit(False)).alias("late")), "files")
        files = spark.read.parquet(f"{root}/files/batch={batch_id}")

        cleaned = clean_listings(spread_lines(lines_of(files)), rules, noise, config, key=("source_file", *OFFER_KEY))
        rows = cleaned.join(files.drop("crawled_at"), "source_file").select("month", "brand", "source_file", "name", "seller", "new_money", "late")
        write(rows, "cleaned")
        rows = spark.read.parquet(f"{root}/cleaned/batch={batch_id}")
        write(rows.where("not late").groupBy("month", "brand").agg(F.count("*").alias("listings"), F.sum("new_money").alias("price_sum")), "parts")
        write(rows.where("late").drop("late"), "late")
        fs.delete_own(spark, f"{root}/cleaned/batch={batch_id}")

        progress = files.agg(F.greatest(F.max("crawled_at"), before).alias("crawled_at"))
        now = F.lit(progress.first()[0]).cast("timestamp_ntz")
        closing = (_closes_at(grace_days) <= now) & F.coalesce(_closes_at(grace_days) > before, F.lit(True))
        write(_averages(_stored(spark, root, "parts", PARTS).where(closing)), "published")
        write(progress, "progress")

    notices = spark.readStream.schema(ARRIVAL).option("maxFileAge", "3650d").option("maxFilesPerTrigger", str(max_arrival_files_per_batch)).parquet(arrivals)
    notices.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def late_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listings that came after their month had closed."""
    return _stored(spark, root, "late", LATE)


def monthly_market(spark: SparkSession, root: str, grace_days: int = 15) -> DataFrame:
    """Published months, open ones as they stand, and how many listings came too late."""
    now = _stored(spark, root, "progress", PROGRESS).agg(F.max("crawled_at")).first()[0]
    still_open = F.coalesce(_closes_at(grace_days) > F.lit(now).cast("timestamp_ntz"), F.lit(True))
    figures = _stored(spark, root, "published", PUBLISHED).unionByName(_averages(_stored(spark, root, "parts", PARTS).where(still_open)))
    late = late_listings(spark, root).groupBy("month", "brand").agg(F.count("*").alias("late_listings"))
    return figures.join(late, ["month", "brand"], "full").select(
        "month", "brand", F.coalesce("listings", F.lit(0)).alias("listings"), "avg_price", F.coalesce("late_listings", F.lit(0)).alias("late_listings")
    )
