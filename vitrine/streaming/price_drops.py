"""Price drops, reported while raw files land.

The stream reads arrival notices (see :mod:`vitrine.streaming.landing`). Each
micro-batch compares the prices of its files with the ones remembered, writes
the drops and then the prices to remember, both under the batch's id. A batch
repeated after a failure starts from the same remembered prices and overwrites
its own output, so a restart neither repeats nor loses a drop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.prices import file_prices
from vitrine.sources import fs
from vitrine.sources.raw import raw_files
from vitrine.streaming.landing import ARRIVAL

DROP = "listing string, source_file string, previous_file string, previous_price double, price double, drop_pct double"
REMEMBERED = "listing string, source_file string, crawled_at timestamp_ntz, landed_at timestamp_ntz, price double"


def follow_prices(remembered: DataFrame, arrived: DataFrame) -> DataFrame:
    """Remembered and arrived prices in landing order, each with the one before it.

    A price from an earlier crawl than one already seen is stale and left out.
    ``latest`` marks the price to remember. A listing has one row per file.
    """
    rows = remembered.withColumn("new", F.lit(False)).unionByName(arrived.withColumn("new", F.lit(True)))
    order = Window.partitionBy("listing").orderBy("new", "landed_at", "source_file")
    newest = F.max("crawled_at").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fresh = rows.withColumn("newest", newest).where("crawled_at = newest").drop("newest")
    return fresh.select(
        "*", F.lag("source_file").over(order).alias("previous_file"), F.lag("price").over(order).alias("previous_price"),
        F.lead("source_file").over(order).isNull().alias("latest"),
    )


def watch_price_drops(
    spark: SparkSession,
    arrivals: str,
    root: str,
    lines_of: Callable[[DataFrame], DataFrame],
    min_drop_pct: float = 5.0,
    price_min: float = 1000.0,
    price_max: float = 10000.0,
    max_arrival_files_per_batch: int = 1000,
) -> None:
    """Report the drops in all files that have arrived since the last run, then stop.

    ``lines_of(files)`` returns the raw lines of files. Output, remembered
    prices and progress are kept below ``root``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        files = raw_files(batch).dropDuplicates(["source_file"])
        before = f"{root}/prices/batch={batch_id - 1}"
        remembered = spark.read.schema(REMEMBERED).parquet(before) if batch_id else spark.createDataFrame([], REMEMBERED)
        followed = f"{root}/followed/batch={batch_id}"
        follow_prices(remembered, file_prices(lines_of(files), files, price_min, price_max).drop("old_price")).write.mode("overwrite").parquet(followed)
        prices = spark.read.parquet(followed)
        drop = 100 * (F.col("previous_price") - F.col("price")) / F.col("previous_price")
        drops = prices.where("new and previous_price is not null").withColumn("drop_pct", drop).where(F.col("drop_pct") >= min_drop_pct)
        drops.select("listing", "source_file", "previous_file", "previous_price", "price", "drop_pct").write.mode("overwrite").parquet(f"{root}/drops/batch={batch_id}")
        prices.where("latest").select("listing", "source_file", "crawled_at", "landed_at", "price").write.mode("overwrite").parquet(f"{root}/prices/batch={batch_id}")

    notices = spark.readStream.schema(ARRIVAL).option("maxFileAge", "3650d").option("maxFilesPerTrigger", str(max_arrival_files_per_batch)).parquet(arrivals)
    notices.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def price_drops(spark: SparkSession, root: str) -> DataFrame:
    """All drops reported so far."""
    if not fs.exists(spark, f"{root}/drops"):
        return spark.createDataFrame([], DROP)
    return spark.read.schema(DROP).parquet(f"{root}/drops/batch=*")
