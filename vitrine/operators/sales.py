"""Units and revenue sold between crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.market import sales_estimate


def followed_listings(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, brand and ``link``: price and ``units`` sold since its latest earlier file.

    ``listings`` are cleaned file by file; ``files`` has the crawl time of each
    file. The sales count that a listing shows only grows, so its growth is what
    was sold meanwhile. A listing seen for the first time (``before`` is NULL),
    or with a smaller count than before, sold nothing.
    """
    shown = listings.where("_source is not null and startswith(sales_bucket, '+')")
    seen = shown.groupBy("source_file", "brand", F.substring_index("_source", "?", 1).alias("link")).agg(
        F.max(sales_estimate("sales_bucket")).alias("sold"), F.min("new_money").alias("price")
    )
    own = Window.partitionBy("brand", "link").orderBy("crawled_at", "source_file")
    followed = seen.join(files.select("source_file", "crawled_at"), "source_file").withColumns({
        "before": F.lag("sold").over(own), "price_before": F.lag("price").over(own), "crawled_before": F.lag("crawled_at").over(own),
    })
    units = F.greatest(F.col("sold") - F.col("before"), F.lit(0.0))
    return followed.withColumn("units", F.when(F.col("before").isNull(), 0.0).otherwise(units))


def sales_between_crawls(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and brand, what was sold since the listings were last seen."""
    sums = followed_listings(listings, files).groupBy("source_file", "brand").agg(
        F.count("*").alias("listings"), F.count("before").alias("followed"),
        F.sum("units").alias("units_sold"), F.sum(F.col("units") * F.col("price")).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy("source_file"))
    return sums.withColumn("revenue_share_pct", F.when(total > 0, 100 * F.col("revenue") / total).otherwise(0.0))


def price_cut_effect(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Sales of listings per brand while their price was cut, kept or raised.

    A period lasts from one file that holds a listing to the next one.
    """
    price, before = F.col("price"), F.col("price_before")
    move = F.when(price < before, "cut").when(price > before, "raised").otherwise("kept")
    days = F.expr("timestampdiff(MICROSECOND, crawled_before, crawled_at)") / 86_400_000_000
    return followed_listings(listings, files).where("before is not null").groupBy("brand", move.alias("move")).agg(
        F.count("*").alias("periods"), (100 * F.count_if(F.col("units") > 0) / F.count("*")).alias("selling_pct"),
        F.sum("units").alias("units_sold"), F.try_divide(F.sum("units"), F.sum(days)).alias("units_per_day"),
    )
