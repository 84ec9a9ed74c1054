"""Memory and storage sizes in listing titles, and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A number with its unit, not glued to other letters or digits and not the end of a decimal number.
SIZE = r"(?i)(?<![\p{L}\p{Nd}.,])[0-9]{1,4} ?[GT]B(?![\p{L}\p{Nd}])"
MOST_MEMORY_GB = 64


def read_configuration(listings: DataFrame) -> DataFrame:
    """``listings`` with ``memory_gb`` and ``storage_gb``, read from the name.

    Storage is the largest size. Memory is the largest one below it that is at
    most 64 GB. Either is NULL if the name does not tell.
    """
    number = "cast(regexp_extract(s, '[0-9]+', 0) as int) * if(upper(s) like '%T%', 1024, 1)"
    sizes = listings.withColumn("_sizes", F.regexp_extract_all("name", F.lit(SIZE), F.lit(0)))
    sizes = sizes.withColumn("_sizes", F.expr(f"transform(_sizes, s -> {number})")).withColumn("storage_gb", F.expr("array_max(_sizes)"))
    return sizes.withColumn("memory_gb", F.expr(f"array_max(filter(_sizes, s -> s <= {MOST_MEMORY_GB} and s < storage_gb))")).drop("_sizes")


def price_by_configuration(listings: DataFrame) -> DataFrame:
    """Median price of each brand's listings per configuration, next to that of all brands.

    Medians count rows per distinct price before anything is shuffled, so a
    popular configuration costs no more than it has different prices.
    """
    rows = read_configuration(listings.select("name", "brand", "new_money")).drop("name").dropna()
    configuration = ["memory_gb", "storage_gb"]
    brands = rows.groupBy(*configuration, "brand").agg(F.count("*").alias("listings"), F.median("new_money").alias("median_price"))
    market = rows.groupBy(*configuration).agg(F.median("new_money").alias("market_price"))
    above = F.try_divide(100 * (F.col("median_price") - F.col("market_price")), "market_price")
    return brands.join(market, configuration).select(*configuration, "brand", "listings", "median_price", "market_price", above.alias("above_market_pct"))
