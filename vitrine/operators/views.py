"""Summary views over the listings table, also usable by name from SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.market import price_band

VIEW_NAMES = ("vw_brand_summary", "vw_price_buckets", "vw_top_sellers")


def _mean_2(c: Column) -> Column:
    """Mean rounded to 2 decimals, halves away from zero; NULL without terms."""
    return F.round(F.avg(c), 2)


def _brand_measures() -> list[Column]:
    old, new = F.col("old_money"), F.col("new_money")
    discount = F.when(
        old.isNotNull() & new.isNotNull() & (old != 0), F.try_divide((old - new) * 100.0, old)
    )
    return [
        F.count(F.lit(1)).alias("total_listings"),
        _mean_2(new).alias("avg_price"),
        _mean_2(old).alias("avg_old_price"),
        _mean_2(F.col("reviews_rating_number")).alias("avg_rating"),
        _mean_2(discount).alias("avg_discount_pct"),
    ]


def vw_brand_summary(listings: DataFrame) -> DataFrame:
    """Per brand: listings and rounded mean price, old price, rating (unrated
    zeros included) and discount percentage; NULL brands left out."""
    return listings.filter(F.col("brand").isNotNull()).groupBy("brand").agg(*_brand_measures())


def brand_summary_by_file(listings: DataFrame) -> DataFrame:
    """The brand summary computed separately for every source file."""
    return (
        listings.filter(F.col("brand").isNotNull())
        .groupBy("source_file", "brand")
        .agg(*_brand_measures())
    )


def vw_price_buckets(listings: DataFrame) -> DataFrame:
    """Listings per 2000-real price band; empty bands have no row."""
    return (
        listings.filter(F.col("new_money").isNotNull())
        .groupBy(price_band("new_money").alias("price_bucket"))
        .agg(F.count(F.lit(1)).alias("total_listings"))
    )


def vw_top_sellers(listings: DataFrame) -> DataFrame:
    """Every seller with its listings and rounded mean price, largest first."""
    return (
        listings.filter(F.col("seller").isNotNull())
        .groupBy("seller")
        .agg(F.count(F.lit(1)).alias("total_listings"), _mean_2(F.col("new_money")).alias("avg_price"))
        .orderBy(F.desc("total_listings"), "seller")
    )


def register_views(listings: DataFrame) -> dict[str, DataFrame]:
    """(Re)create the three summary views over the given listings frame.

    The views are temporary views of the session, so ``spark.sql("SELECT *
    FROM vw_top_sellers")`` works; each call replaces the previous ones.
    """
    views = {
        "vw_brand_summary": vw_brand_summary(listings),
        "vw_price_buckets": vw_price_buckets(listings),
        "vw_top_sellers": vw_top_sellers(listings),
    }
    spark = listings.sparkSession
    for name, view in views.items():
        spark.catalog.dropTempView(name)
        view.createOrReplaceTempView(name)
    return views


def view_row_counts(listings: DataFrame) -> DataFrame:
    """Register the views and report how many rows each returns."""
    register_views(listings)
    spark = listings.sparkSession
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("view_name"), "n_rows")
        for name in VIEW_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
