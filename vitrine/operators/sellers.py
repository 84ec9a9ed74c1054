"""The same product across sellers, links and retitled listings."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import strip_spaces
from vitrine.operators.components import connected_components
from vitrine.session import work_dir


def _composed(texts: pa.Array) -> pa.Array:
    return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def tidy_title(title: str) -> Column:
    """A title in composed Unicode form and lower case, with single spaces."""
    composed = F.arrow_udf(_composed, "string")(F.col(title).cast("string"))
    return F.trim(F.regexp_replace(F.lower(composed), r"(?U)\s+", " "))


def compare_sellers(listings: DataFrame) -> DataFrame:
    """What each seller asks for each product, next to the lowest price.

    Listings with the same link (without its parameters) or the same tidy title
    show one product, also through a chain of such listings. It is named by its
    smallest title. A seller's price is the lowest of the last file in which
    they offer the product. Listings without a seller still tie links and
    titles together, but give no row.
    """
    work_dir(listings.sparkSession)
    rows = listings.select(
        F.substring_index("_source", "?", 1).alias("link"), tidy_title("name").alias("title"),
        strip_spaces(F.col("seller")).alias("seller"), "source_file", F.col("new_money").alias("price"),
    ).checkpoint()
    # Titles sort before links, so the smallest node of a product is its smallest title.
    rows = rows.select(
        F.when(F.col("title") != "", F.concat(F.lit("0"), "title")).alias("title"),
        F.when(F.col("link") != "", F.concat(F.lit("1"), "link")).alias("link"), "seller", "source_file", "price",
    )
    found = connected_components(rows.select(F.col("title").alias("a"), F.col("link").alias("b")).dropna())

    last = F.max(F.struct("source_file", (-F.col("price")).alias("below"))).alias("last")
    offers = rows.where("seller <> ''").groupBy(F.coalesce("title", "link").alias("node"), "seller").agg(last)
    placed = offers.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")).where("component like '0%'")
    prices = placed.groupBy(F.expr("substring(component, 2)").alias("product"), "seller").agg(F.max("last").alias("last"))
    prices = prices.select("product", "seller", (-F.col("last.below")).alias("price"))
    lowest = prices.groupBy("product").agg(F.count("*").alias("sellers"), F.min("price").alias("lowest_price"))
    above = 100 * (F.col("price") - F.col("lowest_price")) / F.col("lowest_price")
    return prices.join(lowest, "product").select("product", "seller", "price", "sellers", "lowest_price", above.alias("above_lowest_pct"))
