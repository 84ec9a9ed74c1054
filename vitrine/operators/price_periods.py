"""Spans of constant price, and distinct offers over any range of loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_periods(prices: DataFrame) -> DataFrame:
    """Per listing, the spans in which its price stayed the same.

    ``prices`` has one ``price`` per listing and file, with ``crawled_at``. A
    span begins with the crawl that first shows the price and ends when another
    price is seen (``valid_to``, NULL for the last span), so spans of a listing
    neither overlap nor leave gaps.
    """
    order = Window.partitionBy("listing").orderBy("crawled_at", "source_file")
    changed = F.coalesce(F.col("price") != F.lag("price").over(order), F.lit(True))
    numbered = prices.withColumn("changed", changed).withColumn("period", F.sum(F.col("changed").cast("int")).over(order))
    spans = numbered.groupBy("listing", "period").agg(
        F.first("price").alias("price"), F.min("crawled_at").alias("valid_from"), F.max("crawled_at").alias("last_seen"), F.count("*").alias("sightings")
    )
    until = F.lead("valid_from").over(Window.partitionBy("listing").orderBy("period"))
    return spans.select("listing", "period", "price", "valid_from", until.alias("valid_to"), "last_seen", "sightings")


def offer_sketches(listings: DataFrame, offer=("brand", "name", "seller")) -> DataFrame:
    """One distinct-count sketch of offers per load, a few kilobytes each."""
    return listings.groupBy(F.col("_datetime").alias("load")).agg(F.hll_sketch_agg(F.to_json(F.struct(*offer)), 14).alias("offers"))


def distinct_offers(sketches: DataFrame, period: str) -> DataFrame:
    """Distinct offers per ``period`` (``day``, ``month``, ``year``), from stored sketches alone.

    Estimates are within about 2.5 % of the exact number in 99 of 100 cases.
    ``so_far`` counts the offers of the period and all before it.
    """
    merged = sketches.groupBy(F.date_trunc(period, "load").cast("date").alias("period")).agg(F.count("*").alias("loads"), F.hll_union_agg("offers").alias("offers"))
    # One row per period, so the pairs of a period with the ones before it are few.
    earlier = merged.select(F.col("period").alias("_period"), F.col("offers").alias("_offers"))
    running = merged.join(earlier, F.col("_period") <= F.col("period")).groupBy("period").agg(F.hll_sketch_estimate(F.hll_union_agg("_offers")).alias("so_far"))
    return merged.join(running, "period").select("period", "loads", F.hll_sketch_estimate("offers").alias("distinct_offers"), "so_far")
