"""Prices of listings over time: what each one cost, and when that was known.

A listing is its link without parameters. It has one price per raw file, so its
history has at most as many rows as there are files, however often it is shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_brl_price
from vitrine.session import run_dir

PRICE_MIN, PRICE_MAX = 1000.0, 10000.0


def listing_link(url: str) -> Column:
    """A link up to its first ``?``; NULL if nothing is left."""
    return F.nullif(F.substring_index(url, "?", 1), F.lit(""))


def file_prices(lines: DataFrame, files: DataFrame, price_min: float = PRICE_MIN, price_max: float = PRICE_MAX) -> DataFrame:
    """``price`` and crossed-out ``old_price`` of each listing in each file.

    They come from the listing's last line there with a plausible price.
    """
    rows = lines.select(
        "source_file", "line_no", F.substring_index("url", "?", 1).alias("listing"),
        parse_brl_price("new_money").alias("price"), parse_brl_price("old_money").alias("old_price"),
    ).where(F.col("listing").isNotNull() & F.col("price").between(price_min, price_max))
    last = rows.groupBy("source_file", "listing").agg(F.max_by(F.struct("price", "old_price"), "line_no").alias("last"))
    return last.join(files.select("source_file", "crawled_at", "landed_at"), "source_file").select(
        "listing", "source_file", "crawled_at", "landed_at", "last.price", "last.old_price"
    )


def latest_known(events: DataFrame, facts: DataFrame, key: str, at: str, fact: str) -> DataFrame:
    """``events`` with the greatest ``fact`` of the same ``key`` up to each event's time.

    Both frames have ``key`` and ``at``; a fact of the same moment counts. Facts
    and events of a key are read in time order day by day, and the days before
    are added as one fact each, so a key that holds a large part of all rows is
    spread over as many tasks as it has days. All rows are stored first, since
    they are read twice and events may be costly to come by.
    """
    columns = [c for c in events.columns if c not in (key, at)]
    rows = events.select(key, at, F.struct(*columns).alias("_event")).unionByName(facts.select(key, at, fact), allowMissingColumns=True)
    path = run_dir(events.sparkSession, "events-and-facts")
    rows.withColumn("_day", F.to_date(at)).write.parquet(path)
    rows = events.sparkSession.read.parquet(path)
    so_far = Window.partitionBy(key, "_day").orderBy(at, F.col("_event").isNotNull())
    today = rows.withColumn("_today", F.max(fact).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = rows.groupBy(key, "_day").agg(F.max(fact).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(key, "_day", F.max("_last").over(earlier).alias("_before"))
    return today.where("_event is not null").join(before, [key, "_day"]).select(
        key, at, "_event.*", F.greatest("_today", "_before").alias(fact)
    )


def price_at_fetch(cards: DataFrame, pages: DataFrame, prices: DataFrame, price_min: float = PRICE_MIN, price_max: float = PRICE_MAX) -> DataFrame:
    """Each card's price next to the one last known when its page was fetched.

    ``prices`` are those of :func:`file_prices`. A file is known from its
    landing on; of the known ones that have a price for the listing, the latest
    crawl counts, then the last file name. Cards without a link are left out.
    """
    price = parse_brl_price("new_money")
    shown = cards.select("page_id", "card_pos", listing_link("url").alias("listing"), F.when(price.between(price_min, price_max), price).alias("page_price"))
    shown = shown.where("listing is not null").join(pages.select("page_id", F.col("fetched_at").alias("at")), "page_id")
    facts = prices.select("listing", F.col("landed_at").alias("at"), F.struct("crawled_at", "source_file", "price").alias("known"))
    found = latest_known(shown, facts, "listing", "at", "known").select(
        "page_id", "card_pos", "listing", "page_price", F.col("known.price").alias("known_price"), F.col("known.source_file").alias("known_file")
    )
    return found.withColumn("change_pct", 100 * (F.col("page_price") - F.col("known_price")) / F.col("known_price"))


def verify_discounts(prices: DataFrame, price_max: float = PRICE_MAX) -> DataFrame:
    """Crossed-out prices against what the listing cost in earlier crawls.

    A discount is ``genuine`` if the listing was once at least that expensive,
    ``inflated`` if it never was, and ``unknown`` at its first sighting.
    """
    earlier = Window.partitionBy("listing").orderBy("crawled_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    rows = prices.where("listing <> ''").withColumns({
        "lowest_before": F.min("price").over(earlier), "highest_before": F.max("price").over(earlier),
    }).where((F.col("old_price") > F.col("price")) & (F.col("old_price") <= price_max))
    highest, price, old = F.col("highest_before"), F.col("price"), F.col("old_price")
    return rows.select(
        "listing", "source_file", "price", "old_price", "lowest_before", "highest_before",
        F.when(highest.isNull(), "unknown").when(highest >= old, "genuine").otherwise("inflated").alias("verdict"),
        (100 * (old - price) / old).alias("claimed_pct"),
        F.when(highest.isNotNull(), F.greatest(100 * (highest - price) / highest, F.lit(0.0))).alias("real_pct"),
    )
