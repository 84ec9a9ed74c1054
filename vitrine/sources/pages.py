"""Stored search pages -> raw listing rows, next-page links and crawl health.

Each page is parsed once, inside Spark tasks, a few at a time
(:func:`parse_pages`); the page keeps its other columns in the JVM and gains
a ``has_next`` flag and an array of its cards (about fifty). Cards are then
exploded with their position, so the three outputs share one parse.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.config import PAGE_SIZE, RAW_FIELDS
from vitrine.schema import RAW_RECORD

PARSED_FIELDS = [
    T.StructField("has_next", T.BooleanType()),
    T.StructField("cards", T.ArrayType(RAW_RECORD)),
]


#: Pages parsed at a time, and about how many a task gets.
PAGES, TASK_PAGES = 32, 400


def parsing_tasks(pages: DataFrame) -> int:
    """The number of tasks that parse these pages.

    Spark sends a task many pages at once, up to all it has. Its memory stays
    the same for any number of pages if there are more tasks instead.
    """
    count = pages.select("page_id").count()
    return max(1 + count // TASK_PAGES, min(1 + count // PAGES, pages.sparkSession.sparkContext.defaultParallelism))


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from vitrine.sources.html_cards import parse_page

    for whole in batches:
        for at in range(0, whole.num_rows, PAGES):
            batch = whole.slice(at, PAGES)
            parsed = [parse_page(html) for html in batch.column("html").to_pylist()]
            cards = [card for _, found in parsed for card in found]
            fields = pa.StructArray.from_arrays([pa.array([c[f] for c in cards], pa.string()) for f in RAW_FIELDS], RAW_FIELDS)
            ends = list(accumulate((len(found) for _, found in parsed), initial=0))
            kept = [name for name in batch.schema.names if name != "html"]
            yield pa.record_batch(
                [*(batch.column(name) for name in kept), pa.array([p[0] for p in parsed], pa.bool_()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)],
                names=[*kept, "has_next", "cards"],
            )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``has_next`` and ``cards`` in place of ``html``.

    Parsing costs far more than moving a page, so the pages are first spread
    over the tasks by ``page_id``.
    """
    if pages.isStreaming:
        return parse_in_place(pages.repartition("page_id"))
    return parse_in_place(pages.repartition(parsing_tasks(pages), "page_id"))


def parse_in_place(pages: DataFrame) -> DataFrame:
    """As :func:`parse_pages`, keeping partitions and order.

    Parsing runs in ``mapInArrow``. Being an operator of
    its own, it also keeps Spark from moving filters on its results (such as
    "has a next button") below the spreading shuffle, which would parse every
    page a second time in the scan's few tasks.
    """
    kept = [f for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType(kept + PARSED_FIELDS)
    return pages.mapInArrow(_parse_batches, schema)


def cards_of(parsed: DataFrame) -> DataFrame:
    """One row per card: ``page_id``, 1-based ``card_pos`` and the fields."""
    # The outer form keeps Spark from inferring a "has cards" filter and
    # pushing a second parse of every page below the shuffle.
    exploded = parsed.select("page_id", F.posexplode_outer("cards").alias("_pos", "_card"))
    return exploded.filter(F.col("_pos").isNotNull()).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("card_pos"),
        *[F.col(f"_card.{f}").alias(f) for f in RAW_FIELDS],
    )


def extract_listing_cards(pages: DataFrame) -> DataFrame:
    """One raw listing row per product card of every stored page."""
    return cards_of(parse_pages(pages.select("page_id", "html")))


def next_pages_of(parsed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The next page to fetch for every page with an enabled next button.

    ``page`` is ``page_no`` (1 when missing); the next URL is the page URL up
    to its first ``_Desde_`` plus ``_Desde_{page_size * page + 1}_NoIndex_True``.
    """
    page = F.coalesce(F.col("page_no"), F.lit(1))
    base = F.when(F.instr("url", "_Desde_") > 0, F.substring_index("url", "_Desde_", 1)).otherwise(F.col("url"))
    offset = (F.lit(page_size) * page + 1).cast("long").cast("string")
    return parsed.filter(F.col("has_next")).select(
        "page_id", "crawl_id", (page + 1).cast("int").alias("next_page_no"),
        F.concat(base, F.lit("_Desde_"), offset, F.lit("_NoIndex_True")).alias("next_url"),
    )


def next_page_urls(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Next-page requests of the stored pages."""
    cols = ["page_id", "crawl_id", "url", "page_no", "html"]
    return next_pages_of(parse_pages(pages.select(*cols)), page_size)


def crawl_page_stats(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Per crawl: pages, failed fetches, pages without cards, cards and
    next-page links, with the crawl's raw file name."""
    parsed = parse_pages(pages.select("page_id", "crawl_id", "status", "html",
                                      F.col("html").isNull().alias("_no_html")))
    n_cards = F.size("cards")
    per_crawl = parsed.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("_no_html") | (F.col("status") != 200)).alias("failed"),
        F.count_if(~F.col("_no_html") & (n_cards == 0)).alias("empty"),
        F.sum(n_cards).cast("long").alias("cards"),
        F.count_if(F.col("has_next")).alias("next_links"),
    )
    names = files.groupBy("crawl_id").agg(F.min("source_file").alias("source_file"))
    return per_crawl.join(names, "crawl_id", "left").select(
        "crawl_id", "source_file", "pages", "failed", "empty", "cards", "next_links"
    )
