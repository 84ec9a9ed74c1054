"""Raw snapshots: a crawl's extracted cards written as its JSON-lines file.

Each crawl is one snapshot named ``notebooks_YYYYmmdd_HHMM.jsonl`` after the
crawl's start minute. Spark writes it as a folder of part files: the cards are
range-partitioned in line order, so one large crawl is written by several
tasks whose part files, read in name order, give the lines in order. Writing
a crawl again replaces just that crawl's folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import RAW_FIELDS
from vitrine.sources.pages import parse_in_place, parsing_tasks
from vitrine.sources.raw import read_raw_folder

LINE_ORDER = ("source_file", "fetched_at", "page_id", "card_pos")


def snapshot_name(crawled_at: Column | str) -> Column:
    """``notebooks_YYYYmmdd_HHMM.jsonl`` of a crawl start time."""
    ts = F.col(crawled_at) if isinstance(crawled_at, str) else crawled_at
    return F.concat(F.lit("notebooks_"), F.date_format(ts, "yyyyMMdd_HHmm"), F.lit(".jsonl"))


def crawl_cards(pages: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """Cards of every page with the snapshot they belong to.

    Pages of crawls missing from ``crawl_files`` are left out. The pages are
    put in the order of their lines before they are parsed, so every page is
    parsed once and its cards stay where they are.
    """
    crawls = crawl_files.groupBy("crawl_id").agg(F.min("crawled_at").alias("crawled_at"))
    named = pages.join(crawls, "crawl_id").select(snapshot_name("crawled_at").alias("source_file"), "fetched_at", "page_id", "html")
    order = LINE_ORDER[:3]
    parsed = parse_in_place(named.repartitionByRange(parsing_tasks(pages), *order).sortWithinPartitions(*order))
    cards = parsed.select(*order, F.posexplode_outer("cards").alias("_pos", "_card")).filter(F.col("_pos").isNotNull())
    return cards.select(*order, (F.col("_pos") + 1).cast("int").alias("card_pos"), *[F.col(f"_card.{f}").alias(f) for f in RAW_FIELDS])


def write_raw_snapshot(cards: DataFrame, root: str) -> None:
    """Write each crawl's cards (see :func:`crawl_cards`) as its snapshot under ``root``.

    All eight fields are written on every line, NULL as ``null``; a crawl
    already present under ``root`` is overwritten, others are kept.
    """
    order = [F.col(c) for c in LINE_ORDER]
    (
        cards.sortWithinPartitions(*order)
        .select(*RAW_FIELDS, "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .partitionBy("source_file")
        .json(root)
    )


def read_raw_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read snapshots back as raw lines ``(source_file, line_no, fields)``."""
    return read_raw_folder(spark, root)
