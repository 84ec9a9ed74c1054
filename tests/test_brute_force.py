"""Queries without an SQL statement, checked against brute-force versions
computed on the driver from the whole (small) test tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine import jobs
from vitrine.operators.numbering import number_rows
from vitrine.schema import CURATED_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_bucketed_numbering_equals_plain_row_number(spark, folder):
    lines = spark.read.parquet(os.path.join(folder, "raw_listings.parquet")).select("source_file", "line_no")
    small = number_rows(lines, "source_file", "line_no", "n", bucket_size=97)
    plain = lines.withColumn("n", F.row_number().over(Window.orderBy("source_file", "line_no")).cast("long"))
    assert small.exceptAll(plain).count() == 0 and plain.exceptAll(small).count() == 0


def test_sort_positions_follow_the_order(spark, folder):
    out = jobs.sort_listings(spark, folder).collect()
    assert sorted(r.pos for r in out) == list(range(1, len(out) + 1))
    key = lambda r: tuple((v is not None, v if v is not None else 0) for v in (r[c] for c in CURATED_COLUMNS))
    by_pos = sorted(out, key=lambda r: r.pos)
    assert all(key(a) <= key(b) for a, b in zip(by_pos, by_pos[1:]))


def test_approx_quantiles_within_rank_error(spark, folder):
    got = {r.brand: r for r in jobs.approx_price_quantiles_by_brand(spark, folder).collect()}
    prices = {}
    for r in spark.read.parquet(os.path.join(folder, "curated_listings.parquet")).collect():
        if r.brand is not None and r.new_money is not None:
            prices.setdefault(r.brand, []).append(r.new_money)
    assert set(got) == set(prices)
    for brand, values in prices.items():
        values.sort()
        n = len(values)
        row = got[brand]
        assert row.n == n
        qs = [row.p10, row.p25, row.p50, row.p75, row.p90]
        assert qs == sorted(qs)
        for q, v in zip((0.1, 0.25, 0.5, 0.75, 0.9), qs):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_histogram_counts(spark, folder):
    frame = jobs.listing_explorer(spark, folder).select("price").collect()
    prices = np.array([r.price for r in frame])
    hist = jobs.price_histogram(spark, folder).orderBy("bin").collect()
    assert [r.bin for r in hist] == list(range(1, 31))
    assert sum(r["count"] for r in hist) == len(prices)
    lo0, hi0 = prices.min(), prices.max()
    width = (hi0 - lo0) / 30
    expected = np.minimum(np.floor((prices - lo0) / width).astype(int) + 1, 30)
    assert [r["count"] for r in hist] == [int((expected == b).sum()) for b in range(1, 31)]
    assert hist[0].lo == lo0 and hist[-1].hi == hi0


def test_rating_box_statistics(spark, folder):
    rows = jobs.price_demand_points(spark, folder).collect()
    frame = jobs.market_landscape(spark, folder).collect()
    assert len(rows) == len(frame)
    by_level = {}
    for r in frame:
        by_level.setdefault(r.demand_level, []).append(r.rating)
    stats = {r.demand_level: r for r in jobs.rating_by_demand(spark, folder).collect()}
    assert set(stats) == set(by_level)
    for level, ratings in by_level.items():
        arr = np.array(ratings)
        q1, med, q3 = np.quantile(arr, [0.25, 0.5, 0.75])
        s = stats[level]
        assert s.n == len(arr)
        assert (s.q1, s.median, s.q3) == pytest.approx((q1, med, q3))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert s.lower_whisker == arr[arr >= lo].min() and s.upper_whisker == arr[arr <= hi].max()
        assert s.n_outliers == int(((arr < lo) | (arr > hi)).sum())


def test_snapshot_lines_follow_fetch_order(spark):
    d = data_dir("sf0.01")
    back = jobs.write_raw_snapshot(spark, d)
    pages = spark.read.parquet(os.path.join(d, "search_pages.parquet"))
    cards = jobs.extract_listing_cards(spark, d)
    crawls = spark.read.parquet(os.path.join(d, "crawl_files.parquet")).groupBy("crawl_id").agg(
        F.min("crawled_at").alias("crawled_at"))
    order = Window.partitionBy("source_file").orderBy("fetched_at", "page_id", "card_pos")
    brute = (
        cards.join(pages.select("page_id", "crawl_id", "fetched_at"), "page_id")
        .join(crawls, "crawl_id")
        .withColumn("source_file", F.concat(F.lit("notebooks_"), F.date_format("crawled_at", "yyyyMMdd_HHmm"),
                                            F.lit(".jsonl")))
        .withColumn("line_no", F.row_number().over(order).cast("long"))
        .select(*back.columns)
    )
    assert back.count() == brute.count()
    assert back.exceptAll(brute).count() == 0


def test_crawl_to_curated_equals_cleaning_of_the_snapshot(spark):
    from vitrine.functions.rules import BrandRules, NoiseTerms
    from vitrine.operators.cleaning import clean_listings

    d = data_dir("sf0.01")
    out = jobs.crawl_to_curated(spark, d)
    assert out.columns == list(CURATED_COLUMNS)
    pages = spark.read.parquet(os.path.join(d, "search_pages.parquet"))
    crawls = spark.read.parquet(os.path.join(d, "crawl_files.parquet")).groupBy("crawl_id").agg(
        F.min("crawled_at").alias("crawled_at"))
    order = Window.partitionBy("source_file").orderBy("fetched_at", "page_id", "card_pos")
    lines = (
        jobs.extract_listing_cards(spark, d)
        .join(pages.select("page_id", "crawl_id", "fetched_at"), "page_id")
        .join(crawls, "crawl_id")
        .withColumn("source_file", F.concat(F.lit("notebooks_"), F.date_format("crawled_at", "yyyyMMdd_HHmm"),
                                            F.lit(".jsonl")))
        .withColumn("line_no", F.row_number().over(order).cast("long"))
    )
    rules = BrandRules.from_table(spark.read.parquet(os.path.join(d, "brand_rules.parquet")))
    noise = NoiseTerms.from_table(spark.read.parquet(os.path.join(d, "noise_terms.parquet")))
    brute = clean_listings(lines, rules, noise, jobs.FIXED_CONFIG)
    assert out.count() == brute.count() > 0
    assert out.exceptAll(brute).count() == 0


def test_sort_positions_split_a_block_of_identical_rows(spark):
    from vitrine.operators.numbering import positions_by_sort

    # made-up rows: one value repeated 3000 times next to a few others
    rows = [("same",)] * 3000 + [("a",), ("z",), (None,)]
    df = spark.createDataFrame(rows, "name string").repartition(4)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the small test data in many partitions
    try:
        out = positions_by_sort(df, [F.col("name").asc_nulls_first()], "pos")
        got = sorted((r.pos, r.name) for r in out.collect())
        same_parts = out.filter(F.col("name") == "same").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(key, old)
    assert [p for p, _ in got] == list(range(1, 3004))
    assert [n for _, n in got][:2] == [None, "a"] and got[-1][1] == "z"
    assert same_parts > 1
