"""Invariants of the results over the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_curated_prices_are_healed_and_in_range(spark, folder):
    out = jobs.clean_listings(spark, folder)
    bad = out.filter(
        F.col("old_money").isNull() | (F.col("old_money") < F.col("new_money"))
        | ~F.col("new_money").between(1000, 10000) | F.col("brand").isNull() | F.col("name").isNull()
        | F.col("reviews_rating_number").isNull()
    )
    assert bad.count() == 0


def test_category_counts_add_up(spark, folder):
    total = jobs.listing_explorer(spark, folder).count()
    for name in ("demand_distribution", "price_segment_counts", "price_histogram"):
        assert jobs.__dict__[name](spark, folder).agg(F.sum("count")).first()[0] == total, name
    shares = jobs.brand_summary(spark, folder).agg(F.sum("total_listings")).first()[0]
    assert shares == total


def test_funnel_never_grows_and_ends_at_the_curated_rows(spark, folder):
    rows = {r.stage: r.rows for r in jobs.cleaning_funnel(spark, folder).collect() if r.source_file is None}
    assert rows["dedup"] >= rows["noise"] >= rows["price"] >= rows["brand"]
    assert rows["brand"] == jobs.clean_listings(spark, folder).count()
    assert rows["dedup"] == jobs.dedup_offers(spark, folder).count()


def test_views_cover_the_table(spark, folder):
    listings = spark.read.parquet(f"{folder}/curated_listings.parquet")
    priced = listings.filter(F.col("new_money").isNotNull()).count()
    assert jobs.vw_price_buckets(spark, folder).agg(F.sum("total_listings")).first()[0] == priced
    by_file = jobs.brand_summary_by_file(spark, folder).groupBy("brand").agg(F.sum("total_listings").alias("n"))
    view = jobs.vw_brand_summary(spark, folder).select("brand", F.col("total_listings").alias("n"))
    assert by_file.exceptAll(view).count() == 0 and view.exceptAll(by_file).count() == 0
