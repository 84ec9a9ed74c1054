"""Incrementally kept views equal views built anew."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine import jobs
from vitrine.operators.views import vw_brand_summary, vw_price_buckets, vw_top_sellers
from vitrine.plans.view_refresh import SummaryViews, offer_changes

OFFER = ("brand", "name", "seller")


def test_views_equal_a_full_rebuild_after_ten_loads(spark, tmp_path):
    """The stored listings, spread over ten loads; a later load replaces the offers it holds."""
    stored = spark.read.parquet(f"{data_dir('odd')}/curated_listings.parquet")
    loads = [dt.datetime(2025, 1, k + 1) for k in range(10)]
    rows = [{**r.asDict(), "_datetime": loads[k * k % 10]} for k, r in enumerate(sorted(stored.collect(), key=str))]
    rows += [{**r, "new_money": 1234.56, "_datetime": loads[9]} for r in rows[::3]]
    listings = spark.createDataFrame([tuple(r.values()) for r in rows], stored.schema)
    views, changes = SummaryViews(spark, str(tmp_path)), offer_changes(listings).cache()
    for load in loads:
        views.refresh(changes.where(F.col("load") == F.lit(load)))
    changes.unpersist()

    latest = {}
    for r in rows:
        key = tuple(r[c] for c in OFFER)
        latest[key] = max(latest.get(key, r["_datetime"]), r["_datetime"])
    current = spark.createDataFrame([tuple(r.values()) for r in rows if r["_datetime"] == latest[tuple(r[c] for c in OFFER)]], stored.schema)
    assert 0 < current.count() < len(rows)
    assert_views_equal(current, views.summary())


def test_refresh_job(spark):
    listings = spark.read.parquet(f"{data_dir('sf0.01')}/curated_listings.parquet")
    latest = listings.groupBy(*OFFER).agg(F.max("_datetime").alias("_datetime")).collect()
    assert len({r._datetime for r in latest}) == 1  # a single load: every row is current
    assert_views_equal(listings, jobs.refresh_views_by_change(spark, data_dir("sf0.01")))


def assert_views_equal(current, summary) -> None:
    got, n = {(r.view, r.key): r for r in summary.collect()}, 0
    for view, build in (("vw_brand_summary", vw_brand_summary), ("vw_price_buckets", vw_price_buckets), ("vw_top_sellers", vw_top_sellers)):
        for r in build(current).collect():
            found, n = got[view, r[0]], n + 1
            for column in r.asDict():
                if column not in ("brand", "seller", "price_bucket"):
                    assert found[column] == (r[column] if r[column] is None else pytest.approx(r[column], abs=0.0101)), (r, column)
    assert n == len(got)


def test_an_offer_that_goes_leaves_nothing_behind(spark, tmp_path):
    rows = [("A", "x", "s", 0.1 * k, 0.3, 4.7) for k in range(1, 50)]  # made up
    frame = spark.createDataFrame(rows, "brand string, name string, seller string, new_money double, old_money double, reviews_rating_number double")
    views = SummaryViews(spark, str(tmp_path))
    for change in (1, 1, -1, -1):
        views.refresh(frame.selectExpr("*", f"{change} as change"))
    assert views.summary().isEmpty()
    assert offer_changes(spark.createDataFrame([], "brand string, name string, seller string, _datetime timestamp_ntz")).isEmpty()
