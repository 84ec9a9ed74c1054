"""The hand-checked batch through cleaning, analysis and views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.golden import RUN_TS, golden_files, golden_lines
from vitrine.config import CleaningConfig
from vitrine.operators import analytics as A
from vitrine.operators import views as V
from vitrine.operators.cleaning import clean_listings, cleaning_funnel
from vitrine.operators.market import default_filtered, prepare_market

CONFIG = CleaningConfig(run_ts=RUN_TS)


@pytest.fixture(scope="module")
def curated(spark):
    return clean_listings(golden_lines(spark), config=CONFIG).cache()


def test_surviving_rows(curated):
    rows = {r._source: r for r in curated.collect()}
    assert sorted(rows) == ["u11", "u12", "u13", "u14", "u2", "u3", "u4"]
    assert rows["u2"].brand == "Apple" and rows["u2"].old_money == 8999.0
    assert rows["u3"].brand == "Lenovo" and rows["u3"].new_money == 2499.0
    assert rows["u3"].reviews_rating_number == 0.0
    assert rows["u4"].old_money == 1999.0
    assert rows["u11"].reviews_rating_number == 4.7
    assert rows["u12"].old_money == 3499.0 and rows["u12"].reviews_rating_number == 0.0
    assert rows["u13"].brand == "Asus"
    assert all(r._datetime == RUN_TS for r in rows.values())


def test_funnel(spark):
    funnel = cleaning_funnel(golden_files(spark), golden_lines(spark), config=CONFIG)
    got = {(r.stage, r.source_file): r.rows for r in funnel.collect()}
    assert got == {
        ("read", "notebooks_20240101_0900.jsonl"): 10, ("read", "notebooks_20240102_0900.jsonl"): 4,
        ("dedup", None): 13, ("noise", None): 11, ("price", None): 9, ("brand", None): 7,
    }


def test_kpis(curated):
    k = A.market_kpis(default_filtered(prepare_market(curated))).first()
    assert k.total_listings == 7
    assert k.avg_price == pytest.approx(4499.285714, rel=1e-6)
    assert k.avg_rating == pytest.approx(4.8)
    assert k.pct_discounted == pytest.approx(28.571429, rel=1e-6)
    assert k.high_traction_count == 4


def test_views(curated):
    brands = {r.brand: r for r in V.vw_brand_summary(curated).collect()}
    assert tuple(brands["Dell"])[1:] == (2, 3499.0, 3749.0, 2.35, 6.25)
    assert tuple(brands["Samsung"])[1:] == (1, 1000.0, 2000.0, 5.0, 50.0)
    bands = {r.price_bucket: r.total_listings for r in V.vw_price_buckets(curated).collect()}
    assert bands == {"Até R$2k": 2, "R$2k–4k": 3, "Acima R$8k": 2}
    sellers = [tuple(r) for r in V.vw_top_sellers(curated).collect()]
    assert sellers == [("Loja A", 3, 2332.67), ("Loja B", 2, 6249.0), ("Loja C", 1, 10000.0)]


def test_charts_and_insights(curated):
    frame = default_filtered(prepare_market(curated))
    assert [r["count"] for r in A.demand_distribution(frame).collect()] == [2, 1, 1, 1, 1, 1]
    segments = [(r.price_bucket, r["count"]) for r in A.price_segment_counts(frame).collect()]
    assert segments == [("Mid-range", 3), ("Budget", 2), ("Premium", 2)]
    insights = {r.kind: (r.value, r.n) for r in A.market_insights(frame).collect()}
    assert insights == {"brand": ("Dell", 2), "segment": ("Mid-range", 3), "demand": ("0-100", 2)}
    cluster = A.high_rating_cluster(frame).first()
    assert cluster.cluster_count == 3 and cluster.message is not None


def test_empty_batch_gives_empty_outputs(spark):
    empty = golden_lines(spark).limit(0)
    assert clean_listings(empty, config=CONFIG).count() == 0
    frame = default_filtered(prepare_market(clean_listings(empty, config=CONFIG)))
    assert [tuple(r) for r in A.market_insights(frame).collect()] == [
        ("none", None, 0, "No data available for insights.")]
    assert [r["count"] for r in A.demand_distribution(frame).collect()] == [0] * 6
    assert A.market_kpis(frame).first().avg_price == 0.0
    hist = A.price_histogram(frame).collect()
    assert len(hist) == 30 and sum(r["count"] for r in hist) == 0


def test_result_ignores_partitioning(spark, curated):
    lines = golden_lines(spark)
    shuffled = lines.repartition(7, F.rand(3))
    again = clean_listings(shuffled, config=CONFIG)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, curated.collect()))


def test_title_column_and_missing_brand_column(spark, curated):
    lines = golden_lines(spark).withColumnRenamed("name", "title").drop("brand")
    out = clean_listings(lines, config=CONFIG)
    urls = sorted(r._source for r in out.collect())
    # without page brand tags the titles decide: row 8's title names Dell
    assert urls == ["u11", "u12", "u13", "u14", "u2", "u3", "u4", "u8"]
