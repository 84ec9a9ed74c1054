"""Title search, learned accessories, price periods and offer sketches, by brute force."""

from __future__ import annotations

import collections
import itertools
import math
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_price_history import prices_by_file
from vitrine import jobs
from vitrine.operators.price_periods import distinct_offers, offer_sketches
from vitrine.operators.title_search import build_title_index, search_titles


def words(text: str) -> list[str]:
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower()
    return ["".join(run) for ok, run in itertools.groupby(bare, lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") if ok]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_brute_force(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/curated_listings.parquet").select("name", "new_money").collect()
    prices = collections.defaultdict(list)
    for r in rows:
        prices[r.name].append(r.new_money)
    titles = {name: collections.Counter(words(name)) for name in prices if name is not None}
    held = collections.Counter(w for t in titles.values() for w in t)
    mean = sum(t.total() for t in titles.values()) / len(titles)
    expected = {}
    for text in jobs.EXAMPLE_SEARCHES:
        scores = []
        for name, t in titles.items():
            score = sum(
                math.log(1 + (len(titles) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * t[w] / (t[w] + 1.2 * (0.25 + 0.75 * t.total() / mean))
                for w in set(words(text)) if w in t
            )
            scores.append((-round(score, 6), name))
        for rank, (score, name) in enumerate(sorted(scores)[:10], 1):
            if score < 0:
                known = [p for p in prices[name] if p is not None]
                expected[text, rank] = (name, pytest.approx(-score, abs=1e-6), len(prices[name]), min(known, default=None))
    got = {(r.search_text, r.rank): tuple(r)[2:] for r in jobs.search_listings(spark, data_dir(folder)).collect()}
    assert got == expected


def test_search_of_made_up_titles(spark, tmp_path):
    titles = [("Câmera É", 5.0), ("camera e", None), ("camera e", 3.0), (None, 1.0), ("", 2.0), ("…", 2.0)]
    build_title_index(spark.createDataFrame(titles, "name string, new_money double"), f"{tmp_path}/index")
    found = search_titles(spark, f"{tmp_path}/index", ["CÂMERA", "nothing", ""]).collect()
    assert [(r.search_text, r["rank"], r.name, r.listings, r.lowest_price) for r in sorted(found, key=lambda r: r["rank"])] == [
        ("CÂMERA", 1, "Câmera É", 1, 5.0), ("CÂMERA", 2, "camera e", 2, 3.0),
    ]


def test_learned_accessories_beat_the_terms(spark):
    d = data_dir("sf0.01")
    price = jobs.parse_brl_price_job(spark, d).select("source_file", "line_no", F.col("new_money").alias("price"))
    rows = jobs.separate_accessories(spark, d).join(price, ["source_file", "line_no"]).collect()
    wrong, labelled, verdicts = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert verdicts.setdefault(r.name, r.is_laptop) == r.is_laptop
        laptop = r.price is not None and 1000 <= r.price <= 10000
        if laptop or (r.price is not None and r.price < 500):
            labelled[laptop] += 1
            wrong["terms", laptop] += r.kept_by_terms != laptop
            wrong["learned", laptop] += r.is_laptop != laptop
    error = {way: sum(wrong[way, kind] / labelled[kind] for kind in (True, False)) / 2 for way in ("terms", "learned")}
    assert error["learned"] <= 0.05 < error["terms"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_cover_the_price_history(spark, folder):
    files, history = prices_by_file(spark, data_dir(folder))
    expected = set()
    for listing, seen in history.items():
        spans = [list(span) for _, span in itertools.groupby(seen, lambda s: s[1])]
        starts = [files[span[0][0]].crawled_at for span in spans]
        for k, span in enumerate(spans):
            expected.add((listing, k + 1, span[0][1], starts[k], starts[k + 1] if k + 1 < len(spans) else None, files[span[-1][0]].crawled_at, len(span)))
    rows = jobs.price_periods(spark, data_dir(folder)).where("listing <> ''").collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_sketches_count_offers_of_any_period(spark):
    listings = spark.range(30_000).selectExpr(
        "'b' as brand", "cast(id % 9000 as string) as name", "if(id % 3 = 0, null, 's') as seller",
        "cast(timestamp_ntz'2025-01-15' + make_interval(0, cast(id div 10000 as int)) as timestamp_ntz) as _datetime",
    )
    rows = distinct_offers(offer_sketches(listings), "month").orderBy("period").collect()
    offers = [{(i % 9000, i % 3 == 0) for i in range(k * 10_000, (k + 1) * 10_000)} for k in range(3)]
    assert [r.loads for r in rows] == [1, 1, 1]
    for k, r in enumerate(rows):
        assert r.distinct_offers == pytest.approx(len(offers[k]), rel=0.025)
        assert r.so_far == pytest.approx(len(set.union(*offers[: k + 1])), rel=0.025)
