"""Seller comparison, sales between crawls, suggested prices and the recheck, by brute force."""

from __future__ import annotations

import collections
import re
import statistics
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine import jobs
from vitrine.plans.recheck import recheck_listings
from vitrine.sources.store import ListingStore

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def units(text: str) -> float:
    digits = re.search("[0-9]+", text.lower())
    return (float(digits[0]) if digits else 0.0) * (1000 if "mil" in text.lower() or "k" in text.lower() else 1)


@FOLDERS
def test_sellers_of_the_same_product(spark, folder):
    rows = jobs.clean_listings(spark, data_dir(folder)).collect()
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    keys = []
    for r in rows:
        title = " ".join(unicodedata.normalize("NFC", r.name).lower().split())
        own = [k for k in (("t", title), ("u", (r._source or "").split("?")[0])) if k[1]]
        keys.append(own)
        for k in own:
            parent[root(k)] = root(own[0])
    titles = collections.defaultdict(list)
    for kind, text in list(parent):
        if kind == "t":
            titles[root((kind, text))].append(text)
    asked = collections.defaultdict(list)
    for r, own in zip(rows, keys):
        if own and titles[root(own[0])] and (r.seller or "").strip():
            asked[min(titles[root(own[0])]), r.seller.strip()].append((r.source_file, -r.new_money))
    prices = {k: -max(v)[1] for k, v in asked.items()}
    by_product = collections.defaultdict(list)
    for (product, _), price in prices.items():
        by_product[product].append(price)
    got = {(r.product, r.seller): (r.price, r.sellers, r.lowest_price) for r in jobs.compare_sellers(spark, data_dir(folder)).collect()}
    assert got == {k: (p, len(by_product[k[0]]), min(by_product[k[0]])) for k, p in prices.items()}


@FOLDERS
def test_sales_between_crawls(spark, folder):
    d = data_dir(folder)
    crawled = {r.source_file: r.crawled_at for r in spark.read.parquet(f"{d}/crawl_files.parquet").collect()}
    lines = jobs.read_raw_listings(spark, d).cache()
    t = jobs._tables(spark, d)
    rules, noise = jobs._rules(t), jobs._noise(t)
    seen, expected = {}, {}
    # Cleaning file by file takes long, so only the first twelve crawls are compared.
    files = sorted((f for f in crawled if f.endswith(".jsonl")), key=lambda f: (crawled[f], f))
    cleaned = collections.defaultdict(list)
    for f in files[:12]:
        cleaned[f] = jobs.C.clean_listings(lines.where(F.col("source_file") == f), rules, noise, jobs.FIXED_CONFIG).collect()
    lines.unpersist()
    for f in files[:12]:
        here = collections.defaultdict(list)
        for r in cleaned[f]:
            if r._source is not None and (r.sales_bucket or "").startswith("+"):
                here[r.brand, r._source.split("?")[0]].append((units(r.sales_bucket), r.new_money))
        sums = collections.defaultdict(lambda: [0, 0, 0.0, 0.0])
        for key, shown in here.items():
            sold, price = max(s for s, _ in shown), min(p for _, p in shown)
            more = max(0.0, sold - seen[key]) if key in seen else 0.0
            for k, v in enumerate((1, key in seen, more, more * price)):
                sums[key[0]][k] += v
            seen[key] = sold
        total = sum(s[3] for s in sums.values())
        for brand, s in sums.items():
            expected[f, brand] = (*s[:3], pytest.approx(s[3]), pytest.approx(100 * s[3] / total if total else 0.0))
    got = {(r.source_file, r.brand): tuple(r)[2:] for r in jobs.sales_between_crawls(spark, d).collect() if r.source_file in files[:12]}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_prices(spark, folder):
    rows = jobs.suggest_prices(spark, data_dir(folder)).collect()
    assert len(rows) == spark.read.parquet(f"{data_dir(folder)}/curated_listings.parquet").count()
    known, alike = collections.defaultdict(list), {}
    for r in rows:
        half = len(r.name) % 2
        assert r.suggested_price > 0
        assert alike.setdefault((half, r.brand, r.rating, r.demand_level), r.suggested_price) == r.suggested_price
        if r.price is not None:
            known[half, r.brand].append(r.price)
            known[half].append(r.price)
    medians = {k: statistics.median(v) for k, v in known.items()}
    priced = [r for r in rows if r.price is not None]
    plain = sum(abs(r.price - medians.get((1 - len(r.name) % 2, r.brand), medians[1 - len(r.name) % 2])) for r in priced)
    if len(priced) >= 1000:
        assert sum(abs(r.price - r.suggested_price) for r in priced) <= 1.05 * plain


@FOLDERS
def test_recheck_keeps_every_row_and_settles(spark, folder, tmp_path):
    t = jobs._tables(spark, data_dir(folder))
    rules, noise = jobs._rules(t), jobs._noise(t)
    store = ListingStore(spark, str(tmp_path)).bootstrap(table=t.curated_listings)
    rows = recheck_listings(store, rules, noise, jobs.FIXED_CONFIG).collect()
    assert len(rows) == t.curated_listings.count()
    offers = collections.Counter((r._datetime, r.brand, r.name, r.old_money, r.new_money, r.seller, r.sales_bucket) for r in rows)
    assert sum(r.problem == "repeated" for r in rows) == offers.total() - len(offers)
    for r in rows:
        if r.problem in (None, "brand"):
            assert 1000 <= r.new_money <= 10000 and r.new_money <= r.old_money and (r.brand is None) == (r.problem == "brand")
    sound = store.read_table()
    assert sound.count() + spark.read.parquet(f"{tmp_path}/quarantine").count() == len(rows)
    again = recheck_listings(store, rules, noise, jobs.FIXED_CONFIG)
    assert again.where("problem is not null").isEmpty() and again.drop("problem").exceptAll(sound).isEmpty()
