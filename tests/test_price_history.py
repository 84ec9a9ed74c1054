"""Prices over time, price cuts, configurations, correlation and the term audit, by brute force."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import re
import statistics

import pytest

from tests.conftest import data_dir
from vitrine import jobs
from vitrine.functions.rules import NoiseTerms
from vitrine.operators.correlation import rank_correlation
from vitrine.operators.prices import latest_known

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def prices_by_file(spark, d) -> tuple[dict, dict]:
    """Files by name, and per listing its file, price and crossed-out price in crawl order."""
    files = {r.source_file: r for r in spark.read.parquet(f"{d}/crawl_files.parquet").collect() if r.source_file.endswith(".jsonl")}
    urls = {(r.source_file, r.line_no): r.url for r in spark.read.parquet(f"{d}/raw_listings.parquet").collect()}
    last = {}
    for r in sorted(jobs.parse_brl_price_job(spark, d).collect(), key=lambda r: r.line_no):
        url = urls[r.source_file, r.line_no]
        if r.source_file in files and url and r.new_money is not None and 1000 <= r.new_money <= 10000:
            last[r.source_file, url.split("?")[0]] = (r.new_money, r.old_money)
    history = collections.defaultdict(list)
    for (name, listing), found in sorted(last.items(), key=lambda x: (files[x[0][0]].crawled_at, x[0][0])):
        if listing:
            history[listing].append((name, *found))
    return files, history


@FOLDERS
def test_discounts_against_earlier_prices(spark, folder):
    _, history = prices_by_file(spark, data_dir(folder))
    expected = {}
    for listing, seen in history.items():
        for i, (name, price, old) in enumerate(seen):
            if old is not None and price < old <= 10000:
                before = [p for _, p, _ in seen[:i]]
                high = max(before, default=None)
                verdict = "unknown" if high is None else "genuine" if high >= old else "inflated"
                real = None if high is None else pytest.approx(max(0, 100 * (high - price) / high))
                expected[listing, name] = (price, old, min(before, default=None), high, verdict, pytest.approx(100 * (old - price) / old), real)
    rows = jobs.verify_discounts(spark, data_dir(folder)).collect()
    assert len(rows) == len(expected) and {(r.listing, r.source_file): tuple(r)[2:] for r in rows} == expected


@FOLDERS
def test_price_known_at_fetch(spark, folder):
    d = data_dir(folder)
    files, history = prices_by_file(spark, d)
    fetched = {r.page_id: r.fetched_at for r in spark.read.parquet(f"{d}/search_pages.parquet").select("page_id", "fetched_at").collect()}
    shown = {(r.page_id, r.card_pos): r.url.split("?")[0] for r in jobs.extract_listing_cards(spark, d).collect() if r.url and r.url.split("?")[0]}
    rows = jobs.price_at_fetch(spark, d).collect()
    assert len(rows) == len(shown)
    for r in rows:
        known = [(n, p) for n, p, _ in history[shown[r.page_id, r.card_pos]] if files[n].landed_at <= fetched[r.page_id]]
        assert (r.known_file, r.known_price) == (known[-1] if known else (None, None))
        both = r.page_price is not None and bool(known)
        assert r.change_pct == (pytest.approx(100 * (r.page_price - r.known_price) / r.known_price) if both else None)


def test_latest_fact_with_a_hot_key(spark):
    """One key holds a third of all rows; facts and events often share their moment."""
    draw, day = random.Random(2), dt.datetime(2025, 1, 1)
    made_up = [("hot" if i % 3 == 0 else f"k{i % 50}", day + dt.timedelta(hours=draw.randint(0, 2000)), i) for i in range(6000)]
    facts, events = made_up[::2], made_up[1::2]
    found = latest_known(
        spark.createDataFrame(events, "key string, at timestamp_ntz, event long"), spark.createDataFrame(facts, "key string, at timestamp_ntz, fact long"), "key", "at", "fact"
    ).collect()
    known = collections.defaultdict(list)
    for key, at, fact in facts:
        known[key].append((at, fact))
    expected = {e: max((f for when, f in known[key] if when <= at), default=None) for key, at, e in events}
    assert len(found) == len(events) and {r.event: r.fact for r in found} == expected


@FOLDERS
def test_price_moves_add_up_to_the_sales(spark, folder):
    moves, sales = collections.defaultdict(lambda: [0, 0.0]), collections.defaultdict(lambda: [0, 0.0])
    for r in jobs.price_cut_effect(spark, data_dir(folder)).collect():
        assert r.move in ("cut", "kept", "raised") and 0 <= r.selling_pct <= 100 and (r.units_sold > 0) == (r.selling_pct > 0)
        moves[r.brand][0] += r.periods
        moves[r.brand][1] += r.units_sold
    for r in jobs.sales_between_crawls(spark, data_dir(folder)).collect():
        if r.followed:
            sales[r.brand][0] += r.followed
            sales[r.brand][1] += r.units_sold
    assert moves == sales


@FOLDERS
def test_configurations(spark, folder):
    groups = collections.defaultdict(list)
    for r in spark.read.parquet(f"{data_dir(folder)}/curated_listings.parquet").collect():
        sizes = []
        for m in re.finditer(r"(\d+) ?([GTgt][Bb])(?![^\W_])", r.name or "", re.ASCII):
            before, after = r.name[: m.start()][-1:], r.name[m.end() :][:1]
            if len(m[1]) <= 4 and not before.isalnum() and before not in (".", ",") and not after.isalnum():
                sizes.append(int(m[1]) * (1024 if m[2][0] in "tT" else 1))
        storage = max(sizes, default=0)
        memory = max((s for s in sizes if s <= 64 and s < storage), default=0)
        if memory and r.brand is not None and r.new_money is not None:
            groups[memory, storage, r.brand].append(r.new_money)
    market = collections.defaultdict(list)
    for (memory, storage, _), found in groups.items():
        market[memory, storage] += found
    rows = jobs.price_by_configuration(spark, data_dir(folder)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:6] for r in rows} == {k: (len(v), statistics.median(v), statistics.median(market[k[:2]])) for k, v in groups.items()}


def mean_ranks(values: list) -> list[float]:
    places = collections.defaultdict(list)
    for place, value in enumerate(sorted(values)):
        places[value].append(place)
    return [statistics.mean(places[v]) for v in values]


@FOLDERS
def test_rank_correlation(spark, folder):
    rows = jobs._filtered(spark, data_dir(folder)).collect()
    order = ["0-100", "100-500", "500-1k", "1k-5k", "5k-10k", "10k+"]
    groups = collections.defaultdict(list)
    for r in rows:
        for key in (r.brand, None):
            groups[key].append((r.discount_pct, order.index(r.demand_level)))
    got = {r.brand: (r.listings, r.correlation) for r in jobs.discount_demand_correlation(spark, data_dir(folder)).collect()}
    assert set(got) == {*groups, None}
    for key, pairs in groups.items():
        x, y = (mean_ranks(list(v)) for v in zip(*pairs))
        flat = len(set(x)) == 1 or len(set(y)) == 1
        assert got[key] == (len(pairs), None if flat else pytest.approx(statistics.correlation(x, y), abs=1e-9))


def test_rank_correlation_without_rows(spark):
    empty = spark.createDataFrame([], "brand string, x double, y int")
    assert [tuple(r) for r in rank_correlation(empty, "brand", "x", "y").collect()] == [(None, 0, None)]


@FOLDERS
def test_term_audit(spark, folder):
    t = jobs._tables(spark, data_dir(folder))
    noise = jobs._noise(t)
    kept = jobs.C.clean_listings(jobs._batch(t), jobs._rules(t), NoiseTerms(()), jobs.FIXED_CONFIG)
    terms = list(dict.fromkeys(noise.terms))
    names = kept.select("new_money", *(NoiseTerms((x,)).matches("name").alias(f"t{i}") for i, x in enumerate(terms))).collect()
    expected = {}
    for i, term in enumerate(terms):
        held = [r for r in names if r[i + 1]]
        median = statistics.median(r.new_money for r in held) if held else None
        share = 100 * len(held) / len(names) if names else 0.0
        expected[term] = (len(held), sum(sum(r[1:]) == 1 for r in held), pytest.approx(share), median)
    rows = jobs.audit_noise_terms(spark, data_dir(folder)).collect()
    assert len(rows) == len(terms) and {r.term: tuple(r)[1:] for r in rows} == expected
    assert not math.isclose(sum(r.dropped for r in rows), 0) or not names


def test_events_are_computed_once(spark, tmp_path):
    log = str(tmp_path / "seen")

    def note(batches):
        for batch in batches:
            with open(log, "a") as out:
                out.write("x" * batch.num_rows)
            yield batch

    rows = spark.sql("SELECT 'a' AS listing, TIMESTAMP_NTZ '2024-01-02 00:00:00' AS at, id FROM range(7)")
    facts = spark.sql("SELECT 'a' AS listing, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS at, 5 AS known")
    found = latest_known(rows.mapInArrow(note, rows.schema), facts, "listing", "at", "known").collect()
    assert [r.known for r in found] == [5] * 7
    with open(log) as seen:
        assert len(seen.read()) == 7
