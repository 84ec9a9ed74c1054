"""Offer history and churn over several loads (made-up listings)."""

from __future__ import annotations

import datetime as dt
import random

from vitrine.operators.analytics import offer_churn_between_loads, offer_price_history
from vitrine.schema import CURATED

LOADS = [dt.datetime(2024, 1, d) for d in (1, 5, 9)]


def _listings(spark, seed=7):
    rng = random.Random(seed)
    offers = [(b, n, s) for b in ("Dell", None) for n in ("A", "B", "C") for s in ("Loja 1", None)]
    rows = []
    for load in LOADS:
        for offer in offers:
            for _ in range(rng.choice([0, 0, 1, 2])):
                price = float(rng.choice([1999, 2499, 2999]))
                rows.append((offer[1], offer[0], offer[2], 4.5, None, price, price, "u", "f.jsonl", load))
    return spark.createDataFrame(rows, CURATED), rows


def test_churn_counts_match_sets(spark):
    df, rows = _listings(spark)
    seen = {load: {(r[1], r[0], r[2]) for r in rows if r[9] == load} for load in LOADS}
    got = {(r.from_load, r.to_load): (r.appeared, r.disappeared, r.stayed)
           for r in offer_churn_between_loads(df).collect()}
    expected = {}
    for a, b in zip(LOADS, LOADS[1:]):
        expected[(a, b)] = (len(seen[b] - seen[a]), len(seen[a] - seen[b]), len(seen[a] & seen[b]))
    assert got == expected


def test_price_history_follows_each_offer(spark):
    df, rows = _listings(spark)
    out = {(r.brand, r.name, r.seller, r._datetime): r for r in offer_price_history(df).collect()}
    per = {}
    for r in rows:
        per.setdefault((r[1], r[0], r[2]), {}).setdefault(r[9], []).append(r[6])
    assert len(out) == sum(len(v) for v in per.values())
    for offer, by_load in per.items():
        previous = None
        for load in sorted(by_load):
            row = out[offer + (load,)]
            assert (row.listings, row.min_price, row.max_price) == (
                len(by_load[load]), min(by_load[load]), max(by_load[load]))
            assert row.prev_min_price == (min(by_load[previous]) if previous else None)
            assert row.price_change == (row.min_price - row.prev_min_price if previous else None)
            previous = load
