"""Ranked search against scores of every document."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow.parquet as pq

from vitrine.llm import lexical_search
from vitrine.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> collections.Counter:
    return collections.Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs: list[tuple], items: list[tuple], most: int) -> set[tuple]:
    held = [(i, terms(t)) for i, t, *_ in docs]
    held = [(i, t) for i, t in held if t]
    n, total = len(held), sum(t.total() for _, t in held)
    found = collections.Counter(w for _, t in held for w in t)
    out = set()
    for item, text in items:
        weights = {w: c * math.floor(1000 * math.log((2 * n + 2) / (2 * found[w] + 1))) for w, c in terms(text).items()}
        scores = []
        for i, t in held:
            m = 75 + 25 * t.total() * n // total
            score = sum(w * (10**9 * t[term] // (1000 * t[term] + 12 * m)) for term, w in weights.items() if term in t)
            if score > 0:
                scores.append((-score, i is None, i))
        out |= {(item, k, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:most], 1)}
    return out


def made_up_documents() -> list[tuple]:
    """Texts of a few frequent and many rare words; copies, one very long text, odd rows."""
    draw = random.Random(11)
    words = [f"{c}{k}" for c in ("w", "É", "ñ") for k in range(400)]
    rows = []
    for i in range(1500):
        own = draw.choices(words[:30], k=draw.randint(0, 40)) + draw.choices(words, k=draw.randint(0, 30))
        rows += [(len(rows) + k, ", ".join(own)) for k in range(40 if i == 7 else 1)]
    rows += [(9000, None), (9001, ""), (9002, "—"), (None, "W1 w2 w33"), (5, "W1 w2 w33"), (5, "W1 w2 w33"), (9003, "w1 w399 x" * 50_000)]
    return [(*r, r[0]) for r in rows]


def test_results_equal_brute_force(spark, monkeypatch):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string, score long").repartition(4)
    items = [(k, docs[k * 31][1]) for k in range(40)] + [(100, "w1 W1 w1 w2 w33"), (101, None), (102, "unknownword"), (103, "w5")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    index = build_index(frame)
    assert {tuple(r) for r in search(index, queries).collect()} == ranked(docs, items, 20)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", 100)
    monkeypatch.setattr(lexical_search, "TOGETHER", 7)
    assert {tuple(r) for r in search(index, queries, 3).collect()} == ranked(docs, items, 3)


def test_postings_are_scored_in_parts(monkeypatch):
    monkeypatch.setattr(lexical_search, "POSTINGS", 50)
    pair, sizes = np.array([4, 1, 4, 2, 1, 7, 7, 3]), np.array([30, 30, 10, 5, 10, 60, 1, 5])
    parts = lexical_search._parts(pair, sizes)
    assert sorted(np.concatenate(parts)) == list(range(8)) and len(parts) > 1
    assert sum(len(set(pair[part])) for part in parts) == len(set(pair))


def test_index_is_stored_in_small_row_groups(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ROW_GROUP", 1 << 20)
    docs = spark.range(8000).selectExpr("id as doc_id", "array_join(transform(sequence(1, 60), k -> hex(hash(id, k))), ' ') as text").coalesce(1)
    files = build_index(docs).blocks.inputFiles()
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata.row_group(0) for f in files]
    assert groups and all(g.num_rows < 400 for g in groups)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(build_index(docs), some).collect() == []
    assert search(build_index(some.withColumnRenamed("item_id", "doc_id")), items).collect() == []
