"""Source mixing against targets reshared step by step, and its thresholds."""

from __future__ import annotations

import collections
import re

import pytest

from vitrine.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, hash string, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reshared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by handing out what is left, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_to, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and open_to:
        total, extra = sum(weight[s] for s in open_to), 0.0
        for s in sorted(open_to, key=order.index):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                extra += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_to.discard(s)
        left = extra
    return target


def made_up_documents() -> list[tuple]:
    """Random word counts; one source with a third of all rows, tiny and empty sources, odd rows."""
    rows = []
    for i in range(3000):
        source = "hot" if i % 3 == 0 else f"s{i % 7}"
        rows.append((i, "word " * (1 + i * 7919 % 97), source))
    rows += [(9000, "one two", "tiny"), (9001, None, "empty"), (9002, "", "empty"), (9003, "x " * 200_000, "long"), (9004, "no source", None)]
    rows += [(None, f"no id {i}", "s2") for i in range(50)] + [(7, "repeated row", "Ünicode")] * 4
    return [(*r, -1, "h", "t") for r in rows]


def test_every_source_meets_its_target(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(rows)
    sizes = collections.Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    expected = reshared(sizes)
    source_of = {(r[0], len(WORD.findall(r[1] or ""))): r[2] for r in rows if r[0] is not None}
    taken = collections.Counter()
    for r in out:
        source = source_of[r.doc_id, r.size] if r.doc_id is not None else "s2"
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[source] += r.taken
    for source, target in expected.items():
        # What is missing is less than a document: of at most 97 words, but for sources that are one document or equal rows.
        whole = sizes[source] if source in ("Ünicode", "tiny", "long", None) else 97
        assert target - whole <= taken[source] <= target, source
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert collections.Counter(out) == collections.Counter(again)


def test_refined_buckets_give_the_same_kind_of_mix(spark, monkeypatch):
    """With few documents a bucket, the boundary is refined several times."""
    monkeypatch.setattr(mixing, "BUCKETS", 4)
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 2)
    monkeypatch.setattr(mixing, "SETTLED", 5)
    docs = spark.createDataFrame([(i, "a b c", "xy"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    sums = mixing.mix_sources(docs, weights=(5, 3)).groupBy("target").sum("taken").collect()
    assert sorted((r[0], r[1]) for r in sums) == [(2250.0, 2250), (3750.0, 3750)]


def test_larger_budgets_keep_what_smaller_ones_took(spark):
    docs = spark.createDataFrame([(i, "a b c", "x" if i < 600 else "y") for i in range(1200)], "doc_id long, text string, source string")
    small, large = ({r.doc_id: r.taken for r in mixing.mix_sources(docs, weights=w).collect() if r.doc_id < 600} for w in ((1, 5), (1, 2)))
    assert all(large[i] >= small[i] for i in small) and sum(large.values()) > sum(small.values())


def test_empty_tables_and_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(empty).collect() == []
    blank = spark.createDataFrame([(1, None, "a"), (2, " \n", None)], "doc_id long, text string, source string")
    assert sorted(tuple(r) for r in mixing.mix_sources(blank).collect()) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
