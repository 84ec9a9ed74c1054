"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

import pytest

from vitrine.llm.runs import periodic_runs


def all_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """Runs by trying every period; the smallest one counts for a stretch."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[list[str]]:
    """Random, nested and neighbouring repeats over few and many words."""
    draw = random.Random(3)
    texts = [["a"] * n for n in (1, 11, 12, 13, 400)]
    for _ in range(250):
        letters = [f"w{k}" for k in range(draw.choice([2, 3, 50]))]
        text = draw.choices(letters, k=draw.randint(0, 60))
        for _ in range(draw.randint(0, 4)):
            part = draw.choices(letters, k=draw.randint(1, 25))
            text += part * draw.randint(1, 6) + part[: draw.randint(0, len(part))] + draw.choices(letters, k=draw.randint(0, 3))
        if draw.random() < 0.3:
            text = text[: draw.randint(0, 200)] * draw.randint(2, 3)
        texts.append(text)
    return texts


@pytest.mark.parametrize("shortest", [12, 9])
def test_runs_equal_brute_force(spark, shortest):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, " \n".join(t), [i]) for i, t in enumerate(texts)], "doc_id long, text string, runs array<long>")
    rows = periodic_runs(docs.repartition(3), shortest).collect()
    assert len(rows) == len(texts) and any(r.runs for r in rows)
    for r in rows:
        expected = all_runs(texts[r.doc_id], shortest)
        assert [tuple(run) for run in r.runs] == expected, r.doc_id
        assert r.n_words == len(texts[r.doc_id]) and r.collapsed == collapsed(texts[r.doc_id], expected)


def test_very_long_texts(spark):
    """One word, one long period and a phrase with ever new neighbours, each over 200,000 words and more."""
    phrase = [f"p{k}" for k in range(8)]
    texts = [
        ["x"] * 300_000, [f"w{i % 50_000}" for i in range(250_000)],
        [w for i in range(30_000) for w in (f"u{i}", *phrase)],
    ]
    rows = periodic_runs(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(run) for run in r.runs] for r in rows} == {0: [(0, 300_000, 1)], 1: [(0, 250_000, 50_000)], 2: []}


def test_odd_rows(spark):
    odd = [(1, None), (2, ""), (3, " \t\n"), (None, "a " * 12), (5, "é " * 20), (6, "b c " * 6), (6, "b c " * 6)]
    rows = periodic_runs(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows))
    assert got == [
        (0, 12, [(0, 12, 1)], "a"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (5, 1, [], "é " * 20),
        (6, 12, [(0, 12, 2)], "b c"), (6, 12, [(0, 12, 2)], "b c"),
    ]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
