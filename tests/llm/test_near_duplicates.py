"""N-gram joins and decontamination against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.decontamination import drop_contaminated, find_items
from vitrine.llm.ngram_join import COUNTERS, drop_near_duplicates, jaccard_components, profile_sets, rare_keys, similar_pairs
from vitrine.session import work_dir
from vitrine.sources.fs import list_dirs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_texts() -> dict[int, str | None]:
    """Random sentences, edited copies in chains, a common passage, odd rows."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = draw.choices(words, k=40)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one  TWO", 5: "one", 6: "One\x0b", 7: "É é"}
    for _ in range(25):
        text = draw.choices(words, k=draw.randint(5, 120)) + passage * draw.randint(0, 1)
        for _ in range(draw.choice([1, 1, 2, 12])):
            texts[len(texts)] = " ".join(text)
            text = list(text)
            for _ in range(draw.randint(0, 2)):
                text[draw.randrange(len(text))] = draw.choice(words)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, component_id long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, size, percent).collect()}
    assert got == components(texts, size, percent)


def test_components_of_the_documents_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, 4, 85).collect()}
    assert got == components(texts, 4, 85)


def test_only_similar_long_texts_are_compared_shingle_by_shingle(spark):
    draw = random.Random(6)
    passage = draw.choices([f"w{k}" for k in range(5000)], k=1500)
    texts = [" ".join(draw.choices([f"w{k}" for k in range(5000)], k=n) + passage) for n in (1500, 1500, 1600, 3000, 900, 30, 31)]
    rows = spark.createDataFrame([(k, k, t) for k, t in enumerate(texts)], "row long, doc_id long, text string")
    profiles, frequency = profile_sets(rows, 4)
    sets = profiles.select("set_id", F.col("n_shingles").alias("n"), "row", "sketch")
    number = {r.row: r.set_id for r in sets.collect()}
    pairs = spark.createDataFrame([(number[a], number[b]) for a in range(7) for b in range(a)], "a long, b long")
    before = set(list_dirs(spark, f"{work_dir(spark)}/vitrine-runs"))
    assert [{r.a, r.b} for r in similar_pairs(pairs, sets, rows, 4, 85).collect()] == [{number[5], number[6]}]
    new = [d for d in list_dirs(spark, f"{work_dir(spark)}/vitrine-runs") if d not in before and d.startswith("shingle-sets")]
    assert [spark.read.parquet(f"{work_dir(spark)}/vitrine-runs/{d}").count() for d in new] == [2]

    # Most keys that sets share can't be the first of enough common ones.
    keys = rare_keys(rows, np.zeros(COUNTERS), 4, 85)
    assert {r.set_id for r in keys.where("near").groupBy("token").agg(F.explode(F.collect_set("set_id")).alias("set_id")).collect()} >= {number[5], number[6]}
    assert keys.where("near").count() < keys.count() / 2


def test_one_row_stays_of_each_group_whatever_its_doc_id(spark):
    draw = random.Random(2)
    a, b, c, d, e = (" ".join(draw.choices([f"w{k}" for k in range(200)], k=40)) for _ in range(5))
    # Made-up rows: null ids, a row loaded twice, and different texts under one id.
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (2, d), (2, e), (3, e + " more"), (4, d + " more"), (None, d), (None, None), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    expected = [(None, a), (None, b), (1, c), (2, d), (2, e), (None, None), (5, ""), (5, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)
    assert {r.component_id for r in jaccard_components(docs).where("doc_id in (3, 4)").collect()} == {2}


def test_items_inside_documents_equal_brute_force(spark):
    draw = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    items = {k: " ".join(draw.choices(words, k=n)) for k, n in enumerate([1, 3, 5, 6, 12, 30, 31, 55, 90, 200])} | {90: None, 91: ""}
    texts: dict[int, str | None] = {0: None, 1: "", 2: "w1"}
    for k in range(60):
        text = draw.choices(words, k=draw.randint(1, 3000))
        item = (items[draw.randrange(10)] or "").split()
        if len(item) > 20 and k % 2:
            item[draw.randrange(len(item))] = "changed"
        at = draw.randrange(len(text))
        texts[len(texts)] = " ".join(text[:at] + item + text[at:])
    expected = set()
    for i, t in texts.items():
        for k, item in items.items():
            size = min(5, len((item or "").split()))
            own, wanted = ({tuple(w[j : j + size]) for j in range(len(w) - size + 1)} for w in ((t or "").split(), (item or "").split()))
            if size and len(wanted & own) >= 0.8 * len(wanted):
                expected.add((i, k))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, item_id int")
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(docs, table).collect()} == expected
    assert {(r.doc_id, r.item_id) for r in find_items(docs, table, block=8).collect()} == expected
    assert {r.doc_id for r in drop_contaminated(docs, table).collect()} == texts.keys() - {i for i, _ in expected}
    assert len(expected) > 30


def test_contaminated_rows_go_whatever_their_doc_id(spark):
    # Made-up rows: no doc_id, and a clean text under the doc_id of a contaminated one.
    rows = [(None, "x y what is the time z", "a"), (1, "So WHAT is the time", "b"), (1, "what is a clean text", "c"), (None, None, "d"), (2, "time", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, "What is the time")], "item_id long, text string")
    assert {r.item_id for r in drop_contaminated(docs, items).collect()} == {"c", "d", "e"}


def test_own_columns_are_left_alone(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x", "y"), (2, "a b c d e f", "z", "y")], "doc_id long, text string, row string, ROW_ string")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "a b c d e f", "x", "y")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_components(docs).count() == 0
    assert find_items(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert find_items(one, items).count() == 0 and drop_contaminated(one, items).count() == 1
