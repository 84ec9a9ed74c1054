"""Properties checked on generated inputs against plain-Python statements of
the rules (each example is one Spark job over a batch of generated values)."""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions import NoiseTerms
from vitrine.functions.parsing import parse_brl_price, parse_rating
from vitrine.sources.raw import read_raw_folder

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def price_rule(text):
    if text is None:
        return None
    t = text.replace(".", "").replace(",", ".").strip()
    return float(t) if NUMBER.fullmatch(t) else None


def rating_rule(text):
    if text is None:
        return None
    t = text.replace(",", ".").replace("ou", "").strip()
    return float(t) if NUMBER.fullmatch(t) else None


def is_word(ch):
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def noise_rule(text, terms):
    low = text.lower()
    for term in terms:
        t = term.lower()
        start = low.find(t)
        while start != -1:
            end = start + len(t)
            before_ok = (start == 0 or not is_word(low[start - 1])) if is_word(t[0]) else (
                start > 0 and is_word(low[start - 1]))
            after_ok = (end == len(low) or not is_word(low[end])) if is_word(t[-1]) else (
                end < len(low) and is_word(low[end]))
            if before_ok and after_ok:
                return True
            start = low.find(t, start + 1)
    return False


money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,+- R$ou\t", max_size=12),
    st.from_regex(r"\A ?[0-9]{1,3}(\.[0-9]{3}){0,2}(,[0-9]{1,2})? ?\Z"),
)

title_words = st.sampled_from(
    ["notebook", "Capa", "capas", "PEÇAS", "peça", "para", "Paraíba", "o", "compatible", "ssd", "512ssd",
     "tela-15", "Dell", "memória", "memoria", "_base", "hub2", "x", "compatível", "Suporte"])
title = st.lists(title_words, min_size=1, max_size=6).flatmap(
    lambda ws: st.lists(st.sampled_from([" ", "  ", "-", "/", "_", ""]), min_size=len(ws) - 1,
                        max_size=len(ws) - 1).map(lambda seps: "".join(
                            w + (seps[i] if i < len(seps) else "") for i, w in enumerate(ws))))


@SETTINGS
@given(st.lists(money_text, min_size=1, max_size=60))
def test_money_and_rating_follow_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.orderBy("i").select(parse_brl_price("v").alias("p"), parse_rating("v").alias("r")).collect()
    for v, row in zip(values, rows):
        assert row.p == price_rule(v), v
        assert row.r == rating_rule(v), v


@SETTINGS
@given(st.lists(title, min_size=1, max_size=40))
def test_noise_words_follow_the_boundary_rule(spark, titles):
    noise = NoiseTerms()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(noise.matches("t")).collect()]
    assert got == [noise_rule(t, noise.terms) for t in titles]


def test_folder_line_numbers_survive_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    expected = {}
    for f, n in (("notebooks_20240101_0000.jsonl", 3000), ("notebooks_20240102_0000.jsonl", 1),
                 ("notebooks_20240103_0000.jsonl", 0), ("notebooks_20240104_0000.jsonl", 2500)):
        with open(os.path.join(folder, f), "w", encoding="utf-8") as out:
            for i in range(1, n + 1):
                # made-up raw lines; some fields missing or null on purpose
                rec = {"name": f"Notebook ção {f[-11:-6]} {i}", "new_money": f"{i}.999", "brand": None}
                if i % 7 == 0:
                    rec.pop("brand")
                out.write(json.dumps(rec, ensure_ascii=False) + "\n")
                expected[(f, i)] = rec["name"]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_raw_folder(spark, folder)
        assert lines.select(F.spark_partition_id()).distinct().count() > 4
        got = {(r.source_file, r.line_no): r.name for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
