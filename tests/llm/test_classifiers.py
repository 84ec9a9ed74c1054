"""Held-out accuracy of the classifiers, and the effect of swapped group names."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vitrine.llm import jobs
from vitrine.llm.language_id import codewords, fit_languages, identify_languages, train_languages
from vitrine.llm.quality import fit_quality, score_quality
from vitrine.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import data_dir

ODD_TEXTS = [(1, None, 1), (2, "", 1), (3, " 12 !?\n", 1), (3, "word " * 50_000, 1), (None, "é", None)]


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame(ODD_TEXTS, "doc_id long, text string, score int")


def _held_out(job, spark, label):
    folder = data_dir("sf0.1")
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in job(spark, folder).collect()]
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    return [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]


def test_toxicity_on_held_out_documents(spark):
    pairs = _held_out(jobs.toxicity_scores, spark, "toxic")
    assert np.mean([p for p, y in pairs if y == 0]) < 0.01
    assert np.mean([p for p, y in pairs if y == 1]) > 0.7


def test_quality_on_held_out_documents(spark):
    pairs = _held_out(jobs.quality_scores, spark, "quality")
    assert np.mean([p for p, y in pairs if y == 1]) > 0.98
    assert np.mean([p for p, y in pairs if y == 0]) < 0.05


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.document_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.99


def test_a_rare_language_is_learned_from_a_bounded_sample(spark):
    # Made-up texts; three of 3,003 are in the rare language.
    words = {"de": "der hund und die katze", "en": "the dog with this cat", "fi": "koira ja kissa ovat"}
    rows = [(k, f"{words[lang]} {k}", lang) for k, lang in enumerate(["de", "en"] * 1500 + ["fi"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, train_languages(docs, sample=60)).where("lang <> lang_pred").count()
    assert found == 0


def test_swapped_group_names_hardly_move_a_score():
    # Made-up labelled sentences in which one group's name stands mostly in toxic ones.
    draw = random.Random(3)
    filler = [f"plain{k}" for k in range(60)]
    texts, labels = [], []
    for k in range(600):
        toxic = k % 3 == 0
        group = "muslims" if draw.random() < (0.9 if toxic else 0.1) else "christians"
        insult = ["idiots"] if toxic and draw.random() < 0.8 else []
        texts.append(" ".join([*draw.choices(filler, k=8), group, *insult]).encode())
        labels.append(int(toxic))
    neutral = [b"plain1 plain2 muslims plain3", b"plain1 plain2 christians plain3"]
    gaps = []
    for penalty in (0.0, 10.0):
        model = fit_toxicity(texts, np.array(labels), swap_penalty=penalty)
        a, b = model.score(neutral)
        gaps.append(abs(a - b))
        assert model.score([b"plain1 idiots"])[0] > 0.5
    assert gaps[1] < 0.2 * gaps[0] and model.score(neutral).max() < 0.5


def test_codewords_tell_all_languages_apart():
    for count in (1, 2, 4, 5, 6, 40):
        assert len({tuple(row) for row in codewords(count)}) == count


def test_odd_texts_get_defined_results(spark, odd_texts):
    texts, labels = [b"idiot here", b"fine text", b"so idiot", b"good day"], np.array([1, 0, 1, 0])
    toxic = score_toxicity(odd_texts, fit_toxicity(texts, labels), "score").collect()
    good = score_quality(odd_texts, fit_quality(texts, labels), "score").collect()
    assert len(toxic) == len(good) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in toxic + good)
    languages = identify_languages(odd_texts, fit_languages(texts, ["en", "en", "de", "de"])).collect()
    assert [r.lang_pred == "und" for r in languages] == [True, True, True, False, False]


def test_models_without_examples_still_answer(spark, odd_texts):
    none = np.zeros(0)
    assert score_toxicity(odd_texts, fit_toxicity([], none)).count() == len(ODD_TEXTS)
    assert score_quality(odd_texts, fit_quality([], none)).count() == len(ODD_TEXTS)
    assert {r.lang_pred for r in identify_languages(odd_texts, fit_languages([], [])).collect()} == {"und"}
