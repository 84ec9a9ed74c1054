"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, naive
Bayes over hashed n-grams of words, tells the languages whose bit is 1 from
those whose bit is 0. A text goes to the language whose codeword costs least
under the logistic loss of the classifiers' answers, each weighted by how well
its classifier does on its own examples. A close second choice marks the text
as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.features import LETTERS, free_name, ngram_slots, number_words, sum_runs, text_groups, text_scorer

BITS = 16
LENGTHS = (2, 3, 4, 5)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (languages x bits, -1 or 1), n-gram weights (slots x bits), bit weights."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def answers(self, texts: list[bytes]) -> np.ndarray:
        """Each bit's classifier's answer per text: the mean over its words, above zero for 1."""
        flat, sizes, words = number_words([t.translate(LETTERS) for t in texts])
        slots, owners = ngram_slots(words, LENGTHS, BITS)
        by_word = np.empty((len(words), self.codes.shape[1]))
        for bit in range(self.codes.shape[1]):
            by_word[:, bit] = np.bincount(owners, weights=self.weights[slots, bit], minlength=len(words))
        return sum_runs(by_word[flat], sizes) / np.maximum(1, sizes)[:, None]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Per text: the number of the best language and its share of certainty."""
        margin = self.answers(texts)[:, None, :] * self.codes[None]
        cost = (np.logaddexp(0, -margin) * self.trust).sum(axis=2)
        share = np.exp(cost.min(axis=1, keepdims=True) - cost)
        share /= share.sum(axis=1, keepdims=True)
        return np.stack([share.argmax(axis=1), share.max(axis=1)], axis=1)


def codewords(count: int) -> np.ndarray:
    """Codewords of ``count`` languages, as -1 and 1.

    Up to five languages get every way to split them in two; more get
    random splits, ten for each doubling of their number.
    """
    if count <= 5:
        splits = [[(split >> k) & 1 for k in range(count)] for split in range(1, max(2, 1 << (count - 1)))]
        return np.array(splits).reshape(-1, count).T * 2 - 1
    draw = np.random.default_rng(7)
    columns = [draw.permutation(np.arange(count) % 2) for _ in range(10 * int(np.ceil(np.log2(count))))]
    return np.array(columns).T * 2 - 1


def fit_languages(texts: list[bytes], languages: list[str]) -> LanguageModel:
    """Fit on texts of known languages, all held in memory."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((UNKNOWN,), np.ones((1, 1)), np.zeros((1 << BITS, 1)), np.ones(1))
    code = codewords(len(names))
    label = np.searchsorted(names, languages)
    seen = np.zeros((len(names), 1 << BITS))
    for begin, group in text_groups(texts):
        flat, sizes, words = number_words([t.translate(LETTERS) for t in group])
        slots, owners = ngram_slots(words, LENGTHS, BITS)
        spoken = np.repeat(label[begin : begin + len(group)], sizes)
        for k in np.unique(spoken):
            counts = np.bincount(flat[spoken == k], minlength=len(words))
            seen[k] += np.bincount(slots, weights=counts[owners], minlength=1 << BITS)
    shares = seen / np.maximum(1, seen.sum(axis=1, keepdims=True))
    weights = np.empty((1 << BITS, code.shape[1]))
    floor = 1e-5  # a share below this says nothing: a gram seen once by chance
    for bit, column in enumerate(code.T):
        one, zero = shares[column > 0], shares[column < 0]
        weights[:, bit] = np.log((one.mean(axis=0) if len(one) else 0) + floor) - np.log((zero.mean(axis=0) if len(zero) else 0) + floor)
    weights[seen.sum(axis=0) == 0] = 0
    model = LanguageModel(names, code, weights, np.ones(code.shape[1]))
    right = np.zeros(code.shape[1])
    for begin, group in text_groups(texts):
        right += (np.sign(model.answers(group)) == code[label[begin : begin + len(group)]]).sum(axis=0)
    accuracy = np.clip(right / len(texts), 0.5, 0.999)
    return LanguageModel(names, code, weights, np.log(accuracy / (1 - accuracy) + 1e-3) / np.log(999))


def equal_share(counts: list[int], size: int) -> float:
    """The most that each group may give so that all give at most ``size`` together."""
    left = size
    for k, count in enumerate(sorted(counts)):
        share = left / (len(counts) - k)
        if count > share:
            return share
        left -= count
    return float(max(counts, default=0))


def train_languages(docs: DataFrame, sample: int = 4_000) -> LanguageModel:
    """Fit on at most about ``sample`` of the documents that have a ``lang``.

    Every language gives up to an equal share, so a rare one is learned from
    all of its documents, however large the others are.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = [(r.lang, r.n) for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()]
    share = equal_share([n for _, n in counts], sample)
    # One row per language.
    shares = F.broadcast(docs.sparkSession.createDataFrame([(lang, min(1.0, share / n)) for lang, n in counts], "lang string, share double"))
    drawn = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    table = labelled.join(shares, "lang").where(drawn).select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    return fit_languages(table["text"].cast(pa.binary()).to_pylist(), table["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel, out: str = "lang_pred", certain: float = 0.6) -> DataFrame:
    """``docs`` with ``out``, ``<out>_score`` (0 to 1) and ``<out>_ambiguous``.

    A text that is null or has no letter is ``und`` with score 0. The score is
    the best language's share of certainty; below ``certain`` the text is
    ambiguous. Columns of ``docs`` with one of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = text_scorer(lambda texts: shared.value.score(texts))("text")
    names = F.array(*[F.lit(name) for name in model.languages])
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    name = free_name(docs, "found")
    scored = docs.withColumn(name, found)
    return scored.withColumns({
        out: F.when(known, names[F.col(name)[0].cast("int")]).otherwise(UNKNOWN),
        f"{out}_score": F.when(known, F.col(name)[1]).otherwise(0.0),
        f"{out}_ambiguous": known & (F.col(name)[1] < certain),
    }).drop(name)
