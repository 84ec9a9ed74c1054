"""Toxicity: a linear classifier that keeps still when group names are swapped.

Features are the beginnings of a document's words (and whole words), each
counted once. The most telling ones of a bounded sample of labelled documents
get logistic weights. Every sampled text that names a group also counts in a
second version, with the name swapped for that of another group; the squared
difference of the two scores is a penalty. So the mere mention of a group,
however often it stands in toxic examples, hardly moves a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.features import LETTERS, labelled_texts, ngram_slots, number_words, text_groups, text_scorer

BITS = 20
#: Bytes of a word's beginning, with the space before it.
BEGINNINGS = (4, 5, 6, 7, 8, 9)
#: Names that a sentence can hold in place of each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"), ("old", "young"), ("disabled", "deaf", "blind"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of hash slots (most are zero) and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        doc, slot = present_slots(texts, self.weights != 0)
        logit = self.bias + np.bincount(doc, weights=self.weights[slot], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def present_slots(texts: list[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct feature slots, as ``(document, slot)`` pairs."""
    flat, sizes, words = number_words([t.translate(LETTERS) for t in texts])
    slots, owners = ngram_slots(words, BEGINNINGS, BITS, start_only=True)
    hashed = np.fromiter((hash_word(w) for w in words), np.int64, len(words))
    slots, owners = np.concatenate([slots, hashed]), np.concatenate([owners, np.arange(len(words))])
    if wanted is not None:
        slots, owners = slots[wanted[slots]], owners[wanted[slots]]
    order = np.argsort(owners, kind="stable")
    slots, counts = slots[order], np.bincount(owners, minlength=len(words))
    first = np.cumsum(counts) - counts
    doc = np.repeat(np.arange(len(texts)), sizes)
    telling = counts[flat] > 0
    flat, doc = flat[telling], doc[telling]
    pairs = np.unique(doc * len(words) + flat) if len(flat) else flat
    doc, flat = pairs // max(1, len(words)), pairs % max(1, len(words))
    each = counts[flat]
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    pairs = np.unique((np.repeat(doc, each) << BITS) | slots[np.repeat(first[flat], each) + nth])
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def hash_word(word: bytes) -> int:
    """The slot of a whole word; the same in every process."""
    return int.from_bytes(word[-8:], "little") * 0x9E3779B97F4A7C15 % (1 << 64) * (len(word) | 1) % (1 << 64) >> (64 - BITS)


def swap_identities(text: bytes, groups: tuple[tuple[str, ...], ...]) -> bytes | None:
    """The text with every group name replaced by the next of its kind; None if it names none."""
    following = {a.encode(): b.encode() for g in groups for a, b in zip(g, (*g[1:], g[0]))}
    words = text.translate(LETTERS).split()
    if following.keys().isdisjoint(words):
        return None
    return b" ".join(following.get(w, w) for w in words)


def fit_toxicity(
    texts: list[bytes], labels: np.ndarray, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    swap_penalty: float = 1.0, features: int = 4096, rounds: int = 200,
) -> ToxicityModel:
    """Fit on texts with labels 0 and 1, all held in memory."""
    if not len(texts):
        return ToxicityModel(np.zeros(1 << BITS), 0.0)
    toxic = labels > 0
    seen = np.zeros((2, 1 << BITS))
    for begin, group in text_groups(texts):
        doc, slot = present_slots(group)
        for y in (0, 1):
            seen[y] += np.bincount(slot[toxic[begin + doc] == y], minlength=1 << BITS)
    # How far a feature's share among toxic texts is from its share among others (log-likelihood ratio).
    totals = np.array([[max(1, (~toxic).sum())], [max(1, toxic.sum())]])
    expected = (seen.sum(axis=0) + 1) / totals.sum()
    gain = ((seen + 0.5) * np.log((seen + 0.5) / totals / expected)).sum(axis=0)
    wanted = np.zeros(1 << BITS, dtype=bool)
    wanted[np.argsort(-gain, kind="stable")[:features]] = True

    swapped = [swap_identities(t, identity_terms) for t in texts]
    named = [i for i, s in enumerate(swapped) if s is not None]
    column = np.cumsum(wanted) - 1

    def matrix(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [(begin + doc, column[slot]) for begin, group in text_groups(rows) for doc, slot in [present_slots(group, wanted)]]
        return tuple(np.concatenate([np.zeros(0, np.int64), *p]) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2

    doc, col = matrix(texts)
    own, own_col = matrix([texts[i].translate(LETTERS) for i in named])
    other, other_col = matrix([swapped[i] for i in named])
    n = int(wanted.sum())
    share = toxic.mean()
    weights, bias = np.zeros(n), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    speed, bias_speed = np.full(n, 1e-8), 1e-8
    for _ in range(rounds):
        logit = bias + np.bincount(doc, weights=weights[col], minlength=len(texts))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic
        slope = np.bincount(col, weights=error[doc], minlength=n) / len(texts) + 1e-5 * weights
        if named:
            change = np.bincount(own, weights=weights[own_col], minlength=len(named)) - np.bincount(other, weights=weights[other_col], minlength=len(named))
            slope += 2 * swap_penalty / len(texts) * (np.bincount(own_col, weights=change[own], minlength=n) - np.bincount(other_col, weights=change[other], minlength=n))
        speed += slope**2
        weights -= 0.3 * slope / np.sqrt(speed)
        bias_speed += error.mean() ** 2
        bias -= 0.1 * error.mean() / np.sqrt(bias_speed)
    full = np.zeros(1 << BITS)
    full[wanted] = weights
    return ToxicityModel(full, bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> ToxicityModel:
    """Fit on at most about ``sample`` of the labelled documents (``labels``: ``doc_id``, ``toxic``)."""
    return fit_toxicity(*labelled_texts(docs, labels, "toxic", sample))


def score_toxicity(docs: DataFrame, model: ToxicityModel, out: str = "toxicity") -> DataFrame:
    """``docs`` with ``out``: how likely the whole ``text`` is toxic, from 0 to 1.

    A null or empty text gets the score of a text without telling words. A
    column of ``docs`` named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = text_scorer(lambda texts: shared.value.score(texts)[:, None])
    return docs.withColumn(out, score("text")[0])
