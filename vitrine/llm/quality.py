"""Quality: labelled neighbours vote, weighted by similarity.

A document's terms are its words and their shapes (letters, capitals, digits
and the punctuation between them), with a mark for a word said twice in a row.
Hashed and weighted by rarity, they are projected on the main directions of a
labelled sample. The sample's vectors are broadcast; every document is compared
with all of them by exact cosines, block by block.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from vitrine.llm.features import labelled_texts, number_words, text_groups, text_scorer

WORD_TERMS, SHAPE_TERMS = 512, 512
#: Letters become ``a``, capitals ``A``, digits ``0``; bytes beyond ASCII count as letters.
SHAPES = bytes(97 if 97 <= b <= 122 or b > 127 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
RUN = re.compile(rb"(.)\1+")


def _slot(value: bytes, slots: int) -> int:
    return int.from_bytes(value[:8], "little") * 0x9E3779B97F4A7C15 % (1 << 64) * (len(value) | 1) % (1 << 64) * slots >> 64


def term_counts(texts: list[bytes]) -> np.ndarray:
    """How often each document has each hashed term (documents x terms)."""
    flat, sizes, words = number_words(texts)
    shapes: dict[bytes, int] = {}
    for shape in {w.translate(SHAPES) for w in words}:
        shapes[shape] = WORD_TERMS + 1 + _slot(RUN.sub(rb"\1\1", shape), SHAPE_TERMS - 1)
    word_slot = np.fromiter((_slot(w, WORD_TERMS) for w in words), np.int64, len(words))
    shape_slot = np.fromiter((shapes[w.translate(SHAPES)] for w in words), np.int64, len(words))
    doc = np.repeat(np.arange(len(texts)), sizes)
    again = np.flatnonzero((flat[1:] == flat[:-1]) & (doc[1:] == doc[:-1]))
    width = WORD_TERMS + SHAPE_TERMS
    key = np.concatenate([doc * width + word_slot[flat], doc * width + shape_slot[flat], doc[again] * width + WORD_TERMS])
    return np.bincount(key, minlength=len(texts) * width).reshape(len(texts), width)


@dataclass(frozen=True)
class QualityModel:
    """Term weights, main directions, and the labelled vectors with their labels."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, texts: list[bytes]) -> np.ndarray:
        return _unit(_weigh(term_counts(texts), self.rarity) @ self.directions)

    def score(self, texts: list[bytes], block: int = 1024) -> np.ndarray:
        """The weighted share of neighbours with label 1."""
        vectors, out = self.embed(texts), np.empty(len(texts))
        for at in range(0, len(texts), block):
            near = np.maximum(vectors[at : at + block] @ self.vectors.T, 0)
            for _ in range(6):  # the 64th power: only close neighbours keep a say
                near *= near
            votes = near @ np.stack([self.labels, np.ones_like(self.labels)], axis=1)
            out[at : at + block] = (votes[:, 0] + 1e-3 * self.prior) / (votes[:, 1] + 1e-3)
        return np.clip(out, 0, 1)


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped term shares, weighted by rarity, words and shapes each at unit length."""
    shares = np.sqrt(counts / np.maximum(1, counts[:, :WORD_TERMS].sum(axis=1, keepdims=True))).astype(np.float32) * rarity
    return np.concatenate([_unit(shares[:, :WORD_TERMS]) * 0.3, _unit(shares[:, WORD_TERMS:])], axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(texts: list[bytes], labels: np.ndarray, dimensions: int = 64) -> QualityModel:
    """Fit on texts with labels 0 and 1, all held in memory."""
    width = WORD_TERMS + SHAPE_TERMS
    if not len(texts):
        return QualityModel(np.ones(width, np.float32), np.eye(width, dimensions, dtype=np.float32), np.zeros((0, dimensions), np.float32), np.zeros(0, np.float32), 0.5)
    counts = np.concatenate([term_counts(group).astype(np.float32) for _, group in text_groups(texts)])
    rarity = np.log(1 + len(texts) / (1 + (counts > 0).sum(axis=0))).astype(np.float32)
    weighed = _weigh(counts, rarity)
    _, directions = np.linalg.eigh(weighed.T @ weighed)
    directions = directions[:, ::-1][:, :dimensions].astype(np.float32)
    return QualityModel(rarity, directions, _unit(weighed @ directions), labels.astype(np.float32), float(labels.mean()))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 4_000) -> QualityModel:
    """Fit on at most about ``sample`` of the labelled documents (``labels``: ``doc_id``, ``quality``)."""
    return fit_quality(*labelled_texts(docs, labels, "quality", sample))


def score_quality(docs: DataFrame, model: QualityModel, out: str = "quality") -> DataFrame:
    """``docs`` with ``out``: how likely the whole ``text`` is good, from 0 to 1.

    A text like no labelled one, such as a null or empty text, gets the share
    of good texts in the sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = text_scorer(lambda texts: shared.value.score(texts)[:, None])
    return docs.withColumn(out, score("text")[0])
