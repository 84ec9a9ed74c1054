"""Hashed features of texts, computed once per distinct word of a batch.

Linear models over words and their n-grams give every word a fixed score, so a
document needs only the scores of its words, looked up by number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0x100000001B3)
#: Lower-cases A-Z and turns other ASCII characters into spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def number_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Word numbers of all texts in a row, the words of each text, and the distinct words.

    Words are what ASCII white space separates.
    """
    numbers = _Numbers()
    number, rows = numbers.__getitem__, []
    for text in texts:
        words = text.split()
        rows.append(np.fromiter(map(number, words), np.int32, len(words)))
    return np.concatenate([*rows, np.zeros(0, np.int32)]), np.array([len(r) for r in rows], dtype=np.int64), list(numbers)


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; zero for an empty run."""
    out = np.zeros((len(sizes), *values.shape[1:]), dtype=np.float64)
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[full], axis=0)
    return out


def ngram_slots(words: list[bytes], lengths: tuple[int, ...], bits: int, start_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of the byte n-grams of words, and the number of each slot's word.

    A word stands between two spaces, which belong to its n-grams, so a gram
    tells the start and end of a word from its middle. ``start_only`` keeps
    the grams that hold a word's start.
    """
    buffer = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    space = buffer == 32
    word_at = np.cumsum(space) - 1
    slots, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in lengths if words else ():
        count = max(0, len(buffer) - n + 1)
        keep = space[:count].copy() if start_only else np.ones(count, dtype=bool)
        for k in range(1, n - 1):
            keep &= ~space[k : k + count]
        at = np.flatnonzero(keep)
        value = np.full(len(at), n, dtype=np.uint64)
        for k in range(n):
            value = (value ^ buffer[at + k]) * STEP
        slots.append(((value * MIX) >> np.uint64(64 - bits)).astype(np.int64))
        owners.append(word_at[at])
    return np.concatenate(slots), np.concatenate(owners)


def text_scorer(score: Callable[[list[bytes]], np.ndarray], max_bytes: int = 1 << 20) -> Callable[[Column | str], Column]:
    """A column function that scores texts, at most about ``max_bytes`` at a time.

    ``score`` gets UTF-8 texts (null: empty) and returns a row of numbers for
    each; the column is an array of doubles.
    """

    def run(texts: pa.Array) -> pa.Array:
        values = pc.fill_null(texts.cast(pa.binary()), b"")
        sizes = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.searchsorted(sizes, np.arange(max_bytes, (sizes[-1] if len(sizes) else 0) + max_bytes, max_bytes), side="right")
        rows, begin = [], 0
        for end in [*cuts.tolist(), len(values)]:
            if end > begin:
                rows += score(values.slice(begin, end - begin).to_pylist()).tolist()
                begin = end
        return pa.array(rows, type=pa.list_(pa.float64()))

    # Non-deterministic in name only: the optimizer then keeps one evaluation per row.
    return F.arrow_udf(run, "array<double>").asNondeterministic()


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: str, folds: int) -> Column:
    """A fixed fold number of each row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All rows if there are at most ``size``, else about ``size`` of them, chosen by a hash of ``key``."""
    share = size / max(size, rows.count())
    return rows.where(F.pmod(F.xxhash64(F.lit(17), key), F.lit(1_000_000)) < share * 1_000_000)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of a bounded sample of labelled documents, on the driver.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null are left out.
    """
    chosen = bounded_sample(labels.select("doc_id", F.col(label).alias("_label")).dropna(), "doc_id", size)
    # The sample's size bounds the broadcast.
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_label").dropna().toArrow().sort_by("doc_id")
    return table["text"].cast(pa.binary()).to_pylist(), np.array(table["_label"].to_pylist())


def text_groups(texts: list[bytes], max_bytes: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in groups of about ``max_bytes``, with the place of each group's first."""
    begin = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= max_bytes or end == len(texts):
            yield begin, texts[begin:end]
            begin, size = end, 0
