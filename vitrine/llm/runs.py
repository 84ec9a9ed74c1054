"""Periodic runs: stretches of words that repeat with a fixed period.

A run of period ``p`` is a pair of equal word sequences, ``p`` words apart and
at least ``p`` words long, that differ in the word before and in the word
after. Such maximal pairs are what this module lists, so no run is ever
extended word by word. Suffixes that share their first words are neighbours in
sorted order; bottom-up, intervals of neighbours merge into those of shorter
common prefixes. Each interval holds its places by the word to their left, and
where two intervals meet, only places with different left words and a fitting
distance form pairs. Suffixes that share fewer than half the shortest run with
all others are never looked at.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import slices, text_bytes
from vitrine.llm.features import number_words

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of ``keys``, and for each key the place of its first equal in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1))
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(first, np.diff(first, append=len(keys)))
    return order, ranks


def repeated_suffixes(words: np.ndarray, sizes: np.ndarray, shared: int) -> Iterator[np.ndarray]:
    """Places whose following words occur again in the same text, in sorted order of these words.

    ``words`` are the word numbers of all texts in a row. Each array holds
    neighbours that share at least ``shared`` words (4 to 8) with the next.
    """
    n = len(words)
    if n < 2:
        return
    ends = np.repeat(np.cumsum(sizes), sizes)

    def doubled(ranks: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
        """Sort keys for twice ``step`` words; the end of a text comes before any word."""
        after = at + step
        inside = after < ends[at]
        return ranks[at] * (n + 1) + np.where(inside, ranks[np.where(inside, after, 0)] + 1, 0)

    places = np.arange(n)
    _, ranks = _ranks(np.repeat(np.arange(len(sizes)), sizes) * (int(words.max()) + 1) + words)
    _, two = _ranks(doubled(ranks, places, 1))
    _, four = _ranks(doubled(two, places, 2))
    order, ranks = _ranks(doubled(four, places, 4))

    # Neighbours share these words if two overlapping windows of four agree.
    more = shared - 4
    a, b = order[:-1], order[1:]
    alike = (four[a] == four[b]) & (a + shared <= ends[a]) & (b + shared <= ends[b])
    alike[alike] = four[a[alike] + more] == four[b[alike] + more]

    # Suffixes that are still equal are sorted by twice as many words, until none are.
    step, tied = 8, np.flatnonzero(np.bincount(ranks, minlength=n)[ranks] > 1)
    while len(tied):
        group = ranks[tied]
        inner, finer = _ranks(doubled(ranks, tied, step))
        ranks[tied] = group + finer - np.searchsorted(group[inner], group)
        tied, step = tied[np.bincount(ranks[tied])[ranks[tied]] > 1], step * 2
    order = np.argsort(ranks)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], alike.astype(np.int8), [0]])))
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        yield order[begin : end + 1]


def _common_prefixes(text: list[int], groups: list[list[int]], shared: int) -> dict[int, int]:
    """How many words each place shares with the one before it in its group; at least ``shared``."""
    before = {place: other for group in groups for other, place in zip(group, group[1:])}
    lengths, last, n = {}, -2, 0
    for place in sorted(before):
        other = before[place]
        # In text order, a place shares at least one word less than the place before it did.
        n = max(shared, n - 1) if place == last + 1 else shared
        top = len(text) - max(place, other)
        while n < top and text[place + n] == text[other + n]:
            n += 1
        lengths[place], last = n, place
    return lengths


class _Interval:
    """Places with a common prefix, in text order, also by the word to their left."""

    __slots__ = ("places", "by_left")

    def __init__(self, place: int, left: int):
        self.places, self.by_left = [place], {left: [place]}

    def absorb(self, other: _Interval) -> None:
        for p in other.places:
            insort(self.places, p)
        for left, places in other.by_left.items():
            own = self.by_left.setdefault(left, places)
            if own is not places:
                for p in places:
                    insort(own, p)


def _maximal_pairs(small: _Interval, large: _Interval, lefts: list[int], prefix: int, least: int) -> Iterator[tuple[int, int]]:
    """Places of either interval with different left words, ``least`` to ``prefix`` words apart."""
    places, classes = large.places, large.by_left
    for p in small.places:
        low, high = bisect_left(places, p - prefix), bisect_left(places, p + prefix + 1)
        if low == high:
            continue
        left = lefts[p]
        if high - low <= len(classes):
            near = [q for q in places[low:high] if lefts[q] != left]
        else:  # a long run: most places nearby have the same left word
            near = [q for word, own in classes.items() if word != left for q in own[bisect_left(own, p - prefix) : bisect_left(own, p + prefix + 1)]]
        for q in near:
            if abs(p - q) >= least:
                yield (p, q) if p < q else (q, p)


def find_runs(text: list[int], groups: list[list[int]], shortest: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    ``groups`` are the text's :func:`repeated_suffixes` for half the shortest run.
    """
    lefts, found = [-1, *text], {}
    prefixes = _common_prefixes(text, groups, (shortest + 1) // 2)
    for neighbours in groups:
        waiting: list[tuple[int, _Interval]] = []
        for place, after in zip(neighbours, [*map(prefixes.get, neighbours[1:]), -1]):
            interval = _Interval(place, lefts[place])
            while waiting and waiting[-1][0] >= after:
                prefix, other = waiting.pop()
                small, large = sorted((interval, other), key=lambda i: len(i.places))
                for p, q in _maximal_pairs(small, large, lefts, prefix, max(1, shortest - prefix)):
                    run = (p, q - p + prefix)
                    found[run] = min(found.get(run, q - p), q - p)
                large.absorb(small)
                interval = large
            waiting.append((after, interval))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """The runs of each text, and the text without their repeats.

    Words are what ASCII white space separates, numbered from 0. A run has at
    least ``shortest`` words (8 to 16) and twice its smallest ``period``, and no
    word before or after it continues the period. Returns ``doc_id``,
    ``n_words``, ``runs`` by start and then period, and ``collapsed``: the words
    that no run contains after its first period, joined by single spaces. A
    null or empty text has no runs and an empty ``collapsed``. Every row is
    judged by itself, so repeated rows give repeated results; columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    if not 8 <= shortest <= 16:
        raise ValueError("the shortest run has 8 to 16 words")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            texts = text_bytes(batch, "text")
            words, sizes, _ = number_words(texts)
            begins = np.cumsum(sizes) - sizes
            groups: dict[int, list[list[int]]] = {}
            for neighbours in repeated_suffixes(words, sizes, (shortest + 1) // 2):
                row = int(np.searchsorted(begins, neighbours[0], side="right")) - 1
                groups.setdefault(row, []).append((neighbours - begins[row]).tolist())
            runs, collapsed = [[] for _ in texts], [b" ".join(t.split()) for t in texts]
            for row, own in groups.items():
                runs[row] = find_runs(words[begins[row] : begins[row] + sizes[row]].tolist(), own, shortest)
                if runs[row]:
                    collapsed[row] = b" ".join(without_repeats(texts[row].split(), runs[row]))
            found = np.array([r for own in runs for r in own], dtype=np.int64).reshape(-1, 3)
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], names=["start", "length", "period"])
            )
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
