"""Benchmark decontamination: short test items found inside long documents.

Items are partitioned by size. For each size class, a document is read in
overlapping windows twice as long as the class's largest item, so an item lies
whole in some window, of which it is a good part however long the document is.
Windows and items are compared by one-permutation MinHash: every shingle falls
in one of 64 bins, and each bin keeps its smallest hash. A common bin minimum
makes the pair a candidate; the exact share of the item's shingles that occur
in the document decides. An item too short for a shingle is one run of words,
which is looked up among the document's runs of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import slices, text_bytes
from vitrine.llm.features import text_scorer
from vitrine.llm.shingles import word_hashes, word_runs

BINS = 64
EMPTY = np.iinfo(np.uint64).max
FILTER_BITS = 20
MATCHES = "doc_id long, item_id long, containment double"


@dataclass(frozen=True)
class ItemIndex:
    """Items in size classes: shingles per item, and sorted bin minima per class.

    ``short`` holds, per number of words below ``size``, the items' hashes and numbers.
    """

    item_ids: list[int]
    shingles: list[np.ndarray]
    classes: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]
    short: dict[int, tuple[np.ndarray, np.ndarray]]
    size: int

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Numbers of the items that share a bin minimum with a window of the document."""
        found = [np.zeros(0, np.int64)]
        bins = (shingles % np.uint64(BINS)).astype(np.int64)
        at = np.arange(len(shingles))
        for length, minima, items, wanted in self.classes:
            # Blocks of `length` shingles; window w is the blocks w and w + 1.
            blocks = np.full((len(shingles) // length + 2, BINS), EMPTY, dtype=np.uint64)
            np.minimum.at(blocks, (at // length, bins), shingles)
            windows = np.minimum(blocks[:-1], blocks[1:]).ravel()
            windows = windows[wanted[(windows >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]]
            begin, end = np.searchsorted(minima, windows), np.searchsorted(minima, windows, side="right")
            for a, b in set(zip(begin[end > begin].tolist(), end[end > begin].tolist())):
                found.append(items[a:b])
        return np.unique(np.concatenate(found))

    def held(self, words: np.ndarray, containment: float) -> list[tuple[int, float]]:
        """The items in a document, given its word hashes: their ids and the share of each found."""
        running = word_runs(words, self.size)
        near = self.candidates(running)
        own = np.unique(running) if len(near) else running
        found = []
        for n in near.tolist():
            wanted = self.shingles[n]
            place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            share = float((own[place] == wanted).mean())
            if share >= containment:
                found.append((self.item_ids[n], share))
        for length, (hashes, items) in self.short.items():
            found += [(self.item_ids[n], 1.0) for n in items[np.isin(hashes, word_runs(words, length))].tolist()]
        return found


def build_index(item_ids: list[int], texts: list[bytes], size: int) -> ItemIndex:
    """An index of items. An item without words can't be found and is left out."""
    hashed = [(i, w) for i, w in zip(item_ids, word_hashes(texts)) if len(w)]
    kept = [(i, np.unique(word_runs(w, min(size, len(w))))) for i, w in hashed]
    lengths = np.array([len(w) for _, w in hashed], dtype=np.int64)
    short = {}
    for length in np.unique(lengths[lengths < size]).tolist():
        items = np.flatnonzero(lengths == length)
        short[length] = np.array([kept[n][1][0] for n in items], dtype=np.uint64), items
    classes = []
    for power in sorted({(len(s) - 1).bit_length() for (_, s), n in zip(kept, lengths) if n >= size}):
        minima, items = [], []
        for n, (_, s) in enumerate(kept):
            if lengths[n] >= size and (len(s) - 1).bit_length() == power:
                low = np.full(BINS, EMPTY, dtype=np.uint64)
                np.minimum.at(low, (s % np.uint64(BINS)).astype(np.int64), s)
                low = low[low != EMPTY]
                minima.append(low)
                items.append(np.full(len(low), n))
        low, owner = np.concatenate(minima), np.concatenate(items)
        order = np.argsort(low, kind="stable")
        wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
        wanted[(low >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        classes.append((1 << power, low[order], owner[order], wanted))
    return ItemIndex([i for i, _ in kept], [s for _, s in kept], classes, short, size)


def item_blocks(items: DataFrame, size: int, block: int) -> Iterator[Broadcast]:
    """Indexes of at most ``block`` items each, sent to all tasks."""
    blocks = -(-2 * items.count() // block)  # half full on average, as rows go to blocks by hash
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    for n in range(blocks):
        table = items.select("item_id", "text").where(part == n).toArrow().combine_chunks()
        texts = [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]
        yield items.sparkSession.sparkContext.broadcast(build_index(table["item_id"].to_pylist(), texts, size))


def find_items(docs: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8, block: int = 50_000) -> DataFrame:
    """Every document and item where the document holds the item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. A document holds an item if at least ``containment`` of the
    item's distinct shingles of ``size`` words occur in it. An item of fewer
    words must occur as it is, even if it is a single word. Null and empty
    texts hold nothing and lie in nothing. Repeated rows are each compared.
    Items are broadcast in blocks of at most ``block``; each block is compared
    with all documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def matches(index: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 4 << 20):
                words = word_hashes(text_bytes(batch, "text"))
                found = [(doc_id, *match) for doc_id, w in zip(batch.column("doc_id").to_pylist(), words) for match in index.value.held(w, containment)]
                if found:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))], names=["doc_id", "item_id", "containment"])

        return rows.mapInArrow(search, MATCHES)

    found = docs.sparkSession.createDataFrame([], MATCHES)
    for index in item_blocks(items, size, block):
        found = found.unionByName(matches(index))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8, block: int = 50_000) -> DataFrame:
    """``docs`` without the rows whose text holds an item (see ``find_items``).

    Each row is judged by its own text, whatever its ``doc_id``, and stays in place.
    """

    def held_by(index: Broadcast) -> Callable[[list[bytes]], np.ndarray]:
        return lambda texts: np.array([[len(index.value.held(w, containment))] for w in word_hashes(texts)])

    for index in item_blocks(items, size, block):
        docs = docs.where(text_scorer(held_by(index))("text")[0] == 0)
    return docs
