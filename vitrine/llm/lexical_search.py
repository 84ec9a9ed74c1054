"""Ranked lexical search over blocked posting lists.

The index cuts every term's posting list into blocks of similar documents.
All lists share one order of the documents, by similarity and length, so the
blocks of different terms that cover the same documents form one row. Its
summary holds, for each term, the greatest weight the term has in any of these
documents. For a query, the summary gives a score that no document of the block
exceeds. A block is skipped only if this bound stays below the scores of enough
documents found already, so the results are exact.

Scores are integers: a term found ``tf`` times in a document counts
``w * (10^9 * tf div (1000 * tf + 12 * m))``. ``w`` falls with the number of
documents that hold the term, and ``m`` grows with the document's length from
75, at no length, to 100 at the mean one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import slices, text_bytes
from vitrine.llm.features import number_words
from vitrine.session import run_dir

#: Lower-cases A-Z and turns other ASCII characters than letters and digits into spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Documents in a block.
BLOCK = 16
#: Similarity is judged by the most frequent terms, against some of the documents as centres.
FREQUENT, CENTRES = 128, 32
#: Blocks opened for each query before its first threshold is known.
FIRST = 4
#: Blocks searched at a time.
TOGETHER = 64
#: About how many postings are scored at a time.
POSTINGS = 1 << 20
#: Bytes in a row group of the stored index. Blocks are long rows, and Spark reads up to 4096 rows of a row group at once.
ROW_GROUP = 16 << 20
#: Queries are searched in groups of about this many distinct terms.
GROUP_TERMS = 1 << 20

#: One row per block. Entry ``i`` of ``terms`` has the greatest factor ``tops[i]`` and ``counts[i]`` of the postings
#: that follow each other in ``slots`` (places in ``doc_ids``) and ``factors``.
INDEX = "doc_ids array<bigint>, terms array<bigint>, tops array<int>, counts array<int>, slots array<int>, factors array<int>"


@dataclass
class SearchIndex:
    """Stored blocks, and how many documents they hold."""

    blocks: DataFrame
    documents: int


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words)).view(np.int64)


def _similar_order(rows: np.ndarray, words: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Documents by their nearest centre, then by length."""
    frequent = np.argsort(-np.bincount(words), kind="stable")[:FREQUENT]
    column = np.full(int(words.max()) + 1, -1)
    column[frequent] = np.arange(len(frequent))
    known = column[words] >= 0
    vectors = np.zeros((len(sizes), len(frequent)), np.float32)
    vectors[rows[known], column[words[known]]] = np.sqrt(times[known])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    centres = vectors[np.linspace(0, len(sizes) - 1, min(CENTRES, len(sizes))).astype(int)]
    return np.lexsort((sizes, np.argmax(vectors @ centres.T, axis=1)))


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def _block_rows(ids: pa.Array, texts: list[bytes], documents: int, terms: int) -> pa.RecordBatch | None:
    """The index rows of some documents."""
    flat, sizes, words = number_words([t.translate(TERM_BYTES) for t in texts])
    if not words:
        return None
    pairs, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(words) + flat, return_counts=True)
    row, word = pairs // len(words), pairs % len(words)
    order = _similar_order(row, word, times, sizes)
    order = order[sizes[order] > 0]
    place = np.empty(len(sizes), np.int64)
    place[order] = np.arange(len(order))
    length = 75 + 25 * sizes * documents // terms
    factor = 10**9 * times // (1000 * times + 12 * length[row])

    # Postings by block, then term.
    entry = place[row] // BLOCK * len(words) + word
    by_entry = np.argsort(entry, kind="stable")
    factor, slot, entry = factor[by_entry], place[row][by_entry] % BLOCK, entry[by_entry]
    first = np.flatnonzero(np.diff(entry, prepend=-1))
    counts, block = np.diff(first, append=len(entry)), entry[first] // len(words)
    entries, postings = np.bincount(block), np.bincount(entry // len(words))
    documents_in = np.bincount(np.arange(len(order)) // BLOCK)
    return pa.record_batch([
        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(documents_in)]), pa.int32()), ids.take(pa.array(order))),
        _lists(_hashes(words)[entry[first] % len(words)], entries, pa.int64()), _lists(np.maximum.reduceat(factor, first), entries, pa.int32()),
        _lists(counts, entries, pa.int32()), _lists(slot, postings, pa.int32()), _lists(factor, postings, pa.int32()),
    ], names=["doc_ids", "terms", "tops", "counts", "slots", "factors"])


def build_index(docs: DataFrame) -> SearchIndex:
    """Index every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Terms are runs of letters and digits (all non-ASCII characters count as
    such), A-Z in lower case, known by 64-bit hashes. Null texts and texts
    without terms are in no block. Rows that share a ``doc_id`` are documents of
    their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = F.regexp_count("text", F.lit(TERM)).cast("long")
    documents, terms = rows.select(size.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            found = _block_rows(batch.column("doc_id"), text_bytes(batch, "text"), documents, terms)
            if found is not None:
                yield found

    path = run_dir(spark, "search-index")
    rows.mapInArrow(index, INDEX).write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP).parquet(path)
    return SearchIndex(spark.read.schema(INDEX).parquet(path), documents)


def _entries(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy()


def _known_terms(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries of the batch are among the sorted ``terms``, and their places there."""
    own = _entries(batch, "terms")
    at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
    known = np.flatnonzero(terms[at] == own)
    return known, at[known]


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges in a row, and which range each belongs to."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner], owner


def _document_counts(blocks: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``terms`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            known, at = _known_terms(batch, terms)
            np.add.at(total, at, _entries(batch, "counts")[known])
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "documents"])

    sums = blocks.select("terms", "counts").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[sums["term"].to_numpy()] = sums["documents"].to_numpy()
    return out


class _Queries:
    """Queries by term: the weight of each term in each query that holds it."""

    def __init__(self, index: SearchIndex, query: np.ndarray, term: np.ndarray, times: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.terms, counts = np.unique(term, return_counts=True)
        held = _document_counts(index.blocks, self.terms)
        weight = np.floor(1000 * np.log((2 * index.documents + 2) / (2 * held + 1))).astype(np.int64)
        self.counts, self.starts = counts, np.cumsum(counts) - counts
        self.query, self.weight = query[order], times[order] * np.repeat(weight, counts)
        self.number = int(query.max()) + 1


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the best scores of each query, equal ones by document; ``ids`` are sortable."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[nth < most]


def _parts(pair: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Places of all entries in parts of about ``POSTINGS`` postings; entries of one ``pair`` stay together."""
    if sizes.sum() <= POSTINGS:
        return [np.arange(len(pair))]
    order = np.argsort(pair, kind="stable")
    first = np.flatnonzero(np.diff(pair[order], prepend=-1))
    part = (np.cumsum(sizes[order]) // POSTINGS)[first]
    return np.split(order, first[np.flatnonzero(np.diff(part)) + 1])


def _search_blocks(batches: Iterator[pa.RecordBatch], queries: _Queries, most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among the given blocks."""
    nobody = np.iinfo(np.int64).max  # a null doc_id comes last
    best = [np.zeros(0, np.int64)] * 3
    threshold = np.ones(queries.number, np.int64)
    for batch in (b.slice(begin, TOGETHER) for b in batches for begin in range(0, b.num_rows, TOGETHER)):
        known, at = _known_terms(batch, queries.terms)
        if not len(known):
            continue
        entry_block = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy())
        use, owner = _spread(queries.starts[at], queries.counts[at])
        entry, query, weight = known[owner], queries.query[use], queries.weight[use]
        pair = query * batch.num_rows + entry_block[entry]
        bounds = np.zeros(queries.number * batch.num_rows, np.int64)
        np.add.at(bounds, pair, weight * _entries(batch, "tops")[entry].astype(np.int64))
        bounds = bounds.reshape(queries.number, -1)

        counts = _entries(batch, "counts").astype(np.int64)
        starts, slots, factors = np.cumsum(counts) - counts, _entries(batch, "slots"), _entries(batch, "factors")
        ids = pc.fill_null(batch.column("doc_ids").flatten(), nobody).to_numpy()
        first_id = np.cumsum(pc.list_value_length(batch.column("doc_ids")).to_numpy().astype(np.int64))
        first_id = np.concatenate([[0], first_id[:-1]])

        opened = np.zeros_like(bounds, dtype=bool)
        leading = np.argpartition(-bounds, min(FIRST, batch.num_rows) - 1, axis=1)[:, :FIRST]
        np.put_along_axis(opened, leading, True, axis=1)
        done = np.zeros_like(opened)
        for _ in range(2):
            opened &= (bounds >= threshold[:, None]) & ~done
            chosen = np.flatnonzero(opened.ravel()[pair])
            for part in _parts(pair[chosen], counts[entry[chosen]]):
                use = chosen[part]
                posting, owner = _spread(starts[entry[use]], counts[entry[use]])
                document = pair[use][owner] * BLOCK + slots[posting]
                found, number = np.unique(document, return_inverse=True)
                score = np.zeros(len(found), np.int64)
                np.add.at(score, number, weight[use][owner] * factors[posting])
                whose, block = found // BLOCK // batch.num_rows, found // BLOCK % batch.num_rows
                merged = [np.concatenate(c) for c in zip(best, (whose, score, ids[first_id[block] + found % BLOCK]))]
                kept = _best(merged[0], merged[1], merged[2], most)
                best = [c[kept] for c in merged]
            full = np.bincount(best[0], minlength=queries.number) == most
            lowest = np.full(queries.number, nobody)
            np.minimum.at(lowest, best[0], best[1])
            threshold = np.where(full, np.maximum(lowest, 1), 1)
            done |= opened
            opened = ~done
    positive = best[1] > 0
    query, score, ids = (c[positive] for c in best)
    yield pa.record_batch([pa.array(query), pa.array(ids, mask=ids == nobody), pa.array(score)], names=["query", "doc_id", "score"])


def search(index: SearchIndex, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``, its terms count as often as they
    occur. Rows that share an ``item_id`` form one query. Only scores above 0
    are returned, equal ones by ascending ``doc_id``, null last. An item without
    terms, or without any document that holds one, gives no rows.
    """
    spark = items.sparkSession
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    terms = words.groupBy("item_id", "term").agg(F.count("*").alias("times"))
    before = F.sum("n").over(Window.orderBy("item_id").rowsBetween(Window.unboundedPreceding, -1))
    groups = terms.groupBy("item_id").agg(F.count("*").alias("n")).withColumn("part", F.floor(F.coalesce(before, F.lit(0)) / GROUP_TERMS))
    path = run_dir(spark, "search-terms")
    terms.join(groups.select(F.col("item_id").alias("_item"), "part"), F.expr("item_id <=> _item")).drop("_item").write.parquet(path)
    terms = spark.read.parquet(path)

    found = spark.createDataFrame([], terms.select("item_id").schema.add("doc_id", "long").add("score", "long"))
    for part in range((terms.agg(F.max("part")).first()[0] or 0) + 1):
        own = terms.where(F.col("part") == part).toArrow()
        if own.num_rows:
            names = own["item_id"].combine_chunks().dictionary_encode()
            queries = _Queries(index, names.indices.to_numpy().astype(np.int64), _hashes(own["term"].cast(pa.binary()).to_pylist()), own["times"].to_numpy())
            shared = spark.sparkContext.broadcast((queries, most))
            hits = index.blocks.mapInArrow(lambda batches, shared=shared: _search_blocks(batches, *shared.value), "query long, doc_id long, score long")
            numbered = spark.createDataFrame(pa.table({"query": pa.array(range(len(names.dictionary)), pa.int64()), "item_id": names.dictionary}))
            found = found.unionByName(hits.join(F.broadcast(numbered), "query").select("item_id", "doc_id", "score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
