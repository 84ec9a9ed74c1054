"""Token files with random access to every token.

A segment stores the ids of consecutive documents as directly addressable
codes. The lowest eight bits of every id form level 0. A bitmap tells which
ids have higher bits; those continue, in order, in the next level. The n-th id
is found by following its bits: its place in the next level is the number of
set bits before it, read from a directory with the count at every 512th bit.
No block is decoded on the way.

Segment layout, all numbers little-endian: ``VTOK``, then the part, the ids
before the segment in its part, the number of documents, ids and levels (five
64-bit integers); document numbers and sizes (64-bit each); then per level its
length (64-bit), bytes, bitmap and directory (64-bit counts). A file holds one
segment and a final line break.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.batches import slices
from vitrine.llm.prefix_sums import add_part_base
from vitrine.llm.tokens import encoder

MAGIC = b"VTOK"
RANK_STEP = 512
DECODED = "part int, doc_id long, before long, n_tokens long, ids binary"
#: Stands for a null document number.
NO_DOC = np.iinfo(np.int64).min


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level: its bytes, its continuation bitmap and its rank directory."""
    levels = []
    while len(ids):
        more = ids > 255
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64)
        levels.append((ids.astype(np.uint8), bitmap, np.cumsum(counts) - counts))
        ids = ids[more] >> 8
    return levels


def decode_levels(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype=np.uint32)
    for chunks, bitmap, _ in reversed(levels):
        more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)
        low = chunks.astype(np.uint32)
        low[more] |= ids << 8
        ids = low
    return ids


class Segment:
    """One segment of a token file, from its bytes (a memory map will do)."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a token segment")
        self.part, self.before, docs, self.n_tokens, n_levels = struct.unpack_from("<5q", content, 4)
        at = 44
        self.doc_ids = np.frombuffer(content, "<i8", docs, at)
        self.sizes = np.frombuffer(content, "<i8", docs, at + 8 * docs)
        at += 16 * docs
        self.levels = []
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<q", content, at)
            bits, steps = -(-n // 8), -(-n // RANK_STEP)
            chunks = np.frombuffer(content, np.uint8, n, at + 8)
            bitmap = np.frombuffer(content, np.uint8, bits, at + 8 + n)
            ranks = np.frombuffer(content, "<i8", steps, at + 8 + n + bits)
            self.levels.append((chunks, bitmap, ranks))
            at += 8 + n + bits + 8 * steps

    def __getitem__(self, n: int) -> int:
        """The n-th id, without decoding any other."""
        if not 0 <= n < self.n_tokens:
            raise IndexError(n)
        value = shift = 0
        for chunks, bitmap, ranks in self.levels:
            value |= int(chunks[n]) << shift
            if not bitmap[n >> 3] >> (n & 7) & 1:
                break
            step = n // RANK_STEP
            earlier = int.from_bytes(bitmap[step * RANK_STEP // 8 : (n >> 3) + 1].tobytes(), "little")
            n = int(ranks[step]) + (earlier & ((1 << (n - step * RANK_STEP)) - 1)).bit_count()
            shift += 8
        return value

    def ids(self) -> np.ndarray:
        return decode_levels(self.levels)


def segment_bytes(part: int, before: int, doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """A segment of the given documents, each with its ids."""
    tokens = np.frombuffer(b"".join(ids), "<u4")
    levels = encode_levels(tokens)
    numbers = np.array([NO_DOC if d is None else d for d in doc_ids], dtype="<i8")
    sizes = np.array([len(x) // 4 for x in ids], dtype="<i8")
    out = [MAGIC, struct.pack("<5q", part, before, len(ids), len(tokens), len(levels)), numbers.tobytes(), sizes.tobytes()]
    for chunks, bitmap, ranks in levels:
        out += [struct.pack("<q", len(chunks)), chunks.tobytes(), bitmap.tobytes(), ranks.astype("<i8").tobytes()]
    return b"".join(out)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, partitions: int | None = None) -> None:
    """Write the ids of all documents to new files under ``path``, by ascending ``doc_id``.

    Each document ends with ``end_id``; a null or empty text is ``end_id``
    alone. Documents with the same number are all written, by text; null
    numbers come first. A segment closes after about 8 MB of text, so no file
    and no task grows with the table.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, before = encoder(shared.value).encode, TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids = [encode_text(text) + end for text in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array([segment_bytes(part, before, batch.column("doc_id").to_pylist(), ids)], type=pa.binary())], names=["segment"])
            before += sum(map(len, ids)) // 4

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments = rows.repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, "segment binary")
    # The text writer stores the bytes of a value as they are, here one value a file.
    segments.select(F.col("segment").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files.

    Per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                segment = Segment(content.as_py())
                ids = segment.ids().astype("<u4").tobytes()
                ends = np.cumsum(segment.sizes)
                starts = ends - segment.sizes
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(ends), segment.part, dtype=np.int32)),
                        pa.array(segment.doc_ids, mask=segment.doc_ids == NO_DOC),
                        pa.array(segment.before + starts),
                        pa.array(segment.sizes),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], type=pa.binary()),
                    ],
                    names=["part", "doc_id", "before", "n_tokens", "ids"],
                )

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [struct.unpack_from("<5q", head.as_py(), 4) for head in batch.column("head")]
            yield pa.record_batch([pa.array([h[0] for h in heads], pa.int32()), pa.array([h[3] for h in heads], pa.int64())], names=["part", "total"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path)
    heads = files.select(F.substring("content", 1, 44).alias("head")).mapInArrow(totals, "part int, total long")
    sums = heads.groupBy("part").agg(F.sum("total").alias("total"))
    placed = add_part_base(files.select("content").mapInArrow(decode, DECODED), sums, "part", "total", "base")
    return placed.select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")
