"""Packing: documents concatenated and cut into sequences of fixed length.

The first pass encodes every document once and writes its ids together with
the count of ids before it in its partition. The partition totals, summed up,
give each document's global offset. The second pass cuts the stream of ids at
every multiple of the sequence length. Only the sequences at the borders of
partitions are put together from several records, and only the last sequence
can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import slices
from vitrine.llm.prefix_sums import add_part_base
from vitrine.llm.tokens import encoder
from vitrine.session import run_dir

ENCODED = "part int, doc_id long, before long, n_tokens long, ids binary"
PIECE = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{', '.join(f'{c}: long' for c in PIECE)}>>"
ARROW_SEQUENCE = pa.schema([
    ("sequence_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()),
    ("pieces", pa.list_(pa.struct([(c, pa.int64()) for c in PIECE]))),
])


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Write the ids of every document, and read them back.

    ``ids`` holds little-endian unsigned 32-bit integers, ``end_id`` last. A
    null or empty text gives ``end_id`` alone. Repeated rows stay repeated.
    ``before`` counts the ids before the document in its ``part``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, before = encoder(shared.value).encode, TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 4 << 20):
            ids = [encode_text(text) + end for text in batch.column("text").to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            yield pa.record_batch(
                [
                    pa.array(np.full(len(ids), part, dtype=np.int32)),
                    batch.column("doc_id"),
                    pa.array(before + np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array(ids, type=pa.binary()),
                ],
                names=["part", "doc_id", "before", "n_tokens", "ids"],
            )
            before += int(sizes.sum())

    path = run_dir(docs.sparkSession, "encoded")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(encode, ENCODED).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(ENCODED).parquet(path)


def fill_sequences(encoded: DataFrame, length: int = 2048) -> DataFrame:
    """Write the stream of ids cut at every multiple of ``length``, and read it back.

    Documents lie in a part in the order of the stream, so a task fills whole
    sequences by itself. A sequence that goes on in another part gives a
    boundary record on either side: a row with fewer than ``length`` ids.
    """
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    placed = add_part_base(encoded, totals, "part", "total", "base")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        pieces: list[dict] = []
        parts: list[bytes] = []
        sequence = filled = -1

        def close() -> None:
            if pieces:
                rows.append((sequence, sum(p["length"] for p in pieces), b"".join(parts), list(pieces)))
            pieces.clear()
            parts.clear()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), ARROW_SEQUENCE.types)]
            rows.clear()
            return pa.record_batch(columns, schema=ARROW_SEQUENCE)

        for batch in slices(batches, "ids"):
            for doc_id, first, size, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "n_tokens", "ids"))):
                start = 0
                while start < size:
                    number, offset = divmod(first + start, length)
                    if (number, offset) != (sequence, filled):
                        close()
                        sequence = number
                    taken = min(size - start, length - offset)
                    parts.append(ids[4 * start : 4 * (start + taken)])
                    pieces.append({"doc_id": doc_id, "start": start, "length": taken, "doc_tokens": size, "offset": offset})
                    start, filled = start + taken, offset + taken
                    if len(rows) >= 512:
                        yield flush()
        close()
        if rows:
            yield flush()

    path = run_dir(encoded.sparkSession, "sequences")
    placed = placed.select("doc_id", (F.col("base") + F.col("before")).alias("first"), "n_tokens", "ids")
    placed.mapInArrow(fill, SEQUENCE).write.option("compression", "zstd").parquet(path)
    return encoded.sparkSession.read.schema(SEQUENCE).parquet(path)


def join_boundaries(filled: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences: boundary records joined, the last sequence padded.

    The last one is padded with ``pad_id`` to ``length`` ids, unless its size
    is a power of two. ``n_tokens`` doesn't count the padding.
    """
    pad = np.array([pad_id], dtype="<u4").tobytes()
    record = F.struct(F.col("pieces")[0]["offset"].alias("offset"), F.hex("ids").alias("ids"), "pieces")
    joined = filled.where(F.col("n_tokens") < length).groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.array_sort(F.collect_list(record)).alias("records")
    )
    missing = F.when(F.expr("bit_count(n_tokens) = 1"), 0).otherwise(F.lit(length) - F.col("n_tokens"))
    ids = F.concat(F.concat_ws("", "records.ids"), F.repeat(F.lit(pad.hex()), missing.cast("int")))
    rest = joined.select("sequence_id", "n_tokens", F.unhex(ids).alias("ids"), F.flatten("records.pieces").alias("pieces"))
    return filled.where(F.col("n_tokens") == length).unionByName(rest)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """All documents packed into sequences of ``length`` ids, one row each.

    ``ids`` holds a sequence as little-endian unsigned 32-bit integers, and
    ``pieces`` tells which part of which document lies where in it. ``docs``
    has ``doc_id`` and ``text``; other columns are ignored. An empty table gives
    no sequences.
    """
    return join_boundaries(fill_sequences(encode_documents(docs, tokenizer_json, end_id), length), length)


def read_pieces(sequences: DataFrame) -> DataFrame:
    """The pieces of documents in sequences, one row each, with their ``ids``."""
    rows = sequences.select("sequence_id", F.col("ids").alias("all"), F.explode("pieces").alias("piece"))
    ids = F.expr("substring(all, cast(4 * piece.offset + 1 as int), cast(4 * piece.length as int))")
    return rows.select("piece.doc_id", "piece.start", "piece.length", "piece.doc_tokens", "sequence_id", "piece.offset", ids.alias("ids"))
