"""Tables of counters of a fixed size, counted by every task and added up.

A task sends its table in segments. Those with the same number are added where
they meet, so no task and not the driver holds more than one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT = 1 << 16


def segments(counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The segments of a table that aren't all zero: their numbers and counts."""
    parts = counts.reshape(-1, SEGMENT)
    used = np.flatnonzero(parts.any(axis=1))
    return pa.array(used.astype(np.int32)), pa.array([parts[k].astype("<f4").tobytes() for k in used], pa.binary())


def add_segments(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' tables; ``rows`` has ``segment`` and ``counts``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, part in zip(batch.column("segment").to_pylist(), batch.column("counts")):
                sums[segment] = sums.get(segment, 0.0) + np.frombuffer(part.as_py(), "<f4").astype(np.float64)
        for segment, total in sums.items():
            yield pa.record_batch([pa.array([segment], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["segment", "counts"])

    out = np.zeros(size)
    added = rows.select("segment", "counts").repartition("segment").mapInArrow(add_up, "segment int, counts binary")
    for row in added.toLocalIterator():
        out[row.segment * SEGMENT : (row.segment + 1) * SEGMENT] = np.frombuffer(row.counts, "<f8")
    return out
