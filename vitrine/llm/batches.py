"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of one text or binary column.

    A batch holds at least one row, so one very long value stays whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(sizes) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for begin, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column, nulls as empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()
