"""Reading text columns inside tasks that receive Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Text worked on at once; a task's memory stays a small multiple of it.
SLICE_BYTES = 4_000_000


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column's values as UTF-8 bytes; null is empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def rows_by_size(sizes: list[int], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of rows whose sizes add up to about the limit; a larger row
    stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for rows in rows_by_size(sizes, limit):
            yield batch.slice(rows.start, rows.stop - rows.start)
