"""Helpers for functions that receive a table partition as Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a task works on at once; a longer single text is a slice of its own.
SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of ``column``'s text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = int(np.searchsorted(total, before + max_bytes, side="right"))
            end = max(end, start + 1)
            yield batch.slice(start, end - start)
            start = end


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Row boundaries of a list array, counted from its first element."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets`` (rows without values give zero)."""
    shape = (len(values) + 1, *values.shape[1:])
    running = np.zeros(shape, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]
