"""Arrow/NumPy conversion and batch chunking to keep task memory bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopscout.llm.arrays import sizes_to_offsets, concat_ranges

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES = 1 << 20


class TextBuffer(NamedTuple):
    """Texts in a contiguous byte buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """View a string or binary column as bytes. Nulls are treated as empty strings."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return TextBuffer(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build a binary column from byte ranges of ``data``. Ranges may overlap."""
    sizes = ends - starts
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes)),
        pa.py_buffer(data[concat_ranges(starts, sizes)]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and offsets. Nulls are treated as empty lists."""
    return column.flatten(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def chunk_bounds(
    offsets: np.ndarray, max_size: int = _MAX_BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield segment index ranges of at most ``max_size`` elements. An oversized segment gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _MAX_BATCH_BYTES
) -> Batches:
    """Split batches so that each has at most ``max_bytes`` bytes of ``text``, or a single row."""
    for batch in batches:
        for start, end in chunk_bounds(
            to_text_buffer(batch["text"]).offsets, max_bytes
        ):
            yield batch.slice(start, end - start)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal numeric ``keys``, followed by the row count."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Groups must be of bounded size."""
    pending = None
    for batch in batches:
        if not len(batch):
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(group_offsets(combined, keys)[-2])
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending
