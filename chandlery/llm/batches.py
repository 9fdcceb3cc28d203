"""Executor-side helpers for Arrow string arrays: raw byte access and size-bounded slicing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``, not counting each slice's last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // max_bytes, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end)
    # An idle worker would otherwise retain the memory allocated while processing the slices.
    pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """Build a string or binary array from bytes and value offsets, without copying the bytes."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
