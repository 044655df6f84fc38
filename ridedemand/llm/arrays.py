"""Helpers for converting between Arrow batches and NumPy inside tasks, in bounded-size chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of binary ``values`` and the n + 1 offsets delimiting them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batch_by_bytes(
    batch: pa.RecordBatch, col_name: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with under ``target_bytes`` of ``col_name``, excluding each slice's last row."""
    _, offsets = to_bytes_and_offsets(batch[col_name])
    for start, end in zip(*runs(offsets[:-1] // target_bytes)):
        yield batch.slice(start, end - start)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n segment lengths to n + 1 cumulative offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
