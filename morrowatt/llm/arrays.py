"""NumPy and Arrow helpers for the work inside a task.

Many sequences are held as one flat array with *bounds*: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD_BYTES = 64
HASH_BATCH_SIZE = 1 << 15
# An Arrow view holds a value of up to this many bytes itself, and points to a longer one.
INLINE_BYTES = 12
# The numbers of two settings of the GNU C library's allocator.
M_TRIM_THRESHOLD, M_MMAP_THRESHOLD = -1, -3


def enable_memory_reuse() -> None:
    """Let this process keep up to 256 MB of freed arrays. On a virtual machine, mapping them afresh can be slow."""
    if platform.libc_ver()[0] == "glibc":
        set_option = ctypes.CDLL(None).mallopt
        set_option(M_MMAP_THRESHOLD, 32 << 20)
        set_option(M_TRIM_THRESHOLD, 256 << 20)


def make_table(schema: pa.Schema, *columns: object) -> pa.Table:
    """A table from one array or list for each field."""
    arrays = [
        (
            column.cast(kind)
            if isinstance(column, pa.Array | pa.ChunkedArray)
            else pa.array(column, kind)
        )
        for column, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``text`` has about ``text_bytes``. A longer text stays whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in pairwise(
            group_bounds(np.cumsum(sizes, dtype=np.int64) // text_bytes)
        ):
            yield batch.slice(start, stop - start)


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """The bounds of sequences of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """For each value, its place in its sequence."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The sequences as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_values(column: pa.ChunkedArray) -> np.ndarray:
    """The values of a column of lists, end to end."""
    return pc.list_flatten(column).combine_chunks().to_numpy(zero_copy_only=False)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, end to end, and their bounds."""
    array = column.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def byte_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Slices of under 2 GB of bytes as a binary column, without a Python object for each. They may overlap."""
    # A view is four numbers: the size, the first four bytes, a buffer's number and the start within that buffer.
    views = np.zeros((len(starts), 4), "<u4")
    views[:, 0], views[:, 1], views[:, 3] = sizes, uint64_windows(data)[starts], starts
    short = np.flatnonzero(sizes <= INLINE_BYTES)
    places = np.arange(INLINE_BYTES)
    inline = data.take(starts[short, None] + places, mode="clip")
    views.view(np.uint8)[short, 4:] = inline * (places < sizes[short, None])
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.large_binary()
    )


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts and stops of the runs of true values within each sequence, and which runs each sequence has."""
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1]
    last[:-1] &= ~mask[1:]
    borders = bounds[(bounds > 0) & (bounds < len(mask))]
    first[borders], last[borders - 1] = mask[borders], mask[borders - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def find_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts, stops and bounds of the words: runs of anything but ASCII white space."""
    return find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)


def uint64_windows(values: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes that start there as a little-endian number, with zeros past the end."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values), "<u8", padded, strides=values.itemsize)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which each bit depends on all others."""
    mixed = values ^ (values >> np.uint64(32))
    for shift in (29, 32):
        mixed *= HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty ``data[start:stop]``."""
    loads = uint64_windows(data)
    sizes = (stops - starts).astype(np.uint64)
    hashes = sizes * HASH_MULTIPLIER
    for first in range(0, len(starts), HASH_BATCH_SIZE):
        unread = np.arange(first, min(first + HASH_BATCH_SIZE, len(starts)))
        done = 0
        while len(unread) and done < LONG_WORD_BYTES:
            left = sizes[unread] - done
            next_bytes = loads[starts[unread] + done] << (64 - 8 * np.minimum(left, 8))
            hashes[unread] = mix64(hashes[unread] ^ next_bytes)
            unread, done = unread[left > 8], done + 8
        for index in unread:
            hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : stops[index]])
    return hashes


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and which words each text has."""
    starts, stops, word_bounds = find_words(data, bounds)
    return hash_slices(data, starts, stops), word_bounds


def count_within_segments(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each hash, how often its owner has it."""
    _, kind, counts = np.unique(
        hashes + owner.astype(np.uint64) * HASH_MULTIPLIER,
        return_inverse=True,
        return_counts=True,
    )
    return counts[kind]


def min_by_group(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, the smallest value of its class. Classes are small numbers from 0."""
    least = np.full(classes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, classes, values)
    return least[classes]
