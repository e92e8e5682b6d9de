"""Corpus-wide counts of hashed keys, joined back to the blocks that contain the keys.

A text has about as many n-grams as it has bytes to shuffle, so one Spark row per n-gram would cost many times the corpus
size. Each block therefore pre-aggregates its own keys and sends one compressed row to each partition of the count table.
A key takes one entry per block regardless of its frequency. Each partition sums the counts it receives, joins the totals
to the keys of each row, and returns them to the sending block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from morrowatt.llm.arrays import bounds_from_sizes, group_bounds, make_table
from morrowatt.llm.corpus import BlockedRows

KEY_BITS = 56
FAN_OUT = 4096

COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "key_steps": pa.binary(),
        "counts": pa.binary(),
    }
)
TOTALS_SCHEMA = pa.schema(
    {"block": pa.int32(), "sender": pa.int32(), "totals": pa.binary()}
)


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Convert uniformly distributed 64-bit hashes to count table keys."""
    return (hashes >> np.uint64(64 - KEY_BITS)).view(np.int64)


def compute_corpus_totals(
    blocks: BlockedRows,
    count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compute the corpus-wide counts of each block's keys, as rows to decode with :func:`read_totals`.

    ``count_keys`` returns a block's distinct keys in ascending order, and their counts. The count table is partitioned
    by hash range, with about as many partitions as there are blocks. With more than ``fan_out`` partitions, counts are
    summed in a multi-level tree aggregation, so that no task sends or receives more than ``fan_out`` rows.
    """
    depth = max(1, math.ceil(math.log(blocks.count, fan_out)))
    branching_factor = math.ceil(blocks.count ** (1 / depth))
    num_partitions = branching_factor**depth

    def route_counts(
        sender: int, keys: np.ndarray, counts: np.ndarray, tasks_per_range: int
    ) -> pa.Table:
        """Route each key to one of the ``tasks_per_range`` tasks that share its hash range at the next level."""
        partition_ids = keys // ((1 << KEY_BITS) // num_partitions + 1)
        receivers = (
            partition_ids // tasks_per_range * tasks_per_range
            + sender % tasks_per_range
        )
        bounds = group_bounds(receivers)
        key_deltas = _compress_arrays(
            [np.diff(keys[start:stop], prepend=0) for start, stop in pairwise(bounds)]
        )
        counts = _compress_arrays(
            [counts[start:stop] for start, stop in pairwise(bounds)]
        )
        return make_table(
            COUNTS_SCHEMA,
            receivers[bounds[:-1]],
            [sender] * len(counts),
            key_deltas,
            counts,
        )

    def tree_aggregate(counts_df: DataFrame, tasks_per_range: int) -> DataFrame:
        count_table = BlockedRows.deal(counts_df, num_partitions)
        if tasks_per_range == 1:
            return count_table.map(_join_totals, TOTALS_SCHEMA)
        partial_counts_df = count_table.map(
            lambda block, rows: route_counts(
                block,
                *_sum_counts_by_key(rows)[:2],
                tasks_per_range // branching_factor,
            ),
            COUNTS_SCHEMA,
        )
        return count_table.map_with(
            tree_aggregate(partial_counts_df, tasks_per_range // branching_factor),
            _join_totals,
            TOTALS_SCHEMA,
        )

    initial_tasks_per_range = num_partitions // branching_factor
    return tree_aggregate(
        blocks.map(
            lambda block, rows: route_counts(
                block, *count_keys(rows), initial_tasks_per_range
            ),
            COUNTS_SCHEMA,
        ),
        initial_tasks_per_range,
    )


def read_totals(rows: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each of a block's distinct keys, in key order."""
    return np.concatenate(
        [np.zeros(0, np.int64), *_decompress_arrays(rows.sort_by("sender")["totals"])]
    )


def _sum_counts_by_key(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each row's indices into the distinct keys."""
    counts = _decompress_arrays(rows["counts"])
    keys, inverse_indices = np.unique(
        np.concatenate(
            [np.cumsum(deltas) for deltas in _decompress_arrays(rows["key_steps"])]
        ),
        return_inverse=True,
    )
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, inverse_indices, np.concatenate(counts))
    return (
        keys,
        sums,
        np.split(
            inverse_indices,
            bounds_from_sizes([len(row_counts) for row_counts in counts])[1:-1],
        ),
    )


def _join_totals(
    block: int, rows: pa.Table, later_totals: pa.Table | None = None
) -> pa.Table:
    _, sums, key_indices = _sum_counts_by_key(rows)
    totals = sums if later_totals is None else read_totals(later_totals)
    return make_table(
        TOTALS_SCHEMA,
        rows["sender"],
        [block] * len(rows),
        _compress_arrays([totals[indices] for indices in key_indices]),
    )


def _compress_arrays(arrays: Sequence[np.ndarray]) -> list[bytes]:
    """Compress each integer array, grouping bytes by significance because most high-order bytes are zero."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())
        for values in arrays
    ]


def _decompress_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = (
        np.frombuffer(decompress(compressed), np.uint8).reshape(8, -1)
        for compressed in column.to_pylist()
    )
    return [planes.T.copy().view("<i8").ravel() for planes in byte_planes]
