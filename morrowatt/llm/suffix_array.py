"""Exact substring deduplication using suffix arrays built by two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from morrowatt.llm import arrays
from morrowatt.llm.corpus import MEGABYTE, BlockedRows, select_texts
from morrowatt.llm.repeats import (
    SPAN_LIST,
    Pieces,
    RepeatSearch,
    spans_to_mask,
    find_maximal_spans,
)

TERMINATOR = -1
MAX_CHARACTER_BYTES = 4

RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPAN_LIST,
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    carry: Column | None = None,
    anchor_load: int = 2048,
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Remove every ``min_bytes``-byte UTF-8 substring of ``docs`` (``doc_id``, ``text``) that also occurs earlier.

    An earlier occurrence is one in a document with a smaller id, or at a smaller offset in the same document;
    occurrences may overlap. Duplicates are detected on the original input and never cross document boundaries. Suffixes
    are partitioned so that those sharing a ``min_bytes`` prefix are colocated (see :mod:`morrowatt.llm.repeats`), and
    a suffix array is built per partition. ``anchor_load`` and ``block_bytes`` limit the work per task and do not affect
    the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, ``[start, stop)``), ``kept``
    (the remaining bytes) and, if given, ``carry`` as ``carried``. With ``whole_characters``, partially removed
    characters are removed entirely, so that ``kept`` is valid UTF-8.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id each produce a result and are
    ordered by text, so one of two identical rows counts as a duplicate of the other. Rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    texts_df = select_texts(docs)
    schema = RESULT_SCHEMA
    if carry is not None:
        texts_df = select_texts(docs, carry.alias("carried"))
        schema = RESULT_SCHEMA.append(
            pa.field("carried", to_arrow_type(texts_df.schema["carried"].dataType))
        )
    search = RepeatSearch(
        min_bytes,
        np.uint8,
        lambda data, bounds: (data, bounds),
        equal_prefixes,
        True,
        anchor_load,
    )
    return search.run(
        BlockedRows.of_texts(texts_df, block_bytes),
        partial(_remove_repeated_bytes, schema, whole_characters),
        schema,
    )


def equal_prefixes(pieces: Pieces, length: int) -> np.ndarray:
    """Return a group id for each suffix of at least ``length`` bytes; equal ``length``-byte prefixes share an id."""
    text = append_terminators(pieces.symbols, pieces.bounds)
    suffix_array = build_suffix_array(text)
    group_ids = np.empty(len(text), np.int64)
    group_ids[suffix_array] = np.cumsum(build_lcp_array(text, suffix_array) < length)
    return group_ids[_suffix_lengths(text) >= length]


def append_terminators(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append ``TERMINATOR`` to each non-empty string. A terminator sorts before all bytes and all later terminators."""
    return np.insert(data.astype(np.int16), bounds[1:], TERMINATOR)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. ``text`` must come from :func:`append_terminators`.

    The first stage sorts only the S-type suffixes (those smaller than their successors). The second stage induces the
    order of the L-type suffixes: it scans the first-byte buckets in ascending order and appends each suffix's L-type
    predecessor to that predecessor's bucket. Within a bucket, induced suffixes come first.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    s_type_buckets = _group_by_first_byte(
        text, _sort_suffixes_by_comparison(text, np.flatnonzero(is_s_type))
    )

    l_type_buckets = defaultdict(list)
    sorted_chunks = []

    def append_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        for byte, predecessors in _group_by_first_byte(
            text, suffixes[~is_s_type[suffixes - 1]] - 1
        ).items():
            l_type_buckets[byte].append(predecessors)

    for bucket in range(TERMINATOR, 256):
        while bucket in l_type_buckets:
            append_and_induce(np.concatenate(l_type_buckets.pop(bucket)))
        if bucket in s_type_buckets:
            append_and_induce(s_type_buckets[bucket])
    return np.concatenate(sorted_chunks)


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one; 0 for the first.

    Only irreducible LCP values are computed directly. If adjacent suffixes are preceded by the same byte, their match
    ends where their predecessors' match does (Kärkkäinen et al., 2009). A long repeat is therefore compared once
    rather than once per byte.
    """
    windows = arrays.uint64_windows(text.astype(np.uint8)).copy()
    lengths = _suffix_lengths(text)
    preceding_bytes = text[suffix_array - 1]
    irreducible = np.flatnonzero(
        (preceding_bytes[:-1] != preceding_bytes[1:])
        | (preceding_bytes[1:] == TERMINATOR)
    )
    prev_starts = suffix_array[irreducible]
    starts = suffix_array[irreducible + 1]
    max_lcp = np.minimum(lengths[starts], lengths[prev_starts])
    lcp = np.zeros(len(starts), np.int64)
    active_pairs, offset = np.flatnonzero(max_lcp), 0
    while len(active_pairs):
        diff_bits = (
            windows[starts[active_pairs] + offset]
            ^ windows[prev_starts[active_pairs] + offset]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        lcp[active_pairs] += equal_bytes
        offset += 8
        active_pairs = active_pairs[
            (equal_bytes == 8) & (max_lcp[active_pairs] > offset)
        ]
    match_ends = np.arange(len(text))
    match_ends[starts] += np.minimum(lcp, max_lcp)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _sort_suffixes_by_comparison(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Stably sort suffixes by bytewise comparison. ``starts`` must be in ascending order.

    Presorting by the leading bytes as integers is cheap and gives the comparison sort nearly sorted input.
    """
    data = text.astype(np.uint8)
    lengths = _suffix_lengths(text)
    start_bits = len(text).bit_length()
    unused_bits = np.maximum(64 - 8 * lengths[starts], start_bits).view(np.uint64)
    prefix_keys = (
        arrays.uint64_windows(data)[starts].byteswap() >> unused_bits << unused_bits
    )
    starts = np.sort(prefix_keys | starts.view(np.uint64)).view(np.int64) & (
        (1 << start_bits) - 1
    )
    return starts[
        pc.array_sort_indices(
            arrays.byte_slices(data, starts, lengths[starts])
        ).to_numpy()
    ]


def _suffix_lengths(text: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(text == TERMINATOR)
    return np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))


def _group_by_first_byte(text: np.ndarray, starts: np.ndarray) -> dict[int, np.ndarray]:
    starts = starts[np.argsort(text[starts], kind="stable")]
    first_bytes = text[starts]
    return {
        int(first_bytes[start]): starts[start:stop]
        for start, stop in pairwise(arrays.group_bounds(first_bytes).tolist())
    }


def _remove_repeated_bytes(
    schema: pa.Schema, whole_characters: bool, block: pa.Table, found: pa.Table
) -> pa.Table:
    data, bounds = arrays.flatten_bytes(block["text"])
    is_removed = spans_to_mask(found, len(data))
    if whole_characters:
        continuation_offsets = np.setdiff1d(
            np.flatnonzero(data & 0xC0 == 0x80), bounds, assume_unique=True
        )
        for _ in range(MAX_CHARACTER_BYTES - 1):
            split_offsets = continuation_offsets[
                is_removed[continuation_offsets] != is_removed[continuation_offsets - 1]
            ]
            is_removed[split_offsets] = is_removed[split_offsets - 1] = True
    n_removed, spans = find_maximal_spans(is_removed, bounds)
    kept_bytes = arrays.to_binary_array(
        data[~is_removed], arrays.bounds_from_sizes(np.diff(bounds) - n_removed)
    )
    passthrough_columns = block.select(schema.names[len(RESULT_SCHEMA) :]).columns
    return arrays.make_table(
        schema,
        block["doc_id"],
        np.diff(bounds),
        n_removed,
        spans,
        kept_bytes,
        *passthrough_columns,
    )
