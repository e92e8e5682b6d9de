"""Cross-document passage deduplication using seed-and-extend matching."""

from __future__ import annotations

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm import arrays
from morrowatt.llm.corpus import MEGABYTE, BlockedRows, select_texts
from morrowatt.llm.repeats import (
    SPAN_LIST,
    Pieces,
    RepeatSearch,
    spans_to_mask,
    find_maximal_spans,
)

RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPAN_LIST,
        "kept": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    anchor_load: int = 2048,
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) every ``min_words``-word passage found in a document with a smaller id.

    Documents are joined on winnowed anchors, which serve as seeds (see :mod:`morrowatt.llm.repeats`). Each match is
    extended word by word in both directions, and matches of at least ``min_words`` are merged into maximal spans. Words
    are split on ASCII whitespace and compared by 64-bit hash without normalization. Duplicates are detected against the
    original input, and repeats within a single document are kept. ``anchor_load`` and ``block_bytes`` limit the work
    per task and do not affect the result.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed spans, as word offsets from ``start`` to
    ``stop``, exclusive) and ``kept`` (the remaining words, joined by single spaces). A null or empty text has no words,
    and long texts are not truncated. Rows that share an id each get a result and are not deduplicated against each
    other. Rows with a null id are dropped, other columns are ignored, and empty input yields an empty result.
    """
    search = RepeatSearch(
        min_words, np.uint64, arrays.word_hashes, extend_seeds, False, anchor_load
    )
    result = search.run(
        BlockedRows.of_texts(select_texts(docs), block_bytes),
        _remove_repeated_words,
        RESULT_SCHEMA,
    )
    return result.withColumn("kept", F.col("kept").cast("string"))


def extend_seeds(pieces: Pieces, window: int) -> np.ndarray:
    """Assign each window in ``pieces`` an equivalence class id, shared only by identical windows.

    Two occurrences of a seed share the window that starts ``seed_offset`` words before the seed if their match extends
    that far to the left and covers the rest of the window to the right.
    """
    left_order, left_match_lengths = _extend_seeds(pieces, -1 - np.arange(window))
    right_order, right_match_lengths = _extend_seeds(pieces, np.arange(window))
    n_pieces = len(pieces.anchor)
    n_windows = np.diff(pieces.bounds) - window + 1
    window_bounds = arrays.bounds_from_sizes(n_windows)
    class_ids, left_ids, right_ids = (
        np.empty(size, np.int64) for size in (window_bounds[-1], n_pieces, n_pieces)
    )
    for seed_offset in range(pieces.anchor_at.max() + 1):
        left_ids[left_order] = np.cumsum(left_match_lengths < seed_offset) - 1
        right_ids[right_order] = (
            np.cumsum(right_match_lengths < window - seed_offset) - 1
        )
        window_offsets = pieces.anchor_at - seed_offset
        in_bounds = (window_offsets >= 0) & (window_offsets < n_windows)
        class_ids[(window_bounds[:-1] + window_offsets)[in_bounds]] = (
            (seed_offset * n_pieces + left_ids) * n_pieces + right_ids
        )[in_bounds]
    return np.unique(class_ids, return_inverse=True)[1]


def _extend_seeds(pieces: Pieces, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each seed's occurrences by the words at ``offsets`` from the seed, and compare each with its predecessor.

    Returns the sort order and the longest common prefix (LCP) lengths in words, with -1 for a seed's first occurrence.
    The LCP of any two occurrences is the minimum of the adjacent LCPs between them, so no other pairs need comparing.
    """
    starts = pieces.bounds[:-1, None]
    stops = pieces.bounds[1:, None]
    positions = starts + pieces.anchor_at[:, None] + offsets
    words = pieces.symbols.take(positions, mode="clip") * (
        (positions >= starts) & (positions < stops)
    )
    sort_keys = np.column_stack([pieces.anchor.view(np.uint64), words])
    order = np.argsort(sort_keys.view(f"V{sort_keys[0].nbytes}").ravel())
    prefix_matches = np.logical_and.accumulate(
        sort_keys[order[1:]] == sort_keys[order[:-1]], axis=1
    )
    return order, np.concatenate([[0], prefix_matches.sum(axis=1)]) - 1


def _remove_repeated_words(block: pa.Table, found: pa.Table) -> pa.Table:
    *_, bounds = arrays.find_words(*arrays.flatten_bytes(block["text"]))
    is_removed = spans_to_mask(found, bounds[-1])
    n_removed, spans = find_maximal_spans(is_removed, bounds)
    keep_mask = (~is_removed).tobytes()
    deduplicated_texts = [
        b" ".join(compress(text.split(), keep_mask[start:stop]))
        for text, (start, stop) in zip(block["text"].to_pylist(), pairwise(bounds))
    ]
    return arrays.make_table(
        RESULT_SCHEMA,
        block["doc_id"],
        np.diff(bounds),
        n_removed,
        spans,
        deduplicated_texts,
    )
