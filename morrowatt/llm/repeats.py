"""Distributed duplicate substring search that co-locates candidate matches so a single task can compare them.

A text is a sequence of *symbols* (bytes or words), and a *window* is a fixed number of consecutive symbols. A window's
*anchor* is its minimizer: the k-gram inside it with the smallest hash (winnowing; Schleimer et al., 2003). Identical
windows have identical anchors, so partitioning by anchor produces no false negatives. Consecutive windows that share
an anchor form a *piece*.

1. Count anchors across the corpus. A piece whose anchor occurs only once has no duplicates and is not shuffled.
2. Shuffle the other pieces by anchor. Identical pieces in a block are sent once, with a list of their positions.
3. Find identical windows with the operator's matcher, and mark all but the earliest as duplicates.
4. Frequent anchors are salted across several tasks to limit skew. The earliest windows from those tasks are shuffled
   again by 128-bit digest, so that only the globally earliest occurrence is kept.
5. Send the duplicate spans back to their source blocks, where the operator removes them from the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from morrowatt.llm import arrays
from morrowatt.llm.corpus import BlockedRows, sort_block
from morrowatt.llm.counting import hashes_to_keys, compute_corpus_totals, read_totals

# Batch sizes for winnowing windows, extracting pieces and matching pieces.
WINNOW_BATCH_SIZE = 1 << 16
SPLIT_BATCH_SIZE = 1 << 16
MATCH_BATCH_SIZE = 1 << 11

# A global position packs the block id into the high bits and the symbol offset within the block into this many low bits.
POSITION_BITS = 32

INT64_LIST = pa.list_(pa.int64())
PIECES_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "anchor": pa.int64(),
        "anchor_at": pa.int32(),
        "salted": pa.bool_(),
        "piece": pa.binary(),
        "doc_ids": INT64_LIST,
        "starts": INT64_LIST,
    }
)
# A row holds either duplicate spans (starts, stops) or candidate first occurrences (starts, doc_ids, digests).
MATCHES_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "starts": INT64_LIST,
        "stops": INT64_LIST,
        "doc_ids": INT64_LIST,
        "digests": INT64_LIST,
    }
)
SPANS_SCHEMA = pa.schema(
    {"block": pa.int32(), "starts": INT64_LIST, "stops": INT64_LIST}
)
SPAN_LIST = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


@dataclass(frozen=True)
class Pieces:
    """Distinct pieces, stored as concatenated symbols with each piece's bounds, anchor key and anchor offset."""

    symbols: np.ndarray
    bounds: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """A configurable search for windows that duplicate earlier windows in a corpus.

    ``symbols`` converts text bytes and their bounds to symbols of ``symbol_type`` and their bounds. ``match`` assigns
    each window in a batch of pieces a small integer id, shared only by identical windows. An occurrence is earlier if
    it has a smaller document id or, when ``within_documents`` is set, a smaller offset in the same document. Each
    anchor gets one salt bucket per ``anchor_load`` occurrences.
    """

    window: int
    symbol_type: type
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    match: Callable[[Pieces, int], np.ndarray]
    within_documents: bool
    anchor_load: int

    def __post_init__(self) -> None:
        if self.window < 1 or self.anchor_load < 1:
            raise ValueError(
                "the length of a repeat and anchor_load must be at least 1"
            )

    def run(
        self,
        blocks: BlockedRows,
        remove_spans: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``remove_spans`` to each block's documents and duplicate spans (see :func:`spans_to_mask`)."""
        totals = compute_corpus_totals(blocks, self._count_anchors)
        pieces = blocks.map_with(
            totals, partial(self._shared_pieces, shards=blocks.count), PIECES_SCHEMA
        )
        matches = BlockedRows.deal(pieces, blocks.count).map(
            partial(self._findings, shards=blocks.count), MATCHES_SCHEMA
        )
        spans = BlockedRows.deal(matches, blocks.count).map(self._spans, SPANS_SCHEMA)
        return blocks.map_with(
            spans,
            lambda _, block, block_spans: remove_spans(sort_block(block), block_spans),
            schema,
        )

    def _count_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        anchors, *_ = winnow(
            *self.symbols(*arrays.flatten_bytes(sort_block(block)["text"])), self.window
        )
        return np.unique(anchors, return_counts=True)

    def _shared_pieces(
        self, block_id: int, block: pa.Table, totals: pa.Table, shards: int
    ) -> pa.Table:
        """Return the block's pieces whose anchor occurs more than once, each assigned to a shard by anchor and salt."""
        block = sort_block(block)
        symbols, bounds = self.symbols(*arrays.flatten_bytes(block["text"]))
        anchors, anchor_offsets, starts, stops = winnow(symbols, bounds, self.window)
        frequency = read_totals(totals)[np.unique(anchors, return_inverse=True)[1]]
        doc_ids = block["doc_id"].to_numpy()
        shared_idx = np.flatnonzero(frequency > 1)
        tables = [PIECES_SCHEMA.empty_table()]
        for offset in range(0, len(shared_idx), SPLIT_BATCH_SIZE):
            batch_idx = shared_idx[offset : offset + SPLIT_BATCH_SIZE]
            pieces = pa.array(
                _iter_byte_slices(symbols, starts[batch_idx], stops[batch_idx]),
                pa.binary(),
            ).dictionary_encode()
            piece_ids = pieces.indices.to_numpy()
            batch_idx = batch_idx[np.argsort(piece_ids, kind="stable")]
            group_bounds = arrays.bounds_from_sizes(np.bincount(piece_ids))
            first_idx = batch_idx[group_bounds[:-1]]
            positions = starts[batch_idx] + (block_id << POSITION_BITS)
            n_salts = -(-frequency[first_idx] // self.anchor_load)
            shard = (
                anchors[first_idx]
                + hashes_to_keys(
                    arrays.mix64(positions[group_bounds[:-1]].view(np.uint64))
                )
                % n_salts
            ) % shards
            piece_doc_ids = doc_ids[
                np.searchsorted(bounds, starts[batch_idx], "right") - 1
            ]
            columns = (
                pieces.dictionary,
                arrays.to_list_array(piece_doc_ids, group_bounds),
                arrays.to_list_array(positions, group_bounds),
            )
            tables.append(
                arrays.make_table(
                    PIECES_SCHEMA,
                    shard,
                    anchors[first_idx],
                    anchor_offsets[first_idx],
                    n_salts > 1,
                    *columns,
                )
            )
        return pa.concat_tables(tables)

    def _findings(self, shard: int, rows: pa.Table, shards: int) -> pa.Table:
        """Match a shard's pieces in batches of whole anchor groups, and partition candidate first occurrences by digest."""
        rows = rows.sort_by("anchor")
        anchor_bounds = arrays.group_bounds(rows["anchor"].to_numpy())
        batch_bounds = anchor_bounds[
            arrays.group_bounds(anchor_bounds[:-1] // MATCH_BATCH_SIZE)
        ]
        batch_results = [
            self._match(rows.slice(start, stop - start))
            for start, stop in pairwise(batch_bounds)
        ]
        starts, stops, candidate_starts, doc_ids, digests = map(
            np.concatenate, zip(*batch_results)
        )
        duplicates = arrays.make_table(
            MATCHES_SCHEMA, [shard], [starts], [stops], [[]], [[]]
        )
        order = np.argsort(digests[:, 0] % shards)
        target_shards = digests[order, 0] % shards
        bounds = arrays.group_bounds(target_shards)
        candidates = arrays.make_table(
            MATCHES_SCHEMA,
            target_shards[bounds[:-1]],
            arrays.to_list_array(candidate_starts[order], bounds),
            [None] * (len(bounds) - 1),
            arrays.to_list_array(doc_ids[order], bounds),
            arrays.to_list_array(digests[order].ravel(), 2 * bounds),
        )
        return pa.concat_tables([duplicates, candidates])

    def _match(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Return duplicate span starts and stops, then the starts, doc ids and digests of salted anchors' remaining windows."""
        encoded = rows["piece"].combine_chunks().dictionary_encode()
        row_piece_ids = encoded.indices.to_numpy()
        piece_metadata = rows.select(["anchor", "anchor_at", "salted"]).take(
            np.unique(row_piece_ids, return_index=True)[1]
        )
        data, byte_bounds = arrays.flatten_bytes(encoded.dictionary)
        symbols = data.view(self.symbol_type)
        bounds = byte_bounds // symbols.itemsize
        sizes = np.diff(bounds)
        pieces = Pieces(
            symbols,
            bounds,
            piece_metadata["anchor"].to_numpy(),
            piece_metadata["anchor_at"].to_numpy(),
        )
        class_ids = self.match(pieces, self.window)
        class_bounds = arrays.bounds_from_sizes(sizes - self.window + 1)

        # Later occurrences of a piece are duplicates in full, so only the earliest needs a per-window check.
        piece_ids = np.repeat(
            row_piece_ids, pc.list_value_length(rows["starts"]).to_numpy()
        )
        doc_ids = arrays.flatten_values(rows["doc_ids"])
        starts = arrays.flatten_values(rows["starts"])
        rank = self._rank(doc_ids, starts)
        is_dup_piece = rank > arrays.min_by_group(piece_ids, rank)
        window_bounds = arrays.bounds_from_sizes(
            np.diff(class_bounds)[piece_ids[~is_dup_piece]]
        )
        occurrence_idx = np.flatnonzero(~is_dup_piece)[
            arrays.segment_ids(window_bounds)
        ]
        offsets = arrays.segment_positions(window_bounds)
        window_piece_ids = piece_ids[occurrence_idx]
        window_starts = starts[occurrence_idx] + offsets
        is_dup_window = rank[occurrence_idx] > arrays.min_by_group(
            class_ids[class_bounds[window_piece_ids] + offsets], rank[occurrence_idx]
        )
        spans = _merge_spans(
            np.concatenate([starts[is_dup_piece], window_starts[is_dup_window]]),
            np.concatenate(
                [
                    starts[is_dup_piece] + sizes[piece_ids[is_dup_piece]],
                    window_starts[is_dup_window] + self.window,
                ]
            ),
        )

        is_candidate = (
            ~is_dup_window & piece_metadata["salted"].to_numpy()[window_piece_ids]
        )
        symbol_offsets = bounds[window_piece_ids[is_candidate]] + offsets[is_candidate]
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                _iter_byte_slices(
                    symbols, symbol_offsets, symbol_offsets + self.window
                ),
            )
        )
        return (
            *spans,
            window_starts[is_candidate],
            doc_ids[occurrence_idx[is_candidate]],
            np.frombuffer(digests, np.int64).reshape(-1, 2),
        )

    def _spans(self, _: int, matches: pa.Table) -> pa.Table:
        """Deduplicate candidate first occurrences by digest, and assign all duplicate spans to their source blocks."""
        candidates = matches.filter(matches["stops"].is_null())
        duplicates = matches.drop_null()
        window_starts = arrays.flatten_values(candidates["starts"])
        digests = arrays.to_binary_array(
            arrays.flatten_values(candidates["digests"]).view(np.uint8),
            16 * np.arange(len(window_starts) + 1),
        )
        rank = self._rank(arrays.flatten_values(candidates["doc_ids"]), window_starts)
        duplicate_starts = window_starts[
            rank
            > arrays.min_by_group(digests.dictionary_encode().indices.to_numpy(), rank)
        ]
        starts, stops = _merge_spans(
            np.concatenate(
                [arrays.flatten_values(duplicates["starts"]), duplicate_starts]
            ),
            np.concatenate(
                [
                    arrays.flatten_values(duplicates["stops"]),
                    duplicate_starts + self.window,
                ]
            ),
        )
        block_ids = starts >> POSITION_BITS
        bounds = arrays.group_bounds(block_ids)
        block_offsets = block_ids << POSITION_BITS
        columns = arrays.to_list_array(
            starts - block_offsets, bounds
        ), arrays.to_list_array(stops - block_offsets, bounds)
        return arrays.make_table(SPANS_SCHEMA, block_ids[bounds[:-1]], *columns)

    def _rank(self, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rank occurrences so that earlier ones have smaller values."""
        return (
            np.argsort(np.lexsort((starts, doc_ids)))
            if self.within_documents
            else doc_ids
        )


def winnow(symbols: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Split texts into pieces, returned as four rows: anchor key, anchor offset in the piece, piece start, piece stop.

    The anchor length is the largest power of two that fits in a third of the window. Hash ties go to the leftmost k-gram.
    """
    anchor_length = 1 << (max(window // 3, 1).bit_length() - 1)
    sizes = np.diff(bounds)
    tail_sizes = np.minimum(sizes, window - 1)
    crosses_boundary = np.repeat(
        np.tile([False, True], len(sizes)),
        np.column_stack([sizes - tail_sizes, tail_sizes]).ravel(),
    )
    position_mask = np.uint64((1 << (WINNOW_BATCH_SIZE + window).bit_length()) - 1)
    batch_results = [np.zeros((4, 0), np.int64)]
    for offset in range(0, len(symbols) - window + 1, WINNOW_BATCH_SIZE):
        hashes = _rolling_hashes(
            symbols[offset : offset + WINNOW_BATCH_SIZE + window - 1], anchor_length
        )
        minimizers = _sliding_minimum(
            hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
            window - anchor_length + 1,
        )
        anchor_positions = (minimizers & position_mask).view(np.int64)
        anchor_positions[crosses_boundary[offset : offset + len(anchor_positions)]] = -1
        run_bounds = arrays.group_bounds(anchor_positions)
        is_valid = anchor_positions[run_bounds[:-1]] >= 0
        run_starts = run_bounds[:-1][is_valid]
        run_stops = run_bounds[1:][is_valid]
        keys = hashes_to_keys(arrays.mix64(hashes[anchor_positions[run_starts]]))
        batch_results.append(
            np.stack(
                [
                    keys,
                    anchor_positions[run_starts] - run_starts,
                    offset + run_starts,
                    offset + run_stops + window - 1,
                ]
            )
        )
    return np.concatenate(batch_results, axis=1)


def spans_to_mask(spans: pa.Table, n_symbols: int) -> np.ndarray:
    """Return a boolean mask of the block's symbols that fall inside its duplicate spans."""
    edges = np.column_stack(
        _merge_spans(
            arrays.flatten_values(spans["starts"]),
            arrays.flatten_values(spans["stops"]),
        )
    ).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=n_symbols)
    )


def find_maximal_spans(
    is_removed: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the number of symbols removed from each text and the maximal spans that cover them."""
    starts, stops, span_bounds = arrays.find_true_runs(is_removed, bounds)
    text_offsets = bounds[arrays.segment_ids(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, stops - text_offsets], ["start", "stop"]
    )
    return np.diff(
        arrays.bounds_from_sizes(stops - starts)[span_bounds]
    ), arrays.to_list_array(spans, span_bounds)


def _rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width`` consecutive symbols, starting from runs that fit in eight bytes and doubling their length."""
    length = min(8 // symbols.itemsize, width)
    packed_symbols = arrays.uint64_windows(symbols)[: len(symbols) - length + 1]
    hashes = (
        packed_symbols << np.uint64(64 - 8 * length * symbols.itemsize)
    ) * arrays.HASH_MULTIPLIER
    while length < width:
        left_hashes = hashes[:-length]
        hashes = (
            (left_hashes ^ (left_hashes >> np.uint64(29))) + hashes[length:]
        ) * arrays.HASH_MULTIPLIER
        length *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _iter_byte_slices(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    data = symbols.tobytes()
    itemsize = symbols.itemsize
    return (
        data[start:stop]
        for start, stop in zip(
            (starts * itemsize).tolist(), (stops * itemsize).tolist()
        )
    )


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]
