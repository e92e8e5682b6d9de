"""Sequence packing for tokenized documents: best-fit decreasing bin packing, refined by swap-based local search."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from heapq import heappop, heappush
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm import arrays
from morrowatt.llm.corpus import MEGABYTE, BlockedRows, map_text_batches, select_texts
from morrowatt.llm.tokens import broadcast_encoder
from morrowatt.runtime import materialize

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
PLACEMENTS_SCHEMA = pa.schema(
    [
        *PIECES_SCHEMA.remove(4),
        ("ids_crc32", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def chunk_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Every piece of a document except the first has exactly ``capacity`` tokens. Returns ``doc_id``, ``piece`` (0-based),
    ``start`` (token offset within the document), ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty
    text produces one piece containing only ``eos_id``. Long texts are not truncated, and rows are not deduplicated.
    Rows with a null id are dropped, other columns are ignored, and empty input produces no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> pa.Table:
        token_ids, bounds = encoder.value.encode(batch["text"])
        token_ids = np.insert(token_ids, bounds[1:], eos_id).astype("<u4")
        doc_lengths = np.diff(bounds) + 1
        piece_bounds = arrays.bounds_from_sizes(-(-doc_lengths // capacity))
        doc_idx = arrays.segment_ids(piece_bounds)
        piece_idx = arrays.segment_positions(piece_bounds)
        stops = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        lengths = np.minimum(stops, capacity)
        token_bytes = arrays.to_binary_array(
            token_ids.view(np.uint8),
            token_ids.itemsize * arrays.bounds_from_sizes(lengths),
        )
        return arrays.make_table(
            PIECES_SCHEMA,
            batch["doc_id"].take(doc_idx),
            piece_idx,
            stops - lengths,
            lengths,
            token_bytes,
        )

    return map_text_batches(
        select_texts(docs), chunk_batch, PIECES_SCHEMA, 2 * MEGABYTE
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = 1024, group_size: int = 40_000
) -> DataFrame:
    """Assign each piece from :func:`chunk_documents` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Token ids are not shuffled; the ``ids_crc32`` checksum replaces them. Pieces are hash-partitioned into groups of about
    ``group_size``, so every group has the corpus's length distribution, and each group is packed with
    :func:`best_fit_decreasing` and :class:`SwapSearch`. Pieces of equal length are assigned in id order. Duplicate
    pieces each get their own placement.
    """
    piece_metadata = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    piece_metadata = materialize(piece_metadata, "pieces")
    num_groups = max(1, math.ceil(piece_metadata.count() / group_size))
    group_col = F.pmod(
        F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(num_groups)
    ).cast("int")

    def pack_group(group_id: int, rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("block")
        rows = rows.sort_by(
            [
                (column, "ascending")
                for column in ("length", "doc_id", "piece", "ids_crc32")
            ]
        )
        bins = SwapSearch(
            best_fit_decreasing(rows["length"].to_pylist(), capacity), capacity
        ).run()
        lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_bounds = arrays.bounds_from_sizes(list(map(len, bins)))
        bin_ids = arrays.segment_ids(bin_bounds)
        prefix_sums = arrays.bounds_from_sizes(lengths)
        offsets = prefix_sums[:-1] - prefix_sums[bin_bounds[bin_ids]]
        length_order = np.argsort(lengths, kind="stable")
        return arrays.make_table(
            PLACEMENTS_SCHEMA,
            *rows.columns,
            bin_ids[length_order] * num_groups + group_id,
            offsets[length_order],
        )

    return BlockedRows.deal(
        piece_metadata.withColumn("block", group_col), num_groups
    ).map(pack_group, PLACEMENTS_SCHEMA)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return the packed sequences: ``sequence_id``, ``ids``, and their pieces' ``doc_ids`` and ``lengths`` in order."""
    pieces = materialize(
        chunk_documents(docs, capacity, eos_id, tokenizer_path), "tokens"
    )
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    tokens = (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    assigned_pieces = assign_pieces_to_sequences(pieces, capacity).join(
        tokens, join_keys
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each length, in descending order, to the fullest bin with enough remaining capacity."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_id = open_bins.pop(best_fit_idx)
        bins[bin_id].append(length)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bins


class SwapSearch:
    """Local search over underfull bins that increases the sum of squared loads (Fleszar and Hindi, 2002).

    A target bin takes a *bundle* of one or two items from a source bin, in exchange for a smaller bundle or nothing. The
    objective increases whenever the target ends up fuller than the source was, so free capacity concentrates in a few
    bins until they are empty.
    """

    def __init__(self, bins: list[list[int]], capacity: int):
        self.bins = [list(lengths) for lengths in bins]
        self.capacity = capacity
        self.versions = [0] * len(bins)
        # Per bundle size: a min-heap of the bins that have such a bundle, keyed by load, and a lower bound on their load.
        self.offers = defaultdict(list)
        self.least_fill = np.full(capacity + 1, capacity)

    def run(self) -> list[list[int]]:
        """Apply swaps until none improves the objective, and return the non-empty bins."""
        underfull = [
            bin_id for bin_id in range(len(self.bins)) if self._is_underfull(bin_id)
        ]
        for bin_id in underfull:
            self._offer(bin_id)
        improved = True
        while improved:
            underfull = sorted(
                filter(self._is_underfull, underfull),
                key=lambda bin_id: -sum(self.bins[bin_id]),
            )
            improved = sum(
                self._improve(bin_id)
                for bin_id in underfull
                if self._is_underfull(bin_id)
            )
        return [lengths for lengths in self.bins if lengths]

    def _improve(self, target: int) -> bool:
        """Apply the swap into ``target`` that most improves the objective, and return whether one was found."""
        self.versions[target] += 1
        load = sum(self.bins[target])
        outgoing_bundles = {0: (), **self._bundles(target)}
        load_deltas = np.arange(1, self.capacity - load + 1)
        incoming_sizes = np.add.outer(list(outgoing_bundles), load_deltas)
        while True:
            objective_gains = load_deltas * (
                load + load_deltas - self.least_fill[incoming_sizes]
            )
            row, column = divmod(int(objective_gains.argmax()), len(load_deltas))
            size = int(incoming_sizes[row, column])
            is_improvement = objective_gains[row, column] > 0
            if not is_improvement or not self._drop_outdated(size):
                break
        if is_improvement:
            _, source, _, incoming_bundle = self.offers[size][0]
            self._move(incoming_bundle, source, target)
            self._move(outgoing_bundles[size - load_deltas[column]], target, source)
            self._offer(source)
        self._offer(target)
        return bool(is_improvement)

    def _move(self, bundle: tuple[int, ...], source: int, destination: int) -> None:
        for length in bundle:
            self.bins[source].remove(length)
            self.bins[destination].append(length)

    def _is_underfull(self, bin_id: int) -> bool:
        return 0 < sum(self.bins[bin_id]) < self.capacity

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each bundle size available in the bin to one bundle of that size."""
        counts = Counter(self.bins[bin_id])
        pairs = {
            a + b: (a, b)
            for a, b in combinations_with_replacement(counts, 2)
            if a != b or counts[a] > 1
        }
        return pairs | {length: (length,) for length in counts}

    def _offer(self, bin_id: int) -> None:
        self.versions[bin_id] += 1
        if self._is_underfull(bin_id):
            load = sum(self.bins[bin_id])
            for size, bundle in self._bundles(bin_id).items():
                heappush(
                    self.offers[size], (load, bin_id, self.versions[bin_id], bundle)
                )
                self.least_fill[size] = self.offers[size][0][0]

    def _drop_outdated(self, size: int) -> bool:
        """Pop stale entries from the top of the heap for ``size``, and return whether any were removed."""
        heap = self.offers[size]
        initial_len = len(heap)
        while heap and heap[0][2] != self.versions[heap[0][1]]:
            heappop(heap)
        self.least_fill[size] = heap[0][0] if heap else self.capacity
        return len(heap) < initial_len
