"""SimHash near-duplicate detection using a hierarchical index in Gray code order (Tang et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from morrowatt.llm import arrays
from morrowatt.llm.components import connected_components, union_components
from morrowatt.llm.corpus import map_text_batches, select_texts
from morrowatt.runtime import materialize

HASH_SEED = 42
VOTE_BATCH_SIZE = 1 << 15
BRANCHING_FACTOR = 4
SEARCH_BATCH_SIZE = 512
# Tables are added to the index until the expected number of fingerprints per key is at most this value.
TARGET_ROWS_PER_KEY = 256

FINGERPRINTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})
PAGES_SCHEMA = pa.schema(
    {
        "table": pa.int32(),
        "first": pa.int64(),
        "last": pa.int64(),
        "mask": pa.int64(),
        "codes": pa.list_(pa.int64()),
        "nodes": pa.list_(pa.int64()),
    }
)
LINKS_SCHEMA = pa.schema({"node": pa.int64(), "target": pa.int64()})


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 2048,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.
    Null and empty texts have fingerprint 0 and are linked like any other; long texts are not truncated. Rows that share
    an id are deduplicated, keeping the smallest fingerprint. Rows with a null id are dropped, other columns are
    ignored, and empty input yields an empty result.
    """
    doc_fingerprints = (
        fingerprints(docs, shingle_words)
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    return group_fingerprints(
        materialize(doc_fingerprints, "fingerprints"), max_distance, page_size
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each document.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words are split on ASCII
    whitespace, only A to Z are lower-cased, and a text shorter than a shingle is treated as a single shingle.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        votes = np.zeros(64, np.int64)
        while hashes := [
            xxhash.xxh64_digest(shingle, HASH_SEED)
            for shingle in islice(shingles, VOTE_BATCH_SIZE)
        ]:
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
                -1, 64
            )
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
        return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.Table:
        return arrays.make_table(
            FINGERPRINTS_SCHEMA,
            batch["doc_id"],
            [compute_simhash(text) for text in batch["text"].to_pylist()],
        )

    return map_text_batches(select_texts(docs), fingerprint_batch, FINGERPRINTS_SCHEMA)


def group_fingerprints(
    doc_fingerprints: DataFrame, max_distance: int = 4, page_size: int = 2048
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of unique ``doc_id`` values and their ``fingerprint``. The search is exact.

    Fingerprints are deduplicated before indexing, and the index is split into pages of ``page_size``. Each search
    probes one page with the fingerprints of one page and emits at most one edge per fingerprint, so its cost is bounded
    regardless of how large a near-duplicate cluster is.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    layout = IndexLayout.for_size(nodes.count(), max_distance)
    pages = materialize(_build_pages(nodes, layout, page_size), "fingerprint-pages")
    edges = _build_page_pairs(pages, layout).mapInArrow(
        partial(_link_pages, layout), from_arrow_schema(LINKS_SCHEMA)
    )
    components = nodes.join(connected_components(edges), "node", "left")
    components = components.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return doc_fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


@dataclass(frozen=True)
class IndexLayout:
    """The layout of the index's bit-permuted tables.

    The 64 bits are split into ``fields`` bit fields, and near duplicates differ in at most ``max_distance`` of them.
    Each table moves one combination of ``fields - max_distance`` fields to the front as its *key*, so every
    near-duplicate pair shares a key in at least one table.
    """

    fields: int
    max_distance: int

    @classmethod
    def for_size(cls, n_fingerprints: int, max_distance: int) -> IndexLayout:
        """Choose the layout with the fewest tables whose keys are long enough for ``n_fingerprints``."""
        layouts = [
            cls(max_distance + key_fields, max_distance) for key_fields in range(1, 5)
        ]
        return next(
            (
                layout
                for layout in layouts
                if n_fingerprints >> layout.key_bits <= TARGET_ROWS_PER_KEY
            ),
            layouts[-1],
        )

    @property
    def key_bits(self) -> int:
        """The length of the shortest key, in bits."""
        return sum(
            sorted(width for _, width in self._places())[
                : self.fields - self.max_distance
            ]
        )

    def codes(self, fingerprint: Column) -> Iterator[Column]:
        """Yield the bit-permuted fingerprint for each table."""
        bit_ranges = self._places()
        for key_ranges in combinations(bit_ranges, self.fields - self.max_distance):
            code = F.lit(0).cast("long")
            for start, width in (
                *key_ranges,
                *(bit_range for bit_range in bit_ranges if bit_range not in key_ranges),
            ):
                field = F.shiftrightunsigned(
                    F.shiftleft(fingerprint, start), 64 - width
                )
                code = F.shiftleft(code, width).bitwiseOR(field)
            yield code

    def _places(self) -> list[tuple[int, int]]:
        bounds = [64 * field // self.fields for field in range(self.fields + 1)]
        return [(start, stop - start) for start, stop in pairwise(bounds)]


class GrayTree:
    """A search tree over one page of codes, sorted in Gray code order so that adjacent codes share many bits.

    Each node stores a mask and a pattern for the bits that are common to its subtree and not stored by an ancestor.
    """

    def __init__(self, codes: np.ndarray):
        masks, patterns = ~np.zeros_like(codes), codes
        self.levels = []
        while len(patterns) > 1:
            first_child = np.arange(0, len(patterns), BRANCHING_FACTOR)
            parent = np.arange(len(patterns)) // BRANCHING_FACTOR
            shared_masks = np.bitwise_and.reduceat(
                masks & ~(patterns ^ patterns[first_child][parent]), first_child
            )
            self.levels.insert(0, (masks & ~shared_masks[parent], patterns))
            masks = shared_masks
            patterns = patterns[first_child]
        self.levels.insert(0, (masks, patterns))

    def search(
        self, queries: np.ndarray, layout: IndexLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and code indices of all pairs that share a key and are within ``layout.max_distance``.

        Hamming distance accumulates from the root down, and a subtree is pruned as soon as it exceeds the limit.
        """
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), int)
        distance = np.zeros(len(queries), np.uint8)
        for masks, patterns in self.levels:
            children = node_idx[:, None] * BRANCHING_FACTOR + np.arange(
                BRANCHING_FACTOR
            )
            mask = masks.take(children, mode="clip")
            pattern = patterns.take(children, mode="clip")
            diff_bits = (queries[query_idx, None] ^ pattern) & mask
            child_distances = distance[:, None] + np.bitwise_count(diff_bits)
            same_key = diff_bits >> np.uint64(64 - layout.key_bits) == 0
            is_candidate = (
                (children < len(patterns))
                & same_key
                & (child_distances <= layout.max_distance)
            )
            query_idx = query_idx[np.nonzero(is_candidate)[0]]
            node_idx = children[is_candidate]
            distance = child_distances[is_candidate]
        return query_idx, node_idx


def _build_pages(nodes: DataFrame, layout: IndexLayout, page_size: int) -> DataFrame:
    """Sort each table in Gray code order and split it into pages. ``mask`` marks the bits common to a page's codes."""
    entries = nodes.select(
        "node",
        F.posexplode(F.array(*layout.codes(F.col("fingerprint")))).alias(
            "table", "code"
        ),
    )
    entries = entries.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table_ids = batch["table"].to_numpy()
            codes = batch["code"].to_numpy()
            starts = np.flatnonzero(
                arrays.segment_positions(arrays.group_bounds(table_ids)) % page_size
                == 0
            )
            bounds = np.append(starts, len(codes))
            mask = np.bitwise_and.reduceat(codes, starts) | ~np.bitwise_or.reduceat(
                codes, starts
            )
            metadata = table_ids[starts], codes[starts], codes[bounds[1:] - 1], mask
            content = arrays.to_list_array(codes, bounds), arrays.to_list_array(
                batch["node"].to_numpy(), bounds
            )
            yield from arrays.make_table(PAGES_SCHEMA, *metadata, *content).to_batches()

    sorted_entries = entries.repartitionByRange("table", "rank").sortWithinPartitions(
        "table", "rank"
    )
    return sorted_entries.mapInArrow(split_into_pages, from_arrow_schema(PAGES_SCHEMA))


def _build_page_pairs(pages: DataFrame, layout: IndexLayout) -> DataFrame:
    """Return each page on its own, plus pairs of pages that share a boundary key, unless their common bits rule out a match."""
    boundary_keys = F.array_distinct(
        F.array(
            *(
                F.shiftrightunsigned(column, 64 - layout.key_bits)
                for column in ("first", "last")
            )
        )
    )
    page_keys = pages.select(
        "table", F.explode(boundary_keys).alias("key"), "first", "mask"
    )
    pairs = page_keys.join(
        page_keys.toDF("table", "key", "other_first", "other_mask"), ["table", "key"]
    ).where(
        f"first < other_first AND bit_count((first ^ other_first) & mask & other_mask) <= {layout.max_distance}"
    )
    content = pages.select("table", "first", "codes", "nodes")
    other_content = content.toDF("table", "other_first", "other_codes", "other_nodes")
    pairs = pairs.join(content, ["table", "first"]).join(
        other_content, ["table", "other_first"]
    )
    pairs = pairs.select("codes", "nodes", "other_codes", "other_nodes")
    return pairs.unionByName(content.select("codes", "nodes"), allowMissingColumns=True)


def _link_pages(
    layout: IndexLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each page pair, emit an edge from every non-root node to the smallest node in its local connected component."""
    for batch in batches:
        for row in zip(*batch.columns):
            codes, nodes, *other_page = (
                cell.values.to_numpy() for cell in row if cell.is_valid
            )
            queries, query_nodes = other_page or (codes, nodes)
            tree = GrayTree(codes.view(np.uint64))
            node_ids = np.union1d(nodes, query_nodes)
            code_node_idx = np.searchsorted(node_ids, nodes)
            query_node_idx = np.searchsorted(node_ids, query_nodes)
            roots = np.arange(len(node_ids))
            for offset in range(0, len(queries), SEARCH_BATCH_SIZE):
                query_idx, code_idx = tree.search(
                    queries[offset : offset + SEARCH_BATCH_SIZE].view(np.uint64), layout
                )
                roots = union_components(
                    roots, query_node_idx[offset + query_idx], code_node_idx[code_idx]
                )
            is_non_root = node_ids[roots] != node_ids
            yield from arrays.make_table(
                LINKS_SCHEMA, node_ids[is_non_root], node_ids[roots][is_non_root]
            ).to_batches()
