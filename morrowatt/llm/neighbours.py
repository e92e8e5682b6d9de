"""Approximate nearest neighbour search over sharded, robust-pruned directed graphs (Subramanya et al., 2019)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from morrowatt.llm import arrays
from morrowatt.llm.corpus import MAX_PARTITIONS
from morrowatt.llm.pruned_graph import PrunedGraph
from morrowatt.runtime import materialize

SEARCH_BATCH_SIZE = 128

NODES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "dimension": pa.int32(),
        "node": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "embedding": pa.list_(pa.float64()),
        "edges": pa.list_(pa.int32()),
        "is_entry": pa.bool_(),
    }
)
NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_size: int = 4096,
    degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> DataFrame:
    """Index ``vectors`` (``vec_id``, ``embedding``), hash-partitioned by id into shards of about ``shard_size``.

    Returns one row per graph node; the result can be persisted and searched later. Identical vectors within a shard
    share a node. ``degree``, ``beam_width`` and ``alpha`` are passed to :meth:`PrunedGraph.build`.

    Vectors that are null, empty or all zeros, have a null or non-finite component, or have a null id are dropped. Rows
    are deduplicated by id, keeping the smallest vector. Vectors of different dimensions go into separate graphs. Other
    columns are ignored, and empty input produces an empty index.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_size))
    sharded_df = (
        _select_valid_vectors(vectors)
        .withColumn("shard", _hash_bucket(num_shards))
        .repartitionById(min(num_shards, MAX_PARTITIONS), "shard")
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        points, row_node_ids = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
        vec_ids = rows["vec_id"].to_numpy()
        node_ids = np.arange(len(points))
        graph = PrunedGraph.build(points, degree, beam_width, alpha)
        return arrays.make_table(
            NODES_SCHEMA,
            rows["shard"][: len(node_ids)],
            rows["dimension"][: len(node_ids)],
            node_ids,
            arrays.to_list_array(
                vec_ids[np.lexsort((vec_ids, row_node_ids))],
                arrays.bounds_from_sizes(np.bincount(row_node_ids)),
            ),
            list(points),
            list(graph.edges),
            np.isin(node_ids, graph.entries),
        )

    return materialize(
        sharded_df.groupBy("shard", "dimension").applyInArrow(
            build_shard, from_arrow_schema(NODES_SCHEMA)
        ),
        "graphs",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 96,
    block_size: int = 16_384,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each of ``queries`` (``vec_id``, ``embedding``) by beam search.

    Each task searches one shard for one block of about ``block_size`` queries. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and the exact Euclidean ``distance`` in double precision. Ties are broken by the smaller id. A query never
    matches its own id or a vector of a different dimension, and returns all candidates if there are fewer than ``k``.
    Queries are filtered and deduplicated as in :func:`build_index`.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    replicated_queries = (
        _select_valid_vectors(queries)
        .withColumn("block", _hash_bucket(num_blocks))
        .withColumn("shard", _explode_range(num_shards))
    )
    replicated_index = index.withColumn("block", _explode_range(num_blocks))

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return NEIGHBOURS_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        points = _to_matrix(nodes)
        vec_ids_by_node = nodes["vec_ids"].to_pylist()
        graph = PrunedGraph(
            points,
            _to_matrix(nodes, "edges"),
            np.flatnonzero(nodes["is_entry"].to_numpy()),
        )
        results = []
        for start in range(0, len(query_block), SEARCH_BATCH_SIZE):
            batch = query_block.slice(start, SEARCH_BATCH_SIZE)
            query_vectors = _to_matrix(batch)
            for query_id, query_vector, candidates in zip(
                batch["vec_id"].to_pylist(),
                query_vectors,
                graph.nearest(query_vectors, beam_width + k),
            ):
                distances = np.sqrt(
                    np.square(points[candidates] - query_vector).sum(axis=1)
                )
                within_cutoff = distances <= np.sort(distances)[: k + 1][-1]
                neighbours = sorted(
                    (distance, vec_id)
                    for distance, node in zip(
                        distances[within_cutoff].tolist(), candidates[within_cutoff]
                    )
                    for vec_id in vec_ids_by_node[node][: k + 1]
                    if vec_id != query_id
                )
                results += [
                    (query_id, vec_id, distance) for distance, vec_id in neighbours[:k]
                ]
        return (
            arrays.make_table(NEIGHBOURS_SCHEMA, *zip(*results))
            if results
            else NEIGHBOURS_SCHEMA.empty_table()
        )

    group_keys = ("shard", "block", "dimension")
    neighbours_df = (
        replicated_index.groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
        .applyInArrow(search_shard, from_arrow_schema(NEIGHBOURS_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return neighbours_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).where(F.col("rank") <= k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return df.withColumn("dimension", F.size("embedding"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    return arrays.flatten_values(table[column]).reshape(len(table), -1)
