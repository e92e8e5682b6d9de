"""Distributed gradient boosting.

Each tree level requires at most one Spark job over all rows, which are cached in blocks at about 30 bytes per row.
Tasks return only histograms, whose size is independent of the row count.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.models import histograms, zone_trees
from morrowatt.models.histograms import (
    Block,
    Tree,
    compute_bin_edges,
    corrected,
    grow_tree_speculatively,
    grow_tree,
    compute_bit_layout,
    pack_bins,
    freeze_library_objects,
    tally,
)
from morrowatt.models.spec import ModelSpec
from morrowatt.runtime import MAX_CONCURRENT_ACTIONS, get_checkpoint_root, task_count
from morrowatt.sources.storage import Storage

# Pickle the helper modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(zone_trees)

# Boosting runs thousands of short stages. Overhead dominates tiny tasks, while huge tasks do not fit in memory.
MIN_ROWS_PER_TASK = 750_000
MAX_ROWS_PER_TASK = 8_000_000
BLOCK_ROWS = 60_000
BIN_EDGE_SAMPLE_ROWS = 10_000
TREES_PER_CHECKPOINT = 10
HISTOGRAMS_PER_REDUCE = 64


def boosting_tasks(spark: SparkSession, size: int) -> int:
    """Return the number of tasks to use for a fit on ``size`` rows."""
    return task_count(spark, size, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)


def count_concurrent_fits(spark: SparkSession, sizes: Sequence[int]) -> int:
    """Return how many fits with these row counts to run concurrently, within cache capacity and in balanced waves."""
    cache_capacity = math.ceil(
        spark.sparkContext.defaultParallelism * MAX_ROWS_PER_TASK / max([1, *sizes])
    )
    num_waves = math.ceil(len(sizes) / min(cache_capacity, MAX_CONCURRENT_ACTIONS))
    return math.ceil(len(sizes) / num_waves) if num_waves else 1


def count_tasks_per_fit(spark: SparkSession, size: int, at_once: int) -> int:
    """Return the task count for one of ``at_once`` concurrent fits.

    Two tasks per core across all fits saturate the cluster; more would only add overhead.
    """
    fair_share = math.ceil(2 * spark.sparkContext.defaultParallelism / at_once)
    return min(
        boosting_tasks(spark, size),
        max(2, fair_share, math.ceil(size / MAX_ROWS_PER_TASK)),
    )


def fit_boosted_trees(
    train_df: DataFrame, size: int, spec: ModelSpec, at_once: int = 1
) -> Iterator[Tree]:
    """Yield the split features, thresholds and leaf values of each tree. Close the iterator to stop early.

    ``train_df`` has ``size`` rows with the features in ``spec``, ``_target``, ``_weight`` and a random integer
    ``_draw``. As in MLlib, bin edges are computed from a sample of about ``BIN_EDGE_SAMPLE_ROWS`` rows; splits and leaf
    values use all rows.
    """
    spark = train_df.sparkSession
    columns = [F.col(c).cast("double") for c in (*spec.features, "_target", "_weight")]
    get_checkpoint_root(spark)
    storage = Storage(spark, spark.sparkContext.getCheckpointDir())
    sample = (
        train_df.filter(F.pmod("_draw", size) < max(BIN_EDGE_SAMPLE_ROWS, spec.bins**2))
        .select(columns)
        .toArrow()
    )
    *feature_values, _, weight = (column.to_numpy() for column in sample.columns)
    edges = [compute_bin_edges(values, weight, spec.bins) for values in feature_values]
    layout = compute_bit_layout(edges)
    blocks = _build_binned_blocks(
        train_df.select(columns),
        edges,
        layout,
        count_tasks_per_fit(spark, size, at_once),
    )
    steps = [1.0] + [2 * spec.rate] * (spec.rounds - 1)
    checkpoints = []
    try:
        for start_round in range(0, spec.rounds, TREES_PER_CHECKPOINT):
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
            trees = _next_trees(
                blocks,
                layout,
                steps[start_round : start_round + TREES_PER_CHECKPOINT],
                spec,
            )
            checkpoints.append(blocks.getCheckpointFile())
            if len(checkpoints) > 1:
                storage.remove(checkpoints.pop(0))
            for features, cuts, leaves in trees:
                thresholds = [
                    edges[f][cut] if cut < len(edges[f]) else np.inf
                    for f, cut in zip(features, cuts)
                ]
                yield features, np.array(thresholds), leaves
            blocks = blocks.map(partial(corrected, layout=layout, trees=trees))
    finally:
        for checkpoint_dir in {*checkpoints, blocks.getCheckpointFile()} - {None}:
            storage.remove(checkpoint_dir)


def _build_binned_blocks(
    train_df: DataFrame, edges: Sequence[np.ndarray], layout: np.ndarray, tasks: int
) -> RDD:
    """Build an RDD of blocks, binning rows before the repartition so that only their packed form is shuffled."""

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *feature_values, target, weight = columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            if not np.isfinite(columns).all():
                raise ValueError("features, targets and weights must be finite")
            block = pack_bins(feature_values, edges, layout), weight + 1j * (
                weight * target
            )
            yield pa.record_batch(
                [pa.array([array.tobytes()]) for array in block], ["words", "moments"]
            )

    def merge_into_blocks(chunks: Iterable[tuple[bytes, bytes]]) -> Iterator[Block]:
        words, moments = [], []
        for words_buffer, moments_buffer in chunks:
            moments.append(np.frombuffer(moments_buffer, dtype=complex))
            words.append(
                np.frombuffer(words_buffer, dtype=np.uint16).reshape(
                    -1, len(moments[-1])
                )
            )
            if sum(map(len, moments)) >= BLOCK_ROWS:
                yield np.hstack(words), np.hstack(moments)
                words, moments = [], []
        if moments:
            yield np.hstack(words), np.hstack(moments)

    return (
        train_df.mapInArrow(bin_batches, "words binary, moments binary")
        .repartition(tasks)
        .rdd.mapPartitions(merge_into_blocks)
    )


def _next_trees(
    blocks: RDD, layout: np.ndarray, steps: Sequence[float], spec: ModelSpec
) -> list[Tree]:
    """Grow one tree per step size, then unpersist the blocks. With a single partition, one job grows all trees."""
    tree_params = {"depth": spec.depth, "min_leaf_rows": spec.min_leaf_rows}
    num_partitions = blocks.getNumPartitions()
    trees, guess, cached_rdds = [], None, [blocks]

    def build_partition_histograms(
        tree_state: Sequence[np.ndarray], partition: Iterable[Block]
    ) -> list[np.ndarray]:
        freeze_library_objects()
        return [tally(partition, layout, *tree_state)]

    def aggregate_histograms(*tree_state: np.ndarray) -> np.ndarray:
        partition_histograms = cached_rdds[-1].mapPartitions(
            partial(build_partition_histograms, tree_state)
        )
        total = partition_histograms.treeReduce(
            operator.add, math.ceil(math.log(num_partitions, HISTOGRAMS_PER_REDUCE))
        )
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        return total

    def grow_trees_in_partition(partition: Iterable[Block]) -> Iterator[Tree]:
        partition = list(partition)
        for step in steps:
            tree = grow_tree(partial(tally, partition, layout), step, **tree_params)
            partition = [corrected(block, layout, [tree]) for block in partition]
            yield tree

    try:
        if num_partitions == 1:
            return blocks.mapPartitions(grow_trees_in_partition).collect()
        for step in steps:
            if trees:
                residuals_rdd = cached_rdds[-1].map(
                    partial(corrected, layout=layout, trees=trees[-1:])
                )
                cached_rdds.append(
                    residuals_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
            tree, guess = grow_tree_speculatively(
                aggregate_histograms, step, **tree_params, guess=guess
            )
            trees.append(tree)
        return trees
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
