"""Tests for distributed training, prediction and persistence of the shared model's gradient-boosted trees."""

import gc
import pickle
import time
import timeit
from dataclasses import replace
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from morrowatt.features.training import TrainingSet
from morrowatt.models import boosting
from morrowatt.models.histograms import (
    corrected,
    grow_tree_speculatively,
    grow_tree,
    compute_bit_layout,
    pack_bins,
    tally,
)
from morrowatt.models.shared import SharedModel, fit_all, sample_weight
from morrowatt.models.spec import ModelSpec
from tests.builders import HOUR, NOW, create_df, values

SPEC = ModelSpec(
    rounds=4,
    depth=4,
    features=("wide", "narrow", "flag", "constant"),
    recency_half_life_years=0.1,
)


@pytest.fixture(scope="module")
def hours(spark):
    rng = np.random.default_rng(0)
    wide = rng.normal(size=900)
    narrow = rng.integers(0, 8, 900)
    flag = rng.integers(0, 2, 900)
    label = np.sin(wide) + narrow * flag + rng.normal(0, 0.1, 900)
    samples = zip(wide.tolist(), narrow.tolist(), flag.tolist(), label.tolist())
    records = [(1, NOW - age * HOUR, *row, 3.0, 1.0) for age, row in enumerate(samples)]
    schema = "zone_id long, hour_utc timestamp, wide double, narrow int, flag int, label double, constant double"
    return TrainingSet.of(
        create_df(spark, records, f"{schema}, level_7d double").repartition(6)
    )


@pytest.fixture(scope="module")
def mllib(hours):
    """Return an MLlib GBT model fitted on the training set, and its predictions in time order."""
    feature_vector = array_to_vector(F.array(*SPEC.features).cast("array<double>"))
    train_df = hours.rows.withColumns(
        {"features": feature_vector, "weight": sample_weight(SPEC, hours.newest)}
    )
    regressor = GBTRegressor(
        maxIter=4,
        stepSize=0.05,
        maxDepth=4,
        minInstancesPerNode=40,
        maxBins=64,
        weightCol="weight",
    )
    model = regressor.fit(train_df)
    return model, values(
        model.transform(train_df).drop("features"), "prediction", "hour_utc"
    )


def forecasts(model, hours):
    return values(model.predict(hours.rows), "forecast_mw", "hour_utc")


@pytest.mark.parametrize("rows_per_task", [300, 900])
def test_predictions_match_mllib_regardless_of_partitioning(
    hours, mllib, monkeypatch, rows_per_task
):
    monkeypatch.setattr(
        boosting,
        "boosting_tasks",
        lambda _, size: 900 // rows_per_task if size == 900 else 1,
    )
    assert forecasts(SharedModel.fit(hours, SPEC), hours) == pytest.approx(mllib[1])


def test_histogram_speed_is_comparable_for_cached_and_fresh_blocks():
    rng = np.random.default_rng(0)
    edges = [np.linspace(0, 1, 63)] * 8
    layout = compute_bit_layout(edges)
    empty_splits = np.zeros((3, 0), dtype=int)
    block = pack_bins(rng.random((8, 100_000)), edges, layout), rng.random(
        100_000
    ) + 1j * rng.random(100_000)
    histogram_fns = [
        partial(tally, [variant], layout, *empty_splits)
        for variant in (block, pickle.loads(pickle.dumps(block, 5)))
    ]
    assert np.array_equal(*[fn() for fn in histogram_fns])
    fresh_time, cached_time = (
        min(timeit.repeat(fn, timer=time.thread_time, number=3, repeat=5))
        for fn in histogram_fns
    )
    assert cached_time < 3 * fresh_time


def test_histogram_reads_each_packed_word_across_blocks_before_the_next():
    edges = [np.linspace(0, 1, 63)] * 4
    accessed_words = []
    layout = compute_bit_layout(edges)

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, word_index):
            accessed_words.append(word_index)
            return np.asarray(self)[word_index]

    block = pack_bins(np.zeros((4, 10)), edges, layout).view(
        AccessTrackingArray
    ), np.ones(10, dtype=complex)
    tally([block] * 3, layout, *np.zeros((3, 0), dtype=int))
    assert accessed_words == [0, 0, 0, 1, 1, 1]


@pytest.mark.parametrize("depth", [6, 8])
def test_leaf_values_equal_target_means_across_blocks(depth):
    edges = [np.linspace(0, 1, 63)] * 4
    inputs = np.random.default_rng(0).random((4, 20_000))
    layout = compute_bit_layout(edges)
    target = np.sin(5 * inputs).sum(axis=0)
    blocks = list(
        zip(
            np.hsplit(pack_bins(inputs, edges, layout), 40),
            np.split(1 + 1j * target, 40),
        )
    )
    features, thresholds, leaves = grow_tree(
        partial(tally, blocks, layout), 1.0, depth, min_leaf_rows=40
    )
    bins, node_ids = np.searchsorted(edges[0], inputs), np.zeros(20_000, dtype=int)
    for _ in range(depth):
        node_ids = (
            2 * node_ids
            + 1
            + (bins[features[node_ids], np.arange(20_000)] > thresholds[node_ids])
        )
    leaf_ids = np.unique(node_ids)
    assert leaves[leaf_ids - len(features)] == pytest.approx(
        [target[node_ids == leaf_id].mean() for leaf_id in leaf_ids]
    )


def test_worker_gc_does_not_scan_library_objects_after_each_histogram(spark):
    edges = [np.array([0.5])]
    layout = compute_bit_layout(edges)
    max_gc_objects = 30_000
    block = pack_bins([np.arange(100) % 2], edges, layout), np.ones(100, dtype=complex)

    def check_gc_and_yield_block(_):
        assert len(gc.get_objects()) < max_gc_objects
        yield block

    blocks = spark.sparkContext.parallelize(range(2), 2).mapPartitions(
        check_gc_and_yield_block
    )
    assert len(boosting._next_trees(blocks, layout, [1.0], replace(SPEC, depth=1))) == 1


def test_concurrent_fits_share_cores_and_produce_same_trees(spark, hours, monkeypatch):
    spec = replace(SPEC, rounds=2, depth=2)
    partition_counts = []
    original_next_trees = boosting._next_trees
    cores = spark.sparkContext.defaultParallelism
    baseline_model = SharedModel.fit(hours, spec)

    def spy_next_trees(blocks, layout, steps, fit_spec):
        if fit_spec == spec:
            partition_counts.append(blocks.getNumPartitions())
        return original_next_trees(blocks, layout, steps, fit_spec)

    monkeypatch.setattr(
        boosting, "boosting_tasks", lambda _, size: 3 * cores if size == 900 else 1
    )
    monkeypatch.setattr(boosting, "_next_trees", spy_next_trees)
    for model in fit_all(spark, [(hours, spec)] * 4):
        assert all(
            np.allclose(actual, expected)
            for actual, expected in zip(model.trees, baseline_model.trees)
        )
    assert set(partition_counts) == {max(2, (cores + 1) // 2)}


def test_concurrent_fits_run_in_balanced_batches_within_cache_capacity(spark):
    row_capacity = spark.sparkContext.defaultParallelism * boosting.MAX_ROWS_PER_TASK
    fit_sizes = [[], [1] * 5, [1] * 10, [row_capacity // 4] * 5, [row_capacity] * 8]
    assert [boosting.count_concurrent_fits(spark, sizes) for sizes in fit_sizes] == [
        1,
        5,
        5,
        3,
        1,
    ]
    assert (
        boosting.count_tasks_per_fit(spark, row_capacity, 8)
        == spark.sparkContext.defaultParallelism
    )


def test_tied_splits_resolve_to_midpoint_of_widest_gap():
    edges = [np.arange(15) + 0.5] * 2
    labels = np.arange(100) % 2
    layout = compute_bit_layout(edges)
    block = pack_bins([7 + labels, 2 + 9 * labels], edges, layout), 1 + 1j * labels
    tree = grow_tree(partial(tally, [block], layout), 1.0, depth=1, min_leaf_rows=40)
    assert [array.tolist() for array in tree] == [[1], [6], [0, 1]]


def make_nonlinear_training_blocks():
    edges = [np.linspace(0, 1, 63)] * 4
    inputs = np.random.default_rng(0).random((4, 20_000))
    layout = compute_bit_layout(edges)
    target = np.sin(5 * inputs).sum(axis=0)
    return (
        list(
            zip(
                np.hsplit(pack_bins(inputs, edges, layout), 2),
                np.split(1 + 1j * target, 2),
            )
        ),
        layout,
    )


def test_speculative_root_splits_reduce_jobs_without_changing_trees(spark):
    (blocks, layout), steps = make_nonlinear_training_blocks(), [0.1] * 4
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "guessing")
    trees = boosting._next_trees(
        spark.sparkContext.parallelize(blocks, 2), layout, steps, replace(SPEC, depth=3)
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(
        spark.sparkContext.statusTracker().getJobIdsForGroup("guessing")
    ) < 3 * len(trees)
    for step, tree in zip(steps, trees, strict=True):
        expected_tree = grow_tree(
            partial(tally, blocks, layout), step, depth=3, min_leaf_rows=40
        )
        assert all(
            np.allclose(actual, expected)
            for actual, expected in zip(tree, expected_tree)
        )
        blocks = [corrected(block, layout, [expected_tree]) for block in blocks]


@pytest.mark.parametrize("cut", [3, 63])
def test_incorrect_speculative_root_split_is_discarded(cut):
    histogram_fn = partial(tally, *make_nonlinear_training_blocks())
    tree, _ = grow_tree_speculatively(
        histogram_fn, 1.0, 4, 40, guess=(np.array([2]), np.array([cut]))
    )
    assert all(
        np.allclose(actual, expected)
        for actual, expected in zip(tree, grow_tree(histogram_fn, 1.0, 4, 40))
    )


def test_small_fit_runs_fewer_jobs_than_trees(spark, hours):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "small-fit")
    model = SharedModel.fit(hours, replace(SPEC, rounds=25))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-fit"))
        < len(model.trees[0])
        == 25
    )


def test_fit_cleans_up_all_checkpoints(hours, monkeypatch):
    checkpoint_dirs = []
    original_next_trees = boosting._next_trees

    def spy_next_trees(blocks, layout, steps, spec):
        trees = original_next_trees(blocks, layout, steps, spec)
        if spec.features == SPEC.features:
            checkpoint_dirs.append(Path(urlparse(blocks.getCheckpointFile()).path))
            assert checkpoint_dirs[-1].exists()
        return trees

    monkeypatch.setattr(boosting, "_next_trees", spy_next_trees)
    SharedModel.fit(hours, replace(SPEC, rounds=25))
    assert [path.exists() for path in checkpoint_dirs] == [False] * 3
